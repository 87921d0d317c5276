"""Trend plus daily and weekly seasonal demand model, and the tree/seasonal blend.

The hourly series is an aggregate (one row per hour), so the least-squares fit
works on a table whose size depends on the span of time, not on the number of
rides. Seasonality is multiplicative on the count scale: the model is linear
in log(1 + count) with Fourier terms of period 24 h and 168 h.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.ml import registry
from ridelens.sources.tables import as_tables

#: Fourier terms per period in hours; a day has a morning and an evening peak, which take more of them.
HARMONICS = {24.0: 6, 168.0: 3}


def _terms(hour_index) -> list:
    cols = [(hour_index / 1000.0).alias("trend")]
    for period, harmonics in HARMONICS.items():
        for k in range(1, harmonics + 1):
            angle = F.lit(2 * math.pi * k / period) * hour_index
            cols += [F.sin(angle).alias(f"s{int(period)}_{k}"), F.cos(angle).alias(f"c{int(period)}_{k}")]
    return cols


def seasonal_demand_forecast(spark, source, as_of=T.AS_OF, lookback_days: int = 90,
                             holdout_days: int = 7, horizon_hours: int = 168) -> DataFrame:
    """Hold-out hours of the last week and the next ``horizon_hours`` hours."""
    t = as_tables(spark, source)
    end = T.as_utc(as_of)
    start = end - timedelta(days=lookback_days)
    start_us = int(start.timestamp() * 1_000_000)
    counts = (t.rides.where(T.in_window("created_at", as_of, days=lookback_days))
              .groupBy(T.utc_hour_bucket("created_at").alias("hour_bucket"))
              .agg(F.count(F.lit(1)).alias("actual")))
    n_hist = lookback_days * 24
    spine = spark.range(n_hist + horizon_hours).select(
        F.col("id").alias("h"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * T.US_PER_HOUR).alias("hour_bucket"))
    series = spine.join(counts, "hour_bucket", "left").withColumn(
        "actual", F.when(F.col("h") < n_hist, F.coalesce(F.col("actual"), F.lit(0))).cast("long"))
    hidx = F.col("h").cast("double")
    feats = series.select("hour_bucket", "h", "actual", *_terms(hidx))
    names = [c for c in feats.columns if c not in ("hour_bucket", "h", "actual")]
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(feats) \
        .withColumn("y", F.log1p(F.col("actual").cast("double")))
    train_end = n_hist - holdout_days * 24
    train = vec.where(F.col("h") < train_end)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0, solver="normal").fit(train)
    model.write().overwrite().save(registry.model_path(spark, "demand_seasonal"))
    pred = model.transform(vec.where(F.col("h") >= train_end)).select(
        "hour_bucket", F.when(F.col("h") < n_hist, "holdout").otherwise("forecast").alias("kind"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("prediction"), "actual")
    return pred


def _metrics(df: DataFrame, name: str, col: str) -> DataFrame:
    a, p = F.col("actual"), F.col(col)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(p - a)).alias("mae"),
                  F.sqrt(F.avg(F.pow(p - a, 2))).alias("rmse"),
                  (100.0 * F.avg(F.when(a > 0, F.abs(p - a) / a))).alias("mape")).select(
        F.lit(name).alias("model"), "n", "mae", "rmse", "mape")


def ensemble_forecast_eval(spark, source, as_of=T.AS_OF, tree_weight: float = 0.65,
                           tz: str = T.LOCAL_TZ) -> DataFrame:
    """Tree, seasonal and blended forecasts evaluated on their common held-out hours."""
    from ridelens.plans.ml.models import demand_model_train
    t = as_tables(spark, source)
    tree = demand_model_train(spark, t, as_of).select(
        F.to_utc_timestamp("slot", tz).alias("hour_bucket"), F.col("prediction").alias("tree"), "actual")
    seasonal = seasonal_demand_forecast(spark, t, as_of).where(F.col("kind") == "holdout").select(
        "hour_bucket", F.col("prediction").alias("seasonal"))
    j = tree.join(seasonal, "hour_bucket").withColumn(
        "blend", tree_weight * F.col("tree") + (1 - tree_weight) * F.col("seasonal"))
    return (_metrics(j, "tree", "tree").unionByName(_metrics(j, "seasonal", "seasonal"))
            .unionByName(_metrics(j, "blend", "blend")))
