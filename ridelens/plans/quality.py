"""Data-quality checks on source tables and training inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.sources.tables import SOURCE_TABLES, as_tables


def _profile(name: str, df: DataFrame) -> DataFrame:
    nulls = reduce(lambda a, b: a + b, [F.count(F.when(F.col(c).isNull(), 1)) for c in df.columns])
    shape = df.agg(F.count(F.lit(1)).alias("row_count"), nulls.alias("null_cells"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    return shape.crossJoin(distinct).select(
        F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
        F.col("null_cells").cast("long").alias("null_cells"),
        (F.col("row_count") - F.col("__distinct")).alias("duplicate_rows"))


def data_quality_profile(spark, source, tables=SOURCE_TABLES) -> DataFrame:
    """Rows, columns, null cells and fully repeated rows of every source table."""
    t = as_tables(spark, source)
    parts = [_profile(name, t.get(name)) for name in tables]
    return reduce(DataFrame.unionByName, parts)


def table_row_counts(spark, source, tables=SOURCE_TABLES + ("vehicles",)) -> DataFrame:
    """Row count per table; -1 for a table that is missing or cannot be read."""
    t = as_tables(spark, source)
    parts = []
    for name in tables:
        try:
            df = t.get(name)
            df.schema  # resolves the files; raises when the table is absent
            part = df.agg(F.count(F.lit(1)).alias("row_count"))
        except Exception:
            part = spark.range(1).select(F.lit(-1).cast("long").alias("row_count"))
        parts.append(part.select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def validate_training_input(df: DataFrame, required: list[str], name: str) -> DataFrame:
    """One status row: rows in, rows with a null (or NaN) in a required column, rows out."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        return df.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("training_set"), "rows_in",
            F.lit(0).cast("long").alias("rows_dropped"), F.lit(0).cast("long").alias("rows_out"),
            F.lit("missing_columns").alias("status"))
    types = dict(df.dtypes)
    bad = None
    for c in required:
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        bad = cond if bad is None else bad | cond
    agg = df.agg(F.count(F.lit(1)).alias("rows_in"), F.count(F.when(bad, 1)).alias("rows_dropped"))
    out = agg.withColumn("rows_out", F.col("rows_in") - F.col("rows_dropped"))
    return out.select(F.lit(name).alias("training_set"), "rows_in", "rows_dropped", "rows_out",
                      F.when(F.col("rows_out") > 0, "ok").otherwise("empty").alias("status"))


def clean_training_input(df: DataFrame, required: list[str]) -> DataFrame:
    """Drop rows with a null or NaN in a required column."""
    types = dict(df.dtypes)
    keep = None
    for c in required:
        cond = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(c)
        keep = cond if keep is None else keep & cond
    return df.where(keep) if keep is not None else df


class TrainingInputError(ValueError):
    """Raised when a training set is missing columns or is empty after cleaning."""


def require_ok(df: DataFrame, required: list[str], name: str) -> DataFrame:
    """Refuse to train on a set whose validation status is not 'ok'; return the cleaned set."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise TrainingInputError(f"{name}: missing columns {missing}")
    cleaned = clean_training_input(df, required)
    if cleaned.isEmpty():
        raise TrainingInputError(f"{name}: no rows left after dropping nulls")
    return cleaned


# Feature columns and target of each training set.
TRAINING_SET_COLUMNS = {
    "demand_training_set": ["hour_of_day", "day_of_week", "month", "is_weekend", "is_peak_hour", "is_night",
                            "sin_hour", "cos_hour", "sin_dow", "cos_dow", "sin_month", "cos_month",
                            "avg_surge", "avg_distance", "avg_price", "active_drivers", "ride_count"],
    "surge_training_set": ["hour_of_day", "day_of_week", "is_weekend", "is_peak_hour", "sin_hour", "cos_hour",
                           "distance_km", "price_estimate", "hourly_demand", "zone_driver_count",
                           "demand_supply_ratio", "target"],
    "churn_training_set": ["rating_average", "total_trips", "rides_30d", "rides_7d", "rides_90d", "cancel_rate",
                           "days_inactive", "avg_rating", "revenue_30d", "reject_rate", "is_churned"],
    "eta_training_set": ["distance_km", "dist_sq", "dist_log", "hour_of_day", "day_of_week", "is_weekend",
                         "is_peak_hour", "sin_hour", "cos_hour", "surge", "speed_kmh", "duration_min"],
    "fraud_training_set_weak_labels": ["price_ratio", "dist_ratio", "surge", "driver_vol_1h", "pax_vol_1h",
                                       "price_delta", "speed_kmh", "dur_real", "price_per_km", "is_fraud"],
    "dispatch_training_set": ["distance_to_pickup_km", "hour_of_day", "day_of_week", "is_weekend", "sin_hour",
                              "cos_hour", "is_peak", "driver_rating", "total_trips", "trip_dist_km", "surge",
                              "dispatch_score"],
}


def training_sets(spark, source, as_of) -> dict:
    """The six training-set builders at one reference time (lazy DataFrames)."""
    from ridelens.plans import churn, demand, dispatch, eta, fraud, surge
    return {
        "demand_training_set": demand.demand_training_set(spark, source, as_of),
        "surge_training_set": surge.surge_training_set(spark, source, as_of),
        "churn_training_set": churn.churn_training_set(spark, source, as_of),
        "eta_training_set": eta.eta_training_set(spark, source, as_of),
        "fraud_training_set_weak_labels": fraud.fraud_training_set_weak_labels(spark, source, as_of),
        "dispatch_training_set": dispatch.dispatch_training_set(spark, source, as_of),
    }


def training_input_validation(spark, source, as_of=None) -> DataFrame:
    """Required-column, null and emptiness check of every training set."""
    from ridelens.functions.time import AS_OF
    t = as_tables(spark, source)
    sets = training_sets(spark, t, as_of or AS_OF)
    parts = [validate_training_input(df, TRAINING_SET_COLUMNS[name], name) for name, df in sets.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect, tables registered as views under their names).

DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name,
       (SELECT count(*) FROM {name}) AS row_count,
       CAST((SELECT len(list_value(*COLUMNS(*))) FROM (SELECT count(*) - count(COLUMNS(*)) FROM {name})) AS INTEGER)
         AS column_count,
       (SELECT list_sum(list_value(*COLUMNS(*))) FROM (SELECT count(*) - count(COLUMNS(*)) FROM {name})) AS null_cells,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows"""
    for name in SOURCE_TABLES)


def _validation_sql() -> str:
    from ridelens.plans.churn import CHURN_TRAINING_SET_SQL
    from ridelens.plans.demand import DEMAND_TRAINING_SET_SQL
    from ridelens.plans.dispatch import DISPATCH_TRAINING_SET_SQL
    from ridelens.plans.eta import ETA_TRAINING_SET_SQL
    from ridelens.plans.fraud import FRAUD_TRAINING_SET_WEAK_LABELS_SQL
    from ridelens.plans.surge import SURGE_TRAINING_SET_SQL
    sets = {"demand_training_set": DEMAND_TRAINING_SET_SQL, "surge_training_set": SURGE_TRAINING_SET_SQL,
            "churn_training_set": CHURN_TRAINING_SET_SQL, "eta_training_set": ETA_TRAINING_SET_SQL,
            "fraud_training_set_weak_labels": FRAUD_TRAINING_SET_WEAK_LABELS_SQL,
            "dispatch_training_set": DISPATCH_TRAINING_SET_SQL}
    parts = []
    for name, sql in sets.items():
        bad = " OR ".join(f"{c} IS NULL OR isnan(CAST({c} AS DOUBLE))" for c in TRAINING_SET_COLUMNS[name])
        parts.append(f"""SELECT '{name}' AS training_set, count(*) AS rows_in,
       count(*) FILTER (WHERE {bad}) AS rows_dropped,
       count(*) - count(*) FILTER (WHERE {bad}) AS rows_out,
       CASE WHEN count(*) - count(*) FILTER (WHERE {bad}) > 0 THEN 'ok' ELSE 'empty' END AS status
FROM ({sql})""")
    return "\nUNION ALL\n".join(parts)


TRAINING_INPUT_VALIDATION_SQL = _validation_sql()
