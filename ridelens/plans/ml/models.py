"""Model training jobs on Spark ML: boosted trees, random forest, sequence regressor, scoring.

Each trainer validates its input, splits deterministically, fits a Spark ML
pipeline (distributed tree induction), stores the model and its metrics, and
returns the held-out predictions as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.operators.quantiles import column_quantiles
from ridelens.operators.ranking import global_positions
from ridelens.plans.ml import registry
from ridelens.plans.ml.boosting import feature_array, fit_boosted
from ridelens.plans.ml.smote import CHURN_FEATURES, oversample_minority
from ridelens.plans.ml.split import plain_split, stratified_folds, stratified_split
from ridelens.plans.quality import TRAINING_SET_COLUMNS, require_ok
from ridelens.session import materialize
from ridelens.sources.tables import as_tables

log = logging.getLogger(__name__)

SURGE_FEATURES = TRAINING_SET_COLUMNS["surge_training_set"][:-1]
ETA_FEATURES = TRAINING_SET_COLUMNS["eta_training_set"][:-1]
DISPATCH_FEATURES = TRAINING_SET_COLUMNS["dispatch_training_set"][:-1]
DEMAND_FEATURES = TRAINING_SET_COLUMNS["demand_training_set"][:-1]
REVENUE_FEATURES = ["avg_price", "avg_distance", "ride_count", "day_of_week", "hour_of_day"]


def positive_probability(col: str) -> Column:
    """P(label = 1) from a probability vector; a model that only saw label 0 has one entry and gives 0."""
    return F.coalesce(F.get(vector_to_array(col), 1), F.lit(0.0))


def long_metrics(one_row: DataFrame) -> DataFrame:
    """Turn a one-row DataFrame of metrics into (metric, value) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                      for c in one_row.columns])
    return one_row.select(F.explode(pairs).alias("m")).select("m.metric", "m.value")


def regression_summary(pred: DataFrame, baseline: DataFrame | None = None) -> DataFrame:
    """One row: n, mae, rmse, r2, mape (fraction, zero targets skipped) of (prediction, actual)."""
    a, p = F.col("actual"), F.col("prediction")
    out = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(p - a)).alias("mae"),
                   F.sqrt(F.avg(F.pow(p - a, 2))).alias("rmse"),
                   (1 - F.sum(F.pow(a - p, 2)) / (F.var_pop(a) * F.count(F.lit(1)))).alias("r2"),
                   F.avg(F.when(a != 0, F.abs((a - p) / a))).alias("mape"))
    return out


def _stored_rows(training_set, spark, source, as_of, rows: DataFrame | None = None) -> DataFrame:
    """The complete rows of a training set, which is computed once however often they are read; ``rows`` is the stored set if there is one."""
    name = training_set.__name__
    rows = materialize(training_set(spark, source, as_of)) if rows is None else rows
    return require_ok(rows, TRAINING_SET_COLUMNS[name], name)


def _with_validation(df: DataFrame, id_col: str) -> DataFrame:
    """Mark a tenth of the rows, chosen by id, for telling when more trees stop helping."""
    return df.withColumn("is_val", F.pmod(F.xxhash64(F.lit("validation"), F.col(id_col)), F.lit(10)) == 0)


def _fit_gbt(train: DataFrame, features: list[str], label: str, stop_early: bool = False, **params) -> PipelineModel:
    """Boosted trees from stored rows; with ``stop_early`` they end when the rows marked ``is_val`` are predicted no better."""
    if stop_early:
        params |= {"validationIndicatorCol": "is_val", "validationTol": 1e-4}
    model = fit_boosted(train, feature_array(features), label, **params)
    return PipelineModel([model._set(inputCols=features)])


def surge_model_train(spark, source, as_of=T.AS_OF, stop_early: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Boosted-tree surge regressor; held-out predictions clipped to [1, 3.5]."""
    from ridelens.plans.surge import surge_training_set
    ts = _stored_rows(surge_training_set, spark, source, as_of, rows)
    sp = _with_validation(plain_split(ts, "ride_id"), "ride_id")
    train, test = sp.where(F.col("split") == "train"), sp.where(F.col("split") == "test")
    n_train = train.count()
    model = _fit_gbt(train, SURGE_FEATURES, "target", stop_early, maxDepth=6, stepSize=0.05, subsamplingRate=0.8,
                     maxIter=min(800, max(50, 10 * n_train)))
    model.write().overwrite().save(registry.model_path(spark, "surge_predictor"))
    pred = materialize(model.transform(test).select(
        "ride_id", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(3.5)).alias("prediction"),
        F.col("target").alias("actual")))
    registry.log_metrics(spark, "surge_predictor", long_metrics(regression_summary(pred)), as_of)
    return pred


def eta_model_train(spark, source, as_of=T.AS_OF, rows: DataFrame | None = None) -> DataFrame:
    """Boosted-tree trip-duration regressor with validation-based early stopping."""
    from ridelens.plans.eta import eta_training_set
    ts = _stored_rows(eta_training_set, spark, source, as_of, rows)
    sp = plain_split(ts, "ride_id").withColumn(
        "is_val", F.pmod(F.xxhash64(F.lit("eta-validation"), F.col("ride_id")), F.lit(10)) == 0)
    train, test = sp.where(F.col("split") == "train"), sp.where(F.col("split") == "test")
    model = _fit_gbt(train, ETA_FEATURES, "duration_min", stepSize=0.03, maxIter=1000, maxDepth=6,
                     validationIndicatorCol="is_val", validationTol=1e-4)
    model.write().overwrite().save(registry.model_path(spark, "eta_estimator"))
    pred = materialize(model.transform(test).select(
        "ride_id", F.greatest(F.col("prediction"), F.lit(1.0)).alias("prediction"),
        F.col("duration_min").alias("actual")))
    off = F.abs(F.col("prediction") - F.col("actual"))
    within = pred.agg(*[F.avg((off <= minutes).cast("double")).alias(f"within_{minutes}min") for minutes in (2, 5)])
    summary = regression_summary(pred).withColumn("mae_minutes", F.col("mae")).crossJoin(within)
    registry.log_metrics(spark, "eta_estimator", long_metrics(summary), as_of)
    return pred


def dispatch_score_model_train(spark, source, as_of=T.AS_OF, stop_early: bool = False, rows: DataFrame | None = None) -> DataFrame:
    """Boosted-tree regressor of the dispatch score; tells whether the best quarter of the offers is recognised."""
    from ridelens.plans.dispatch import dispatch_training_set
    ts = _stored_rows(dispatch_training_set, spark, source, as_of, rows)
    sp = _with_validation(plain_split(ts, "offer_id"), "offer_id")
    model = _fit_gbt(sp.where(F.col("split") == "train"), DISPATCH_FEATURES, "dispatch_score", stop_early,
                     maxDepth=5, stepSize=0.04, subsamplingRate=0.8, maxIter=300)
    model.write().overwrite().save(registry.model_path(spark, "route_optimizer"))
    pred = materialize(model.transform(sp.where(F.col("split") == "test")).select(
        "offer_id", "prediction", F.col("dispatch_score").cast("double").alias("actual")))
    top = F.broadcast(column_quantiles(pred, {"q": ("actual", 0.75)}))  # one row
    out = pred.crossJoin(top).select("offer_id", "prediction", "actual", (F.col("prediction") >= F.col("q")).alias("predicted_top"),
                                     (F.col("actual") >= F.col("q")).alias("actual_top"))
    agreement = out.agg(F.avg((F.col("predicted_top") == F.col("actual_top")).cast("double")).alias("dispatch_accuracy"))
    registry.log_metrics(spark, "route_optimizer", long_metrics(regression_summary(pred).crossJoin(agreement)), as_of)
    return out


def demand_model_train(spark, source, as_of=T.AS_OF, test_share: float = 0.15) -> DataFrame:
    """Hourly demand regressor with the latest slots held out."""
    from ridelens.plans.demand import demand_training_set
    ts = _stored_rows(demand_training_set, spark, source, as_of)
    pos = global_positions(ts, ["slot"])
    n = pos.agg(F.count(F.lit(1)).alias("n"))
    sp = pos.crossJoin(n).withColumn("is_test", F.col("position") > F.col("n") - F.round(F.col("n") * test_share))
    train, test = sp.where(~F.col("is_test")), sp.where(F.col("is_test"))
    model = _fit_gbt(train, DEMAND_FEATURES, "ride_count", maxDepth=5, stepSize=0.1, maxIter=100)
    model.write().overwrite().save(registry.model_path(spark, "demand_forecast"))
    pred = model.transform(test).select(
        "slot", F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"),
        F.col("ride_count").cast("double").alias("actual"))
    registry.log_metrics(spark, "demand_forecast", long_metrics(regression_summary(pred)), as_of)
    return pred


def revenue_model_train(spark, source, as_of=T.AS_OF, days: int = 30) -> DataFrame:
    """Boosted-tree regressor of a day and hour's revenue; an hour without known distances counts as distance 0."""
    from ridelens.plans.kpis import revenue_day_dow_hour
    hours = revenue_day_dow_hour(spark, source, as_of, days).where(F.col("total_revenue") >= 0).na.fill(
        0.0, ["avg_distance"])
    hours = require_ok(hours, REVENUE_FEATURES + ["total_revenue"], "revenue_day_dow_hour")
    # At most 24 rows per day, whatever the number of rides: one partition saves a task per tree level.
    sp = materialize(plain_split(hours.withColumn("slot", F.concat_ws(" ", "day", "hour_of_day")), "slot").coalesce(1))
    model = _fit_gbt(sp.where(F.col("split") == "train"), REVENUE_FEATURES, "total_revenue", maxIter=300, maxDepth=6,
                     stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8")
    model.write().overwrite().save(registry.model_path(spark, "revenue"))
    pred = model.transform(sp.where(F.col("split") == "test")).select(
        "day", "hour_of_day", "prediction", F.col("total_revenue").alias("actual"))
    registry.log_metrics(spark, "revenue", long_metrics(regression_summary(pred)), as_of)
    return pred


def _balanced_weights(df: DataFrame, label: str) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    tot = counts.agg(F.sum("__n").alias("__tot"), F.count(F.lit(1)).alias("__k"))
    w = counts.crossJoin(tot).select(label, (F.col("__tot") / (F.col("__k") * F.col("__n"))).alias("weight"))
    return df.join(F.broadcast(w), label)  # one row per label value


def _auc_accuracy(pred: DataFrame) -> DataFrame:
    from ridelens.operators.ranks import average_ranks
    r = average_ranks(pred.withColumn("__g", F.lit(1)), "probability", ["__g"],
                      {"pos": F.col("actual").cast("long")})
    s = r.groupBy("__g").agg(F.sum(F.col("pos") * F.col("avg_rank")).alias("rp"), F.sum("pos").alias("np"),
                             F.sum("cnt").alias("nt"))
    nn = F.col("nt") - F.col("np")
    auc = s.select(F.when((F.col("np") > 0) & (nn > 0),
                          (F.col("rp") - F.col("np") * (F.col("np") + 1) / 2) / (F.col("np") * nn)).alias("auc_roc"))
    acc = pred.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col("actual")).cast("double")).alias("accuracy"))
    return auc.crossJoin(acc)


#: Rows from which another task pays when a forest is grown.
FOREST_ROWS = 5000


def _over_all_cores(rows: DataFrame) -> DataFrame:
    """Stored rows in enough partitions for a forest: they are small, but each one goes through every tree."""
    stored = materialize(rows)
    wanted = min(rows.sparkSession.sparkContext.defaultParallelism, stored.count() // FOREST_ROWS)
    return materialize(stored.repartition(wanted)) if wanted > stored.rdd.getNumPartitions() else stored


def churn_classifier_train(spark, source, as_of=T.AS_OF, folds: int = 5, rows: DataFrame | None = None) -> DataFrame:
    """Random-forest churn classifier (balanced weights, CV on the training part)."""
    from ridelens.plans.churn import churn_training_set
    ts = _stored_rows(churn_training_set, spark, source, as_of, rows)
    sp = stratified_split(ts, "driver_id", "is_churned")
    train = sp.where(F.col("split") == "train")
    test = sp.where(F.col("split") == "test")
    train = oversample_minority(train, "driver_id", CHURN_FEATURES, "is_churned")
    train = _over_all_cores(_balanced_weights(train, "is_churned"))
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features", handleInvalid="keep")
    rf = RandomForestClassifier(featuresCol="features", labelCol="is_churned", weightCol="weight",
                                numTrees=500, maxDepth=12, minInstancesPerNode=5, seed=42)
    model = Pipeline(stages=[assembler, rf]).fit(train)
    model.write().overwrite().save(registry.model_path(spark, "churn_classifier"))

    def proba(m, df):
        return m.transform(df).withColumn("probability", positive_probability("probability"))

    pred = materialize(proba(model, test).select("driver_id", "probability", F.col("is_churned").alias("actual")))
    cv_parts = []
    # Without the synthetic rows the labels have other weights.
    real = _balanced_weights(train.where(F.col("driver_id").isNotNull()).drop("weight"), "is_churned")
    folded = _over_all_cores(stratified_folds(real, "driver_id", "is_churned", folds))
    for f in range(folds):
        fit = Pipeline(stages=[assembler, rf]).fit(folded.where(F.col("fold") != f))
        cv_parts.append(_auc_accuracy(proba(fit, folded.where(F.col("fold") == f))
                                      .select("probability", F.col("is_churned").alias("actual"))))
    cv = cv_parts[0]
    for p in cv_parts[1:]:
        cv = cv.unionByName(p)
    cv = cv.agg(F.avg("accuracy").alias("cv_accuracy"), F.avg("auc_roc").alias("cv_auc_roc"))
    imp = model.stages[-1].featureImportances.toArray()
    importances = spark.createDataFrame([(f"feat_imp_{c}", float(v)) for c, v in zip(CHURN_FEATURES, imp)],
                                        "metric string, value double")
    metrics = long_metrics(cv.crossJoin(_auc_accuracy(pred))).unionByName(importances)
    registry.log_metrics(spark, "churn_classifier", metrics, as_of)
    return pred


def feature_importance_factors(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Top three importance × |value| factors per held-out driver of the churn model."""
    from ridelens.plans.churn import churn_training_set
    churn_classifier_train(spark, source, as_of).count()
    runs = registry.logged_runs(spark)
    rid = registry.run_id_for("churn_classifier", as_of)
    imp = (runs.where((F.col("run_id") == rid) & F.col("metric").startswith("feat_imp_"))
           .select(F.regexp_replace("metric", "^feat_imp_", "").alias("feature"), F.col("value").alias("importance")))
    ranking = imp.orderBy(F.desc("importance"), "feature")
    ranking.write.mode("overwrite").parquet(registry.workspace(spark, "models", "churn_classifier_importance"))
    ts = materialize(churn_training_set(spark, source, as_of))
    test = stratified_split(ts, "driver_id", "is_churned").where(F.col("split") == "test")
    imp_map = imp.agg(F.map_from_entries(F.collect_list(F.struct("feature", "importance"))).alias("imp"))
    contrib = F.array(*[F.struct((F.col("imp")[c] * F.abs(F.col(c).cast("double"))).alias("c"), F.lit(c).alias("f"))
                        for c in CHURN_FEATURES])
    ranked = test.crossJoin(F.broadcast(imp_map)).select(
        "driver_id", F.sort_array(F.transform(contrib, lambda s: F.struct(F.negative(s["c"]).alias("nc"),
                                                                          s["f"].alias("f"), s["c"].alias("c")))).alias("r"))
    return ranked.select("driver_id",
                         *[F.col("r")[i]["f"].alias(f"factor_{i + 1}") for i in range(3)],
                         *[F.col("r")[i]["c"].alias(f"contribution_{i + 1}") for i in range(3)])


def sequence_demand_forecaster(spark, source, as_of=T.AS_OF, test_share: float = 0.15) -> DataFrame:
    """Next-hour scaled demand from the previous 24 scaled vectors (boosted trees on 216 lags)."""
    from ridelens.plans.demand import demand_sequences_with_hour
    seq = demand_sequences_with_hour(spark, source, as_of)
    flat = seq.withColumn("features", array_to_vector(F.flatten("X")))
    hours = seq.select("hour_bucket").distinct()
    hp = global_positions(hours, ["hour_bucket"])
    n = hp.agg(F.count(F.lit(1)).alias("n"))
    cut = hp.crossJoin(n).where(F.col("position") > F.col("n") - F.round(F.col("n") * test_share)).select(
        "hour_bucket").withColumn("is_test", F.lit(True))
    sp = flat.join(cut, "hour_bucket", "left").na.fill(False, ["is_test"])
    train, test = sp.where(~F.col("is_test")), sp.where(F.col("is_test"))
    # Shallow trees that end when a part of the hours is predicted no better: the lags are many and noisy.
    train = materialize(train.withColumn("is_val", F.pmod(F.xxhash64("hour_bucket"), F.lit(5)) == 0))
    model = GBTRegressor(featuresCol="features", labelCol="y", maxDepth=3, stepSize=0.1, maxIter=60, seed=42, lossType="absolute",
                         validationIndicatorCol="is_val", validationTol=1e-3).fit(train)
    model.write().overwrite().save(registry.model_path(spark, "demand_sequence"))
    pred = model.transform(test).select(
        "zone_lat", "zone_lon", "position",
        F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("prediction"),
        F.col("y").alias("actual"))
    registry.log_metrics(spark, "demand_sequence", long_metrics(regression_summary(pred)), as_of)
    return pred


# Output clipping of each model family's raw prediction.
OUTPUT_CLIP = {
    "surge_predictor": (1.0, 3.5),
    "churn_classifier": (0.0, 1.0),
    "eta_estimator": (1.0, None),
    "demand_forecast": (0.0, None),
}


def clipped_prediction(model_name: str) -> Column:
    """A stored pipeline's prediction within the limits of its model family."""
    low, high = OUTPUT_CLIP.get(model_name, (None, None))
    raw = positive_probability("probability") if model_name == "churn_classifier" else F.col("prediction")
    if low is not None:
        raw = F.greatest(raw, F.lit(low))
    if high is not None:
        raw = F.least(raw, F.lit(high))
    return raw.cast("double")


def score_with_stored_model(spark, features: DataFrame, model_name: str, keep: list[str]) -> DataFrame:
    """Predictions of a stored pipeline, or null predictions when it is missing or fails."""
    try:
        out = PipelineModel.load(registry.model_path(spark, model_name)).transform(features)
        return out.select(*keep, clipped_prediction(model_name).alias("prediction"))
    except Exception:
        log.exception("%s gives no predictions", model_name)
        return features.select(*keep, F.lit(None).cast("double").alias("prediction"))


def batch_model_scoring(spark, source, as_of=T.AS_OF, model_name: str = "eta_estimator", train=eta_model_train) -> DataFrame:
    """Score the ETA training rows with a stored model; where none is stored, ``train`` makes it first.

    Predictions are null if the model fails, or is missing and ``train`` is None.
    """
    from ridelens.plans.eta import eta_training_set
    if train and not registry.is_stored(spark, model_name):
        train(spark, source, as_of).count()
    feats = eta_training_set(spark, as_tables(spark, source), as_of)
    return score_with_stored_model(spark, feats, model_name, ["ride_id"]).withColumn("model", F.lit(model_name))
