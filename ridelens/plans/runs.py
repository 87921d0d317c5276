"""Model-run bookkeeping: run tables, health checks, promotion gates and reports.

A *run* is one evaluated model version with named metrics, kept in long form
``(run_id, run_name, model, status, start_time, metric, value)``. Runs come from
two places:

* serving evaluations, derived here from the prediction log: every
  (model, variant, version) with known outcomes is one run whose metrics are
  computed from its logged predictions (regression errors, classification
  quality, anomaly rate);
* training runs: the ``runs`` table, and those that the trainers of
  :mod:`ridelens.plans.ml` write below the shared folder.

Health judges what serves the customers, so only production variants. Promotion judges the
newest training run that finished. A threshold on an ensemble's or cross-validation's metric
is applied to the plain metric when only that one is logged.

Everything downstream is a join of the run metrics with a small threshold
table (broadcast) and an aggregate; no run is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.ml import registry
from ridelens.plans.monitoring import prediction_log
from ridelens.sources.tables import as_tables

MODELS = ["demand_forecast", "surge_predictor", "churn_classifier", "eta_estimator", "fraud_detector",
          "route_optimizer"]
REGRESSION = ["demand_forecast", "surge_predictor", "eta_estimator"]
CLASSIFIERS = ["churn_classifier", "fraud_detector"]

# Promotion thresholds, (model, metric, comparison, value), in three sets:
# "tracking" (promotion of a tracked run), "registry" (health of registered models)
# and "trainer" (the trainers' own gate after fitting).
THRESHOLDS = {
    "tracking": [
        ("demand_forecast", "ensemble_mape", "<", 0.08), ("demand_forecast", "ensemble_r2", ">", 0.92),
        ("surge_predictor", "r2", ">", 0.90), ("surge_predictor", "mae", "<", 0.30),
        ("churn_classifier", "cv_accuracy", ">", 0.83), ("churn_classifier", "cv_auc_roc", ">", 0.88),
        ("eta_estimator", "mae_minutes", "<", 3.0),
        ("fraud_detector", "anomaly_rate", "<", 0.02),
        ("route_optimizer", "dispatch_accuracy", ">", 0.85),
    ],
    "registry": [
        ("demand_forecast", "ensemble_r2", ">", 0.92),
        ("surge_predictor", "r2", ">", 0.90), ("surge_predictor", "mae", "<", 0.30),
        ("churn_classifier", "cv_auc_roc", ">", 0.88),
        ("eta_estimator", "mae_minutes", "<", 3.0),
        ("fraud_detector", "anomaly_rate", "<", 0.02),
        ("route_optimizer", "dispatch_accuracy", ">", 0.85),
    ],
    "trainer": [
        ("demand_forecast", "mape", "<", 0.15), ("demand_forecast", "r2", ">", 0.75),
        ("surge_predictor", "r2", ">", 0.75), ("surge_predictor", "mae", "<", 0.60),
        ("churn_classifier", "auc_roc", ">", 0.72), ("churn_classifier", "accuracy", ">", 0.68),
        ("eta_estimator", "mae_minutes", "<", 6.0), ("eta_estimator", "r2", ">", 0.70),
        ("fraud_detector", "precision", ">", 0.60),
        ("route_optimizer", "r2", ">", 0.65),
    ],
}

# Weekly demand retraining gate: the new model passes only with both.
RETRAIN_GATE = [("demand_forecast", "mape", "<=", 0.10), ("demand_forecast", "r2", ">=", 0.90)]

RUN_COLUMNS = ["run_id", "run_name", "model", "status", "start_time", "metric", "value"]


def thresholds_frame(spark: SparkSession, rows) -> DataFrame:
    if isinstance(rows, str):
        rows = THRESHOLDS[rows]
    return spark.createDataFrame(rows, "model string, metric string, op string, threshold double")


def _long(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(*keys, F.explode(pairs).alias("m")).select(*keys, "m.metric", "m.value")


def serving_runs(spark, source, variant: str | None = None) -> DataFrame:
    """One run per logged (model, variant, version), or those of one variant, with metrics from its known outcomes."""
    t = as_tables(spark, source)
    log = prediction_log(t).where(F.col("actual").isNotNull())
    if variant:
        log = log.where(F.col("variant") == variant)
    keys = ["model", "variant", "version"]
    a, p = F.col("actual"), F.col("prediction")
    n = F.count(F.lit(1))
    reg = log.where(F.col("model").isin(REGRESSION)).groupBy(*keys).agg(
        F.min("logged_at").alias("start_time"), n.alias("n"),
        F.avg(F.abs(p - a)).alias("mae"), F.sqrt(F.avg(F.pow(p - a, 2))).alias("rmse"),
        F.when(F.var_pop(a) > 0, 1 - F.sum(F.pow(a - p, 2)) / (F.var_pop(a) * n)).alias("r2"),
        F.avg(F.when(a != 0, F.abs(a - p) / F.abs(a))).alias("mape"))
    reg = (reg.withColumn("ensemble_r2", F.when(F.col("model") == "demand_forecast", F.col("r2")))
           .withColumn("ensemble_mape", F.when(F.col("model") == "demand_forecast", F.col("mape")))
           .withColumn("mae_minutes", F.when(F.col("model") == "eta_estimator", F.col("mae"))))
    reg_long = _long(reg, keys + ["start_time"], ["n", "mae", "rmse", "r2", "mape", "ensemble_r2",
                                                  "ensemble_mape", "mae_minutes"])
    flag = (p >= 0.5).cast("int")
    y = a.cast("int")
    cls = log.where(F.col("model").isin(CLASSIFIERS)).groupBy(*keys).agg(
        F.min("logged_at").alias("start_time"), n.alias("n"),
        F.count(F.when((flag == 1) & (y == 1), 1)).alias("tp"),
        F.count(F.when((flag == 1) & (y == 0), 1)).alias("fp"),
        F.count(F.when((flag == 0) & (y == 1), 1)).alias("fn"),
        F.avg((flag == y).cast("double")).alias("accuracy"),
        F.avg(flag.cast("double")).alias("anomaly_rate"))
    cls = (cls.withColumn("precision", F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
                          .otherwise(0.0))
           .withColumn("recall", F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
                       .otherwise(0.0)))
    cls = cls.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(0.0))
    cls_long = _long(cls, keys + ["start_time"], ["n", "accuracy", "precision", "recall", "f1", "anomaly_rate"])
    runs = reg_long.unionByName(cls_long).where(F.col("value").isNotNull())
    return runs.select(
        F.substring(F.md5(F.concat_ws(":", "model", "variant", "version")), 1, 12).alias("run_id"),
        F.concat_ws("_", "model", "variant", "version").alias("run_name"), "model",
        F.lit("FINISHED").alias("status"), "start_time", "metric", "value")


def training_runs(spark, source) -> DataFrame:
    """Every logged training run, whatever its status; values that diverged to NaN are null."""
    logged = as_tables(spark, source).runs.select(
        "run_id", "run_name", "model", "status", F.col("started_at").alias("start_time"), F.explode_outer("metrics").alias("m"))
    logged = logged.select(*RUN_COLUMNS[:-2], F.col("m.name").alias("metric"), F.nanvl("m.value", F.lit(None)).alias("value"))
    return logged.unionByName(registry.logged_runs(spark).select(*RUN_COLUMNS))


def runs_table(spark, source, include_training: bool = True) -> DataFrame:
    """Serving-evaluation runs plus every training run that the trainers stored."""
    runs = serving_runs(spark, source)
    if include_training:
        runs = runs.unionByName(registry.logged_runs(spark).select(*RUN_COLUMNS))
    return runs


def latest_run_metrics(runs: DataFrame) -> DataFrame:
    """The metrics of each model's newest run (ties by run_id)."""
    heads = runs.select("model", "run_id", "start_time").distinct()
    newest = Window.partitionBy("model").orderBy(F.desc("start_time"), F.desc("run_id"))
    latest = heads.withColumn("__n", F.row_number().over(newest)).where(F.col("__n") == 1).select("model", "run_id")
    return runs.join(latest, ["model", "run_id"])


def check_thresholds(run_metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """One row per (run, threshold): value, comparison and pass; a missing metric fails."""
    runs = run_metrics.select("model", "run_id").distinct()
    wanted = runs.join(F.broadcast(thresholds), "model").withColumn("plain", F.regexp_replace("metric", "^(ensemble|cv)_", ""))
    logged = run_metrics.where(F.col("metric").isNotNull()).groupBy("model", "run_id", "metric").agg(F.max("value").alias("value"))
    plain = logged.withColumnsRenamed({"metric": "plain", "value": "plain_value"})
    j = wanted.join(logged, ["model", "run_id", "metric"], "left").join(plain, ["model", "run_id", "plain"], "left")
    j = j.withColumn("value", F.coalesce("value", "plain_value")).drop("plain", "plain_value")
    v, th, op = F.col("value"), F.col("threshold"), F.col("op")
    passed = (F.when(v.isNull(), False)
              .when(op == "<", v < th).when(op == "<=", v <= th)
              .when(op == ">", v > th).when(op == ">=", v >= th).otherwise(False))
    return j.withColumn("passed", passed)


def model_health_status(spark, source, threshold_set: str = "registry") -> DataFrame:
    """Per model: newest production version checked against thresholds -> healthy, warning, critical or unknown.

    Only thresholds on metrics that serving can measure count; without any the status is unknown.
    """
    runs = serving_runs(spark, source, "production")
    checks = check_thresholds(latest_run_metrics(runs), thresholds_frame(spark, threshold_set)).where(F.col("value").isNotNull())
    per_model = checks.groupBy("model", "run_id").agg(
        F.count(F.lit(1)).alias("n_checks"), F.count(F.when(F.col("passed"), 1)).alias("n_passed"))
    models = spark.createDataFrame([(m,) for m in MODELS], "model string")
    j = models.join(per_model, "model", "left")
    share = F.col("n_passed") / F.col("n_checks")
    status = (F.when(F.col("run_id").isNull(), "unknown").when(share >= 1.0, "healthy")
              .when(share >= 0.5, "warning").otherwise("critical"))
    j = j.withColumn("status", status)
    summary = j.agg(*[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}")
                      for s in ("healthy", "warning", "critical", "unknown")])
    return j.crossJoin(summary).select("model", "run_id", "status", F.coalesce("n_checks", F.lit(0)).alias("n_checks"),
                                       F.coalesce("n_passed", F.lit(0)).alias("n_passed"),
                                       "n_healthy", "n_warning", "n_critical", "n_unknown")


def promotion_gate(spark, source, run_id: str | None = None, threshold_set: str = "tracking") -> DataFrame:
    """Per-metric pass or fail of a training run (default: each model's newest finished one) and the overall decision.

    A metric that the run lacks, or that diverged, fails.
    """
    runs = training_runs(spark, source).where(F.col("status") == "FINISHED")
    chosen = runs.where(F.col("run_id") == run_id) if run_id else latest_run_metrics(runs)
    checks = check_thresholds(chosen, thresholds_frame(spark, threshold_set))
    decision = Window.partitionBy("model", "run_id")
    return checks.select("model", "run_id", "metric", "op", "threshold", "value", "passed",
                         F.min(F.col("passed").cast("int")).over(decision).cast("boolean").alias("promote"))


def run_comparison_report(spark, source, run_ids: list[str] | None = None,
                          metrics: list[str] | None = None) -> DataFrame:
    """Chosen runs side by side, one column per metric, flagged when they are their model's newest.

    Without ``metrics`` there is a column for every metric that any of the runs has.
    """
    runs = runs_table(spark, source)
    if run_ids:
        runs = runs.where(F.col("run_id").isin(run_ids))
    metrics = metrics or sorted(r["metric"] for r in runs.select("metric").distinct().collect())
    wide = runs.groupBy("run_id", "run_name", "model", "start_time").pivot("metric", metrics).agg(F.first("value"))
    latest = latest_run_metrics(runs).select("model", "run_id").distinct().withColumn("is_latest", F.lit(True))
    return wide.join(latest, ["model", "run_id"], "left").withColumn(
        "is_latest", F.coalesce(F.col("is_latest"), F.lit(False)))


def run_metric_split(spark, source, run_id: str | None = None) -> DataFrame:
    """Per run: core metrics and per-feature importances (``feat_imp_<name>``) as two maps."""
    runs = runs_table(spark, source)
    if run_id:
        runs = runs.where(F.col("run_id") == run_id)
    imp = F.col("metric").startswith("feat_imp_")
    core = F.map_from_entries(F.collect_list(F.when(~imp, F.struct("metric", "value"))))
    feats = F.map_from_entries(F.collect_list(F.when(imp, F.struct(
        F.regexp_replace("metric", "^feat_imp_", "").alias("feature"), F.col("value")))))
    return runs.groupBy("run_id", "run_name", "model").agg(core.alias("metrics"), feats.alias("feature_importances"))


def retrain_evaluation_gate(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Retrain the demand model, then pass it only if MAPE <= 10 % and R-squared >= 0.90."""
    from ridelens.plans.ml.models import demand_model_train
    demand_model_train(spark, source, as_of).count()
    rid = registry.run_id_for("demand_forecast", as_of)
    run = registry.logged_runs(spark).where(F.col("run_id") == rid)
    checks = check_thresholds(run, thresholds_frame(spark, RETRAIN_GATE))
    decision = Window.partitionBy("model", "run_id")
    return checks.select("model", "run_id", "metric", "op", "threshold", "value", "passed",
                         F.min(F.col("passed").cast("int")).over(decision).cast("boolean").alias("deploy"))


def best_run_by_metric(spark, source, metric: str = "mae", mode: str = "min") -> DataFrame:
    """Per model, the run with the lowest (``mode='min'``) or highest positive value of ``metric``."""
    runs = runs_table(spark, source).where((F.col("metric") == metric) & (F.col("value") > 0))
    order = F.asc("value") if mode == "min" else F.desc("value")
    best = Window.partitionBy("model").orderBy(order, F.desc("start_time"), "run_id")
    return (runs.withColumn("__n", F.row_number().over(best)).where(F.col("__n") == 1)
            .select("model", "run_id", "run_name", "start_time", "metric", "value"))
