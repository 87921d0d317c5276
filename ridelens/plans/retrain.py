"""Weekly retraining: rebuild features, retrain every model family, gate and report.

Each family is trained on its own training set (each a Spark job over the raw
tables) and logs its run; one failing family is reported and does not stop the
others. The report is built from the stored runs: one row per model with its
run, whether its trainer's gate passed, and its metrics as a map.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.feature_store import feature_store_refresh
from ridelens.plans.ml import registry
from ridelens.plans.runs import check_thresholds, thresholds_frame
from ridelens.session import materialize


def _trainers() -> dict:
    from ridelens.plans.ml import iforest, models
    return {
        "demand_forecast": models.demand_model_train,
        "surge_predictor": partial(models.surge_model_train, stop_early=True),
        "churn_classifier": models.churn_classifier_train,
        "eta_estimator": models.eta_model_train,
        "fraud_detector": iforest.fraud_isolation_forest,
        "route_optimizer": partial(models.dispatch_score_model_train, stop_early=True),
    }


def weekly_retrain_all(spark, source, as_of=T.AS_OF, threshold_set: str = "trainer", trainers: dict | None = None) -> DataFrame:
    """Features and all trainers side by side, then a consolidated gate report (one row per model)."""
    from ridelens.plans.ml.scoring import side_by_side
    trainers = _trainers() if trainers is None else trainers
    with ThreadPoolExecutor(1) as pool:  # no trainer reads the stored features
        refreshed = pool.submit(feature_store_refresh, spark, source, as_of)
        rows = side_by_side({model: lambda train=train: train(spark, source, as_of).count() for model, train in trainers.items()})
    features = materialize(refreshed.result().agg(
        F.count(F.when(F.col("status") == "success", 1)).alias("feature_families_ok")))
    trained = [(model, "failed" if n is None else "trained", None if n is None else registry.run_id_for(model, as_of)) for model, n in rows.items()]
    status = spark.createDataFrame(trained, "model string, training string, run_id string")
    runs = registry.logged_runs(spark).join(status.select("model", "run_id"), ["model", "run_id"])
    checks = check_thresholds(runs, thresholds_frame(spark, threshold_set))
    gate = checks.groupBy("model", "run_id").agg(
        F.min(F.col("passed").cast("int")).cast("boolean").alias("gate_passed"),
        F.collect_list(F.when(~F.col("passed"), F.col("metric"))).alias("failed_metrics"))
    metrics = runs.groupBy("model", "run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics"))
    return (status.join(gate, ["model", "run_id"], "left").join(metrics, ["model", "run_id"], "left")
            .crossJoin(features)
            .withColumn("promote", F.coalesce(F.col("gate_passed"), F.lit(False)))
            .select("model", "training", "run_id", "gate_passed", "failed_metrics", "promote", "metrics",
                    "feature_families_ok"))
