"""Stored models in use: scores of all entities, the weekly retraining, and the gates that judge runs."""

import datetime as dt
import threading

import pytest

from ridelens.plans import retrain, runs
from ridelens.plans.ml import models, registry
from ridelens.plans.ml.models import long_metrics, regression_summary
from ridelens.sources.tables import Tables

TARGETS = {"surge_predictor": ("target", 1.02), "eta_estimator": ("duration_min", 0.5), "route_optimizer": ("dispatch_score", 0.7)}


def test_models_are_trained_while_the_features_are_rebuilt(spark, monkeypatch):
    training = threading.Event()

    def refresh(session, *_):
        status = "success" if training.wait(60) else "failed"
        return session.createDataFrame([("demand", status)], "family string, status string")

    def quick(session, *_):
        training.set()
        return session.range(1)

    monkeypatch.setattr(retrain, "feature_store_refresh", refresh)
    report = retrain.weekly_retrain_all(spark, None, trainers={"made_up_model": quick}).collect()
    assert [(r.model, r.training, r.feature_families_ok) for r in report] == [("made_up_model", "trained", 1)]


def test_weekly_report_has_a_row_per_model_even_if_one_fails(spark, small_dir):
    def quick(session, source, as_of):
        made_up = session.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "prediction double, actual double")
        registry.log_metrics(session, "surge_predictor", long_metrics(regression_summary(made_up)), as_of)
        return made_up

    def broken(*_):
        raise ValueError("no data")

    report = {r.model: r for r in retrain.weekly_retrain_all(spark, small_dir, trainers={"surge_predictor": quick, "eta_estimator": broken}).collect()}
    assert (report["surge_predictor"].training, report["surge_predictor"].promote) == ("trained", True)
    assert (report["eta_estimator"].training, report["eta_estimator"].promote) == ("failed", False)


def test_gates_judge_production_and_the_newest_finished_run(spark):
    """Newer shadow predictions, a failed run and an older run change nothing. All rows are made up."""
    day = lambda n: dt.datetime(2030, 8, n)
    log = [("surge_predictor", variant, version, i, 1.0 + i % 5 + off, 1.0 + i % 5, 5.0, day(n))
           for variant, version, off, n in (("production", "v1", 0.0, 1), ("shadow", "v2", 9.0, 2)) for i in range(40)]
    metrics = lambda r2, mae: [("r2", r2), ("mae", mae), ("feat_imp_hour", 0.5)]
    logged = [("r1", "surge_predictor", "old", "FINISHED", day(1), metrics(0.1, 5.0)), ("r2", "surge_predictor", "new", "FINISHED", day(3), metrics(0.95, 0.1)),
              ("r3", "surge_predictor", "stopped", "FAILED", day(4), metrics(0.2, 9.0)), ("r4", "eta_estimator", None, "FINISHED", day(4), [("mae_minutes", float("nan"))])]
    tables = Tables.from_frames(spark, {
        "prediction_log": spark.createDataFrame(log, "model string, variant string, version string, seq long, prediction double, actual double, latency_ms double, logged_at timestamp"),
        "runs": spark.createDataFrame(logged, "run_id string, model string, run_name string, status string, started_at timestamp, metrics array<struct<name string, value double>>")})
    health = {r.model: r.status for r in runs.model_health_status(spark, tables).collect()}
    assert health["surge_predictor"] == "healthy" and health["route_optimizer"] == "unknown"
    gate = {(r.run_id, r.metric): r.passed for r in runs.promotion_gate(spark, tables).where("run_id like 'r_'").collect()}
    assert gate == {("r2", "r2"): True, ("r2", "mae"): True, ("r4", "mae_minutes"): False}
