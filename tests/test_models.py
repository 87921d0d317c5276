"""Model work: laws, brute-force checks and held-out bounds on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from ridelens.plans.ml import iforest, models


def _mean_baseline_mae(train: pd.Series, test: pd.Series) -> float:
    return float((test - train.mean()).abs().mean())


def test_revenue_model_beats_half_the_mean_baseline(spark, mid_dir):
    from ridelens.plans.kpis import revenue_day_dow_hour
    pred = models.revenue_model_train(spark, mid_dir).toPandas()
    hours = revenue_day_dow_hour(spark, mid_dir).where("total_revenue >= 0").toPandas()
    train = hours.merge(pred[["day", "hour_of_day"]], how="left", indicator=True).query("_merge == 'left_only'")
    assert 0.12 <= len(pred) / len(hours) <= 0.28
    assert (pred["prediction"] - pred["actual"]).abs().mean() <= \
        0.5 * _mean_baseline_mae(train["total_revenue"], pred["actual"])


def test_isolation_forest_flags_the_contamination_share(spark, mid_dir):
    out = iforest.fraud_isolation_forest(spark, mid_dir).toPandas()
    c = max(out["is_fraud"].mean(), 0.005)
    share = out["is_anomaly"].mean()
    assert abs(share - c) <= 0.002 + 1.0 / len(out)
    assert ((out["anomaly_score"] > 0) & (out["anomaly_score"] < 1)).all()
    if out["is_fraud"].nunique() == 2:
        by = out.groupby("is_fraud")["anomaly_score"].mean()
        assert by[1] > by[0]


def test_isolation_forest_scores_every_ride_once(spark, small_dir, monkeypatch):
    plain, seen = iforest.score_forest, spark.sparkContext.accumulator(0)

    def counted(*args):
        def count(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch
        scores = plain(*args)
        return scores.mapInPandas(count, scores.schema)

    monkeypatch.setattr(iforest, "score_forest", counted)
    out = iforest.fraud_isolation_forest(spark, small_dir, n_trees=20)
    assert len(out.collect()) == seen.value > 0


def test_small_rows_reach_a_forest_in_enough_partitions(spark):
    """Made-up rows that would fit into one partition, but take long in 500 trees."""
    rows = spark.range(4 * models.FOREST_ROWS).coalesce(1)
    spread = models._over_all_cores(rows)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread.collect()) == list(range(4 * models.FOREST_ROWS))
    assert models._over_all_cores(spark.range(50).coalesce(1)).rdd.getNumPartitions() == 1


def test_positive_probability_of_a_model_that_only_saw_label_zero_is_zero(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    rows = [(float(i), float(i % 3), 0) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    model = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"),
                             RandomForestClassifier(labelCol="label", numTrees=3, seed=1)]).fit(df)
    got = model.transform(df).select(models.positive_probability("probability").alias("p")).collect()
    assert all(r.p == 0.0 for r in got)


def test_run_report_has_every_run_and_metric(spark, small_dir):
    from ridelens.plans import runs
    from ridelens.plans.ml import registry
    rid = registry.log_metrics(spark, "dispatch_policy", registry.metrics_frame(spark, {"dispatch_accuracy": 0.75}), "2024-01-01", "report")
    every = {(r.run_id, r.metric): r.value for r in runs.runs_table(spark, small_dir).collect()}
    report = {r.run_id: r for r in runs.run_comparison_report(spark, small_dir).collect()}
    assert report[rid].dispatch_accuracy == 0.75
    assert all(report[run][metric] == pytest.approx(value) for (run, metric), value in every.items())
