"""Boosted trees on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ridelens.plans.ml import models


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3)).round(3)
    y = np.where(x[:, 0] > 0.5, 4.0, 1.0) + x[:, 1] * 2 + rng.normal(0, 0.05, 3000)
    data = [(i, float(a), float(b), None if i % 50 == 0 else float(c), float(t), i % 10 == 0) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "id long, a double, b double, c double, y double, is_val boolean").repartition(3).checkpoint()


def test_trees_follow_the_label_and_survive_storage(spark, rows, tmp_path):
    model = models._fit_gbt(rows, ["a", "b", "c"], "y", maxIter=60, maxDepth=3, subsamplingRate=0.8)
    model.write().overwrite().save(f"{tmp_path}/model")
    found = model.transform(rows).select("id", "prediction", "y").toPandas().sort_values("id")
    again = PipelineModel.load(f"{tmp_path}/model").transform(rows).toPandas().sort_values("id")
    assert (found["prediction"] - found["y"]).abs().mean() < 0.07
    assert found["prediction"].tolist() == again["prediction"].tolist()
