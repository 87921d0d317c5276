"""The learned dispatch policy and the estimated value of policies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridelens.plans.ml import fqi
from ridelens.session import materialize

SCHEMA = "position long, state array<double>, action int, reward double, next_state array<double>, done boolean"


def test_finds_the_best_policy_and_its_value(spark):
    """Made-up offers: dispatching earns 2x - 1 and was mostly recorded for large x, so it pays from x = 0.5 on."""
    rng = np.random.default_rng(3)
    x = rng.random(4001)
    action = (rng.random(4000) < 0.1 + 0.8 * x[:-1]).astype(int)
    reward = np.where(action == 1, 2 * x[:-1] - 1 + rng.normal(0, 0.1, 4000), 0.0)
    rows = [(i, [float(x[i])], int(action[i]), float(reward[i]), [float(x[i + 1])], i == 3999) for i in range(4000)]
    tr = materialize(spark.createDataFrame(rows, SCHEMA))
    tr = fqi.with_greedy_action(fqi.learn_policy(tr, iterations=2), tr)
    got = {r.policy: r for r in fqi.policy_values(tr, {
        "always": F.lit(1), "best": (F.col("state")[0] > 0.5).cast("int"), "learned": F.col("greedy")}).collect()}
    assert got["logged"].value == pytest.approx(reward.mean())
    assert got["always"].value == pytest.approx(0, abs=0.03)
    assert got["best"].value == pytest.approx(0.25, abs=0.03) and got["best"].value > got["logged"].value
    assert got["learned"].value == pytest.approx(0.25, abs=0.05)


def _with_distance(tr):
    return tr.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(1 + F.greatest(F.lit(0.0), 1 - F.col("state")[0] / 10)).alias("always"))
