"""Properties of the building blocks, on small hand-made rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from ridelens.functions.rules import ALERT_RULES
from ridelens.operators.windows import trailing_count
from ridelens.plans.alerts import rules_frame, throttle

T0 = datetime(2025, 8, 1, tzinfo=timezone.utc)


def test_trailing_count_matches_brute_force_with_ties_and_null_keys(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        key = rnd.choice(["a", "b", "hot", "hot", "hot", None])
        ts = T0 + timedelta(minutes=rnd.randrange(0, 600, 5))  # coarse grid: many equal times
        rows.append((f"r{i}", key, ts))
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp")
    got = {r.id: r.n for r in trailing_count(df, "k", "ts", "n").collect()}
    for rid, key, ts in rows:
        want = sum(1 for _, k2, t2 in rows if k2 == key and ts - timedelta(hours=1) <= t2 <= ts)
        assert got[rid] == want, (rid, key)


def test_cooldown_sends_only_after_the_last_sent_alert(spark):
    # Made-up alerts of one entity at 0, 5, 16, 20 and 31 minutes; cooldown 15 minutes.
    minutes = [0, 5, 16, 20, 31]
    alerts = spark.createDataFrame(
        [("PAYMENT_SPIKE", "HIGH", "p1", 0.9, T0 + timedelta(minutes=m)) for m in minutes],
        "alert_type string, severity string, affected_entity string, score double, detected_at timestamp")
    out = {r.detected_at.replace(tzinfo=None): r.outcome for r in throttle(alerts, rules_frame(spark)).collect()}
    got = [out[(T0 + timedelta(minutes=m)).replace(tzinfo=None)] for m in minutes]
    assert got == ["sent", "throttled", "sent", "throttled", "sent"]
    assert ALERT_RULES[0][0] == "PAYMENT_SPIKE" and ALERT_RULES[0][3] == 15


def test_balanced_rolling_mean_matches_the_window_version(spark):
    from ridelens.operators.windows import rolling_mean_rows, rolling_mean_rows_balanced
    rnd = random.Random(11)
    rows = [(f"r{i:04d}", rnd.choice(["hot"] * 8 + ["a", "b"]), T0 + timedelta(seconds=rnd.randrange(0, 5000)),
             None if rnd.random() < 0.2 else round(rnd.uniform(1, 3.5), 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "id string, cell string, ts timestamp, v double")
    want = {r.id: (r.m4, r.m12) for r in df.select(
        "id", rolling_mean_rows("v", ["cell"], ["ts", "id"], 4).alias("m4"),
        rolling_mean_rows("v", ["cell"], ["ts", "id"], 12).alias("m12")).collect()}
    got = rolling_mean_rows_balanced(df, "v", ["cell"], ["ts", "id"], {"m4": 4, "m12": 12}, block_rows=50)
    got = {r.id: (r.m4, r.m12) for r in got.collect()}
    assert set(got) == set(want)
    for k, (a4, a12) in want.items():
        b4, b12 = got[k]
        for a, b in ((a4, b4), (a12, b12)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12), (k, a, b)


def test_positions_are_complete_whatever_columns_are_read(spark):
    from ridelens.operators.ranks import prefix_sum
    rows = spark.range(400_000).select("id", (F.xxhash64("id") % 1000).alias("k"), F.lit(1).alias("one"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    placed = prefix_sum(rows, "one", ["k", "id"], out="position", num_partitions=40)
    got = placed.agg(F.min("position"), F.max("position"), F.countDistinct("position"), F.count("payload")).first()
    assert tuple(got) == (0, 399_999, 400_000, 400_000)


def test_distributed_quantiles_equal_the_exact_percentile(spark):
    from ridelens.operators.quantiles import column_quantiles, grouped_quantiles
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "hot", "hot"]), None if rnd.random() < 0.1 else float(rnd.randint(0, 40)),
             rnd.gauss(0, 1)) for _ in range(700)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    want = df.agg(F.percentile("x", 0.95).alias("x95"), F.percentile("y", 0.5).alias("y50"),
                  F.percentile("y", 0.0).alias("y0"), F.percentile("x", 1.0).alias("x100")).first()
    req = {"x95": ("x", 0.95), "y50": ("y", 0.5), "y0": ("y", 0.0), "x100": ("x", 1.0)}
    got = column_quantiles(df, req).first()
    for name in ("x95", "y50", "y0", "x100"):
        assert math.isclose(got[name], want[name], rel_tol=1e-12, abs_tol=1e-12), name
    per = {r.k: r for r in df.groupBy("k").agg(F.percentile("y", 0.99).alias("p99"),
                                               F.median("x").alias("p50")).collect()}
    for r in grouped_quantiles(df, "y", ["k"], {"p99": 0.99}).collect():
        assert math.isclose(r.p99, per[r.k].p99, rel_tol=1e-12)
    for r in grouped_quantiles(df, "x", ["k"], {"p50": 0.5}).collect():
        assert math.isclose(r.p50, per[r.k].p50, rel_tol=1e-12)
    empty = column_quantiles(df.where("x > 1000"), {"m": ("x", 0.5)}).collect()
    assert len(empty) == 1 and empty[0].m is None
