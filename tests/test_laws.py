"""Laws of the jobs whose result no single SQL statement states."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from compare import duck_rows
from ridelens.functions import time as T
from ridelens.plans import actions, alerts, detectors, feature_store, quality, snapshots, zones
from ridelens.functions.rules import ALERT_RULES
from ridelens.plans.alerts import fan_out, rules_frame


def test_table_row_counts_match_and_a_missing_table_is_minus_one(spark, mid_dir):
    got = {r.table_name: r.row_count for r in quality.table_row_counts(spark, mid_dir).collect()}
    assert got.pop("vehicles") == -1
    for name, n in got.items():
        _, rows = duck_rows(mid_dir, f"SELECT count(*) FROM {name}")
        assert rows[0][0] == n, name


def test_alert_feed_is_the_union_of_the_detectors(spark, mid_dir):
    feed = detectors.unified_alert_feed(spark, mid_dir).count()
    parts = sum(d(spark, mid_dir).count() for d in (detectors.payment_spike_alerts, detectors.surge_mismatch_alerts,
                                                    detectors.rating_drift_alerts))
    assert feed == parts


def test_throttled_alerts_respect_the_cooldown_and_fan_out_per_channel(spark, mid_dir):
    out = alerts.alert_throttling(spark, mid_dir)
    sent = out.where(F.col("outcome") == "sent").collect()
    cooldown = {r[0]: r[3] for r in ALERT_RULES}
    by_fp = {}
    for r in sent:
        by_fp.setdefault((r.fingerprint, r.alert_type), []).append(r.detected_at)
    for (_, kind), times in by_fp.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            assert b - a >= timedelta(minutes=cooldown[kind])
    channels = {r[0]: len(r[4]) for r in ALERT_RULES}
    rows = fan_out(out.where(F.col("outcome") == "sent"), rules_frame(spark)).count()
    assert rows == sum(channels[r.alert_type] for r in sent)


def test_feature_store_counts_equal_each_family_and_reruns_are_identical(spark, small_dir):
    root = tempfile.mkdtemp(prefix="features-")
    first = {r.family: (r.status, r.row_count) for r in feature_store.feature_store_refresh(spark, small_dir, root=root).collect()}
    second = {r.family: (r.status, r.row_count) for r in feature_store.feature_store_refresh(spark, small_dir, root=root).collect()}
    assert first == second
    for family, job in feature_store.FAMILIES.items():
        assert first[family] == ("success", job(spark, small_dir).count())
        stored = feature_store.stored_features(spark, family, root)
        assert stored.count() == first[family][1]
        ids = [f.name for f in stored.schema.fields if f.name.endswith("_id")]
        assert all(stored.schema[c].dataType.typeName() == "string" for c in ids)


def test_action_upsert_is_idempotent(spark, mid_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="actions-"), "actions")
    end = T.as_utc(T.AS_OF)
    actions.record_actions(spark, mid_dir, table, end - timedelta(hours=12))
    actions.record_actions(spark, mid_dir, table, end)
    once = sorted(tuple(r) for r in actions.read_actions(spark, table).drop("run_key").collect())
    actions.record_actions(spark, mid_dir, table, end - timedelta(hours=12))
    actions.record_actions(spark, mid_dir, table, end)
    again = sorted(tuple(r) for r in actions.read_actions(spark, table).drop("run_key").collect())
    assert once == again
    keys = [(a, b) for a, b, _ in once]
    assert len(keys) == len(set(keys))


def test_snapshot_rerun_replaces_and_read_back_takes_the_newest_valid(spark, mid_dir):
    table = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshots")
    first = snapshots.hourly_feature_snapshot(spark, mid_dir, table=table).count()
    again = snapshots.hourly_feature_snapshot(spark, mid_dir, table=table).count()
    assert first == again == 25
    assert spark.read.parquet(table).count() == 25
    rows = snapshots.feature_snapshot_latest(spark, mid_dir, table=table).collect()
    assert {r.computed_at for r in rows} <= {T.as_utc(T.AS_OF).replace(tzinfo=None)}
    assert all(r.ride_count > 0 for r in rows)


def test_approximate_distinct_passengers_within_ten_percent(spark, mid_dir):
    got = {(r.zone_id, r.day): (r.rides, r.approx_passengers)
           for r in zones.approx_daily_distinct_passengers(spark, mid_dir).collect()}
    _, exact = duck_rows(mid_dir, """
        SELECT w.id, CAST(r.created_at AS DATE), count(*), count(DISTINCT r.passenger_id)
        FROM rides r JOIN drivers d ON d.user_id = r.driver_id JOIN work_areas w ON w.id = d.work_area_id
        GROUP BY 1, 2""")
    assert len(exact) == len(got)
    for zone, day, rides, distinct in exact:
        r, a = got[(zone, day)]
        assert r == rides
        assert abs(a - distinct) <= 0.1 * distinct


def test_approximate_price_ratio_quantiles_are_near_the_exact_rank(spark, mid_dir):
    got = {r.day: r for r in zones.approx_price_ratio_quantiles(spark, mid_dir).collect()}
    _, rows = duck_rows(mid_dir, """
        SELECT CAST(completed_at AS DATE), list_sort(list(CAST(price_final AS DOUBLE) / CAST(price_estimate AS DOUBLE)))
        FROM rides WHERE status = 'COMPLETED' AND price_final >= 0 AND price_estimate > 0 AND completed_at IS NOT NULL
        GROUP BY 1""")
    assert len(rows) == len(got)
    for day, ratios in rows:
        r = got[day]
        n = len(ratios)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ratios) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1


def test_dashboard_blocks_equal_their_own_queries(spark, mid_dir):
    from ridelens.plans import kpis
    dash = kpis.kpi_dashboard(spark, mid_dir).collect()[0]
    glob = kpis.kpi_global_row(spark, mid_dir).collect()[0]
    for name in ("total_rides", "completed", "cancelled", "revenue_total", "avg_fare"):
        assert dash.volumes[name] == glob[name]
    for name in ("total_drivers", "online_now", "avg_driver_rating"):
        assert dash.drivers[name] == glob[name]
    zones_rows = kpis.top_zones_30d(spark, mid_dir).collect()
    assert [z.zone_id for z in dash.top_zones] == [z.zone_id for z in sorted(zones_rows, key=lambda z: z.zone_rank)]
    trend = kpis.daily_trend_7d(spark, mid_dir).count()
    assert len(dash.trend_7_days) == trend


def test_assembled_dashboard_holds_every_alert_and_a_place_per_zone(spark, mid_dir):
    from ridelens.plans import dashboard, detectors
    rows = dashboard.dashboard_assembly(spark, mid_dir).collect()
    assert {r.section for r in rows} | {"alerts"} == {"alerts", "drivers", "surge", "demand"}
    assert sum(r.section == "alerts" for r in rows) == detectors.unified_alert_feed(spark, mid_dir).count()
    places = [r.details for r in rows if r.section == "surge"]
    assert len({p[p.index('"lat"'):] for p in places if '"lat"' in p}) > 1


def test_a_detector_that_fails_while_running_does_not_stop_the_alert_run(spark, mid_dir, monkeypatch):
    as_of = "2025-08-27T08:00:00+00:00"  # a busy hour
    others = sum(d(spark, mid_dir, as_of).count() for d in (detectors.payment_spike_alerts,
                                                            detectors.surge_mismatch_alerts))
    broken = spark.range(1).select(
        F.lit("RATING_DRIFT").alias("alert_type"), F.lit("HIGH").alias("severity"), F.lit("r").alias("affected_entity"),
        F.expr("CAST(concat('not a number ', id) AS DOUBLE)").alias("score"),  # fails while running
        F.lit(2.0).alias("recent_avg"), F.lit(5).alias("recent_count"), F.lit(4.0).alias("historical_avg"))
    monkeypatch.setattr(detectors, "rating_drift_alerts", lambda *a: broken)
    folder = os.path.join(tempfile.mkdtemp(prefix="deliveries-"), "rows")
    row = alerts.detect_and_alert_run(spark, mid_dir, as_of, deliveries=folder).first()
    assert row.processed == others > 0
    assert row.processed == row.sent + row.throttled + row.no_rule
    stored = spark.read.parquet(folder)
    assert stored.select("alert_type", "affected_entity").distinct().count() == row.sent


def test_revenue_backtest_sets_each_forecast_beside_the_revenue_of_its_day(spark, mid_dir):
    from ridelens.plans import forecast
    rows = forecast.revenue_forecast_backtest(spark, mid_dir).collect()
    assert len(rows) == 28
    _, days = duck_rows(mid_dir, """
        SELECT CAST(timezone('Africa/Tunis', completed_at) AS DATE), round(CAST(sum(price_final) AS DOUBLE), 2)
        FROM rides WHERE status = 'COMPLETED' AND price_final >= 0 GROUP BY 1""")
    revenue = dict(days)
    for r in rows:
        assert math.isclose(r.actual_revenue, revenue.get(r.forecast_date, 0.0), abs_tol=0.01)
        assert r.forecast_date >= r.origin.date()
    origin = min(r.origin for r in rows)
    alone = forecast.revenue_forecast_days(spark, mid_dir, origin).collect()
    assert {(r.forecast_date, r.predicted_revenue) for r in rows if r.origin == origin} == \
        {(r.forecast_date, r.predicted_revenue) for r in alone}
