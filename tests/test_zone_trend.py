"""The forecast per pickup cell: its rows, its error on the given rides, and a planted change of trend."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from ridelens.plans.ml.zone_trend import forecast_counts, zone_trend_forecast
from ridelens.sources.tables import Tables


def test_every_cell_has_a_week_held_out_and_a_week_ahead(spark, mid_dir):
    rows = zone_trend_forecast(spark, mid_dir).collect()
    cells = {(r.zone_lat, r.zone_lon) for r in rows}
    assert len(cells) > 10 and len(rows) == 14 * len(cells)
    assert {r.day for r in rows if r.kind == "holdout"} == {date(2025, 8, 25) + timedelta(days=i) for i in range(7)}
    assert all((r.actual is None) == (r.kind == "forecast") and r.prediction >= 0 for r in rows)
    rides = Tables(spark, mid_dir).rides.where((F.col("created_at") >= "2025-08-25") & (F.col("created_at") < "2025-09-01"))
    assert 0 <= rides.count() - sum(r.actual or 0 for r in rows) <= 3  # cells without a ride in training


def test_error_stays_near_or_below_that_of_the_mean(spark, mid_dir):
    held = zone_trend_forecast(spark, mid_dir).where("kind = 'holdout'").toPandas()
    end = datetime(2025, 8, 25, tzinfo=timezone.utc)
    trained = Tables(spark, mid_dir).rides.where(F.col("created_at").between(F.lit(end - timedelta(days=83)), F.lit(end)))
    means = trained.groupBy((0.05 * F.floor(F.col("pickup_lat") / 0.05)).alias("zone_lat"),
                            (0.05 * F.floor(F.col("pickup_lon") / 0.05)).alias("zone_lon")).agg(
        (F.count(F.lit(1)) / 83).alias("mean")).toPandas()
    both = held.assign(key=held.zone_lat.round(3).astype(str) + held.zone_lon.round(3).astype(str)).merge(
        means.assign(key=means.zone_lat.round(3).astype(str) + means.zone_lon.round(3).astype(str))[["key", "mean"]], on="key")
    assert len(both) == len(held)
    assert (both.prediction - both.actual).abs().mean() <= 1.2 * (both["mean"] - both.actual).abs().mean()


def test_follows_a_trend_that_turned():
    rng, days = np.random.default_rng(5), np.arange(90)
    for doubling in (41, 14):
        shape = 2.0 ** (np.minimum(days, 83 - days) / doubling)
        counts = rng.poisson(30 * shape / shape[:83].mean(), (20, 90))
        model = np.array([forecast_counts(c[:83], 7) for c in counts])
        straight = np.array([np.polyval(np.polyfit(days[:83], c[:83], 1), days[83:]) for c in counts])
        error = np.abs(model - counts[:, 83:]).mean()
        assert error <= 0.75 * np.abs(counts[:, :83].mean(1)[:, None] - counts[:, 83:]).mean()
        assert error < np.abs(straight - counts[:, 83:]).mean()


def test_one_ride_and_no_rides(spark, mid_dir):
    assert np.all(forecast_counts(np.eye(83)[40], 14) < 0.1)
    empty = Tables.from_frames(spark, {"rides": Tables(spark, mid_dir).rides.where("false")})
    assert zone_trend_forecast(spark, empty).count() == 0
