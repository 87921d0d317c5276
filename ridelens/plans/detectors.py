"""Alert detectors: payment spikes, surge mismatches, rating drift, and their union."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.operators.stats import with_global_stats
from ridelens.session import materialize
from ridelens.sources.tables import as_tables

LOG = logging.getLogger(__name__)

ALERT_COLUMNS = ["alert_type", "severity", "affected_entity", "score", "detected_at", "description"]


def payment_spike_alerts(spark, source, as_of=T.AS_OF, threshold_z: float = 3.5) -> DataFrame:
    """Passengers whose last-hour ride count or spend is an outlier among busy passengers."""
    t = as_tables(spark, source)
    r = (t.rides.where(T.in_window("created_at", as_of, hours=1) & F.col("price_final").isNotNull())
         .join(t.passengers.select(F.col("user_id").alias("passenger_id")), "passenger_id"))
    per = r.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("rides_last_hour"),
        F.sum(F.col("price_final").cast("double")).alias("total_spend"))
    cand = per.where((F.col("rides_last_hour") >= 3) | (F.col("total_spend") > 500))
    s = with_global_stats(cand, [F.avg("rides_last_hour").alias("__mr"), F.stddev_samp("rides_last_hour").alias("__sr"),
                                 F.avg("total_spend").alias("__ms"), F.stddev_samp("total_spend").alias("__ss")])
    s = (s.withColumn("z_rides", (F.col("rides_last_hour") - F.col("__mr")) / (F.col("__sr") + 1e-8))
         .withColumn("z_spend", (F.col("total_spend") - F.col("__ms")) / (F.col("__ss") + 1e-8)))
    flagged = s.where((F.abs("z_rides") > threshold_z) | (F.col("z_spend") > threshold_z))
    score = F.least(F.lit(1.0), F.greatest(F.abs("z_rides"), F.col("z_spend")) / 10.0)
    return (flagged.withColumn("score", score).select(
        F.col("passenger_id").alias("affected_entity"), F.lit("PAYMENT_SPIKE").alias("alert_type"),
        F.when(F.col("score") > 0.7, "HIGH").otherwise("MEDIUM").alias("severity"),
        "score", "rides_last_hour", "total_spend", "z_rides", "z_spend"))


def surge_mismatch_alerts(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Rides of the last two hours whose price ratio disagrees with the declared surge."""
    t = as_tables(spark, source)
    r = t.rides.where(T.in_window("created_at", as_of, hours=2) & (F.col("price_estimate") > 0)
                      & F.col("price_final").isNotNull())
    ratio = F.col("price_final").cast("double") / F.col("price_estimate").cast("double")
    s = r.select(F.col("id").alias("affected_entity"), ratio.alias("actual_ratio"), "surge_multiplier")
    s = s.withColumn("delta", F.abs(F.col("actual_ratio") - F.coalesce(F.col("surge_multiplier"), F.lit(1.0))))
    return s.where(F.col("delta") > 0.5).select(
        "affected_entity", F.lit("SURGE_MISMATCH").alias("alert_type"),
        F.when(F.col("delta") > 1, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.least(F.lit(1.0), F.col("delta") / 2.0).alias("score"),
        "actual_ratio", "surge_multiplier", "delta")


def rating_drift_alerts(spark, source, as_of=T.AS_OF, min_ratings: int = 5,
                        max_drift: float = 0.5) -> DataFrame:
    """Drivers whose last-seven-day mean rating drifts from their profile rating."""
    t = as_tables(spark, source)
    rides = t.rides.where(T.in_window("completed_at", as_of, days=7)).select(
        F.col("id").alias("ride_id"), "driver_id")
    recent = (t.ride_ratings.where(F.col("driver_rating").isNotNull()).join(rides, "ride_id")
              .groupBy("driver_id").agg(F.avg("driver_rating").alias("recent_avg"),
                                        F.count(F.lit(1)).alias("recent_count")))
    d = t.drivers.select(F.col("user_id").alias("driver_id"), F.col("rating_average").alias("historical_avg"))
    j = recent.join(d, "driver_id").withColumn("drift", F.abs(F.col("recent_avg") - F.col("historical_avg")))
    flagged = j.where((F.col("recent_count") >= min_ratings) & (F.col("drift") > max_drift))
    return flagged.select(
        F.col("driver_id").alias("affected_entity"), F.lit("RATING_DRIFT").alias("alert_type"),
        F.when(F.col("drift") < 1, "MEDIUM").otherwise("HIGH").alias("severity"),
        F.least(F.lit(1.0), F.col("drift") / 2.0).alias("score"),
        "recent_avg", "recent_count", "historical_avg", "drift")


def _as_alerts(df: DataFrame, as_of, description) -> DataFrame:
    return df.select("alert_type", "severity", "affected_entity", "score",
                     T.lit_ts(as_of).alias("detected_at"), description.alias("description"))


def detector_alerts(spark, source, as_of=T.AS_OF) -> list[DataFrame]:
    """Each detector's alerts in the common schema; one that fails is logged and left out.

    Each detector runs and is stored by itself, so a failure while running can't stop the others.
    """
    builders = [
        (payment_spike_alerts, lambda: F.format_string(
            "Passenger %s: %d rides and %.2f spent in the last hour", F.col("affected_entity"),
            F.col("rides_last_hour"), F.col("total_spend"))),
        (surge_mismatch_alerts, lambda: F.format_string(
            "Ride %s charged %.2fx the estimate against a declared surge of %.2f", F.col("affected_entity"),
            F.col("actual_ratio"), F.coalesce(F.col("surge_multiplier"), F.lit(1.0)))),
        (rating_drift_alerts, lambda: F.format_string(
            "Driver %s: recent rating %.2f over %d ratings against profile %.2f", F.col("affected_entity"),
            F.col("recent_avg"), F.col("recent_count"), F.col("historical_avg"))),
    ]
    out = []
    for build, describe in builders:
        try:
            out.append(materialize(_as_alerts(build(spark, source, as_of), as_of, describe())))
        except Exception:
            LOG.exception("detector %s failed", build)
    return out


def unified_alert_feed(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Alerts of all detectors in one schema, highest score first."""
    parts = detector_alerts(spark, source, as_of)
    if not parts:
        return spark.createDataFrame([], "alert_type string, severity string, affected_entity string, "
                                         "score double, detected_at timestamp, description string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(F.desc("score"), "alert_type", "affected_entity")


# Reference SQL (DuckDB dialect, reference time 2025-09-01 00:00 UTC).

SURGE_MISMATCH_ALERTS_SQL = """
WITH r AS (
  SELECT id, CAST(price_final AS DOUBLE) / CAST(price_estimate AS DOUBLE) AS actual_ratio, surge_multiplier
  FROM rides
  WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 2 HOUR
    AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
    AND price_estimate > 0 AND price_final IS NOT NULL
), d AS (SELECT *, abs(actual_ratio - coalesce(surge_multiplier, 1.0)) AS delta FROM r)
SELECT id AS affected_entity, 'SURGE_MISMATCH' AS alert_type,
       CASE WHEN delta > 1 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
       least(1.0, delta / 2.0) AS score, actual_ratio, surge_multiplier, delta
FROM d WHERE delta > 0.5
"""

RATING_DRIFT_ALERTS_SQL = """
WITH recent AS (
  SELECT r.driver_id, avg(g.driver_rating) AS recent_avg, count(*) AS recent_count
  FROM ride_ratings g JOIN rides r ON r.id = g.ride_id
  WHERE g.driver_rating IS NOT NULL
    AND r.completed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY
    AND r.completed_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
  GROUP BY r.driver_id
), j AS (
  SELECT recent.*, d.rating_average AS historical_avg, abs(recent_avg - d.rating_average) AS drift
  FROM recent JOIN drivers d ON d.user_id = recent.driver_id
)
SELECT driver_id AS affected_entity, 'RATING_DRIFT' AS alert_type,
       CASE WHEN drift < 1 THEN 'MEDIUM' ELSE 'HIGH' END AS severity,
       least(1.0, drift / 2.0) AS score, recent_avg, recent_count, historical_avg, drift
FROM j WHERE recent_count >= 5 AND drift > 0.5
"""

PAYMENT_SPIKE_ALERTS_SQL = """
WITH per AS (
  SELECT r.passenger_id, count(*) AS rides_last_hour, sum(CAST(r.price_final AS DOUBLE)) AS total_spend
  FROM rides r JOIN passengers p ON p.user_id = r.passenger_id
  WHERE r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 1 HOUR
    AND r.created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' AND r.price_final IS NOT NULL
  GROUP BY r.passenger_id
), cand AS (SELECT * FROM per WHERE rides_last_hour >= 3 OR total_spend > 500),
z AS (
  SELECT *, (rides_last_hour - avg(rides_last_hour) OVER ()) / (stddev_samp(rides_last_hour) OVER () + 1e-8) AS z_rides,
            (total_spend - avg(total_spend) OVER ()) / (stddev_samp(total_spend) OVER () + 1e-8) AS z_spend
  FROM cand
), f AS (
  SELECT *, least(1.0, greatest(abs(z_rides), z_spend) / 10.0) AS score FROM z
  WHERE abs(z_rides) > 3.5 OR z_spend > 3.5
)
SELECT passenger_id AS affected_entity, 'PAYMENT_SPIKE' AS alert_type,
       CASE WHEN score > 0.7 THEN 'HIGH' ELSE 'MEDIUM' END AS severity, score,
       rides_last_hour, total_spend, z_rides, z_spend
FROM f
"""
