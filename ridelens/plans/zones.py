"""Zone intelligence over driver work areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.sources.tables import as_tables


def _areas(t) -> DataFrame:
    # work_areas is a fixed list of service zones
    return F.broadcast(t.work_areas.select(F.col("id").alias("work_area_id"), F.col("ville").alias("zone")))


def zone_growth_coverage(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Per work area: 30-day ride stats, week-over-week growth and driver coverage."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("created_at") >= T.ago(as_of, days=30)) & F.col("trip_started_at").isNotNull())
    drivers = t.drivers.select(F.col("user_id").alias("driver_id"), "work_area_id")
    j = r.join(drivers, "driver_id").join(_areas(t), "work_area_id")
    c7 = F.col("created_at") >= T.ago(as_of, days=7)
    p7 = (F.col("created_at") >= T.ago(as_of, days=14)) & (F.col("created_at") < T.ago(as_of, days=7))
    stats = j.groupBy(F.col("work_area_id").alias("zone_id"), "zone").agg(
        F.count(F.lit(1)).alias("total_rides_30d"),
        F.count(F.when(c7, 1)).alias("rides_7d"),
        F.count(F.when(p7, 1)).alias("rides_prev_7d"),
        F.round(F.sum(F.coalesce(F.col("price_final"), F.lit(0))), 2).cast("double").alias("revenue_total"),
        F.countDistinct("driver_id").alias("unique_drivers"),
        F.countDistinct("passenger_id").alias("unique_passengers"))
    st = F.col("availability_status")
    cover = (t.drivers.where(F.col("deleted_at").isNull() & (st != "setup_required"))
             .join(_areas(t), "work_area_id").groupBy("zone").agg(
                 F.count(F.when(st == "online", 1)).alias("drivers_online"),
                 F.count(F.when(st == "on_trip", 1)).alias("drivers_on_trip")))
    z = stats.join(cover, "zone", "left").na.fill(0, ["drivers_online", "drivers_on_trip"])
    growth = F.when(F.col("rides_prev_7d") == 0, F.lit(0.0)).otherwise(
        F.bround(100.0 * (F.col("rides_7d") - F.col("rides_prev_7d")) / F.col("rides_prev_7d"), 1))
    z = z.withColumn("growth_pct", growth)
    active = F.col("drivers_online") + F.col("drivers_on_trip")
    ratio = F.when(active == 0, F.lit(0.0)).otherwise(F.round(F.col("rides_7d") / active, 2))
    z = z.withColumn("demand_coverage_ratio", ratio)
    status = (F.when(active == 0, "no_supply").when(F.col("demand_coverage_ratio") > 2, "under_served")
              .when(F.col("demand_coverage_ratio") < 0.3, "over_served").otherwise("balanced"))
    trend = F.when(F.col("growth_pct") > 15, "growing").when(F.col("growth_pct") < -15, "declining").otherwise("stable")
    return z.select("zone_id", "zone", "total_rides_30d", "rides_7d", "rides_prev_7d", "growth_pct",
                    trend.alias("trend"), "revenue_total", "unique_drivers", "unique_passengers",
                    F.col("drivers_online").cast("long").alias("drivers_online"),
                    F.col("drivers_on_trip").cast("long").alias("drivers_on_trip"),
                    "demand_coverage_ratio", status.alias("coverage_status"))


def zone_hour_heatmap(spark, source, as_of=T.AS_OF, tz: str = T.LOCAL_TZ) -> DataFrame:
    """Completed rides of the last 30 days per zone name and local hour."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("status") == "COMPLETED") & (F.col("created_at") >= T.ago(as_of, days=30)))
    drivers = t.drivers.select(F.col("user_id").alias("driver_id"), "work_area_id")
    j = r.join(drivers, "driver_id").join(_areas(t), "work_area_id")
    return j.groupBy("zone", T.local_hour("created_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("ride_count"))


def approx_daily_distinct_passengers(spark, source, relative_sd: float = 0.01) -> DataFrame:
    """Exact rides and HyperLogLog++ distinct passengers per work area and UTC day."""
    t = as_tables(spark, source)
    drivers = t.drivers.select(F.col("user_id").alias("driver_id"), "work_area_id")
    j = t.rides.join(drivers, "driver_id").join(_areas(t), "work_area_id")
    return j.groupBy(F.col("work_area_id").alias("zone_id"), T.utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.approx_count_distinct("passenger_id", relative_sd).alias("approx_passengers"))


def approx_price_ratio_quantiles(spark, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p95 and p99 of the charged-to-estimate ratio per UTC day."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("status") == "COMPLETED") & (F.col("price_final") >= 0)
                      & (F.col("price_estimate") > 0) & F.col("completed_at").isNotNull())
    ratio = F.col("price_final").cast("double") / F.col("price_estimate").cast("double")
    q = F.percentile_approx(ratio, [0.5, 0.95, 0.99], accuracy)
    agg = r.groupBy(T.utc_date("completed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


# Reference SQL (DuckDB dialect, reference time 2025-09-01 00:00 UTC).

ZONE_HOUR_HEATMAP_SQL = """
SELECT w.ville AS zone, CAST(hour(timezone('Africa/Tunis', r.created_at)) AS INTEGER) AS hour,
       count(*) AS ride_count
FROM rides r JOIN drivers d ON d.user_id = r.driver_id JOIN work_areas w ON w.id = d.work_area_id
WHERE r.status = 'COMPLETED' AND r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2
"""

ZONE_GROWTH_COVERAGE_SQL = """
WITH j AS (
  SELECT r.*, w.id AS zone_id, w.ville AS zone
  FROM rides r JOIN drivers d ON d.user_id = r.driver_id JOIN work_areas w ON w.id = d.work_area_id
  WHERE r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY AND r.trip_started_at IS NOT NULL
), s AS (
  SELECT zone_id, zone, count(*) AS total_rides_30d,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS rides_7d,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 14 DAY
                          AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS rides_prev_7d,
         CAST(round(sum(coalesce(price_final, 0)), 2) AS DOUBLE) AS revenue_total,
         count(DISTINCT driver_id) AS unique_drivers, count(DISTINCT passenger_id) AS unique_passengers
  FROM j GROUP BY zone_id, zone
), c AS (
  SELECT w.ville AS zone, count(*) FILTER (WHERE d.availability_status = 'online') AS drivers_online,
         count(*) FILTER (WHERE d.availability_status = 'on_trip') AS drivers_on_trip
  FROM drivers d JOIN work_areas w ON w.id = d.work_area_id
  WHERE d.deleted_at IS NULL AND d.availability_status <> 'setup_required'
  GROUP BY w.ville
), z AS (
  SELECT s.*, coalesce(c.drivers_online, 0) AS drivers_online, coalesce(c.drivers_on_trip, 0) AS drivers_on_trip,
         CASE WHEN rides_prev_7d = 0 THEN 0.0
              ELSE round_even(100.0 * (rides_7d - rides_prev_7d) / rides_prev_7d, 1) END AS growth_pct
  FROM s LEFT JOIN c ON c.zone = s.zone
), zz AS (
  SELECT *, CASE WHEN drivers_online + drivers_on_trip = 0 THEN 0.0
                 ELSE round(rides_7d / (drivers_online + drivers_on_trip), 2) END AS demand_coverage_ratio
  FROM z
)
SELECT zone_id, zone, total_rides_30d, rides_7d, rides_prev_7d, growth_pct,
       CASE WHEN growth_pct > 15 THEN 'growing' WHEN growth_pct < -15 THEN 'declining' ELSE 'stable' END AS trend,
       revenue_total, unique_drivers, unique_passengers, drivers_online, drivers_on_trip, demand_coverage_ratio,
       CASE WHEN drivers_online + drivers_on_trip = 0 THEN 'no_supply' WHEN demand_coverage_ratio > 2 THEN 'under_served'
            WHEN demand_coverage_ratio < 0.3 THEN 'over_served' ELSE 'balanced' END AS coverage_status
FROM zz
"""
