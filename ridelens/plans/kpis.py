"""Operations dashboard KPIs.

Each block is one aggregate over the fact table (partial aggregation per
partition, one small final merge). The nested dashboard row gathers only the
already aggregated blocks (at most 24 hours, 8 days, 10 zones, 10 types).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.functions.rules import OPEN_RIDE_STATUSES
from ridelens.operators.quantiles import column_quantiles
from ridelens.sources.tables import as_tables

DEFAULT_DAY = date(2025, 8, 31)


def _dbl(c):
    return F.col(c).cast("double") if isinstance(c, str) else c.cast("double")


def _ride_volumes(t, as_of) -> DataFrame:
    st = F.col("status")
    rev_ok = (st == "COMPLETED") & (F.coalesce(F.col("price_final"), F.lit(0)) >= 0)
    pf0 = F.coalesce(F.col("price_final"), F.lit(0))

    def revenue(cond):
        return F.coalesce(F.round(F.sum(F.when(cond, pf0)), 2), F.lit(0)).cast("double")

    return t.rides.agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.count(F.when(st == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(st == "CANCELLED", 1)).alias("cancelled"),
        F.count(F.when(F.col("created_at") >= T.ago(as_of, hours=24), 1)).alias("rides_today"),
        F.count(F.when((F.col("created_at") >= T.ago(as_of, hours=1)) & (st != "CANCELLED"), 1)).alias("rides_last_hour"),
        F.round(F.avg(F.coalesce(_dbl("price_final"), _dbl("price_estimate"))), 2).alias("avg_fare"),
        revenue(rev_ok & (F.col("completed_at") >= T.ago(as_of, hours=24))).alias("revenue_today"),
        revenue(rev_ok & (F.col("completed_at") >= T.ago(as_of, days=7))).alias("revenue_week"),
        revenue(rev_ok).alias("revenue_total"),
    ).withColumn("cancellation_rate_pct",
                 F.round(100.0 * F.col("cancelled") / F.when(F.col("total_rides") > 0, F.col("total_rides")), 2))


def _driver_block(t) -> DataFrame:
    st = F.col("availability_status")
    return t.drivers.where(F.col("deleted_at").isNull() & (st != "setup_required")).agg(
        F.count(F.lit(1)).alias("total_drivers"),
        F.count(F.when(st == "online", 1)).alias("online_now"),
        F.count(F.when(st == "on_trip", 1)).alias("on_trip"),
        F.count(F.when(st == "offline", 1)).alias("offline"),
        F.round(F.avg("rating_average"), 2).alias("avg_driver_rating"),
        F.round(F.avg("total_trips"), 1).alias("avg_trips_per_driver"))


def _passenger_block(t, as_of) -> DataFrame:
    r = t.rides.where(F.col("created_at") >= T.ago(as_of, days=30)).select(
        F.col("id").alias("ride_id"), "passenger_id", "created_at")
    j = r.join(t.ride_ratings.select("ride_id", "passenger_rating"), "ride_id", "left")
    return j.agg(
        F.countDistinct(F.when(F.col("created_at") >= T.ago(as_of, hours=24), F.col("passenger_id"))).alias("active_passengers_today"),
        F.countDistinct(F.when(F.col("created_at") >= T.ago(as_of, days=7), F.col("passenger_id"))).alias("active_passengers_week"),
        F.round(F.avg("passenger_rating"), 2).alias("avg_passenger_rating"))


def kpi_global_row(spark, source, as_of=T.AS_OF) -> DataFrame:
    """One row of global ride, revenue, driver and passenger KPIs."""
    t = as_tables(spark, source)
    row = _ride_volumes(t, as_of).crossJoin(_driver_block(t)).crossJoin(_passenger_block(t, as_of))
    return row.select(
        "total_rides", "completed", "cancelled", "rides_today", "rides_last_hour",
        "cancellation_rate_pct", "avg_fare", "revenue_today", "revenue_week", "revenue_total",
        "total_drivers", "online_now", "on_trip", "offline", "avg_driver_rating",
        "avg_trips_per_driver", "active_passengers_today", "active_passengers_week",
        "avg_passenger_rating")


def wait_time_kpi(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Average and median passenger wait and average trip duration (last seven days)."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("status") == "COMPLETED") & (F.col("created_at") >= T.ago(as_of, days=7))
                      & F.col("trip_started_at").isNotNull() & F.col("completed_at").isNotNull()
                      & (F.col("trip_started_at") > F.col("created_at"))
                      & (F.col("completed_at") > F.col("trip_started_at")))
    wait = F.greatest(T.minutes_between("trip_started_at", "created_at"), F.lit(0.0))
    trip = T.minutes_between("completed_at", "trip_started_at")
    r = r.select(wait.alias("wait"), trip.alias("trip"))
    med = column_quantiles(r, {"__median": ("wait", 0.5)})
    return r.agg(F.round(F.avg("wait"), 1).alias("avg_wait_min"),
                 F.round(F.avg("trip"), 1).alias("avg_trip_duration_min"),
                 F.count(F.lit(1)).alias("rides")).crossJoin(med).select(
        "avg_wait_min", F.round("__median", 1).alias("median_wait_min"), "avg_trip_duration_min", "rides")


def local_day_bounds(day: date, tz: str = T.LOCAL_TZ) -> tuple[datetime, datetime]:
    """UTC instants of local midnight of ``day`` and of the next day."""
    z = ZoneInfo(tz)
    start = datetime(day.year, day.month, day.day, tzinfo=z)
    nxt = day + timedelta(days=1)
    end = datetime(nxt.year, nxt.month, nxt.day, tzinfo=z)
    return T.as_utc(start), T.as_utc(end)


def hourly_demand_today(spark, source, day: date = DEFAULT_DAY, tz: str = T.LOCAL_TZ) -> DataFrame:
    """Ride count and revenue per local hour of one local calendar day."""
    t = as_tables(spark, source)
    start, end = local_day_bounds(day, tz)
    r = t.rides.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))
    return r.groupBy(T.local_hour("created_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.sum(F.coalesce(F.col("price_final"), F.lit(0))).cast("double").alias("revenue"))


def daily_trend_7d(spark, source, as_of=T.AS_OF, tz: str = T.LOCAL_TZ) -> DataFrame:
    """Completed, cancelled, revenue and average fare per local completion day."""
    t = as_tables(spark, source)
    r = t.rides.where(F.col("created_at") >= T.ago(as_of, days=7))
    return r.groupBy(T.local_date("completed_at", tz).alias("day")).agg(
        F.count(F.when(F.col("status") == "COMPLETED", 1)).alias("completed"),
        F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("cancelled"),
        F.round(F.sum(F.coalesce(F.col("price_final"), F.lit(0))), 2).cast("double").alias("revenue"),
        F.round(F.avg(F.coalesce(_dbl("price_final"), _dbl("price_estimate"))), 2).alias("avg_fare"))


def _rides_by_work_area(t, rides: DataFrame) -> DataFrame:
    areas = F.broadcast(t.work_areas.select(F.col("id").alias("work_area_id"), F.col("ville").alias("zone")))
    drivers = t.drivers.select(F.col("user_id").alias("driver_id"), "work_area_id")
    return rides.join(drivers, "driver_id").join(areas, "work_area_id")


def top_zones_30d(spark, source, as_of=T.AS_OF, k: int = 10) -> DataFrame:
    """The busiest driver work areas by completed rides over 30 days."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("status") == "COMPLETED") & (F.col("created_at") >= T.ago(as_of, days=30)))
    z = _rides_by_work_area(t, r).groupBy(F.col("work_area_id").alias("zone_id"), "zone").agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.round(F.sum(F.coalesce(F.col("price_final"), F.lit(0))), 2).cast("double").alias("revenue"),
        F.round(F.avg(F.coalesce(F.col("surge_multiplier"), F.lit(1.0))), 3).alias("avg_surge"),
        F.countDistinct("driver_id").alias("unique_drivers"))
    order = [F.desc("total_rides"), F.asc("zone_id")]
    top = z.orderBy(*order).limit(k)
    return top.select("zone_id", "zone", F.row_number().over(Window.orderBy(*order)).cast("int").alias("zone_rank"),
                      "total_rides", "revenue", "avg_surge", "unique_drivers")


def rides_per_vehicle_type(spark, source, as_of=T.AS_OF, k: int = 10) -> DataFrame:
    """Vehicles and rides of the last 30 days per vehicle type, top ``k`` by rides.

    There is no vehicle table, so a vehicle's type is taken from the rides it
    serves: the ride class it carried most often (ties to the smaller class name).
    """
    t = as_tables(spark, source)
    classes = F.broadcast(t.classes.select(F.col("id").alias("class_id"), F.col("name").alias("class_name")))
    served = (t.rides.where(F.col("vehicle_id").isNotNull()).join(classes, "class_id")
              .groupBy("vehicle_id", "class_name").agg(F.count(F.lit(1)).alias("n")))
    best = served.groupBy("vehicle_id").agg(
        F.min(F.struct(F.negative("n").alias("neg_n"), F.col("class_name"))).alias("__best"))
    vtype = best.select("vehicle_id", F.col("__best.class_name").alias("vehicle_type"))
    recent = (t.rides.where(F.col("created_at") >= T.ago(as_of, days=30)).where(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rides")))
    per_type = (vtype.join(recent, "vehicle_id", "left").groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("rides"), F.lit(0)).cast("long").alias("rides")))
    return per_type.orderBy(F.desc("rides"), "vehicle_type").limit(k)


def overview_kpis_growth(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Seven-day revenue and rides with growth against the prior seven days."""
    t = as_tables(spark, source)
    c = t.rides.where(F.col("status") == "COMPLETED")
    cur = F.col("created_at") >= T.ago(as_of, days=7)
    prior = F.col("created_at").between(T.ago(as_of, days=14), T.ago(as_of, days=7))
    agg = c.agg(
        F.coalesce(F.sum(F.when(cur, F.col("price_final"))), F.lit(0)).cast("double").alias("total_revenue_7d"),
        F.count(F.when(cur, 1)).alias("total_rides_7d"),
        F.coalesce(F.sum(F.when(prior, F.col("price_final"))), F.lit(0)).cast("double").alias("__prev_rev"),
        F.count(F.when(prior, 1)).alias("__prev_rides"))
    d = t.drivers.agg(
        F.count(F.when(F.col("availability_status").isin("online", "on_trip"), 1)).alias("active_drivers"),
        F.coalesce(F.round(F.avg("rating_average"), 2), F.lit(0.0)).alias("avg_rating"))

    def growth(cur_c, prev_c):
        return F.when(F.col(prev_c) == 0, F.lit(0.0)).otherwise(
            F.round(100.0 * (F.col(cur_c) - F.col(prev_c)) / F.col(prev_c), 2))

    return agg.crossJoin(d).select(
        "total_revenue_7d", "total_rides_7d", "active_drivers", "avg_rating",
        growth("total_revenue_7d", "__prev_rev").alias("revenue_growth_pct"),
        growth("total_rides_7d", "__prev_rides").alias("rides_growth_pct"))


def kpi_cards(spark, source, as_of=T.AS_OF) -> DataFrame:
    """Four dashboard cards from the overview KPIs."""
    o = overview_kpis_growth(spark, source, as_of)
    cards = F.array(
        F.struct(F.lit("Revenue (7d)").alias("label"), _dbl("total_revenue_7d").alias("value"),
                 F.lit("USD").alias("unit"), F.col("revenue_growth_pct").alias("change_pct")),
        F.struct(F.lit("Total Rides (7d)").alias("label"), _dbl("total_rides_7d").alias("value"),
                 F.lit("rides").alias("unit"), F.col("rides_growth_pct").alias("change_pct")),
        F.struct(F.lit("Active Drivers").alias("label"), _dbl("active_drivers").alias("value"),
                 F.lit("drivers").alias("unit"), F.lit(0.0).alias("change_pct")),
        F.struct(F.lit("Avg Rating").alias("label"), _dbl("avg_rating").alias("value"),
                 F.lit("/ 5.0").alias("unit"), F.lit(0.0).alias("change_pct")))
    c = o.select(F.explode(cards).alias("c")).select("c.*")
    trend = (F.when(F.col("label").isin("Active Drivers", "Avg Rating"), "flat")
             .when(F.col("change_pct") >= 0, "up").otherwise("down"))
    return c.withColumn("trend", trend)


def hourly_ride_counts(spark, source, as_of=T.AS_OF, hours: int = 168) -> DataFrame:
    """Ride counts per UTC hour over a trailing window."""
    t = as_tables(spark, source)
    r = t.rides.where(T.in_window("created_at", as_of, hours=hours))
    done = F.col("status") == "COMPLETED"
    return r.groupBy(T.utc_hour_bucket("created_at").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.count(F.when(done, 1)).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.coalesce(F.col("price_final"), F.lit(0)))), F.lit(0)).cast("double").alias("revenue"))


def revenue_day_dow_hour(spark, source, as_of=T.AS_OF, days: int = 30) -> DataFrame:
    """Completed-ride revenue and means per UTC day and hour."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("status") == "COMPLETED") & (F.col("created_at") >= T.ago(as_of, days=days)))
    return r.groupBy(T.utc_day_bucket("created_at").alias("day"),
                     T.utc_dow_sunday0("created_at").alias("day_of_week"),
                     T.utc_hour("created_at").alias("hour_of_day")).agg(
        F.sum("price_final").cast("double").alias("total_revenue"),
        F.avg(_dbl("price_final")).alias("avg_price"),
        F.avg("distance_km_real").alias("avg_distance"),
        F.count(F.lit(1)).alias("ride_count"))


def kpi_dashboard(spark, source, as_of=T.AS_OF, tz: str = T.LOCAL_TZ) -> DataFrame:
    """All dashboard blocks as one nested row."""
    t = as_tables(spark, source)
    volumes = _ride_volumes(t, as_of)
    drivers = _driver_block(t)
    wait = wait_time_kpi(spark, t, as_of)
    pax = _passenger_block(t, as_of)
    day = (T.as_utc(as_of) - timedelta(microseconds=1)).astimezone(ZoneInfo(tz)).date()
    hourly = hourly_demand_today(spark, t, day, tz).agg(
        F.array_sort(F.collect_list(F.struct("hour", "ride_count", "revenue"))).alias("hourly_demand_today"))
    trend = daily_trend_7d(spark, t, as_of, tz).agg(
        F.array_sort(F.collect_list(F.struct("day", "completed", "cancelled", "revenue", "avg_fare"))).alias("trend_7_days"))
    zones = top_zones_30d(spark, t, as_of).agg(
        F.array_sort(F.collect_list(F.struct("zone_rank", "zone_id", "zone", "total_rides", "revenue",
                                             "avg_surge", "unique_drivers"))).alias("top_zones"))
    vehicles = rides_per_vehicle_type(spark, t, as_of).agg(
        F.collect_list(F.struct("vehicle_type", "vehicles", "rides")).alias("vehicle_breakdown"))
    r30 = t.rides.where(F.col("created_at") >= T.ago(as_of, days=30))
    completion = r30.agg(
        F.round(100.0 * F.count(F.when(F.col("status") == "COMPLETED", 1)) / F.count(F.lit(1)), 2).alias("completion_rate_pct"),
        F.round(100.0 * F.count(F.when(F.col("status") == "CANCELLED", 1)) / F.count(F.lit(1)), 2).alias("cancellation_rate_30d_pct"))
    r1 = t.rides.where(F.col("created_at") >= T.ago(as_of, hours=1))
    realtime = r1.agg(F.struct(
        F.count(F.when(F.col("status") == "COMPLETED", 1)).alias("completed_last_hour"),
        F.count(F.when(F.col("status") == "CANCELLED", 1)).alias("cancelled_last_hour"),
        F.count(F.when(F.col("status").isin(OPEN_RIDE_STATUSES), 1)).alias("active_rides_now"),
        F.coalesce(F.round(F.sum(F.when((F.col("status") == "COMPLETED") & (F.coalesce(F.col("price_final"), F.lit(0)) >= 0),
                                        F.coalesce(F.col("price_final"), F.lit(0)))), 2), F.lit(0)).cast("double").alias("revenue_last_hour")
    ).alias("realtime"))
    out = volumes.select(F.struct(*volumes.columns).alias("volumes"))
    for name, block in (("drivers", drivers), ("wait", wait), ("passengers", pax), ("completion", completion)):
        out = out.crossJoin(block.select(F.struct(*block.columns).alias(name)))
    for block in (realtime, hourly, trend, zones, vehicles):
        out = out.crossJoin(block)
    return out.withColumn("as_of", T.lit_ts(as_of))


# Reference SQL (DuckDB dialect, tables registered as views under their names,
# reference time 2025-09-01 00:00 UTC) stating what the jobs above return.

WAIT_TIME_KPI_SQL = """
SELECT round(avg(wait), 1) AS avg_wait_min,
       round(median(wait), 1) AS median_wait_min,
       round(avg(trip), 1) AS avg_trip_duration_min,
       count(*) AS rides
FROM (
  SELECT greatest((epoch_us(trip_started_at) - epoch_us(created_at)) / 60000000.0, 0.0) AS wait,
         (epoch_us(completed_at) - epoch_us(trip_started_at)) / 60000000.0 AS trip
  FROM rides
  WHERE status = 'COMPLETED'
    AND created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY
    AND trip_started_at IS NOT NULL AND completed_at IS NOT NULL
    AND trip_started_at > created_at AND completed_at > trip_started_at
) w
"""

HOURLY_DEMAND_TODAY_SQL = """
SELECT CAST(hour(timezone('Africa/Tunis', created_at)) AS INTEGER) AS hour,
       count(*) AS ride_count,
       CAST(sum(coalesce(price_final, 0)) AS DOUBLE) AS revenue
FROM rides
WHERE CAST(timezone('Africa/Tunis', created_at) AS DATE) = DATE '2025-08-31'
GROUP BY 1
"""

DAILY_TREND_7D_SQL = """
SELECT CAST(timezone('Africa/Tunis', completed_at) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       CAST(round(sum(coalesce(price_final, 0)), 2) AS DOUBLE) AS revenue,
       round(avg(coalesce(CAST(price_final AS DOUBLE), CAST(price_estimate AS DOUBLE))), 2) AS avg_fare
FROM rides
WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1
"""

TOP_ZONES_30D_SQL = """
WITH z AS (
  SELECT w.id AS zone_id, w.ville AS zone, count(*) AS total_rides,
         CAST(round(sum(coalesce(r.price_final, 0)), 2) AS DOUBLE) AS revenue,
         round(avg(coalesce(r.surge_multiplier, 1.0)), 3) AS avg_surge,
         count(DISTINCT r.driver_id) AS unique_drivers
  FROM rides r
  JOIN drivers d ON d.user_id = r.driver_id
  JOIN work_areas w ON w.id = d.work_area_id
  WHERE r.status = 'COMPLETED' AND r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY w.id, w.ville
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total_rides DESC, zone_id) AS INTEGER) AS zone_rank FROM z
)
SELECT zone_id, zone, zone_rank, total_rides, revenue, avg_surge, unique_drivers
FROM ranked WHERE zone_rank <= 10
"""

OVERVIEW_KPIS_GROWTH_SQL = """
WITH a AS (
  SELECT
    coalesce(CAST(sum(price_final) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS DOUBLE), 0.0) AS cur_rev,
    count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS cur_n,
    coalesce(CAST(sum(price_final) FILTER (WHERE created_at BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 14 DAY
                                                               AND TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS DOUBLE), 0.0) AS prev_rev,
    count(*) FILTER (WHERE created_at BETWEEN TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 14 DAY
                                          AND TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS prev_n
  FROM rides WHERE status = 'COMPLETED'
), d AS (
  SELECT count(*) FILTER (WHERE availability_status IN ('online', 'on_trip')) AS active_drivers,
         coalesce(round(avg(rating_average), 2), 0.0) AS avg_rating
  FROM drivers
)
SELECT cur_rev AS total_revenue_7d, cur_n AS total_rides_7d, active_drivers, avg_rating,
       CASE WHEN prev_rev = 0 THEN 0.0 ELSE round(100.0 * (cur_rev - prev_rev) / prev_rev, 2) END AS revenue_growth_pct,
       CASE WHEN prev_n = 0 THEN 0.0 ELSE round(100.0 * (cur_n - prev_n) / prev_n, 2) END AS rides_growth_pct
FROM a, d
"""

KPI_GLOBAL_ROW_SQL = """
WITH v AS (
  SELECT count(*) AS total_rides,
         count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
         count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 24 HOUR) AS rides_today,
         count(*) FILTER (WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 1 HOUR
                          AND status <> 'CANCELLED') AS rides_last_hour,
         round(avg(coalesce(CAST(price_final AS DOUBLE), CAST(price_estimate AS DOUBLE))), 2) AS avg_fare,
         CAST(coalesce(round(sum(price_final) FILTER (WHERE status = 'COMPLETED' AND price_final >= 0
              AND completed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 24 HOUR), 2), 0) AS DOUBLE) AS revenue_today,
         CAST(coalesce(round(sum(price_final) FILTER (WHERE status = 'COMPLETED' AND price_final >= 0
              AND completed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY), 2), 0) AS DOUBLE) AS revenue_week,
         CAST(coalesce(round(sum(price_final) FILTER (WHERE status = 'COMPLETED' AND price_final >= 0), 2), 0) AS DOUBLE) AS revenue_total
  FROM rides
), d AS (
  SELECT count(*) AS total_drivers,
         count(*) FILTER (WHERE availability_status = 'online') AS online_now,
         count(*) FILTER (WHERE availability_status = 'on_trip') AS on_trip,
         count(*) FILTER (WHERE availability_status = 'offline') AS offline,
         round(avg(rating_average), 2) AS avg_driver_rating,
         round(avg(total_trips), 1) AS avg_trips_per_driver
  FROM drivers WHERE deleted_at IS NULL AND availability_status <> 'setup_required'
), p AS (
  SELECT count(DISTINCT r.passenger_id) FILTER (WHERE r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 24 HOUR) AS active_passengers_today,
         count(DISTINCT r.passenger_id) FILTER (WHERE r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY) AS active_passengers_week,
         round(avg(g.passenger_rating), 2) AS avg_passenger_rating
  FROM rides r LEFT JOIN ride_ratings g ON g.ride_id = r.id
  WHERE r.created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY
)
SELECT total_rides, completed, cancelled, rides_today, rides_last_hour,
       round(100.0 * cancelled / total_rides, 2) AS cancellation_rate_pct, avg_fare,
       revenue_today, revenue_week, revenue_total, total_drivers, online_now, on_trip, offline,
       avg_driver_rating, avg_trips_per_driver, active_passengers_today, active_passengers_week,
       avg_passenger_rating
FROM v, d, p
"""

HOURLY_RIDE_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_bucket,
       count(*) AS ride_count,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       CAST(coalesce(sum(coalesce(price_final, 0)) FILTER (WHERE status = 'COMPLETED'), 0) AS DOUBLE) AS revenue
FROM rides
WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 168 HOUR
  AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
GROUP BY 1
"""

REVENUE_DAY_DOW_HOUR_SQL = """
SELECT date_trunc('day', created_at) AS day,
       CAST(dayofweek(created_at) AS INTEGER) AS day_of_week,
       CAST(hour(created_at) AS INTEGER) AS hour_of_day,
       CAST(sum(price_final) AS DOUBLE) AS total_revenue,
       avg(CAST(price_final AS DOUBLE)) AS avg_price,
       avg(distance_km_real) AS avg_distance,
       count(*) AS ride_count
FROM rides
WHERE status = 'COMPLETED' AND created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY
GROUP BY 1, 2, 3
"""

KPI_CARDS_SQL = f"""
WITH o AS ({OVERVIEW_KPIS_GROWTH_SQL})
SELECT 'Revenue (7d)' AS label, CAST(total_revenue_7d AS DOUBLE) AS value, 'USD' AS unit,
       revenue_growth_pct AS change_pct, CASE WHEN revenue_growth_pct >= 0 THEN 'up' ELSE 'down' END AS trend FROM o
UNION ALL SELECT 'Total Rides (7d)', CAST(total_rides_7d AS DOUBLE), 'rides', rides_growth_pct,
       CASE WHEN rides_growth_pct >= 0 THEN 'up' ELSE 'down' END FROM o
UNION ALL SELECT 'Active Drivers', CAST(active_drivers AS DOUBLE), 'drivers', 0.0, 'flat' FROM o
UNION ALL SELECT 'Avg Rating', CAST(avg_rating AS DOUBLE), '/ 5.0', 0.0, 'flat' FROM o
"""

RIDES_PER_VEHICLE_TYPE_SQL = """
WITH served AS (
  SELECT r.vehicle_id, c.name AS class_name, count(*) AS n
  FROM rides r JOIN classes c ON c.id = r.class_id WHERE r.vehicle_id IS NOT NULL
  GROUP BY 1, 2
), vtype AS (
  SELECT vehicle_id, class_name AS vehicle_type FROM served
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY n DESC, class_name) = 1
), recent AS (
  SELECT vehicle_id, count(*) AS rides FROM rides
  WHERE created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 30 DAY AND vehicle_id IS NOT NULL
  GROUP BY 1
), per AS (
  SELECT v.vehicle_type, count(*) AS vehicles, CAST(coalesce(sum(r.rides), 0) AS BIGINT) AS rides
  FROM vtype v LEFT JOIN recent r ON r.vehicle_id = v.vehicle_id GROUP BY 1
)
SELECT vehicle_type, vehicles, rides FROM per ORDER BY rides DESC, vehicle_type LIMIT 10
"""
