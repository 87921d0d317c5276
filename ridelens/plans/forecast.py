"""Profile-based demand and revenue forecasts.

The history is reduced to a profile (at most 24 x 7 hour/weekday groups, or one
row per day) before anything is joined to the forecast time spine, so the spine
join is against a bounded, broadcastable table.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.sources.tables import as_tables


def hour_spine(spark, as_of, hours: int) -> DataFrame:
    """``ts = as_of + k hours`` for k = 0 … hours-1."""
    start = T.as_utc(as_of)
    return spark.range(hours).select(
        F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) + F.col("id") * T.US_PER_HOUR).alias("ts"))


def demand_profile(t, as_of, lookback_days: int = 90, tz: str = T.LOCAL_TZ) -> DataFrame:
    """Completed rides per (local hour, local weekday) over the lookback."""
    r = t.rides.where((F.col("status") == "COMPLETED") & T.in_window("completed_at", as_of, days=lookback_days))
    return r.groupBy(T.local_hour("completed_at", tz).alias("hour"),
                     T.local_dow_sunday0("completed_at", tz).alias("dow0")).agg(F.count(F.lit(1)).alias("cnt"))


def demand_forecast_hours(spark, source, as_of=T.AS_OF, hours: int = 24, tz: str = T.LOCAL_TZ) -> DataFrame:
    """Hour-by-hour demand for the next ``hours`` from the weekday/weekend profile."""
    t = as_tables(spark, source)
    prof = demand_profile(t, as_of, tz=tz)
    weekend = F.col("dow0").isin(0, 6)
    means = prof.groupBy("hour").agg(
        F.avg("cnt").alias("hourly_mean"),
        F.avg(F.when(~weekend, F.col("cnt"))).alias("weekday_mean"),
        F.avg(F.when(weekend, F.col("cnt"))).alias("weekend_mean"))
    spine = hour_spine(spark, as_of, hours)
    dow_mon0 = T.weekday_monday0(T.local_dow_sunday0("ts", tz))
    spine = spine.select("ts", T.local_hour("ts", tz).alias("hour"), dow_mon0.alias("dow"))
    j = spine.join(F.broadcast(means), "hour", "left")  # at most 24 rows
    is_we = F.col("dow") >= 5
    hourly = F.coalesce(F.col("hourly_mean"), F.lit(5.0))
    base = F.when(is_we, F.coalesce(F.col("weekend_mean"), 0.8 * hourly)).otherwise(
        F.coalesce(F.col("weekday_mean"), hourly))
    out = j.select("ts", "hour", "dow", is_we.alias("is_weekend"), base.alias("base"))
    out = out.withColumn("demand", F.greatest(F.bround("base", 0), F.lit(0.0)).cast("long"))
    ci = F.greatest(F.floor(F.col("demand") * 0.10), F.lit(1)).cast("long")
    return out.select("ts", "hour", "dow", "is_weekend", "base", "demand",
                      F.greatest(F.col("demand") - ci, F.lit(0)).cast("long").alias("lower"),
                      (F.col("demand") + ci).cast("long").alias("upper"),
                      T.period_of_hour(F.col("hour")).alias("period"))


def demand_forecast_summary(spark, source, as_of=T.AS_OF, hours: int = 24, tz: str = T.LOCAL_TZ) -> DataFrame:
    """One-row summary of the hourly demand forecast."""
    t = as_tables(spark, source)
    fc = demand_forecast_hours(spark, t, as_of, hours, tz)
    best = F.min(F.struct(F.negative("demand").alias("nd"), F.col("ts"), F.col("hour")))
    s = fc.agg(F.max("demand").alias("max_demand"), F.min("demand").alias("min_demand"),
               F.bround(F.avg("demand"), 1).alias("avg_demand"),
               F.count(F.when(F.col("period") == "peak", 1)).alias("peak_hours_count"),
               best.alias("__b"))
    n = demand_profile(t, as_of, tz=tz).agg(F.count(F.lit(1)).alias("training_samples"))
    return s.crossJoin(n).select("max_demand", "min_demand", "avg_demand", "peak_hours_count",
                                 F.col("__b.hour").alias("busiest_hour"), F.col("__b.ts").alias("busiest_ts"),
                                 "training_samples")


def revenue_forecast_days(spark, source, as_of=T.AS_OF, days: int = 7, lookback_days: int = 90,
                          tz: str = T.LOCAL_TZ) -> DataFrame:
    """Daily revenue forecast from weekday averages plus a small linear trend."""
    t = as_tables(spark, source)
    r = t.rides.where((F.col("status") == "COMPLETED") & T.in_window("completed_at", as_of, days=lookback_days)
                      & (F.col("price_final") >= 0))
    daily = r.groupBy(T.local_date("completed_at", tz).alias("d")).agg(
        F.sum("price_final").cast("double").alias("rev"))
    # at most ``lookback_days`` rows from here on
    daily = daily.withColumn("x", (F.row_number().over(Window.orderBy("d")) - 1).cast("double")) \
        .withColumn("w", F.dayofweek("d"))
    stats = daily.agg(F.avg("rev").alias("baseline"), F.count(F.lit(1)).alias("n_days"),
                      F.regr_slope("rev", "x").alias("__slope"))
    stats = stats.select("baseline", F.when(F.col("n_days") > 7, F.coalesce(F.col("__slope"), F.lit(0.0)))
                         .otherwise(F.lit(0.0)).alias("slope"))
    dow = daily.groupBy("w").agg(F.avg("rev").alias("dow_avg"))
    start = T.as_utc(as_of)
    spine = spark.range(days).select(
        F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) + F.col("id") * T.US_PER_DAY).alias("ts"))
    spine = spine.select(T.local_date("ts", tz).alias("forecast_date"))
    spine = spine.withColumn("w", F.dayofweek("forecast_date"))
    j = spine.join(F.broadcast(dow), "w", "left").crossJoin(F.broadcast(stats))
    dow_avg = F.coalesce(F.col("dow_avg"), F.col("baseline"))
    pred = F.greatest(F.round(dow_avg + 0.1 * F.col("slope"), 2), F.lit(0.0))
    out = j.select("forecast_date", F.date_format("forecast_date", "EEEE").alias("day_name"),
                   F.col("w").isin(1, 7).alias("is_weekend"), pred.alias("predicted_revenue"),
                   "baseline", dow_avg.alias("dow_average"), "slope")
    uplift = F.when(F.coalesce(F.col("baseline"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(
        F.round(100.0 * (F.col("predicted_revenue") - F.col("baseline")) / F.col("baseline"), 2))
    return out.select("forecast_date", "day_name", "is_weekend", "predicted_revenue",
                      F.round("baseline", 2).alias("baseline_revenue"),
                      F.round("dow_average", 2).alias("dow_average"),
                      uplift.alias("uplift_pct"), F.round("slope", 4).alias("trend_slope"))


def revenue_forecast_backtest(spark, source, as_of=T.AS_OF, weeks: int = 4, tz: str = T.LOCAL_TZ) -> DataFrame:
    """The weekly revenue forecasts of the last ``weeks`` weeks beside the revenue that followed.

    Each forecast uses only what was known at its origin; an origin without history gives no rows.
    """
    t = as_tables(spark, source)
    end = T.as_utc(as_of)
    past = [revenue_forecast_days(spark, t, end - timedelta(days=7 * i), 7, tz=tz)
            .where(F.col("baseline_revenue").isNotNull())
            .select(T.lit_ts(end - timedelta(days=7 * i)).alias("origin"), "forecast_date", "predicted_revenue")
            for i in range(1, weeks + 1)]
    actual = (t.rides.where((F.col("status") == "COMPLETED") & (F.col("price_final") >= 0)
                            & T.in_window("completed_at", end + timedelta(days=1), days=7 * weeks + 2))
              .groupBy(T.local_date("completed_at", tz).alias("forecast_date"))
              .agg(F.round(F.sum("price_final").cast("double"), 2).alias("actual_revenue")))
    both = reduce(DataFrame.unionByName, past).join(actual, "forecast_date", "left").na.fill(0.0, ["actual_revenue"])
    return both.select("origin", "forecast_date", "predicted_revenue", "actual_revenue", F.when(
        F.col("actual_revenue") != 0, 100 * F.abs(F.col("predicted_revenue") - F.col("actual_revenue"))
        / F.col("actual_revenue")).alias("abs_pct_error"))


# Reference SQL (DuckDB dialect, reference time 2025-09-01 00:00 UTC, zone Africa/Tunis).

DEMAND_FORECAST_HOURS_SQL = """
WITH prof AS (
  SELECT hour(timezone('Africa/Tunis', completed_at)) AS h, dayofweek(timezone('Africa/Tunis', completed_at)) AS d0,
         count(*) AS cnt
  FROM rides
  WHERE status = 'COMPLETED'
    AND completed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 90 DAY
    AND completed_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
  GROUP BY 1, 2
), m AS (
  SELECT h, avg(cnt) AS hourly_mean, avg(cnt) FILTER (WHERE d0 NOT IN (0, 6)) AS weekday_mean,
         avg(cnt) FILTER (WHERE d0 IN (0, 6)) AS weekend_mean
  FROM prof GROUP BY h
), s AS (
  SELECT TIMESTAMPTZ '2025-09-01 00:00:00+00' + k * INTERVAL 1 HOUR AS ts FROM range(24) t(k)
), sp AS (
  SELECT ts, CAST(hour(timezone('Africa/Tunis', ts)) AS INTEGER) AS hour,
         CAST(isodow(timezone('Africa/Tunis', ts)) - 1 AS INTEGER) AS dow
  FROM s
), b AS (
  SELECT sp.*, sp.dow >= 5 AS is_weekend,
         CASE WHEN sp.dow >= 5 THEN coalesce(m.weekend_mean, 0.8 * coalesce(m.hourly_mean, 5.0))
              ELSE coalesce(m.weekday_mean, coalesce(m.hourly_mean, 5.0)) END AS base
  FROM sp LEFT JOIN m ON m.h = sp.hour
), d AS (SELECT *, CAST(greatest(round_even(base, 0), 0) AS BIGINT) AS demand FROM b)
SELECT ts, hour, dow, is_weekend, base, demand,
       CAST(greatest(demand - greatest(floor(demand * 0.10), 1), 0) AS BIGINT) AS lower,
       CAST(demand + greatest(floor(demand * 0.10), 1) AS BIGINT) AS upper,
       CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 17 AND 20 THEN 'peak' WHEN hour < 5 THEN 'night'
            WHEN hour < 7 THEN 'early_morning' ELSE 'off_peak' END AS period
FROM d
"""

REVENUE_FORECAST_DAYS_SQL = """
WITH daily AS (
  SELECT CAST(timezone('Africa/Tunis', completed_at) AS DATE) AS d, CAST(sum(price_final) AS DOUBLE) AS rev
  FROM rides
  WHERE status = 'COMPLETED' AND price_final >= 0
    AND completed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 90 DAY
    AND completed_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
  GROUP BY 1
), x AS (SELECT d, rev, row_number() OVER (ORDER BY d) - 1 AS x, dayofweek(d) AS w FROM daily),
st AS (
  SELECT avg(rev) AS baseline,
         CASE WHEN count(*) > 7 THEN coalesce(regr_slope(rev, x), 0.0) ELSE 0.0 END AS slope
  FROM x
), dw AS (SELECT w, avg(rev) AS dow_avg FROM x GROUP BY w),
sp AS (
  SELECT CAST(timezone('Africa/Tunis', TIMESTAMPTZ '2025-09-01 00:00:00+00' + k * INTERVAL 1 DAY) AS DATE)
           AS forecast_date
  FROM range(7) t(k)
), j AS (
  SELECT sp.forecast_date, dayofweek(sp.forecast_date) AS w, coalesce(dw.dow_avg, st.baseline) AS dow_average,
         st.baseline, st.slope,
         greatest(round(coalesce(dw.dow_avg, st.baseline) + 0.1 * st.slope, 2), 0.0) AS predicted_revenue
  FROM sp LEFT JOIN dw ON dw.w = dayofweek(sp.forecast_date) CROSS JOIN st
)
SELECT forecast_date, dayname(forecast_date) AS day_name, w IN (0, 6) AS is_weekend, predicted_revenue,
       round(baseline, 2) AS baseline_revenue, round(dow_average, 2) AS dow_average,
       CASE WHEN coalesce(baseline, 0) = 0 THEN 0.0
            ELSE round(100.0 * (predicted_revenue - baseline) / baseline, 2) END AS uplift_pct,
       round(slope, 4) AS trend_slope
FROM j
"""

DEMAND_FORECAST_SUMMARY_SQL = f"""
WITH f AS ({DEMAND_FORECAST_HOURS_SQL}),
prof AS (
  SELECT count(*) AS training_samples FROM (
    SELECT hour(timezone('Africa/Tunis', completed_at)) AS h, dayofweek(timezone('Africa/Tunis', completed_at)) AS d
    FROM rides
    WHERE status = 'COMPLETED'
      AND completed_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 90 DAY
      AND completed_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
    GROUP BY 1, 2)
), best AS (SELECT hour, ts FROM f ORDER BY demand DESC, ts LIMIT 1)
SELECT max(demand) AS max_demand, min(demand) AS min_demand, round_even(avg(demand), 1) AS avg_demand,
       count(*) FILTER (WHERE period = 'peak') AS peak_hours_count,
       (SELECT hour FROM best) AS busiest_hour, (SELECT ts FROM best) AS busiest_ts,
       (SELECT training_samples FROM prof) AS training_samples
FROM f
"""
