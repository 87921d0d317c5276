"""Passenger retention by week of first ride."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.sources.tables import as_tables


def _week(col, tz: str):
    """Number of the local week; weeks start on Monday, and 1970-01-01 was a Thursday."""
    return T.floor_div(T.floor_div(T.local_micros(col, tz), T.US_PER_DAY) + 3, 7)


def passenger_retention_cohorts(spark, source, as_of=T.AS_OF, tz: str = T.LOCAL_TZ) -> DataFrame:
    """Per week of first completed ride and later week: how many of those passengers still ride.

    Only weeks that ended by ``as_of`` count. A passenger is reduced to the set of weeks they rode in
    before anything is shuffled by passenger, so a frequent passenger costs no more than a rare one.
    """
    t = as_tables(spark, source)
    current = _week(T.lit_ts(as_of), tz)
    weeks = (t.rides.where(F.col("status") == "COMPLETED").select("passenger_id", _week("created_at", tz).alias("week"))
             .where(F.col("week") < current).groupBy("passenger_id").agg(F.collect_set("week").alias("weeks"))
             .withColumn("cohort", F.array_min("weeks")))
    active = weeks.select("cohort", F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(
        F.count(F.lit(1)).alias("active"))
    # Everybody rides in the week of their first ride, so its count is the size of the cohort.
    grid = active.where(F.col("week") == F.col("cohort")).select(
        "cohort", F.col("active").alias("passengers"), F.explode(F.sequence("cohort", current - 1)).alias("week"))
    riding = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort", "week"], "left").select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("week_number"), "passengers", riding.alias("active"),
        (riding / F.col("passengers")).alias("retention"))


# Reference SQL (DuckDB dialect, reference time 2025-09-01 00:00 UTC).

PASSENGER_RETENTION_COHORTS_SQL = """
WITH r AS (
  SELECT DISTINCT passenger_id, CAST(date_trunc('week', timezone('Africa/Tunis', created_at)) AS DATE) AS week
  FROM rides WHERE status = 'COMPLETED'
    AND date_trunc('week', timezone('Africa/Tunis', created_at))
        < date_trunc('week', timezone('Africa/Tunis', TIMESTAMPTZ '2025-09-01 00:00:00+00'))
), f AS (SELECT passenger_id, min(week) AS cohort FROM r GROUP BY passenger_id),
c AS (SELECT cohort, count(*) AS passengers FROM f GROUP BY cohort),
a AS (SELECT f.cohort, r.week, count(*) AS active FROM r JOIN f USING (passenger_id) GROUP BY f.cohort, r.week),
g AS (
  SELECT cohort, passengers, CAST(unnest(generate_series(0, (DATE '2025-08-25' - cohort) // 7)) AS INTEGER) AS n FROM c
)
SELECT g.cohort AS cohort_week, g.n AS week_number, g.passengers, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / g.passengers AS retention
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.week = g.cohort + 7 * g.n
"""
