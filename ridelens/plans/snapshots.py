"""Hourly demand snapshots with an expiry time, and their read-back.

The hourly job stores, for run hour H, the completed-ride counts per UTC hour of
the week before H as one snapshot row (records as JSON text) valid for two
hours, together with the demand-drift PSI of that hour and the retrain trigger.
The snapshot table is partitioned by run hour and written with dynamic
partition overwrite, so rerunning an hour replaces its row.
"""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.drift import hourly_completed_counts, uniform_psi_for_runs
from ridelens.session import workspace
from ridelens.sources.tables import as_tables

SNAPSHOT_TTL_HOURS = 2
RETRAIN_PSI = 0.2
RECORDS_SCHEMA = "array<struct<hour_bucket:timestamp,ride_count:bigint>>"


def snapshot_table_path(spark: SparkSession, source) -> str:
    key = hashlib.md5(str(getattr(source, "root", source)).encode()).hexdigest()[:12]
    return workspace(spark, "snapshots", key, "hourly_demand")


def _run_hours(spark: SparkSession, as_of, span_hours: int) -> DataFrame:
    end = T.as_utc(as_of)
    last = end.replace(minute=0, second=0, microsecond=0)
    first = end - timedelta(hours=span_hours)
    if first != first.replace(minute=0, second=0, microsecond=0):
        first = first.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    n = int((last - first).total_seconds() // 3600) + 1
    return spark.range(max(n, 0)).select(
        (F.lit(first) + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("run_at"))


def hourly_feature_snapshot(spark, source, as_of=T.AS_OF, span_hours: int = 24,
                            table: str | None = None) -> DataFrame:
    """Run the hourly snapshot job at every full hour of ``[as_of - span, as_of]``."""
    t = as_tables(spark, source)
    table = table or snapshot_table_path(spark, source)
    end = T.as_utc(as_of)
    counts = hourly_completed_counts(t, end - timedelta(hours=span_hours, days=7), end)
    runs = _run_hours(spark, as_of, span_hours)
    psi = uniform_psi_for_runs(counts, runs)
    week = runs.join(counts, (counts.hour_bucket < runs.run_at)
                     & (counts.hour_bucket >= runs.run_at - F.expr("INTERVAL 7 DAYS")), "left")
    records = week.groupBy("run_at").agg(
        F.count("hour_bucket").alias("n_rows"),
        F.to_json(F.array_sort(F.filter(F.collect_list(F.struct("hour_bucket", "ride_count")),
                                        lambda r: r["hour_bucket"].isNotNull()))).alias("payload"))
    snap = records.join(psi.select("run_at", "psi"), "run_at").select(
        F.col("run_at").alias("computed_at"),
        (F.col("run_at") + F.make_dt_interval(hours=F.lit(SNAPSHOT_TTL_HOURS))).alias("expires_at"),
        "n_rows", "psi", (F.col("psi") > RETRAIN_PSI).alias("triggered"), "payload",
        F.date_format("run_at", "yyyyMMddHH").alias("run_hour"))
    (snap.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_hour").parquet(table))
    stored = spark.read.parquet(table)
    return stored.join(runs.select(F.col("run_at").alias("computed_at")), "computed_at", "left_semi").select(
        "computed_at", "expires_at", "n_rows", "psi", "triggered", "payload")


def feature_snapshot_latest(spark, source, as_of=T.AS_OF, read_at=None, table: str | None = None) -> DataFrame:
    """Rows of the newest snapshot valid at ``read_at`` (default ``as_of``); empty when none."""
    table = table or snapshot_table_path(spark, source)
    hourly_feature_snapshot(spark, source, as_of, table=table)
    at = T.lit_ts(read_at if read_at is not None else as_of)
    valid = spark.read.parquet(table).where((F.col("computed_at") <= at) & (at < F.col("expires_at")))
    newest = valid.agg(F.max("computed_at").alias("computed_at"))
    chosen = valid.join(newest, "computed_at")
    return chosen.select("computed_at", F.explode(F.from_json("payload", RECORDS_SCHEMA)).alias("r")).select(
        F.col("r.hour_bucket").alias("hour_bucket"), F.col("r.ride_count").alias("ride_count"), "computed_at")


# Reference SQL (DuckDB dialect, reference time 2025-09-01 00:00 UTC); the JSON
# payload is left out (its format is free).

HOURLY_FEATURE_SNAPSHOT_SQL = """
WITH c AS (
  SELECT date_trunc('hour', created_at) AS hb, count(*) AS n FROM rides
  WHERE lower(status) = 'completed'
    AND created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 8 DAY
    AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
  GROUP BY 1
), runs AS (SELECT TIMESTAMPTZ '2025-09-01 00:00:00+00' - k * INTERVAL 1 HOUR AS h FROM range(25) t(k)),
w AS (SELECT runs.h, c.hb, c.n FROM runs JOIN c ON c.hb < runs.h AND c.hb >= runs.h - INTERVAL 7 DAY),
recs AS (SELECT h, count(*) AS n_rows FROM w GROUP BY h),
l AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY h ORDER BY hb DESC) <= 24),
r AS (SELECT h, min(n) AS lo, max(n) AS hi, count(*) AS nb FROM l GROUP BY h),
b AS (
  SELECT l.h, CASE WHEN hi = lo THEN 0 ELSE least(floor((n - lo) / ((hi - lo) / 10.0)), 9) END AS bin,
         count(*) / any_value(nb) AS o
  FROM l JOIN r ON r.h = l.h GROUP BY 1, 2
), p AS (SELECT h, sum((o - 0.1) * ln(o / (0.1 + 1e-8))) AS psi FROM b GROUP BY h)
SELECT runs.h AS computed_at, runs.h + INTERVAL 2 HOUR AS expires_at, coalesce(recs.n_rows, 0) AS n_rows,
       coalesce(p.psi, 0.0) AS psi, coalesce(p.psi, 0.0) > 0.2 AS triggered
FROM runs LEFT JOIN recs ON recs.h = runs.h LEFT JOIN p ON p.h = runs.h
"""

FEATURE_SNAPSHOT_LATEST_SQL = """
SELECT date_trunc('hour', created_at) AS hour_bucket, count(*) AS ride_count,
       TIMESTAMPTZ '2025-09-01 00:00:00+00' AS computed_at
FROM rides
WHERE lower(status) = 'completed'
  AND created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00' - INTERVAL 7 DAY
  AND created_at < TIMESTAMPTZ '2025-09-01 00:00:00+00'
GROUP BY 1
"""
