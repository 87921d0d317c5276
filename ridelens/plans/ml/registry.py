"""Storage of fitted models and of run metrics below the shared folder.

A training run writes its metrics as one partition ``run_id=<id>`` of the runs
table (overwriting that partition, so a rerun replaces rather than duplicates)
and its fitted model under ``models/<name>``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.session import workspace

RUN_SCHEMA = "run_name string, model string, status string, start_time timestamp, metric string, value double"


def run_id_for(model: str, as_of, tag: str = "") -> str:
    key = f"{model}:{T.as_utc(as_of).isoformat()}:{tag}"
    return hashlib.md5(key.encode()).hexdigest()[:12]


def runs_path(spark: SparkSession) -> str:
    return workspace(spark, "runs", "metrics")


def model_path(spark: SparkSession, name: str) -> str:
    return workspace(spark, "models", name)


def is_stored(spark: SparkSession, name: str) -> bool:
    """Whether a fitted model of this name has been stored."""
    path = spark._jvm.org.apache.hadoop.fs.Path(model_path(spark, name))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def log_metrics(spark: SparkSession, model: str, metrics: DataFrame, as_of, tag: str = "",
                status: str = "FINISHED") -> str:
    """Store a run's metrics; ``metrics`` is a DataFrame of (metric string, value double)."""
    rid = run_id_for(model, as_of, tag)
    rows = metrics.select(
        F.lit(f"{model}_{tag}" if tag else model).alias("run_name"), F.lit(model).alias("model"),
        F.lit(status).alias("status"), T.lit_ts(as_of).alias("start_time"),
        F.col("metric").cast("string").alias("metric"), F.col("value").cast("double").alias("value"))
    rows.coalesce(1).write.mode("overwrite").parquet(f"{runs_path(spark)}/run_id={rid}")
    return rid


def metrics_frame(spark: SparkSession, values: dict) -> DataFrame:
    """A small (metric, value) table from named one-row aggregates or Python numbers."""
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values.items()],
                                 "metric string, value double")


def logged_runs(spark: SparkSession) -> DataFrame:
    """All stored training runs (empty when none was written yet)."""
    path = runs_path(spark)
    try:
        return spark.read.parquet(path).select("run_id", "run_name", "model", "status", "start_time",
                                               "metric", "value")
    except Exception:
        return spark.createDataFrame([], "run_id string, " + RUN_SCHEMA)
