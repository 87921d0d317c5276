"""Stored tables that are replaced as a whole without ever being half there.

Every write goes to a folder of its own below the table's path. Spark marks a folder as complete
when its job has committed, and readers take the newest complete one: a write that fails
midway changes nothing, and readers of the version before can finish. Nothing is deleted here;
let the storage expire versions by age.
"""

from __future__ import annotations

import posixpath
import time

from pyspark.sql import DataFrame, SparkSession


def write_version(df: DataFrame, path: str) -> str:
    """Store ``df`` as the newest version of the table at ``path`` and return the version's folder."""
    folder = posixpath.join(path, f"v{time.time_ns():020d}")
    df.write.parquet(folder)
    return folder


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, or None when there is none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "v*", "_SUCCESS"))
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root)
    return max((marker.getPath().getParent().toString() for marker in found or []), default=None)


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    folder = newest_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(folder)
