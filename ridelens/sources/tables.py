"""Catalog of the source tables.

A :class:`Tables` object hands out one lazily read DataFrame per table name. It is
built either from a folder holding ``<name>.parquet`` files (the storage layout)
or from DataFrames given directly (tests, or tables already registered elsewhere).
Reads are plain ``spark.read.parquet`` so Catalyst pushes filters and column
pruning into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "rides", "drivers", "users", "passengers", "classes", "work_areas",
    "dispatch_offers", "ride_ratings", "trip_waypoints", "driver_locations",
    "topic_messages", "prediction_log",
)


class Tables:
    """Named DataFrames of one data set."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} has no storage path")
        return posixpath.join(self.root, f"{name}.parquet")

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} is not available")
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)


def as_tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or an existing catalog."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
