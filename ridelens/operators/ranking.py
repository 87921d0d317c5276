"""Ordinal positions without funnelling rows through one task.

Rows are range partitioned on the (group, order) columns, so sampling balances
the partitions even when one group is huge; rows are numbered inside each
partition and shifted by the row counts of the partitions before them. Only one
small row per (group, partition) is ever combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.operators.ranks import prefix_sum


def group_positions(df: DataFrame, order: list, partition_by: list[str] | None = None,
                    out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` within its group.

    ``order`` must identify rows uniquely within a group so positions are
    reproducible.
    """
    marked = df.withColumn("__one", F.lit(1).cast("long"))
    ranked = prefix_sum(marked, "__one", order, partition_by, out=out, inclusive=True)
    return ranked.drop("__one")


def global_positions(df: DataFrame, order: list, out: str = "position") -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order``."""
    return group_positions(df, order, None, out)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (distributed take-ordered)."""
    return df.orderBy(*order).limit(k)
