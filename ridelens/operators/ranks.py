"""Ranks and running totals that do not gather a group into one task.

Both work on value counts: rows are first reduced to one row per (group,
value) — a map-side combined aggregate — and the running total over the sorted
distinct values is then computed with range partitioning, local running sums
and per-partition offsets (see :mod:`ridelens.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import materialize


def prefix_sum(df: DataFrame, value: str, order: list[str], partition_by: list[str] | None = None,
               out: str = "prefix", inclusive: bool = False, num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` over ``order`` within ``partition_by`` groups.

    Exclusive by default (the sum of rows strictly before). ``order`` must be
    unique within a group.
    """
    keys = list(partition_by or [])
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored before it is read twice: range bounds are sampled anew each time a plan runs.
    ranged = materialize(df.repartitionByRange(n, *keys, *order).withColumn("__pid", F.spark_partition_id()))
    frame = Window.partitionBy("__pid", *keys).orderBy(*order)
    running = F.sum(value).over(frame.rowsBetween(Window.unboundedPreceding, 0))
    local = ranged.withColumn("__local", running)
    sizes = local.groupBy(*keys, "__pid").agg(F.sum(value).alias("__part"))
    before = F.sum("__part").over(Window.partitionBy(*keys).orderBy("__pid")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("__off", F.coalesce(before, F.lit(0))).drop("__part")
    res = local.join(offsets, [*keys, "__pid"])
    total = F.col("__off") + F.col("__local")
    if not inclusive:
        total = total - F.col(value)
    return res.withColumn(out, total).drop("__pid", "__local", "__off")


def average_ranks(df: DataFrame, value: str, partition_by: list[str], extra_sums: dict | None = None) -> DataFrame:
    """Per (group, distinct value): count, average 1-based rank of that value, and extra sums.

    Tied values share the mean of the ranks they occupy. ``extra_sums`` maps an
    output name to a column summed per value (e.g. the number of positives).
    """
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for name, col in (extra_sums or {}).items():
        aggs.append(F.sum(col).alias(name))
    counts = df.groupBy(*partition_by, value).agg(*aggs)
    ranked = prefix_sum(counts, "cnt", [value], partition_by, out="before")
    return ranked.withColumn("avg_rank", F.col("before") + (F.col("cnt") + 1) / 2.0)
