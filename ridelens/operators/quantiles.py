"""Exact, linearly interpolated quantiles without gathering a column in one task.

``percentile``/``median`` keep every distinct value of a group in one buffer
for the final merge, so a whole-table quantile of a continuous column ends in a
single task. Here values are first reduced to (value, count) pairs (map-side
combined), their running counts come from range-partitioned prefix sums
(:func:`ridelens.operators.ranks.prefix_sum`), and each requested rank is found
by joining a handful of target rows to the value whose count range holds it.

The result equals SQL ``percentile_cont``: with ``n`` values sorted ascending
and ``pos = q·(n − 1)``, ``v[floor(pos)] + (pos − floor(pos))·(v[ceil(pos)] −
v[floor(pos)])``, written as Spark's ``percentile`` writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.ranks import prefix_sum


def quantile_values(long: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """``(keys..., name, quantile)`` for ``targets`` rows ``(keys..., name, q)`` over ``long`` ``(keys..., value)``.

    ``targets`` without the key columns apply to every key. Keys without any
    non-null value give no row.
    """
    counts = (long.where(F.col("value").isNotNull())
              .groupBy(*keys, F.col("value").cast("double").alias("__v"))
              .agg(F.count(F.lit(1)).alias("__c")))
    ranked = prefix_sum(counts, "__c", ["__v"], keys, out="__before")
    sizes = counts.groupBy(*keys).agg(F.sum("__c").alias("__n"))
    pos = (F.col("__n") - 1).cast("double") * F.col("q")
    keyed = bool(keys) and all(k in targets.columns for k in keys)
    wanted = (targets.join(sizes, keys) if keyed else sizes.crossJoin(F.broadcast(targets))).select(
        *keys, "name", pos.alias("__pos"))
    wanted = wanted.withColumn("__lo", F.floor("__pos").cast("long")).withColumn("__hi", F.ceil("__pos").cast("long"))
    ends = wanted.select(*keys, "name", "__pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("end"), F.col("__lo").alias("rank")),
        F.struct(F.lit("hi").alias("end"), F.col("__hi").alias("rank")))).alias("e")).select(
        *keys, "name", "__pos", "e.end", "e.rank")
    # A few target rows per key; each counted value is compared with those of its key only.
    cond = (F.col("r.__before") <= F.col("t.rank")) & (F.col("t.rank") < F.col("r.__before") + F.col("r.__c"))
    for k in keys:
        cond = cond & (F.col(f"t.{k}") == F.col(f"r.{k}"))
    hit = ends.alias("t").join(ranked.alias("r"), cond).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], F.col("t.name").alias("name"),
        F.col("t.__pos").alias("__pos"), F.col("t.end").alias("end"), F.col("t.rank").alias("rank"),
        F.col("r.__v").alias("v"))
    both = hit.groupBy(*keys, "name", "__pos").agg(
        F.max(F.when(F.col("end") == "lo", F.col("v"))).alias("__vlo"),
        F.max(F.when(F.col("end") == "hi", F.col("v"))).alias("__vhi"),
        F.max(F.when(F.col("end") == "lo", F.col("rank"))).alias("__lo"),
        F.max(F.when(F.col("end") == "hi", F.col("rank"))).alias("__hi"))
    value = F.when(F.col("__hi") == F.col("__lo"), F.col("__vlo")).otherwise(
        (F.col("__hi") - F.col("__pos")) * F.col("__vlo") + (F.col("__pos") - F.col("__lo")) * F.col("__vhi"))
    return both.select(*keys, "name", value.alias("quantile"))


def column_quantiles(df: DataFrame, requests: dict[str, tuple[str, float]]) -> DataFrame:
    """One row with a column per request ``out_name: (column, q)`` (null when a column has no values)."""
    spark = df.sparkSession
    columns = sorted({c for c, _ in requests.values()})
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("p")
    ).select("p.feature", "p.value")
    targets = spark.createDataFrame([(c, name, float(q)) for name, (c, q) in requests.items()],
                                    "feature string, name string, q double")
    got = quantile_values(long, ["feature"], targets)
    row = got.agg(*[F.max(F.when(F.col("name") == name, F.col("quantile"))).alias(name) for name in requests])
    return row


def grouped_quantiles(df: DataFrame, value: str, keys: list[str], requests: dict[str, float]) -> DataFrame:
    """Per key (keys with values only), one column per request ``out_name: q`` of ``value``."""
    spark = df.sparkSession
    long = df.select(*keys, F.col(value).cast("double").alias("value"))
    targets = spark.createDataFrame([(name, float(q)) for name, q in requests.items()], "name string, q double")
    got = quantile_values(long, keys, targets)
    return got.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == n, F.col("quantile"))).alias(n)
                                    for n in requests])
