"""Window operators.

``trailing_count`` is the one-hour "how many events of the same key in the last
hour" count. A plain ``Window.partitionBy(key)`` would put every row of a hot key
(a corporate account booking a tenth of all rides) into one task. Instead rows
are bucketed by time: each row is placed in its own bucket and copied, as
context, into the next one. A key's partition then holds at most two buckets of
its rows, and the range frame ``[t - span, t]`` still sees every row it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.time import US_PER_DAY, US_PER_HOUR, floor_div, micros
from ridelens.operators.ranks import prefix_sum


def trailing_count(df: DataFrame, key: str, ts: str, out: str,
                   span_us: int = US_PER_HOUR, weight: Column | None = None) -> DataFrame:
    """Add ``out`` = rows of the same ``key`` with ``ts`` in ``[t - span, t]``.

    Ties (equal timestamps) are counted, the row itself included. A null key is
    one group. ``weight`` (0/1 column) restricts which rows are counted; every row
    still gets its own count.
    """
    w_col = "__w"
    us_col, bucket_col, own_col = "__us", "__bucket", "__own"
    base = df.withColumn(us_col, micros(ts)).withColumn(
        w_col, (weight if weight is not None else F.lit(1)).cast("long"))
    base = base.withColumn(bucket_col, floor_div(F.col(us_col), span_us))
    own = base.withColumn(own_col, F.lit(True))
    context = (base.where(F.col(w_col) > 0)
               .withColumn(bucket_col, F.col(bucket_col) + 1)
               .withColumn(own_col, F.lit(False)))
    both = own.unionByName(context)
    win = (Window.partitionBy(key, bucket_col).orderBy(us_col)
           .rangeBetween(-span_us, 0))
    counted = both.withColumn(out, F.sum(w_col).over(win))
    return counted.where(F.col(own_col)).drop(us_col, bucket_col, own_col, w_col)


def rolling_mean_rows(col: str, partition: list[str], order: list, rows: int) -> Column:
    """Mean over this row and the ``rows - 1`` preceding rows of the partition."""
    win = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return F.avg(col).over(win)


def previous_value(col: str, partition: list[str], order: list) -> Column:
    return F.lag(col, 1).over(Window.partitionBy(*partition).orderBy(*order))


def rolling_mean_rows_balanced(df: DataFrame, value: str, partition: list[str], order: list[str],
                               windows: dict[str, int], block_rows: int = 100_000) -> DataFrame:
    """For each ``out: rows`` of ``windows`` add ``out`` = mean of non-null ``value``
    over this row and the ``rows - 1`` rows before it.

    Same result as :func:`rolling_mean_rows`, for groups of any size (a busy pickup
    cell): rows are numbered within their group and cut into blocks, and the last rows
    of each block are copied into the next one as context, so a task sorts one block.
    ``order`` must be unique within a group.
    """
    context_rows = max(windows.values()) - 1
    numbered = prefix_sum(df.withColumn("__one", F.lit(1)), "__one", order, partition, out="__pos").drop("__one")
    own = numbered.withColumn("__block", F.floor(F.col("__pos") / block_rows)).withColumn("__own", F.lit(True))
    context = (own.where(F.col("__pos") % block_rows >= block_rows - context_rows)
               .withColumn("__block", F.col("__block") + 1).withColumn("__own", F.lit(False)))
    both = own.unionByName(context)
    for out, rows in windows.items():
        both = both.withColumn(out, rolling_mean_rows(value, [*partition, "__block"], ["__pos"], rows))
    return both.where("__own").drop("__pos", "__block", "__own")


def totals_so_far(rows: DataFrame, changes: DataFrame, key: str, at: str, sums: list[str],
                  largest: list[str] = (), block_us: int = US_PER_DAY) -> DataFrame:
    """Add to every row the sums and largest values of its key's ``changes`` up to its own time ``at``.

    ``at`` holds microseconds in both tables; a change at exactly a row's time counts. Each key
    is cut into blocks of time: a task sorts one block, and the totals of earlier blocks, one
    row per key and block, are added afterwards. Rows without changes before them get null.
    """
    names = [*sums, *largest]
    pick = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(largest, F.max)}
    both = rows.withColumn("__own", F.lit(True)).unionByName(
        changes.where(F.col(key).isNotNull()).withColumn("__own", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("__block", floor_div(F.col(at), block_us))
    within = Window.partitionBy(key, "__block").orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy(key, "__block").agg(*[pick[c](c).alias(c) for c in names]).select(
        key, "__block", *[pick[c](c).over(earlier).alias(f"__before_{c}") for c in names])
    inside = both.select(*[c for c in both.columns if c not in names], *[pick[c](c).over(within).alias(c) for c in names])
    joined = inside.where("__own").join(blocks, [key, "__block"], "left")
    total = {c: F.coalesce(F.col(c) + F.col(f"__before_{c}"), F.col(c), F.col(f"__before_{c}")) for c in sums}
    total |= {c: F.greatest(c, f"__before_{c}") for c in largest}
    return joined.select(*rows.columns, *[total[c].alias(c) for c in names])
