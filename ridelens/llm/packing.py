"""Training batches with little padding.

All texts of a batch are padded to the length of their bucket. The bucket boundaries
that need the least padding over the whole corpus are found by dynamic programming on
the global histogram of lengths. Inside each bucket, texts are dealt into batches that
hold as many padded texts as a token budget allows.

The histogram keeps lengths up to 512 exactly and rounds longer ones up to nine
significant bits, so its size is bounded for any corpus. Large buckets are dealt in
several parts, and only the last batch of a part can be partly filled. Texts without
words get a bucket of length 0 and share batches; a text above the budget gets a batch
of its own. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a bucket that are numbered together.
PART_ROWS = 20_000


def rounded_length(length: Column) -> Column:
    """Lengths above 512, rounded up to nine significant bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 8, F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise total padding."""
    order = np.argsort(lengths)
    length, count = np.asarray(lengths, float)[order], np.asarray(counts, float)[order]
    n = len(length)
    if n <= buckets:
        return [int(x) for x in length]
    below = np.r_[0.0, np.cumsum(count)]
    cost, cut = np.r_[0.0, np.full(n, np.inf)], np.zeros((buckets, n + 1), int)
    for b in range(buckets):
        new = np.full(n + 1, np.inf)
        for end in range(1, n + 1):  # the texts' own tokens are the same for any choice, so padded tokens can stand for padding
            padded = cost[:end] + length[end - 1] * (below[end] - below[:end])
            cut[b, end] = np.argmin(padded)
            new[end] = padded[cut[b, end]]
        cost = new
    found, end = [], n
    for b in reversed(range(buckets)):
        if end == 0:
            break
        found.append(int(length[end - 1]))
        end = cut[b, end]
    return found[::-1]


def pack(docs: DataFrame, length: Column, key: str = "doc_id", buckets: int = 16, budget: int = 16_384) -> DataFrame:
    """Add ``n_tokens``, ``bucket_tokens``, ``batch`` and ``slot`` to each row.

    ``batch`` names a batch within the whole corpus, ``slot`` is the row's place in it.
    Columns of these names that the rows already have are replaced.
    """
    own = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_tokens", "bucket_tokens", "batch", "slot")]
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = docs.select(row, F.col(key).alias("key"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    histogram = measured.groupBy(rounded_length(F.col("n_tokens")).alias("length")).count().collect()
    if not histogram:
        return measured.select(*own, "n_tokens", F.lit(0).cast("long").alias("bucket_tokens"), F.lit("").alias("batch"), F.lit(0).cast("long").alias("slot"))
    bounds = best_boundaries([r["length"] for r in histogram], [r["count"] for r in histogram], buckets)
    low, parts = -1, F.lit(1)
    bucket = F.lit(bounds[-1])
    for bound in bounds:
        rows = sum(r["count"] for r in histogram if low < r["length"] <= bound)
        parts = F.when(F.col("bucket_tokens") == bound, -(-rows // PART_ROWS) or 1).otherwise(parts)
        low = bound
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, bound).otherwise(bucket)
    mixed = F.xxhash64("key", "n_tokens")
    placed = measured.withColumn("bucket_tokens", bucket.cast("long")).withColumn("part", F.pmod(mixed, parts))
    turn = F.row_number().over(Window.partitionBy("bucket_tokens", "part").orderBy(F.xxhash64("key", F.lit(1)), "key")) - 1
    size = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    return placed.withColumn("turn", turn).select(
        *own, "n_tokens", "bucket_tokens", F.concat_ws("-", "bucket_tokens", "part", F.floor(F.col("turn") / size)).alias("batch"),
        (F.col("turn") % size).cast("long").alias("slot"))
