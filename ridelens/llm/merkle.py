"""Merkle manifest of a dataset: proves that a row belongs to it, unchanged.

Rows are the leaves of one tree per group, in order; the roots of the groups are the leaves
of a last tree, whose root stands for the dataset. A node is the SHA-256 of up to ``FANOUT``
children. A row's witness lists its siblings on the way up, for each level those before and
those after it: with the row's hash they give the root again, and no other hash does.

Nodes are appended to a tree one after the other. Each keeps a partial witness, and whenever
a run of siblings is complete, the witnesses of all nodes below it grow by their new
siblings. Aligned blocks of a tree are built this way in parallel, ``LEVELS`` high; their
roots are then appended to the tree above, block by block again, until one node is left, and
what a block's root learns there extends the witnesses of the whole block.

Defined cases: null values have their own mark, so null and empty differ. Null groups form a
group of their own, the first. Rows that are equal in group and order are ordered by their
hash; exact copies are leaves of their own. A group of one row has that row's hash as its
root. An empty table gives an empty manifest.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from ridelens.operators.ranking import group_positions
from ridelens.session import materialize

FANOUT, LEVELS = 16, 3
BLOCK = FANOUT ** LEVELS


def node_hash(digests: bytes) -> bytes:
    """SHA-256 of joined digests in their hexadecimal form."""
    return sha256(digests.hex().encode()).digest()


def row_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


class Tree:
    """A tree under construction, and the witness of every node appended to it."""

    def __init__(self, levels: int):
        self.levels = levels
        self.witnesses: list[list[bytes]] = []
        self.open: list[list[tuple[bytes, int]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        self.open[level].append((digest, first))
        if len(self.open[level]) == FANOUT and level < self.levels:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        joined, size = b"".join(digest for digest, _ in run), len(run[0][0])
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            siblings = joined[:i * size], joined[(i + 1) * size:]
            for witness in self.witnesses[first:end]:
                witness += siblings
        self._add(level + 1, node_hash(joined), run[0][1])

    def close(self) -> bytes:
        """Complete the runs that are still short; returns the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]


def _build_block(group: pa.Table) -> pa.Table:
    group = group.sort_by("at")
    tree = Tree(min(group["height"][0].as_py(), LEVELS))
    for digest in group["digest"].to_pylist():
        tree.append(digest)
    root = tree.close()
    return (group.append_column("witness", pa.array(tree.witnesses, pa.list_(pa.binary())))
            .append_column("root", pa.array([root] * len(group), pa.binary())))


def with_witnesses(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, at, block, height, digest, ...) with their witness and root; ``at`` counts from 0 in each tree."""
    schema = StructType([*nodes.schema, StructField("witness", ArrayType(BinaryType())), StructField("root", BinaryType())])
    found = materialize(nodes.groupBy("tree", "block").applyInArrow(_build_block, schema))
    tops = found.where(F.col("height") > LEVELS).select("tree", F.col("block").alias("at"), (F.col("height") - LEVELS).alias("height"), F.col("root").alias("digest"))
    if tops.isEmpty():
        return found
    above = with_witnesses(tops.distinct().withColumn("block", F.floor(F.col("at") / BLOCK)))
    above = above.select("tree", F.col("at").alias("block"), F.col("witness").alias("more"), F.col("root").alias("top"))
    extended = F.when(F.col("more").isNull(), F.col("witness")).otherwise(F.concat("witness", "more"))
    return found.join(above, ["tree", "block"], "left").select(*nodes.columns, extended.alias("witness"), F.coalesce("top", "root").alias("root"))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves with their place in their tree, its block, and ``height``, the levels above them."""
    placed = group_positions(leaves, order, ["tree"], out="at").withColumn("at", F.col("at") - 1)
    placed = materialize(placed.withColumn("block", F.floor(F.col("at") / BLOCK)))
    height = reduce(Column.__add__, [F.when(F.col("last") >= FANOUT ** level, 1).otherwise(0) for level in range(15)])
    # One row per block, not per tree, so that the rows of a large tree stay spread over many tasks.
    heights = placed.groupBy("tree").agg(F.max("at").alias("last")).select("tree", height.alias("height"), F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / BLOCK))).alias("block"))
    return placed.join(heights, ["tree", "block"])


def manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, *kept: Column) -> DataFrame:
    """All rows with ``leaf``, the ``subroot`` of their group, the dataset's ``root`` and the ``witness`` between.

    ``leaf`` is the row's hash, as ``row_hash`` gives it. The columns ``kept`` come first.
    """
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, order.alias("order"), leaf.alias("digest"), F.struct(*kept).alias("row"))
    within = with_witnesses(_numbered(leaves, ["order", "digest"]))
    subroots = within.groupBy("tree").agg(F.first("root").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    above = with_witnesses(_numbered(subroots, ["name"])).select(F.col("name").alias("tree"), F.col("witness").alias("more"), F.col("root").alias("top"))
    return within.join(above, "tree").select("row.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                                             F.col("top").alias("root"), F.concat("witness", "more").alias("witness"))


@F.pandas_udf(BinaryType())
def folded(leaf: pd.Series, witness: pd.Series) -> pd.Series:
    """The root that a leaf's hash gives with a witness."""
    def fold(digest: bytes, siblings: list[bytes]) -> bytes:
        for before, after in zip(siblings[::2], siblings[1::2]):
            digest = node_hash(before + digest + after)
        return digest

    return pd.Series([fold(*row) for row in zip(leaf, witness)], index=leaf.index, dtype=object)
