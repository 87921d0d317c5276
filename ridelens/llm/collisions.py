"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected onto many random directions. Sorted along one direction, near
duplicates stand close together, and best told apart from the rest at the far ends, where
few vectors are. So each vector enters only the sorted lists of those directions, of
several sets, along which it reaches farthest. Two vectors collide in a list if one lies
in the window centred at the other. Pairs with enough collisions over all lists are
verified by their cosine. The count that is enough is calibrated on random pairs that are
just similar enough, so that the wanted share of them passes.

Equal directions are merged first and count with their number. In a list, pairs are
counted and verified where its vectors are and never leave the task: it returns how many
links each vector has, and one link each to the smallest vector it reaches. Long lists are
cut into blocks that are compared two by two in different tasks. The number of
directions grows with the number of vectors, which keeps ordinary lists short.

Vectors that are null, zero or not finite link with nothing and stay in the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.vectors import matrix, usable_vectors
from ridelens.session import materialize

#: Sets of directions, and the lists of each set that a vector enters.
SETS, ENTERED = 10, 2
#: Vectors in an ordinary list, and in a block of a long one.
LIST_ROWS, BLOCK_ROWS = 128, 1024
MOST_DIRECTIONS = 4096


class Projections:
    """Directions in ``SETS`` sets, and the lists that vectors enter along them."""

    def __init__(self, dims: int, directions: int, least: float):
        self.axes = np.random.default_rng(3).standard_normal((SETS, directions, dims))
        self.directions = directions
        #: The difference of two projections varies by the distance of the vectors; three times that rarely fails.
        self.window = 3 * (2 - 2 * least) ** 0.5
        self.enough = 1

    def lists(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List numbers and places in them, SETS * ENTERED for each unit vector."""
        numbers, places = [], []
        for s, axes in enumerate(self.axes):
            along = unit @ axes.T
            far = np.argpartition(-np.abs(along), ENTERED - 1, axis=1)[:, :ENTERED]
            value = np.take_along_axis(along, far, axis=1)
            numbers.append((s * self.directions + far) * 2 + (value > 0))
            places.append(np.abs(value))
        return np.hstack(numbers).astype(np.int64), np.hstack(places)

    def collisions(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Number of collisions of each row of a with the same row of b, and the first list where they collide."""
        count, first = np.zeros(len(a[0]), np.int64), np.full(len(a[0]), np.iinfo(np.int64).max)
        for s in range(0, SETS * ENTERED, ENTERED):
            for i in range(s, s + ENTERED):
                for j in range(s, s + ENTERED):
                    hit = (a[0][:, i] == b[0][:, j]) & (np.abs(a[1][:, i] - b[1][:, j]) <= self.window)
                    count += hit
                    first = np.where(hit, np.minimum(first, a[0][:, i]), first)
        return count, first

    def calibrate(self, least: float, recall: float) -> Projections:
        """Ask for as many collisions as ``recall`` of the pairs with similarity ``least`` have."""
        rng = np.random.default_rng(4)
        a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.standard_normal((2, 2000, self.axes.shape[2])))
        across = b - (a * b).sum(axis=1, keepdims=True) * a
        across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-300)
        count, _ = self.collisions(self.lists(a), self.lists(least * a + (1 - least ** 2) ** 0.5 * across))
        self.enough = max(1, int(np.quantile(count, 1 - recall)))
        return self


def _smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows reaches by links (a, b)."""
    reach = np.arange(n)
    while True:
        low = np.minimum(reach[a], reach[b])
        new = reach.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == reach).all():
            return reach
        reach = new


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9,
                   recall: float = 0.99) -> DataFrame:
    """One row per row of ``vectors``: the key, ``n_links``, ``component`` and ``kept`` (one key per component)."""
    rows = usable_vectors(vectors, key, vector)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    members = materialize(rows.withColumn("same", F.sha2(F.to_json(F.transform("v", lambda x: x)), 256)))
    classes = members.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("v").alias("v"))
    classes = materialize(classes.withColumn("norm", length))
    total, dims = classes.count(), (classes.select(F.size("v")).first() or [1])[0]
    wanted = 2 ** int(np.ceil(np.log2(max(total * ENTERED / 2 / LIST_ROWS, 16))))
    lines = Projections(dims, min(wanted, MOST_DIRECTIONS), least).calibrate(least, recall)

    def enter(batches):
        for batch in batches:
            for i in range(0, len(batch), 2048):
                part = batch.iloc[i:i + 2048]
                v = matrix(part["v"])
                numbers, places = lines.lists(v / np.linalg.norm(v, axis=1, keepdims=True))
                yield part[["id", "weight", "v"]].assign(lists=list(numbers), places=list(places))

    entered = materialize(classes.mapInPandas(enter, "id long, weight long, v array<double>, lists array<long>, places array<double>"))
    listed = entered.withColumn("list", F.explode("lists"))
    blocks = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("size")).where("size > 1").drop("size")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    listed = listed.join(materialize(blocks), "list").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    listed = listed.withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))

    def compare(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        number, x, y = group
        rows = rows.sort_values("id")
        ids, weight, v, block = rows["id"].to_numpy(), rows["weight"].to_numpy(), matrix(rows["v"]), rows["own"].to_numpy()
        v = v / np.linalg.norm(v, axis=1, keepdims=True)
        signs = np.array(rows["lists"].tolist()), np.array(rows["places"].tolist())
        place = signs[1][signs[0] == number]
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], place[order] + lines.window, side="right")
        found = []
        for i in range(0, len(rows), 64):  # the window to the right of each; to the left it is the other's
            size = ends[i:i + 64] - np.arange(i, min(i + 64, len(rows))) - 1
            a = np.repeat(np.arange(i, i + len(size)), size)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(size) - size, size)
            a, b = order[a], order[b]
            if x != y:
                a, b = a[block[a] != block[b]], b[block[a] != block[b]]
            count, first = lines.collisions((signs[0][a], signs[1][a]), (signs[0][b], signs[1][b]))
            mine = (count >= lines.enough) & (first == number)  # each pair is judged in the first list they share
            a, b = a[mine], b[mine]
            near = (v[a] * v[b]).sum(axis=1) >= least
            found.append((a[near], b[near]))
        a, b = (np.concatenate(side) for side in zip(*found))
        links = np.bincount(a, weight[b], len(rows)) + np.bincount(b, weight[a], len(rows))
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "smallest": ids[_smallest_reached(len(rows), a, b)][some]})

    found = materialize(listed.groupBy("list", "x", "y").applyInPandas(compare, "id long, links long, smallest long"))
    groups = connected_components(found, "id", "smallest").withColumnRenamed("node", "id")
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id")
    merged = classes.select("same", "id", "weight").join(linked, "id", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    judged = members.select(F.col("id").alias("_id"), "same").join(merged, "same").drop("same")
    component = F.coalesce("component", F.col(key).cast("long"))
    return vectors.select(key).join(judged, F.col(key) == F.col("_id"), "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"), F.coalesce(F.col(key) == component, F.lit(True)).alias("kept"))
