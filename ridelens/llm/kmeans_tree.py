"""Nearest neighbours through a tree of k-means centres.

The tree is fitted on a bounded sample; every vector is then filed in a leaf. A query
walks the tree best bin first: a priority queue hands out the closest branch not yet
opened, so leaves come in order of promise. How many leaves each query visits is
calibrated: for some queries the true neighbours are found among all vectors, and visits
are widened until these queries would have met the wanted share of them. A query whose
leaves hold too few vectors goes on until it has enough.

Each (leaf, query) visit is computed where the leaf's vectors are. Leaves with many
vectors or visitors are cut into parts, so a dense leaf doesn't land in one task.
Distances are Euclidean, in double precision; ties go to the smaller key. A query that
has fewer candidates than neighbours wanted gets all of them; one with an unusable
vector, and an empty table, get none.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.vectors import matrix, usable_vectors
from ridelens.session import materialize

#: Vectors the tree is fitted on, at most, and queries that calibrate the visits.
SAMPLE, CALIBRATION = 20_000, 256
BRANCHES, LEAF_ROWS = 12, 400
#: Rows and visiting queries of a leaf that one task compares at once.
PART_ROWS, PART_QUERIES = 8192, 4096


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        for j in range(k):
            if (mine := nearest == j).any():
                centres[j] = x[mine].mean(axis=0)
    return centres, _nearest(x, centres)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * x @ centres.T, axis=1)


class KMeansTree:
    """Inner nodes hold centres and children; leaves are numbered."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 11):
        self.leaves, self._rng = 0, np.random.default_rng(seed)
        self.root = self._grow(sample, max(leaves, 1))

    def _grow(self, x: np.ndarray, leaves: int):
        k = min(BRANCHES, leaves, len(x))
        if k > 1:
            centres, nearest = _kmeans(x, k, self._rng)
        if k < 2 or (nearest == nearest[0]).all():  # nothing to split, as among copies of one vector
            self.leaves += 1
            return self.leaves - 1
        return centres, [self._grow(x[nearest == j], round(leaves * (nearest == j).mean())) for j in range(k)]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf in which each vector is filed."""
        found = np.zeros(len(x), np.int64)

        def descend(node, rows: np.ndarray) -> None:
            if isinstance(node, int):
                found[rows] = node
            elif len(rows):
                nearest = _nearest(x[rows], node[0])
                for j, child in enumerate(node[1]):
                    descend(child, rows[nearest == j])

        descend(self.root, np.arange(len(x)))
        return found

    def by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, the most promising first."""
        queue, order = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            for distance, child in zip(((node[0] - query) ** 2).sum(axis=1), node[1]):
                order += 1
                heapq.heappush(queue, (float(distance), order, child))


def _leaves_to_visit(tree: KMeansTree, query: np.ndarray, visits: int, sizes: dict[int, int], rows: int) -> list[int]:
    """The most promising leaves: at least ``visits``, and more until they hold ``rows`` vectors."""
    leaves, held = [], 0
    for leaf in tree.by_promise(query):
        if len(leaves) >= visits and held >= rows:
            break
        leaves.append(leaf)
        held += sizes.get(leaf, 0)
    return leaves


def closest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest rows of each query, itself left out, as (query_id, vec_id, score)."""
    found = []
    squares = (rows ** 2).sum(axis=1)
    for i in range(0, len(queries), 256):
        part = squares - 2 * queries[i:i + 256] @ rows.T
        part[query_ids[i:i + 256, None] == ids] = np.inf
        limit = np.partition(part, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
        # The quick form of the distance is only good for a choice; the few chosen are measured exactly.
        q, r = np.nonzero((part <= limit[:, None] + 1e-9 * (1 + np.abs(limit[:, None]))) & np.isfinite(part))
        score = np.sqrt(((queries[i + q] - rows[r]) ** 2).sum(axis=1))
        found.append(pd.DataFrame({"query_id": query_ids[i + q], "vec_id": ids[r], "score": score}))
    best = pd.concat(found).sort_values(["query_id", "score", "vec_id"])
    return best.groupby("query_id").head(k)


def _calibrated_visits(tree: KMeansTree, filed: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that the calibration queries meet the wanted share of their true neighbours."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION).toPandas()
    q, q_ids = matrix(sample["v"]), sample["id"].to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                best = closest(q, q_ids, matrix(batch["v"]), batch["id"].to_numpy(), k)
                yield best.merge(batch[["id", "leaf"]], left_on="vec_id", right_on="id").drop(columns="id")

    near = filed.mapInPandas(scan, "query_id long, vec_id long, score double, leaf long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    leaves = near.withColumn("rank", rank).where(F.col("rank") <= k).toPandas()
    place = {i: {leaf: n for n, leaf in enumerate(tree.by_promise(v), 1)} for i, v in zip(q_ids, q)}
    visits = np.sort([place[i][leaf] for i, leaf in zip(leaves["query_id"], leaves["leaf"])])
    return int(visits[min(int(np.ceil(recall * len(visits))), len(visits)) - 1]) if len(visits) else 1


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = 10, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest vectors of each row for which ``is_query`` holds: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the column ``id``, which holds the key.
    """
    rows = materialize(usable_vectors(vectors, key, vector))
    total = rows.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = rows.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 30)) < share * (1 << 30)).select("v").toPandas()
    tree = KMeansTree(matrix(sample["v"]), min(total // LEAF_ROWS, SAMPLE // 8))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(matrix(batch["v"])))

    filed = materialize(rows.mapInPandas(file, "id long, v array<double>, leaf long"))
    queries = rows.where(is_query)
    visits = _calibrated_visits(tree, filed, queries, k, recall)
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i:i + 256]
                yield part.assign(leaf=[_leaves_to_visit(tree, v, visits, sizes, k + 1) for v in matrix(part["v"])]).explode("leaf").astype({"leaf": "int64"})

    visiting = queries.mapInPandas(visit, "id long, v array<double>, leaf long")
    parts = (filed.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("row_parts"))
             .join(visiting.groupBy("leaf").agg(F.ceil(F.count("*") / PART_QUERIES).alias("query_parts")), "leaf"))
    parts = materialize(parts)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return side.join(parts, "leaf").select("leaf", "id", "v", F.pmod(F.xxhash64("id"), F.col(own)).alias(own), copies)

    def compare(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return closest(matrix(asked["v"]), asked["id"].to_numpy(), matrix(held["v"]), held["id"].to_numpy(), k)

    by = ["leaf", "row_parts", "query_parts"]
    found = (dealt(visiting, "query_parts", "row_parts").groupBy(*by)
             .cogroup(dealt(filed, "row_parts", "query_parts").groupBy(*by))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
