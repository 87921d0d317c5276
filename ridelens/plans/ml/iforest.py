"""Isolation forest (Liu, Ting and Zhou, 2008) grown and applied with Spark.

Each tree is grown from its own subsample of at most 256 rows inside
``applyInPandas`` (one group per tree). The forest is bounded by
n_trees x (2·256 - 1) nodes whatever the data size, so it is stored as a small
table and shipped to the executors that score every row in Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.operators.quantiles import column_quantiles
from ridelens.plans.ml import registry
from ridelens.plans.quality import TRAINING_SET_COLUMNS, require_ok
from ridelens.session import materialize

#: Name under which the forest is stored.
FOREST = "fraud_isolation_forest"
EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = ("tree_id int, node_id int, feature int, threshold double, left int, right int, "
               "size long, depth int")


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _grow(features: list[str], seed: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng(seed * 100_003 + tree_id)
        x = pdf[features].to_numpy(dtype=float)
        limit = int(math.ceil(math.log2(max(len(x), 2))))
        nodes = []

        def build(rows: np.ndarray, depth: int) -> int:
            node_id = len(nodes)
            nodes.append([tree_id, node_id, -1, 0.0, -1, -1, len(rows), depth])
            if len(rows) <= 1 or depth >= limit:
                return node_id
            sub = x[rows]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if len(candidates) == 0:
                return node_id
            q = int(rng.choice(candidates))
            p = float(rng.uniform(lo[q], hi[q]))
            go_left = sub[:, q] < p
            nodes[node_id][2], nodes[node_id][3] = q, p
            nodes[node_id][4] = build(rows[go_left], depth + 1)
            nodes[node_id][5] = build(rows[~go_left], depth + 1)
            return node_id

        build(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree_id", "node_id", "feature", "threshold", "left", "right",
                                            "size", "depth"])
    return grow


def fit_forest(df: DataFrame, id_col: str, features: list[str], n_trees: int = 300,
               sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Grow the forest; returns its node table."""
    n = df.count()
    psi = min(sample_size, n)
    q = 1.0 if n <= sample_size else min(1.0, 4.0 * sample_size / n)

    def key(tree: Column) -> Column:
        return F.xxhash64(F.lit(seed), tree, F.col(id_col).cast("string"))

    # Trees are chosen inside the row, so a row is copied only for the trees that sample it.
    chosen = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: F.pmod(key(tree), F.lit(1_000_000_000)) / 1e9 < q)
    exploded = df.select(id_col, *features, F.explode(chosen).alias("tree_id")).withColumn("__k", key(F.col("tree_id")))
    sample = (exploded.withColumn("__rn", F.row_number().over(Window.partitionBy("tree_id").orderBy("__k", id_col)))
              .where(F.col("__rn") <= psi).drop("__k", "__rn"))
    return sample.groupBy("tree_id").applyInPandas(_grow(features, seed), NODE_SCHEMA)


def _walkable(tree: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Feature, threshold, both children and path length per node, and the height; a leaf leads to itself."""
    tree = tree.sort_values("node_id")
    leaf = tree["feature"].to_numpy() < 0
    itself = np.arange(len(tree))
    children = np.stack([np.where(leaf, itself, tree["left"]), np.where(leaf, itself, tree["right"])], axis=1)
    path = tree["depth"].to_numpy() + np.array([average_path(size) for size in tree["size"]])
    return np.where(leaf, 0, tree["feature"]), tree["threshold"].to_numpy(), children.ravel(), path, int(tree["depth"].max())


def _path_lengths(x: np.ndarray, tree: tuple) -> np.ndarray:
    """Path length of each column of ``x``, which has a row per feature."""
    feature, threshold, children, path, height = tree
    values, rows, node = x.ravel(), np.arange(x.shape[1]), np.zeros(x.shape[1], np.int64)
    for _ in range(height):
        left = values.take(feature.take(node) * len(rows) + rows) < threshold.take(node)
        node = children.take(2 * node + 1 - left)
    return path.take(node)


def score_forest(df: DataFrame, id_col: str, features: list[str], forest: DataFrame) -> DataFrame:
    """``anomaly_score = 2^(-E[h(x)] / c(n))`` for every row, with the n rows that each tree was grown from."""
    nodes = forest.orderBy("tree_id", "node_id").toPandas()  # bounded: trees x (2·256 - 1) rows
    trees = [_walkable(tree) for _, tree in nodes.groupby("tree_id")]
    bc = df.sparkSession.sparkContext.broadcast(trees)
    cn = average_path(int(nodes["size"].max())) if len(nodes) else 0.0

    def score(batches):
        forest_trees = bc.value
        for pdf in batches:
            x = np.ascontiguousarray(pdf[features].to_numpy(dtype=float).T)
            h = np.zeros(len(pdf))
            for tree in forest_trees:
                h += _path_lengths(x, tree)
            e = h / max(len(forest_trees), 1)
            yield pd.DataFrame({id_col: pdf[id_col], "anomaly_score": np.power(2.0, -e / cn) if cn > 0 else 0.5})

    return df.select(id_col, *features).mapInPandas(score, f"{id_col} string, anomaly_score double")


def fraud_isolation_forest(spark, source, as_of=T.AS_OF, n_trees: int = 300, sample_size: int = 256,
                           seed: int = 42, rows: DataFrame | None = None) -> DataFrame:
    """Isolation-forest scores of the fraud features; the top share is flagged.

    A tree splits a column somewhere between its smallest and largest value, so standardised
    columns give the same forest. It is grown from plain ones and can score new rows as they are.
    """
    from ridelens.plans.fraud import FRAUD_TRAINING_FEATURES, fraud_training_set_weak_labels
    name = "fraud_training_set_weak_labels"
    rows = materialize(fraud_training_set_weak_labels(spark, source, as_of)) if rows is None else rows
    rows = require_ok(rows, TRAINING_SET_COLUMNS[name], name)
    forest = fit_forest(rows, "ride_id", FRAUD_TRAINING_FEATURES, n_trees, sample_size, seed)
    forest_path = registry.model_path(spark, FOREST)
    forest.write.mode("overwrite").parquet(forest_path)
    scores = score_forest(rows, "ride_id", FRAUD_TRAINING_FEATURES, spark.read.parquet(forest_path))
    # Read several times below: every row walks through all trees only once.
    scored = materialize(scores.join(rows.select("ride_id", "is_fraud"), "ride_id"))
    # the quantile level must be a literal, so the contamination (one number) is read first
    c_val = scored.agg(F.greatest(F.avg("is_fraud"), F.lit(0.005)).alias("c")).first()["c"]
    t_row = column_quantiles(scored, {"threshold": ("anomaly_score", 1.0 - c_val)})
    out = scored.crossJoin(F.broadcast(t_row)).select(
        "ride_id", "anomaly_score", (F.col("anomaly_score") >= F.col("threshold")).alias("is_anomaly"), "is_fraud")
    flagged = F.col("is_anomaly")
    fraud = F.col("is_fraud") == 1
    metrics = out.agg(
        F.avg(flagged.cast("double")).alias("anomaly_rate"),
        (F.count(F.when(flagged & fraud, 1)) / F.greatest(F.count(F.when(flagged, 1)), F.lit(1))).alias("precision"),
        (F.count(F.when(flagged & fraud, 1)) / F.greatest(F.count(F.when(fraud, 1)), F.lit(1))).alias("recall"))
    from ridelens.plans.ml.models import long_metrics
    registry.log_metrics(spark, "fraud_detector", long_metrics(metrics), as_of)
    return out
