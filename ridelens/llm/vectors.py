"""Embeddings as rows (id, v), ready for distances in double precision."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """The vectors that can be compared, one row (id, v) per key.

    Left out are null and zero vectors, vectors with null, infinite or not-a-number
    components, those without a key, and those whose length isn't the most frequent one.
    Of several vectors under one key the smallest counts.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    good = rows.select(F.col(key).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & v.isNotNull() & finite)
    length = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return good.where(F.size("v") == (length["n"] if length else 0)).groupBy("id").agg(F.min("v").alias("v"))


def matrix(column: pd.Series) -> np.ndarray:
    """The vectors of a column as rows of one array."""
    return np.array(column.tolist(), dtype=np.float64) if len(column) else np.empty((0, 0))
