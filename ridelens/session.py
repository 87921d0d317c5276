"""Session construction and the shared working folder.

Jobs that write (feature tables, snapshots, stream checkpoints, fitted models) put
their output under the folder named by ``spark.checkpoint.dir``: on a cluster that
is a shared file system every executor can reach, so it survives executor loss.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "ridelens", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises when none is set."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``workspace(spark, 'feature_store')``."""
    return posixpath.join(checkpoint_root(spark), "ridelens", *parts)


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per run)."""
    return workspace(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root + "/ridelens/checkpoints")
    return sc.getCheckpointDir()


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used inside iterative jobs so each round starts from stored rows instead of
    re-planning (and, after an executor loss, recomputing) every earlier round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
