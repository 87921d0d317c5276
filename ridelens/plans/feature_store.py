"""Feature store refresh: every feature family rebuilt and stored as its own table.

Each family is planned and written independently, so one family's failure is
logged and reported, and the others still run. A table is replaced as a whole by a
new version, so a rerun with the same ``as_of`` leaves identical tables and a failed
one leaves the last good table (see :mod:`ridelens.sources.versions`). Identifier
columns are stored as text so downstream readers never depend on the key type
of the source system.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridelens.functions import time as T
from ridelens.plans import anomaly, churn, demand, dispatch, eta, fraud, surge
from ridelens.session import workspace
from ridelens.sources.versions import read_newest, write_version

LOG = logging.getLogger(__name__)

FAMILIES = {
    "demand": demand.demand_zone_hour_features,
    "surge": surge.surge_features,
    "churn": churn.churn_features_labeled,
    "eta": eta.eta_features,
    "fraud": fraud.fraud_features,
    "dispatch": dispatch.dispatch_offer_features,
    "anomaly": anomaly.ride_anomaly_features,
}


def _ids_as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        is_id = f.name == "id" or f.name.endswith("_id")
        cols.append(F.col(f.name).cast(StringType()).alias(f.name) if is_id else F.col(f.name))
    return df.select(*cols)


def write_family(spark: SparkSession, source, family: str, root: str, as_of=T.AS_OF) -> int:
    """Rebuild one family, replace its table and return the rows written."""
    folder = write_version(_ids_as_text(FAMILIES[family](spark, source, as_of)), posixpath.join(root, family))
    return spark.read.parquet(folder).count()


def stored_features(spark: SparkSession, family: str, root: str | None = None) -> DataFrame:
    """The family's table as the last successful refresh left it."""
    return read_newest(spark, posixpath.join(root or workspace(spark, "feature_store"), family))


def feature_store_refresh(spark, source, as_of=T.AS_OF, root: str | None = None) -> DataFrame:
    """Write every family's table under ``root`` and report one status row per family."""
    root = root or workspace(spark, "feature_store")
    report = []
    for family in FAMILIES:
        try:
            report.append((family, "success", write_family(spark, source, family, root, as_of)))
        except Exception:
            LOG.exception("feature family %s failed", family)
            report.append((family, "failed", 0))
    return spark.createDataFrame(report, "family string, status string, row_count bigint")
