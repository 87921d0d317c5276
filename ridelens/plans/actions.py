"""Review actions for detected ride anomalies, recorded idempotently.

The actions table is unique on (anomaly_id, action_type). Each detection run
inserts its actions in its own folder (overwritten when the run is repeated)
after dropping those already inserted by earlier runs, so an action keeps the
time of its first insertion and rerunning any run changes nothing.
"""

from __future__ import annotations

import posixpath
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.anomaly import RIDE_ANOMALY_RULES_SQL, ride_anomaly_rules
from ridelens.session import fresh_workspace
from ridelens.streaming.sinks import path_exists

ACTIONS_SCHEMA = "anomaly_id string, action_type string, executed_at timestamp, run_key long"


def _run_key(as_of) -> int:
    return int(T.as_utc(as_of).timestamp() * 1_000_000)


def read_actions(spark: SparkSession, table: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], ACTIONS_SCHEMA)
    return spark.read.schema(ACTIONS_SCHEMA).parquet(table)


def record_actions(spark, source, table: str, as_of=T.AS_OF, hours: int = 24) -> None:
    """Insert the actions of one detection run at ``as_of`` unless already present."""
    flagged = ride_anomaly_rules(spark, source, as_of, hours)
    key = _run_key(as_of)
    actions = flagged.select(F.concat_ws(":", "ride_id", "type").alias("anomaly_id"),
                             F.col("action").alias("action_type"),
                             T.lit_ts(as_of).alias("executed_at")).distinct()
    earlier = read_actions(spark, table).where(F.col("run_key") < key).select("anomaly_id", "action_type")
    fresh = actions.join(earlier, ["anomaly_id", "action_type"], "left_anti")
    fresh.write.mode("overwrite").parquet(posixpath.join(table, f"run_key={key}"))


def anomaly_action_upsert(spark, source, as_of=T.AS_OF, table: str | None = None,
                          first_run_offset_hours: int = 12) -> DataFrame:
    """Actions of two overlapping detection runs (as_of - 12 h, then as_of), each inserted once."""
    table = table or fresh_workspace(spark, "anomaly_actions")
    end = T.as_utc(as_of)
    for run_at in (end - timedelta(hours=first_run_offset_hours), end):
        record_actions(spark, source, table, run_at)
    return read_actions(spark, table).select("anomaly_id", "action_type", "executed_at")


# Reference SQL (DuckDB dialect): the two detection runs at 2025-08-31 12:00 and
# 2025-09-01 00:00 UTC, the second inserting only actions the first did not.

def _actions_of_run(run_at: str) -> str:
    rules = RIDE_ANOMALY_RULES_SQL.replace("TIMESTAMPTZ '2025-09-01 00:00:00+00'", f"TIMESTAMPTZ '{run_at}'")
    return (f"SELECT DISTINCT ride_id || ':' || type AS anomaly_id, action AS action_type, "
            f"TIMESTAMPTZ '{run_at}' AS executed_at FROM ({rules})")


ANOMALY_ACTION_UPSERT_SQL = f"""
WITH a1 AS ({_actions_of_run('2025-08-31 12:00:00+00')}),
a2 AS ({_actions_of_run('2025-09-01 00:00:00+00')})
SELECT * FROM a1
UNION ALL
SELECT a2.* FROM a2 ANTI JOIN a1 USING (anomaly_id, action_type)
"""
