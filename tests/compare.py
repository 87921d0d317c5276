"""Row-set comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("rides", "drivers", "users", "passengers", "classes", "work_areas", "dispatch_offers",
          "ride_ratings", "trip_waypoints", "driver_locations", "topic_messages", "prediction_log")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if isinstance(v, dt.datetime):
        # Spark hands back naive local wall-clock times, DuckDB aware ones.
        return round(v.timestamp(), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-6, extra_columns: bool = False) -> None:
    """Compare as multisets; ``extra_columns`` allows data-dependent columns beyond the SQL's."""
    cols, expected = duck_rows(folder, sql)
    if extra_columns:
        spark_df = spark_df.select(*cols)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            assert _close(a, b, rel), (c, g, w)
