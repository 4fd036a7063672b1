"""Run reference SQL on DuckDB over the stored tables and compare with Spark results."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB returns structs as dicts in field order; Spark as Rows.
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        # Spark returns naive local times, DuckDB aware ones; compare instants.
        return v.timestamp()
    return v


def canonical(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, base_dir: str, sql: str) -> None:
    got = canonical(spark_df.collect())
    want = canonical(duckdb_rows(base_dir, sql))
    assert len(got) == len(want), (len(got), len(want), got[:5], want[:5])
    assert got == want
