"""Comparing a Spark result with the rows of reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime) and v.tzinfo:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalised([tuple(r) for r in spark_df.collect()])
    want = normalised(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]} (sizes {sum(got.values())} vs {sum(want.values())})"
