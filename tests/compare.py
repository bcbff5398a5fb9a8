"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("playlists", "challenge_set", "slice_lines", "slice_manifest")
SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "segue", "plans", "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalise(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, name: str):
    cols, ref = duckdb_rows(data_dir, reference_sql(name))
    assert list(df.columns) == list(cols), f"{name}: columns {df.columns} != {cols}"
    got = Counter(spark_rows(df))
    want = Counter(tuple(normalise(x) for x in r) for r in ref)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
