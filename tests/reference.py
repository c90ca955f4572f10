"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb

_DUCK_TYPES = {
    "VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
    "BOOLEAN": "boolean", "DOUBLE": "double", "VARCHAR[]": "array<string>",
}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _duck_type(t) -> str:
    s = str(t)
    if s.startswith("DECIMAL"):
        return s.lower().replace(" ", "")
    return _DUCK_TYPES.get(s, s)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return format(v, "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    cols = [(n, _duck_type(t)) for n, t in zip(rel.columns, rel.types)]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df):
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return cols, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, con, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"schema differs:\n spark {s_cols}\n duck  {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_s}; only duck {only_d}"
