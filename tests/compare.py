"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "organizations", "people", "relationships", "funding_rounds", "investments", "acquisitions",
    "feed_requests", "milestone_feed", "quality_rules", "source_tables",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("n", v)
        return ("n", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "asDict"):
        return ("s", tuple((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return ("s", tuple((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("x", str(v))


def spark_rows(df):
    return sorted(tuple(norm(r[c]) for c in df.columns) for r in df.collect()), list(df.columns)


def duck_rows(con, sql):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return sorted(tuple(norm(v) for v in row) for row in rel.fetchall()), cols


def assert_same(df, con, sql):
    s_rows, s_cols = spark_rows(df)
    d_rows, d_cols = duck_rows(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:5]
        only_d = [r for r in d_rows if r not in s_rows][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} reference rows\nonly spark: {only_s}\nonly reference: {only_d}"
        )
