"""Compare a Spark result with a plain-SQL statement of it run on DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duckdb_rows(source: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    cols = df.columns
    return cols, [{c: r[c] for c in cols} for r in df.collect()]


def assert_same_rows(spark_df, source: str, sql: str, columns=None):
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duckdb_rows(source, sql)
    columns = columns or s_cols
    assert set(columns) <= set(d_cols), (columns, d_cols)
    key = lambda r: tuple(_norm(r[c]) for c in columns)
    left = sorted((key(r) for r in s_rows), key=repr)
    right = sorted((key(r) for r in d_rows), key=repr)
    assert len(left) == len(right), (len(left), len(right))
    missing = [r for r in left if r not in set(right)]
    assert not missing, missing[:5]
    assert left == right
