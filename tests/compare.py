"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

from costtrace.sources.tables import SCHEMAS, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row, float_idx):
    return tuple((1, 0) if v is None else (0, round(v, 4) if i in float_idx else
                                          (str(v) if not isinstance(v, (int, float)) else v))
                 for i, v in enumerate(row))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, keys=None,
                rel: float = 1e-9, abs_tol: float = 1e-6):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    float_idx = {i for i, c in enumerate(cols)
                 if any(isinstance(r[i], float) for r in w[:50] + g[:50])}
    idx = [cols.index(k) for k in keys] if keys else None

    def key(r):
        if idx is not None:
            return _sort_key(tuple(r[i] for i in idx), set())
        return _sort_key(r, float_idx)

    g.sort(key=key)
    w.sort(key=key)
    for a, b in zip(g, w):
        for i, (x, y) in enumerate(zip(a, b)):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is None and y is None, (cols[i], a, b)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (cols[i], a, b)
            else:
                assert x == y, (cols[i], a, b)
    return len(g)
