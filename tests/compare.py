"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLE_NAMES = ["demand_lines", "products", "warehouses", "lineitem", "supplier", "nation",
               "region", "part", "events"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-9):
    """Spark rows equal DuckDB rows as multisets (columns by name, floats within tolerance)."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert cols == spark_df.columns, (cols, spark_df.columns)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_s = sorted(got, key=lambda r: _key([_norm(v) for v in r]))
    exp_s = sorted(expected, key=lambda r: _key([_norm(v) for v in r]))
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (c, g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (c, g, e)
            else:
                assert _norm(a) == _norm(b), (c, g, e)
