"""The test tables and a comparison of Spark results with DuckDB."""

from __future__ import annotations

import math
import os

import pytest

TABLES = ["raw_breweries", "api_pages", "snapshot_lines", "brewery_registry"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(_norm_value(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm_value(v) for v in r) for r in res.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql: str, ordered: bool = False):
    """The Spark result equals the DuckDB result: same columns, same multiset of rows."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)
