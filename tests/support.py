"""Where the test tables lie, and comparison of results with DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

from airlytics.schema import TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    return v


def in_order(rows, digits: int):
    """The rows in an order that differences beyond `digits` digits do not change."""
    def key(row):
        shown = [_norm(v, digits) for v in row]
        return [(v is None, str(type(v)), str(v)) for v in shown]

    return sorted(map(tuple, rows), key=key)


def same_value(a, b, digits: int) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=10.0 ** -digits) or (math.isnan(a) and math.isnan(b))
    return _norm(a, digits) == _norm(b, digits)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    a, b = in_order(spark_rows, digits), in_order(duck_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(same_value(v, w, digits) for v, w in zip(x, y)), (
            f"rows differ:\n spark  {x}\n duckdb {y}")
