"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

from hydroroll.sources.tables import WATER_TABLES, table_path


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in WATER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, np.generic):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp) and v.tzinfo is not None:
        return v.tz_convert("UTC").tz_localize(None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    return [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]


def _key(row, float_idx):
    def part(i, v):
        if i in float_idx:
            return (v is None, 0.0 if v is None else float(f"{float(v):.6g}"))
        return (v is None, str(v))

    return tuple(part(i, v) for i, v in enumerate(row))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; doubles within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(actual.columns)
    float_idx = {i for i, c in enumerate(cols) if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])}
    a = sorted(_rows(actual, cols), key=lambda r: _key(r, float_idx))
    e = sorted(_rows(expected, cols), key=lambda r: _key(r, float_idx))
    for ra, re_ in zip(a, e):
        for i, (x, y) in enumerate(zip(ra, re_)):
            if i in float_idx:
                if x is None or y is None:
                    assert x is None and y is None, (cols[i], ra, re_)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (cols[i], ra, re_)
            else:
                assert x == y, (cols[i], ra, re_)
