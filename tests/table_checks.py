"""Helpers of the tests: the data folder, DuckDB results over it, and comparison of results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL over the tables of a folder, each registered as a view under its name."""
    con = duckdb.connect()
    for file in os.listdir(data_dir):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, file)}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "isoformat") and not isinstance(value, str):
        try:
            return pd.Timestamp(value).isoformat()
        except (TypeError, ValueError):
            return str(value)
    if isinstance(value, (bool,)):
        return bool(value)
    if isinstance(value, (int,)) or (hasattr(value, "dtype") and "int" in str(getattr(value, "dtype", ""))):
        return int(value)
    if isinstance(value, float) or hasattr(value, "__float__") and not isinstance(value, str):
        return float(value)
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    frame = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    return [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    """Compare two results as multisets of rows; floats within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, f"row {i} col {c}: {va} != {ve}"
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), f"row {i} col {c}: {va} != {ve}"
            else:
                assert va == ve, f"row {i} col {c}: {va!r} != {ve!r}\n{ra}\n{re_}"
