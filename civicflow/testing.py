"""Helpers for checking a Spark result against an SQL statement run in DuckDB
over the same Parquet tables (used by the test suite)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pandas as pd


def duckdb_views(data_dir: str):
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_normal(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        elif isinstance(v, dt.date):
            out.append((2, str(pd.Timestamp(v))))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (dt.date, pd.Timestamp)) and isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                   abs_: float = 1e-9) -> list[str]:
    """Differences between two result sets as a list of messages (empty when equal).

    Rows are compared as multisets; columns by name; numbers within tolerance.
    """
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    cols = list(expected.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    if len(a) != len(e):
        problems.append(f"row count {len(a)} vs {len(e)}")
    for ra, re_ in zip(a, e):
        if not all(_same(x, y, rel, abs_) for x, y in zip(ra, re_)):
            problems.append(f"row differs: {ra} vs {re_}")
            if len(problems) > 5:
                break
    return problems
