"""Join helpers: size-checked broadcasts, dimension lookups, multi-way folds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1 rows."""
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``limit`` rows.

    Beyond the bound the plain DataFrame is returned and the planner uses a
    shuffled join instead.
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def lookup_join(df: DataFrame, dim: DataFrame, on: Column | list[str] | str,
                how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a (usually small) dimension, broadcasting it when its size allows."""
    return df.join(checked_broadcast(dim, limit), on, how)


def multiway_inner_join(tables: list[DataFrame], key: str | list[str]) -> DataFrame:
    """Inner-join tables on ``key``; only keys present in every table survive.

    A non-key column present in several tables is taken from the leftmost one.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def step(left: DataFrame, right: DataFrame) -> DataFrame:
        keep = [c for c in right.columns if c in keys or c not in left.columns]
        return left.join(right.select(*keep), keys, "inner")

    return reduce(step, tables)
