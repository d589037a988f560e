"""Column selection and cleaning operators over whole tables.

Each returns a new DataFrame built from one projection or filter, so several
steps chain into a single scan stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Keep the numeric (or the non-numeric) columns, in table order."""
    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) == numeric]
    return df.select(*keep)


def drop_repeated_names(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (case-insensitive, as Spark resolves)."""
    seen, keep = set(), []
    for i, f in enumerate(df.schema.fields):
        if f.name.lower() not in seen:
            seen.add(f.name.lower())
            keep.append(i)
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return renamed.select(*[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def select_coded_columns(df: DataFrame, table: str, lower: int, upper: int, labels: list[str] | None = None,
                         keep: list[str] | None = None) -> DataFrame:
    """Census-style codes ``<table>_NNNe`` for NNN in [lower, upper), optionally
    relabelled; ``keep`` columns (keys) come first."""
    codes = [f"{table}_{n:03d}e" for n in range(lower, upper)]
    names = labels or codes
    return df.select(*(keep or []), *[F.col(c).alias(n) for c, n in zip(codes, names)])


def drop_zero_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every listed column is non-zero (NULL survives)."""
    cond = reduce(lambda a, b: a & b, [~F.col(c).eqNullSafe(F.lit(0)) for c in columns], F.lit(True))
    return df.filter(cond)


def mask_values(df: DataFrame, columns: list[str], sentinels: list[float]) -> DataFrame:
    """Sentinel values (for example -1 or infinities) become NULL."""
    return df.select(*[F.when(~F.col(c).isin(*sentinels), F.col(c)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def mask_negative(df: DataFrame, columns: list[str], replacement: float | None = 0.0) -> DataFrame:
    """Negative numbers become ``replacement`` (0 or NULL)."""
    return df.select(*[F.when(F.col(c) < 0, F.lit(replacement)).otherwise(F.col(c)).alias(c) if c in columns
                       else F.col(c) for c in df.columns])


def outer_align(tables: list[DataFrame], key: list[str]) -> DataFrame:
    """Full outer join of per-period aggregates on the group key, so groups
    present in any period keep a row."""
    return reduce(lambda a, b: a.join(b, key, "full"), tables)
