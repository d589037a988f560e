"""Feature preparation with separate fit and apply steps: imputation values,
quantile bins, category vocabularies, indicator columns and repeatable splits.

Fitted state (medians, modes, edges, vocabularies) is small and bounded by the
schema or the number of levels; it is joined back by broadcast, never
computed per row on the Spark driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.profile import exact_quantiles, long_values


def column_medians(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """(group..., column, median) over non-NULL values (mean of the middle two when even)."""
    group = group or []
    med = exact_quantiles(long_values(df, columns, keep=group), [*group, "column"], "value", [0.5])
    return med.select(*group, "column", F.col("quantile").alias("median"))


def column_modes(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """(group..., column, mode): most frequent non-NULL value, ties to the
    smallest in binary order.  Counting is a partially aggregated group-by;
    the pick runs over the (bounded) per-level counts."""
    group = group or []
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(*group, F.inline(rows)).filter(F.col("value").isNotNull())
    counts = long.groupBy(*group, "column", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group, "column").orderBy(F.desc("_n"), F.asc("value"))
    return counts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        *group, "column", F.col("value").alias("mode"))


def fill_from(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of each column with a fitted value (typed per column)."""
    out = df
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)))
    return out


def median_impute(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with each column's median, learnt on ``fit_on`` (default: df)."""
    meds = column_medians(fit_on if fit_on is not None else df, columns).collect()
    return fill_from(df, {r["column"]: r["median"] for r in meds})


def quantile_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Interpolated quantile edges at 0, 1/bins, ..., 1; equal edges are an error."""
    qs = [i / bins for i in range(bins + 1)]
    rows = exact_quantiles(df, [], column, qs).orderBy("q").collect()
    edges = [r["quantile"] for r in rows]
    if len(set(edges)) < len(edges):
        raise ValueError(f"repeated quantile edges for {column}: {edges}")
    return edges


def bin_by_edges(value: Column, edges: list[float]) -> Column:
    """Right-closed bins with the minimum in the first: the number of inner
    edges strictly below the value."""
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    return F.when(value.isNotNull(), F.size(F.filter(inner, lambda e: e < value))).cast("int")


def vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, level, code): distinct non-NULL values in binary order, 0-based.

    The distinct step is partially aggregated; codes are numbered over the
    distinct levels only (bounded by the column's cardinality).
    """
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])
    levels = df.select(F.inline(rows)).filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column").orderBy(F.col("level").cast("binary"))
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def indicator_name(column: str, level: str) -> str:
    """``<column>_<level>`` with characters other than letters, digits and '_'
    replaced by '_', so the name needs no quoting downstream."""
    return re.sub(r"[^0-9A-Za-z_]", "_", f"{column}_{level}")


def indicator_names(levels: dict[str, list[str]], taken: list[str] = ()) -> dict[str, list[str]]:
    """Indicator columns of each column's levels.

    No name occurs twice, letter case aside, neither among all indicators nor
    among the ``taken`` ones; names that would are numbered.
    """
    used = {name.lower() for name in taken}
    names: dict[str, list[str]] = {}
    for column, values in levels.items():
        names[column] = []
        for level in values:
            name = base = indicator_name(column, level)
            n = 1
            while name.lower() in used:
                n += 1
                name = f"{base}_{n}"
            used.add(name.lower())
            names[column].append(name)
    return names


def one_hot(df: DataFrame, levels: dict[str, list[str]], drop_source: bool = False) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per level; NULL gives all zeros.

    ``levels`` is a fitted vocabulary, fixed before any split so every fold
    shares one schema.  The names are those of ``indicator_names`` with the
    columns of ``df`` taken.
    """
    names = indicator_names(levels, df.columns)
    new_cols = [F.col(c).eqNullSafe(F.lit(level)).cast("int").alias(name)
                for c, values in levels.items() for level, name in zip(values, names[c])]
    keep = [c for c in df.columns if not (drop_source and c in levels)]
    return df.select(*keep, *new_cols)


def levels_of(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Fitted vocabulary as a dict (bounded by the number of levels)."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in vocabulary(df, columns).orderBy("column", "code").collect():
        out[r["column"]].append(r["level"])
    return out


def holdout_role(key: Column, test_share: float = 0.25, seed: int = 0) -> Column:
    """'test' or 'train' from a seeded hash of the row key: independent of
    partitioning and row order, so reruns agree."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(test_share * 1_000_000))), F.lit("test")).otherwise(F.lit("train"))
