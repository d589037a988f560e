"""Column profiling: quantiles, summary statistics, missing values,
correlations, histograms and box-plot statistics.

Exact quantiles are computed without buffering a group in one task: values
are first counted per (group, value) (map-side partial aggregation collapses
repeats, so a hot value costs one row per task), the distinct values are
range-sorted with running counts (see ``ordered.global_running_sums``), and
the order statistics each quantile needs are fetched by a range lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.joins import checked_broadcast
from civicflow.operators.ordered import global_running_sums


def long_values(df: DataFrame, columns: list[str], keep: list[str] | None = None,
                name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot numeric ``columns`` to (keep..., name, value) as doubles."""
    keep = keep or []
    rows = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    return df.select(*keep, F.inline(rows))


def exact_quantiles(df: DataFrame, group: list[str], value: str, quantiles: list[float]) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group, NULLs skipped.

    With the n sorted values v[0..n-1] of a group, the q-quantile is
    v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]) for h = q (n - 1).
    Returns (group..., q, quantile); groups with no values are absent.
    """
    vals = df.select(*group, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = vals.groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col("_v").asc()]
    ranked = global_running_sums(counted, order, {"_cum": "_c"})
    ranked = ranked.withColumn("_start", F.col("_cum") - F.col("_c") + F.lit(1))
    per_group = ranked.groupBy(*group).agg(F.min("_start").alias("_base"), F.sum("_c").alias("_n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    h = F.col("q") * (F.col("_n") - F.lit(1))
    positions = per_group.select(*group, "_base", "_n", F.explode(qs).alias("q")).select(
        *group, "q", h.alias("_h"),
        (F.col("_base") + F.floor(h)).cast("long").alias("_lo"),
        (F.col("_base") + F.least(F.floor(h) + F.lit(1), F.col("_n") - F.lit(1))).cast("long").alias("_hi"))
    keys = [f"_k{i}" for i in range(len(group))]
    wanted = positions.select(*[F.col(g).alias(k) for g, k in zip(group, keys)], "q", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.col("_lo").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.col("_hi").alias("rank")))).alias("_w")).select(
        *keys, "q", F.col("_w.side").alias("_side"), F.col("_w.rank").alias("_rank"))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)] + [
        F.col("_rank") >= F.col("_start"), F.col("_rank") <= F.col("_cum")]
    picked = ranked.select(*group, "_v", "_start", "_cum").join(checked_broadcast(wanted), cond, "inner").select(
        *group, "q", "_side", "_v")
    both = picked.groupBy(*group, "q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_vhi"))
    frac = positions.select(*group, "q", (F.col("_h") - F.floor("_h")).alias("_f"))
    out = both.join(frac, [*group, "q"])
    return out.select(*group, "q", (F.col("_vlo") + F.col("_f") * (F.col("_vhi") - F.col("_vlo"))).alias("quantile"))


def column_quantiles(df: DataFrame, columns: list[str], quantiles: list[float]) -> DataFrame:
    """(column, q, quantile) for each numeric column."""
    return exact_quantiles(long_values(df, columns), ["column"], "value", quantiles)


def summary_stats(df: DataFrame, columns: list[str], approximate: bool = False,
                  accuracy: int = 100_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles are exact by default; ``approximate`` takes them from a
    fixed-size sketch per task instead (rank error about 1/accuracy), for very
    large, high-cardinality columns."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                             F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")))
    moments = df.agg(F.array(*aggs).alias("_s")).select(F.inline("_s"))
    if approximate:
        qs = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)])
        quart = long_values(df, columns).groupBy("column").agg(
            F.percentile_approx("value", qs, accuracy).alias("_q")).select(
            "column", F.inline(F.arrays_zip(qs.alias("q"), F.col("_q").alias("quantile"))))
    else:
        quart = column_quantiles(df, columns, [0.25, 0.5, 0.75])
    wide_q = quart.groupBy("column").agg(*[
        F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n)
        for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return moments.join(wide_q, "column", "left").select(
        "column", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max")


def null_counts(df: DataFrame) -> DataFrame:
    """Rows where each column is NULL (one pass, one row per column)."""
    row = df.agg(F.array(*[F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("nulls"))
                           for c in df.columns]).alias("_n"))
    return row.select(F.inline("_n"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row counts per combination of NULL columns.

    A pattern names the NULL columns of a row in table order, joined by ','
    (the empty string when none is NULL); columns that are never NULL never
    appear, so one grouped pass over the table suffices, partially aggregated
    in every task.
    """
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows"))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations, every ordered pair, 0 when undefined.

    One aggregation computes the co-moments of all pairs at once.
    """
    pairs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                  F.regr_count(y, x).alias("n"), F.regr_sxy(y, x).alias("sxy"),
                                  F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy")))
    stats = df.agg(F.array(*pairs).alias("_p")).select(F.inline("_p"))
    defined = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(defined & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        defined, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).otherwise(F.lit(0.0))
    upper = stats.select("a", "b", corr.alias("corr"))
    lower = upper.filter(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "corr")
    return upper.unionByName(lower).select(F.col("a").alias("col_a"), F.col("b").alias("col_b"), "corr")


def histograms(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins per column over [min, max], last bin closed, empty bins kept.

    One pass finds the ranges, one grouped count fills the bins; a constant
    column is widened by 0.5 on each side.
    """
    vals = long_values(df, columns).filter(F.col("value").isNotNull())
    ranges = vals.groupBy("column").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    ranges = ranges.select(
        "column",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    bin_of = F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    counted = vals.join(checked_broadcast(ranges), "column").groupBy("column", bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"))
    grid = ranges.select("column", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counted, ["column", "bin"], "left")
    return out.select("column", "bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def box_plot_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR of the box) and outlier counts."""
    vals = long_values(df, columns).filter(F.col("value").isNotNull())
    q = exact_quantiles(vals, ["column"], "value", [0.25, 0.5, 0.75])
    box = q.groupBy("column").agg(*[F.max(F.when(F.col("q") == x, F.col("quantile"))).alias(n)
                                    for x, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    box = box.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lf", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_uf", F.col("q3") + 1.5 * F.col("iqr"))
    v = F.col("value")
    tails = vals.join(checked_broadcast(box.select("column", "_lf", "_uf")), "column").groupBy("column").agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).alias("outliers"))
    return box.join(tails, "column").select("column", "q1", "median", "q3", "iqr", "lower_whisker",
                                            "upper_whisker", "outliers")

