"""Evaluation of scored rows ``(group..., id, label, score)``.

Every function accepts optional group columns, so one job evaluates a whole
result grid (folds x models x parameters) at once.  Ranks and cumulative
counts never use an unpartitioned window: they come from the range-sorted
helpers in ``ordered``, with per-group bases subtracted, so a large or hot
group is spread over many tasks.  What can be told from the counts per distinct
score is; only rows tied at a cut are ranked themselves.  Undefined precision, recall or F1 is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.operators.joins import checked_broadcast
from civicflow.operators.ordered import global_row_number, global_running_sums
from civicflow.session import cut_lineage

CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5)
TOP_PERCENTS = (1, 2, 5, 10, 20, 30, 50)
_ALL = "_all"


def _groups(df: DataFrame, group: list[str] | None) -> tuple[DataFrame, list[str]]:
    if group:
        return df, list(group)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) != 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def confusion_at(df: DataFrame, cutoffs=CUTOFFS, group: list[str] | None = None,
                 label: str = "label", score: str = "score") -> DataFrame:
    """Confusion counts and metrics of ``score > cutoff`` for every cutoff, one pass."""
    df, keys = _groups(df, group)
    y = F.col(label) == 1
    aggs = []
    for i, c in enumerate(cutoffs):
        pred = F.col(score) > F.lit(float(c))
        aggs += [F.count_if(pred & y).alias(f"tp{i}"), F.count_if(pred & ~y).alias(f"fp{i}"),
                 F.count_if(~pred & ~y).alias(f"tn{i}"), F.count_if(~pred & y).alias(f"fn{i}")]
    # One group in all gives one row even for an empty table.
    wide = df.agg(*aggs).withColumn(_ALL, F.lit(0)) if keys == [_ALL] else df.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(c)).alias("cutoff"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"),
                              F.col(f"fn{i}").alias("fn")) for i, c in enumerate(cutoffs)])
    long = wide.select(*keys, F.inline(rows))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    out = long.select(
        *keys, "cutoff", "tp", "fp", "tn", "fn",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), _f1(precision, recall).alias("f1"),
        ((recall + _ratio(tn, tn + fp)) / F.lit(2.0)).alias("hard_auc"))
    return out.drop(_ALL) if keys == [_ALL] else out


def ranks_in_group(df: DataFrame, group: list[str] | None = None, score: str = "score",
                   id_col: str = "id", name: str = "rank", positives_first: bool = False) -> DataFrame:
    """1-based rank by score descending, ties by id ascending, within each group.

    ``positives_first`` puts label-1 rows first among equal scores (an
    optimistic tie order some reports use) before the id tie-break."""
    df, keys = _groups(df, group)
    ties = [F.col("label").desc()] if positives_first else []
    order = ([F.col(k).asc_nulls_first() for k in keys] + [F.col(score).desc_nulls_last()] + ties
             + [F.col(id_col).asc()])
    numbered = global_row_number(df, order, "_grn")
    base = numbered.groupBy(*keys).agg(F.min("_grn").alias("_base"))
    out = numbered.join(checked_broadcast(base), keys).withColumn(
        name, F.col("_grn") - F.col("_base") + F.lit(1)).drop("_grn", "_base")
    return out.drop(_ALL) if not group else out


def top_count(n: Column, k: float) -> Column:
    """Rows flagged for the top k percent: floor(n * (k / 100.0)) in doubles."""
    return F.floor(n.cast("double") * F.lit(k / 100.0)).cast("long")


def _cut_scores(df: DataFrame, ks, keys: list[str]) -> DataFrame:
    """Per group and k, the score at which the top k percent end: the positives
    and rows above it, and how many of the rows at it are still flagged.

    Works on counts per distinct score, never on the scored rows themselves.
    Groups whose top k percent hold no row have no such score.
    """
    known = df.withColumn("label", F.coalesce(F.col("label"), F.lit(0)))
    run = _running_within(_score_counts(known, keys), keys, descending=True)
    n = F.col("_n1") + F.col("_n0")
    above = F.col("_c1") + F.col("_c0") - n
    cuts = run.select(*keys, "score", n.alias("_tied"), "_n1", above.alias("_above"),
                      (F.col("_c1") - F.col("_n1")).alias("_hits_above"), F.inline(F.array(*[
                          F.struct(F.lit(float(k)).alias("k"), top_count(F.col("_p") + F.col("_q"), k).alias("m"))
                          for k in ks])))
    return cuts.filter((F.col("_above") < F.col("m")) & (F.col("m") <= F.col("_above") + F.col("_tied"))).withColumn(
        "_take", F.col("m") - F.col("_above"))


def _same_cut(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    match = left["score"].eqNullSafe(right["_cut"])
    for key in keys:
        match = match & (left[key] == right[f"_g_{key}"])
    return match


def flag_top_percent(df: DataFrame, k: float, group: list[str] | None = None,
                     positives_first: bool = False) -> DataFrame:
    """Every row with ``flagged`` = 1 for the top k percent of its group by score, ties by id.

    Rows above the cut are flagged by comparison; only the rows tied at it are ranked."""
    df, keys = _groups(df, group)
    names = df.columns
    cuts = checked_broadcast(_cut_scores(df, [k], keys).select(*keys, F.col("score").alias("_cut"), "_take"))
    marked = df.join(cuts, keys, "left")
    at_cut = F.col("_take").isNotNull() & F.col("score").eqNullSafe(F.col("_cut"))
    higher = F.col("score") > F.col("_cut")
    above = F.col("_take").isNotNull() & F.coalesce(higher, F.col("score").isNotNull())
    clear = marked.filter(~at_cut).select(*names, above.cast("int").alias("flagged"))
    tied = ranks_in_group(marked.filter(at_cut), keys, name="_rank", positives_first=positives_first)
    out = clear.unionByName(tied.select(*names, (F.col("_rank") <= F.col("_take")).cast("int").alias("flagged")))
    return out.drop(_ALL) if keys == [_ALL] else out


def metrics_at_k(df: DataFrame, ks=TOP_PERCENTS, group: list[str] | None = None,
                 positives_first: bool = False) -> DataFrame:
    """Precision, recall and F1 when the top k percent by score are flagged.

    The counts per score give every hit above the cut; rows are ranked by id
    only where both labels are tied at a cut that takes some of them."""
    df, keys = _groups(df, group)
    cuts = cut_lineage(_cut_scores(df, ks, keys))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == 1).alias("_p"))
    long = sizes.select(*keys, "_p", F.inline(F.array(*[
        F.struct(F.lit(float(k)).alias("k"), top_count(F.col("_n"), k).alias("m")) for k in ks])))
    if positives_first:
        hits = cuts.select(*keys, "k", "_hits_above", F.least("_take", "_n1").alias("_hits_at"))
    else:
        mixed = (F.col("_take") < F.col("_tied")) & (F.col("_n1") > 0) & (F.col("_n1") < F.col("_tied"))
        split = cuts.filter(mixed)
        places = checked_broadcast(split.select(*[F.col(c).alias(f"_g_{c}") for c in keys],
                                                F.col("score").alias("_cut")).distinct())
        tied = df.join(places, _same_cut(keys, df, places), "left_semi").select(*keys, "score", "id", "label")
        ranked = ranks_in_group(tied.withColumn("_at", F.coalesce(F.col("score").cast("string"), F.lit(""))),
                                [*keys, "_at"], name="_rank")
        limits = split.select(*[F.col(c).alias(f"_g_{c}") for c in keys], F.col("score").alias("_cut"), "k", "_take")
        found = ranked.filter(F.col("label") == 1).join(
            checked_broadcast(limits), _same_cut(keys, ranked, limits) & (F.col("_rank") <= F.col("_take"))).groupBy(
                *keys, "k").agg(F.count(F.lit(1)).alias("_found"))
        whole = F.when(F.col("_n1") == 0, F.lit(0)).when(F.col("_n1") == F.col("_tied"), F.col("_take")).otherwise(
            F.col("_n1"))
        hits = cuts.join(found, [*keys, "k"], "left").select(
            *keys, "k", "_hits_above", F.when(mixed, F.coalesce(F.col("_found"), F.lit(0))).otherwise(whole).alias(
                "_hits_at"))
    counted = long.join(hits, [*keys, "k"], "left").withColumn(
        "flagged_positives", F.coalesce(F.col("_hits_above") + F.col("_hits_at"), F.lit(0)))
    precision = _ratio(F.col("flagged_positives"), F.col("m"))
    recall = _ratio(F.col("flagged_positives"), F.col("_p"))
    out = counted.select(*keys, F.col("k").cast("int").alias("k"), "m", "flagged_positives",
                         precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"))
    return out.drop(_ALL) if keys == [_ALL] else out


def _score_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, "score").agg(F.count_if(F.col("label") == 1).alias("_n1"),
                                          F.count_if(F.col("label") != 1).alias("_n0"))


def _running_within(df: DataFrame, keys: list[str], descending: bool) -> DataFrame:
    """Cumulative label counts per group, by score (ties aggregated already)."""
    order = [F.col(k).asc_nulls_first() for k in keys] + [
        F.col("score").desc_nulls_last() if descending else F.col("score").asc_nulls_first()]
    run = global_running_sums(df, order, {"_c1": "_n1", "_c0": "_n0"})
    base = run.groupBy(*keys).agg(F.min(F.col("_c1") - F.col("_n1")).alias("_b1"),
                                  F.min(F.col("_c0") - F.col("_n0")).alias("_b0"),
                                  F.sum("_n1").alias("_p"), F.sum("_n0").alias("_q"))
    out = run.join(checked_broadcast(base), keys)
    return out.withColumn("_c1", F.col("_c1") - F.col("_b1")).withColumn("_c0", F.col("_c0") - F.col("_b0"))


def roc_points(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score; collinear points kept."""
    df, keys = _groups(df, group)
    run = _running_within(_score_counts(df, keys), keys, descending=True)
    out = run.select(*keys, F.col("score").alias("threshold"), _ratio(F.col("_c0"), F.col("_q")).alias("fpr"),
                     _ratio(F.col("_c1"), F.col("_p")).alias("tpr"))
    return out.drop(_ALL) if keys == [_ALL] else out


def precision_recall_by_population(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    df, keys = _groups(df, group)
    run = _running_within(_score_counts(df, keys), keys, descending=True)
    flagged = F.col("_c1") + F.col("_c0")
    out = run.select(*keys, F.col("score").alias("threshold"), _ratio(F.col("_c1"), flagged).alias("precision"),
                     _ratio(F.col("_c1"), F.col("_p")).alias("recall"),
                     (flagged / (F.col("_p") + F.col("_q"))).alias("pct_population"))
    return out.drop(_ALL) if keys == [_ALL] else out


def roc_auc(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting one half
    (the trapezoid area under the ROC curve); NULL when a class is empty."""
    df, keys = _groups(df, group)
    run = _running_within(_score_counts(df, keys), keys, descending=False)
    below0 = F.col("_c0") - F.col("_n0")
    # Products of counts pass the range of long on large tables, so they are taken in double.
    contrib = F.col("_n1").cast("double") * (below0 + F.lit(0.5) * F.col("_n0"))
    sums = [F.sum(contrib).alias("_s"), F.first("_p").alias("_p"), F.first("_q").alias("_q")]
    agg = run.agg(*sums).withColumn(_ALL, F.lit(0)) if keys == [_ALL] else run.groupBy(*keys).agg(*sums)
    auc = F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_s") / (F.col("_p").cast("double") * F.col("_q")))
    out = agg.select(*keys, auc.alias("auc"))
    return out.drop(_ALL) if keys == [_ALL] else out


def score_deciles(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Rows, mean score and share of positives per score decile; decile 1 holds the lowest scores.

    A row's decile follows from the number of strictly lower scores, so equal
    scores always share one.  Only the counts per distinct score are sorted.
    """
    df, keys = _groups(df, group)
    run = _running_within(_score_counts(df, keys), keys, descending=False)
    n = F.col("_n1") + F.col("_n0")
    below = F.col("_c1") + F.col("_c0") - n
    tenths = below * F.lit(10)
    total = F.col("_p") + F.col("_q")
    # Whole-number division: a quotient in doubles could fall on the wrong side of a border.
    decile = F.lit(1) + (tenths - tenths % total).cast("double") / total
    out = run.withColumn("decile", decile.cast("int")).groupBy(*keys, "decile").agg(
        F.sum(n).alias("rows"), (F.sum(F.col("score") * n) / F.sum(n)).alias("mean_score"),
        (F.sum("_n1") / F.sum(n)).alias("positive_rate"))
    return out.drop(_ALL) if keys == [_ALL] else out
