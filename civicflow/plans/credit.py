"""Credit delinquency workload: profiling, imputation, binning, indicators,
holdout split, a penalised logistic model, and evaluation of stand-in risk
scores (hard cutoffs, top-k flags, ROC) overall and per zipcode."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators import metrics as M
from civicflow.operators.features import (bin_by_edges, column_medians, fill_from, holdout_role, indicator_names,
                                          levels_of, one_hot, quantile_edges)
from civicflow.operators.profile import box_plot_stats, correlation_matrix, histograms, null_counts, summary_stats
from civicflow.operators.regression import logistic_l2
from civicflow.sources.tables import read_table

LABEL = "seriousdlqin2yrs"
NUMERIC = ("seriousdlqin2yrs", "revolvingutilizationofunsecuredlines", "age",
           "numberoftime30_59dayspastduenotworse", "debtratio", "monthlyincome", "numberofopencreditlinesandloans",
           "numberoftimes90dayslate", "numberrealestateloansorlines", "numberoftime60_89dayspastduenotworse",
           "numberofdependents")
IMPUTED = ("monthlyincome", "numberofdependents")
LOGIT_FEATURES = ("numberoftimes90dayslate", "numberofdependents", "age", "debtratio")


def scorers() -> dict:
    """Stand-in scorers evaluated per zipcode, each a rule on one column."""
    return {
        "util": F.least(F.col("revolvingutilizationofunsecuredlines"), F.lit(1.0)),
        "late90": F.least(F.col("numberoftimes90dayslate"), F.lit(10)) / F.lit(10.0),
        "debt": F.least(F.col("debtratio"), F.lit(1.0)),
        "youth": F.lit(1.0) - F.least(F.col("age"), F.lit(100)) / F.lit(100.0),
    }


def scored_rows(credit: DataFrame) -> DataFrame:
    """(id, label, score) with score = utilisation capped at 1, rounded half-even."""
    return credit.select(F.col("personid").alias("id"), F.col(LABEL).alias("label"),
                         F.bround(scorers()["util"], 2).alias("score"))


def scorer_grid(credit: DataFrame) -> DataFrame:
    """(zipcode, scorer, id, label, score) for every stand-in scorer."""
    rows = F.array(*[F.struct(F.lit(name).alias("scorer"), F.bround(expr.cast("double"), 2).alias("score"))
                     for name, expr in scorers().items()])
    return credit.select("zipcode", F.col("personid").alias("id"), F.col(LABEL).alias("label"), F.inline(rows))


def confusion_metrics(scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    return M.confusion_at(scored, [cutoff]).select("tp", "fp", "tn", "fn", "accuracy", "precision", "recall")


def threshold_sweep(scored: DataFrame) -> DataFrame:
    return M.confusion_at(scored, M.CUTOFFS)


def scorer_results(credit: DataFrame) -> DataFrame:
    grid = scorer_grid(credit)
    at_k = M.metrics_at_k(grid, M.TOP_PERCENTS, ["zipcode", "scorer"])
    auc = M.roc_auc(grid, ["zipcode", "scorer"])
    return at_k.join(auc, ["zipcode", "scorer"], "left").select(
        "zipcode", "scorer", F.col("k").cast("int"), "precision", "recall", "f1", "auc")


def scorer_calibration(credit: DataFrame) -> DataFrame:
    """Observed delinquency rate beside the mean score in every score decile of each scorer."""
    return M.score_deciles(scorer_grid(credit), ["scorer"]).select(
        "scorer", "decile", F.col("rows").alias("borrowers"), "mean_score",
        F.col("positive_rate").alias("delinquency_rate"))


def results_summary(results: DataFrame) -> DataFrame:
    """Mean and median of each metric per scorer and k across zipcodes.

    The groups are scorers x k and their values one per zipcode, so the exact
    median buffers one small list per group."""
    aggs = [F.countDistinct("zipcode").alias("folds")]
    for m in ("precision", "recall", "f1", "auc"):
        aggs += [F.avg(m).alias(f"{m}_mean"), F.median(m).alias(f"{m}_median")]
    return results.groupBy("scorer", "k").agg(*aggs)


def best_models(results: DataFrame, k: int = 5, top: int = 5) -> DataFrame:
    order = [F.desc("precision"), F.desc_nulls_last("auc"), F.asc("zipcode"), F.asc("scorer")]
    best = results.filter(F.col("k") == k).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "zipcode", "scorer", "precision", "auc")


def median_impute(credit: DataFrame, columns=IMPUTED) -> DataFrame:
    meds = {r["column"]: r["median"] for r in column_medians(credit, list(columns)).collect()}
    return fill_from(credit, meds)


def income_quintiles(credit: DataFrame, bins: int = 5) -> DataFrame:
    edges = quantile_edges(credit, "monthlyincome", bins)
    return credit.select("personid", "monthlyincome", bin_by_edges(F.col("monthlyincome"), edges).alias("income_bin"))


def zipcode_dummies(credit: DataFrame) -> DataFrame:
    return one_hot(credit, levels_of(credit, ["zipcode"]))


def holdout_split(credit: DataFrame, test_share: float = 0.25, seed: int = 0) -> DataFrame:
    return credit.select("personid", holdout_role(F.col("personid"), test_share, seed).alias("role"))


def logistic_coefficients(credit: DataFrame, inverse_strength: float = 1.0) -> DataFrame:
    prepared = median_impute(credit, ["numberofdependents"])
    coef = logistic_l2(prepared, list(LOGIT_FEATURES), LABEL, inverse_strength)
    return credit.sparkSession.createDataFrame(list(coef.items()), "term string, coefficient double")


def credit_model(credit: DataFrame, seed: int = 0) -> DataFrame:
    """The end-to-end job: impute on the training side, bin income, indicator
    zipcodes, fit a logistic model on the training split and report test
    accuracy, precision and recall of its hard labels."""
    split = credit.withColumn("role", holdout_role(F.col("personid"), 0.25, seed))
    train = split.filter(F.col("role") == "train")
    meds = {r["column"]: r["median"] for r in column_medians(train, list(IMPUTED)).collect()}
    edges = quantile_edges(train, "monthlyincome", 5)
    filled = fill_from(split, meds)
    binned = filled.withColumn("income_bin", bin_by_edges(F.col("monthlyincome"), edges))
    levels = levels_of(binned.filter(F.col("role") == "train"), ["zipcode"])
    encoded = one_hot(binned, levels)
    features = [c for c in NUMERIC if c not in (LABEL, "monthlyincome")] + ["income_bin"] + indicator_names(
        levels, binned.columns)["zipcode"]
    assembled = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(encoded)
    model = LogisticRegression(featuresCol="features", labelCol=LABEL, maxIter=100).fit(
        assembled.filter(F.col("role") == "train"))
    scored = model.transform(assembled.filter(F.col("role") == "test")).select(
        F.col("personid").alias("id"), F.col(LABEL).alias("label"), F.col("prediction").alias("score"))
    return M.confusion_at(scored, [0.5]).select(
        F.lit(len(features)).alias("features"), (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias(
            "test_rows"), "accuracy", "precision", "recall")


def _credit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit")


def confusion_metrics_job(spark, data_dir):
    """Confusion counts, accuracy, precision and recall of the stand-in utilisation score at 0.5."""
    return confusion_metrics(scored_rows(_credit(spark, data_dir)))


def threshold_sweep_job(spark, data_dir):
    """Metrics of the stand-in score at seven cutoffs, including the AUC of the hard labels."""
    return threshold_sweep(scored_rows(_credit(spark, data_dir)))


def flag_top_percent_job(spark, data_dir, k: float = 5):
    """Flags the top k percent of borrowers by score (ties by id)."""
    return M.flag_top_percent(scored_rows(_credit(spark, data_dir)), k).select("id", "score", "label", "flagged")


def metrics_at_k_job(spark, data_dir):
    """Precision, recall and F1 when the top 1 to 50 percent of scores are flagged."""
    return M.metrics_at_k(scored_rows(_credit(spark, data_dir)))


def roc_curve_job(spark, data_dir):
    """False and true positive rates at every distinct score."""
    return M.roc_points(scored_rows(_credit(spark, data_dir)))


def roc_auc_job(spark, data_dir):
    """Area under the ROC curve of the stand-in score."""
    return M.roc_auc(scored_rows(_credit(spark, data_dir)))


def credit_scorer_calibration_job(spark, data_dir):
    """How well the stand-in scores are calibrated: delinquency rate per scorer and score decile."""
    return scorer_calibration(_credit(spark, data_dir))


def precision_recall_by_population_job(spark, data_dir):
    """Precision and recall against the share of borrowers flagged, per distinct score."""
    return M.precision_recall_by_population(scored_rows(_credit(spark, data_dir)))


def scorer_results_job(spark, data_dir):
    """Four stand-in scorers evaluated within every zipcode at seven top-k levels, with AUC."""
    return scorer_results(_credit(spark, data_dir))


def results_summary_job(spark, data_dir):
    """Mean and median of each scorer metric per k across zipcodes."""
    return results_summary(scorer_results(_credit(spark, data_dir)))


def best_models_job(spark, data_dir):
    """The five best scorer and zipcode combinations at five percent."""
    return best_models(scorer_results(_credit(spark, data_dir)))


def credit_summary_stats_job(spark, data_dir):
    """Count, mean, deviation, extremes and quartiles of every numeric credit column."""
    return summary_stats(_credit(spark, data_dir), list(NUMERIC))


def credit_correlation_matrix_job(spark, data_dir):
    """Pairwise Pearson correlations among the credit columns."""
    return correlation_matrix(_credit(spark, data_dir), list(NUMERIC))


def credit_histograms_job(spark, data_dir):
    """Ten equal-width bins per numeric credit column, empty bins included."""
    return histograms(_credit(spark, data_dir), list(NUMERIC))


def credit_median_impute_job(spark, data_dir):
    """Monthly income and dependents with missing values filled by the column medians."""
    return median_impute(_credit(spark, data_dir)).select("personid", *IMPUTED)


def credit_income_quintiles_job(spark, data_dir):
    """Monthly income discretised into quintile bins (right-closed)."""
    return income_quintiles(_credit(spark, data_dir))


def credit_zipcode_dummies_job(spark, data_dir):
    """The credit table with one 0/1 column per zipcode level."""
    return zipcode_dummies(_credit(spark, data_dir))


def credit_holdout_split_job(spark, data_dir):
    """A repeatable three-quarter / one-quarter train and test split of borrowers."""
    return holdout_split(_credit(spark, data_dir))


def credit_logistic_regression_job(spark, data_dir):
    """Coefficients of the L2-penalised delinquency logistic model on four features."""
    return logistic_coefficients(_credit(spark, data_dir))


def credit_model_job(spark, data_dir):
    """The credit job end to end: impute, bin, encode, fit on a holdout split, report test metrics."""
    return credit_model(_credit(spark, data_dir))


# Reference SQL (DuckDB, one view per input table).

SCORED_SQL = ("SELECT personid AS id, seriousdlqin2yrs AS label, "
              "round_even(least(revolvingutilizationofunsecuredlines, 1.0), 2) AS score FROM credit")

CONFUSION_METRICS_SQL = f"""
SELECT tp, fp, tn, fn, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM (SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE score <= 0.5 AND label <> 1) AS tn,
             count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM ({SCORED_SQL}))
"""

THRESHOLD_SWEEP_SQL = f"""
WITH c AS (
  SELECT cutoff, count(*) FILTER (WHERE score > cutoff AND label = 1) AS tp,
         count(*) FILTER (WHERE score > cutoff AND label <> 1) AS fp,
         count(*) FILTER (WHERE score <= cutoff AND label <> 1) AS tn,
         count(*) FILTER (WHERE score <= cutoff AND label = 1) AS fn
  FROM ({SCORED_SQL}), (SELECT unnest([0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5]) AS cutoff) GROUP BY cutoff),
m AS (SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
        CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS spec FROM c)
SELECT cutoff, tp, fp, tn, fn, accuracy, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  (recall + spec) / 2 AS hard_auc FROM m
"""

FLAG_TOP_PERCENT_SQL = f"""
SELECT id, score, label, CASE WHEN rn <= floor(n * (5 / 100.0)) THEN 1 ELSE 0 END AS flagged FROM (
  SELECT *, row_number() OVER (ORDER BY score DESC, id) AS rn, count(*) OVER () AS n FROM ({SCORED_SQL}))
"""


def _at_k_sql(source: str, group: list[str]) -> str:
    part = f"PARTITION BY {', '.join(group)} " if group else ""
    g = ", ".join(group) + ", " if group else ""
    return f"""
WITH r AS (SELECT *, row_number() OVER ({part}ORDER BY score DESC, id) AS rn,
                  count(*) OVER ({part.strip()}) AS n, count(*) FILTER (WHERE label = 1) OVER ({part.strip()}) AS pos
           FROM ({source})),
kk AS (SELECT unnest([1, 2, 5, 10, 20, 30, 50]) AS k),
h AS (SELECT {g}k, CAST(floor(any_value(n) * (k / 100.0)) AS BIGINT) AS m, any_value(pos) AS pos,
             count(*) FILTER (WHERE label = 1 AND rn <= floor(n * (k / 100.0))) AS flagged_positives
      FROM r, kk GROUP BY {g}k),
p AS (SELECT *, CASE WHEN m > 0 THEN flagged_positives / m ELSE 0.0 END AS precision,
             CASE WHEN pos > 0 THEN flagged_positives / pos ELSE 0.0 END AS recall FROM h)
SELECT {g}CAST(k AS INTEGER) AS k, m, flagged_positives, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM p
"""


METRICS_AT_K_SQL = _at_k_sql(SCORED_SQL, [])

_CUM_SQL = f"""
WITH s AS (SELECT score, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label <> 1) AS n0
           FROM ({SCORED_SQL}) GROUP BY score),
c AS (SELECT score, sum(n1) OVER (ORDER BY score DESC) AS c1, sum(n0) OVER (ORDER BY score DESC) AS c0,
             sum(n1) OVER () AS p, sum(n0) OVER () AS q FROM s)
"""

ROC_CURVE_SQL = _CUM_SQL + """
SELECT score AS threshold, CASE WHEN q > 0 THEN c0 / q ELSE 0.0 END AS fpr,
       CASE WHEN p > 0 THEN c1 / p ELSE 0.0 END AS tpr FROM c
"""

PRECISION_RECALL_BY_POPULATION_SQL = _CUM_SQL + """
SELECT score AS threshold, c1 / (c1 + c0) AS precision, CASE WHEN p > 0 THEN c1 / p ELSE 0.0 END AS recall,
       (c1 + c0) / (p + q) AS pct_population FROM c
"""


def _auc_sql(source: str, group: list[str]) -> str:
    g = ", ".join(group) + ", " if group else ""
    return f"""
WITH d AS ({source}),
s AS (SELECT {g}score, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label <> 1) AS n0
      FROM d GROUP BY {g}score),
c AS (SELECT *, sum(n0) OVER ({"PARTITION BY " + ", ".join(group) + " " if group else ""}ORDER BY score) - n0 AS below0
      FROM s)
SELECT {g}CASE WHEN sum(n1) > 0 AND sum(n0) > 0 THEN sum(n1 * (below0 + 0.5 * n0)) / (sum(n1) * sum(n0)) END AS auc
FROM c {"GROUP BY " + ", ".join(group) if group else ""}
"""


ROC_AUC_SQL = _auc_sql(SCORED_SQL, [])

SCORER_GRID_SQL = """
SELECT zipcode, scorer, personid AS id, seriousdlqin2yrs AS label, score FROM (
  SELECT zipcode, personid, seriousdlqin2yrs,
    round_even(least(revolvingutilizationofunsecuredlines, 1.0), 2) AS util,
    round_even(least(numberoftimes90dayslate, 10) / 10.0, 2) AS late90,
    round_even(least(debtratio, 1.0), 2) AS debt,
    round_even(1.0 - least(age, 100) / 100.0, 2) AS youth FROM credit)
UNPIVOT (score FOR scorer IN (util, late90, debt, youth))
"""

SCORER_RESULTS_SQL = f"""
WITH a AS ({_at_k_sql(SCORER_GRID_SQL, ["zipcode", "scorer"])}),
u AS ({_auc_sql(SCORER_GRID_SQL, ["zipcode", "scorer"])})
SELECT a.zipcode, a.scorer, a.k, a.precision, a.recall, a.f1, u.auc
FROM a LEFT JOIN u ON a.zipcode = u.zipcode AND a.scorer = u.scorer
"""

CREDIT_SCORER_CALIBRATION_SQL = f"""
SELECT scorer, CAST(1 + 10 * lower // n AS INTEGER) AS decile, count(*) AS borrowers, avg(score) AS mean_score,
       avg(label) AS delinquency_rate
FROM (SELECT scorer, score, label, rank() OVER (PARTITION BY scorer ORDER BY score) - 1 AS lower,
             count(*) OVER (PARTITION BY scorer) AS n FROM ({SCORER_GRID_SQL}))
GROUP BY ALL
"""

RESULTS_SUMMARY_SQL = f"""
SELECT scorer, k, count(DISTINCT zipcode) AS folds,
  avg(precision) AS precision_mean, median(precision) AS precision_median,
  avg(recall) AS recall_mean, median(recall) AS recall_median, avg(f1) AS f1_mean, median(f1) AS f1_median,
  avg(auc) AS auc_mean, median(auc) AS auc_median
FROM ({SCORER_RESULTS_SQL}) GROUP BY scorer, k
"""

BEST_MODELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY precision DESC, auc DESC NULLS LAST, zipcode, scorer) AS INTEGER) AS rank,
       zipcode, scorer, precision, auc
FROM ({SCORER_RESULTS_SQL}) WHERE k = 5
ORDER BY precision DESC, auc DESC NULLS LAST, zipcode, scorer LIMIT 5
"""

_NUMERIC_LIST = ", ".join(NUMERIC)

CREDIT_SUMMARY_STATS_SQL = f"""
SELECT "column", count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)} FROM credit)
UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_NUMERIC_LIST}))
GROUP BY "column"
"""

CREDIT_HISTOGRAMS_SQL = f"""
WITH l AS (SELECT "column", v FROM (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)} FROM credit)
           UNPIVOT (v FOR "column" IN ({_NUMERIC_LIST}))),
r AS (SELECT "column", CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY "column"),
b AS (SELECT r."column", unnest(range(0, 10)) AS bin, lo, hi FROM r),
n AS (SELECT l."column", CAST(least(floor((v - lo) / ((hi - lo) / 10)), 9) AS INTEGER) AS bin, count(*) AS rows
      FROM l JOIN r ON l."column" = r."column" GROUP BY ALL)
SELECT b."column", CAST(b.bin AS INTEGER) AS bin, lo + b.bin * (hi - lo) / 10 AS lower,
       lo + (b.bin + 1) * (hi - lo) / 10 AS upper, coalesce(n.rows, 0) AS rows
FROM b LEFT JOIN n ON b."column" = n."column" AND b.bin = n.bin
"""

CREDIT_MEDIAN_IMPUTE_SQL = """
SELECT personid, coalesce(monthlyincome, (SELECT median(monthlyincome) FROM credit)) AS monthlyincome,
       coalesce(numberofdependents, (SELECT median(numberofdependents) FROM credit)) AS numberofdependents
FROM credit
"""

CREDIT_INCOME_QUINTILES_SQL = """
WITH e AS (SELECT quantile_cont(monthlyincome, [0.2, 0.4, 0.6, 0.8]) AS inner_edges FROM credit)
SELECT personid, monthlyincome,
  CASE WHEN monthlyincome IS NOT NULL THEN
    CAST(len(list_filter(inner_edges, lambda x: x < monthlyincome)) AS INTEGER) END AS income_bin
FROM credit, e
"""

CREDIT_CORRELATION_MATRIX_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)}
           FROM credit),
l AS (SELECT rid, col, v FROM r UNPIVOT INCLUDE NULLS (v FOR col IN ({_NUMERIC_LIST}))),
p AS (SELECT a.col AS col_a, b.col AS col_b, a.v AS va, b.v AS vb FROM l a JOIN l b ON a.rid = b.rid)
SELECT col_a, col_b,
  CASE WHEN regr_count(vb, va) >= 2 AND regr_sxx(vb, va) > 0 AND regr_syy(vb, va) > 0
       THEN CASE WHEN col_a = col_b THEN 1.0 ELSE regr_sxy(vb, va) / sqrt(regr_sxx(vb, va) * regr_syy(vb, va)) END
       ELSE 0.0 END AS corr
FROM p GROUP BY col_a, col_b
"""


BOX_PLOT_COLUMNS = ("monthlyincome", "debtratio")


def credit_null_counts_job(spark, data_dir):
    """Missing values per credit column."""
    return null_counts(_credit(spark, data_dir))


def credit_box_plot_stats_job(spark, data_dir):
    """Box-and-whisker statistics of monthly income and debt ratio, with outlier counts."""
    return box_plot_stats(_credit(spark, data_dir), list(BOX_PLOT_COLUMNS))


CREDIT_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM credit"
    for c in ("personid", *NUMERIC[:3], "zipcode", *NUMERIC[3:]))

CREDIT_BOX_PLOT_STATS_SQL = f"""
WITH l AS (SELECT col AS "column", v FROM (SELECT CAST(monthlyincome AS DOUBLE) AS monthlyincome,
                                                  CAST(debtratio AS DOUBLE) AS debtratio FROM credit)
           UNPIVOT (v FOR col IN ({", ".join(BOX_PLOT_COLUMNS)}))),
q AS (SELECT "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY "column")
SELECT q."column", q1, median, q3, q3 - q1 AS iqr,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN l ON q."column" = l."column" GROUP BY q."column", q1, median, q3
"""
