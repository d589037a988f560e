"""Model search over the prepared project folds.

Tree ensembles and logistic regressions of all folds and settings are fitted
together; nearest neighbours share one search per fold.  The test scores of every
configuration are evaluated in one grouped job (the configuration and fold are
group keys of the metric operators).
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.columns import flag_not_equal
from civicflow.operators import metrics as M
from civicflow.operators.binned import Rows, binned_rows
from civicflow.operators.classifiers import SCORE_SCHEMA, assemble, fitted, linear_svm, planned_fits, scores
from civicflow.operators.features import column_medians, indicator_names, levels_of, one_hot
from civicflow.operators.knn import knn_scores, nearest_neighbours, vote
from civicflow.operators.trees import impurity_removed
from civicflow.plans.projects import (FILLED_CATEGORIES, FLAG_COLUMNS, NUMERIC_FEATURES, PRICE, STUDENTS,
                                      assign_folds, distinct_projects, filled_projects, funding_label, temporal_folds)
from civicflow.session import cut_lineage
from civicflow.sources.tables import read_table


def choices(**values: tuple) -> list[dict]:
    """Every combination of the parameters' values."""
    return [dict(zip(values, combination)) for combination in product(*values.values())]


#: Settings of the single-family jobs.
FAMILY_SETTINGS: dict[str, list[dict]] = {
    "logistic_regression": choices(penalty=("l1", "l2"), C=(0.1, 10.0)),
    "decision_tree": choices(criterion=("gini", "entropy"), max_depth=(3, 10), min_samples_split=(2, 50)),
    "random_forest": choices(n_estimators=(10, 100), max_depth=(5, 10), max_features=("sqrt",), min_samples_split=(2,)),
    "gradient_boosting": choices(n_estimators=(1, 10), max_depth=(3,), learning_rate=(0.1,), subsample=(0.5,)),
    "adaboost": choices(algorithm=("SAMME", "SAMME.R"), n_estimators=(1, 10)),
    "bagging": choices(n_estimators=(10,), max_samples=(32, 1000)),
    "linear_svm": choices(C=(1.0,)),
}
#: The search that is evaluated at score cutoffs.
CUTOFF_SEARCH: dict[str, list[dict]] = {
    "random_forest": choices(n_estimators=(1, 10), max_depth=(1, 5, 10), max_features=("sqrt",), min_samples_split=(5, 10)),
    "logistic_regression": choices(penalty=("l1",), C=(0.01, 0.1, 1.0)),
    "adaboost": choices(algorithm=("SAMME",), n_estimators=(1, 10)),
    "gradient_boosting": choices(n_estimators=(1, 10), learning_rate=(0.1,), subsample=(0.5,), max_depth=(1,)),
    "decision_tree": choices(criterion=("gini",), max_depth=(1, 5, 10), min_samples_split=(10,)),
    "linear_svm": choices(C=(0.01,)),
    "nearest_neighbours": choices(n_neighbors=(3, 5, 10), weights=("uniform",)),
    "bagging": choices(n_estimators=(1, 10, 100), max_samples=(2, 4, 8, 16, 32)),
}
#: The search that is evaluated at the top percents of the scores.
TOP_SEARCH: dict[str, list[dict]] = {
    "random_forest": choices(n_estimators=(10, 100, 1000), max_depth=(1, 5, 10), min_samples_split=(2, 5, 10)),
    "logistic_regression": choices(penalty=("l2",), C=(0.01, 0.1, 1.0, 10.0)),
    "decision_tree": choices(criterion=("gini", "entropy"), max_depth=(1, 5, 10), min_samples_split=(2, 5, 50)),
    "nearest_neighbours": choices(n_neighbors=(5, 10, 25, 50), weights=("uniform", "distance")),
    "adaboost": choices(algorithm=("SAMME.R",), n_estimators=(1, 10, 100, 1000)),
    "gradient_boosting": choices(n_estimators=(10, 100), max_depth=(3, 5, 10), learning_rate=(0.05,), subsample=(0.5,)),
    "linear_svm": choices(C=(0.01,)),
    "bagging": choices(n_estimators=(10, 100)),
}
#: One setting per tree family for feature importance.
EXPLAINED: dict[str, dict] = {
    "decision_tree": {"criterion": "gini", "max_depth": 5},
    "random_forest": {"n_estimators": 100, "max_depth": 10},
    "gradient_boosting": {"n_estimators": 20, "max_depth": 3, "learning_rate": 0.1},
    "bagging": {"n_estimators": 10, "max_depth": 10},
    "adaboost": {"algorithm": "SAMME.R", "n_estimators": 50},
}
NEIGHBOUR_COUNTS = (5, 10, 25, 50)
VOTE_WEIGHTS = ("uniform", "distance")
NUMBERS = [*NUMERIC_FEATURES, *FLAG_COLUMNS]


def prepared_rows(projects: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """Filled rows of every fold, written once, and the levels of their text columns."""
    return (cut_lineage(filled_projects(projects, temporal_folds())),
            levels_of(distinct_projects(projects), list(FILLED_CATEGORIES)))


def binned(filled: DataFrame, levels: dict[str, list[str]]) -> Rows:
    return binned_rows(filled, NUMBERS, levels, "projectid", "target")


def search_scores(filled: DataFrame, levels: dict[str, list[str]], search: dict[str, list[dict]]) -> DataFrame:
    """Test scores of every family, setting and fold: (fold, model, params, projectid, label, score)."""
    together = {family: settings for family, settings in search.items()
                if family not in ("linear_svm", "nearest_neighbours")}
    parts = [scores(binned(filled, levels), together)] if together else []
    if "nearest_neighbours" in search:
        wanted = search["nearest_neighbours"]
        found = neighbour_scores(filled, tuple({s["n_neighbors"] for s in wanted}), tuple({s["weights"] for s in wanted}))
        params = F.create_map(*[F.lit(x) for s in wanted for x in (
            f"{s['n_neighbors']} {s['weights']}", json.dumps(s, sort_keys=True))])
        parts.append(found.select("fold", F.lit("nearest_neighbours").alias("model"), F.element_at(
            params, F.concat_ws(" ", "neighbours", "weights")).alias("params"), "projectid",
            F.col("label").cast("int").alias("label"), "score"))
    if "linear_svm" in search:
        parts += svm_scores(filled, levels, search["linear_svm"])
    return cut_lineage(reduce(DataFrame.unionByName, parts)) if parts else filled.sparkSession.createDataFrame([], SCORE_SCHEMA)


def svm_scores(filled: DataFrame, levels: dict[str, list[str]], settings: list[dict]) -> list[DataFrame]:
    features = [*NUMBERS, *chain.from_iterable(indicator_names(levels, filled.columns).values())]
    vectors = cut_lineage(assemble(one_hot(filled, levels, drop_source=True), features).select(
        "fold", "role", "projectid", "target", "features"))
    parts = []
    for row in vectors.where("role = 'train'").groupBy("fold").agg(F.countDistinct("target").alias("labels")).collect():
        if row["labels"] < 2:
            continue  # nothing to separate
        train, test = (vectors.where((F.col("fold") == row["fold"]) & (F.col("role") == role)) for role in ("train", "test"))
        for setting in settings:
            found, used = linear_svm(setting, train, test)
            parts.append(found.select("fold", F.lit("linear_svm").alias("model"), F.lit(
                json.dumps(used, sort_keys=True)).alias("params"), "projectid", F.col("target").alias("label"), "score"))
    return parts


def neighbour_scores(filled: DataFrame, counts=NEIGHBOUR_COUNTS, weights=VOTE_WEIGHTS) -> DataFrame:
    """Late-funding share among the nearest training projects of every test
    project: (fold, neighbours, weights, projectid, label, score).

    One search per fold finds the neighbours for the largest count; the smaller
    counts and both weightings vote on the same lists."""
    configs = F.array(*[F.struct(F.lit(n).alias("neighbours"), F.lit(w).alias("weights"),
                                 F.round(vote(F.col("near"), n, w), 6).alias("score")) for n in counts for w in weights])
    rows = cut_lineage(filled)
    parts = []
    for r in rows.filter(F.col("role") == "test").select("fold").distinct().orderBy("fold").collect():
        fold = rows.filter(F.col("fold") == r["fold"])
        test = fold.filter(F.col("role") == "test")
        near = nearest_neighbours(fold.filter(F.col("role") == "train"), test, [PRICE, STUDENTS, *FLAG_COLUMNS],
                                  "projectid", "target", max(counts), (PRICE, STUDENTS),
                                  categories=tuple(FILLED_CATEGORIES), decimals=4).withColumnRenamed("neighbours", "near")
        parts.append(near.select("projectid", configs.alias("votes")).join(
            test.select("projectid", F.col("target").alias("label")), "projectid").withColumn(
                "fold", F.lit(r["fold"]).cast("int")))
    if not parts:
        return rows.sparkSession.createDataFrame(
            [], "fold int, projectid string, label int, neighbours int, weights string, score double")
    return cut_lineage(reduce(DataFrame.unionByName, parts)).select("fold", "projectid", "label", F.inline("votes"))


def neighbour_search(scores: DataFrame) -> DataFrame:
    """Nearest neighbours evaluated at the top 1 to 50 percent, per fold, count and weighting."""
    keys = ["fold", "neighbours", "weights"]
    evaluated = scores.withColumnRenamed("projectid", "id")
    return M.metrics_at_k(evaluated, M.TOP_PERCENTS, keys).join(M.roc_auc(evaluated, keys), keys, "left").select(
        *keys, "k", "precision", "recall", "f1", "auc")


def family_scores(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    return search_scores(*prepared_rows(read_table(spark, data_dir, "projects")), {family: FAMILY_SETTINGS[family]})


def feature_importance(rows: Rows, explained: dict[str, dict] = EXPLAINED) -> DataFrame:
    """Share of the removed impurity by fold, family and feature: (fold, family, column, level, importance, parameters)."""
    settings = {family: [setting] for family, setting in explained.items()}
    fits, out = planned_fits(settings), []
    for (fold, number), model in fitted(rows, settings).items():
        removed = impurity_removed(model, rows.layout)
        shares = removed / removed.sum() if removed.sum() > 0 else removed
        family = fits[number].family
        out += [(fold, family, column, level, float(share), json.dumps(explained[family], sort_keys=True))
                for (column, level), share in zip(rows.layout.features, shares)]
    return rows.packed.sparkSession.createDataFrame(
        out, "fold int, family string, column string, level string, importance double, parameters string")


def threshold_search(scores: DataFrame) -> DataFrame:
    keys = ["fold", "model", "params"]
    evaluated = scores.select(*keys, F.col("projectid").alias("id"), "label", "score")
    sweep = M.confusion_at(evaluated, M.CUTOFFS, keys)
    auc = M.roc_auc(evaluated, keys)
    return sweep.join(auc, keys, "left").select(*keys, "cutoff", "auc", "hard_auc", "accuracy", "f1",
                                                "precision", "recall")


def search_at_k(scores: DataFrame) -> DataFrame:
    keys = ["fold", "model", "params"]
    evaluated = scores.select(*keys, F.col("projectid").alias("id"), "label", "score")
    at_k = M.metrics_at_k(evaluated, M.TOP_PERCENTS, keys)
    auc = M.roc_auc(evaluated, keys)
    return at_k.join(auc, keys, "left").select(*keys, F.col("k").cast("int"), "auc", "precision", "recall", "f1")


def refit_best(filled: DataFrame, levels: dict[str, list[str]], search: dict[str, list[dict]] = TOP_SEARCH,
               k: int = 5) -> DataFrame:
    """Best configuration at k percent (precision, then AUC, then names), refit
    on the last fold's training rows and scored on its test rows."""
    results = search_at_k(search_scores(filled, levels, search))
    best = results.filter(F.col("k") == k).orderBy(
        F.desc("precision"), F.desc_nulls_last("auc"), "model", "params", "fold").first()
    if best is None:
        return filled.sparkSession.createDataFrame([], SCORE_SCHEMA)
    last = filled.agg(F.max("fold")).first()[0]
    setting = {name: value for name, value in json.loads(best["params"]).items() if name != "stopped_after"}
    return search_scores(filled.where(F.col("fold") == last), levels, {best["model"]: [setting]})


def knn_fold_one(spark: SparkSession, data_dir: str, k: int = 5, approximate: bool = False,
                 weights: str = "uniform") -> DataFrame:
    """Late-funding share among each fold-1 test project's k nearest training
    projects (price and students reached filled with the training median,
    three 0/1 flags; Euclidean; ties by projectid)."""
    folds = temporal_folds()
    labelled = funding_label(distinct_projects(read_table(spark, data_dir, "projects")))
    flags = [flag_not_equal(c, "f").alias(c) for c in FLAG_COLUMNS]
    base = assign_folds(labelled.select("projectid", "date_posted", *NUMERIC_FEATURES, *flags, "target"),
                        folds[:1])
    train = base.filter(F.col("role") == "train")
    meds = {r["column"]: r["median"] for r in column_medians(train, list(NUMERIC_FEATURES)).collect()}
    filled = base.select("projectid", "role", "target", *FLAG_COLUMNS, *[
        F.coalesce(F.col(c), F.lit(meds.get(c))).cast("double").alias(c) for c in NUMERIC_FEATURES])
    features = [PRICE, STUDENTS, *FLAG_COLUMNS]
    return knn_scores(filled.filter(F.col("role") == "train"), filled.filter(F.col("role") == "test"),
                      features, "projectid", "target", k, (PRICE, STUDENTS), approximate, weights=weights)


def project_logistic_regression_job(spark, data_dir):
    """Test-project scores of L1 and L2 logistic regressions fitted per fold."""
    return family_scores(spark, data_dir, "logistic_regression")


def project_decision_tree_job(spark, data_dir):
    """Test-project scores of decision trees fitted per fold."""
    return family_scores(spark, data_dir, "decision_tree")


def project_random_forest_job(spark, data_dir):
    """Test-project scores of random forests fitted per fold."""
    return family_scores(spark, data_dir, "random_forest")


def project_gradient_boosting_job(spark, data_dir):
    """Test-project scores of gradient-boosted trees fitted per fold."""
    return family_scores(spark, data_dir, "gradient_boosting")


def project_adaboost_job(spark, data_dir):
    """Test-project scores of boosted decision stumps (discrete and real) per fold."""
    return family_scores(spark, data_dir, "adaboost")


def project_bagging_job(spark, data_dir):
    """Test-project scores of bagged trees on bootstrap samples per fold."""
    return family_scores(spark, data_dir, "bagging")


def project_linear_svm_job(spark, data_dir):
    """Test-project scores of a calibrated linear SVM per fold."""
    return family_scores(spark, data_dir, "linear_svm")


def project_feature_importance_job(spark, data_dir):
    """Per fold and tree family, the share of each feature in what the splits achieve."""
    return feature_importance(binned(*prepared_rows(read_table(spark, data_dir, "projects"))))


def threshold_search_job(spark, data_dir):
    """Grid search over all eight families, their parameters and folds, evaluated at seven score cutoffs."""
    return threshold_search(search_scores(*prepared_rows(read_table(spark, data_dir, "projects")), CUTOFF_SEARCH))


def search_at_k_job(spark, data_dir):
    """Grid search over all eight families, their parameters and folds, evaluated at the top 1 to 50 percent."""
    return search_at_k(search_scores(*prepared_rows(read_table(spark, data_dir, "projects")), TOP_SEARCH))


def refit_best_job(spark, data_dir):
    """The best configuration at five percent, refit on the last fold and scored on its test rows."""
    return refit_best(*prepared_rows(read_table(spark, data_dir, "projects")))


def project_knn_job(spark, data_dir):
    """Exact five-nearest-neighbour late-funding scores of fold-1 test projects."""
    return knn_fold_one(spark, data_dir)


def project_knn_search_job(spark, data_dir):
    """Nearest neighbours on every fold, neighbour count and vote weighting, evaluated at the top 1 to 50 percent."""
    projects = read_table(spark, data_dir, "projects")
    return neighbour_search(neighbour_scores(filled_projects(projects, temporal_folds())))


def approx_project_knn_job(spark, data_dir):
    """Approximate nearest-neighbour scores (nearby grid cells only) for very large training sets."""
    return knn_fold_one(spark, data_dir, approximate=True)
