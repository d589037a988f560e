"""Models that are fitted together, against plain single-machine versions."""

import json
import math

import numpy as np
import pytest

from civicflow.operators import metrics
from civicflow.plans import modelling

SCHEMA = "fold int, role string, projectid string, target int, size double, count double, kind string"


def made_up(seed=3, n=400):
    random = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        size, count, kind = float(random.integers(12)), float(random.integers(5)), "abc"[random.integers(3)]
        late = size + 4 * (kind == "b") + 2 * random.normal() > 8
        rows.append((1 + i % 2, "test" if i % 5 == 0 else "train", f"p{i}", int(late), size, count, kind))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up(), SCHEMA)


def plain_tree(x, y, depth, least, impurity):
    """Share of label 1 by row after growing one tree the plain way: (function of a row, removed impurity by feature)."""
    removed = np.zeros(x.shape[1])

    def cost(labels):
        share = labels.mean() if len(labels) else 0.0
        return len(labels) * (2 * share * (1 - share) if impurity == "gini" else -sum(
            p * math.log2(p) for p in (share, 1 - share) if p > 0))

    def grow(chosen, level):
        labels, best = y[chosen], None
        if level < depth and len(chosen) >= least:
            for feature in range(x.shape[1]):
                for cut in np.unique(x[chosen, feature])[:-1]:
                    right = x[chosen, feature] > cut
                    gain = cost(labels) - cost(labels[right]) - cost(labels[~right])
                    if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                        best = gain, feature, cut, right
        if best is None:
            return lambda row: labels.mean()
        gain, feature, cut, right = best
        removed[feature] += gain
        low, high = grow(chosen[~right], level + 1), grow(chosen[right], level + 1)
        return lambda row: (high if row[feature] > cut else low)(row)

    return grow(np.arange(len(y)), 0), removed


def split_of(fold, role, seed=3):
    chosen = [r for r in made_up(seed) if r[0] == fold and r[1] == role]
    x = np.array([[r[4], r[5], *(r[6] == k for k in "abc")] for r in chosen], dtype=float)
    return [r[2] for r in chosen], x, np.array([r[3] for r in chosen])


def plain_stumps(x, y, rounds, real):
    """Votes of boosted stumps on the training rows after all rounds."""
    weight, votes = np.full(len(y), 1 / len(y)), np.zeros(len(y))
    for _ in range(rounds):
        best = None
        for feature in range(x.shape[1]):
            for cut in np.unique(x[:, feature])[:-1]:
                right = x[:, feature] > cut
                sides = [(weight[s & (y == 0)].sum(), weight[s & (y == 1)].sum()) for s in (~right, right)]
                after = sum(2 * a * b / (a + b) for a, b in sides)
                if best is None or after < best[0] - 1e-9:
                    best = after, right, sides
        _, right, sides = best
        share = np.array([b / (a + b) for a, b in sides])[right.astype(int)].clip(1e-10, 1 - 1e-10)
        if real:
            said = 0.5 * np.log(share / (1 - share))
            weight = weight * np.exp(-(2 * y - 1) * said)
        else:
            wrong = (share > 0.5) != y
            strength = np.log((1 - weight[wrong].sum()) / weight[wrong].sum())
            said = strength * np.where(share > 0.5, 1, -1)
            weight = weight * np.exp(strength * wrong)
        votes, weight = votes + said, weight / weight.sum()
    return votes


def test_every_family_learns_and_every_setting_has_rows(spark, table, monkeypatch):
    monkeypatch.setattr(modelling, "NUMBERS", ["size", "count"])
    small = {**modelling.CUTOFF_SEARCH, "bagging": modelling.choices(n_estimators=(1, 30), max_samples=(32,))}
    del small["nearest_neighbours"]  # see the next test
    found = modelling.search_scores(table, {"kind": ["a", "b", "c"]}, small).toPandas()
    for family, settings in small.items():
        of_family = found[found["model"] == family]
        assert len(of_family.groupby(["fold", "params"])) == 2 * len(settings)
        assert {json.dumps(s, sort_keys=True) for s in settings} == set(of_family["params"])
        assert of_family["score"].between(0, 1).all() and len(of_family) == 80 * len(settings)
        best = 0
        for _, part in of_family.groupby(["fold", "params"]):
            ones, zeros = (part[part["label"] == y]["score"].to_numpy() for y in (1, 0))
            best = max(best, (ones[:, None] > zeros).mean() + 0.5 * (ones[:, None] == zeros).mean())
        assert best > 0.75, family


def test_neighbours_take_part_in_the_search(spark, sf_dir):
    from civicflow.sources.tables import read_table

    settings = modelling.choices(n_neighbors=(1, 3), weights=("uniform", "distance"))
    prepared = modelling.prepared_rows(read_table(spark, sf_dir.replace("sf0.01", "sf0.001"), "projects"))
    found = modelling.search_scores(*prepared, {"nearest_neighbours": settings})
    results = modelling.search_at_k(found).toPandas()
    assert len(results) == 3 * 4 * len(metrics.TOP_PERCENTS)
    assert set(results["params"]) == {json.dumps(s, sort_keys=True) for s in settings}


def test_search_settings_match_what_analysts_compare():
    """Counts of the settings in both searches, by family."""
    assert {f: len(s) for f, s in modelling.CUTOFF_SEARCH.items()} == {
        "random_forest": 12, "logistic_regression": 3, "adaboost": 2, "gradient_boosting": 2, "decision_tree": 3,
        "linear_svm": 1, "nearest_neighbours": 3, "bagging": 15}
    assert {f: len(s) for f, s in modelling.TOP_SEARCH.items()} == {
        "random_forest": 27, "logistic_regression": 4, "decision_tree": 18, "nearest_neighbours": 8, "adaboost": 4,
        "gradient_boosting": 6, "linear_svm": 1, "bagging": 2}


def test_refit_uses_the_best_setting(table, monkeypatch):
    monkeypatch.setattr(modelling, "NUMBERS", ["size", "count"])
    search = {"decision_tree": modelling.choices(max_depth=(1, 5)), "adaboost": modelling.choices(n_estimators=(5,))}
    levels = {"kind": ["a", "b", "c"]}
    refit = modelling.refit_best(table, levels, search, k=50).toPandas()
    results = modelling.search_at_k(modelling.search_scores(table, levels, search)).where("k = 50").toPandas()
    best = results.sort_values(["precision", "auc"], ascending=False).iloc[0]
    assert set(refit["fold"]) == {2} and len(refit) == 40
    assert refit["params"].iloc[0] in set(results[results["precision"] == best["precision"]]["params"])


def test_importances_of_projects(spark, sf_dir):
    small = {"decision_tree": {"max_depth": 3}, "adaboost": {"n_estimators": 3}}
    from civicflow.sources.tables import read_table

    rows = modelling.binned(*modelling.prepared_rows(read_table(spark, sf_dir, "projects")))
    found = modelling.feature_importance(rows, small).toPandas()
    assert len(found) == 3 * 2 * len(rows.layout.features) and (found["importance"] >= 0).all()
    assert np.allclose(found.groupby(["fold", "family"])["importance"].sum(), 1)
