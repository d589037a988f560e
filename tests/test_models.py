"""Models and regressions against brute-force or closed-form versions."""

import math

import numpy as np
import pytest
from civicflow.operators.regression import logistic_l2, ols


def _brute_knn(train, test, k, weights="uniform"):
    ids = np.array([r[0] for r in train])
    y = np.array([r[1] for r in train], dtype=float)
    x = np.array([r[2:] for r in train], dtype=float)
    order = np.argsort(ids, kind="stable")
    ids, y, x = ids[order], y[order], x[order]
    out = {}
    for row in test:
        d = ((x - np.array(row[1:], dtype=float)) ** 2).sum(axis=1)
        idx = np.lexsort((np.arange(len(d)), d))[:k]
        if weights == "distance":
            dist = np.sqrt(d[idx])
            out[row[0]] = y[idx][dist == 0].mean() if (dist == 0).any() else (y[idx] / dist).sum() / (1 / dist).sum()
        else:
            out[row[0]] = y[idx].mean()
    return out


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 2))
    y = 1.5 + x @ np.array([2.0, -0.5]) + rng.normal(scale=0.3, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "x1 double, x2 double, y double")
    coefs, fits = ols(df, ["x1", "x2"], "y")
    got = {r["term"]: r for r in coefs.collect()}
    design = np.column_stack([np.ones(300), x])
    beta, rss, *_ = np.linalg.lstsq(design, y, rcond=None)
    sigma2 = rss[0] / (300 - 3)
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * sigma2)
    for i, term in enumerate(["intercept", "x1", "x2"]):
        assert math.isclose(got[term]["estimate"], beta[i], rel_tol=1e-9)
        assert math.isclose(got[term]["std_error"], se[i], rel_tol=1e-7)
    fit = fits.first()
    tss = ((y - y.mean()) ** 2).sum()
    assert math.isclose(fit["r2"], 1 - rss[0] / tss, rel_tol=1e-9)


def test_grouped_ols_skips_singular_groups(spark):
    rows = [("a", float(i), 2.0 * i + 1) for i in range(10)] + [("b", 1.0, 3.0)] * 5
    df = spark.createDataFrame(rows, "g string, x double, y double")
    coefs, _ = ols(df, ["x"], "y", ["g"])
    assert {r["g"] for r in coefs.collect()} == {"a"}


def test_logistic_l2_matches_newton(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.normal(size=500), rng.integers(0, 5, 500), rng.normal(50, 20, 500)])
    p = 1 / (1 + np.exp(-(-1 + 0.8 * x[:, 0] + 0.3 * x[:, 1] - 0.01 * x[:, 2])))
    y = (rng.random(500) < p).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y int")
    got = logistic_l2(df, ["a", "b", "c"], "y", 1.0)
    design = np.column_stack([np.ones(500), x])
    beta = np.zeros(4)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-design @ beta))
        grad = design.T @ (y - mu) - np.r_[0.0, beta[1:]]
        hess = (design * (mu * (1 - mu))[:, None]).T @ design + np.diag([0.0, 1.0, 1.0, 1.0])
        beta += np.linalg.solve(hess, grad)
    for i, term in enumerate(["intercept", "a", "b", "c"]):
        assert math.isclose(got[term], beta[i], rel_tol=1e-6, abs_tol=1e-9)
