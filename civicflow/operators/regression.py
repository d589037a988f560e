"""Least squares and L2 logistic regression from distributed sufficient statistics.

The data never leaves the executors: one aggregation per group produces the
cross-product matrix X'X, X'y and y'y (partially aggregated in every task),
so the Spark driver only solves p x p systems, where p is the number of terms.
Groups (for example regions) are fitted in the same single pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from civicflow.functions.distributions import f_upper_p, t_quantile, t_two_sided_p

COEF_SCHEMA = ("term string, estimate double, std_error double, t_value double, p_value double, "
               "ci_low double, ci_high double")
FIT_SCHEMA = ("n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, residual_se double, "
              "f_stat double, f_p_value double")


def cross_products(df: DataFrame, terms: list[str], y: str, group: list[str] | None = None) -> list[Row]:
    """Per group: n, sums of every term product, term-y products and y, y^2.

    Rows with a NULL in any model variable are dropped first.  Terms are
    numeric columns; include a constant column for an intercept.
    """
    group = group or []
    cols = [*terms, y]
    clean = df.select(*group, *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(terms):
        for b in terms[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}__{b}"))
        aggs.append(F.sum(F.col(a) * F.col(y)).alias(f"xy_{a}"))
    aggs += [F.sum(F.col(y)).alias("_sy"), F.sum(F.col(y) * F.col(y)).alias("_syy")]
    grouped = clean.groupBy(*group).agg(*aggs) if group else clean.agg(*aggs)
    return grouped.collect()


RANK_TOLERANCE = 1e-11


def solve_ols(stats: Row, terms: list[str], intercept: str | None = "intercept") -> dict | None:
    """Coefficients, classical errors and fit statistics from one group's sums.

    Returns None when there are not more rows than terms or the design is
    rank deficient.
    """
    p = len(terms)
    n = int(stats["_n"])
    if n <= p:
        return None
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i, a in enumerate(terms):
        for j in range(i, p):
            v = stats[f"xx_{a}__{terms[j]}"] or 0.0
            xtx[i, j] = xtx[j, i] = v
        xty[i] = stats[f"xy_{a}"] or 0.0
    # Rank and inverse on the unit-diagonal scaling, so columns of very
    # different magnitude (populations next to 0/1 indicators) stay well posed.
    scale = np.sqrt(np.diag(xtx))
    if np.any(scale <= 0):
        return None
    scaled = xtx / np.outer(scale, scale)
    # Collinear columns leave a smallest eigenvalue of rounding size, which grows with the rows summed.
    if np.linalg.eigvalsh(scaled)[0] <= RANK_TOLERANCE:
        return None
    inv = np.linalg.inv(scaled) / np.outer(scale, scale)
    beta = inv @ xty
    sy, syy = float(stats["_sy"]), float(stats["_syy"])
    rss = max(syy - 2.0 * beta @ xty + beta @ xtx @ beta, 0.0)
    df_resid = n - p
    sigma2 = rss / df_resid
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    tq = t_quantile(0.975, df_resid)
    coefs = []
    for i, term in enumerate(terms):
        t = beta[i] / se[i] if se[i] > 0 else float("nan")
        coefs.append({"term": term, "estimate": float(beta[i]), "std_error": float(se[i]), "t_value": float(t),
                      "p_value": float(t_two_sided_p(t, df_resid)), "ci_low": float(beta[i] - tq * se[i]),
                      "ci_high": float(beta[i] + tq * se[i])})
    has_const = intercept is not None and intercept in terms
    tss = syy - sy * sy / n if has_const else syy
    df_model = p - 1 if has_const else p
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if has_const else 1.0 - (1.0 - r2) * n / df_resid
    f_stat = ((tss - rss) / df_model) / sigma2 if df_model > 0 and sigma2 > 0 else float("nan")
    fit = {"n": n, "df_model": df_model, "df_resid": df_resid, "r2": float(r2), "adj_r2": float(adj),
           "residual_se": math.sqrt(sigma2), "f_stat": float(f_stat),
           "f_p_value": float(f_upper_p(f_stat, df_model, df_resid)) if df_model > 0 else float("nan")}
    return {"coefficients": coefs, "fit": fit}


def ols(df: DataFrame, terms: list[str], y: str, group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit y on ``terms`` (plus an intercept) per group.

    Returns (coefficients, fit statistics), each with the group columns first.
    Groups with too few rows or a singular design give no rows.
    """
    group = group or []
    data = df.withColumn("intercept", F.lit(1.0))
    all_terms = ["intercept", *terms]
    coef_rows, fit_rows = [], []
    for stats in cross_products(data, all_terms, y, group):
        solved = solve_ols(stats, all_terms)
        if solved is None:
            continue
        key = {g: stats[g] for g in group}
        coef_rows += [{**key, **c} for c in solved["coefficients"]]
        fit_rows.append({**key, **solved["fit"]})
    spark = df.sparkSession
    gschema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in group)
    prefix = f"{gschema}, " if gschema else ""
    coefs = spark.createDataFrame([tuple(r[k] for k in [*group, "term", "estimate", "std_error", "t_value",
                                                          "p_value", "ci_low", "ci_high"]) for r in coef_rows],
                                  prefix + COEF_SCHEMA)
    fits = spark.createDataFrame([tuple(r[k] for k in [*group, "n", "df_model", "df_resid", "r2", "adj_r2",
                                                        "residual_se", "f_stat", "f_p_value"]) for r in fit_rows],
                                 prefix + FIT_SCHEMA)
    return coefs, fits


def significance_stars(p: F.Column) -> F.Column:
    return (F.when(p < 0.01, F.lit("***")).when(p < 0.05, F.lit("**")).when(p < 0.1, F.lit("*"))
            .otherwise(F.lit("")))


def logistic_l2(df: DataFrame, features: list[str], label: str, inverse_strength: float = 1.0,
                max_iter: int = 100, tol: float = 1e-10) -> dict[str, float]:
    """Minimise sum of logistic losses + (1 / (2C)) |w|^2 (intercept unpenalised).

    Damped Newton steps; each step is one aggregation of the gradient, Hessian
    and loss over the data, so the cost per step is one distributed pass and
    the Spark driver holds only p x p numbers.  Returns term -> coefficient.
    """
    cols = [F.col(c).cast("double").alias(c) for c in features]
    data = df.select(*cols, F.col(label).cast("double").alias("_y")).na.drop().persist()
    p = len(features) + 1
    lam = 1.0 / inverse_strength
    pen = np.ones(p)
    pen[0] = 0.0
    xs = [F.lit(1.0)] + [F.col(c) for c in features]

    def evaluate(beta: np.ndarray):
        eta = xs[0] * F.lit(float(beta[0]))
        for j in range(1, p):
            eta = eta + xs[j] * F.lit(float(beta[j]))
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = mu * (F.lit(1.0) - mu)
        loss = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))) - F.col("_y") * eta
        aggs = [F.sum(loss).alias("loss")]
        aggs += [F.sum((F.col("_y") - mu) * xs[j]).alias(f"g{j}") for j in range(p)]
        aggs += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
        r = data.agg(*aggs).first()
        g = np.array([r[f"g{j}"] for j in range(p)]) - lam * pen * beta
        h = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"]
        h += lam * np.diag(pen)
        obj = r["loss"] + 0.5 * lam * float(np.sum(pen * beta * beta))
        return obj, g, h

    beta = np.zeros(p)
    obj, g, h = evaluate(beta)
    for _ in range(max_iter):
        step = np.linalg.solve(h, g)
        t = 1.0
        while True:
            cand = beta + t * step
            c_obj, c_g, c_h = evaluate(cand)
            if c_obj <= obj + 1e-12 * abs(obj) or t < 1e-8:
                break
            t *= 0.5
        moved = np.max(np.abs(t * step))
        beta, obj, g, h = cand, c_obj, c_g, c_h
        if moved < tol * (1.0 + np.max(np.abs(beta))):
            break
    data.unpersist()
    return {"intercept": float(beta[0]), **{f: float(beta[i + 1]) for i, f in enumerate(features)}}
