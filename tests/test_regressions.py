"""County regressions against NumPy on rows joined by SQL."""

import numpy as np
import pytest

from civicflow.plans import census as C
from civicflow.plans import county
from civicflow.plans import regions as R
from civicflow.plans import survey as S
from civicflow.plans import votes as V

# Vote shares with race, Hispanic share and income, joined by county and year.
VOTE_ROWS_SQL = f"""
WITH p AS ({V.VOTE_SHARE_PIVOT_SQL}), r AS ({R.REGION_HIERARCHY_SQL}),
c AS (SELECT CAST(state || county AS BIGINT) AS key, state, CASE year WHEN 2010 THEN 2008 ELSE year END AS year,
        100.0 * b02001_003e / nullif(total, 0) AS black, 100.0 * b01001i_001e / nullif(total, 0) AS hispanic,
        CASE WHEN b19013_001e >= 0 THEN b19013_001e / 1000 END AS income
      FROM (SELECT *, list_sum([{", ".join(C.RACE_CODES)}]) AS total FROM county_census))
SELECT p.year, r.region, p.democrat, c.black, c.hispanic, c.income
FROM p JOIN c ON try_cast(p.fips AS BIGINT) = c.key AND p.year = c.year LEFT JOIN r ON r.state_fips = c.state
WHERE p.democrat IS NOT NULL AND c.black IS NOT NULL AND c.hispanic IS NOT NULL AND c.income IS NOT NULL
"""

POLLING_ROWS_SQL = f"""
WITH s AS (PIVOT (SELECT fips, period, pct FROM ({S.SURVEY_CHANGE_SQL}) WHERE measure = 'polling_locations')
           ON period IN ('2008_2012', '2012_2016', '2008_2016') USING max(pct)),
v AS (SELECT fips, avg(republican_2012) AS republican FROM ({V.VOTE_PCT_WIDE_SQL}) GROUP BY fips)
SELECT r.region, s."2008_2012", s."2012_2016", d.black_2012 AS black, d.hispanic_2012 AS hispanic,
       d.median_income_2012 AS income, v.republican
FROM s JOIN ({C.DEMOGRAPHICS_BY_YEAR_SQL}) d USING (fips) JOIN v USING (fips)
JOIN ({R.REGION_HIERARCHY_SQL}) r ON r.state_fips = s.fips[1:2]
WHERE s."2008_2012" <> 0 AND s."2012_2016" <> 0 AND s."2008_2016" <> 0 AND d.black_2012 IS NOT NULL
  AND d.hispanic_2012 IS NOT NULL AND d.median_income_2012 >= 0 AND v.republican IS NOT NULL AND r.region IS NOT NULL
"""


def plain_fit(rows, terms, y):
    """Estimate and standard error by term, and R squared."""
    x = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)])
    target = rows[y].to_numpy(float)
    weights, *_ = np.linalg.lstsq(x, target, rcond=None)
    errors = target - x @ weights
    spread = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * (errors @ errors) / (len(x) - x.shape[1]))
    return dict(zip(["intercept", *terms], zip(weights, spread))), 1 - errors @ errors / ((target - target.mean()) ** 2).sum()


def with_levels(rows, columns):
    terms = []
    for column in columns:
        for level in sorted(rows[column].unique())[1:]:
            terms.append(f"{column}_{level}")
            rows[terms[-1]] = (rows[column] == level).astype(float)
    return terms


def same(found, expected):
    assert set(found["term"]) == set(expected)
    for row in found.to_dict("records"):
        assert (row["estimate"], row["std_error"]) == pytest.approx(expected[row["term"]], rel=1e-5, abs=1e-7)


@pytest.fixture(scope="module")
def votes(duck):
    return duck.execute(VOTE_ROWS_SQL).df()


REGRESSORS = ["black", "hispanic", "income"]


def test_vote_share_regressions(spark, sf_dir, votes):
    latest = votes[votes["year"] == 2016]
    same(county.vote_share_ols_job(spark, sf_dir).toPandas(), plain_fit(latest, REGRESSORS, "democrat")[0])
    regional = county.regional_ols_job(spark, sf_dir).toPandas()
    assert len(regional["region"].unique()) > 1
    for region, found in regional.groupby("region"):
        rows = latest[latest["region"] == region]
        same(found, plain_fit(rows, REGRESSORS, "democrat")[0])
        assert set(found["n"]) == {len(rows)}


def test_fixed_effects_and_report(spark, sf_dir, votes):
    pooled = votes[votes["region"].notna()].copy()
    expected, fit = plain_fit(pooled, [*REGRESSORS, *with_levels(pooled, ["region", "year"])], "democrat")
    same(county.fixed_effects_ols_job(spark, sf_dir).toPandas(), expected)
    report = county.regression_report_job(spark, sf_dir).first()
    assert report["n"] == len(pooled) and report["r2"] == pytest.approx(fit)


def test_polling_change_regression(spark, sf_dir, duck):
    rows = duck.execute(POLLING_ROWS_SQL).df()
    terms = ["black", "hispanic", "income", "republican"]
    found = county.polling_change_regression_job(spark, sf_dir).toPandas()
    levels = with_levels(rows, ["region"])
    for period in ("2008_2012", "2012_2016"):
        nation = found[(found["scope"] == "nation") & (found["period"] == period)]
        same(nation, plain_fit(rows, [*terms, *levels], period)[0])
        assert set(nation["n"]) == {len(rows)}
    within = found[found["scope"] != "nation"]
    assert set(within["period"]) <= {"2012_2016"}
    big_enough = {region for region, part in rows.groupby("region") if len(part) > 5}
    assert set(within["scope"]) == big_enough
    for region, part in within.groupby("scope"):
        same(part, plain_fit(rows[rows["region"] == region], terms, "2012_2016")[0])
