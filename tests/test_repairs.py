"""Edge cases of reports: blank keys, empty tables, collinear designs, clashing names, tables in folders."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.operators.clean import select_coded_columns
from civicflow.operators.features import indicator_names, one_hot
from civicflow.operators.joins import multiway_inner_join
from civicflow.operators.metrics import confusion_at, roc_auc
from civicflow.operators.regression import ols
from civicflow.plans import county, incidents, projects, survey, votes
from civicflow.sources.tables import read_table


def test_blank_states_are_kept(spark):
    rows = [("TOWN", None, "100100000"), ("TOWN", " ", "100200000"), ("RICHMOND CITY", "VA", "5176000000"), ("X", "WI", "5500100000")]
    table = spark.createDataFrame([(2008, *r, *["1"] * len(survey.MEASURES)) for r in rows], ", ".join(
        ["year int", "jurisdiction string", "state string", "key string", *[f"{m} string" for m in survey.MEASURES]]))
    assert survey.cleaned_jurisdictions(table).count() == 2


def test_ambiguous_winners_fail_even_when_only_counted(spark):
    rows = spark.createDataFrame([("1001", 2008, "democrat"), ("1001", 2008, "republican")], "fips string, year int, party string")
    with pytest.raises(Exception, match="several winners"):
        votes.winner_by_year(rows).count()


def test_metrics_of_an_empty_table_have_one_row(spark):
    scored = spark.createDataFrame([], "id long, label int, score double")
    assert confusion_at(scored, (0.5,)).count() == 1 and roc_auc(scored).collect()[0]["auc"] is None


def test_collinear_design_gives_no_rows_and_a_full_one_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x, y = rng.uniform(1e5, 1e6, 1500), rng.standard_normal(1500)
    table = spark.createDataFrame([(float(a), 47.123, float(b)) for a, b in zip(x, y)], "x double, fixed double, y double")
    assert ols(table, ["x", "fixed"], "y")[0].count() == 0
    fitted = {r["term"]: r["estimate"] for r in ols(table, ["x"], "y")[0].collect()}
    slope, intercept = np.polyfit(x, y, 1)
    assert np.isclose(fitted["x"], slope, rtol=1e-6) and np.isclose(fitted["intercept"], intercept, rtol=1e-6)


def test_levels_with_equal_names_get_columns_of_their_own(spark):
    assert indicator_names({"k": ["a b", "a-b", "A b"]}) == {"k": ["k_a_b", "k_a_b_2", "k_A_b_3"]}
    out = one_hot(spark.createDataFrame([("a-b",)], "k string"), {"k": ["a b", "a-b"]}).first()
    assert (out["k_a_b"], out["k_a_b_2"]) == (0, 1)


def test_indicators_of_different_columns_never_share_a_name(spark):
    table = spark.createDataFrame([("a_b", "c", 7), ("x", "b", 8)], "k string, k_a string, k_x int")
    out = one_hot(table, {"k": ["a_b", "x"], "k_a": ["b", "c"]})
    assert out.columns == ["k", "k_a", "k_x", "k_a_b", "k_x_2", "k_a_b_2", "k_a_c"]
    assert [tuple(r)[2:] for r in out.collect()] == [(7, 1, 0, 0, 1), (8, 0, 1, 1, 0)]


def test_project_indicators_and_training_sets(spark, sf_dir):
    source = {r["projectid"]: r for r in read_table(spark, sf_dir, "projects").dropDuplicates(["projectid"]).collect()}
    levels = {c: sorted({r[c] for r in source.values() if r[c] is not None}) for c in projects.CODED_CATEGORIES}
    dummies = projects.project_dummies_job(spark, sf_dir)
    names = indicator_names(levels, ["projectid", *levels])
    assert dummies.columns == ["projectid", *[name for group in names.values() for name in group]]
    for row in dummies.limit(200).collect():
        for column, group in names.items():
            assert [row[name] for name in group] == [int(source[row["projectid"]][column] == v) for v in levels[column]]
    sets = projects.project_training_sets_job(spark, sf_dir)
    kinds = indicator_names({c: levels[c] for c in projects.FILLED_CATEGORIES})
    roles = {(r["projectid"], r["fold"], r["role"]) for r in projects.project_fold_assignment_job(spark, sf_dir).collect()}
    rows = sets.collect()
    assert {(r["projectid"], r["fold"], r["role"]) for r in rows} == roles and len(rows) == len(roles)
    assert all(sum(r[name] for name in group) == 1 for r in rows for group in kinds.values())
    assert all(r[c] is not None for r in rows for c in projects.NUMERIC_FEATURES)


def test_panel_masks_income_codes(spark, sf_dir):
    panel = county.county_panel(spark, sf_dir)
    assert {f"{m}_change" for m in county.PANEL_CHANGE_MEASURES} <= set(panel.columns) and len(county.PANEL_CHANGE_MEASURES) == 25
    assert panel.agg(F.min("median_income")).first()[0] >= 0


def test_earlier_enrichment_stays_readable(spark, sf_dir):
    first = incidents.incident_enrichment_job(spark, sf_dir)
    incidents.enrichment_drops_job(spark, sf_dir)
    assert first.count() > 0


def test_coded_columns_and_many_tables(spark):
    wide = spark.createDataFrame([("a", 1, 2, 3)], "k string, t1_001e int, t1_002e int, t1_003e int")
    assert select_coded_columns(wide, "t1", 2, 4, ["men", "women"], ["k"]).first().asDict() == {"k": "a", "men": 2, "women": 3}
    tables = [spark.createDataFrame([(k, i) for k in keys], f"k string, v{i % 2} int") for i, keys in enumerate(["abc", "bcd", "bca"])]
    rows = {r["k"]: (r["v0"], r["v1"]) for r in multiway_inner_join(tables, "k").collect()}
    assert rows == {"b": (0, 1), "c": (0, 1)}
