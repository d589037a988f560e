"""Hand-derived cases for the building blocks, on small rows built here."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.functions.columns import flag_not_equal, pad_key, parse_numeric, safe_ratio, week_ending_monday
from civicflow.functions.distributions import f_upper_p, t_quantile, t_two_sided_p
from civicflow.operators import metrics as M
from civicflow.operators.dedup import latest_version
from civicflow.operators.features import bin_by_edges, column_medians, quantile_edges, vocabulary
from civicflow.operators.ordered import global_row_number
from civicflow.operators.profile import correlation_matrix, exact_quantiles, histograms
from civicflow.operators.spatial import point_in_polygon_join
from civicflow.plans.census import panel_changes
from civicflow.plans.incidents import area_type_posterior, fill_weeks
from civicflow.plans.regions import region_hierarchy
from civicflow.plans.survey import survey_change
from civicflow.plans.votes import county_winners


def test_pad_key_only_pads_exact_length(spark):
    df = spark.createDataFrame([("1001",), ("17031",), ("101",), (None,)], "k string")
    assert [r[0] for r in df.select(pad_key("k", 4)).collect()] == ["01001", "17031", "101", None]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1.0, 4.0), (5.0, 0.0), (5.0, None)], "n double, d double")
    assert [r[0] for r in df.select(safe_ratio("n", "d", 100.0)).collect()] == [25.0, 0.0, None]


def test_parse_numeric_rejects_suffixes_and_separators(spark):
    df = spark.createDataFrame([("x",), (" 12 ",), ("12d",), ("1,204",), ("12.0",), ("-5",), ("  ",)], "v string")
    assert [r[0] for r in df.select(parse_numeric("v")).collect()] == [None, 12.0, None, None, 12.0, -5.0, None]


def test_flag_not_equal(spark):
    df = spark.createDataFrame([("f",), ("t",), (None,)], "v string")
    assert [r[0] for r in df.select(flag_not_equal("v", "f")).collect()] == [0, 1, 1]


def test_survey_change_guards_and_cap(spark):
    pairs = [(10.0, 8.0), (10.0, 0.0), (0.0, 5.0), (1.0, 9.0)]
    rows = [(f"0000{i}", a, b, a, b, a, b, a, b, a, b) for i, (a, b) in enumerate(pairs)]
    cols = ("fips string, polling_locations_2008 double, polling_locations_2012 double, "
            "poll_workers_2008 double, poll_workers_2012 double, num_voters_2008 double, num_voters_2012 double, "
            "polling_locations_2016 double, poll_workers_2016 double, num_voters_2016 double, extra double")
    df = spark.createDataFrame([r[:10] + (0.0,) for r in rows], cols)
    out = survey_change(df).filter(F.col("period") == "2008_2012").orderBy("fips")
    pl = out.filter(F.col("measure") == "polling_locations").collect()
    assert [r["diff"] for r in pl] == [-2.0, 0.0, 0.0, 8.0]
    assert [r["pct"] for r in pl] == [-20.0, 0.0, 0.0, 150.0]
    pw = out.filter(F.col("measure") == "poll_workers").collect()
    assert [r["pct"] for r in pw] == [-20.0, 0.0, 0.0, 800.0]


def test_winner_tie_goes_to_first_party(spark):
    df = spark.createDataFrame([("1", "A", 2016, "republican", 0.5), ("1", "A", 2016, "democrat", 0.5)],
                               "fips string, county string, year int, party string, vote_share double")
    assert county_winners(df).first()["party"] == "democrat"


def test_weeks_end_on_monday_and_gaps_are_zero(spark):
    times = [dt.datetime(2017, 2, 6, 0, 0), dt.datetime(2017, 2, 6, 13, 0), dt.datetime(2017, 2, 7),
             dt.datetime(2017, 2, 21)]
    df = spark.createDataFrame([(t,) for t in times], "d timestamp_ntz")
    counts = df.groupBy(week_ending_monday("d").alias("week")).agg(F.count(F.lit(1)).alias("incidents"))
    got = {r["week"]: r["incidents"] for r in fill_weeks(counts).collect()}
    assert got == {dt.date(2017, 2, 6): 2, dt.date(2017, 2, 13): 1, dt.date(2017, 2, 20): 0,
                   dt.date(2017, 2, 27): 1}


def test_panel_change_fills_gaps_and_masks_minus_one(spark):
    df = spark.createDataFrame([("a", y, v) for y, v in zip(range(5), [2.0, None, 4.0, 0.0, 3.0])],
                               "e string, p int, v double")
    out = panel_changes(df, "e", "p", ["v"]).orderBy("p").collect()
    assert [r["v_change"] for r in out] == [None, 0.0, 1.0, None, None]
    assert [r["v_diff"] for r in out] == [None, None, None, -4.0, 3.0]


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert column_medians(df, ["v"]).first()["median"] == 2.5


def test_exact_quantiles_match_numpy_with_hot_value(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([np.zeros(3000), rng.normal(size=6000).round(2)])
    groups = np.where(np.arange(len(values)) % 3 == 0, "hot", "cold")
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, values)], "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    for g in ("hot", "cold"):
        expected = np.quantile(values[groups == g], qs)
        for q, e in zip(qs, expected):
            assert math.isclose(got[(g, q)], e, abs_tol=1e-9)


def test_quantile_bins_right_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 6)], "v double")
    edges = quantile_edges(df, "v", 2)
    assert [r[0] for r in df.select(bin_by_edges(F.col("v"), edges)).collect()] == [0, 0, 0, 1, 1]


def test_repeated_edges_fail(spark):
    df = spark.createDataFrame([(1.0,)] * 8 + [(2.0,)], "v double")
    with pytest.raises(ValueError):
        quantile_edges(df, "v", 4)


def test_vocabulary_codes(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    got = {r["level"]: r["code"] for r in vocabulary(df, ["c"]).collect()}
    assert got == {"a": 0, "b": 1}


def test_metrics_at_k_ties_by_id_and_auc(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.5, 0), (3, 0.5, 1), (4, 0.1, 0)],
                               "id long, score double, label int")
    row = M.metrics_at_k(df, [50]).first()
    assert (row["precision"], row["recall"]) == (0.5, 0.5)
    assert M.roc_auc(df).first()["auc"] == 0.875


def test_top_count_keeps_floating_point_order(spark):
    df = spark.createDataFrame([(100,)], "n long")
    assert df.select(M.top_count(F.col("n"), 29)).first()[0] == 28


def test_global_row_number_is_partitioning_invariant(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "id long, s double")
    order = [F.col("s").desc(), F.col("id").asc()]
    a = {r["id"]: r["rn"] for r in global_row_number(df.repartition(7), order, "rn").collect()}
    b = {r["id"]: r["rn"] for r in global_row_number(df.coalesce(1), order, "rn").collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_point_in_polygon_edges_holes_and_misses(spark):
    def square(x0, y0, s):
        return [[(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s), (x0, y0)]]

    holed = square(10.0, 10.0, 4.0) + square(11.0, 11.0, 2.0)
    polys = spark.createDataFrame(
        [("A", square(0.0, 0.0, 1.0)), ("B", square(1.0, 0.0, 1.0)), ("H", holed)],
        "key string, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.0, 0.5), (3, 3.0, 3.0), (4, 12.0, 12.0), (5, 10.5, 10.5),
                                 (6, None, None)], "id long, x double, y double")
    got = sorted((r["id"], r["key"]) for r in point_in_polygon_join(pts, "x", "y", polys, "key", "rings").collect())
    assert got == [(1, "A"), (2, "A"), (2, "B"), (3, None), (4, None), (5, "H"), (6, None)]


def test_latest_version_with_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(2000)] + [(2, 5, "x"), (2, 5, "x"), (3, 1, "y")]
    df = spark.createDataFrame(rows, "id long, updated long, val string").repartition(5)
    got = {r["id"]: r["val"] for r in latest_version(df, "id", "updated").collect()}
    assert got == {1: "v1999", 2: "x", 3: "y"}


def test_bayes_posterior_example(spark):
    rows = ([("A", "T")] * 100 + [("A", "O")] * 500 + [("B", "T")] * 160 + [("B", "O")] * 240)
    df = spark.createDataFrame(rows, "community_area string, primary_type string")
    got = {r["community_area"]: r["posterior"] for r in area_type_posterior(df).filter("primary_type = 'T'").collect()}
    assert math.isclose(got["A"], 100 / 260) and math.isclose(got["B"], 160 / 260)
    assert round(100 * (got["A"] - got["B"]), 2) == -23.08


def test_region_hierarchy_fill(spark):
    outline = spark.createDataFrame(
        [(1, 0, "00", "North Region", 1), (1, 1, "00", "East Side Division", 2), (1, 1, "09", "Alpha", 3),
         (2, 0, "00", "South Region", 4), (2, 5, "00", "Far Division", 5), (2, 5, "12", "Beta", 6)],
        "region int, division int, state_fips string, name string, line_no long")
    got = sorted(tuple(r) for r in region_hierarchy(outline).collect())
    assert got == [("Alpha", "09", "North", "East Side"), ("Beta", "12", "South", "Far")]


def test_correlation_undefined_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, c double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")] == 0.0 and got[("c", "c")] == 0.0 and math.isclose(got[("a", "b")], 1.0)
    assert got[("b", "a")] == got[("a", "b")]


def test_histogram_constant_column_and_closed_last_bin(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (11.0, 7.0)], "v double, k double")
    got = {(r["column"], r["bin"]): r["rows"] for r in histograms(df, ["v", "k"]).collect()}
    # v spans [1, 11] in bins of width 1: 1 -> bin 0, 2 -> bin 1, 11 (the maximum) -> bin 9.
    assert (got[("v", 0)], got[("v", 1)], got[("v", 9)]) == (1, 1, 1)
    assert sum(got[("k", b)] for b in range(10)) == 3 and got[("k", 5)] == 3


def test_distribution_tails():
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803477074, rel_tol=1e-8)
    assert math.isclose(t_quantile(0.975, 20), 2.0859634472658, rel_tol=1e-8)
    # With 2 numerator degrees of freedom the tail has the closed form (1 + 2f/d2)^(-d2/2).
    assert math.isclose(f_upper_p(3.0, 2, 20), (1 + 2 * 3.0 / 20) ** -10, rel_tol=1e-10)


def test_approximate_summary_is_close(spark):
    rng = np.random.default_rng(11)
    df = spark.createDataFrame([(float(v),) for v in rng.normal(size=3000)], "v double")
    from civicflow.operators.profile import summary_stats

    exact = summary_stats(df, ["v"]).first()
    approx = summary_stats(df, ["v"], approximate=True).first()
    values = np.sort(np.array([r[0] for r in df.collect()]))
    for name in ("p25", "p50", "p75"):
        rank_exact = np.searchsorted(values, exact[name])
        rank_approx = np.searchsorted(values, approx[name])
        assert abs(rank_exact - rank_approx) <= 3000 * 0.01 + 1


def test_distributed_forward_fill_matches_pandas(spark):
    from civicflow.operators.ordered import forward_fill

    rng = np.random.default_rng(4)
    values = [None if rng.random() < 0.6 else float(i) for i in range(400)]
    values[0] = None
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line long, v double").repartition(6)
    got = {r["line"]: r["v"] for r in forward_fill(df, ["v"], [F.col("line")]).collect()}
    import pandas as pd

    expected = pd.Series(values, dtype="float64").ffill()
    for i, e in enumerate(expected):
        assert (got[i] is None and np.isnan(e)) or got[i] == e


def test_positives_first_tie_order(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (2, 0.5, 0), (3, 0.5, 1), (4, 0.1, 0)],
                               "id long, score double, label int")
    row = M.metrics_at_k(df, [50], positives_first=True).first()
    assert (row["precision"], row["recall"]) == (1.0, 1.0)


def test_sentinel_zeroes_county_unless_masked_first(spark):
    from civicflow.plans.survey import MEASURES, rollup

    rows = []
    for year in (2008, 2012, 2016):
        for v in (40.0, -999999.0):
            rows.append((year, "01001", *[v] * len(MEASURES)))
    df = spark.createDataFrame(rows, "year int, fips string, " + ", ".join(f"{m} double" for m in MEASURES))
    assert rollup(df).first()["polling_locations_2008"] == 0.0
    assert rollup(df, mask_first=True).first()["polling_locations_2008"] == 40.0


def _top_by_sorting(rows, percent):
    """Ids and labels of the top percent, from a plain sort."""
    ranked = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0.0), r[1]))
    return ranked[:int(len(ranked) * (percent / 100.0))]


def test_top_percent_matches_a_plain_sort(spark):
    rng = random.Random(4)
    rows = [("ab"[i % 5 == 0], i, rng.randint(0, 1), rng.choice([None, 0.1, 0.2, 0.2, 0.9, round(rng.random(), 2)]))
            for i in range(400)] + [("tiny", 1000, 1, 0.5)]
    df = spark.createDataFrame(rows, "g string, id long, label int, score double")
    at_k = {(r["g"], r["k"]): r for r in M.metrics_at_k(df, group=["g"]).collect()}
    flagged = {r["id"] for r in M.flag_top_percent(df, 20, ["g"]).collect() if r["flagged"]}
    expected = set()
    for g in ("a", "b", "tiny"):
        members = [r for r in rows if r[0] == g]
        for k in M.TOP_PERCENTS:
            top = _top_by_sorting(members, k)
            assert (at_k[g, k]["m"], at_k[g, k]["flagged_positives"]) == (len(top), sum(r[2] for r in top)), (g, k)
        expected |= {r[1] for r in _top_by_sorting(members, 20)}
    assert flagged == expected
