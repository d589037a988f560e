"""Differential checks on generated inputs: Spark results against plain NumPy
and pandas expressions of the same definitions."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicflow.functions.columns import week_ending_monday
from civicflow.operators import metrics as M
from civicflow.operators.profile import exact_quantiles

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    got = {r["q"]: r["quantile"] for r in exact_quantiles(df, [], "v", [0.0, 0.3, 0.5, 1.0]).collect()}
    present = np.array([v for v in values if v is not None], dtype=float)
    if len(present) == 0:
        assert got == {}
    else:
        for q, e in zip([0.0, 0.3, 0.5, 1.0], np.quantile(present, [0.0, 0.3, 0.5, 1.0])):
            assert abs(got[q] - e) < 1e-9


@SETTINGS
@given(st.lists(st.datetimes(min_value=dt.datetime(2017, 1, 1), max_value=dt.datetime(2018, 12, 31)),
                min_size=1, max_size=30))
def test_week_labels_are_the_monday_on_or_after(spark, times):
    df = spark.createDataFrame([(t,) for t in times], "d timestamp_ntz")
    got = sorted(r[0] for r in df.select(week_ending_monday("d")).collect())
    expected = sorted(t.date() + dt.timedelta(days=(7 - t.weekday()) % 7) for t in times)
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 1)), min_size=2, max_size=40))
def test_auc_matches_pair_counting(spark, rows):
    df = spark.createDataFrame([(i, s / 4.0, y) for i, (s, y) in enumerate(rows)], "id long, score double, label int")
    got = M.roc_auc(df).collect()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        assert got == [] or got[0]["auc"] is None
    else:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert abs(got[0]["auc"] - wins / (len(pos) * len(neg))) < 1e-12


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 5)), min_size=1, max_size=50),
       st.integers(1, 6))
def test_running_sums_match_cumulative_sum(spark, rows, parts):
    from pyspark.sql import functions as F

    from civicflow.operators.ordered import global_running_sums

    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id long, g int, v long")
    got = {r["id"]: r["run"] for r in global_running_sums(df.repartition(parts), [F.col("g"), F.col("id")],
                                                          {"run": "v"}).collect()}
    ordered = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    total, expected = 0, {}
    for i in ordered:
        total += rows[i][1]
        expected[i] = total
    assert got == expected
