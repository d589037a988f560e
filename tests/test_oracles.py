"""Every job that states its result as reference SQL is compared with DuckDB
running that SQL over the same Parquet tables."""

import importlib
import inspect

import pytest

from civicflow.testing import compare_frames

MODULES = ["survey", "regions", "votes", "census", "county", "incidents", "credit", "projects"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"civicflow.plans.{name}")
        for attr, fn in inspect.getmembers(mod, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == mod.__name__:
                sql = getattr(mod, attr[:-4].upper() + "_SQL", None)
                if isinstance(sql, str):
                    out.append(pytest.param(fn, sql, id=attr[:-4]))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    actual = job(spark, sf_dir).toPandas()
    expected = duck.execute(sql).df()
    problems = compare_frames(actual, expected, rel=1e-7, abs_=1e-7)
    assert not problems, problems


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    try:
        expected = duck_odd.execute(sql).df()
    except Exception as exc:
        pytest.skip(f"reference SQL does not run on these rows: {exc}")
    actual = job(spark, odd_dir).toPandas()
    problems = compare_frames(actual, expected, rel=1e-7, abs_=1e-7)
    assert not problems, problems
