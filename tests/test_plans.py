"""Plan checks: no job builds a cartesian product or evaluates Python row by
row, and the incident reports read only the columns they use."""

import contextlib
import importlib
import inspect
import io
import os

import pytest

MODULES = ["survey", "regions", "votes", "census", "incidents", "credit", "projects", "county"]


def _jobs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"civicflow.plans.{name}")
        for attr, fn in inspect.getmembers(mod, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == mod.__name__:
                out.append(pytest.param(fn, id=attr[:-4]))
    return out


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", _jobs())
def test_no_cartesian_product_or_row_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_incident_reports_prune_columns(spark, small_dir):
    from civicflow.plans.incidents import top_areas_by_year_job

    plan = _plan(top_areas_by_year_job(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "incidents.parquet" in line)
    assert "location" not in scan and "description" not in scan
