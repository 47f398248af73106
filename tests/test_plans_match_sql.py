"""Every query that has reference SQL must equal it on the small data set and on the copy
with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = ["pageviews", "shares", "weblog", "airports", "cases", "mortality", "documents", "airport_release", "site_reports"]
# Queries that write folders; checked once on the small set in test_stateful_jobs.py.
WRITERS = {"page_view_partitioned_ingest"}


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"hourglass.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_sql") and not name.startswith("_") and callable(getattr(mod, name[:-4], None)):
                if name[:-4] not in WRITERS:
                    out.append((m, name[:-4]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", _cases())
def test_query_matches_sql(spark, module, name, dataset):
    root = os.path.join(data_root(), dataset)
    mod = importlib.import_module(f"hourglass.plans.{module}")
    assert_same(getattr(mod, name)(spark, root), root, getattr(mod, name + "_sql"))


@pytest.mark.parametrize("module,name", _cases())
def test_plan_stays_in_the_jvm(spark, module, name):
    """No query evaluates Python per row or per batch: every expression is a Spark built-in."""
    root = os.path.join(data_root(), "sf0.001")
    mod = importlib.import_module(f"hourglass.plans.{module}")
    plan = getattr(mod, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan
