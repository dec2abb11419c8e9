"""Plan shape guards: scans are pruned and no query pairs rows blindly."""

import importlib

import pytest

MODULES = [
    "granary.operators.catalog", "granary.operators.linkcache", "granary.operators.fetch",
    "granary.operators.archive", "granary.operators.search", "granary.operators.reconcile",
    "granary.operators.spatial", "granary.plans.calendars",
]
WRITING = {"cache_daily_links", "quarantine_granules"}


def _jobs():
    out = []
    for name in MODULES:
        module = importlib.import_module(name)
        out += [pytest.param(getattr(module, a), id=a[:-4]) for a in sorted(dir(module))
                if a.endswith("_job") and a[:-4] not in WRITING]
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_cartesian_or_nested_loop_joins(spark, data_dir, job):
    plan = job(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_search_filters_reach_the_scan(spark, data_dir):
    import contextlib
    import io

    from granary.operators.search import search_items_job

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        search_items_job(spark, str(data_dir / "sf0.001")).explain("formatted")
    plan = out.getvalue()
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(collection,LND30_2.0)" in pushed
    assert "GreaterThanOrEqual(datetime" in pushed and "LessThanOrEqual(datetime" in pushed
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "assets" not in schema and "links" not in schema
