"""Every query with reference SQL gives the same rows as DuckDB running it."""

import importlib
from pathlib import Path

import pytest

from oracle import compare

ROOT = Path(__file__).resolve().parent.parent / "granary"
MODULES = [
    "granary.operators.catalog", "granary.operators.linkcache", "granary.operators.fetch",
    "granary.operators.archive", "granary.operators.search", "granary.operators.reconcile",
    "granary.plans.calendars", "granary.plans.publish", "granary.plans.refresh", "granary.plans.backfill", "granary.plans.monthly_write",
    "granary.streaming.item_ingest", "granary.streaming.link_cache", "granary.streaming.month_counts",
]


def _cases():
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            if attr.endswith("_job"):
                jobs[attr.removesuffix("_job")] = getattr(module, attr)
    out = []
    for sql in sorted(ROOT.glob("*/sql/*.sql")):
        out.append(pytest.param(jobs[sql.stem], sql, id=sql.stem))
    return out


@pytest.mark.parametrize("job,sql", _cases())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, job, sql, scale):
    root = str(data_dir / scale)
    if not (data_dir / scale).is_dir():
        pytest.skip(f"no {scale} tables")
    ok, message = compare(job(spark, root), root, sql.read_text())
    assert ok, message
