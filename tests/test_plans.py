"""Plan checks: batch jobs stay in the JVM and push filters into the scan."""

import contextlib
import io
import os

import pytest

from eventlens.plans import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas")
BATCH = [name for name in catalog.JOBS
         if not name.endswith("_stream") and not name.endswith("_upsert")]


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_batch_plans(spark, data_root, name):
    df = catalog.JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_reach_the_scan(spark, data_root):
    from eventlens.plans import trending
    df = trending.item_window_counts(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv), IsNotNull(ts_sec)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_sec:bigint,seq:bigint>" in plan
