"""Plan shape: pushed filters, pruned columns, no row-at-a-time Python, bounded windows."""

from __future__ import annotations
from strata.plans import panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf0001):
    plan = _plan(panel.vaccination_coverage(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(continent)" in plan
    # every window is partitioned by location, over per-day aggregates
    assert "Window" in plan and "SinglePartition" not in plan
    assert "total_cases" not in plan.split("ReadSchema:")[1].split("\n")[0]
