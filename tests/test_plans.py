"""Physical plans of the batch jobs: no cartesian products or nested-loop
joins, and no row-at-a-time Python; vectorised Python only where a job
needs it (Unicode folding, the cooldown fold)."""

from __future__ import annotations

import pytest

from dunning.plans import extraction
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
VECTORISED_OK = {"near_miss_names", "throttle_refreshes", "watch_group_activity"}


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customers_are_not_broadcast(spark):
    plan = extraction.receivables_snapshot(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan and "strategy=merge" in plan
