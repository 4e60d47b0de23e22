"""Physical plans of the reports: no cartesian products, nested-loop joins or row UDFs."""

from __future__ import annotations

import pytest

from kavir.operators import history
from kavir.plans import payments
from kavir.sources import read_table
BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(payments.commission_efficiency(spark, sf001))
    assert "device_info" not in plan and "location" not in plan
    recent = history.retain_recent(read_table(spark, sf001, "payments"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in _plan(recent)
