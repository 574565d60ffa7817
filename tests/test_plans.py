"""Plan checks: filters reach the scan, batch jobs run no Python per row, no rows funnelled into one task."""

from __future__ import annotations

import pytest

from lendspark.plans import jobs

BATCH_JOBS = ["overdue_books", "book_catalog", "most_borrowed_books", "student_summary", "fine_report",
              "dashboard_stats", "late_fine", "reconcile_stock", "guard_loan_inserts", "check_unique",
              "check_foreign_keys", "validate_requests", "late_return_risk", "return_books", "stock_after_returns"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_overdue_filter_reaches_the_scan(spark, sf001):
    plan = jobs.overdue_books(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(due_date,2026-01-01)" in plan
    assert "remarks" not in plan  # unused ledger columns are not read


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_is_jvm_only_and_partitioned(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node
    # A single-partition exchange may only gather partial results of a global aggregate (one row per
    # task), never the rows themselves (as an unpartitioned window or sort would).
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[]" in lines[i + 1], lines[i:i + 2]
