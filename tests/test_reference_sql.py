"""Each job with reference SQL returns exactly what that SQL returns, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from lendspark.operators import sql as refsql
from lendspark.plans import jobs

from .compare import assert_same, run_sql

# Queries whose row order is part of the result.
ORDERED = {"category_distribution", "issues_trend", "recent_activity", "report_overdue", "report_borrowed",
           "report_fines", "report_student_history", "overdue_by_department"}


@pytest.mark.parametrize("name", refsql.names())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    cols, expected = run_sql(root, refsql.text(name))
    assert_same(getattr(jobs, name)(spark, root), cols, expected, ordered=name in ORDERED)
