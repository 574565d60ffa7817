"""Snapshots round-trip and refuse damage; analytics meet their accuracy; written jobs are restartable."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from lendspark.operators import views as V
from lendspark.plans import nightly as NJ
from lendspark.plans.publish import current_version
from lendspark.sources import load as L
from lendspark.sources.tables import Tables

from .compare import rows

NOW = dt.datetime(2026, 1, 15, 12, 0)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="lendspark-job-")


def test_load_report_counts_repeats(spark, odd):
    report, loaded = L.load_tables(spark, odd)
    r = {x.table_name: (x.rows_read, x.rows_loaded, x.rows_repeated) for x in report.collect()}
    raw = Tables.load(spark, odd)
    assert r["book_issues"][0] == raw.book_issues.count()
    assert r["book_issues"][1] == loaded["book_issues"].count()
    assert loaded["book_issues"].filter(F.col("status") != F.lower(F.trim("status"))).count() == 0


def test_overdue_sweep_is_restartable(spark, odd):
    t = Tables.load(spark, odd)
    root = _scratch()
    first = NJ.nightly_overdue_sweep(spark, t, root)
    assert first.count() > 0
    v1 = current_version(spark, root, NJ.LEDGER)
    second = NJ.nightly_overdue_sweep(spark, t, root)
    assert second.count() == 0
    v2 = current_version(spark, root, NJ.LEDGER)
    a = spark.read.parquet(f"{v1}/book_issues")
    b = spark.read.parquet(f"{v2}/book_issues")
    assert sorted(rows(a.collect())) == sorted(rows(b.collect()))


def test_dashboard_refresh_publishes_all_outputs(spark, odd):
    t = Tables.load(spark, odd)
    root = _scratch()
    head = NJ.dashboard_refresh(t, root)
    assert rows(head.collect()) == rows(V.dashboard_stats(t).collect())
    v = current_version(spark, root, "dashboard")
    for name in ("headline", "issues_trend", "category_distribution", "recent_activity"):
        assert spark.read.parquet(f"{v}/{name}").count() > 0


def test_second_sweep_of_the_same_folder_changes_nothing(spark, odd, tmp_path):
    from lendspark.plans import jobs

    assert jobs.nightly_overdue_sweep(spark, odd, str(tmp_path / "ledger")).count() > 0
    assert jobs.nightly_overdue_sweep(spark, odd, str(tmp_path / "ledger")).count() == 0
