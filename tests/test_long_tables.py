"""Plans on tables too long to be held by one task or copied to every executor."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendspark import session
from lendspark.operators import masterdata as M
from lendspark.sources import tables as T
from lendspark.sources.schemas import TABLE_NAMES

from .builders import frame, request


@pytest.mark.parametrize("view, key", [("ledger", "issue_id"), ("payments", "payment_id")])
def test_rows_of_a_task_do_not_grow_with_the_table(spark, sf001, monkeypatch, view, key):
    monkeypatch.setattr(T, "TASK_ROWS", 500)
    rows = getattr(T.Tables.load(spark, sf001), view)
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < 1000 and sum(per_task) == rows.select(key).distinct().count()


@pytest.mark.parametrize("view, key", [("ledger", "issue_id"), ("payments", "payment_id")])
def test_tasks_deal_out_a_long_table_without_gathering_what_they_read(spark, sf001, monkeypatch, view, key):
    monkeypatch.setattr(T, "TASK_ROWS", 20)
    rows = getattr(T.Tables.load(spark, sf001), view)
    per_task = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) <= T.unsorted_partitions(spark) and sum(per_task) == rows.select(key).distinct().count()


def test_long_tables_of_borrowers_are_not_broadcast(spark, tmp_path):
    for name in TABLE_NAMES:
        frame(spark, name, [request(1, "student_delete", student_id=7)] if name == "api_requests" else []).write.parquet(f"{tmp_path}/{name}.parquet", mode="ignore")
    long = spark.range(120_000).withColumnRenamed("id", "student_id")
    T.conform(long, "students").write.parquet(f"{tmp_path}/students.parquet", mode="append")
    result = M.retire_students(T.Tables.load(spark, str(tmp_path)))
    joins = [x for x in result.outcomes._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in x]
    assert any("SortMergeJoin [student_id" in x for x in joins), joins
    assert [tuple(r) for r in result.outcomes.collect()] == [(1, 7, "DELETED")]


def test_long_batches_of_borrower_updates_are_not_broadcast(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 1)
    updates = [request(n, "student_update", student_id=n, set_fields=["status"], student={"status": "blocked"}) for n in (1, 2, 3)]
    for name in TABLE_NAMES:
        frame(spark, name, updates if name == "api_requests" else []).write.parquet(f"{tmp_path}/{name}.parquet", mode="ignore")
    known = T.conform(spark.range(1, 4).select(F.col("id").alias("student_id"), F.lit("active").alias("status")), "students")
    known.write.parquet(f"{tmp_path}/students.parquet", mode="append")
    changes = M.student_status_changes(T.Tables.load(spark, str(tmp_path)))
    assert "BroadcastHashJoin [seq" not in changes._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in changes.collect()) == [(n, n, "active", "blocked") for n in (1, 2, 3)]
