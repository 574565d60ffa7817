"""Streams end equal to their batch twins, across several micro-batches and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from lendspark.functions.text import norm_enum
from lendspark.operators import audit as A
from lendspark.operators import circulation as C
from lendspark.operators import requests as Q
from lendspark.sources.tables import Tables
from lendspark.streaming import jobs as S

from .builders import M, frame, loan, request, tables
from .compare import rows


def _split(df, parts: int, order: str, folder: str) -> list[str]:
    """Write ``df`` as ``parts`` files ordered by ``order`` plus a last file repeating some earlier rows."""
    paths = []
    bounds = df.agg(F.min(order), F.max(order)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        p = f"{folder}/in/part{i}"
        df.filter((F.col(order) >= lo + i * step) & (F.col(order) < lo + (i + 1) * step)).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stream_dir(spark, df, order, parts=3):
    folder = tempfile.mkdtemp(prefix="lendspark-stream-")
    _split(df, parts, order, folder)
    return folder


def _copy_in(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/in/{name}")


def test_stock_levels_equal_batch_after_restart(spark, odd):
    t = Tables.load(spark, odd)
    folder = _stream_dir(spark, t.book_issues.filter(F.col("issue_id") % 2 == 0), "issue_id")
    out = f"{folder}/out"
    S.run_stock_levels(S.folder_stream(spark, f"{folder}/in/*", "book_issues", max_files=1), t.books, out)
    # More rows arrive after a stop, including copies of rows already counted.
    _copy_in(t.book_issues.filter(F.col("issue_id") % 2 == 1), folder, "late")
    _copy_in(t.book_issues.filter(F.col("issue_id") % 10 == 0), folder, "copies")
    got = S.run_stock_levels(S.folder_stream(spark, f"{folder}/in/*", "book_issues", max_files=1), t.books, out)
    exp = (t.ledger.filter(F.col("status").isin("issued", "overdue", "lost")).groupBy("book_id")
           .agg(F.count(F.lit(1)).alias("n")))
    exp = (t.books.select("book_id", "total_copies").join(exp, "book_id", "left")
           .select("book_id", "total_copies", F.coalesce("n", F.lit(0)).cast("long").alias("copies_out"),
                   (F.col("total_copies") - F.coalesce("n", F.lit(0))).cast("long").alias("available_copies")))
    assert sorted(rows(got.collect())) == sorted(rows(exp.collect()))


def test_issues_trend_counts_late_and_repeated_rows_once(spark, odd):
    t = Tables.load(spark, odd)
    folder = _stream_dir(spark, t.book_issues, "issue_id")
    _copy_in(t.book_issues.filter(F.col("issue_id") % 7 == 0), folder, "copies")
    got = S.run_issues_trend(S.folder_stream(spark, f"{folder}/in/*", "book_issues", max_files=1), f"{folder}/out")
    exp = t.ledger.groupBy(F.col("issue_date").alias("day")).agg(F.count(F.lit(1)).alias("issued_count"))
    assert sorted(rows(got.collect())) == sorted(rows(exp.collect()))


def test_audit_stream_once_per_payment(spark, sf001):
    t = Tables.load(spark, sf001)
    folder = _stream_dir(spark, t.fine_payments, "payment_id")
    out = f"{folder}/out"
    S.run_audit_log(S.folder_stream(spark, f"{folder}/in/*", "fine_payments", max_files=1), out)
    _copy_in(t.fine_payments.filter(F.col("payment_id") % 5 == 0), folder, "redelivered")
    got = S.run_audit_log(S.folder_stream(spark, f"{folder}/in/*", "fine_payments", max_files=1), out)
    assert sorted(rows(got.collect())) == sorted(rows(A.audit_payments(t.payments).collect()))


def test_payments_are_decided_in_order_however_they_arrive(spark, sf001):
    """The log comes shuffled over four deliveries and two runs; what comes after a missing number waits for it."""
    t = Tables.load(spark, sf001)
    folder = tempfile.mkdtemp(prefix="lendspark-stream-")
    part = F.pmod(F.hash("seq"), F.lit(4))
    for i in range(3):
        _copy_in(t.api_requests.filter(part == i), folder, f"part{i}")
    arrive = lambda: S.folder_stream(spark, f"{folder}/in/*", "api_requests", max_files=1)
    first_missing = t.api_requests.filter(part == 3).agg(F.min("seq")).first()[0]
    early = S.run_fine_payments(arrive(), t, f"{folder}/out", complete=False)
    assert early.filter(F.col("seq") >= first_missing).isEmpty()
    _copy_in(t.api_requests.filter(part == 3), folder, "late")
    _copy_in(t.api_requests.filter(F.col("seq") % 9 == 0), folder, "z-redelivered")
    expected = sorted(rows(C.pay_fines(t).outcomes.collect()))
    assert sorted(rows(S.run_fine_payments(arrive(), t, f"{folder}/out", complete=False).collect())) == expected
    assert sorted(rows(S.run_fine_payments(arrive(), t, f"{folder}/out").collect())) == expected


def test_gaps_in_a_complete_log_hold_nothing_back(spark):
    """Made-up payments: 2 and 4 never come while the log is open; 2 comes after its end and is decided then."""
    t = tables(spark, book_issues=[loan(1, 1, 1, fine_amount=M("10.00"))])
    folder = tempfile.mkdtemp(prefix="lendspark-stream-")

    def pay(name: str, *seqs: int) -> dict:
        log = [request(n, "pay_fine", issue_id=1 if n < 5 else None, amount=M("4.00")) for n in seqs]
        _copy_in(frame(spark, "api_requests", log), folder, name)
        stream = S.folder_stream(spark, f"{folder}/in/*", "api_requests", max_files=1)
        return {r.seq: r.outcome for r in S.run_fine_payments(stream, t, f"{folder}/out").collect()}

    assert pay("a", 5, 3, 1) == {1: "OK", 3: "OK", 5: "LOAN_NOT_FOUND"}
    assert pay("b", 2, 3) == {1: "OK", 3: "OK", 5: "LOAN_NOT_FOUND", 2: "EXCEEDS_BALANCE"}


def test_request_ingest_matches_validation(spark, sf001):
    t = Tables.load(spark, sf001)
    folder = _stream_dir(spark, t.api_requests, "seq")
    got = S.run_request_ingest(S.folder_stream(spark, f"{folder}/in/*", "api_requests", max_files=1), f"{folder}/out")
    exp = Q.validate_requests(t).join(t.requests.select("seq", "received_at"), "seq").select(
        "seq", "route", "received_at", "is_valid")
    assert sorted(rows(got.collect())) == sorted(rows(exp.collect()))


def test_streams_read_folders_of_part_files(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/book_issues.parquet").repartition(3).write.parquet(str(tmp_path / "book_issues.parquet"))
    whole = S.export_stream(spark, sf001, "book_issues")
    parts = S.export_stream(spark, str(tmp_path), "book_issues")
    expected = S.run_issues_trend(whole, str(tmp_path / "a")).collect()
    assert expected and sorted(S.run_issues_trend(parts, str(tmp_path / "b")).collect()) == sorted(expected)
