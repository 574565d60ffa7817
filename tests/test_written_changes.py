"""Jobs that change tables publish changes which, laid over the tables, give what the operators compute."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendspark.operators import circulation as C
from lendspark.operators import integrity as G
from lendspark.operators import masterdata as M
from lendspark.operators import sessions as H
from lendspark.plans import jobs
from lendspark.plans import writes as W
from lendspark.plans.changes import apply_changes
from lendspark.plans.publish import current_version
from lendspark.sources.tables import Tables

from .builders import book, loan, request, student, tables
from .compare import rows

NOW_COLUMNS = ("created_at", "added_on", "updated_at")


def content(df):
    """Distinct rows without the columns that hold the time of writing."""
    return sorted(map(str, set(rows(df.drop(*NOW_COLUMNS).collect()))))


CASES = [
    (jobs.add_lookups, "lookups", lambda t: M.add_lookups(t).tables),
    (jobs.add_books, "new_books", lambda t: {"books": M.add_books(t).books, "book_authors": M.add_books(t).book_authors}),
    (jobs.patch_books, "book_patches", lambda t: {"books": M.patch_books(t).books}),
    (jobs.replace_book_authors, "book_authors", lambda t: {"book_authors": M.replace_book_authors(t).book_authors}),
    (jobs.retire_books, "retired_books", lambda t: M.retire_books(t).tables),
    (jobs.add_students, "new_students", lambda t: {"students": M.add_students(t).students}),
    (jobs.patch_students, "student_patches", lambda t: {"students": M.patch_students(t).students}),
    (jobs.retire_students, "retired_students", lambda t: M.retire_students(t).tables),
    (jobs.propagate_deletes, "admin_deletes", lambda t: G.propagate_admin_deletes(t)[1]),
    (jobs.propagate_key_updates, "categories", lambda t: G.renumber_lookup(t)[1]),
    (jobs.record_logins, "logins", lambda t: {"admins": H.record_logins(t)[1]}),
    (jobs.revoke_sessions, "revocations", lambda t: {"admin_sessions": H.revoke_sessions(t)[1]}),
]


@pytest.mark.parametrize("job,label,expected", CASES, ids=[c[1] for c in CASES])
def test_changes_laid_over_the_tables(spark, odd, tmp_path, job, label, expected):
    job(spark, odd, str(tmp_path))
    t = Tables.load(spark, odd)
    after = apply_changes(t, current_version(spark, str(tmp_path), label))
    for name, df in expected(t).items():
        assert content(after.table(name)) == content(df), name


def desk(spark):
    return tables(spark, books=[book(1, total=2, available=1), book(2, total=1)], students=[student(1), student(2)],
                  book_issues=[loan(10, 1, 1)],
                  api_requests=[request(1, "issue", book_id=1, student_id=2), request(2, "issue", book_id=1, student_id=1),
                                request(3, "return", issue_id=10), request(4, "return", issue_id=99)])


def test_issues_and_returns_are_written(spark, tmp_path):
    t, out = desk(spark), str(tmp_path)
    assert {r.seq: r.outcome for r in W.issue_books(t, out).collect()} == {1: "OK", 2: "NO_COPIES"}
    version = current_version(spark, out, "issues")
    lent = apply_changes(t, version)
    assert sorted((r.issue_id, r.book_id, r.student_id, r.status) for r in lent.book_issues.collect()) == [
        (10, 1, 1, "issued"), (11, 1, 2, "issued")]
    assert {r.book_id: r.available_copies for r in lent.books.collect()} == {1: 0, 2: 1}
    assert [(r.log_id, r.record_id, r.details) for r in spark.read.parquet(f"{version}/audit_log").collect()] == [
        (1, 1, "title=Title 1 | total_copies:2->2 | available_copies:1->0")]
    W.return_books(lent, out)
    back = apply_changes(lent, current_version(spark, out, "returns"))
    assert {r.issue_id: r.status for r in back.book_issues.collect()} == {10: "returned", 11: "issued"}
    assert {r.book_id: r.available_copies for r in back.books.collect()} == {1: 1, 2: 1}


def test_payments_and_settlements_are_written(spark, tmp_path):
    from decimal import Decimal as D
    out = str(tmp_path)
    late = dict(status="returned", fine_amount=D("100.00"))
    t = tables(spark, books=[book(1)], students=[student(1)], book_issues=[loan(i, 1, 1, **late) for i in (1, 6, 8)],
               api_requests=[request(1, "pay_fine", issue_id=8, amount=D("60.00")), request(2, "pay_fine", issue_id=8, amount=D("60.00")),
                             request(3, "pay_fine", issue_id=8, amount=D("40.00"))])
    W.pay_fines(t, out)
    paid = apply_changes(t, current_version(spark, out, "payments"))
    assert sorted((r.payment_id, r.amount_paid) for r in paid.fine_payments.collect()) == [(1, D("60.00")), (2, D("40.00"))]
    assert {r.issue_id: r.fine_paid for r in paid.book_issues.collect()} == {1: False, 6: False, 8: True}
    W.settle_fines(paid, out)
    done = apply_changes(paid, current_version(spark, out, "settlement"))
    assert sorted((r.payment_id, r.issue_id, r.amount_paid) for r in done.fine_payments.collect())[2:] == [
        (3, 1, D("100.00")), (4, 6, D("40.00"))]
    assert {r.issue_id: r.fine_paid for r in done.book_issues.collect()} == {1: True, 6: False, 8: True}


def test_backfill_raises_stock_once_per_closed_loan(spark, odd, tmp_path):
    closed = jobs.backfill_returns(spark, odd, str(tmp_path)).count()
    t = Tables.load(spark, odd)
    after = apply_changes(t, current_version(spark, str(tmp_path), "backfill"))
    known = C.backfill_returns(t).join(t.ledger.select("issue_id", "book_id"), "issue_id").join(t.books.select("book_id"), "book_id").count()

    def copies(x):
        return x.books.agg(F.sum("available_copies")).first()[0]

    assert closed >= known > 0
    assert copies(after) - copies(t) == known


def test_valid_and_rejected_requests_are_kept_apart(spark, odd, tmp_path):
    checked = jobs.validate_requests(spark, odd, str(tmp_path))
    version = current_version(spark, str(tmp_path), "validation")
    rejected = spark.read.parquet(f"{version}/rejected")
    assert rejected.count() == checked.filter("not is_valid").count() > 0
    assert rejected.filter(F.size("errors") == 0).count() == 0
    assert spark.read.parquet(f"{version}/valid").count() == checked.filter("is_valid").count()


def test_restored_snapshot_becomes_the_current_tables(spark, odd, tmp_path):
    assert jobs.snapshot_restore(spark, odd, str(tmp_path)).filter("matches_manifest").count() == 12
    current = current_version(spark, str(tmp_path), "tables")
    assert content(spark.read.parquet(f"{current}/books")) == content(Tables.load(spark, odd).books)


def test_book_update_decides_fields_and_authors_together(spark):
    t = tables(spark, books=[book(1, total=5), book(2)], authors=[{"author_id": 7, "author_name": "A"}],
               categories=[{"category_id": 1, "category_name": "C"}], publishers=[{"publisher_id": 1, "publisher_name": "P"}],
               api_requests=[
                   request(1, "book_update", book_id=1, set_fields=["author_ids"], book={"author_ids": [7]}),
                   request(2, "book_update", book_id=1, set_fields=["total_copies", "author_ids"], book={"total_copies": 9, "author_ids": [8]}),
                   request(3, "book_update", book_id=2, set_fields=["title", "author_ids"], book={"title": None, "author_ids": [7]}),
                   request(4, "book_update", book_id=2, set_fields=["title"], book={"title": "New"}),
                   request(5, "book_update", book_id=2, set_fields=[], book=None)])
    r = M.patch_books(t, with_authors=True)
    assert {x.seq: x.outcome for x in r.outcomes.collect()} == {
        1: "OK", 2: "BAD_REFERENCE", 3: "INVALID_REQUEST", 4: "OK", 5: "EMPTY_PATCH"}
    assert [(x.book_id, x.author_ids) for x in r.authors.collect()] == [(1, [7])]
    assert [(x.seq, x.title, x.old_total, x.new_total) for x in r.stock.collect()] == [(4, "New", 1, 1)]
