import pytest
from pyspark.sql import functions as F

from lendspark.operators.deletes import delete_rows
from lendspark.plans import writes as W
from lendspark.plans.changes import apply_changes
from lendspark.plans.publish import current_version
from lendspark.session import work_dir
from lendspark.sources.schemas import PRIMARY_KEYS
from lendspark.sources.tables import conform

from .builders import D, M, book, loan, student, tables


@pytest.fixture(scope="module")
def library(spark):
    """Made-up library: book 1 was lent, book 2 never; category 2, publisher 2 and borrower 2 are in no use."""
    return tables(
        spark, categories=[{"category_id": n, "category_name": f"C{n}"} for n in (1, 2)],
        publishers=[{"publisher_id": n, "publisher_name": f"P{n}"} for n in (1, 2)],
        authors=[{"author_id": n, "author_name": f"A{n}"} for n in (1, 2)],
        admins=[{"admin_id": n, "username": f"u{n}", "email": f"u{n}@x.org", "is_active": True} for n in (1, 2)],
        admin_sessions=[{"session_id": str(n), "admin_id": n} for n in (1, 2)],
        books=[book(1), book(2)], students=[student(1), student(2)],
        book_authors=[{"book_id": b, "author_id": a} for b, a in ((1, 1), (1, 2), (2, 1))],
        book_issues=[loan(1, 1, 1, "returned", return_date=D(2024, 3, 1), fine_amount=M("9.00"), issued_by=1, returned_to=2),
                     loan(2, 1, 1, "returned", return_date=D(2024, 3, 1), fine_amount=M("9.00"), issued_by=2),
                     loan(3, 1, 1, "returned", return_date=D(2026, 1, 1)), loan(4, 1, 1)],
        fine_payments=[{"payment_id": n, "issue_id": i, "amount_paid": M(a), "collected_by": 1} for n, i, a in ((1, 1, "4.00"), (2, 1, "5.00"), (3, 2, "1.00"))])


def _keys(df, name):
    return {tuple(r) if len(r) > 1 else r[0] for r in df.table(name).select(*PRIMARY_KEYS[name]).collect()}


@pytest.mark.parametrize("table, outcomes, gone", [
    ("categories", {1: "IN_USE", 2: "DELETED"}, {"categories": {2}}),
    ("publishers", {1: "IN_USE", 2: "DELETED"}, {"publishers": {2}}),
    ("students", {1: "IN_USE", 2: "DELETED"}, {"students": {2}}),
    ("books", {1: "IN_USE", 2: "DELETED"}, {"books": {2}, "book_authors": {(2, 1)}}),
    ("authors", {2: "DELETED", 9: "NOT_FOUND"}, {"authors": {2}, "book_authors": {(1, 2)}}),
    ("book_issues", {1: "DELETED"}, {"book_issues": {1}, "fine_payments": {1, 2}}),
    ("admins", {1: "DELETED"}, {"admins": {1}, "admin_sessions": {"1"}}),
])
def test_every_parent_follows_the_delete_rules(spark, library, table, outcomes, gone):
    out = work_dir(spark, "delete-test")
    keys = spark.createDataFrame([(k,) for k in [*outcomes, *outcomes, None]], f"{PRIMARY_KEYS[table][0]} long")
    assert {tuple(r) for r in W.delete_rows(library, out, table, keys).collect()} == set(outcomes.items())
    after = apply_changes(library, current_version(spark, out, "deletes"))
    for name in ("categories", "publishers", "authors", "admins", "admin_sessions", "books", "book_authors", "students", "book_issues", "fine_payments"):
        assert _keys(library, name) - _keys(after, name) == gone.get(name, set())
    staff = {r.issue_id: (r.issued_by, r.returned_to) for r in after.book_issues.collect()}
    assert staff.get(1) == {"admins": (None, 2), "book_issues": None}.get(table, (1, 2)) and staff[2] == (2, None)
    assert {r.collected_by for r in after.fine_payments.collect()} == ({None} if table == "admins" else {1})


def test_only_old_settled_loans_are_purged(spark, library):
    out = work_dir(spark, "delete-test")
    assert [tuple(r) for r in W.purge_settled_loans(library, out).collect()] == [(1, D(2024, 3, 1), 2)]
    after = apply_changes(library, current_version(spark, out, "purged_loans"))
    assert _keys(after, "book_issues") == {2, 3, 4} and _keys(after, "fine_payments") == {3}


def test_many_deletes_are_not_broadcast(spark):
    loans = spark.range(1, 120_001).select(F.col("id").alias("issue_id"), F.lit("returned").alias("status"))
    t = tables(spark).replace(book_issues=conform(loans, "book_issues"))
    result = delete_rows(t, "book_issues", loans)
    for df in (result.outcomes, result.removed["book_issues"], result.removed["fine_payments"]):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()
    assert result.removed["book_issues"].count() == 120_000
