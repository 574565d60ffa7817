"""Ordered request batches equal one-at-a-time processing in seq order."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendspark.operators import audit as A
from lendspark.operators import circulation as C
from lendspark.operators import masterdata as Mo
from lendspark.sources.tables import Tables

from .builders import M, book, loan, request, student, tables
from .serial_models import issue_serial, pay_serial, patch_students_serial, return_serial


def _pd(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def _outcomes(df):
    return {r.seq: r.outcome for r in df.select("seq", "outcome").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_issue_return_pay_match_serial_model(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables.load(spark, root)
    req, books, students, issues = (_pd(root, n) for n in ("api_requests", "books", "students", "book_issues"))
    assert _outcomes(C.issue_books(t).outcomes) == issue_serial(req, books, students, issues)
    assert _outcomes(C.return_books(t).outcomes) == return_serial(req, books, issues)
    expected = pay_serial(req, issues, _pd(root, "fine_payments"))
    got = {r.seq: (r.outcome, r.balance_after) for r in C.pay_fines(t).outcomes.collect()}
    assert got == expected


def test_patch_students_matches_serial_model(spark, sf001):
    t = Tables.load(spark, sf001)
    expected = patch_students_serial(_pd(sf001, "api_requests"), _pd(sf001, "students"))
    assert _outcomes(Mo.patch_students(t).outcomes) == expected


def test_issue_limit_then_free_student_gets_last_copy(spark):
    t = tables(spark, books=[book(1, total=1)], students=[student(1), student(2)],
               book_issues=[loan(i, 9, 1) for i in (10, 11, 12)],
               api_requests=[request(1, "issue", book_id=1, student_id=1), request(2, "issue", book_id=1, student_id=2),
                             request(3, "issue", book_id=99, student_id=99), request(4, "issue", book_id=1, student_id=2,
                                                                                      issue_days=91)])
    out = C.issue_books(t, "2026-02-01")
    assert _outcomes(out.outcomes) == {1: "LOAN_LIMIT", 2: "OK", 3: "NO_COPIES", 4: "INVALID_REQUEST"}
    ok = out.outcomes.filter("outcome = 'OK'").first()
    assert ok.issue_id == 13 and str(ok.due_date) == "2026-02-15"


def test_lost_loan_returned_twice_moves_stock_once(spark):
    t = tables(spark, books=[book(1, total=2, available=1)], students=[student(1)],
               book_issues=[loan(5, 1, 1, status="lost")],
               api_requests=[request(1, "return", issue_id=5), request(2, "return", issue_id=5),
                             request(3, "return", issue_id=77)])
    out = C.return_books(t, "2026-02-01")
    assert _outcomes(out.outcomes) == {1: "OK", 2: "ALREADY_RETURNED", 3: "LOAN_NOT_FOUND"}
    assert out.stock_moves.count() == 1
    fine = out.outcomes.filter("seq = 1").first()
    assert fine.fine_amount == M("240.00") and fine.fine_paid is False  # 48 days late at 5.00


def test_payments_are_a_fold_not_a_running_sum(spark):
    t = tables(spark, books=[book(1)], students=[student(1)],
               book_issues=[loan(5, 1, 1, status="returned", fine_amount=M("100.00"))],
               api_requests=[request(1, "pay_fine", issue_id=5, amount=M("80.00")),
                             request(2, "pay_fine", issue_id=5, amount=M("50.00")),
                             request(3, "pay_fine", issue_id=5, amount=M("20.00")),
                             request(4, "pay_fine", issue_id=5, amount=M("0.00"))])
    out = C.pay_fines(t)
    got = {r.seq: (r.outcome, r.balance_after, r.settled) for r in out.outcomes.collect()}
    assert got == {1: ("OK", M("20.00"), False), 2: ("EXCEEDS_BALANCE", M("20.00"), False),
                   3: ("OK", M("0.00"), True), 4: ("NON_POSITIVE", M("0.00"), False)}
    assert [r.issue_id for r in out.settled_loans.collect()] == [5]
    assert out.new_payments.count() == 2


def test_resize_forgets_excess_then_returns_overflow(spark):
    t = tables(spark, books=[book(1, total=5, available=1)], students=[student(1)],
               book_issues=[loan(i, 1, 1) for i in (1, 2, 3, 4)],
               api_requests=[request(1, "book_update", book_id=1, set_fields=["total_copies"],
                                     book={"total_copies": 2})])
    resized = Mo.resize_stock(t).per_book.first()
    assert (resized.total_copies, resized.available_copies) == (2, 0)
    t2 = t.replace(books=t.books.withColumn("total_copies", F.lit(2)).withColumn("available_copies", F.lit(0)),
                   api_requests=tables(spark, api_requests=[request(s, "return", issue_id=s) for s in (1, 2, 3)]).api_requests)
    assert _outcomes(C.return_books(t2, "2026-02-01").outcomes) == {1: "OK", 2: "OK", 3: "STOCK_OVERFLOW"}


def test_retire_books_soft_and_hard(spark):
    t = tables(spark, books=[book(1), book(2)], students=[student(1)],
               book_issues=[loan(1, 1, 1, status="returned")], book_authors=[{"book_id": 2, "author_id": 7}],
               api_requests=[request(1, "book_delete", book_id=1), request(2, "book_delete", book_id=2),
                             request(3, "book_delete", book_id=2), request(4, "book_delete", book_id=1)])
    res = Mo.retire_books(t)
    assert _outcomes(res.outcomes) == {1: "SOFT_DELETED", 2: "DELETED", 3: "NOT_FOUND", 4: "SOFT_DELETED"}
    assert res.tables["book_authors"].count() == 0
    assert [r.status for r in res.tables["books"].collect()] == ["discontinued"]
    details = A.audit_book_deletes(res.deleted).first().details
    assert details == "title=Title 2 | isbn=9780000000002"


def test_lookup_duplicate_under_collation(spark):
    t = tables(spark, categories=[{"category_id": 3, "category_name": "Poetry"}],
               api_requests=[request(1, "category_create", name=" poetry "), request(2, "category_create", name="Café"),
                             request(3, "category_create", name="CAFE"), request(4, "category_create", name="   ")])
    out = Mo.add_lookups(t).outcomes
    got = {r.seq: (r.outcome, r.name, r.id) for r in out.collect()}
    assert got == {1: ("DUPLICATE_KEY", "poetry", None), 2: ("OK", "Café", 4), 3: ("DUPLICATE_KEY", "CAFE", None),
                   4: ("OK", "", 5)}


def test_add_students_clash_inside_batch(spark):
    s = lambda roll, email, phone: {"roll_number": roll, "full_name": "Made Up Name", "email": email, "phone": phone}
    t = tables(spark, students=[student(1, email="taken@example.org")],
               api_requests=[request(1, "student_create", student=s("R1", "A@x.org", "1234567")),
                             request(2, "student_create", student=s("R2", "a@X.org", "7654321")),
                             request(3, "student_create", student=s("R3", "TAKEN@example.org", "1111111")),
                             request(4, "student_create", student=s("R4", "bad-email", "2222222")),
                             request(5, "student_create", student=s("R5", "b@x.org", "7654321"))])
    got = {r.seq: r.outcome for r in Mo.add_students(t).outcomes.collect()}
    assert got == {1: "OK", 2: "DUPLICATE_KEY", 3: "DUPLICATE_KEY", 4: "INVALID_REQUEST", 5: "OK"}


def test_patch_students_value_freed_then_taken(spark):
    # Made-up borrowers and e-mail addresses for the test.
    t = tables(spark, students=[student(1, email="x@example.org"), student(2, email="y@example.org")],
               api_requests=[
                   request(1, "student_update", student_id=2, set_fields=["email"], student={"email": "X@example.org"}),
                   request(2, "student_update", student_id=1, set_fields=["email"], student={"email": "z@example.org"}),
                   request(3, "student_update", student_id=2, set_fields=["email"], student={"email": "x@example.org"}),
                   request(4, "student_update", student_id=1, set_fields=["email"], student={"email": "x@example.org"}),
                   request(5, "student_update", student_id=1, set_fields=["phone"], student={"phone": "9999999"}),
                   request(6, "student_update", student_id=3, set_fields=["phone"], student={"phone": "9999999"}),
                   request(7, "student_update", student_id=1, set_fields=[], student={})])
    res = Mo.patch_students(t)
    assert _outcomes(res.outcomes) == {1: "DUPLICATE_KEY", 2: "OK", 3: "OK", 4: "DUPLICATE_KEY", 5: "OK",
                                       6: "NOT_FOUND", 7: "EMPTY_PATCH"}
    final = {r.student_id: r.email for r in res.patched.collect()}
    assert final == {1: "z@example.org", 2: "x@example.org"}
    audit = {r.seq: r.details for r in A.audit_student_updates(res.status_changes).collect()}
    assert audit == {2: "status:active->active", 3: "status:active->active", 5: "status:active->active"}


def test_guard_refuses_beyond_shelf(spark):
    t = tables(spark, books=[book(1, total=2)], students=[student(1)],
               book_issues=[loan(1, 1, 1), loan(2, 1, 1, status="lost"), loan(3, 1, 1, status="overdue"),
                            loan(4, 9, 1), loan(5, 1, 1, status="returned")])
    got = {r.issue_id: r.outcome for r in C.guard_loan_inserts(t).collect()}
    assert got == {1: "OK", 2: "OK", 3: "NO_COPIES", 4: "BOOK_NOT_FOUND"}
