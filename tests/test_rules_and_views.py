"""Column rules, views, paging and labels on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendspark.functions.labels import day_label, rupees
from lendspark.functions.rules import late_fine
from lendspark.functions.sequence import assign_ids, running_min, running_sums
from lendspark.operators import masterdata as Mo
from lendspark.operators import reports as R
from lendspark.operators import sessions as H
from lendspark.operators import views as V

from .builders import D, M, book, loan, request, student, tables


def test_late_fine_edges(spark):
    rows = [(D(2026, 1, 10), D(2026, 1, 10) + pd.Timedelta(days=k).to_pytimedelta()) for k in (-1, 0, 1, 100, 101)]
    rows.append((D(2026, 1, 10), None))
    df = spark.createDataFrame(rows, "due date, ret date")
    got = [r.f for r in df.select(late_fine(F.col("due"), F.col("ret"), M("5.00"), M("500.00")).alias("f")).collect()]
    assert got == [M("0.00"), M("0.00"), M("5.00"), M("500.00"), M("500.00"), M("0.00")]


def test_catalog_author_order_and_missing_authors(spark):
    t = tables(spark, books=[book(1), book(2)], categories=[{"category_id": 1, "category_name": "C"}],
               publishers=[{"publisher_id": 1, "publisher_name": "P"}],
               authors=[{"author_id": 1, "author_name": "Cole"}, {"author_id": 2, "author_name": "baker"}],
               book_authors=[{"book_id": 1, "author_id": 1}, {"book_id": 1, "author_id": 2},
                             {"book_id": 1, "author_id": 2}, {"book_id": 1, "author_id": 99}])
    got = {r.book_id: r.authors for r in V.book_catalog(t).collect()}
    assert got == {1: "baker, Cole", 2: None}


def test_mean_days_held_and_issued_only(spark):
    ls = [loan(i, 1, 1, status="returned", issue=D(2025, 1, 1), return_date=D(2025, 1, 2)) for i in (1, 2, 3)]
    ls += [loan(4, 1, 1, status="returned", issue=D(2025, 1, 1), return_date=D(2025, 1, 3))]
    ls += [loan(5, 2, 1, status="issued", issue=D(2025, 12, 30)), loan(6, 2, 1, status="overdue", issue=D(2025, 12, 30))]
    t = tables(spark, books=[book(1), book(2)], categories=[{"category_id": 1, "category_name": "C"}], book_issues=ls)
    got = {r.book_id: (r.times_borrowed, r.currently_out, r.avg_days_held) for r in V.most_borrowed_books(t).collect()}
    assert got == {1: (4, 0, M("1.3")), 2: (2, 1, M("2.0"))}


def test_student_without_loans_has_null_held_and_overdue(spark):
    t = tables(spark, students=[student(1), student(2)],
               book_issues=[loan(1, 1, 1, status="overdue", due=D(2026, 3, 1), fine_amount=M("100.00"))])
    got = {r.student_id: (r.total_books_borrowed, r.books_currently_held, r.overdue_count, r.total_fine_charged,
                          r.total_fine_paid) for r in V.student_summary(t).collect()}
    assert got == {1: (1, 1, 1, M("100.00"), M("0.00")), 2: (0, None, None, M("0.00"), M("0.00"))}


def test_overdue_excludes_not_yet_due_and_lost(spark):
    t = tables(spark, books=[book(1)], students=[student(1)],
               book_issues=[loan(1, 1, 1, due=D(2026, 1, 1)), loan(2, 1, 1, due=D(2026, 1, 4)),
                            loan(3, 1, 1, status="overdue", due=D(2026, 2, 1)), loan(4, 1, 1, status="lost", due=D(2025, 1, 1)),
                            loan(5, 1, 1, status="ISSUED ", due=D(2025, 12, 31))])
    assert [r.issue_id for r in V.overdue_books(t).collect()] == [5]
    cur = {r.issue_id: r.days_overdue for r in V.currently_issued(t).collect()}
    assert cur == {1: 0, 2: -3, 3: -31, 5: 1}


def test_paging_metadata_and_concatenation(spark):
    listing = spark.range(21).withColumnRenamed("id", "k")
    pages = [R.paginate(listing, [F.col("k")], p, 10).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [10, 10, 1, 0]
    assert [r.k for p in pages for r in p] == list(range(21))
    assert {(r.total_rows, r.total_pages) for p in pages for r in p} == {(21, 3)}
    empty = R.page_metadata(spark.range(0)).first()
    assert (empty.total_rows, empty.total_pages) == (0, 1)
    with pytest.raises(ValueError):
        R.paginate(listing, [F.col("k")], 1, 101)


def test_keyword_search_ignores_case_accents_and_takes_wildcards(spark):
    t = tables(spark, books=[book(1, title="Café Society"), book(2, title="Other")],
               categories=[{"category_id": 1, "category_name": "C"}], publishers=[{"publisher_id": 1, "publisher_name": "P"}])
    for q in ("CAFE", "c_f", "caf%soc"):
        assert [r.book_id for r in R.search_books(t, q=q).collect()] == [1], q
    assert R.search_books(t, q="").first().total_rows == 2


def test_labels(spark):
    df = spark.createDataFrame([(M("123456.00"), D(2026, 1, 5)), (M("-1234.50"), None), (M("0.00"), D(2025, 12, 31))],
                               "a decimal(18,2), d date")
    got = [(r.x, r.y) for r in df.select(rupees(F.col("a")).alias("x"), day_label(F.col("d")).alias("y")).collect()]
    assert got == [("Rs. 1,23,456.00", "05 Jan 2026"), ("Rs. -1,234.50", "—"), ("Rs. 0.00", "31 Dec 2025")]


def test_isbn_check_and_codes(spark):
    t = tables(spark, books=[book(1, isbn="978-0-306-40615-7"), book(2, isbn="9780306406158"), book(3, isbn="12345")],
               students=[student(i, department=" cse ", membership_date=D(2023, 5, 1)) for i in range(1, 102)]
               + [student(200, department=None)])
    got = {r.book_id: (r.clean_isbn, r.expected_isbn, r.is_valid) for r in Mo.check_isbns(t.books).collect()}
    assert got == {1: ("9780306406157", "9780306406157", True), 2: ("9780306406158", "9780306406157", False),
                   3: ("12345", None, False)}
    codes = {r.student_id: r.code for r in Mo.assign_codes(t.students).collect()}
    assert codes[1] == "CSE-202301" and codes[101] == "CSE-2023101" and codes[200] is None


def test_session_expiry_exactly_now_is_valid(spark):
    import datetime as dt
    now = dt.datetime(2026, 1, 15, 12, 0)
    t = tables(spark, admins=[{"admin_id": 1, "username": "a", "role": "librarian", "is_active": True},
                              {"admin_id": 2, "username": "b", "role": "librarian", "is_active": False}],
               admin_sessions=[{"session_id": "s1", "admin_id": 1, "is_active": True, "expires_at": now},
                               {"session_id": "s2", "admin_id": 1, "is_active": True, "expires_at": now - dt.timedelta(seconds=1)},
                               {"session_id": "s3", "admin_id": 2, "is_active": True, "expires_at": now},
                               {"session_id": "s4", "admin_id": 3, "is_active": False, "expires_at": now}])
    got = {r.session_id: r.reason for r in H.session_status(t, now).collect()}
    assert got == {"s1": None, "s2": "expired", "s3": "account_inactive", "s4": "unknown_admin"}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5)), min_size=1, max_size=40))
def test_bucketed_prefix_sums_equal_plain_cumulative_sums(spark, rows):
    # Tiny bucket width so every key spans several buckets.
    pdf = pd.DataFrame([(k, i, v) for i, (k, v) in enumerate(rows)], columns=["k", "seq", "v"])
    df = spark.createDataFrame(pdf)
    got = running_sums(df, ["k"], "seq", {"s": F.col("v")}, width=3).toPandas().sort_values("seq")
    exp = pdf.groupby("k").v.cumsum() - pdf.v
    assert list(got.s) == list(exp)
    mins = running_min(df, ["k"], "seq", "v", "m", width=3).toPandas().sort_values("seq")
    assert list(mins.m) == list(pdf.groupby("k").v.cummin())
    ids = assign_ids(df, "seq", 100, "id", width=4).toPandas().sort_values("seq")
    assert list(ids.id) == list(range(101, 101 + len(rows)))


def test_requests_under_sessions_that_never_expire(spark):
    """Made-up sessions: the later login counts while it lives, then the one without a real end."""
    at = lambda hour: dt.datetime(2026, 1, 2, hour)
    t = tables(spark, api_requests=[request(1, "issue", received_at=at(9)), request(2, "issue", received_at=at(11)), request(3, "issue", received_at=at(14))],
               admin_sessions=[{"session_id": "a", "admin_id": 1, "created_at": at(10), "expires_at": dt.datetime(9999, 12, 31)},
                               {"session_id": "b", "admin_id": 1, "created_at": at(11), "expires_at": at(12)}])
    assert {r.seq: r.session_id for r in H.trace_requests(t).collect()} == {1: None, 2: "b", 3: "a"}
