"""Listings, checks and master-data changes against expected rows written by hand, on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendspark.operators import audit as A
from lendspark.operators import integrity as G
from lendspark.operators import masterdata as M
from lendspark.operators import reports as R
from lendspark.operators import requests as Q
from lendspark.operators import views as V
from lendspark.plans import nightly as NJ

from .builders import D, book, loan, request, student, tables
from .builders import M as money

LOOKUPS = dict(
    categories=[{"category_id": 3, "category_name": "beta", "description": "b"}, {"category_id": 1, "category_name": "Gamma"},
                {"category_id": 2, "category_name": "Álpha"}],
    publishers=[{"publisher_id": 1, "publisher_name": "P"}],
    authors=[{"author_id": 7, "author_name": "Zoe"}, {"author_id": 8, "author_name": "adam"}])


@pytest.fixture(scope="module")
def library(spark):
    """Three titles, one of an unknown category; two borrowers; four loans; requests that name some of them."""
    return tables(
        spark, **LOOKUPS,
        books=[book(1, total=2, available=1, title="beta"), book(2, title="Alpha", category_id=2), book(3, category_id=99),
               book(4, title="Gone", status=" Discontinued ")],
        book_authors=[{"book_id": 1, "author_id": 7}, {"book_id": 1, "author_id": 8}],
        students=[student(1, full_name="Kate"), student(2, full_name="Bob", roll_number="xKA2"), student(3, full_name="Ann")],
        book_issues=[loan(1, 1, 1, status=" Issued "), loan(2, 1, 1, status="returned", return_date=D(2025, 12, 21), fine_amount=money("30.00"), fine_paid=True),
                     loan(2, 1, 1, status="returned", return_date=D(2025, 12, 21), fine_amount=money("30.00"), fine_paid=True),
                     loan(3, 2, 2, status="lost", fine_amount=money("10.00"))],
        api_requests=[request(1, "book_delete", book_id=1), request(2, "book_update", book_id=3), request(3, "book_delete", book_id=50),
                      request(4, "student_delete", student_id=1), request(5, "student_delete", student_id=3),
                      request(6, "student_delete", student_id=3), request(7, "student_update", student_id=60)])


def test_book_detail(library):
    got = {r.book_id: (r.found, r.title, r.category_name, r.authors, r.available_copies) for r in R.book_detail(library).collect()}
    assert got == {1: (True, "beta", "Gamma", "adam, Zoe", 1), 3: (False, None, None, None, None), 50: (False, None, None, None, None)}


def test_student_detail(library):
    got = {r.student_id: (r.found, r.full_name, r.total_books_borrowed, r.books_currently_held, r.overdue_count,
                          r.total_fine_charged, r.total_fine_paid) for r in R.student_detail(library).collect()}
    assert got == {1: (True, "Kate", 2, 1, 1, money("30.00"), money("30.00")), 3: (True, "Ann", 0, None, None, money("0.00"), money("0.00")),
                   60: (False, None, None, None, None, None, None)}


def test_search_students(library):
    got = [(r.student_id, r.total_books_borrowed, r.total_fine_charged, r.total_fine_paid, r.total_rows, r.total_pages)
           for r in R.search_students(library).collect()]
    assert got == [(2, 1, money("10.00"), money("0.00"), 2, 1), (1, 2, money("30.00"), money("30.00"), 2, 1)]


def test_available_and_top_titles(library):
    assert [(r.book_id, r.title, r.available_copies, r.total_rows) for r in R.report_available(library).collect()] == [
        (2, "Alpha", 1, 2), (1, "beta", 1, 2)]
    assert [(r["rank"], r.book_id, r.times_borrowed, r.currently_out, r.avg_days_held) for r in R.report_top_borrowed(library).collect()] == [
        (1, 1, 2, 1, money("25.5")), (2, 2, 1, 0, money("31.0"))]


def test_lookup_lists(library):
    assert [tuple(r) for r in R.list_lookups(library).collect()] == [(2, "Álpha", None), (3, "beta", "b"), (1, "Gamma", None)]


def test_deleted_borrowers_are_audited_once(library):
    rows = A.audit_student_deletes(M.retire_students(library).deleted).collect()
    assert [tuple(r) for r in rows] == [(3, "students", "DELETE", None, "name=Ann | roll=R00003")]


def test_renumbered_publishers(spark):
    """Made-up publishers: books carry the new keys, and one that names no known publisher keeps its own."""
    t = tables(spark, publishers=[{"publisher_id": 5, "publisher_name": "zeta"}, {"publisher_id": 9, "publisher_name": "Alpha"}],
               books=[book(1, publisher_id=5), book(2, publisher_id=9), book(3, publisher_id=7)])
    changed, new = G.renumber_lookup(t, "publishers")
    assert {tuple(r) for r in changed.collect()} == {(1, 5, 2), (2, 9, 1)}
    assert {(r.publisher_id, r.publisher_name) for r in new["publishers"].collect()} == {(1, "Alpha"), (2, "zeta")}
    assert {(r.book_id, r.publisher_id) for r in new["books"].collect()} == {(1, 2), (2, 1), (3, 7)}


def test_renumbered_categories(library):
    changed, new = G.renumber_lookup(library)
    assert sorted(map(tuple, changed.collect())) == [(1, 1, 3), (2, 2, 1), (4, 1, 3)]
    assert {r.category_name: r.category_id for r in new["categories"].collect()} == {"Álpha": 1, "beta": 2, "Gamma": 3}


def broken(spark):
    return tables(spark, **LOOKUPS, books=[book(1, isbn="A1"), book(2, isbn="a1 "), book(2, isbn="a1 "), book(3, title=None, publication_year=1800),
                                           book(4, status="sold", edition="e" * 31)],
                  students=[student(1, email="é@x.org"), student(2, email="E@X.org"), student(3, phone=None), student(4, phone=None, roll_number=None)])


def test_domain_checks(spark):
    assert sorted(map(tuple, G.check_domains(broken(spark)).filter(~F.col("rule").rlike("added_on|updated_at|created_at")).collect())) == [
        ("books", "enum:status", "4"), ("books", "max_length:edition", "4"), ("books", "not_null:title", "3"),
        ("books", "range:publication_year", "3"), ("students", "not_null:phone", "3"), ("students", "not_null:phone", "4"),
        ("students", "not_null:roll_number", "4")]


def test_unique_checks_and_report(spark, tmp_path):
    t = broken(spark)
    assert sorted(map(tuple, G.check_unique(t).collect())) == [
        ("books", "book_id", "2", 2), ("books", "isbn", "A1", 3), ("students", "email", "E@X.org", 2)]
    report = NJ.integrity_report(t, str(tmp_path))
    assert {(r.check, r.rule, r.record_key) for r in report.filter("check = 'unique'").collect()} == {
        ("unique", "book_id", "2"), ("unique", "isbn", "A1"), ("unique", "email", "E@X.org")}


def new_book(**kw):
    return {"isbn": "9780000000999", "title": "T", "category_id": 1, "publisher_id": 1, "total_copies": 2, "price": money("1.00"), **kw}


def test_new_titles(spark):
    t = tables(spark, **LOOKUPS, books=[book(5)], api_requests=[
        request(1, "book_create", book=new_book(author_ids=[7, 99])), request(2, "book_create", book=new_book(author_ids=[8, 7])),
        request(3, "book_create", book=new_book(isbn=" 9780000000999 ")), request(4, "book_create", book=new_book(isbn="123")),
        request(5, "book_create", book=new_book(isbn="9780000000998", author_ids=[7, 7, 99])),
        request(6, "book_create", book=new_book(isbn="9780000000997", category_id=44)),
        request(7, "book_create", book=new_book(isbn="9780000000996"))])
    r = M.add_books(t)
    assert sorted((x.seq, x.outcome, x.book_id, x.available_copies) for x in r.outcomes.collect()) == [
        (1, "BAD_REFERENCE", None, None), (2, "OK", 6, 2), (3, "DUPLICATE_KEY", None, None), (4, "INVALID_REQUEST", None, None),
        (5, "DUPLICATE_KEY", None, None), (6, "BAD_REFERENCE", None, None), (7, "OK", 7, 2)]
    assert sorted(map(tuple, r.new_links.collect())) == [(6, 7), (6, 8)]


def update(seq, book_id, **fields):
    return request(seq, "book_update", book_id=book_id, set_fields=list(fields), book=fields)


def test_patched_titles_and_their_audit_rows(spark):
    t = tables(spark, **LOOKUPS, books=[book(1, total=5, available=2), book(2)], api_requests=[
        update(1, 1, total_copies=2), update(2, 1, total_copies=6, edition="2nd"), update(3, 1, edition=None), update(4, 1, price=None),
        update(5, 2, category_id=44), update(6, 9, title="x"), update(7, 2, author_ids=[7])])
    r = M.patch_books(t)
    assert {x.seq: x.outcome for x in r.outcomes.collect()} == {
        1: "OK", 2: "OK", 3: "OK", 4: "INVALID_REQUEST", 5: "BAD_REFERENCE", 6: "NOT_FOUND", 7: "EMPTY_PATCH"}
    # Three copies are out; a total of 2 forgets one of them.
    assert [(x.book_id, x.total_copies, x.available_copies, x.edition) for x in r.patched.collect()] == [(1, 6, 4, None)]
    details = {x.seq: x.details for x in A.audit_book_updates(r.stock).collect()}
    assert details == {1: "title=Title 1 | total_copies:5->2 | available_copies:2->0", 2: "title=Title 1 | total_copies:2->6 | available_copies:0->4",
                       3: "title=Title 1 | total_copies:6->6 | available_copies:4->4"}
    resized = {x.seq: x.details for x in A.audit_book_updates(M.resize_stock(t).changes).collect()}
    assert resized == {k: details[k] for k in (1, 2)}


def test_author_lists(spark):
    t = tables(spark, **LOOKUPS, books=[book(1), book(2), book(3)], book_authors=[{"book_id": 2, "author_id": 7}, {"book_id": 3, "author_id": 7}],
               api_requests=[update(1, 1, author_ids=[8, 7]), update(2, 1, author_ids=[99]), update(3, 2, author_ids=[]), update(4, 3, author_ids=None)])
    r = M.replace_book_authors(t)
    assert sorted((x.book_id, x.author_ids) for x in r.per_book.collect()) == [(1, [7, 8]), (2, [])]
    assert sorted(map(tuple, r.book_authors.select("book_id", "author_id").collect())) == [(1, 7), (1, 8), (3, 7)]


def test_fields_set_to_null_break_their_rule(spark):
    t = tables(spark, api_requests=[update(1, 1, price=None), update(2, 1, title=None), request(3, "book_update", book_id=1, set_fields=[], book={"price": money("-1.00")})])
    assert {r.seq: r.errors for r in Q.validate_requests(t).collect()} == {1: ["price_negative"], 2: [], 3: []}


def test_catalog_views_skip_unknown_categories(library):
    assert {r.book_id for r in V.book_catalog(library).collect()} == {1, 2, 4}
