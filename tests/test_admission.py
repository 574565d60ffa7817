"""Loading under the schema's rules equals inserting the rows one at a time."""

from __future__ import annotations

import unicodedata

import pytest

from lendspark.operators.integrity import FOREIGN_KEYS, UNIQUE_KEYS, check_foreign_keys, check_row_rules, check_unique
from lendspark.plans import admission
from lendspark.plans.admission import ORDER, quarantine_load
from lendspark.plans.publish import current_version
from lendspark.session import work_dir
from lendspark.sources.schemas import PRIMARY_KEYS
from lendspark.sources.tables import Tables

from .builders import D, M, book, loan, student, tables


def _folded(v):
    if not isinstance(v, str):
        return v
    return "".join(x for x in unicodedata.normalize("NFD", v) if not unicodedata.combining(x)).lower().rstrip(" ")


def _breaks_row_rule(table, r):
    low = lambda c, least=0: r[c] is not None and r[c] < least
    if table == "books":
        over = r["available_copies"] is not None and r["total_copies"] is not None and r["available_copies"] > r["total_copies"]
        return low("available_copies") or over or low("total_copies") or low("price")
    if table == "students":
        return r["semester"] is not None and not 1 <= r["semester"] <= 12
    if table == "book_issues":
        return r["due_date"] < r["issue_date"] or low("fine_amount")
    return table == "fine_payments" and r["amount_paid"] <= 0


def one_at_a_time(t: Tables) -> set[tuple]:
    """(table, key, reason) of the refused rows when every row is inserted in turn."""
    admitted, refused = {}, set()
    for table in ORDER:
        keys = PRIMARY_KEYS[table]
        uses = [(c, parent) for child, c, parent, _ in FOREIGN_KEYS if child == table]
        unique = [keys] + [cols for name, cols in UNIQUE_KEYS if name == table]
        named = {c for cols in unique for c in cols} | {c for c, _ in uses} | {
            "books": {"available_copies", "total_copies", "price"}, "students": {"semester"},
            "book_issues": {"due_date", "issue_date", "fine_amount"}, "fine_payments": {"amount_paid"}}.get(table, set())
        rows = t.table(table).select(*named).distinct().collect()
        held, admitted[table] = set(), set()
        for r in sorted(rows, key=lambda r: [r[k] for k in keys]):
            values = {(tuple(cols), *[_folded(r[c]) for c in cols]) for cols in unique if all(r[c] is not None for c in cols)}
            reason = ("INVALID_ROW" if _breaks_row_rule(table, r) else "DUPLICATE_KEY" if values & held
                      else "BAD_REFERENCE" if any(r[c] is not None and r[c] not in admitted[p] for c, p in uses) else None)
            if reason:
                refused.add((table, ",".join(str(r[k]) for k in keys), reason))
            else:
                held |= values
                admitted[table].add(r[keys[0]])
    return refused


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equals_inserting_one_at_a_time(spark, request, which):
    t = Tables.load(spark, request.getfixturevalue(which))
    got = [tuple(r) for r in quarantine_load(t, work_dir(spark, "admission-test")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == one_at_a_time(t)


def test_chains_of_clashes_and_dependents(spark):
    """Made-up borrowers: 2 clashes with 1, so 3 may take 2's phone; 4 is invalid and blocks nobody; loans follow."""
    t = tables(
        spark, categories=[{"category_id": 1, "category_name": "A"}], publishers=[{"publisher_id": 1, "publisher_name": "P"}],
        books=[book(1, total=3), book(2, total=1, available=2)],
        students=[student(1, email="a@x.org"), student(2, email="A@x.org ", phone="77"), student(3, phone="77"),
                  student(4, semester=13, phone="88"), student(5, phone="88")],
        book_issues=[loan(1, 1, 1), loan(2, 1, 2), loan(3, 2, 3), loan(4, 1, 5), loan(4, 1, 5)])
    out = work_dir(spark, "admission-test")
    assert {tuple(r) for r in quarantine_load(t, out).collect()} == {
        ("books", "2", "INVALID_ROW"), ("students", "2", "DUPLICATE_KEY"), ("students", "4", "INVALID_ROW"),
        ("book_issues", "2", "BAD_REFERENCE"), ("book_issues", "3", "BAD_REFERENCE")}
    version = current_version(spark, out, "load")
    loaded = t.replace(**{n: spark.read.parquet(f"{version}/{n}") for n in ORDER})
    assert sorted(r.issue_id for r in loaded.book_issues.collect()) == [1, 4]
    for check in (check_unique, check_foreign_keys, check_row_rules):
        assert check(loaded).isEmpty()
    assert [r.email for r in spark.read.parquet(f"{version}/refused/students").where("student_id = 2").collect()] == ["A@x.org "]


def test_different_rows_under_one_primary_key(spark):
    """Made-up clashes: of two different rows with one key, one is admitted and the other kept in the quarantine."""
    t = tables(
        spark, categories=[{"category_id": 1, "category_name": "A"}], publishers=[{"publisher_id": 1, "publisher_name": "P"}],
        books=[book(1, total=3), book(1, total=4)], students=[student(1), student(1, phone="5"), student(1, phone="5")],
        book_issues=[loan(1, 1, 1), loan(1, 1, 1, due=D(2025, 12, 20)), loan(2, 1, 1), loan(2, 1, 1, status=" Issued")],
        fine_payments=[{"payment_id": 1, "issue_id": 1, "amount_paid": M(n)} for n in ("5.00", "6.00", "-1.00")])
    out = work_dir(spark, "admission-test")
    assert sorted(tuple(r) for r in quarantine_load(t, out).collect()) == [
        ("book_issues", "1", "DUPLICATE_KEY"), ("books", "1", "DUPLICATE_KEY"), ("fine_payments", "1", "DUPLICATE_KEY"),
        ("fine_payments", "1", "INVALID_ROW"), ("students", "1", "DUPLICATE_KEY")]
    version = current_version(spark, out, "load")
    for name, given in (("books", 2), ("students", 2), ("book_issues", 3), ("fine_payments", 3)):
        admitted, refused = (spark.read.parquet(f"{version}/{part}{name}") for part in ("", "refused/"))
        assert admitted.count() + refused.count() == given
    assert check_unique(t.replace(**{n: spark.read.parquet(f"{version}/{n}") for n in ORDER})).isEmpty()


def test_the_search_for_clashes_reads_written_rows(spark, tmp_path, monkeypatch):
    # Else each of its steps would shuffle whole rows again.
    plans = []
    monkeypatch.setattr(admission, "_key_clashes", lambda rows, *args, find=admission._key_clashes: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()) or find(rows, *args))
    t = tables(spark, books=[book(1), book(1, 3)], students=[student(1)], book_issues=[loan(1, 1, 1)])
    assert [r.reason for r in quarantine_load(t, str(tmp_path)).where("table_name = 'books'").collect()]
    assert len(plans) == len(ORDER) and not any("Exchange" in p for p in plans)
