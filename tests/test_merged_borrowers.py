"""Merging borrowers registered more than once: chains, blanks, moved loans, and nothing left to merge."""

from __future__ import annotations

from lendspark.operators.borrowers import merge_duplicate_borrowers as find_merged
from lendspark.plans.changes import apply_changes
from lendspark.plans.publish import current_version
from lendspark.plans.writes import merge_duplicate_borrowers
from lendspark.session import work_dir

from .builders import book, loan, student, tables


def test_chain_is_one_borrower_and_a_second_run_merges_nothing(spark):
    """Made-up borrowers: 9 shares an e-mail with 5 and 5 a phone with 2; 3 and 4 only share a blank phone."""
    t = tables(spark, books=[book(1, total=9)],
               students=[student(2, phone="77"), student(5, phone=" 77", email="José@x.org"), student(9, email="JOSE@x.org "),
                         student(3, phone=" "), student(4, phone=" ")],
               book_issues=[loan(1, 1, 9), loan(1, 1, 9), loan(2, 1, 9, status="lost"), loan(3, 1, 2), loan(4, 1, 3)])
    out = work_dir(spark, "merge-test")
    assert {tuple(r) for r in merge_duplicate_borrowers(t, out).collect()} == {(5, 2, 0), (9, 2, 2)}
    after = apply_changes(t, current_version(spark, out, "merged_students"))
    assert sorted(r.student_id for r in after.students.collect()) == [2, 3, 4]
    assert {(r.issue_id, r.student_id) for r in after.book_issues.collect()} == {(1, 2), (2, 2), (3, 2), (4, 3)}
    assert find_merged(after).merged.isEmpty()
