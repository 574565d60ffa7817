"""Small cases of text rules, listing order and snapshot digests, with results written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendspark.functions.text import email_ok, keyword_match
from lendspark.operators.reports import list_loans
from .builders import book, loan, student, tables


def test_email_with_a_final_newline_is_refused(spark):
    rows = spark.createDataFrame([("a@x.org",), ("a@x.org\n",)], "mail string")
    assert [r[0] for r in rows.select(email_ok(F.col("mail"))).collect()] == [True, False]


def test_wildcards_ignore_all_latin_accents(spark):
    rows = spark.createDataFrame([("Dağ",), ("Țara",), ("Việt",), ("café",)], "t string")
    for keyword, place in (("d_g", 0), ("t%ra", 1), ("v_et", 2), ("c%fé", 3)):
        assert [r[0] for r in rows.select(keyword_match(F.col("t"), keyword)).collect()] == [i == place for i in range(4)]


def test_listing_is_newest_first(spark):
    loans = [loan(i, i % 3 + 1, i % 2 + 1, status="overdue") for i in range(1, 30)]
    t = tables(spark, books=[book(i) for i in (1, 2, 3)], students=[student(1), student(2)], book_issues=loans)
    assert [r.issue_id for r in list_loans(t).collect()] == list(range(29, 19, -1))
