"""The write-request log: per-route field rules and request batches.

``request_errors`` evaluates every route's field rules as one array expression, so validating the log
is a single pass with no shuffle beyond the de-duplication of redelivered requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.text import email_ok, length_between
from lendspark.sources.tables import Tables

LOOKUP_ROUTES = ("category_create", "publisher_create", "author_create")


def _named(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), F.lit(field)), F.lit(False))


def _bad_len(c: Column, lo: int, hi: int) -> Column:
    return ~length_between(c, lo, hi)


def _negative_or_null(c: Column) -> Column:
    return F.coalesce(c < 0, F.lit(True))


def request_errors() -> Column:
    """Sorted names of the field rules a request breaks (empty when valid)."""
    r = F.col("route")
    b, s = F.col("book"), F.col("student")
    create_b, update_b = r == "book_create", r == "book_update"
    create_s, update_s = r == "student_create", r == "student_update"
    bad_email = ~F.coalesce(email_ok(s.getField("email")), F.lit(False))
    bad_sem = F.coalesce(~s.getField("semester").between(1, 12), F.lit(False))
    checks = [
        ("isbn_length", create_b & _bad_len(b.getField("isbn"), 10, 20)),
        ("title_length", create_b & _bad_len(b.getField("title"), 1, 200)),
        ("copies_negative", (create_b | (update_b & _named("total_copies"))) & _negative_or_null(b.getField("total_copies"))),
        ("price_negative", (create_b | (update_b & _named("price"))) & _negative_or_null(b.getField("price"))),
        ("roll_length", create_s & _bad_len(s.getField("roll_number"), 2, 30)),
        ("name_length", create_s & _bad_len(s.getField("full_name"), 2, 100)),
        ("email_syntax", (create_s | (update_s & _named("email"))) & bad_email),
        ("phone_length", create_s & _bad_len(s.getField("phone"), 7, 15)),
        ("semester_range", (create_s | (update_s & _named("semester"))) & bad_sem),
        ("issue_days_range", (r == "issue") & F.coalesce(~F.col("issue_days").between(1, 90), F.lit(False))),
        ("amount_positive", (r == "pay_fine") & F.coalesce(F.col("amount") <= 0, F.lit(True))),
        ("lookup_name_length", r.isin(*LOOKUP_ROUTES) & _bad_len(F.col("name"), 1, 150)),
    ]
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_compact(flags))


def with_errors(requests: DataFrame) -> DataFrame:
    return requests.withColumn("errors", request_errors()).withColumn("is_valid", F.size("errors") == 0)


def verdicts(checked: DataFrame) -> DataFrame:
    return checked.select("seq", "route", "errors", "is_valid")


def validate_requests(t: Tables) -> DataFrame:
    """One row per distinct seq: route, broken rules (sorted) and validity."""
    return verdicts(with_errors(t.requests))


def split_requests(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid requests, rejected requests with their errors) of requests ``with_errors``."""
    return checked.filter("is_valid").drop("errors", "is_valid"), checked.filter(~F.col("is_valid"))
