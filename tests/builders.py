"""Build small typed tables from Python rows for focused tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from lendspark.sources.schemas import TABLE_NAMES, TABLES, struct_of
from lendspark.sources.tables import Tables

D = dt.date
M = Decimal

DEFAULT_SETTINGS = [
    {"setting_key": "fine_per_day", "setting_value": "5.00", "updated_at": dt.datetime(2025, 1, 1)},
    {"setting_key": "max_fine_per_book", "setting_value": "500.00", "updated_at": dt.datetime(2025, 1, 1)},
    {"setting_key": "max_books_per_student", "setting_value": "3", "updated_at": dt.datetime(2025, 1, 1)},
    {"setting_key": "default_issue_days", "setting_value": "14", "updated_at": dt.datetime(2025, 1, 1)},
]


def frame(spark: SparkSession, name: str, rows: list[dict]):
    cols = [c for c, _, _ in TABLES[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], struct_of(name))


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """A bundle with every table; tables not given are empty (settings default to the standard policy)."""
    rows.setdefault("settings", DEFAULT_SETTINGS)
    return Tables({n: frame(spark, n, rows.get(n, [])) for n in TABLE_NAMES}, spark=spark)


def book(book_id, total=1, available=None, **kw):
    r = {"book_id": book_id, "isbn": f"978{book_id:010d}", "title": f"Title {book_id}", "category_id": 1,
         "publisher_id": 1, "total_copies": total, "available_copies": total if available is None else available,
         "price": M("100.00"), "status": "active"}
    r.update(kw)
    return r


def student(student_id, status="active", **kw):
    r = {"student_id": student_id, "roll_number": f"R{student_id:05d}", "full_name": f"Student {student_id}",
         "email": f"s{student_id}@example.org", "phone": f"90000{student_id:05d}", "status": status,
         "membership_date": D(2024, 1, 1)}
    r.update(kw)
    return r


def loan(issue_id, book_id, student_id, status="issued", issue=D(2025, 12, 1), due=D(2025, 12, 15), **kw):
    r = {"issue_id": issue_id, "book_id": book_id, "student_id": student_id, "issue_date": issue, "due_date": due,
         "fine_amount": M("0.00"), "fine_paid": False, "status": status}
    r.update(kw)
    return r


def request(seq, route, **kw):
    r = {"seq": seq, "route": route, "admin_id": 1, "received_at": dt.datetime(2026, 1, 2, 10, 0) + dt.timedelta(minutes=seq)}
    r.update(kw)
    return r
