"""Audit-trail rows derived from change sets.

Every audited change becomes one ``audit_log`` row: table_name, action, record_id and a details
string. changed_by is never filled. All rows are stateless projections of the change sets, so the
same functions serve batch jobs and the streaming audit sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sequence import assign_ids

AUDIT_COLUMNS = ["record_id", "table_name", "action", "changed_by", "details"]
# Audit rows of ordered request batches carry the request's seq first.
SEQ_AUDIT_COLUMNS = ["seq", "table_name", "action", "record_id", "changed_by", "details"]


def _row(record_id: Column, table: str, action: str, details: Column) -> list[Column]:
    return [record_id.cast("long").alias("record_id"), F.lit(table).alias("table_name"), F.lit(action).alias("action"),
            F.lit(None).cast("string").alias("changed_by"), details.alias("details")]


def audit_payments(payments: DataFrame) -> DataFrame:
    """INSERT rows for recorded instalments: 'issue_id=<id> | amount=<amount, two decimals>'."""
    details = F.concat(F.lit("issue_id="), F.col("issue_id").cast("string"), F.lit(" | amount="),
                       F.col("amount_paid").cast("decimal(8,2)").cast("string"))
    return payments.select(*_row(F.col("payment_id"), "fine_payments", "INSERT", details))


def audit_book_updates(changes: DataFrame) -> DataFrame:
    """UPDATE rows for stock changes: 'title=.. | total_copies:old->new | available_copies:old->new'."""
    details = F.concat(F.lit("title="), F.col("title"), F.lit(" | total_copies:"), F.col("old_total").cast("string"),
                       F.lit("->"), F.col("new_total").cast("string"), F.lit(" | available_copies:"),
                       F.col("old_available").cast("string"), F.lit("->"), F.col("new_available").cast("string"))
    return changes.select("seq", *_row(F.col("book_id"), "books", "UPDATE", details)).select(*SEQ_AUDIT_COLUMNS)


def audit_book_deletes(deleted_books: DataFrame) -> DataFrame:
    """DELETE rows for books removed outright: 'title=<title> | isbn=<isbn>' as stored."""
    details = F.concat(F.lit("title="), F.col("title"), F.lit(" | isbn="), F.col("isbn"))
    return deleted_books.select(*_row(F.col("book_id"), "books", "DELETE", details))


def audit_student_deletes(deleted_students: DataFrame) -> DataFrame:
    """DELETE rows for borrowers removed outright: 'name=<full_name> | roll=<roll_number>' as stored."""
    details = F.concat(F.lit("name="), F.col("full_name"), F.lit(" | roll="), F.col("roll_number"))
    return deleted_students.select(*_row(F.col("student_id"), "students", "DELETE", details))


def audit_student_updates(status_changes: DataFrame) -> DataFrame:
    """UPDATE rows for every borrower update: 'status:<old>-><new>', also when unchanged."""
    details = F.concat(F.lit("status:"), F.col("old_status"), F.lit("->"), F.col("new_status"))
    return status_changes.select("seq", *_row(F.col("student_id"), "students", "UPDATE", details)).select(
        *SEQ_AUDIT_COLUMNS)


def book_stock_audit(moves: DataFrame, books: DataFrame) -> DataFrame:
    """UPDATE rows for stock movements of issues and returns (total unchanged, available moves by one)."""
    j = moves.join(books.select("book_id", "title", "total_copies"), "book_id", "inner")
    changes = j.select("seq", "book_id", "title", F.col("total_copies").alias("old_total"),
                       F.col("total_copies").alias("new_total"), F.col("available_before").alias("old_available"),
                       F.col("available_after").alias("new_available"))
    return audit_book_updates(changes)


def audit_log(*changes: DataFrame, after: int = 0) -> DataFrame:
    """Stored audit rows: log_id counts up from ``after`` in seq order, changed_at is the time of writing.

    Rows of changes without a seq are numbered by record_id.
    """
    rows = None
    for df in changes:
        order = F.col("seq") if "seq" in df.columns else F.col("record_id")
        df = df.select(order.alias("_order"), *AUDIT_COLUMNS)
        rows = df if rows is None else rows.unionByName(df)
    return assign_ids(rows, "_order", after, "log_id").select(
        "log_id", "table_name", "action", "record_id", "changed_by", F.current_timestamp().alias("changed_at"), "details")
