"""Request and maintenance batches that write what they change.

Each function decides one batch, publishes its result with the changed rows and audit rows under ``out_root``
(see ``lendspark.plans.changes``) and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sequence import assign_ids
from lendspark.operators import audit as A
from lendspark.operators import borrowers as B
from lendspark.operators import circulation as C
from lendspark.operators import deletes as D
from lendspark.operators import integrity as G
from lendspark.operators import masterdata as M
from lendspark.operators import requests as Q
from lendspark.operators import sessions as H
from lendspark.plans.changes import last_log_id, publish_changes, rows_with
from lendspark.session import joins_of, work_dir, write_and_read
from lendspark.sources.schemas import PRIMARY_KEYS
from lendspark.sources.tables import Tables


def _moved_stock(t: Tables, moves: DataFrame, sign: int) -> DataFrame:
    """Rows of the books named in ``moves`` with ``sign`` free copies more per move."""
    per = moves.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n")).join(t.books.select("book_id", "available_copies"), "book_id")
    return rows_with(t.books, "book_id", per.select("book_id", (F.col("available_copies") + sign * F.col("_n")).alias("available_copies")))


def _log(t: Tables, out_root: str, label: str, *changes: DataFrame) -> DataFrame:
    return A.audit_log(*changes, after=last_log_id(t.spark, out_root, label))


def issue_books(t: Tables, out_root: str) -> DataFrame:
    """Lend as requested: new loans, fewer free copies, one audit row per copy lent."""
    r = C.issue_books(t)
    return publish_changes(t, out_root, "issues", r.outcomes,
                           {"book_issues": r.new_loans, "books": _moved_stock(t, r.stock_moves, -1)},
                           audit_log=_log(t, out_root, "issues", A.book_stock_audit(r.stock_moves, t.books)))


def return_books(t: Tables, out_root: str) -> DataFrame:
    """Take back as requested: closed loans with their fines, more free copies, one audit row per copy returned."""
    r = C.return_books(t)
    return publish_changes(t, out_root, "returns", r.outcomes,
                           {"book_issues": rows_with(t.ledger, "issue_id", r.closed), "books": _moved_stock(t, r.stock_moves, +1)},
                           audit_log=_log(t, out_root, "returns", A.book_stock_audit(r.stock_moves, t.books)))


def pay_fines(t: Tables, out_root: str) -> DataFrame:
    """Record instalments: new payments, loans flagged paid once settled, one audit row per payment."""
    r = C.pay_fines(t)
    paid = r.settled_loans.withColumn("fine_paid", F.lit(True))
    return publish_changes(t, out_root, "payments", r.outcomes,
                           {"fine_payments": r.new_payments, "book_issues": rows_with(t.ledger, "issue_id", paid)},
                           audit_log=_log(t, out_root, "payments", A.audit_payments(r.new_payments)))


def backfill_returns(t: Tables, out_root: str) -> DataFrame:
    """Close loans at their recorded dates and put one copy back per closed loan."""
    closed = C.backfill_returns(t)
    loans = rows_with(t.ledger, "issue_id", closed)
    return publish_changes(t, out_root, "backfill", closed, {"book_issues": loans, "books": _moved_stock(t, loans, +1)})


def settlement_payments(t: Tables, settled: DataFrame) -> DataFrame:
    """Payment rows of a bulk settlement, dated to the day the book came back."""
    last = int(t.fine_payments.agg(F.max("payment_id")).first()[0] or 0)
    rows = settled.select("issue_id", "amount_paid", "collected_by").join(t.ledger.select("issue_id", "return_date"), "issue_id")
    return assign_ids(rows, "issue_id", last, "payment_id").select(
        "payment_id", "issue_id", "amount_paid", F.col("return_date").cast("timestamp_ntz").alias("payment_date"), "collected_by")


def settle_fines(t: Tables, out_root: str) -> DataFrame:
    """Settle fines in bulk: new payments, loans flagged paid when settled in full."""
    settled = C.settle_fines(t)
    paid = settled.filter("fine_paid_after").select("issue_id", F.lit(True).alias("fine_paid"))
    payments = settlement_payments(t, settled)
    return publish_changes(t, out_root, "settlement", settled,
                           {"fine_payments": payments, "book_issues": rows_with(t.ledger, "issue_id", paid)},
                           audit_log=_log(t, out_root, "settlement", A.audit_payments(payments)))


def add_lookups(t: Tables, out_root: str) -> DataFrame:
    """Append accepted category, publisher and author names."""
    r = M.add_lookups(t)
    return publish_changes(t, out_root, "lookups", r.outcomes, r.added)


def add_books(t: Tables, out_root: str) -> DataFrame:
    """Append accepted titles and their author links."""
    r = M.add_books(t)
    return publish_changes(t, out_root, "new_books", r.outcomes, {"books": r.new_books, "book_authors": r.new_links})


def patch_books(t: Tables, out_root: str) -> DataFrame:
    """Write patched titles, one outcome per request and one audit row per accepted request."""
    r = M.patch_books(t)
    return publish_changes(t, out_root, "book_patches", r.patched, {"books": r.changed}, outcomes=r.outcomes,
                           audit_log=_log(t, out_root, "book_patches", A.audit_book_updates(r.stock)))


def replace_book_authors(t: Tables, out_root: str) -> DataFrame:
    """Write the new author links; the old links of each book named in the result go."""
    r = M.replace_book_authors(t).per_book
    links = r.select("book_id", F.explode("author_ids").alias("author_id"))
    return publish_changes(t, out_root, "book_authors", r, {"book_authors": links}, {"book_authors": r.select("book_id")})


def retire_books(t: Tables, out_root: str) -> DataFrame:
    """Remove titles never lent with their author links, mark the others discontinued, audit the removed."""
    r = M.retire_books(t)
    gone = r.deleted.select("book_id")
    return publish_changes(t, out_root, "retired_books", r.outcomes, {"books": r.marked}, {"books": gone, "book_authors": gone},
                           audit_log=_log(t, out_root, "retired_books", A.audit_book_deletes(r.deleted)))


def add_students(t: Tables, out_root: str) -> DataFrame:
    """Append accepted borrowers."""
    r = M.add_students(t)
    return publish_changes(t, out_root, "new_students", r.outcomes, {"students": r.new_students})


def patch_students(t: Tables, out_root: str) -> DataFrame:
    """Write patched borrowers, one outcome per request and the status before and after each accepted one."""
    r = M.patch_students(t)
    return publish_changes(t, out_root, "student_patches", r.patched, {"students": r.changed}, outcomes=r.outcomes,
                           audit_log=_log(t, out_root, "student_patches", A.audit_student_updates(r.status_changes)))


def retire_students(t: Tables, out_root: str) -> DataFrame:
    """Remove borrowers without loans, mark the others inactive, audit the removed."""
    r = M.retire_students(t)
    return publish_changes(t, out_root, "retired_students", r.outcomes, {"students": r.marked}, {"students": r.deleted.select("student_id")},
                           audit_log=_log(t, out_root, "retired_students", A.audit_student_deletes(r.deleted)))


def merge_duplicate_borrowers(t: Tables, out_root: str) -> DataFrame:
    """Remove the borrowers merged away and write their loans under the surviving borrower."""
    r = B.merge_duplicate_borrowers(t)
    return publish_changes(t, out_root, "merged_students", r.merged, {"book_issues": r.moved_loans}, {"students": r.merged.select("student_id")})


def delete_inactive_admins(t: Tables, out_root: str) -> DataFrame:
    """Delete inactive staff accounts and their sessions; clear them from the loans and payments they handled."""
    summary, tables = G.propagate_admin_deletes(t)
    gone = t.admins.filter(~F.col("is_active")).select("admin_id")
    sessions = t.admin_sessions.join(gone, "admin_id", "left_semi").select("session_id")

    def touched(name: str, key: str, *cols: str) -> DataFrame:
        named = [t.table(name).join(gone.withColumnRenamed("admin_id", c), c, "left_semi").select(key) for c in cols]
        keys = named[0] if len(named) == 1 else named[0].unionByName(named[1])
        return tables[name].join(keys.distinct(), key, "left_semi")

    return publish_changes(t, out_root, "admin_deletes", summary,
                           {"book_issues": touched("book_issues", "issue_id", "issued_by", "returned_to"),
                            "fine_payments": touched("fine_payments", "payment_id", "collected_by")},
                           {"admins": gone, "admin_sessions": sessions})


def delete_rows(t: Tables, out_root: str, table: str, keys: DataFrame) -> DataFrame:
    """Delete rows of any table by key and write what goes with them or loses its reference."""
    r = D.delete_rows(t, table, keys)
    return publish_changes(t, out_root, "deletes", r.outcomes, *_delete_changes(t, r))


def _delete_changes(t: Tables, r: D.DeleteResult) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    changed, removed = dict(r.changed), dict(r.removed)
    if links := removed.get("book_authors"):
        # A book's author links are replaced together, so those that stay are written again.
        removed["book_authors"] = links.select("book_id").distinct()
        changed["book_authors"] = (t.book_authors.join(removed["book_authors"], "book_id", "left_semi")
                                   .join(links, ["book_id", "author_id"], "left_anti").select(*t.book_authors.columns))
    return changed, removed


def purge_settled_loans(t: Tables, out_root: str) -> DataFrame:
    """Remove long-settled loans and their instalments; returns each loan with the number of instalments removed."""
    old = write_and_read(D.settled_loans(t), work_dir(t.spark, "settled-loans"))
    joined = joins_of(old)
    r = D.delete_rows(t, "book_issues", old)
    paid = t.payments.join(joined(r.removed["fine_payments"]), "payment_id", "left_semi").groupBy("issue_id").agg(F.count(F.lit(1)).alias("n"))
    purged = old.join(joined(paid), "issue_id", "left").select("issue_id", "return_date", F.coalesce("n", F.lit(0)).cast("long").alias("payments_removed"))
    return publish_changes(t, out_root, "purged_loans", purged, *_delete_changes(t, r))


def renumber_lookup(t: Tables, out_root: str, table: str = "categories") -> DataFrame:
    """Write the categories or publishers under their new keys and the books that carry them."""
    changed, tables = G.renumber_lookup(t, table)
    return publish_changes(t, out_root, table, changed,
                           {table: tables[table], "books": tables["books"].join(changed.select("book_id"), "book_id", "left_semi")},
                           {table: t.table(table).select(*PRIMARY_KEYS[table])})


def validate_requests(t: Tables, out_root: str) -> DataFrame:
    """Write valid requests apart from rejected ones, which keep their errors."""
    checked = write_and_read(Q.with_errors(t.requests), work_dir(t.spark, "validation"))
    valid, rejected = Q.split_requests(checked)
    return publish_changes(t, out_root, "validation", Q.verdicts(checked), valid=valid, rejected=rejected)


def record_logins(t: Tables, out_root: str) -> DataFrame:
    """Write staff accounts with their last login."""
    logins, admins = H.record_logins(t)
    return publish_changes(t, out_root, "logins", logins, {"admins": admins})


def revoke_sessions(t: Tables, out_root: str) -> DataFrame:
    """Write the sessions that are no longer active."""
    revoked, _ = H.revoke_sessions(t)
    off = revoked.select("session_id", F.lit(False).alias("is_active"))
    return publish_changes(t, out_root, "revocations", revoked, {"admin_sessions": rows_with(t.admin_sessions, "session_id", off)})
