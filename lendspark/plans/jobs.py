"""Runnable jobs over a folder of table exports.

Each function takes a SparkSession and the folder holding the exports (``<root>/<table>.parquet``),
loads the tables lazily, runs one operator with the library's standard parameters and returns the
result DataFrame without collecting it. The exports are never changed: jobs that change tables publish
their changes under ``out_root``, by default a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.settings import resolve_settings as _resolve_settings
from lendspark.operators import audit as A
from lendspark.operators import circulation as C
from lendspark.operators import integrity as G
from lendspark.operators import masterdata as M
from lendspark.operators import requests as Q
from lendspark.operators import sessions as H
from lendspark.operators import reports as R
from lendspark.operators import views as V
from lendspark.operators import analytics as N
from lendspark.plans import admission as AD
from lendspark.plans import desk as DK
from lendspark.plans import nightly as NJ
from lendspark.plans import writes as W
from lendspark.plans.publish import commit
from lendspark.session import work_dir
from lendspark.sources import load as L
from lendspark.sources import snapshot as S
from lendspark.sources.tables import Tables
from lendspark.streaming import jobs as ST


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables.load(spark, root)


def overdue_books(spark: SparkSession, root: str) -> DataFrame:
    """Open loans past due on 2026-01-01: who holds them, their phone, and the fine owed that day."""
    return V.overdue_books(_t(spark, root))


def book_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every book with known category and publisher, copies lent out and its ordered author names."""
    return V.book_catalog(_t(spark, root))


def available_books(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of active titles with a free copy now."""
    return V.available_books(_t(spark, root))


def currently_issued(spark: SparkSession, root: str) -> DataFrame:
    """Every loan still out with its book and borrower and the days past due on 2026-01-01."""
    return V.currently_issued(_t(spark, root))


def most_borrowed_books(spark: SparkSession, root: str) -> DataFrame:
    """Per title: times lent, loans stored as issued, and the exact mean days held."""
    return V.most_borrowed_books(_t(spark, root))


def student_borrow_history(spark: SparkSession, root: str) -> DataFrame:
    """Every loan with its borrower, book and fine fields."""
    return V.student_borrow_history(_t(spark, root))


def student_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower: loans ever, held now, overdue, fines charged and fines flagged paid."""
    return V.student_summary(_t(spark, root))


def fine_report(spark: SparkSession, root: str) -> DataFrame:
    """Fined loans with instalments actually paid and the balance still due."""
    return V.fine_report(_t(spark, root))


def dashboard_stats(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's one row of catalog, circulation, borrower and fine figures."""
    return V.dashboard_stats(_t(spark, root))


def resolve_settings(spark: SparkSession, root: str) -> DataFrame:
    """The lending policy as one typed row, with fallbacks for missing or bad settings."""
    return _resolve_settings(_t(spark, root).settings)


def paginate(spark: SparkSession, root: str) -> DataFrame:
    """First page (10 rows) of the catalog by title, with page metadata."""
    return R.catalog_page(_t(spark, root))


def search_books(spark: SparkSession, root: str) -> DataFrame:
    """Catalog search for 'atlas' over title, ISBN and authors, first page sorted by title."""
    return R.search_books(_t(spark, root))


def book_detail(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entry of each book named in update or delete requests, or not found."""
    return R.book_detail(_t(spark, root))


def search_students(spark: SparkSession, root: str) -> DataFrame:
    """Borrower search for 'ka' on name or roll number, first page sorted by name."""
    return R.search_students(_t(spark, root))


def student_detail(spark: SparkSession, root: str) -> DataFrame:
    """Full record plus loan and fine measures of each borrower named in update or delete requests."""
    return R.student_detail(_t(spark, root))


def list_loans(spark: SparkSession, root: str) -> DataFrame:
    """First page of loans stored as overdue, newest first."""
    return R.list_loans(_t(spark, root))


def report_available(spark: SparkSession, root: str) -> DataFrame:
    """First page of titles on the shelf now, by title."""
    return R.report_available(_t(spark, root))


def report_borrowed(spark: SparkSession, root: str) -> DataFrame:
    """First page of loans out, soonest due first."""
    return R.report_borrowed(_t(spark, root))


def report_overdue(spark: SparkSession, root: str) -> DataFrame:
    """First page of overdue loans, longest overdue first, with the fine owed."""
    return R.report_overdue(_t(spark, root))


def report_top_borrowed(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-lent titles, ranked."""
    return R.report_top_borrowed(_t(spark, root))


def report_student_history(spark: SparkSession, root: str) -> DataFrame:
    """First page of all borrowers' loan history, newest issue first."""
    return R.report_student_history(_t(spark, root))


def report_fines(spark: SparkSession, root: str) -> DataFrame:
    """First page of fined loans by largest balance due."""
    return R.report_fines(_t(spark, root))


def issues_trend(spark: SparkSession, root: str) -> DataFrame:
    """Loans issued per day over the 14 days before 2026-01-01 (and after)."""
    return R.issues_trend(_t(spark, root))


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Titles per category, largest first."""
    return R.category_distribution(_t(spark, root))


def recent_activity(spark: SparkSession, root: str) -> DataFrame:
    """The eight latest loans by issue or return date."""
    return R.recent_activity(_t(spark, root))


def list_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Categories by name for staff pick lists."""
    return R.list_lookups(_t(spark, root))


def student_fine_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per borrower: fines charged minus fines flagged paid."""
    return R.student_fine_balance(_t(spark, root))


def loan_action_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per loan: can it be returned, and is a fine outstanding."""
    return R.loan_action_flags(_t(spark, root))


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Export labels for the fines report: rupee amounts, dates, paid or pending."""
    return R.report_labels(_t(spark, root))


# Circulation ---------------------------------------------------------------------------------

def late_fine(spark: SparkSession, root: str) -> DataFrame:
    """Every loan priced by the fine rule from its own dates."""
    return C.late_fines(_t(spark, root))


def active_loan_count(spark: SparkSession, root: str) -> DataFrame:
    """Open loans per borrower, the figure the loan limit is checked against."""
    return C.active_loan_count(_t(spark, root))


def book_is_available(spark: SparkSession, root: str) -> DataFrame:
    """For every title asked for at the issue desk: is a copy free now."""
    return C.book_is_available(_t(spark, root))


def dedupe_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with one row per loan and normalised status."""
    return _t(spark, root).ledger


def flag_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Each loan's status before and after the overdue sweep of 2026-01-01."""
    return C.flag_overdue_report(_t(spark, root))


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    """Books whose free copies disagree with total minus open loans, and how much lost loans explain."""
    return C.reconcile_stock(_t(spark, root))


def guard_loan_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-loaded open and lost loans screened against unknown books and shelves that start full."""
    return C.guard_loan_inserts(_t(spark, root))


def stock_after_issues(spark: SparkSession, root: str) -> DataFrame:
    """Free copies after taking one copy per loan issued since 2025-12-01."""
    return C.stock_after_issues(_t(spark, root))


def stock_after_returns(spark: SparkSession, root: str) -> DataFrame:
    """Free copies after returning every requested loan not yet returned."""
    return C.stock_after_returns(_t(spark, root))


def backfill_returns(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Open and lost loans closed at the dates their returns were first requested, fines priced."""
    return W.backfill_returns(_t(spark, root), out_root or work_dir(spark, "backfill_returns"))


def settle_fines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Bulk settlement of fined, never-paid loans: full, partial or none by loan id."""
    return W.settle_fines(_t(spark, root), out_root or work_dir(spark, "settle_fines"))


def issue_books(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Issue-desk requests processed as if one at a time in seq order."""
    return W.issue_books(_t(spark, root), out_root or work_dir(spark, "issue_books"))


def return_books(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Return requests processed as if one at a time in seq order."""
    return W.return_books(_t(spark, root), out_root or work_dir(spark, "return_books"))


def pay_fines(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fine payments processed in seq order against each loan's running balance."""
    return W.pay_fines(_t(spark, root), out_root or work_dir(spark, "pay_fines"))


# Master data -------------------------------------------------------------------------------

def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New book ids after the current maximum for the create requests, in seq order."""
    return M.new_book_ids(_t(spark, root))


def check_isbns(spark: SparkSession, root: str) -> DataFrame:
    """ISBN-13 check digits recomputed for every book."""
    return M.check_isbns(_t(spark, root).books)


def assign_codes(spark: SparkSession, root: str) -> DataFrame:
    """Borrower codes: department, joining year and a running number."""
    return M.assign_codes(_t(spark, root).students)


def add_lookups(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New category, publisher and author names, refusing collation-equal duplicates."""
    return W.add_lookups(_t(spark, root), out_root or work_dir(spark, "add_lookups"))


def add_books(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New titles with their author links, each request all or nothing."""
    return W.add_books(_t(spark, root), out_root or work_dir(spark, "add_books"))


def patch_books(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Final values of books after their partial updates in seq order."""
    return W.patch_books(_t(spark, root), out_root or work_dir(spark, "patch_books"))


def resize_stock(spark: SparkSession, root: str) -> DataFrame:
    """Final stock of books after copy-count changes in seq order."""
    return M.resize_stock(_t(spark, root)).per_book


def replace_book_authors(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Author lists replaced by each book's last valid request."""
    return W.replace_book_authors(_t(spark, root), out_root or work_dir(spark, "replace_book_authors"))


def retire_books(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Book delete requests: removed when never lent, discontinued otherwise."""
    return W.retire_books(_t(spark, root), out_root or work_dir(spark, "retire_books"))


def retire_students(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Borrower delete requests: removed when without loans, set inactive otherwise."""
    return W.retire_students(_t(spark, root), out_root or work_dir(spark, "retire_students"))


def add_students(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """New borrowers, refusing invalid records and any roll number, e-mail or phone clash."""
    return W.add_students(_t(spark, root), out_root or work_dir(spark, "add_students"))


def patch_students(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Final values of borrowers after their partial updates, keeping e-mail and phone unique."""
    return W.patch_students(_t(spark, root), out_root or work_dir(spark, "patch_students"))


# Integrity -----------------------------------------------------------------------------------

def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values breaking not-null, length, range or enumeration rules, across all tables."""
    return G.check_domains(_t(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Primary- and unique-key values held by more than one row, under the collation."""
    return G.check_unique(_t(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference has no parent, across the eleven references."""
    return G.check_foreign_keys(_t(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the row checks on stock, prices, semesters, dates, fines and payments."""
    return G.check_row_rules(_t(spark, root))


def propagate_deletes(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Rows touched, per child reference, when inactive staff accounts are deleted."""
    return W.delete_inactive_admins(_t(spark, root), out_root or work_dir(spark, "propagate_deletes"))


def propagate_key_updates(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Books whose category key changes when categories are renumbered by name."""
    return W.renumber_lookup(_t(spark, root), out_root or work_dir(spark, "propagate_key_updates"))


def purge_settled_loans(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Loans that came back over a year ago and owe nothing, removed with their instalments."""
    return W.purge_settled_loans(_t(spark, root), out_root or work_dir(spark, "purge_settled_loans"))


def validate_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The field rules each write request breaks."""
    return W.validate_requests(_t(spark, root), out_root or work_dir(spark, "validate_requests"))


# Audit trail and sessions --------------------------------------------------------------------

def audit_payments(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for every recorded fine payment."""
    return A.audit_payments(_t(spark, root).payments)


def audit_book_updates(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for every stock change of a book."""
    return A.audit_book_updates(M.resize_stock(_t(spark, root)).changes)


def audit_book_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for books removed outright."""
    return A.audit_book_deletes(M.retire_books(_t(spark, root)).deleted)


def audit_student_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for borrowers removed outright."""
    return A.audit_student_deletes(M.retire_students(_t(spark, root)).deleted)


def audit_student_updates(spark: SparkSession, root: str) -> DataFrame:
    """Status audit rows for every accepted borrower update and soft delete."""
    return A.audit_student_updates(M.student_status_changes(_t(spark, root)))


def session_status(spark: SparkSession, root: str) -> DataFrame:
    """Every staff session: would its token be accepted now, and if not why."""
    return H.session_status(_t(spark, root))


def record_logins(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Sessions per staff member and their last login from the session log."""
    return W.record_logins(_t(spark, root), out_root or work_dir(spark, "record_logins"))


def revoke_sessions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Sessions deactivated because their token belongs to an inactive account."""
    return W.revoke_sessions(_t(spark, root), out_root or work_dir(spark, "revoke_sessions"))


# Snapshots, loading, analytics ---------------------------------------------------------------

SNAPSHOT_NOW = dt.datetime(2026, 1, 15, 12, 0, 0)


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed, normalised, de-duplicated load of every export, with repeat counts; tables are written."""
    report, _ = L.load_tables(spark, root, out_dir=work_dir(spark, "load_tables"))
    return report


def snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    """A compressed snapshot of every table with its order-independent manifest."""
    _, manifest = S.snapshot_export(_t(spark, root), work_dir(spark, "snapshots"), SNAPSHOT_NOW)
    return manifest


def snapshot_restore(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """A fresh snapshot checked against its manifest, then made the current version of all tables at once."""
    path, _ = S.snapshot_export(_t(spark, root), work_dir(spark, "snapshots"), SNAPSHOT_NOW)
    checked, restored = S.snapshot_restore(spark, path)
    commit(spark, out_root or work_dir(spark, "restored"), path, "tables", list(restored.names()))
    return checked


def approx_top_borrowed(spark: SparkSession, root: str) -> DataFrame:
    """Approximate most-lent titles from a bounded-memory sketch."""
    return N.approx_top_borrowed(_t(spark, root))


def approx_holding_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile days held per category."""
    return N.approx_holding_quantiles(_t(spark, root))


def late_return_risk(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each loan issued since 2025-01-01 comes back late."""
    return N.late_return_risk(_t(spark, root))


# Streams -------------------------------------------------------------------------------------

def stream_stock_levels(spark: SparkSession, root: str) -> DataFrame:
    """Copies out and free per title, kept current from the loan stream."""
    return ST.run_stock_levels(ST.export_stream(spark, root, "book_issues"), _t(spark, root).books,
                               work_dir(spark, "stream_stock_levels"))


def stream_issues_trend(spark: SparkSession, root: str) -> DataFrame:
    """Loans per issue day, kept current from the loan stream."""
    return ST.run_issues_trend(ST.export_stream(spark, root, "book_issues"), work_dir(spark, "stream_issues_trend"))


def stream_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for streamed payments, exactly once per payment."""
    return ST.run_audit_log(ST.export_stream(spark, root, "fine_payments"), work_dir(spark, "stream_audit_log"))


def stream_fine_payments(spark: SparkSession, root: str) -> DataFrame:
    """Fine payments decided as they stream in, with balances kept in state."""
    return ST.run_fine_payments(ST.export_stream(spark, root, "api_requests"), _t(spark, root),
                                work_dir(spark, "stream_fine_payments"))


def stream_request_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The request log streamed, de-duplicated, validated, landed or quarantined."""
    return ST.run_request_ingest(ST.export_stream(spark, root, "api_requests"), work_dir(spark, "stream_request_ingest"))


# Written jobs --------------------------------------------------------------------------------

def dashboard_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All dashboard outputs recomputed from one state and published together.

    ``out_root`` keeps the versions of all runs; by default each run has a new folder.
    """
    return NJ.dashboard_refresh(_t(spark, root), out_root or work_dir(spark, "dashboard"))


def nightly_overdue_sweep(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Overdue sweep published as a new ledger version; lists the loans that changed.

    ``out_root`` keeps the versions of all runs; by default each run has a new folder.
    """
    return NJ.nightly_overdue_sweep(spark, _t(spark, root), out_root or work_dir(spark, "overdue_sweep"))


def integrity_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every integrity violation written as one report.

    ``out_root`` keeps the versions of all runs; by default each run has a new folder.
    """
    return NJ.integrity_report(_t(spark, root), out_root or work_dir(spark, "integrity"))


def catalog_maintenance_batch(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """All requests about the catalog and the borrowers, applied in one order; the changed rows are written."""
    return DK.catalog_maintenance_batch(_t(spark, root), out_root or work_dir(spark, "catalog"))


def process_desk_requests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every request of every route, applied in one order; outcomes, changed rows and audit rows are written."""
    return DK.process_desk_requests(_t(spark, root), out_root or work_dir(spark, "desk"))


def desk_audit_log(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The stored audit log after the whole request log. ``out_root`` keeps it; by default each run starts a new one."""
    log = DK.desk_audit_log(_t(spark, root), out_root or work_dir(spark, "audit"))
    return log.select("log_id", "seq", "table_name", "action", "record_id", "changed_by", "details", "changed_at")


def snapshot_diff(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every record that the request log inserts, updates or deletes."""
    return DK.requests_diff(_t(spark, root), out_root or work_dir(spark, "diff"))


def seed_history_load(spark: SparkSession, root: str) -> DataFrame:
    """A historical ledger loaded through the rules: guard, stock, closed returns, settlements."""
    return DK.seed_history_load(_t(spark, root), work_dir(spark, "history"))


def overdue_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Overdue loans and estimated fines per borrower department and semester."""
    return V.overdue_by_department(_t(spark, root))


def fines_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Fine balances still owed, by days since the book came back."""
    return R.fines_ageing(_t(spark, root))


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Loans per copy of every title in 2025."""
    return R.stock_turnover(_t(spark, root))


def circulation_history(spark: SparkSession, root: str) -> DataFrame:
    """Loans issued, returned, out and overdue on every day up to the end of 2025."""
    return N.circulation_history(_t(spark, root))


def reconcile_fines(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose stored fine, paid flag or payments disagree."""
    return C.reconcile_fines(_t(spark, root))


def trace_requests(spark: SparkSession, root: str) -> DataFrame:
    """The staff session each write request was made under, if any was live."""
    return H.trace_requests(_t(spark, root))


def merge_duplicate_borrowers(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Borrowers merged into an earlier record of theirs, with the loans carried over."""
    return W.merge_duplicate_borrowers(_t(spark, root), out_root or work_dir(spark, "merge_duplicate_borrowers"))


def quarantine_load(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The exports loaded under the schema's rules; lists the refused rows with the reason."""
    return AD.quarantine_load(_t(spark, root), out_root or work_dir(spark, "quarantine_load"))
