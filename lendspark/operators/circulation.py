"""Circulation: loan-state rules, stock movements and ordered batch processing of desk requests.

Batch operators take a batch of requests with a unique order column ``seq`` and return the same
outcomes as applying the requests one at a time in seq order, computed set-wise:

* returns have a closed form (a return is accepted when its rank among the book's first-time returns
  fits the book's headroom);
* issues and payments are settled in rounds (``settle_rounds``): a round accepts every undecided request
  that fits even if all earlier undecided ones were accepted, and rejects every one that does not fit
  even on the accepted ones alone. The earliest undecided request always settles, so the loop ends; each
  round's state is checkpointed to the shared checkpoint folder so lineage stays short and a lost
  executor recomputes one round at most.

Per-key running sums use the bucketed prefix sums of ``lendspark.functions.sequence`` so a hot title or
loan is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.rules import MONEY, TOTAL, as_date, is_open, late_fine, utc_date
from lendspark.functions.sequence import assign_ids, row_ranks, running_sums
from lendspark.functions.settings import Policy, policy_of
from lendspark.functions.text import norm_enum
from lendspark.session import cut_lineage, work_dir, write_and_read
from lendspark.sources.tables import Tables

DESK_AS_OF = dt.date(2026, 2, 1)
LEDGER_AS_OF = dt.date(2026, 1, 1)
DEFAULT_ISSUE_DAYS = 14
MAX_ISSUE_DAYS = 90

ACC, REJ, UND = "A", "R", "U"


# ---------------------------------------------------------------------------------------------
# Rules over the ledger
# ---------------------------------------------------------------------------------------------

def late_fines(t: Tables, policy: Policy | None = None) -> DataFrame:
    """Every loan priced by the fine rule from its own dates (the stored fine is not consulted)."""
    p = policy or policy_of(t.settings)
    days = F.datediff(F.col("return_date"), F.col("due_date"))
    return t.ledger.select("issue_id", "due_date", "return_date", days.alias("days_late"),
                           late_fine(F.col("due_date"), F.col("return_date"), p.fine_per_day,
                                     p.max_fine_per_book).alias("late_fine"))


def reconcile_fines(t: Tables, policy: Policy | None = None) -> DataFrame:
    """Loans whose stored fine, paid flag or payments disagree with the fine rule and with each other.

    A fine counts as paid once payments reach it, so a returned loan without a fine is paid; one still out
    without a fine is not.
    """
    c, p = F.col, policy or policy_of(t.settings)
    paid = t.payments.groupBy("issue_id").agg(F.sum("amount_paid").alias("_paid"))
    loans = (t.ledger.join(paid, "issue_id", "left")
             .withColumn("expected_fine", late_fine(c("due_date"), c("return_date"), p.fine_per_day, p.max_fine_per_book))
             .withColumn("amount_paid", F.coalesce("_paid", F.lit(0)).cast(TOTAL))
             .withColumn("expected_paid", (c("amount_paid") >= c("fine_amount")) & ((c("status") == "returned") | (c("fine_amount") > 0))))
    flags = {"wrong_fine": c("fine_amount") != c("expected_fine"), "wrong_flag": c("fine_paid") != c("expected_paid"),
             "overpaid": (c("amount_paid") > 0) & (c("amount_paid") > c("fine_amount"))}
    return (loans.withColumns(flags).where("wrong_fine or wrong_flag or overpaid")
            .select("issue_id", "fine_amount", "expected_fine", "amount_paid", "fine_paid", "expected_paid", *flags))


def open_loans_per_student(t: Tables, students: DataFrame | None = None) -> DataFrame:
    """(student_id, open_loans) over students with at least one open loan.

    ``students`` (a frame with student_id) restricts the count to those borrowers, so a request batch
    reads only its own borrowers' loans out of the ledger.
    """
    loans = t.loans(is_open(F.col("status")))
    if students is not None:
        loans = loans.join(students.select("student_id").distinct(), "student_id", "left_semi")
    return loans.groupBy("student_id").agg(F.count(F.lit(1)).alias("open_loans"))


def active_loan_count(t: Tables) -> DataFrame:
    """Open loans (issued or overdue) per student in students, 0 when none."""
    return (t.students.select("student_id").join(open_loans_per_student(t), "student_id", "left")
            .select("student_id", F.coalesce("open_loans", F.lit(0)).cast("long").alias("active_loans")))


def book_is_available(t: Tables) -> DataFrame:
    """For each title asked for at the issue desk: is a copy free now (status ignored; unknown is false)."""
    ids = t.requests.filter((F.col("route") == "issue") & F.col("book_id").isNotNull()).select("book_id").distinct()
    return (ids.join(t.books.select("book_id", "available_copies"), "book_id", "left")
            .select("book_id", F.coalesce(F.col("available_copies") > 0, F.lit(False)).alias("is_available")))


def flag_overdue(loans: DataFrame, as_of=LEDGER_AS_OF) -> DataFrame:
    """Mark unreturned ``issued`` loans due before ``as_of`` as ``overdue``; idempotent."""
    day = as_date(as_of)
    flip = (F.col("status") == "issued") & F.col("return_date").isNull() & (F.col("due_date") < F.lit(day))
    return loans.withColumn("status", F.when(flip, F.lit("overdue")).otherwise(F.col("status")))


def flag_overdue_report(t: Tables, as_of=LEDGER_AS_OF) -> DataFrame:
    """(issue_id, status_before, status_after) for every loan."""
    before = t.ledger.select("issue_id", "status", "return_date", "due_date")
    return flag_overdue(before.withColumn("status_before", F.col("status")), as_of).select(
        "issue_id", "status_before", F.col("status").alias("status_after"))


def reconcile_stock(t: Tables) -> DataFrame:
    """Books whose free copies break free = total - open loans, with the part lost loans explain."""
    st = F.col("status")
    per_book = (t.loans(st.isin("issued", "overdue", "lost")).groupBy("book_id")
                .agg(F.count_if(is_open(st)).alias("open_loans"), F.count_if(st == "lost").alias("lost_loans")))
    drift = F.col("total_copies") - F.col("open_loans") - F.col("available_copies")
    return (t.books.select("book_id", "total_copies", "available_copies").join(per_book, "book_id", "left")
            .withColumn("open_loans", F.coalesce("open_loans", F.lit(0)).cast("long"))
            .withColumn("lost_loans", F.coalesce("lost_loans", F.lit(0)).cast("long"))
            .withColumn("drift", drift.cast("long"))
            .filter(F.col("drift") != 0)
            .withColumn("explained_by_lost",
                        F.when(F.col("drift") > 0, F.least("drift", "lost_loans")).otherwise(F.lit(0)).cast("long"))
            .select("book_id", "total_copies", "available_copies", "open_loans", "lost_loans", "drift",
                    "explained_by_lost"))


def guard_loan_inserts(t: Tables) -> DataFrame:
    """Screen bulk-loaded open or lost loans, in issue_id order, against shelves that start full.

    A loan is OK when its rank among the book's loans is within total_copies (refused loans take no
    copy, and once a book runs out every later loan of it is refused).
    """
    loaded = t.loans(F.col("status").isin("issued", "overdue", "lost")).select("issue_id", "book_id")
    ranked = row_ranks(loaded, ["book_id"], "issue_id", "k")
    outcome = (F.when(F.col("total_copies").isNull(), F.lit("BOOK_NOT_FOUND"))
               .when(F.col("k") > F.col("total_copies"), F.lit("NO_COPIES")).otherwise(F.lit("OK")))
    return (ranked.join(t.books.select("book_id", "total_copies"), "book_id", "left")
            .select("issue_id", "book_id", outcome.alias("outcome")))


def stock_after_issues(t: Tables, since=dt.date(2025, 12, 1)) -> DataFrame:
    """Free copies after the insert rule: one copy per loan inserted on or after ``since``, whatever its status."""
    inserted = (t.loans(F.col("issue_date") >= F.lit(as_date(since))).groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("inserted")))
    return (t.books.select("book_id", F.col("available_copies").alias("available_before"))
            .join(inserted, "book_id", "left")
            .withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("long"))
            .withColumn("available_after", (F.col("available_before") - F.col("inserted")).cast("long")))


def stock_after_returns(t: Tables) -> DataFrame:
    """Free copies after the return rule: one copy back per requested loan not yet returned."""
    asked = t.requests.filter((F.col("route") == "return") & F.col("issue_id").isNotNull()).select("issue_id").distinct()
    moving = t.ledger.filter(F.col("status") != "returned").select("issue_id", "book_id").join(asked, "issue_id", "left_semi")
    per_book = moving.groupBy("book_id").agg(F.count(F.lit(1)).alias("returned"))
    return (per_book.join(t.books.select("book_id", "available_copies", "total_copies"), "book_id", "inner")
            .select("book_id", "returned", F.col("available_copies").alias("available_before"),
                    (F.col("available_copies") + F.col("returned")).cast("long").alias("available_after"),
                    (F.col("available_copies") + F.col("returned") > F.col("total_copies")).alias("overflow")))


def first_return_records(t: Tables) -> DataFrame:
    """For each loan named by return requests: the earliest request's date (UTC) and admin."""
    req = t.requests.filter((F.col("route") == "return") & F.col("issue_id").isNotNull())
    first = req.groupBy("issue_id").agg(F.min_by(F.struct("received_at", "admin_id"), F.col("seq")).alias("r"))
    return first.select("issue_id", utc_date(F.col("r.received_at")).alias("return_date"),
                        F.col("r.admin_id").alias("admin_id"))


def backfill_returns(t: Tables, records: DataFrame | None = None, policy: Policy | None = None) -> DataFrame:
    """Close open or lost loans at their recorded historical dates and price each fine; fine_paid untouched."""
    p = policy or policy_of(t.settings)
    rec = records if records is not None else first_return_records(t)
    closing = t.loans(F.col("status").isin("issued", "overdue", "lost")).select("issue_id", "due_date", "fine_paid")
    return (closing.join(rec, "issue_id", "inner")
            .select("issue_id", "return_date",
                    late_fine(F.col("due_date"), F.col("return_date"), p.fine_per_day, p.max_fine_per_book)
                    .alias("fine_amount"),
                    "fine_paid", F.lit("returned").alias("status"), F.col("admin_id").alias("returned_to")))


def settle_fines(t: Tables, fraction=Decimal("0.4")) -> DataFrame:
    """Set-based settlement of fined, unpaid, never-paid returned loans by issue_id mod 10.

    0-5 pay in full and are flagged paid, 6-7 pay ``fraction`` of the fine (rounded half away from zero to
    cents), 8-9 pay nothing and are not listed.
    """
    cand = (t.loans((F.col("status") == "returned") & (F.col("fine_amount") > 0) & ~F.col("fine_paid"))
            .join(t.payments.select("issue_id"), "issue_id", "left_anti"))
    bucket = F.pmod(F.col("issue_id"), F.lit(10))
    kind = F.when(bucket <= 5, F.lit("full")).when(bucket <= 7, F.lit("partial"))
    part = F.round(F.col("fine_amount") * F.lit(fraction).cast("decimal(4,3)"), 2)
    return (cand.withColumn("settlement", kind).filter(F.col("settlement").isNotNull())
            .select("issue_id", "settlement",
                    F.when(F.col("settlement") == "full", F.col("fine_amount")).otherwise(part).cast(MONEY)
                    .alias("amount_paid"),
                    F.col("returned_to").alias("collected_by"),
                    (F.col("settlement") == "full").alias("fine_paid_after")))


# ---------------------------------------------------------------------------------------------
# Ordered batches
# ---------------------------------------------------------------------------------------------

def settle_rounds(df: DataFrame, step) -> DataFrame:
    """Apply ``step`` until no row has state UND; each round is checkpointed.

    ``step`` maps a DataFrame with a ``state`` column to the next one and must settle at least the
    earliest undecided row, which guarantees termination.
    """
    cur = cut_lineage(df)
    while cur.filter(F.col("state") == UND).limit(1).count() > 0:
        cur = cut_lineage(step(cur))
    return cur


def requests_of(t: Tables, route: str, *cols: str) -> DataFrame:
    return t.requests.filter(F.col("route") == route).select("seq", "admin_id", "received_at", *cols)


def ledger_max_id(t: Tables) -> int:
    r = t.book_issues.agg(F.max("issue_id")).first()[0]
    return int(r or 0)


@dataclass
class IssueResult:
    outcomes: DataFrame      # seq, book_id, student_id, outcome, issue_id, due_date
    new_loans: DataFrame     # rows to append to book_issues
    stock_moves: DataFrame   # seq, book_id, available_before, available_after


def issue_books(t: Tables, as_of=DESK_AS_OF, policy: Policy | None = None,
                requests: DataFrame | None = None) -> IssueResult:
    """Issue-desk requests as if one at a time in seq order.

    First failing check wins: issue_days (NULL means 14) outside 1-90 INVALID_REQUEST; unknown book or no
    free copy NO_COPIES; STUDENT_NOT_FOUND; STUDENT_NOT_ACTIVE; open loans at the limit LOAN_LIMIT; else OK.
    Only accepted requests use a copy and a borrower slot.
    """
    day = as_date(as_of)
    p = policy or policy_of(t.settings)
    limit = int(p.max_books_per_student)
    req = requests if requests is not None else requests_of(t, "issue", "book_id", "student_id", "issue_days")
    days = F.coalesce(F.col("issue_days"), F.lit(DEFAULT_ISSUE_DAYS))
    base = (req.withColumn("days", days)
            .join(t.books.select("book_id", F.col("available_copies").alias("free0")), "book_id", "left")
            .join(t.students.select("student_id", norm_enum(F.col("status")).alias("st_status")), "student_id", "left")
            .join(open_loans_per_student(t, req).withColumnRenamed("open_loans", "open0"), "student_id", "left")
            .withColumn("open0", F.coalesce("open0", F.lit(0)))
            .withColumn("valid_days", F.col("days").between(1, MAX_ISSUE_DAYS))
            .withColumn("candidate", F.col("valid_days") & F.col("free0").isNotNull()
                        & (F.coalesce(F.col("st_status"), F.lit("")) == "active")))

    cand = base.filter("candidate").select("seq", "book_id", "student_id", "free0", "open0", F.lit(UND).alias("state"))

    def step(df: DataFrame) -> DataFrame:
        acc = (F.col("state") == ACC).cast("int")
        und = (F.col("state") == UND).cast("int")
        df = running_sums(df, ["book_id"], "seq", {"a_b": acc, "u_b": und})
        df = running_sums(df, ["student_id"], "seq", {"a_s": acc, "u_s": und})
        no_room = (F.col("free0") - F.col("a_b") <= 0) | (F.col("open0") + F.col("a_s") >= limit)
        room_anyway = ((F.col("free0") - F.col("a_b") - F.col("u_b") > 0)
                       & (F.col("open0") + F.col("a_s") + F.col("u_s") < limit))
        nxt = (F.when(F.col("state") != UND, F.col("state")).when(no_room, F.lit(REJ))
               .when(room_anyway, F.lit(ACC)).otherwise(F.lit(UND)))
        return df.withColumn("state", nxt).drop("a_b", "u_b", "a_s", "u_s")

    settled = settle_rounds(cand, step).select("seq", "state")
    full = base.join(settled, "seq", "left")
    ok = (F.col("state") == ACC).cast("int")
    full = running_sums(full, ["book_id"], "seq", {"a_b": ok})
    full = running_sums(full, ["student_id"], "seq", {"a_s": ok})
    outcome = (F.when(~F.col("valid_days"), F.lit("INVALID_REQUEST"))
               .when(F.col("free0").isNull() | (F.col("free0") - F.col("a_b") <= 0), F.lit("NO_COPIES"))
               .when(F.col("st_status").isNull(), F.lit("STUDENT_NOT_FOUND"))
               .when(F.col("st_status") != "active", F.lit("STUDENT_NOT_ACTIVE"))
               .when(F.col("open0") + F.col("a_s") >= limit, F.lit("LOAN_LIMIT"))
               .otherwise(F.lit("OK")))
    decided = cut_lineage(full.withColumn("outcome", outcome))
    accepted = assign_ids(decided.filter(F.col("outcome") == "OK").select("seq", "days"), "seq",
                          ledger_max_id(t), "issue_id")
    accepted = accepted.withColumn("due_date", F.date_add(F.lit(day), F.col("days"))).drop("days")
    outcomes = (decided.join(accepted, "seq", "left")
                .select("seq", "book_id", "student_id", "outcome", "issue_id", "due_date"))
    oks = decided.filter(F.col("outcome") == "OK").join(accepted, "seq", "inner")
    new_loans = oks.select(
        "issue_id", "book_id", "student_id", F.lit(day).alias("issue_date"), "due_date",
        F.lit(None).cast("date").alias("return_date"), F.lit(0).cast(MONEY).alias("fine_amount"),
        F.lit(False).alias("fine_paid"), F.lit("issued").alias("status"), F.col("admin_id").alias("issued_by"),
        F.lit(None).cast("long").alias("returned_to"), F.lit(None).cast("string").alias("remarks"))
    moves = oks.select("seq", "book_id", (F.col("free0") - F.col("a_b")).alias("available_before"),
                       (F.col("free0") - F.col("a_b") - 1).alias("available_after"))
    return IssueResult(outcomes, new_loans, moves)


@dataclass
class ReturnResult:
    outcomes: DataFrame      # seq, issue_id, outcome, fine_amount, fine_paid
    closed: DataFrame        # issue_id, return_date, fine_amount, fine_paid, status, returned_to
    stock_moves: DataFrame   # seq, book_id, available_before, available_after


def return_books(t: Tables, as_of=DESK_AS_OF, policy: Policy | None = None,
                 requests: DataFrame | None = None) -> ReturnResult:
    """Return requests as if one at a time in seq order.

    LOAN_NOT_FOUND, ALREADY_RETURNED (stored, or by an earlier accepted request), STOCK_OVERFLOW (the copy
    would push free copies above the total), else OK. Only a loan's first request can succeed; the k-th
    first-time return of a book succeeds exactly when k <= total - available (unknown books: always).
    """
    day = as_date(as_of)
    p = policy or policy_of(t.settings)
    req = requests if requests is not None else requests_of(t, "return", "issue_id")
    named = req.select("issue_id").filter(F.col("issue_id").isNotNull()).distinct()
    loans = (t.ledger.join(named, "issue_id", "left_semi")
             .select("issue_id", "book_id", "due_date", F.col("status").alias("loan_status")))
    base = (req.join(loans, "issue_id", "left")
            .join(t.books.select("book_id", "total_copies", "available_copies"), "book_id", "left"))
    live = F.col("loan_status").isNotNull() & (F.col("loan_status") != "returned")
    first = base.filter(live).groupBy("issue_id").agg(F.min("seq").alias("first_seq"))
    # Rank of each loan's first request among the first requests for the same book.
    cand = first.join(loans.select("issue_id", "book_id"), "issue_id", "inner")
    loan_k = row_ranks(cand, ["book_id"], "first_seq", "loan_k").select("issue_id", "loan_k")
    withk = base.join(first, "issue_id", "left").join(loan_k, "issue_id", "left")
    headroom = F.col("total_copies") - F.col("available_copies")
    first_ok = F.col("total_copies").isNull() | (F.col("loan_k") <= headroom)
    outcome = (F.when(F.col("issue_id").isNull() | F.col("loan_status").isNull(), F.lit("LOAN_NOT_FOUND"))
               .when(F.col("loan_status") == "returned", F.lit("ALREADY_RETURNED"))
               .when((F.col("seq") > F.col("first_seq")) & first_ok, F.lit("ALREADY_RETURNED"))
               .when(~first_ok, F.lit("STOCK_OVERFLOW"))
               .otherwise(F.lit("OK")))
    fine = late_fine(F.col("due_date"), F.lit(day), p.fine_per_day, p.max_fine_per_book)
    # Stored, so that the outcomes, loans and stock moves don't each decide the batch again.
    decided = write_and_read(withk.withColumn("outcome", outcome), work_dir(t.spark, "returns"))
    is_ok = F.col("outcome") == "OK"
    outcomes = decided.select("seq", "issue_id", "outcome", F.when(is_ok, fine).alias("fine_amount"),
                              F.when(is_ok, fine == 0).alias("fine_paid"))
    oks = decided.filter(is_ok)
    closed = oks.select("issue_id", F.lit(day).alias("return_date"), fine.alias("fine_amount"),
                        (fine == 0).alias("fine_paid"), F.lit("returned").alias("status"),
                        F.col("admin_id").alias("returned_to"))
    moves = (oks.filter(F.col("total_copies").isNotNull())
             .select("seq", "book_id", (F.col("available_copies") + F.col("loan_k") - 1).alias("available_before"),
                     (F.col("available_copies") + F.col("loan_k")).alias("available_after")))
    return ReturnResult(outcomes, closed, moves)


@dataclass
class PaymentResult:
    outcomes: DataFrame      # seq, issue_id, amount, outcome, balance_after, settled
    new_payments: DataFrame  # rows to append to fine_payments
    settled_loans: DataFrame  # issue_id of loans now flagged paid


def loan_balances(t: Tables, loans: DataFrame | None = None, *columns: str) -> DataFrame:
    """(issue_id, balance0): fine minus the loan's distinct existing instalments; also the named ``columns`` of the loan.

    ``loans`` (a frame with issue_id) restricts the result to those loans, so a payment batch reads only
    the ledger rows and instalments of the loans it names.
    """
    ledger, payments = t.ledger, t.payments
    if loans is not None:
        named = loans.select("issue_id").filter(F.col("issue_id").isNotNull()).distinct()
        ledger = ledger.join(named, "issue_id", "left_semi")
        payments = payments.join(named, "issue_id", "left_semi")
    paid = payments.groupBy("issue_id").agg(F.sum("amount_paid").alias("paid"))
    return (ledger.join(paid, "issue_id", "left")
            .select("issue_id", *columns, (F.col("fine_amount") - F.coalesce("paid", F.lit(0))).cast(TOTAL).alias("balance0")))


def pay_fines(t: Tables, now: dt.datetime | None = None, requests: DataFrame | None = None) -> PaymentResult:
    """Fine payments in seq order against each loan's running balance.

    LOAN_NOT_FOUND, NON_POSITIVE, EXCEEDS_BALANCE (amount above the balance left by earlier accepted
    payments), else OK. A fold per loan, settled in rounds so a loan with many requests is not one task.
    """
    req = requests if requests is not None else requests_of(t, "pay_fine", "issue_id", "amount")
    base = req.join(loan_balances(t, req), "issue_id", "left")
    found = F.col("issue_id").isNotNull() & F.col("balance0").isNotNull()
    positive = F.coalesce(F.col("amount") > 0, F.lit(False))
    cand = base.filter(found & positive).select("seq", "issue_id", "amount", "balance0", F.lit(UND).alias("state"))

    def step(df: DataFrame) -> DataFrame:
        acc = F.when(F.col("state") == ACC, F.col("amount")).otherwise(F.lit(0)).cast(TOTAL)
        und = F.when(F.col("state") == UND, F.col("amount")).otherwise(F.lit(0)).cast(TOTAL)
        df = running_sums(df, ["issue_id"], "seq", {"a": acc, "u": und})
        nxt = (F.when(F.col("state") != UND, F.col("state"))
               .when(F.col("amount") > F.col("balance0") - F.col("a"), F.lit(REJ))
               .when(F.col("amount") <= F.col("balance0") - F.col("a") - F.col("u"), F.lit(ACC))
               .otherwise(F.lit(UND)))
        return df.withColumn("state", nxt).drop("a", "u")

    settled = settle_rounds(cand, step).select("seq", "state")
    full = base.join(settled, "seq", "left")
    accepted_amt = F.when(F.col("state") == ACC, F.col("amount")).otherwise(F.lit(0)).cast(TOTAL)
    full = running_sums(full.withColumn("_k", F.coalesce("issue_id", F.lit(-1))), ["_k"], "seq", {"a": accepted_amt})
    outcome = (F.when(~found, F.lit("LOAN_NOT_FOUND")).when(~positive, F.lit("NON_POSITIVE"))
               .when(F.col("state") == REJ, F.lit("EXCEEDS_BALANCE")).otherwise(F.lit("OK")))
    before = (F.col("balance0") - F.col("a")).cast(TOTAL)
    after = F.when(F.col("outcome") == "OK", before - F.col("amount")).otherwise(before).cast(TOTAL)
    decided = cut_lineage(full.withColumn("outcome", outcome).withColumn(
        "balance_after", F.when(found, after)).withColumn(
        "settled", (F.col("outcome") == "OK") & (F.col("balance_after") <= 0)))
    outcomes = decided.select("seq", "issue_id", "amount", "outcome", "balance_after", "settled")
    oks = decided.filter(F.col("outcome") == "OK")
    max_pid = int(t.fine_payments.agg(F.max("payment_id")).first()[0] or 0)
    paid_at = F.lit(now).cast("timestamp_ntz") if now is not None else F.col("received_at").cast("timestamp_ntz")
    if now is None and "received_at" not in req.columns:
        paid_at = F.current_timestamp().cast("timestamp_ntz")
    cols = ["seq", "issue_id", "amount", "admin_id"] + (["received_at"] if "received_at" in req.columns else [])
    new_payments = assign_ids(oks.select(*cols), "seq", max_pid, "payment_id").select(
        "payment_id", "issue_id", F.col("amount").alias("amount_paid"), paid_at.alias("payment_date"),
        F.col("admin_id").alias("collected_by"))
    settled_loans = decided.filter("settled").select("issue_id").distinct()
    return PaymentResult(outcomes, new_payments, settled_loans)
