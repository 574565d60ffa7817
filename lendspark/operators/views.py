"""The reporting views: catalog, circulation, borrower and fine rollups, dashboard figures.

Every operator takes the ``Tables`` bundle (and a clock where the result depends on the day) and
returns a lazy DataFrame. Loans are always counted once per issue_id and statuses are compared trimmed
and lower-cased. Ledger rows are aggregated by their key before any join to the (smaller) dimension
tables, so the big shuffles carry narrow, pre-combined rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.rules import MONEY, TOTAL, as_date, is_open, late_fine
from lendspark.functions.settings import Policy, policy_of
from lendspark.functions.text import norm_enum, strip
from lendspark.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)

CATALOG_COLUMNS = ["book_id", "isbn", "title", "category_id", "category_name", "publisher_id", "publisher_name",
                   "edition", "publication_year", "total_copies", "available_copies", "copies_issued",
                   "shelf_location", "price", "status", "authors"]


def author_lists(t: Tables) -> DataFrame:
    """(book_id, authors): known author names joined by ', ', ordered ignoring case and accents, ties by id.

    Repeated links count once; links to unknown authors are dropped by the inner join.
    """
    links = t.book_authors.select("book_id", "author_id").dropDuplicates()
    named = links.join(t.authors.select("author_id", "author_name"), "author_id", "inner")
    return named.groupBy("book_id").agg(F.expr(
        "listagg(author_name, ', ') WITHIN GROUP "
        "(ORDER BY collate(author_name, 'UNICODE_CI_AI'), author_id)").alias("authors"))


def book_catalog(t: Tables) -> DataFrame:
    """Each book with known category and publisher, copies lent out and its ordered author names."""
    cats = t.categories.select("category_id", "category_name")
    pubs = t.publishers.select("publisher_id", "publisher_name")
    return (t.books.join(cats, "category_id", "inner").join(pubs, "publisher_id", "inner")
            .join(author_lists(t), "book_id", "left")
            .withColumn("copies_issued", F.col("total_copies") - F.col("available_copies"))
            .select(*CATALOG_COLUMNS))


def available_books(t: Tables) -> DataFrame:
    """Catalog rows of active titles with at least one free copy."""
    return book_catalog(t).filter((norm_enum(F.col("status")) == "active") & (F.col("available_copies") > 0))


def _book_cols(t: Tables, *cols: str) -> DataFrame:
    return t.books.select("book_id", *cols)


def _student_cols(t: Tables, *cols: str) -> DataFrame:
    return t.students.select("student_id", *[F.col(c) if c != "student_name" else F.col("full_name").alias(c)
                                             for c in cols])


def currently_issued(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open loans (issued or overdue) with book and borrower; days past due, negative before the due date."""
    day = as_date(as_of)
    loans = t.loans(is_open(F.col("status")))
    return (loans.join(_book_cols(t, "title", "isbn"), "book_id", "inner")
            .join(_student_cols(t, "roll_number", "student_name"), "student_id", "inner")
            .select("issue_id", "book_id", "title", "isbn", "student_id", "roll_number", "student_name",
                    "issue_date", "due_date", F.datediff(F.lit(day), F.col("due_date")).alias("days_overdue"),
                    "status"))


def overdue_books(t: Tables, as_of=DEFAULT_AS_OF, policy: Policy | None = None) -> DataFrame:
    """Open loans due strictly before ``as_of``: who holds them, their phone, and the fine owed today.

    The due-date predicate is applied to the raw ledger so it reaches the Parquet scan; the fine is an
    inlined column expression with the policy folded in as constants.
    """
    day = as_date(as_of)
    p = policy or policy_of(t.settings)
    loans = t.loans(F.col("due_date") < F.lit(day), is_open(F.col("status")))
    days = F.datediff(F.lit(day), F.col("due_date"))
    return (loans.join(_book_cols(t, "title", "isbn"), "book_id", "inner")
            .join(_student_cols(t, "roll_number", "student_name", "phone"), "student_id", "inner")
            .select("issue_id", "title", "isbn", "roll_number", "student_name", "phone", "issue_date", "due_date",
                    days.alias("days_overdue"),
                    late_fine(F.col("due_date"), F.lit(day), p.fine_per_day, p.max_fine_per_book)
                    .alias("estimated_fine")))


def loan_popularity(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per book with loans: times lent, loans stored exactly as issued, and exact mean days held."""
    day = as_date(as_of)
    held = F.datediff(F.coalesce(F.col("return_date"), F.lit(day)), F.col("issue_date"))
    per_book = (t.ledger.groupBy("book_id")
                .agg(F.count(F.lit(1)).alias("times_borrowed"),
                     F.count_if(F.col("status") == "issued").alias("currently_out"),
                     F.sum(held.cast("decimal(20,0)")).alias("_held")))
    mean = F.round(F.col("_held") / F.col("times_borrowed"), 1).cast("decimal(10,1)")
    return per_book.withColumn("avg_days_held", mean).drop("_held")


def most_borrowed_books(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Popularity per title with a known category, most lent first."""
    cats = t.categories.select("category_id", "category_name")
    return (loan_popularity(t, as_of)
            .join(_book_cols(t, "title", "isbn", "category_id"), "book_id", "inner")
            .join(cats, "category_id", "inner")
            .select("book_id", "title", "isbn", "category_name", "times_borrowed", "currently_out", "avg_days_held"))


def student_borrow_history(t: Tables) -> DataFrame:
    """Every loan with its borrower and book, including the fine fields."""
    return (t.ledger.join(_student_cols(t, "roll_number", "student_name"), "student_id", "inner")
            .join(_book_cols(t, "title", "isbn"), "book_id", "inner")
            .select("student_id", "roll_number", "student_name", "issue_id", "title", "isbn", "issue_date",
                    "due_date", "return_date", "status", "fine_amount", "fine_paid"))


def student_measures(t: Tables, as_of=DEFAULT_AS_OF, students: DataFrame | None = None) -> DataFrame:
    """Per student with loans: loans ever, open, overdue (stored, or issued and past due), fines charged / flagged paid.

    ``students`` (a frame with student_id) limits the aggregation to those borrowers' loans.
    """
    day = as_date(as_of)
    st = F.col("status")
    overdue = (st == "overdue") | ((st == "issued") & (F.col("due_date") < F.lit(day)))
    loans = t.ledger
    if students is not None:
        loans = loans.join(students.select("student_id").distinct(), "student_id", "left_semi")
    return (loans.groupBy("student_id")
            .agg(F.count(F.lit(1)).alias("total_books_borrowed"),
                 F.count_if(is_open(st)).alias("books_currently_held"),
                 F.count_if(overdue).alias("overdue_count"),
                 F.sum("fine_amount").cast(TOTAL).alias("total_fine_charged"),
                 F.sum(F.when(F.col("fine_paid"), F.col("fine_amount"))).cast(TOTAL).alias("_paid")))


def _with_measures(students: DataFrame, measures: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(TOTAL)
    return (students.join(measures, "student_id", "left")
            .withColumn("total_books_borrowed", F.coalesce("total_books_borrowed", F.lit(0)).cast("long"))
            .withColumn("total_fine_charged", F.coalesce("total_fine_charged", zero))
            .withColumn("total_fine_paid", F.coalesce("_paid", zero))
            .drop("_paid"))


def student_summary(t: Tables, as_of=DEFAULT_AS_OF, students: DataFrame | None = None) -> DataFrame:
    """Every student with loan and fine measures; held and overdue counts stay NULL for students without loans.

    ``students`` (rows of the students table) limits the summary, and the ledger work, to those borrowers.
    """
    rows = t.students if students is None else students
    base = rows.select("student_id", "roll_number", "full_name", "department", "status")
    return _with_measures(base, student_measures(t, as_of, students)).select(
        "student_id", "roll_number", "full_name", "department", "status", "total_books_borrowed",
        "books_currently_held", "overdue_count", "total_fine_charged", "total_fine_paid")


def payments_per_loan(t: Tables) -> DataFrame:
    """(issue_id, amount_paid): the sum of a loan's distinct instalments."""
    return t.payments.groupBy("issue_id").agg(F.sum("amount_paid").cast(TOTAL).alias("amount_paid"))


def fine_report(t: Tables) -> DataFrame:
    """Fined loans with the instalments actually paid and the balance still due (negative when overpaid)."""
    fined = t.loans(F.col("fine_amount") > 0)
    return (fined.join(payments_per_loan(t), "issue_id", "left")
            .withColumn("amount_paid", F.coalesce("amount_paid", F.lit(0).cast(TOTAL)))
            .withColumn("balance_due", (F.col("fine_amount") - F.col("amount_paid")).cast(TOTAL))
            .join(_student_cols(t, "roll_number", "student_name"), "student_id", "inner")
            .join(_book_cols(t, "title"), "book_id", "inner")
            .select("issue_id", "roll_number", "student_name", "title", "due_date", "return_date", "fine_amount",
                    "amount_paid", "balance_due", "fine_paid"))


def dashboard_stats(t: Tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of headline figures; zeros on empty input.

    Three global aggregates, one scan per table. Each is exactly one row, so combining them pairs three
    single rows.
    """
    day = as_date(as_of)
    z = F.lit(0)
    books = t.books.agg(F.count(F.lit(1)).alias("total_books"),
                        F.coalesce(F.sum("available_copies"), z).cast("long").alias("available_books"),
                        F.coalesce(F.sum(F.col("total_copies") - F.col("available_copies")), z).cast("long")
                        .alias("issued_books"))
    st = F.col("status")
    loans = t.ledger.agg(
        F.count_if(st == "returned").alias("returned_books"),
        F.count_if(is_open(st) & (F.col("due_date") < F.lit(day))).alias("late_returns"),
        F.coalesce(F.sum(F.when(F.col("fine_paid"), F.col("fine_amount"))), z).cast(TOTAL).alias("fine_collected"),
        F.coalesce(F.sum(F.when(~F.col("fine_paid"), F.col("fine_amount"))), z).cast(TOTAL).alias("fine_pending"))
    students = t.students.agg(F.count_if(norm_enum(F.col("status")) == "active").alias("total_students"))
    return (books.crossJoin(loans).crossJoin(students)
            .select("total_books", "available_books", "issued_books", "returned_books", "total_students",
                    "late_returns", "fine_collected", "fine_pending"))


def overdue_by_department(t: Tables, as_of=DEFAULT_AS_OF, policy: Policy | None = None) -> DataFrame:
    """Overdue loans and their estimated fines per (department, semester) of the borrower.

    The same loans as the overdue list (open, due before ``as_of``, known book and borrower), rolled up
    so reminders can target where lateness concentrates; departments are compared trimmed and
    upper-cased. Largest estimated total first.
    """
    day = as_date(as_of)
    p = policy or policy_of(t.settings)
    loans = (t.loans(F.col("due_date") < F.lit(day), is_open(F.col("status")))
             .join(t.books.select("book_id"), "book_id", "left_semi"))
    students = t.students.select("student_id", F.upper(strip(F.col("department"))).alias("department"), "semester")
    fine = late_fine(F.col("due_date"), F.lit(day), p.fine_per_day, p.max_fine_per_book)
    return (loans.join(students, "student_id", "inner").withColumn("fine", fine)
            .groupBy("department", "semester")
            .agg(F.count(F.lit(1)).alias("overdue_loans"), F.countDistinct("student_id").alias("borrowers"),
                 F.sum("fine").cast(TOTAL).alias("estimated_fines"))
            .orderBy(F.col("estimated_fines").desc(), F.col("department").asc_nulls_first(),
                     F.col("semester").asc_nulls_first()))
