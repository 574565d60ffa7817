"""Paged reports, search, listings, dashboard side figures and export labels.

Paging follows one rule everywhere: rows are sorted by the caller's order with the row key as the last
tie-break, the page is cut with offset / limit (a bounded top-k per task), and four metadata columns
(page, page_size, total_rows, total_pages) come from a separate count of the whole listing. A page past
the end is empty; ``page_metadata`` exposes the one-row metadata on its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.labels import day_label, rupees
from lendspark.functions.rules import TOTAL, as_date, is_open
from lendspark.functions.text import ci, keyword_match, norm_enum
from lendspark.operators import views as V
from lendspark.sources.tables import Tables

MAX_PAGE_SIZE = 100


def check_page(page: int, page_size: int) -> None:
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(page_size, int) or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be an integer in 1-{MAX_PAGE_SIZE}, got {page_size!r}")


def page_metadata(listing: DataFrame, page: int = 1, page_size: int = 10) -> DataFrame:
    """One row: page, page_size, total_rows, total_pages = max(1, ceil(total_rows / page_size))."""
    check_page(page, page_size)
    n = listing.agg(F.count(F.lit(1)).alias("total_rows"))
    pages = F.greatest(F.lit(1), F.ceil(F.col("total_rows") / F.lit(page_size))).cast("int")
    return n.select(F.lit(page).cast("int").alias("page"), F.lit(page_size).cast("int").alias("page_size"),
                    "total_rows", pages.alias("total_pages"))


def paginate(listing: DataFrame, order: list[Column], page: int = 1, page_size: int = 10,
             counted: DataFrame | None = None) -> DataFrame:
    """The rows of one page of ``listing`` in ``order``, with the page metadata on every row.

    ``counted`` is the listing whose size is reported (defaults to ``listing``).
    """
    check_page(page, page_size)
    rows = listing.orderBy(*order).offset((page - 1) * page_size).limit(page_size)
    # The metadata side is one row (a global count), so the pairing adds four columns, no rows.
    return rows.crossJoin(page_metadata(counted if counted is not None else listing, page, page_size))


def total_pages(total_rows: int, page_size: int) -> int:
    return max(1, math.ceil(total_rows / page_size))


def catalog_page(t: Tables, page: int = 1, page_size: int = 10) -> DataFrame:
    """A page of the catalog ordered by title (ignoring case, accents and trailing spaces), then book_id."""
    listing = V.book_catalog(t).select("book_id", "title")
    return paginate(listing, [ci(F.col("title")).asc_nulls_first(), F.col("book_id").asc()], page, page_size)


SEARCH_BOOK_SORTS = {"title", "price", "publication_year", "available_copies"}


def search_books(t: Tables, q: str | None = "atlas", category_id: int | None = None, sort_by: str = "title",
                 sort_dir: str = "asc", page: int = 1, page_size: int = 10) -> DataFrame:
    """Keyword search over title, ISBN and the joined author names, with optional category and caller's sort."""
    cat = V.book_catalog(t)
    if q:
        cat = cat.filter(keyword_match(F.col("title"), q) | keyword_match(F.col("isbn"), q)
                         | F.coalesce(keyword_match(F.col("authors"), q), F.lit(False)))
    if category_id is not None:
        cat = cat.filter(F.col("category_id") == F.lit(category_id))
    key = sort_by if sort_by in SEARCH_BOOK_SORTS else "title"
    col = ci(F.col("title")) if key == "title" else F.col(key)
    first = col.desc_nulls_last() if str(sort_dir).lower() == "desc" else col.asc_nulls_first()
    out = paginate(cat, [first, F.col("book_id").asc()], page, page_size)
    return out.select("book_id", "isbn", "title", "category_name", "publisher_name", "authors", "total_copies",
                      "available_copies", "price", "status", "page", "page_size", "total_rows", "total_pages")


def _requested_ids(t: Tables, routes: tuple[str, ...], col: str) -> DataFrame:
    return (t.requests.filter(F.col("route").isin(*routes) & F.col(col).isNotNull())
            .select(col).distinct())


def book_detail(t: Tables, routes: tuple[str, ...] = ("book_update", "book_delete")) -> DataFrame:
    """Catalog entry of each book named in update or delete requests; ``found`` false (values NULL) otherwise."""
    ids = _requested_ids(t, routes, "book_id")
    cat = V.book_catalog(t).select("book_id", "title", "isbn", "category_name", "publisher_name", "authors",
                                   "available_copies", "status", F.lit(True).alias("found"))
    return (ids.join(cat, "book_id", "left")
            .select("book_id", F.coalesce("found", F.lit(False)).alias("found"), "title", "isbn", "category_name",
                    "publisher_name", "authors", "available_copies", "status"))


STUDENT_SORTS = {"full_name", "roll_number", "department", "membership_date"}


def search_students(t: Tables, q: str | None = "ka", status: str | None = None, department: str | None = None,
                    sort_by: str = "full_name", sort_dir: str = "asc", as_of=V.DEFAULT_AS_OF, page: int = 1,
                    page_size: int = 10) -> DataFrame:
    """Borrower search on name or roll number with optional status and department equality, sorted and paged."""
    def same(c: str, v: str) -> Column:
        return F.lower(F.rtrim(F.col(c))) == F.lit(v.rstrip().lower())

    # Borrowers are matched first, so loans are aggregated only for the matches.
    matched = t.students
    if q:
        matched = matched.filter(keyword_match(F.col("full_name"), q) | keyword_match(F.col("roll_number"), q))
    if status:
        matched = matched.filter(same("status", status))
    if department:
        matched = matched.filter(same("department", department))
    rows = V.student_summary(t, as_of, matched).join(t.students.select("student_id", "membership_date"),
                                                     "student_id", "left")
    key = sort_by if sort_by in STUDENT_SORTS else "full_name"
    col = F.col(key) if key == "membership_date" else ci(F.col(key))
    first = col.desc_nulls_last() if str(sort_dir).lower() == "desc" else col.asc_nulls_first()
    out = paginate(rows, [first, F.col("student_id").asc()], page, page_size)
    return out.select("student_id", "roll_number", "full_name", "department", "status", "total_books_borrowed",
                      "books_currently_held", "overdue_count", "total_fine_charged", "total_fine_paid", "page",
                      "page_size", "total_rows", "total_pages")


def student_detail(t: Tables, as_of=V.DEFAULT_AS_OF,
                   routes: tuple[str, ...] = ("student_update", "student_delete")) -> DataFrame:
    """Full record plus loan and fine measures for each borrower named in update or delete requests."""
    ids = _requested_ids(t, routes, "student_id")
    cols = ["roll_number", "full_name", "email", "phone", "department", "semester", "address", "membership_date",
            "status"]
    asked = t.students.join(ids, "student_id", "left_semi")
    found = V._with_measures(asked.select("student_id", *cols), V.student_measures(t, as_of, ids))
    found = found.withColumn("found", F.lit(True))
    return (ids.join(found, "student_id", "left")
            .select("student_id", F.coalesce("found", F.lit(False)).alias("found"), *cols, "total_books_borrowed",
                    "books_currently_held", "overdue_count", "total_fine_charged", "total_fine_paid"))


def list_loans(t: Tables, status: str | None = "overdue", student_id: int | None = None,
               book_id: int | None = None, page: int = 1, page_size: int = 10) -> DataFrame:
    """Ledger listing on the stored status and ids, newest issue_id first.

    The page is cut from the matching loans before the joins, as totals count all matching loans; a
    loan on the page whose book or student is unknown is dropped from the page.
    """
    conds = []
    if status not in (None, ""):
        conds.append(F.col("status") == F.lit(norm_status(status)))
    if student_id is not None:
        conds.append(F.col("student_id") == F.lit(student_id))
    if book_id is not None:
        conds.append(F.col("book_id") == F.lit(book_id))
    matching = t.loans(*conds)
    page_rows = paginate(matching, [F.col("issue_id").desc()], page, page_size)
    return (page_rows.join(V._book_cols(t, "title", "isbn"), "book_id", "inner")
            .join(V._student_cols(t, "roll_number", "student_name"), "student_id", "inner")
            .select("issue_id", "book_id", "title", "isbn", "student_id", "roll_number", "student_name",
                    "issue_date", "due_date", "return_date", "fine_amount", "fine_paid", "status", "page",
                    "page_size", "total_rows", "total_pages").orderBy(F.col("issue_id").desc()))


def norm_status(s: str) -> str:
    return s.strip().lower()


def report_available(t: Tables, page: int = 1, page_size: int = 10) -> DataFrame:
    """Page of books on the shelf now (active, a free copy), by title."""
    out = paginate(V.available_books(t), [ci(F.col("title")).asc_nulls_first(), F.col("book_id").asc()],
                   page, page_size)
    return out.select("book_id", "title", "isbn", "category_name", "publisher_name", "available_copies",
                      "total_copies", "authors", "page", "page_size", "total_rows", "total_pages")


def report_borrowed(t: Tables, as_of=V.DEFAULT_AS_OF, page: int = 1, page_size: int = 10) -> DataFrame:
    """Page of loans currently out, soonest due first."""
    return paginate(V.currently_issued(t, as_of), [F.col("due_date").asc_nulls_first(), F.col("issue_id").asc()],
                    page, page_size)


def report_overdue(t: Tables, as_of=V.DEFAULT_AS_OF, page: int = 1, page_size: int = 10) -> DataFrame:
    """Page of overdue loans, longest overdue first, with the fine each would owe today."""
    return paginate(V.overdue_books(t, as_of), [F.col("days_overdue").desc(), F.col("issue_id").asc()],
                    page, page_size)


def report_top_borrowed(t: Tables, k: int = 10, as_of=V.DEFAULT_AS_OF) -> DataFrame:
    """The k (1-50) most-lent titles with a known category, ranked; ties by book_id."""
    if not isinstance(k, int) or not 1 <= k <= 50:
        raise ValueError(f"k must be in 1-50, got {k!r}")
    top = V.most_borrowed_books(t, as_of).orderBy(F.col("times_borrowed").desc(), F.col("book_id").asc()).limit(k)
    # At most k (<= 50) rows remain, so numbering them in one window is bounded.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("times_borrowed").desc(), F.col("book_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "book_id", "title", "isbn", "category_name",
                      "times_borrowed", "currently_out", "avg_days_held")


def report_student_history(t: Tables, student_id: int | None = None, page: int = 1, page_size: int = 10) -> DataFrame:
    """Page of loan history for one borrower or all, newest issue first."""
    rows = V.student_borrow_history(t)
    if student_id is not None:
        rows = rows.filter(F.col("student_id") == F.lit(student_id))
    return paginate(rows, [F.col("issue_date").desc_nulls_last(), F.col("issue_id").asc()], page, page_size)


def report_fines(t: Tables, unpaid_only: bool = False, page: int = 1, page_size: int = 10) -> DataFrame:
    """Page of fined loans by largest balance due; ``unpaid_only`` keeps balances above 0 whatever the flag."""
    rows = V.fine_report(t)
    if unpaid_only:
        rows = rows.filter(F.col("balance_due") > 0)
    return paginate(rows, [F.col("balance_due").desc(), F.col("issue_id").asc()], page, page_size)


def issues_trend(t: Tables, as_of=V.DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Loans issued per day from ``as_of - days`` on (no upper bound); empty days are absent."""
    start = F.date_sub(F.lit(as_date(as_of)), days)
    return (t.loans(F.col("issue_date") >= start).groupBy(F.col("issue_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("issued_count")).orderBy("day"))


def category_distribution(t: Tables) -> DataFrame:
    """Titles per category (any status), largest first; categories without books are absent."""
    counts = t.books.groupBy("category_id").agg(F.count(F.lit(1)).alias("book_count"))
    return (counts.join(t.categories.select("category_id", "category_name"), "category_id", "inner")
            .select("category_id", "category_name", "book_count")
            .orderBy(F.col("book_count").desc(), F.col("category_id").asc()))


def recent_activity(t: Tables, limit: int = 8) -> DataFrame:
    """Latest loans by the later of issue and return date, then issue_id, both descending.

    Only loans whose book and borrower exist count. The ledger is narrowed to these by their ids, copies are
    removed, and titles and names are looked up for the latest loans alone.
    """
    activity = F.greatest(F.col("issue_date"), F.col("return_date"))
    order = [activity.desc(), F.col("issue_id").desc()]
    latest = (t.book_issues.select("issue_id", "book_id", "student_id", "issue_date", "return_date", "status")
              .join(t.books.select("book_id"), "book_id", "left_semi")
              .join(t.students.select("student_id"), "student_id", "left_semi")
              .dropDuplicates(["issue_id"]).orderBy(*order).limit(limit))
    return (latest.join(V._book_cols(t, "title"), "book_id").join(V._student_cols(t, "student_name"), "student_id")
            .withColumn("status", norm_enum(F.col("status"))).orderBy(*order)
            .select("issue_id", "title", "student_name", "issue_date", "return_date", "status"))


LOOKUPS = {"categories": ("category_id", "category_name", "description"),
           "publishers": ("publisher_id", "publisher_name", None),
           "authors": ("author_id", "author_name", None)}


def list_lookups(t: Tables, kind: str = "categories") -> DataFrame:
    """Lookup values staff pick from, by name ignoring case, accents and trailing spaces, then id."""
    if kind not in LOOKUPS:
        raise ValueError(f"kind must be one of {sorted(LOOKUPS)}")
    idc, namec, descc = LOOKUPS[kind]
    df = t.table(kind)
    desc = F.col(descc) if descc else F.lit(None).cast("string")
    return (df.select(F.col(idc).alias("id"), F.col(namec).alias("name"), desc.alias("description"))
            .orderBy(ci(F.col("name")).asc_nulls_first(), F.col("id").asc()))


def student_fine_balance(t: Tables) -> DataFrame:
    """Per student: fines charged, fines flagged paid, and the difference (part-paid fines count as owed)."""
    per = (t.ledger.groupBy("student_id")
           .agg(F.sum("fine_amount").alias("c"), F.sum(F.when(F.col("fine_paid"), F.col("fine_amount"))).alias("p")))
    zero = F.lit(0).cast(TOTAL)
    return (t.students.select("student_id").join(per, "student_id", "left")
            .select("student_id", F.coalesce(F.col("c").cast(TOTAL), zero).alias("total_fine_charged"),
                    F.coalesce(F.col("p").cast(TOTAL), zero).alias("total_fine_paid"))
            .withColumn("fine_balance", (F.col("total_fine_charged") - F.col("total_fine_paid")).cast(TOTAL)))


def fines_ageing(t: Tables, as_of: str = "2026-01-01") -> DataFrame:
    """Fine balances still owed, by days since the book came back.

    One row for each of the five buckets, with zeros when empty. Only balances above 0 count; a loan without
    a return date is ``unknown``, and one returned after ``as_of`` is in the first bucket.
    """
    paid = t.payments.groupBy("issue_id").agg(F.sum("amount_paid").alias("paid"))
    owed = (t.ledger.select("issue_id", "student_id", "return_date", "fine_amount").join(paid, "issue_id", "left")
            .withColumn("balance", F.col("fine_amount") - F.coalesce("paid", F.lit(0))).where("balance > 0"))
    age = F.datediff(F.lit(as_of).cast("date"), "return_date")
    bucket = (F.when(age.isNull(), "unknown").when(age <= 30, "0-30").when(age <= 90, "31-90")
              .when(age <= 180, "91-180").otherwise("older"))
    found = owed.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("student_id").alias("borrowers"), F.sum("balance").alias("due"))
    buckets = t.spark.range(1).select(F.explode(F.array(*map(F.lit, ["0-30", "31-90", "91-180", "older", "unknown"]))).alias("bucket"))
    zero = F.lit(0)
    return buckets.join(found, "bucket", "left").select(
        "bucket", F.coalesce("loans", zero).cast("long").alias("loans"), F.coalesce("borrowers", zero).cast("long").alias("borrowers"),
        F.coalesce("due", zero).cast(TOTAL).alias("balance_due"))


def stock_turnover(t: Tables, from_date: str = "2025-01-01", to_date: str = "2025-12-31") -> DataFrame:
    """Loans per copy of every title over a range of issue dates; NULL for titles without copies."""
    lent = t.loans(F.col("issue_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    loans = lent.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    count = F.coalesce("n", F.lit(0)).cast("long")
    return (t.books.select("book_id", "title", "total_copies").join(loans, "book_id", "left")
            .select("book_id", "title", "total_copies", count.alias("loans"),
                    F.when(F.col("total_copies") > 0, count.cast("double") / F.col("total_copies")).alias("loans_per_copy")))


def loan_action_flags(t: Tables) -> DataFrame:
    """Per loan: can it be returned (open), and is a fine outstanding (above 0 and not flagged paid)."""
    return t.ledger.select("issue_id", "status", is_open(F.col("status")).alias("can_return"),
                           ((F.col("fine_amount") > 0) & ~F.col("fine_paid")).alias("fine_outstanding"))


def report_labels(t: Tables) -> DataFrame:
    """Export labels for the fines report: rupee amounts, day-month-year dates and paid / pending."""
    return V.fine_report(t).select(
        "issue_id", day_label(F.col("due_date")).alias("due_label"), day_label(F.col("return_date")).alias("return_label"),
        rupees(F.col("fine_amount")).alias("fine_label"), rupees(F.col("amount_paid")).alias("paid_amount_label"),
        rupees(F.col("balance_due")).alias("balance_label"),
        F.when(F.col("fine_paid"), F.lit("paid")).otherwise(F.lit("pending")).alias("paid_label"))
