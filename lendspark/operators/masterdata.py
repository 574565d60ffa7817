"""Bulk master-data changes: catalog titles, author links, borrowers and lookup names.

Each operator takes its request batch from the write-request log (one row per distinct seq) and returns
one outcome row per request plus the changed tables, equal to applying the requests one at a time in
seq order. Checks that depend only on the stored tables are joins; checks that depend on earlier
requests of the same batch use per-key aggregates (the first request to take a key wins), bucketed
running minima (stock resizes) or settlement rounds (unique keys of new borrowers).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sequence import assign_ids, last_before, row_ranks, running_min, running_sums
from lendspark.functions.text import ci, email_ok, length_between, norm_enum, strip
from lendspark.session import cut_lineage, joins_of, work_dir, write_and_read
from lendspark.sources.tables import Tables, conform

DESK_AS_OF = dt.date(2026, 2, 1)
ACC, REJ, UND = "A", "R", "U"


def _route(t: Tables, route: str) -> DataFrame:
    return t.requests.filter(F.col("route") == route)


def _named(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), F.lit(field)), F.lit(False))


def _max_id(df: DataFrame, col: str) -> int:
    return int(df.agg(F.max(col)).first()[0] or 0)


# ---------------------------------------------------------------------------------------------
# Keys and codes
# ---------------------------------------------------------------------------------------------

def new_book_ids(t: Tables) -> DataFrame:
    """(seq, new_id): keys after the current maximum book_id for each book-create request, in seq order."""
    new = _route(t, "book_create").select("seq")
    return assign_ids(new, "seq", _max_id(t.books, "book_id"), "new_id")


def check_isbns(books: DataFrame) -> DataFrame:
    """Recompute each ISBN-13 check digit (weights 1, 3, ...; ten's complement) and flag mismatches."""
    clean = F.regexp_replace(F.col("isbn"), r"[\s-]", "")
    digits = F.expr("aggregate(sequence(1, 12), 0, (acc, i) -> acc + "
                    "cast(substring(clean_isbn, i, 1) as int) * (case when i % 2 = 1 then 1 else 3 end))")
    check = F.pmod(F.lit(10) - F.pmod(digits, F.lit(10)), F.lit(10))
    well_formed = F.col("clean_isbn").rlike("^[0-9]{13}$")
    expected = F.when(well_formed, F.concat(F.substring("clean_isbn", 1, 12), check.cast("string")))
    return (books.select("book_id", "isbn", clean.alias("clean_isbn"))
            .withColumn("expected_isbn", expected)
            .withColumn("is_valid", F.coalesce(well_formed & (F.col("clean_isbn") == F.col("expected_isbn")), F.lit(False))))


def assign_codes(students: DataFrame) -> DataFrame:
    """Per-(department, joining year) borrower codes: DEPT-YYYY then a counter of at least two digits.

    Students are numbered by student_id within their group; NULL or blank departments get no code. The
    numbering uses bucketed prefix counts, so a very large department-year is not one window task.
    """
    dept = F.upper(strip(F.col("department")))
    df = students.select("student_id", dept.alias("dept"), F.year("membership_date").alias("yr"))
    coded = df.filter(F.col("dept").isNotNull() & (F.col("dept") != "") & F.col("yr").isNotNull())
    ranked = row_ranks(coded, ["dept", "yr"], "student_id", "n")
    code = F.concat(F.col("dept"), F.lit("-"), F.format_string("%04d", F.col("yr")), F.format_string("%02d", F.col("n")))
    return (df.select("student_id").join(ranked.select("student_id", code.alias("code")), "student_id", "left"))


# ---------------------------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------------------------

# Lookup kinds: route, table, id column, name column, maximum trimmed length.
LOOKUP_KINDS = {
    "category": ("category_create", "categories", "category_id", "category_name", 80),
    "publisher": ("publisher_create", "publishers", "publisher_id", "publisher_name", 120),
    "author": ("author_create", "authors", "author_id", "author_name", 120),
}


@dataclass
class LookupResult:
    outcomes: DataFrame            # seq, kind, name, outcome, id
    tables: dict[str, DataFrame]   # categories, publishers, authors with accepted names appended
    added: dict[str, DataFrame]    # the accepted names alone


def add_lookups(t: Tables) -> LookupResult:
    """Add trimmed lookup names; a name equal to an existing or earlier accepted one under the collation is a duplicate."""
    outs, tables, new = [], {}, {}
    for kind, (route, table, idc, namec, maxlen) in LOOKUP_KINDS.items():
        req = _route(t, route).select("seq", F.col("name").alias("raw"))
        name = strip(F.col("raw"))
        valid = length_between(F.col("raw"), 1, 150) & (F.length(name) <= maxlen)
        req = req.withColumn("name", name).withColumn("valid", F.coalesce(valid, F.lit(False)))
        existing = t.table(table).select(ci(F.col(namec)).alias("_k")).distinct().withColumn("_taken", F.lit(True))
        keyed = req.withColumn("_k", ci(F.col("name"))).join(existing, "_k", "left")
        firsts = (keyed.filter("valid").groupBy("_k").agg(F.min("seq").alias("_first")))
        keyed = keyed.join(firsts, "_k", "left")
        outcome = (F.when(~F.col("valid"), F.lit("INVALID_REQUEST"))
                   .when(F.col("_taken") | (F.col("seq") != F.col("_first")), F.lit("DUPLICATE_KEY"))
                   .otherwise(F.lit("OK")))
        decided = keyed.withColumn("outcome", F.coalesce(outcome, F.lit("DUPLICATE_KEY")))
        ids = assign_ids(decided.filter(F.col("outcome") == "OK").select("seq"), "seq", _max_id(t.table(table), idc), "id")
        out = decided.join(ids, "seq", "left").select("seq", F.lit(kind).alias("kind"), "name", "outcome", "id")
        outs.append(out)
        added = out.filter(F.col("outcome") == "OK").select(F.col("id").alias(idc), F.col("name").alias(namec))
        tables[table] = t.table(table).unionByName(added, allowMissingColumns=True)
        new[table] = conform(added, table)
    return LookupResult(reduce(DataFrame.unionByName, outs), tables, new)


# ---------------------------------------------------------------------------------------------
# Books
# ---------------------------------------------------------------------------------------------

def _author_list_check(req: DataFrame, authors: DataFrame) -> DataFrame:
    """(seq, list_error): the first bad element walking author_ids in order, BAD_REFERENCE or DUPLICATE_KEY."""
    items = req.select("seq", F.posexplode("author_ids").alias("pos", "author_id"))
    known = authors.select("author_id").distinct().withColumn("_known", F.lit(True))
    items = items.join(known, "author_id", "left")
    firsts = items.groupBy("seq", "author_id").agg(F.min("pos").alias("_first"))
    items = items.join(firsts, ["seq", "author_id"], "left")
    err = (F.when(F.col("author_id").isNull() | F.col("_known").isNull(), F.lit("BAD_REFERENCE"))
           .when(F.col("pos") > F.col("_first"), F.lit("DUPLICATE_KEY")))
    bad = items.withColumn("err", err).filter(F.col("err").isNotNull())
    return bad.groupBy("seq").agg(F.min_by("err", "pos").alias("list_error"))


@dataclass
class AddBooksResult:
    outcomes: DataFrame       # seq, outcome, isbn, book_id, available_copies
    books: DataFrame
    book_authors: DataFrame
    new_books: DataFrame
    new_links: DataFrame


def add_books(t: Tables) -> AddBooksResult:
    """Create titles with their author links, each request all or nothing."""
    b = F.col("book")
    req = _route(t, "book_create").select("seq", b.getField("isbn").alias("raw_isbn"), b.getField("title").alias("title"),
                                          b.getField("category_id").alias("category_id"),
                                          b.getField("publisher_id").alias("publisher_id"),
                                          b.getField("edition").alias("edition"),
                                          b.getField("publication_year").alias("publication_year"),
                                          b.getField("total_copies").alias("total_copies"),
                                          b.getField("shelf_location").alias("shelf_location"),
                                          b.getField("price").alias("price"), b.getField("author_ids").alias("author_ids"))
    invalid = ~(length_between(F.col("raw_isbn"), 10, 20) & length_between(F.col("title"), 1, 200)
                & F.coalesce(F.col("total_copies") >= 0, F.lit(False)) & F.coalesce(F.col("price") >= 0, F.lit(False))
                & F.col("category_id").isNotNull() & F.col("publisher_id").isNotNull())
    req = req.withColumn("isbn", strip(F.col("raw_isbn"))).withColumn("_k", F.lower(F.col("isbn"))) \
             .withColumn("invalid", invalid)
    taken = t.books.select(F.lower(strip(F.col("isbn"))).alias("_k")).distinct().withColumn("_taken", F.lit(True))
    cats = t.categories.select("category_id").distinct().withColumn("_cat", F.lit(True))
    pubs = t.publishers.select("publisher_id").distinct().withColumn("_pub", F.lit(True))
    req = (req.join(taken, "_k", "left").join(cats, "category_id", "left").join(pubs, "publisher_id", "left")
           .join(_author_list_check(req, t.authors), "seq", "left"))
    static_error = (F.when(F.col("_cat").isNull() | F.col("_pub").isNull(), F.lit("BAD_REFERENCE"))
                    .otherwise(F.col("list_error")))
    req = req.withColumn("static_error", static_error)
    # The first request of an ISBN that passes every static check is the one that takes the ISBN.
    first_ok = (req.filter(~F.col("invalid") & F.col("_taken").isNull() & F.col("static_error").isNull())
                .groupBy("_k").agg(F.min("seq").alias("_first_ok")))
    req = req.join(first_ok, "_k", "left")
    outcome = (F.when(F.col("invalid"), F.lit("INVALID_REQUEST"))
               .when(F.col("_taken").isNotNull() | (F.col("_first_ok") < F.col("seq")), F.lit("DUPLICATE_KEY"))
               .when(F.col("static_error").isNotNull(), F.col("static_error"))
               .otherwise(F.lit("OK")))
    decided = cut_lineage(req.withColumn("outcome", outcome))
    ok = decided.filter(F.col("outcome") == "OK")
    ids = assign_ids(ok.select("seq"), "seq", _max_id(t.books, "book_id"), "book_id")
    outcomes = decided.join(ids, "seq", "left").select(
        "seq", "outcome", "isbn", "book_id",
        F.when(F.col("outcome") == "OK", F.col("total_copies")).alias("available_copies"))
    accepted = ok.join(ids, "seq", "inner")
    now = F.current_timestamp()
    new_books = accepted.select("book_id", "isbn", "title", "category_id", "publisher_id", "edition", "publication_year",
                                "total_copies", F.col("total_copies").alias("available_copies"), "shelf_location",
                                "price", F.lit("active").alias("status"), now.alias("added_on"), now.alias("updated_at"))
    links = accepted.select("book_id", F.explode("author_ids").alias("author_id"))
    return AddBooksResult(outcomes, t.books.unionByName(new_books), t.book_authors.unionByName(links), new_books, links)


BOOK_FIELDS = ["title", "category_id", "publisher_id", "edition", "publication_year", "total_copies",
               "shelf_location", "price", "status"]
BOOK_REQUIRED = ["title", "category_id", "publisher_id", "total_copies", "price", "status"]


@dataclass
class PatchBooksResult:
    outcomes: DataFrame   # seq, book_id, outcome
    patched: DataFrame    # one row per book with an OK patch, its final values
    books: DataFrame      # the whole table after the patches
    changed: DataFrame    # the rows of that table which have an OK patch
    stock: DataFrame      # seq, book_id, title, old/new total and available per OK patch that sets a field
    authors: DataFrame    # book_id, author_ids: lists set by OK patches (empty unless authors are included)


def patch_books(t: Tables, with_authors: bool = False) -> PatchBooksResult:
    """Partial book updates in seq order; only named fields change, NULL included; the ISBN never changes.

    Validity does not depend on earlier patches, so outcomes are set-wise; the final value of each
    field is the last OK patch naming it, and copies lent out shrink to the smallest total ever set.

    ``with_authors`` decides a request's fields and its author list together: a bad list refuses the whole
    request, and a refused request leaves the authors alone. Without it, author lists are not looked at.
    """
    b = F.col("book")
    sets_authors = F.lit(False)
    if with_authors:
        sets_authors = _named("author_ids") & F.col("author_ids").isNotNull()
    req = _route(t, "book_update").select("seq", "book_id", "set_fields", *[b.getField(f).alias(f) for f in [*BOOK_FIELDS, "author_ids"]])
    any_named = reduce(lambda x, y: x | y, [_named(f) for f in BOOK_FIELDS])
    if with_authors:
        req = req.join(_author_list_check(req.filter(sets_authors), t.authors), "seq", "left")
    else:
        req = req.withColumn("list_error", F.lit(None).cast("string"))
    stored = t.books.select("book_id", F.lit(True).alias("_found"))
    cats = t.categories.select("category_id").distinct().withColumn("_cat", F.lit(True))
    pubs = t.publishers.select("publisher_id").distinct().withColumn("_pub", F.lit(True))
    req = (req.join(stored, "book_id", "left").join(cats, "category_id", "left").join(pubs, "publisher_id", "left"))
    nulls = reduce(lambda x, y: x | y, [_named(f) & F.col(f).isNull() for f in BOOK_REQUIRED])
    bad_vals = ((_named("total_copies") & F.coalesce(F.col("total_copies") < 0, F.lit(False)))
                | (_named("price") & F.coalesce(F.col("price") < 0, F.lit(False)))
                | (_named("status") & F.coalesce(~norm_enum(F.col("status")).isin("active", "discontinued"), F.lit(False))))
    bad_ref = ((_named("category_id") & F.col("category_id").isNotNull() & F.col("_cat").isNull())
               | (_named("publisher_id") & F.col("publisher_id").isNotNull() & F.col("_pub").isNull()))
    outcome = (F.when(~any_named & ~sets_authors, F.lit("EMPTY_PATCH"))
               .when(F.col("book_id").isNull() | F.col("_found").isNull(), F.lit("NOT_FOUND"))
               .when(nulls | bad_vals, F.lit("INVALID_REQUEST"))
               .when(bad_ref, F.lit("BAD_REFERENCE"))
               .when(F.col("list_error").isNotNull(), F.col("list_error"))
               .otherwise(F.lit("OK")))
    # Stored, so that the results don't each decide the batch again.
    decided = write_and_read(req.withColumn("outcome", outcome), work_dir(t.spark, "book-patches"))
    ok = decided.filter(F.col("outcome") == "OK")
    last = [F.max_by(F.struct(F.col(f).alias("v")), F.when(_named(f), F.col("seq"))).alias(f"_{f}") for f in BOOK_FIELDS]
    per_book = ok.groupBy("book_id").agg(*last, F.min(F.when(_named("total_copies"), F.col("total_copies"))).alias("_min_total"))
    j = t.books.join(per_book, "book_id", "inner")
    cols = {f: F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)) for f in BOOK_FIELDS}
    out0 = F.col("total_copies") - F.col("available_copies")
    out_final = F.least(out0, F.col("_min_total"))
    avail = F.when(F.col("_min_total").isNotNull(), cols["total_copies"] - out_final).otherwise(F.col("available_copies"))
    patched = j.select("book_id", *[cols[f].alias(f) for f in BOOK_FIELDS if f != "total_copies"],
                       cols["total_copies"].alias("total_copies"), avail.cast("int").alias("available_copies"))
    patched = patched.select("book_id", "title", "category_id", "publisher_id", "edition", "publication_year",
                             "total_copies", "available_copies", "shelf_location", "price", "status")
    rest = t.books.join(patched.select("book_id"), "book_id", "left_anti")
    full = t.books.drop(*[c for c in patched.columns if c != "book_id"]).join(patched, "book_id", "inner")
    changed = full.select(*t.books.columns)
    lists = ok.filter(sets_authors).groupBy("book_id").agg(F.max_by("author_ids", "seq").alias("author_ids"))
    own_title = F.when(_named("title"), F.col("title"))
    sets = (ok.filter(any_named)
            .select("seq", "book_id", own_title.alias("new_title"), F.when(_named("total_copies"), F.col("total_copies")).alias("n"))
            .join(t.books.select("book_id", "title", F.col("total_copies").alias("t0"), F.col("available_copies").alias("a0")), "book_id"))
    sets = last_before(sets, ["book_id"], "seq", F.col("new_title"), F.col("new_title").isNotNull(), "_title", inclusive=True)
    sets = sets.withColumn("title", F.coalesce("_title", "title"))
    return PatchBooksResult(decided.select("seq", "book_id", "outcome"), patched, rest.unionByName(changed), changed,
                            _stock_history(sets), lists)


def _stock_history(sets: DataFrame) -> DataFrame:
    """Stock before and after each change of a book: seq, book_id, title, old/new total and available.

    ``sets`` has seq, book_id, title, n (the total it sets, NULL for none) and the stored stock t0 and a0.
    """
    steps = running_min(sets, ["book_id"], "seq", "n", "_m_before", inclusive=False)
    steps = last_before(steps, ["book_id"], "seq", F.col("n"), F.col("n").isNotNull(), "_t_before")
    out_before = F.least(F.col("t0") - F.col("a0"), F.col("_m_before"))
    old_total = F.coalesce("_t_before", "t0")
    new_total = F.coalesce(F.col("n"), old_total)
    return steps.select(
        "seq", "book_id", "title", old_total.cast("int").alias("old_total"), new_total.cast("int").alias("new_total"),
        (old_total - out_before).cast("int").alias("old_available"),
        (new_total - F.least(out_before, F.col("n"))).cast("int").alias("new_available"))


@dataclass
class ResizeResult:
    per_book: DataFrame   # book_id, requests_applied, total_copies, available_copies
    changes: DataFrame    # seq, book_id, title, old/new total and available per applied request


def resize_stock(t: Tables) -> ResizeResult:
    """Apply copy-count changes in seq order, keeping copies lent out; cutting below them forgets the excess.

    After requests n1..nk, copies out = min(out0, n1, ..., nk), so the final stock needs one aggregate per
    book and each request's before / after values need per-book running minima.
    """
    b = F.col("book")
    req = (_route(t, "book_update").filter(_named("total_copies"))
           .select("seq", "book_id", b.getField("total_copies").alias("n"))
           .filter(F.col("n").isNotNull() & (F.col("n") >= 0))
           .join(t.books.select("book_id", "title", F.col("total_copies").alias("t0"),
                                F.col("available_copies").alias("a0")), "book_id", "inner"))
    per_book = (req.groupBy("book_id").agg(F.count(F.lit(1)).alias("requests_applied"),
                                          F.max_by("n", "seq").alias("total_copies"), F.min("n").alias("_m"),
                                          F.first("t0").alias("t0"), F.first("a0").alias("a0"))
                .select("book_id", "requests_applied", "total_copies",
                        (F.col("total_copies") - F.least(F.col("t0") - F.col("a0"), F.col("_m"))).cast("int")
                        .alias("available_copies")))
    return ResizeResult(per_book, _stock_history(req))


@dataclass
class AuthorsResult:
    per_book: DataFrame       # book_id, author_ids (sorted)
    book_authors: DataFrame


def replace_book_authors(t: Tables) -> AuthorsResult:
    """Replace a book's author list with its last valid request (known authors, no repeats; empty clears)."""
    req = (_route(t, "book_update").filter(_named("author_ids"))
           .select("seq", "book_id", F.col("book").getField("author_ids").alias("author_ids")))
    errs = _author_list_check(req.filter(F.col("author_ids").isNotNull()), t.authors)
    valid = (req.join(t.books.select("book_id").distinct(), "book_id", "left_semi")
             .filter(F.col("author_ids").isNotNull()).join(errs, "seq", "left")
             .filter(F.col("list_error").isNull()))
    winners = valid.groupBy("book_id").agg(F.max_by("author_ids", "seq").alias("author_ids"))
    per_book = winners.select("book_id", F.array_sort("author_ids").alias("author_ids"))
    kept = t.book_authors.join(per_book.select("book_id"), "book_id", "left_anti")
    links = kept.unionByName(per_book.select("book_id", F.explode("author_ids").alias("author_id")))
    return AuthorsResult(per_book, links)


def _retire(req: DataFrame, key: str, table: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcomes of delete requests: SOFT_DELETED with history, DELETED for the first request otherwise."""
    known = table.select(key).distinct().withColumn("_found", F.lit(True))
    history = ledger.select(key).distinct().withColumn("_hist", F.lit(True))
    firsts = req.groupBy(key).agg(F.min("seq").alias("_first"))
    j = req.join(known, key, "left").join(history, key, "left").join(firsts, key, "left")
    outcome = (F.when(F.col(key).isNull() | F.col("_found").isNull(), F.lit("NOT_FOUND"))
               .when(F.col("_hist").isNotNull(), F.lit("SOFT_DELETED"))
               .when(F.col("seq") == F.col("_first"), F.lit("DELETED"))
               .otherwise(F.lit("NOT_FOUND")))
    return j.select("seq", key, outcome.alias("outcome"))


@dataclass
class RetireResult:
    outcomes: DataFrame
    tables: dict[str, DataFrame]
    deleted: DataFrame   # the removed rows as stored
    marked: DataFrame    # the rows kept but marked discontinued or inactive, as they are now


def retire_books(t: Tables) -> RetireResult:
    """Remove titles never lent (with their author links); mark titles with history discontinued."""
    out = _retire(_route(t, "book_delete").select("seq", "book_id"), "book_id", t.shuffled("books"), t.book_issues)
    gone = out.filter(F.col("outcome") == "DELETED").select("book_id").distinct()
    soft = out.filter(F.col("outcome") == "SOFT_DELETED").select("book_id").distinct().withColumn("_soft", F.lit(True))
    books = (t.shuffled("books").join(gone, "book_id", "left_anti").join(soft, "book_id", "left")
             .withColumn("status", F.when(F.col("_soft"), F.lit("discontinued")).otherwise(F.col("status")))
             .select(*t.books.columns))
    deleted = t.shuffled("books").join(gone, "book_id", "left_semi")
    marked = books.join(soft, "book_id", "left_semi")
    return RetireResult(out, {"books": books, "book_authors": t.book_authors.join(gone, "book_id", "left_anti")}, deleted, marked)


def retire_students(t: Tables) -> RetireResult:
    """Remove borrowers with no loans; set borrowers with loan history inactive (also from blocked)."""
    out = _retire(_route(t, "student_delete").select("seq", "student_id"), "student_id", t.shuffled("students"), t.book_issues)
    gone = out.filter(F.col("outcome") == "DELETED").select("student_id").distinct()
    soft = out.filter(F.col("outcome") == "SOFT_DELETED").select("student_id").distinct().withColumn("_soft", F.lit(True))
    students = (t.shuffled("students").join(gone, "student_id", "left_anti").join(soft, "student_id", "left")
                .withColumn("status", F.when(F.col("_soft"), F.lit("inactive")).otherwise(F.col("status")))
                .select(*t.students.columns))
    deleted = t.shuffled("students").join(gone, "student_id", "left_semi")
    marked = students.join(soft, "student_id", "left_semi")
    return RetireResult(out, {"students": students}, deleted, marked)


# ---------------------------------------------------------------------------------------------
# Students
# ---------------------------------------------------------------------------------------------

STUDENT_KEYS = ("roll_number", "email", "phone")


@dataclass
class AddStudentsResult:
    outcomes: DataFrame   # seq, roll_number, outcome, student_id
    students: DataFrame
    new_students: DataFrame


def add_students(t: Tables, as_of=DESK_AS_OF) -> AddStudentsResult:
    """Register borrowers; a roll number, e-mail or phone already held (collation-equal) is a duplicate.

    Clashes inside the batch are settled in rounds: a request is accepted once no earlier accepted or
    undecided request shares any of its keys, rejected once an earlier accepted one does.
    """
    s = F.col("student")
    fields = ["roll_number", "full_name", "email", "phone", "department", "semester", "address"]
    req = _route(t, "student_create").select("seq", *[s.getField(f).alias(f) for f in fields])
    valid = (length_between(F.col("roll_number"), 2, 30) & length_between(F.col("full_name"), 2, 100)
             & length_between(F.col("phone"), 7, 15)
             & F.coalesce(F.col("semester").between(1, 12), F.col("semester").isNull())
             & F.coalesce(email_ok(F.col("email")), F.lit(False)))
    req = req.withColumn("valid", F.coalesce(valid, F.lit(False)))
    for k in STUDENT_KEYS:
        req = req.withColumn(f"_k_{k}", ci(F.col(k)))
        taken = t.shuffled("students").select(ci(F.col(k)).alias(f"_k_{k}")).distinct().withColumn(f"_t_{k}", F.lit(True))
        req = req.join(taken, f"_k_{k}", "left")
    clash_stored = reduce(lambda a, b: a | b, [F.col(f"_t_{k}").isNotNull() for k in STUDENT_KEYS])
    req = req.withColumn("clash_stored", clash_stored)
    cand = req.filter(F.col("valid") & ~F.col("clash_stored")).select(
        "seq", *[f"_k_{k}" for k in STUDENT_KEYS], F.lit(UND).alias("state"))

    def step(df: DataFrame) -> DataFrame:
        acc = (F.col("state") == ACC).cast("int")
        und = (F.col("state") == UND).cast("int")
        for k in STUDENT_KEYS:
            df = running_sums(df, [f"_k_{k}"], "seq", {f"a_{k}": acc, f"u_{k}": und})
        taken = reduce(lambda a, b: a | b, [F.col(f"a_{k}") > 0 for k in STUDENT_KEYS])
        free = reduce(lambda a, b: a & b, [F.col(f"a_{k}") + F.col(f"u_{k}") == 0 for k in STUDENT_KEYS])
        nxt = (F.when(F.col("state") != UND, F.col("state")).when(taken, F.lit(REJ)).when(free, F.lit(ACC))
               .otherwise(F.lit(UND)))
        return df.withColumn("state", nxt).drop(*[f"{p}_{k}" for k in STUDENT_KEYS for p in ("a", "u")])

    from lendspark.operators.circulation import settle_rounds
    settled = settle_rounds(cand, step).select("seq", "state")
    decided = req.join(settled, "seq", "left").withColumn(
        "outcome", F.when(~F.col("valid"), F.lit("INVALID_REQUEST"))
        .when(F.col("state") == ACC, F.lit("OK")).otherwise(F.lit("DUPLICATE_KEY")))
    decided = cut_lineage(decided)
    ok = decided.filter(F.col("outcome") == "OK")
    ids = assign_ids(ok.select("seq"), "seq", _max_id(t.students, "student_id"), "student_id")
    outcomes = decided.join(ids, "seq", "left").select("seq", "roll_number", "outcome", "student_id")
    now = F.current_timestamp()
    new = ok.join(ids, "seq", "inner").select("student_id", *fields, F.lit(as_of).cast("date").alias("membership_date"),
                                             F.lit("active").alias("status"), now.alias("created_at"))
    new = new.select(*t.students.columns)
    return AddStudentsResult(outcomes, t.students.unionByName(new), new)


STUDENT_FIELDS = ["full_name", "email", "phone", "department", "semester", "address", "status"]
STUDENT_REQUIRED = ["full_name", "email", "phone", "status"]
UNIQUE_STUDENT_FIELDS = ["email", "phone"]
# Stored values are placed before every request on the sort order of the sweep.
_STORED_BASE = -(1 << 40)


@dataclass
class PatchStudentsResult:
    outcomes: DataFrame         # seq, student_id, outcome
    patched: DataFrame          # one row per student with an OK patch, final values
    status_changes: DataFrame   # seq, student_id, old_status, new_status per OK patch
    students: DataFrame         # whole table after the patches
    changed: DataFrame          # the rows of that table which have an OK patch


def _holder_counts(events: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query (seq, student_id, v): how many other students hold value v just before seq.

    ``events`` are (student_id, q, v, state) value assignments (stored values at very negative q). An
    assignment possibly holds from q until the student's next accepted assignment, and surely holds
    (when accepted) until the next accepted or undecided one. Holding intervals are swept per value
    with running sums, so no pairs of requests are formed.
    """
    ev = (events.withColumn("_neg", -F.col("q"))
          .withColumn("_qa", F.when(F.col("state") == ACC, F.col("q")))
          .withColumn("_qau", F.when(F.col("state").isin(ACC, UND), F.col("q"))))
    ev = running_min(ev, ["student_id"], "_neg", "_qa", "next_a", inclusive=False)
    ev = cut_lineage(running_min(ev, ["student_id"], "_neg", "_qau", "next_au", inclusive=False))
    poss = ev.filter(F.col("state").isin(ACC, UND))
    sure = ev.filter(F.col("state") == ACC)
    starts = [poss.select("student_id", "v", (F.col("q") * 4 + 1).alias("ord"), F.lit(1).alias("dp"), F.lit(0).alias("dd")),
              sure.select("student_id", "v", (F.col("q") * 4 + 1).alias("ord"), F.lit(0).alias("dp"), F.lit(1).alias("dd")),
              poss.filter(F.col("next_a").isNotNull()).select("student_id", "v", (F.col("next_a") * 4).alias("ord"),
                                                              F.lit(-1).alias("dp"), F.lit(0).alias("dd")),
              sure.filter(F.col("next_au").isNotNull()).select("student_id", "v", (F.col("next_au") * 4).alias("ord"),
                                                               F.lit(0).alias("dp"), F.lit(-1).alias("dd"))]
    sweep = reduce(DataFrame.unionByName, starts).withColumn("seq", F.lit(None).cast("long"))
    qs = queries.select("student_id", "v", (F.col("seq") * 4 + 2).alias("ord"), F.lit(0).alias("dp"),
                        F.lit(0).alias("dd"), "seq")
    allrows = cut_lineage(sweep.unionByName(qs))
    allrows = running_sums(allrows, ["v"], "ord", {"p_all": F.col("dp"), "d_all": F.col("dd")})
    allrows = running_sums(allrows, ["v", "student_id"], "ord", {"p_own": F.col("dp"), "d_own": F.col("dd")})
    return allrows.filter(F.col("seq").isNotNull()).select(
        "seq", (F.col("p_all") - F.col("p_own") > 0).alias("other_possible"),
        (F.col("d_all") - F.col("d_own") > 0).alias("other_sure"))


def patch_students(t: Tables) -> PatchStudentsResult:
    """Partial borrower updates in seq order, keeping e-mail and phone unique under the collation.

    A patch clashes when another borrower holds the new e-mail or phone at that moment, counting
    earlier accepted patches, so a value freed by an earlier patch can be taken. Clashes are settled in
    rounds: each round sweeps every value's holders once and decides every patch whose clash status no
    longer depends on undecided earlier patches; the earliest undecided patch always settles.
    """
    s = F.col("student")
    req = _route(t, "student_update").select("seq", "student_id", "set_fields", *[s.getField(f).alias(f) for f in STUDENT_FIELDS])
    any_named = reduce(lambda x, y: x | y, [_named(f) for f in STUDENT_FIELDS])
    found = t.shuffled("students").select("student_id").distinct().withColumn("_found", F.lit(True))
    req = req.join(found, "student_id", "left")
    nulls = reduce(lambda x, y: x | y, [_named(f) & F.col(f).isNull() for f in STUDENT_REQUIRED])
    bad = ((_named("email") & ~F.coalesce(email_ok(F.col("email")), F.lit(True)))
           | (_named("semester") & F.coalesce(~F.col("semester").between(1, 12), F.lit(False)))
           | (_named("status") & F.coalesce(~norm_enum(F.col("status")).isin("active", "inactive", "blocked"), F.lit(False))))
    static = (F.when(~any_named, F.lit("EMPTY_PATCH"))
              .when(F.col("student_id").isNull() | F.col("_found").isNull(), F.lit("NOT_FOUND"))
              .when(nulls | bad, F.lit("INVALID_REQUEST")))
    req = cut_lineage(req.withColumn("static", static))
    joined = joins_of(req)
    cand = req.filter(F.col("static").isNull()).select(
        "seq", "student_id", *[_named(f).alias(f"_n_{f}") for f in UNIQUE_STUDENT_FIELDS],
        *[ci(F.col(f)).alias(f"_v_{f}") for f in UNIQUE_STUDENT_FIELDS])
    # A value is contested when two or more borrowers hold it or ask for it. Patches touching no contested
    # value can never clash and are accepted at once; only the others, and the borrowers involved with
    # them, take part in the settlement rounds.
    involved, stored = {}, {}
    for f in UNIQUE_STUDENT_FIELDS:
        setters = cand.filter(F.col(f"_n_{f}")).select("student_id", F.col(f"_v_{f}").alias("v"))
        holders = (t.shuffled("students").select("student_id", ci(F.col(f)).alias("v")).filter(F.col("v").isNotNull())
                   .join(setters.select("v").distinct(), "v", "left_semi"))
        contested = (setters.unionByName(holders).groupBy("v").agg(F.countDistinct("student_id").alias("_k"))
                     .filter(F.col("_k") > 1).select("v"))
        involved[f] = cut_lineage(setters.unionByName(holders).join(joined(contested), "v", "left_semi")
                                  .select("student_id").distinct())
        mark = contested.select(F.col("v").alias(f"_v_{f}"), F.lit(True).alias(f"_c_{f}"))
        cand = cand.join(joined(mark), f"_v_{f}", "left").withColumn(
            f"_c_{f}", F.coalesce(F.col(f"_c_{f}"), F.lit(False)) & F.col(f"_n_{f}"))
        stored[f] = (t.shuffled("students").select("student_id", ci(F.col(f)).alias("v"),
                                       (F.lit(_STORED_BASE) - F.col("student_id")).alias("q"), F.lit(ACC).alias("state"))
                     .filter(F.col("v").isNotNull()).join(involved[f], "student_id", "left_semi"))
        stored[f] = cut_lineage(stored[f])
    contested_any = reduce(lambda a, b: a | b, [F.col(f"_c_{f}") for f in UNIQUE_STUDENT_FIELDS])
    cand = cand.withColumn("state", F.when(contested_any, F.lit(UND)).otherwise(F.lit(ACC)))

    def step(df: DataFrame) -> DataFrame:
        cur = df
        sure_any, poss_any = F.lit(False), F.lit(False)
        for f in UNIQUE_STUDENT_FIELDS:
            mine = df.filter(F.col(f"_n_{f}")).join(joined(involved[f]), "student_id", "left_semi")
            events = stored[f].unionByName(mine.select("student_id", F.col(f"_v_{f}").alias("v"),
                                                       F.col("seq").alias("q"), "state"))
            asks = mine.filter(F.col(f"_c_{f}") & (F.col("state") == UND))
            counts = _holder_counts(events, asks.select("seq", "student_id", F.col(f"_v_{f}").alias("v")))
            counts = counts.select("seq", F.col("other_possible").alias(f"_p_{f}"), F.col("other_sure").alias(f"_s_{f}"))
            cur = cur.join(joined(counts), "seq", "left")
            sure_any = sure_any | F.coalesce(F.col(f"_s_{f}"), F.lit(False))
            poss_any = poss_any | F.coalesce(F.col(f"_p_{f}"), F.lit(False))
        nxt = (F.when(F.col("state") != UND, F.col("state")).when(sure_any, F.lit(REJ))
               .when(~poss_any, F.lit(ACC)).otherwise(F.lit(UND)))
        return cur.withColumn("state", nxt).drop(*[f"_{p}_{f}" for f in UNIQUE_STUDENT_FIELDS for p in ("p", "s")])

    from lendspark.operators.circulation import settle_rounds
    settled = settle_rounds(cand, step).select("seq", "state")
    decided = req.join(joined(settled), "seq", "left").withColumn(
        "outcome", F.coalesce(F.col("static"), F.when(F.col("state") == ACC, F.lit("OK")).otherwise(F.lit("DUPLICATE_KEY"))))
    decided = cut_lineage(decided)
    ok = decided.filter(F.col("outcome") == "OK")
    last = [F.max_by(F.struct(F.col(f).alias("v")), F.when(_named(f), F.col("seq"))).alias(f"_{f}") for f in STUDENT_FIELDS]
    per = ok.groupBy("student_id").agg(*last)
    j = t.shuffled("students").join(per, "student_id", "inner")
    cols = [F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)).alias(f) for f in STUDENT_FIELDS]
    patched = j.select("student_id", *cols)
    rest = t.shuffled("students").join(patched.select("student_id"), "student_id", "left_anti")
    full = t.shuffled("students").drop(*STUDENT_FIELDS).join(patched, "student_id", "inner").select(*t.students.columns)
    # Status before and after each accepted patch.
    ev = ok.select("seq", "student_id", _named("status").alias("_sets"), F.col("status").alias("_new"))
    changes = status_history(ev, t.shuffled("students"))
    return PatchStudentsResult(decided.select("seq", "student_id", "outcome"), patched, changes,
                               rest.unionByName(full), full)


def status_history(events: DataFrame, students: DataFrame) -> DataFrame:
    """(seq, student_id, old_status, new_status) for status-affecting events in seq order.

    ``events`` has seq, student_id, _sets (the event sets the status) and _new (the status it sets). The
    old status is the one left by the student's previous setting event, else the stored one.
    """
    j = events.join(students.select("student_id", F.col("status").alias("_stored")), "student_id", "left")
    j = last_before(j, ["student_id"], "seq", F.col("_new"), F.col("_sets"), "_prev")
    old = F.when(F.col("_prev_found"), F.col("_prev")).otherwise(F.col("_stored"))
    return j.select("seq", "student_id", old.alias("old_status"),
                    F.when(F.col("_sets"), F.col("_new")).otherwise(old).alias("new_status"))


def student_status_changes(t: Tables, patched: PatchStudentsResult | None = None,
                           retired: RetireResult | None = None) -> DataFrame:
    """Status before and after every accepted borrower patch and every soft delete, in seq order."""
    patched = patched or patch_students(t)
    retired = retired or retire_students(t)
    joined = joins_of(patched.outcomes)
    patches = joined(patched.outcomes.filter(F.col("outcome") == "OK")).join(
        _route(t, "student_update").select("seq", "set_fields", F.col("student").getField("status").alias("_new")), "seq")
    pe = patches.select("seq", "student_id", _named("status").alias("_sets"), "_new")
    soft = retired.outcomes.filter(F.col("outcome") == "SOFT_DELETED").select(
        "seq", "student_id", F.lit(True).alias("_sets"), F.lit("inactive").alias("_new"))
    return status_history(pe.unionByName(soft), t.shuffled("students"))
