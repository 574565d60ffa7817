"""Integrity checks: the schema's column, key, reference and row rules run as jobs.

Parquet tables carry no constraints, so every declared rule becomes a scan. All checks return
(table_name, rule, record_key) rows, one per distinct violation; record_key is the offending row's
primary key as text (composite keys joined by ','). Each table is scanned once per check family: the
rules of a table are evaluated together into an array and exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.text import ci, norm_enum
from lendspark.sources.schemas import ENUM_DOMAINS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS, TABLES
from lendspark.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "rule", "record_key"]

# Inclusive numeric ranges of the declared integer column types and YEAR columns.
NUMERIC_RANGES = {
    ("books", "publication_year"): (1901, 2155),
    ("books", "total_copies"): (-2147483648, 2147483647),
    ("students", "semester"): (-128, 127),
}

CHECKED_TABLES = tuple(n for n in TABLES if n != "api_requests")


def record_key(table: str) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in PRIMARY_KEYS[table]])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _explode_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    flags = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]))
    return (df.select(record_key(table).alias("record_key"), F.explode(flags).alias("rule"))
            .select(F.lit(table).alias("table_name"), "rule", "record_key"))


def check_domains(t: Tables) -> DataFrame:
    """NOT NULL, maximum length, numeric range and enumeration-domain violations across all tables."""
    frames = []
    for table in CHECKED_TABLES:
        rules: list[tuple[str, Column]] = []
        for c in NOT_NULL.get(table, []):
            rules.append((f"not_null:{c}", F.col(c).isNull()))
        for c, n in MAX_LENGTHS.get(table, {}).items():
            rules.append((f"max_length:{c}", F.coalesce(F.length(c) > n, F.lit(False))))
        for (tb, c), (lo, hi) in NUMERIC_RANGES.items():
            if tb == table:
                rules.append((f"range:{c}", F.coalesce(~F.col(c).between(lo, hi), F.lit(False))))
        for (tb, c), allowed in ENUM_DOMAINS.items():
            if tb == table:
                rules.append((f"enum:{c}", F.coalesce(~norm_enum(F.col(c)).isin(*allowed), F.lit(False))))
        if rules:
            frames.append(_explode_rules(t.table(table), table, rules))
    return _union(frames).distinct()


# The unique keys besides the primary keys.
UNIQUE_KEYS = [("admins", ["username"]), ("admins", ["email"]), ("categories", ["category_name"]),
               ("publishers", ["publisher_name"]), ("authors", ["author_name"]), ("books", ["isbn"]),
               ("students", ["roll_number"]), ("students", ["email"]), ("students", ["phone"])]


def check_unique(t: Tables) -> DataFrame:
    """Primary- and unique-key values held by two or more rows, strings compared under the collation.

    record_key is the value as text, the smallest stored spelling by code point; occurrences counts the
    rows holding it, exact repeats included. NULL never clashes.
    """
    frames = []
    keys = [(tb, PRIMARY_KEYS[tb]) for tb in CHECKED_TABLES] + UNIQUE_KEYS
    for table, cols in keys:
        df = t.table(table)
        types = dict((c, dt) for c, dt, _ in TABLES[table])
        grp = [ci(F.col(c)) if types[c].typeName() == "string" else F.col(c) for c in cols]
        nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        names = [f"_k{i}" for i in range(len(cols))]
        # Only strings have several spellings; other keys are counted and written as text afterwards.
        spelled = any(types[c].typeName() == "string" for c in cols)
        text = F.concat_ws(",", *[F.col(c).cast("string") for c in (cols if spelled else names)])
        groups = df.filter(nonnull).groupBy(*[g.alias(n) for g, n in zip(grp, names)])
        count = F.count(F.lit(1)).alias("occurrences")
        held = groups.agg(count, F.min(text).alias("record_key")) if spelled else groups.agg(count)
        held = held.filter(F.col("occurrences") > 1)
        frames.append(held.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("rule"),
                                  (F.col("record_key") if spelled else text).alias("record_key"), "occurrences"))
    return _union(frames)


# The eleven references: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("admin_sessions", "admin_id", "admins", "admin_id"),
    ("book_issues", "issued_by", "admins", "admin_id"),
    ("book_issues", "returned_to", "admins", "admin_id"),
    ("fine_payments", "collected_by", "admins", "admin_id"),
    ("books", "category_id", "categories", "category_id"),
    ("books", "publisher_id", "publishers", "publisher_id"),
    ("book_authors", "book_id", "books", "book_id"),
    ("book_issues", "book_id", "books", "book_id"),
    ("book_authors", "author_id", "authors", "author_id"),
    ("book_issues", "student_id", "students", "student_id"),
    ("fine_payments", "issue_id", "book_issues", "issue_id"),
]


def check_foreign_keys(t: Tables) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row, one row per distinct violation."""
    frames = []
    for child, col, parent, key in FOREIGN_KEYS:
        parents = t.table(parent).select(F.col(key).alias(col)).filter(F.col(col).isNotNull())
        orphans = t.table(child).filter(F.col(col).isNotNull()).join(parents, col, "left_anti")
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.lit(col).alias("rule"),
                                     record_key(child).alias("record_key")))
    return _union(frames).distinct()


def row_rules() -> dict[str, list[tuple[str, Column]]]:
    """The schema's row checks per table: (rule name, condition that must hold)."""
    c = F.col
    return {
        "books": [("available_in_range", (c("available_copies") >= 0) & (c("available_copies") <= c("total_copies"))),
                  ("total_non_negative", c("total_copies") >= 0),
                  ("price_non_negative", c("price") >= 0)],
        "students": [("semester_range", c("semester").between(1, 12))],
        "book_issues": [("due_after_issue", c("due_date") >= c("issue_date")),
                        ("fine_non_negative", c("fine_amount") >= 0)],
        "fine_payments": [("payment_positive", c("amount_paid") > 0)],
    }


def check_row_rules(t: Tables) -> DataFrame:
    """Rows breaking the row checks; a condition involving NULL passes."""
    frames = [_explode_rules(t.table(tb), tb, [(n, ~F.coalesce(cond, F.lit(True))) for n, cond in rules])
              for tb, rules in row_rules().items()]
    return _union(frames).distinct()


def all_violations(t: Tables) -> DataFrame:
    """Every domain, uniqueness, reference and row-rule violation with the check family that found it."""
    fam = [("domain", check_domains(t)), ("unique", check_unique(t).drop("occurrences")),
           ("foreign_key", check_foreign_keys(t)), ("row_rule", check_row_rules(t))]
    return _union([df.select(F.lit(n).alias("check"), *VIOLATION_COLUMNS) for n, df in fam])


# What becomes of a row when the row that it refers to by this column is deleted.
DELETE_RULES = {
    ("admin_sessions", "admin_id"): "cascade",
    ("book_issues", "issued_by"): "set_null",
    ("book_issues", "returned_to"): "set_null",
    ("fine_payments", "collected_by"): "set_null",
    ("books", "category_id"): "restrict",
    ("books", "publisher_id"): "restrict",
    ("book_authors", "book_id"): "cascade",
    ("book_issues", "book_id"): "restrict",
    ("book_authors", "author_id"): "cascade",
    ("book_issues", "student_id"): "restrict",
    ("fine_payments", "issue_id"): "cascade",
}
# The references to staff accounts: (child table, child column, action).
ADMIN_CHILDREN = [(child, column, DELETE_RULES[child, column]) for child, column, parent, _ in FOREIGN_KEYS if parent == "admins"]


def propagate_admin_deletes(t: Tables, deleted: DataFrame | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete staff accounts (by default the inactive ones) and carry the deletion to child tables.

    Returns the per-(child table, column) summary and the new tables: admins without the deleted rows,
    sessions without theirs (cascade), and loans / payments with those references set to NULL.
    """
    gone = deleted if deleted is not None else t.admins.filter(~F.col("is_active")).select("admin_id")
    gone = gone.select("admin_id").distinct()
    summary = []
    for child, col, action in ADMIN_CHILDREN:
        hit = t.table(child).join(gone.withColumnRenamed("admin_id", col), col, "left_semi")
        summary.append(hit.agg(F.count(F.lit(1)).alias("rows_affected")).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), F.lit(action).alias("action"),
            "rows_affected"))
    ids = gone.withColumn("_gone", F.lit(True))

    def null_out(df: DataFrame, col: str) -> DataFrame:
        j = df.join(ids.withColumnRenamed("admin_id", col), col, "left")
        return j.withColumn(col, F.when(F.col("_gone"), F.lit(None).cast("long")).otherwise(F.col(col))) \
                .drop("_gone").select(*df.columns)

    issues = null_out(null_out(t.book_issues, "issued_by"), "returned_to")
    tables = {
        "admins": t.admins.join(gone, "admin_id", "left_anti"),
        "admin_sessions": t.admin_sessions.join(gone, "admin_id", "left_anti").select(*t.admin_sessions.columns),
        "book_issues": issues,
        "fine_payments": null_out(t.fine_payments, "collected_by"),
    }
    return _union(summary), tables


def renumber_lookup(t: Tables, table: str = "categories") -> tuple[DataFrame, dict[str, DataFrame]]:
    """Renumber the categories or publishers 1, 2, ... by name (ignoring case, accents, trailing spaces), ties by old id.

    Returns book_id with the old and new key (such as old_category_id, new_category_id) for books whose key changes,
    and the new lookup and books tables. The mapping is computed over the lookup table only (one row per
    name, a slowly growing table) and joined to books.
    """
    key = PRIMARY_KEYS[table][0]
    old, new = f"old_{key}", f"new_{key}"
    w = Window.orderBy(ci(F.col(key.replace("_id", "_name"))).asc_nulls_first(), F.col(key).asc())
    mapping = t.table(table).select(F.col(key).alias(old), F.row_number().over(w).cast("long").alias(new))
    books = t.books.join(mapping, F.col(key) == F.col(old), "left")
    changed = books.filter(F.col(new).isNotNull() & (F.col(new) != F.col(key))).select("book_id", old, new)
    new_books = books.withColumn(key, F.coalesce(new, key)).select(*t.books.columns)
    lookup = t.table(table).join(mapping, F.col(key) == F.col(old)).withColumn(key, F.col(new)).select(*t.table(table).columns)
    return changed, {table: lookup, "books": new_books}
