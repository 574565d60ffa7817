"""Load raw exports under the schema's row rules, unique keys and references; refused rows go to a quarantine.

Tables are admitted parents first. Within a table the outcome is that of inserting its rows one at a time by
primary key: a refused row holds no key against later ones, and rows that refer to it are refused as well.
Different rows under one primary key are tried in the order of a hash of their values, so reruns agree.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.text import ci, norm_enum
from lendspark.operators.integrity import FOREIGN_KEYS, UNIQUE_KEYS, record_key, row_rules
from lendspark.plans.publish import commit, new_version_path
from lendspark.session import joins_of, write_and_read
from lendspark.sources.schemas import PRIMARY_KEYS
from lendspark.sources.tables import Tables

# Parents come before their children.
ORDER = ("admins", "admin_sessions", "categories", "publishers", "authors", "books", "book_authors", "students",
         "book_issues", "fine_payments")
REFUSED = "refused"


def _without_repeats(t: Tables, table: str) -> DataFrame:
    rows = t.table(table)
    return (rows.withColumn("status", norm_enum(F.col("status"))) if table == "book_issues" else rows).distinct()


def _unique_values(table: str) -> Column:
    """The values that no other row of the table may have, each with the name of its key; NULL where a part is NULL."""
    def whole(columns: list[str]) -> Column:
        return reduce(and_, [F.col(c).isNotNull() for c in columns])

    keys = [(",".join(PRIMARY_KEYS[table]), ci(F.when(whole(PRIMARY_KEYS[table]), record_key(table))))]
    keys += [(c, ci(F.col(c))) for name, (c,) in UNIQUE_KEYS if name == table]
    return F.array(*[F.struct(F.lit(name).alias("kind"), value.alias("value")) for name, value in keys])


def _key_clashes(rows: DataFrame, scratch: str) -> DataFrame:
    """The ``id`` of each of the ``rows`` that repeats a unique value of a row admitted before it.

    ``rows`` hold ``id``, which gives their order, ``values`` and ``_sound`` (false when the row will be refused
    anyway). Only rows that share a value take part. In each pass, those that come first for all their values are
    admitted and everything that clashes with them is settled; the passes end when no row is left.
    """
    held = rows.select("id", "_sound", F.explode("values").alias("v")).select("id", "_sound", "v.kind", "v.value").where("value is not null")
    same = ["kind", "value"]
    shared = held.groupBy(*same).agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    contested = write_and_read(held.join(shared.select(*same), same), f"{scratch}/contested")
    left, admitted, step = contested.where("_sound"), None, 0
    while not left.isEmpty():
        first = left.groupBy(*same).agg(F.min("id").alias("first"))
        ids = left.join(first, same).groupBy("id").agg(F.max(F.col("id") > F.col("first")).alias("later")).where("not later").select("id")
        won = write_and_read(left.join(ids, "id", "left_semi").select("id", *same), f"{scratch}/admitted-{step}")
        admitted = won if admitted is None else admitted.unionByName(won)
        settled = left.join(won.select(*same), same, "left_semi").select("id").distinct()
        left = write_and_read(left.join(settled, "id", "left_anti"), f"{scratch}/left-{step}")
        step += 1
    if admitted is None:
        return contested.select("id").limit(0)
    holders = admitted.select(F.col("id").alias("holder"), *same)
    return contested.join(holders, same).where("holder < id").select("id").distinct()


def quarantine_load(t: Tables, out_root: str) -> DataFrame:
    """Admit or refuse every row of the exports; returns (table_name, record_key, reason) per refused row.

    The reason is the first that applies: INVALID_ROW (a row rule is broken), DUPLICATE_KEY (an admitted row
    has the same primary key or unique value) or BAD_REFERENCE (a reference names no admitted row). Exact repeats
    are dropped first. Publishes the admitted tables, and the refused rows of each table in full with their reason.
    """
    version = new_version_path(out_root, "load")
    admitted: dict[str, DataFrame] = {}
    reports, outputs = [], []
    for table in ORDER:
        rows = _without_repeats(t, table)
        columns = rows.columns
        valid = reduce(and_, [F.coalesce(cond, F.lit(True)) for _, cond in row_rules().get(table, [])], F.lit(True))
        found = F.lit(True)
        for child, column, parent, parent_key in FOREIGN_KEYS:
            if child == table:
                known = admitted[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_known_{column}"))
                rows = rows.join(known, column, "left")
                found = found & (F.col(column).isNull() | F.col(f"_known_{column}").isNotNull())
        place = F.struct(*PRIMARY_KEYS[table], F.xxhash64(*columns).alias("hash"))
        # Written once, so that the search for clashes doesn't join and shuffle whole rows again.
        rows = write_and_read(rows.select(*columns, valid.alias("_valid"), found.alias("_found"), place.alias("id")), f"{version}/_checked/{table}")
        candidates = rows.where("_valid").select("id", F.col("_found").alias("_sound"), _unique_values(table).alias("values"))
        clashes = write_and_read(_key_clashes(candidates, f"{version}/_keys/{table}"), f"{version}/_clashes/{table}")
        rows = rows.join(joins_of(clashes)(clashes.withColumn("_clash", F.lit(True))), "id", "left")
        reason = F.when(~F.col("_valid"), "INVALID_ROW").when(F.col("_clash"), "DUPLICATE_KEY").when(~F.col("_found"), "BAD_REFERENCE")
        judged = rows.select(*columns, reason.alias("reason"))
        admitted[table] = write_and_read(judged.where("reason is null").drop("reason"), f"{version}/{table}")
        refused = write_and_read(judged.where("reason is not null"), f"{version}/{REFUSED}/{table}")
        outputs += [table, f"{REFUSED}/{table}"]
        reports.append(refused.select(F.lit(table).alias("table_name"), record_key(table).alias("record_key"), "reason"))
    commit(t.spark, out_root, version, "load", outputs)
    return reduce(DataFrame.unionByName, reports)
