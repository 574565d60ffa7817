"""Borrowers registered more than once: who they are, and the tables after merging them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.components import connected_components
from lendspark.functions.text import ci, strip
from lendspark.sources.tables import Tables

# A borrower is known by any of these; the schema allows each value once.
IDENTIFIERS = ("roll_number", "email", "phone")


class MergedBorrowers(NamedTuple):
    merged: DataFrame
    moved_loans: DataFrame


def merge_duplicate_borrowers(t: Tables) -> MergedBorrowers:
    """Merge borrowers who share a roll number, e-mail or phone, directly or through others.

    Values are compared without case, accents and surrounding white space; blank ones match nothing. Each
    borrower who shares a value is tied to the smallest id with that value, so a value held by many costs
    one edge each, not one per pair. The smallest id of a component survives. Returns (student_id,
    survivor_id, loans_moved) per borrower merged away, and the loans with their new student_id.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), ci(strip(F.col(c))).alias("value")) for c in IDENTIFIERS]))
    held = (t.students.select("student_id", values.alias("v")).select("student_id", "v.kind", "v.value")
            .where(F.length("value") > 0))
    shared = held.groupBy("kind", "value").agg(F.min("student_id").alias("first"), F.max("student_id").alias("last")).where("first < last")
    edges = held.join(shared, ["kind", "value"]).select(F.col("student_id").alias("u"), F.col("first").alias("v"))
    survivors = (connected_components(edges).where("node <> component")
                 .select(F.col("node").alias("student_id"), F.col("component").alias("survivor_id")))
    loans = t.ledger.join(survivors, "student_id")
    counts = loans.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"))
    merged = survivors.join(counts, "student_id", "left").select(
        "student_id", "survivor_id", F.coalesce("n", F.lit(0)).cast("long").alias("loans_moved"))
    return MergedBorrowers(merged, loans.withColumn("student_id", F.col("survivor_id")).select(*t.book_issues.columns))
