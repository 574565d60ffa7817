"""Deletes carried to every row that refers to a deleted one, by the schema's delete rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.rules import as_date
from lendspark.operators.circulation import DESK_AS_OF
from lendspark.operators.integrity import DELETE_RULES, FOREIGN_KEYS
from lendspark.session import joins_of, work_dir, write_and_read
from lendspark.sources.schemas import PRIMARY_KEYS
from lendspark.sources.tables import Tables

# Years that a settled loan is kept after the book came back.
KEPT_YEARS = 1


@dataclass
class DeleteResult:
    outcomes: DataFrame             # the key asked for, outcome
    removed: dict[str, DataFrame]   # primary keys of the rows that go, by table
    changed: dict[str, DataFrame]   # whole rows that lose a reference, by table


def delete_rows(t: Tables, table: str, keys: DataFrame) -> DeleteResult:
    """Delete the rows of ``table`` that ``keys`` names by primary key, each key as a statement of its own.

    A key is NOT_FOUND, or IN_USE if a row that must not lose its parent refers to it or to a row that would go
    with it; such a key changes nothing. Otherwise it is DELETED: rows that can't do without it go too, and others
    lose the reference. Null and repeated keys are ignored.
    """
    key = PRIMARY_KEYS[table][0]
    folder = work_dir(t.spark, "deletes")
    asked = write_and_read(keys.select(F.col(key).alias("root")).where("root is not null").distinct(), f"{folder}/asked")
    joined = joins_of(asked)
    asked = joined(asked)
    found = joined(asked.join(t.table(table).select(F.col(key).alias("root")), "root", "left_semi"))
    going: dict[str, list[DataFrame]] = {}
    cleared: dict[str, list[DataFrame]] = {}
    blocked = [found.where("false")]

    def walk(parent: str, gone: DataFrame) -> None:
        going.setdefault(parent, []).append(gone)
        for child, column, _, parent_key in [k for k in FOREIGN_KEYS if k[2] == parent]:
            named = joined(gone.select("root", F.col(parent_key).alias("_parent")))
            rows = t.table(child).join(named, F.col(column) == F.col("_parent")).select("root", *PRIMARY_KEYS[child]).distinct()
            rule = DELETE_RULES[child, column]
            if rule == "cascade":
                walk(child, rows)
            elif rule == "restrict":
                blocked.append(rows.select("root"))
            else:
                cleared.setdefault(child, []).append(rows.withColumn("_column", F.lit(column)))

    walk(table, found.select("root", F.col("root").alias(key)))
    in_use = joined(reduce(DataFrame.unionByName, blocked).distinct().withColumn("_used", F.lit(True)))
    outcome = F.when(F.col("_found").isNull(), "NOT_FOUND").when(F.col("_used"), "IN_USE").otherwise("DELETED")
    outcomes = asked.join(found.withColumn("_found", F.lit(True)), "root", "left").join(in_use, "root", "left").select("root", outcome.alias("outcome"))
    outcomes = write_and_read(outcomes, f"{folder}/outcomes")
    done = joined(outcomes.where("outcome = 'DELETED'").select("root"))

    def of_deleted(parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts).join(done, "root", "left_semi").drop("root").distinct()

    removed = {name: of_deleted(parts) for name, parts in going.items()}
    changed = {}
    for name, parts in cleared.items():
        lost = of_deleted(parts).groupBy(*PRIMARY_KEYS[name]).agg(F.collect_set("_column").alias("_lost"))
        if name in removed:
            lost = lost.join(joined(removed[name]), PRIMARY_KEYS[name], "left_anti")
        columns = {c for child, c, _, _ in FOREIGN_KEYS if child == name}
        changed[name] = t.table(name).join(joined(lost), PRIMARY_KEYS[name]).select(
            *[F.when(~F.array_contains("_lost", c), F.col(c)).alias(c) if c in columns else F.col(c) for c in t.table(name).columns])
    return DeleteResult(outcomes.withColumnRenamed("root", key), removed, changed)


def settled_loans(t: Tables, as_of=DESK_AS_OF, years: int = KEPT_YEARS) -> DataFrame:
    """(issue_id, return_date) of loans that came back more than ``years`` years before ``as_of`` and owe nothing."""
    last = F.add_months(F.lit(as_date(as_of)), -12 * years)
    old = t.loans(F.col("status") == "returned", F.col("return_date") < last, F.col("issue_id").isNotNull())
    paid = t.payments.groupBy("issue_id").agg(F.sum("amount_paid").alias("_paid")).hint("merge")
    return (old.join(paid, "issue_id", "left").where(F.col("fine_amount") - F.coalesce("_paid", F.lit(0)) <= 0)
            .select("issue_id", "return_date"))
