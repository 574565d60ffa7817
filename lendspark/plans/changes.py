"""Change sets: what a job changes in the tables, written beside its result.

A job never rewrites the exports it reads. It publishes one version that holds its result, the new and
changed rows of each table it touches, the keys it removes and its audit rows. ``apply_changes`` lays such
a version over the tables, so that the next job works on what the last one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.plans.publish import current_version, publish
from lendspark.session import read_if_written
from lendspark.sources.schemas import PRIMARY_KEYS
from lendspark.sources.tables import Tables

RESULT, AUDIT, REMOVED = "result", "audit_log", "_removed"
# Stored rows give way to changed rows with the same key. A book's author links are replaced together.
REPLACE_KEYS = {**PRIMARY_KEYS, "book_authors": ["book_id"]}


def rows_with(table: DataFrame, key: str, updates: DataFrame) -> DataFrame:
    """The rows of ``table`` that ``updates`` names by ``key``, with its other columns in place of theirs."""
    new = [c for c in updates.columns if c != key]
    renamed = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in new])
    return table.join(renamed, key).select(*[F.col(f"_new_{c}").cast(table.schema[c].dataType).alias(c) if c in new else F.col(c)
                                            for c in table.columns])


def last_log_id(spark: SparkSession, out_root: str, label: str) -> int:
    """The highest log_id of the version before this one, 0 if there is none."""
    before = current_version(spark, out_root, label)
    log = read_if_written(spark, f"{before}/{AUDIT}") if before else None
    return int(log.agg(F.max("log_id")).first()[0] or 0) if log is not None else 0


def publish_changes(t: Tables, out_root: str, label: str, result: DataFrame, changed: dict[str, DataFrame] | None = None,
                    removed: dict[str, DataFrame] | None = None, **others: DataFrame) -> DataFrame:
    """Write a job's result and changes as one version; returns the result as written.

    ``changed`` has whole rows by table, ``removed`` the keys of rows that go; ``others`` are written as named.
    """
    outputs = {RESULT: result, **(changed or {}), **{f"{n}{REMOVED}": df for n, df in (removed or {}).items()}, **others}
    version = publish(t.spark, out_root, label, outputs)
    return t.spark.read.parquet(f"{version}/{RESULT}")


def apply_changes(t: Tables, version: str) -> Tables:
    """The tables as they are after the published changes in the folder ``version``."""
    frames = {}
    for name, keys in REPLACE_KEYS.items():
        new = read_if_written(t.spark, f"{version}/{name}")
        gone = read_if_written(t.spark, f"{version}/{name}{REMOVED}")
        if new is None and gone is None:
            continue
        table = t.table(name)
        for df in (gone, new):
            if df is not None:
                table = table.join(df.select(*keys).distinct(), keys, "left_anti")
        table = table.select(*t.table(name).columns)
        frames[name] = table if new is None else table.unionByName(new)
    return t.replace(**frames)
