"""Helpers that several corpus operators share: written intermediate tables, size-checked broadcasts, running sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.session import work_dir, write_and_read

# Most rows of a narrow table that are sent whole to every executor.
BROADCAST_ROWS = 4_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written to a new folder under the shared checkpoint folder and read back.

    A lost executor then costs a re-read, and every later use sees the same rows in the same partitions.
    """
    return write_and_read(df, work_dir(df.sparkSession, "llm", name))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; else as it is, for a shuffled join.

    ``df`` should be a written table, as it is counted first.
    """
    return F.broadcast(df) if df.count() <= rows else df


def running_sums(df: DataFrame, order: list[str], value: str, groups: list[str] = []) -> DataFrame:
    """Add ``index`` and ``before``: the number of rows and the sum of ``value`` earlier in the group.

    Rows are range-partitioned by group and order and written once. Each partition's totals give the
    offsets of the next ones, so neither a group nor the whole table is ever summed in one task. Ties,
    repeated rows included, keep one fixed order. ``groups`` must hold no nulls.
    """
    ranged = written(df.withColumn("_tie", F.monotonically_increasing_id())
                     .repartitionByRange(*groups, *order, "_tie").withColumn("_part", F.spark_partition_id()), "ranges")
    keys = [*groups, "_part"]
    totals = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                     for c in ("_rows", "_sum")])
    within = Window.partitionBy(*keys).orderBy(*order, "_tie")
    above = within.rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(offsets, keys)
            .withColumn("index", F.col("_rows_before") + F.row_number().over(within) - 1)
            .withColumn("before", F.col("_sum_before") + F.coalesce(F.sum(value).over(above), F.lit(0)))
            .drop("_tie", "_part", "_rows_before", "_sum_before"))
