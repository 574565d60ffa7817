"""Bulk load of the raw exports into typed, normalised, de-duplicated tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.sources.schemas import TABLE_NAMES
from lendspark.sources.tables import normalise_enums, read_export


def load_tables(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "parquet",
                now: dt.datetime | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read every export with its declared schema, fill defaults, normalise enumerations, drop exact repeats.

    Returns the load report (table_name, rows_read, rows_loaded, rows_repeated) and the loaded tables. With
    ``out_dir`` each typed table is written there and the returned tables read back from it, so loading
    twice gives the same tables.
    """
    loaded, report = {}, []
    for name in TABLE_NAMES:
        raw = normalise_enums(read_export(spark, root, name, fmt, now), name)
        table = raw.dropDuplicates()
        if out_dir:
            table.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
            table = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
        loaded[name] = table
        # Written tables are counted from their files, so the rows are shuffled once, for the write.
        counts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("what"), "n") for c, df in (("read", raw), ("loaded", table))]
        report.append(counts[0].unionByName(counts[1])
                      .agg(F.sum(F.when(F.col("what") == "read", F.col("n"))).alias("rows_read"),
                           F.sum(F.when(F.col("what") == "loaded", F.col("n"))).alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded",
                              (F.col("rows_read") - F.col("rows_loaded")).alias("rows_repeated")))
    return reduce(DataFrame.unionByName, report), loaded
