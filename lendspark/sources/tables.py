"""Typed access to the library's table exports.

``read_export`` reads one export and returns it with exactly the declared columns and types; a column
the export lacks is filled with its declared default. ``Tables`` is the bundle every operator takes: it
reads each table lazily, once, and offers the de-duplicated views most jobs start from (one row per
loan, payment or request).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.text import norm_enum
from lendspark.session import BROADCAST_ROWS
from lendspark.sources.schemas import ENUM_COLUMNS, TABLE_NAMES, TABLES, struct_of

SELF_DESCRIBING = ("parquet", "orc")
# Rows of a table that one task may de-duplicate; each takes a few hundred bytes of its memory.
TASK_ROWS = 1 << 19


def export_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _default(expr: str | None, dtype, now: dt.datetime | None) -> Column:
    if expr is None:
        return F.lit(None).cast(dtype)
    if expr == "now":
        return (F.lit(now).cast(dtype) if now is not None else F.current_timestamp().cast(dtype))
    if expr == "today":
        return (F.lit(now.date()) if now is not None else F.current_date()).cast(dtype)
    return F.expr(expr).cast(dtype)


def conform(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Select the declared columns in order, cast to their declared types, defaults for absent ones."""
    present = set(df.columns)
    cols = []
    for col, dtype, default in TABLES[name]:
        c = F.col(col).cast(dtype) if col in present else _default(default, dtype, now)
        cols.append(c.alias(col))
    return df.select(*cols)


def read_export(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
                now: dt.datetime | None = None, options: dict | None = None) -> DataFrame:
    """One table export with its declared schema.

    Parquet and ORC carry their own schema, so absent columns are detected and defaulted. CSV and JSON
    are read with the declared schema directly (no inference pass over the data).
    """
    reader = spark.read.options(**(options or {}))
    path = export_path(root, name, fmt)
    if fmt in SELF_DESCRIBING:
        df = reader.format(fmt).load(path)
    else:
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.schema(struct_of(name)).format(fmt).load(path)
    return conform(df, name, now)


def normalise_enums(df: DataFrame, name: str) -> DataFrame:
    """Trim and lower-case the enumeration columns of a table."""
    for c in ENUM_COLUMNS.get(name, []):
        df = df.withColumn(c, norm_enum(F.col(c)))
    return df


def unsorted_partitions(spark: SparkSession) -> int:
    """The most partitions into which Spark writes rows straight from a scan.

    For more of them a task first gathers and sorts what it read. A few bytes of a ledger's files hold a row, so this
    would be over ten million rows for one piece of a file.
    """
    return int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def spread(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Partition by ``key`` for work that holds a partition's rows in memory.

    Spark sizes partitions by their compressed bytes and the number of cores, so tasks would grow with the table.
    With more ``rows`` than that suits, the number of partitions follows from them instead.
    """
    parts = -(-(rows or 0) // TASK_ROWS)
    spark = df.sparkSession
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions") or 0)
    most = unsorted_partitions(spark)
    if parts <= spark.sparkContext.defaultParallelism and (shuffles <= most or parts <= 1):
        return df.repartition(key)
    # With fewer partitions than shuffles have, a later join shuffles the rows again, from tasks that are small by then.
    return df.repartition(min(max(parts, shuffles), most), key)


def dedupe_ledger(book_issues: DataFrame, rows: int | None = None) -> DataFrame:
    """One row per loan with the status trimmed and lower-cased.

    Rows repeating an issue_id are identical copies in the export, so any one is kept. The normalised
    status is part of the de-duplication key (copies agree on it), which keeps every remaining
    aggregation buffer fixed-width, so the de-duplication is a hash aggregate rather than a sort. Rows
    are hash-partitioned by issue_id alone (copies are rare, so combining before the shuffle would save
    little), which lets later joins on issue_id reuse the partitioning; unused columns are pruned
    before the shuffle. ``rows``, about how many there are, bounds the rows of a task (see ``spread``).
    """
    return spread(book_issues.withColumn("status", norm_enum(F.col("status"))), "issue_id", rows).dropDuplicates(["issue_id", "status"])


class Tables:
    """Lazily loaded bundle of the library's tables.

    Built either from a folder of exports (``Tables.load``) or from DataFrames (``Tables(frames)``).
    Attribute access returns the raw typed table; ``ledger``, ``payments`` and ``requests`` return the
    de-duplicated views.
    """

    def __init__(self, frames: dict[str, DataFrame] | None = None, spark: SparkSession | None = None,
                 root: str | None = None, fmt: str = "parquet", now: dt.datetime | None = None):
        self._frames = dict(frames or {})
        self._spark, self._root, self._fmt, self._now = spark, root, fmt, now
        self._derived: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet", now: dt.datetime | None = None) -> "Tables":
        return cls(spark=spark, root=root, fmt=fmt, now=now)

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLES:
                raise KeyError(name)
            if self._root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_export(self._spark, self._root, name, self._fmt, self._now)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables replaced (the others are shared)."""
        merged = {n: f for n, f in self._frames.items()}
        merged.update(frames)
        new = Tables(merged, spark=self._spark, root=self._root, fmt=self._fmt, now=self._now)
        new._rows = self._rows
        return new

    def export_rows(self, name: str) -> int | None:
        """Rows in the export of a table, which Parquet and ORC files state; None if that isn't known without a scan.

        Tables put in place of an export are about as long.
        """
        if self._root is None or self._fmt not in SELF_DESCRIBING:
            return None
        if name not in self._rows:
            self._rows[name] = read_export(self._spark, self._root, name, self._fmt, self._now).count()
        return self._rows[name]

    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES

    def shuffled(self, name: str) -> DataFrame:
        """A table for a join with many rows, with a hint not to broadcast it if it is long.

        Of a few columns the planner expects only their share of the compressed files, so it takes a long table of keys
        for a small one, which the session's own process would then have to hold.
        """
        return self.table(name).hint("merge") if (self.export_rows(name) or 0) > BROADCAST_ROWS else self.table(name)

    @property
    def ledger(self) -> DataFrame:
        """One row per loan, status normalised."""
        if "ledger" not in self._derived:
            self._derived["ledger"] = dedupe_ledger(self.book_issues, self.export_rows("book_issues"))
        return self._derived["ledger"]

    def loans(self, *conds) -> DataFrame:
        """One row per loan among those meeting ``conds`` (status already normalised).

        The conditions are applied before the de-duplication so that they reach the Parquet scan and
        shrink the shuffle; copies of a loan are identical, so filtering first changes nothing.
        """
        df = self.book_issues.withColumn("status", norm_enum(F.col("status")))
        for c in conds:
            df = df.filter(c)
        return spread(df, "issue_id", self.export_rows("book_issues")).dropDuplicates(["issue_id", "status"])

    @property
    def payments(self) -> DataFrame:
        """One row per payment_id (repeated payment rows are identical copies)."""
        if "payments" not in self._derived:
            self._derived["payments"] = spread(self.fine_payments, "payment_id", self.export_rows("fine_payments")).dropDuplicates(["payment_id"])
        return self._derived["payments"]

    @property
    def requests(self) -> DataFrame:
        """One row per request seq (redelivered requests are identical copies).

        The route is part of the de-duplication key (copies agree on it), so a filter on the route is
        applied before the shuffle and the aggregation stays hash-based for routes with flat fields.
        """
        if "requests" not in self._derived:
            self._derived["requests"] = self.api_requests.dropDuplicates(["seq", "route"])
        return self._derived["requests"]
