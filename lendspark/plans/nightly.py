"""Nightly jobs: dashboard refresh, overdue sweep and integrity report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.rules import as_date
from lendspark.operators import circulation as C
from lendspark.operators import integrity as G
from lendspark.operators import reports as R
from lendspark.operators import views as V
from lendspark.plans.publish import current_version, publish
from lendspark.session import cut_lineage
from lendspark.sources.tables import Tables, dedupe_ledger

LEDGER = "ledger"


def dashboard_refresh(t: Tables, out_root: str, as_of=V.DEFAULT_AS_OF, trend_days: int = 14,
                      feed: int = 8) -> DataFrame:
    """Recompute the four dashboard outputs from one state of the tables and publish them together.

    Each input is one DataFrame whose file listing is taken once, and all four outputs are built from
    those same DataFrames, so they read the same files (exports are immutable; new data arrives as new
    files). The new outputs replace the previous ones only when all four are written (one commit record).
    """
    spark = t.spark
    frozen = t.replace(**{n: t.table(n) for n in ("books", "book_issues", "students", "categories")})
    outputs = {
        "headline": V.dashboard_stats(frozen, as_of),
        "issues_trend": R.issues_trend(frozen, as_of, trend_days),
        "category_distribution": R.category_distribution(frozen),
        "recent_activity": R.recent_activity(frozen, feed),
    }
    version = publish(spark, out_root, "dashboard", outputs)
    return spark.read.parquet(f"{version}/headline")


def nightly_overdue_sweep(spark: SparkSession, t: Tables, out_root: str, as_of=C.LEDGER_AS_OF) -> DataFrame:
    """Mark unreturned loans past due as overdue and publish the swept ledger as a new version.

    The input is the latest committed ledger version under ``out_root`` (the export on the first run),
    so a rerun after a completed run finds nothing to change, and a rerun after a crash (no commit)
    repeats the same sweep. Returns the loans that changed.
    """
    day = as_date(as_of)
    prev = current_version(spark, out_root, LEDGER)
    base = spark.read.parquet(f"{prev}/book_issues") if prev else t.book_issues
    ledger = cut_lineage(dedupe_ledger(base, t.export_rows("book_issues")))
    due = (F.col("status") == "issued") & F.col("return_date").isNull() & (F.col("due_date") < F.lit(day))
    changed = ledger.filter(due).select("issue_id", "student_id", "book_id", "due_date",
                                        F.datediff(F.lit(day), F.col("due_date")).alias("days_overdue"))
    swept = C.flag_overdue(ledger, day)
    version = publish(spark, out_root, LEDGER, {"book_issues": swept, "changes": changed})
    return spark.read.parquet(f"{version}/changes")


def integrity_report(t: Tables, out_root: str) -> DataFrame:
    """Every domain, uniqueness, reference and row-rule violation, written as one report."""
    version = publish(t.spark, out_root, "integrity", {"violations": G.all_violations(t)})
    return t.spark.read.parquet(f"{version}/violations")
