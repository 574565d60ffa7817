"""Versioned outputs: write a complete new version, then commit it with one small record.

Readers take the latest committed version. A crash before the commit leaves an unused folder and the
previous version stays current, so a rerun is safe; nothing is ever written over a folder being read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.session import read_if_written

COMMITS = "_commits"


def new_version_path(out_root: str, label: str) -> str:
    return f"{out_root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def commit(spark: SparkSession, out_root: str, version: str, label: str, outputs: list[str]) -> None:
    """Record ``version`` (all of whose ``outputs`` are written) as the current one."""
    rec = spark.createDataFrame([(label, version, ",".join(outputs), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                "label string, version string, outputs string, committed_at timestamp_ntz")
    rec.coalesce(1).write.mode("append").parquet(f"{out_root.rstrip('/')}/{COMMITS}")


def current_version(spark: SparkSession, out_root: str, label: str) -> str | None:
    """Path of the latest committed version with ``label``, or None."""
    commits = read_if_written(spark, f"{out_root.rstrip('/')}/{COMMITS}")
    if commits is None:
        return None
    row = (commits.filter(F.col("label") == label)
           .agg(F.max_by("version", "committed_at").alias("v")).first())
    return row.v if row else None


def committed_versions(spark: SparkSession, out_root: str, label: str) -> list[str]:
    """Paths of all committed versions with ``label``, oldest first: one for each run of the job."""
    commits = read_if_written(spark, f"{out_root.rstrip('/')}/{COMMITS}")
    return [] if commits is None else [r.version for r in commits.filter(F.col("label") == label).orderBy("committed_at").collect()]


def publish(spark: SparkSession, out_root: str, label: str, outputs: dict[str, DataFrame]) -> str:
    """Write every output under a new version folder, then commit the version; returns its path."""
    version = new_version_path(out_root, label)
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    commit(spark, out_root, version, label, list(outputs))
    return version
