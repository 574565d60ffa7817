"""Session and scratch-space helpers.

Jobs never invent machine-local folders: anything they write for lineage cutting or as scratch goes
under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "lendspark", shuffle_partitions: int | None = None,
                  extra: dict | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC clock, AQE on, UI off."""
    b = SparkSession.builder.master(master).appName(app)
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    b = (b
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()

# Rows that a join may copy to every executor, which the session's own process has to gather first.
BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster must name one in ``spark.checkpoint.dir``. Only a local session, whose tasks all run on this
    machine, gets a temporary folder when it names none.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lendspark-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints")
    return d.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    return "/".join([checkpoint_root(spark), "lendspark", *parts, uuid.uuid4().hex])


def cut_lineage(df):
    """Reliable checkpoint into the shared checkpoint folder (never a local checkpoint)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_if_written(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None if nothing was written there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def write_and_read(df, path: str):
    """Cut lineage by writing ``df`` as Parquet to a new ``path`` and reading it back.

    Unlike an RDD checkpoint, the re-read table keeps file statistics (for join planning), column
    pruning and filter pushdown.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def joins_of(written):
    """A function that readies frames for joins by the keys of ``written``, a table read from Parquet files or a checkpoint.

    Files of sorted keys are many times smaller than their rows in memory, so the planner takes long tables for small
    ones and broadcasts them. If ``written`` is long, the frames get a hint not to. What a join returns has lost it.
    """
    long = written.count() > BROADCAST_ROWS
    return lambda df: df.hint("merge") if long else df
