"""Streaming jobs over the table exports read as file streams.

Every job reads its input as a stream with the declared schema, keeps its state in the checkpoint
folder it is given, and writes through an idempotent sink: either Spark's file sink (exactly once by
its own log) or ``foreachBatch`` writing each micro-batch to a folder named by the batch id with
overwrite, so a batch replayed after a restart replaces its own output instead of adding to it.
Repeated rows are dropped with streaming de-duplication on the table's key, across micro-batches.

``run_*`` functions start the stream, process everything available (``availableNow``), stop, and
return the final result read back from the sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from lendspark.functions.rules import TOTAL
from lendspark.functions.text import norm_enum
from lendspark.operators.audit import audit_payments
from lendspark.operators.circulation import loan_balances
from lendspark.operators.requests import with_errors
from lendspark.sources.schemas import struct_of
from lendspark.session import read_if_written
from lendspark.sources.tables import Tables


def export_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the export ``<root>/<name>.parquet``, which is one file or a folder of part files."""
    r = spark.readStream.schema(struct_of(name))
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    # Spark streams a plain path only if it is a folder; a pattern may also match a file.
    return r.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder holding rows of table ``name``."""
    r = spark.readStream.schema(struct_of(name))
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(path)


def _batch_writer(out: str):
    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")
    return write


def _run(query_df: DataFrame, mode: str, ckpt: str, batch_sink=None, file_sink: str | None = None) -> None:
    """Process everything available, then stop; either ``foreachBatch(batch_sink)`` or a Parquet file sink."""
    w = query_df.writeStream.outputMode(mode).option("checkpointLocation", ckpt).trigger(availableNow=True)
    q = w.foreachBatch(batch_sink).start() if batch_sink is not None else w.format("parquet").option("path", file_sink).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _latest(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The last emitted row per key across the batch folders (empty when nothing was emitted)."""
    rows = read_if_written(spark, out)
    if rows is None:
        return spark.createDataFrame([], schema)
    w = [F.max_by(F.struct(*[c for c in rows.columns if c not in keys and c != "epoch"]), "epoch").alias("_v")]
    return rows.groupBy(*keys).agg(*w).select(*keys, "_v.*")


# ---------------------------------------------------------------------------------------------

def stock_levels_query(loans: DataFrame) -> DataFrame:
    """Copies out per book (issued, overdue or lost), each loan counted once across micro-batches."""
    return (loans.select("issue_id", "book_id", "status")
            .filter(norm_enum(F.col("status")).isin("issued", "overdue", "lost")).dropDuplicates(["issue_id"])
            .groupBy("book_id").agg(F.count(F.lit(1)).alias("copies_out")))


def run_stock_levels(loans: DataFrame, books: DataFrame, out: str) -> DataFrame:
    _run(stock_levels_query(loans), "update", f"{out}/_checkpoint", _batch_writer(f"{out}/levels"))
    levels = _latest(books.sparkSession, f"{out}/levels", ["book_id"], "book_id long, copies_out long")
    return (books.select("book_id", "total_copies").join(levels, "book_id", "left")
            .withColumn("copies_out", F.coalesce("copies_out", F.lit(0)).cast("long"))
            .withColumn("available_copies", (F.col("total_copies") - F.col("copies_out")).cast("long")))


def issues_trend_query(loans: DataFrame, watermark: str | None = None) -> DataFrame:
    """Loans per issue day, each loan counted once; late rows count unless a watermark is opted into."""
    df = loans.select("issue_id", "issue_date")
    if watermark:
        df = df.withColumn("_ts", F.col("issue_date").cast("timestamp")).withWatermark("_ts", watermark)
    return (df.dropDuplicates(["issue_id"]).groupBy(F.col("issue_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("issued_count")))


def run_issues_trend(loans: DataFrame, out: str, watermark: str | None = None) -> DataFrame:
    _run(issues_trend_query(loans, watermark), "update", f"{out}/_checkpoint", _batch_writer(f"{out}/days"))
    return _latest(loans.sparkSession, f"{out}/days", ["day"], "day date, issued_count long")


def run_audit_log(payments: DataFrame, out: str) -> DataFrame:
    """Audit rows for streamed payments, once per payment_id, through the exactly-once file sink."""
    rows = audit_payments(payments.dropDuplicates(["payment_id"]))
    _run(rows, "append", f"{out}/_checkpoint", file_sink=f"{out}/audit_log")
    return payments.sparkSession.read.schema(
        "record_id long, table_name string, action string, changed_by string, details string").parquet(f"{out}/audit_log")


# Requests in order -----------------------------------------------------------------------------

LANDED = "seq long, route string, issue_id long, amount decimal(8,2), admin_id long"


def _waiting_before(spark: SparkSession, out: str, step: int | None = None) -> tuple[DataFrame | None, int]:
    """What waited after the last step (before ``step``), and that step's number, -1 if there was none."""
    rows = read_if_written(spark, f"{out}/waiting")
    if rows is None:
        return None, -1
    earlier = rows if step is None else rows.where(F.col("step") < step)
    last = earlier.agg(F.max("step")).first()[0]
    return (None, -1) if last is None else (rows.where(F.col("step") == last).drop("step"), last)


def _release(spark: SparkSession, out: str, step: int, rows: DataFrame, mark: int) -> None:
    """Pass on the requests among ``rows`` up to ``mark`` and keep the others, with one row that holds the mark."""
    due = (F.col("seq") <= mark) & F.col("route").isNotNull()
    rows.where(due).write.mode("overwrite").parquet(f"{out}/released/step={step}")
    marker = spark.createDataFrame([(mark, None, None, None, None)], LANDED)
    rows.where(F.col("seq") > mark).unionByName(marker).write.mode("overwrite").parquet(f"{out}/waiting/step={step}")


def run_in_order(requests: DataFrame, out: str, complete: bool) -> DataFrame:
    """Pass on streamed requests in the order of their numbers, however they arrive; returns them as a stream.

    The log numbers its requests 1, 2, 3 and so on. A request waits until all with lower numbers have arrived, also
    from one run to the next. ``complete`` says that the log has ended: what still waits is then passed on, and
    a request that comes later all the same follows at once. Each request is passed on once, however often it is
    delivered. Each micro-batch writes what it passes on and what waits under its own number, from what waited
    before it, so that a repeated micro-batch replaces its own output.
    """
    spark = requests.sparkSession

    def sink(df: DataFrame, epoch: int) -> None:
        step = 2 * epoch
        waiting, _ = _waiting_before(df.sparkSession, out, step)
        before = 0 if waiting is None else waiting.agg(F.min("seq")).first()[0]
        start = df.sparkSession.createDataFrame([(0, None, None, None, None)], LANDED) if waiting is None else waiting
        df.persist()
        rows = df.unionByName(start)
        # The mark moves to the first number from the old mark on whose successor is missing.
        numbers = rows.select("seq").where(F.col("seq") >= before)
        ends = numbers.join(numbers.select((F.col("seq") - 1).alias("seq")), "seq", "left_anti")
        _release(df.sparkSession, out, step, rows, ends.agg(F.min("seq")).first()[0])
        df.unpersist()

    columns = [c.split()[0] for c in LANDED.split(", ")]
    _run(requests.select(*columns).dropDuplicates(["seq"]), "append", f"{out}/_checkpoint", sink)
    if complete:
        waiting, step = _waiting_before(spark, out)
        # Even steps are micro-batches; the odd one after them is the end of the log.
        if waiting is not None and step % 2 == 0:
            _release(spark, out, step + 1, waiting, waiting.agg(F.max("seq")).first()[0])
    return spark.readStream.schema(LANDED).parquet(f"{out}/released/*")


# Fine payments ---------------------------------------------------------------------------------

PAY_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("issue_id", T.LongType()),
                        T.StructField("amount_cents", T.LongType()), T.StructField("outcome", T.StringType()),
                        T.StructField("balance_cents", T.LongType()), T.StructField("settled", T.BooleanType()),
                        T.StructField("admin_id", T.LongType())])
PAY_STATE = T.StructType([T.StructField("balance_cents", T.LongType())])


def payment_decider():
    """The per-loan decision function, built here so it is shipped to executors by value."""
    columns = [f.name for f in PAY_OUT.fields]

    def decide(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        """One loan's payments of a micro-batch in seq order against the balance carried in state."""
        rows = pd.concat(list(batches)).sort_values("seq")
        bal = int(state.get[0] if state.exists else rows["balance0_cents"].iloc[0])
        out = []
        for r in rows.itertuples(index=False):
            amt = None if pd.isna(r.amount_cents) else int(r.amount_cents)
            outcome = "NON_POSITIVE" if amt is None or amt <= 0 else "EXCEEDS_BALANCE" if amt > bal else "OK"
            if outcome == "OK":
                bal -= amt
            out.append((r.seq, r.issue_id, amt, outcome, bal, outcome == "OK" and bal <= 0, r.admin_id))
        state.update((bal,))
        yield pd.DataFrame(out, columns=columns).astype(
            {"seq": "int64", "issue_id": "Int64", "amount_cents": "Int64", "balance_cents": "Int64", "admin_id": "Int64"})

    return decide


def fine_payments_query(requests: DataFrame, balances: DataFrame) -> DataFrame:
    """Payment decisions per loan with the balance kept in checkpointed state (integer cents).

    ``requests`` come in seq order from one micro-batch to the next. Those that name no known loan need no
    balance and are refused without being grouped.
    """
    req = requests.filter(F.col("route") == "pay_fine")
    bal = balances.select("issue_id", (F.col("balance0") * 100).cast("long").alias("balance0_cents"))
    j = (req.join(bal, "issue_id", "left")
         .select("seq", "issue_id", (F.col("amount") * 100).cast("long").alias("amount_cents"), "balance0_cents", "admin_id"))
    decided = j.where("balance0_cents is not null").groupBy("issue_id").applyInPandasWithState(
        payment_decider(), PAY_OUT, PAY_STATE, "append", GroupStateTimeout.NoTimeout)
    unknown = j.where("balance0_cents is null").select(
        "seq", "issue_id", "amount_cents", F.lit("LOAN_NOT_FOUND").alias("outcome"), F.lit(None).cast("long").alias("balance_cents"),
        F.lit(False).alias("settled"), "admin_id")
    return decided.unionByName(unknown)


def payment_outcomes(decisions: DataFrame) -> DataFrame:
    cents = lambda c: (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast(TOTAL)
    return decisions.select("seq", "issue_id", (F.col("amount_cents").cast("decimal(20,0)") / 100).cast("decimal(8,2)").alias("amount"),
                            "outcome", cents("balance_cents").alias("balance_after"), "settled")


def run_fine_payments(requests: DataFrame, t: Tables, out: str, complete: bool = True) -> DataFrame:
    """Decide streamed fine payments in seq order, whatever order they arrive in.

    With ``complete`` false the log goes on: payments after a missing number wait for it, also over several runs.
    """
    def sink(df: DataFrame, epoch: int) -> None:
        df.persist()
        df.write.mode("overwrite").parquet(f"{out}/decisions/epoch={epoch}")
        (df.filter(F.col("outcome") == "OK")
         .select("seq", "issue_id", (F.col("amount_cents").cast("decimal(20,0)") / 100).cast("decimal(8,2)").alias("amount_paid"),
                 F.col("admin_id").alias("collected_by"))
         .write.mode("overwrite").parquet(f"{out}/accepted_payments/epoch={epoch}"))
        df.unpersist()
    ordered = run_in_order(requests, f"{out}/in_order", complete)
    _run(fine_payments_query(ordered, loan_balances(t)), "append", f"{out}/_checkpoint", sink)
    spark = requests.sparkSession
    rows = read_if_written(spark, f"{out}/decisions")
    if rows is None:
        rows = spark.createDataFrame([], PAY_OUT)
    return payment_outcomes(rows)


# Request intake --------------------------------------------------------------------------------

def run_request_ingest(requests: DataFrame, out: str) -> DataFrame:
    """De-duplicate the request log by seq, land valid requests and quarantine invalid ones with errors."""
    checked = with_errors(requests.dropDuplicates(["seq"]))

    def sink(df: DataFrame, epoch: int) -> None:
        df.persist()
        df.filter("is_valid").drop("errors", "is_valid").write.mode("overwrite").parquet(f"{out}/requests/epoch={epoch}")
        df.filter(~F.col("is_valid")).write.mode("overwrite").parquet(f"{out}/quarantine/epoch={epoch}")
        df.unpersist()
    _run(checked, "append", f"{out}/_checkpoint", sink)
    spark = requests.sparkSession
    parts = []
    for sub, valid in (("requests", True), ("quarantine", False)):
        rows = read_if_written(spark, f"{out}/{sub}")
        if rows is not None:
            parts.append(rows.select("seq", "route", "received_at", F.lit(valid).alias("is_valid")))
    if not parts:
        return spark.createDataFrame([], "seq long, route string, received_at timestamp, is_valid boolean")
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res
