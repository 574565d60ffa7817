"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import running_sums


def contiguous_shards(docs: DataFrame, size_col: str, shards: int, order: list[str]) -> DataFrame:
    """Split ``docs`` into ``shards`` runs of ``order`` with nearly equal sums of ``size_col``.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, without gaps from 0). A row goes
    to the shard that holds the middle of its bytes, so a shard differs from an equal share by at most one
    row's size, and a row larger than a share leaves the shards beside it smaller or empty. Null sizes count
    as 0, null order keys come first, and ties and repeated rows keep one fixed order. An empty table gives
    an empty result. Columns named ``shard``, ``slot``, ``index`` or ``before`` are replaced.
    """
    docs = docs.drop("shard", "slot", "index", "before").withColumn("_size", F.coalesce(F.col(size_col), F.lit(0)).cast("long"))
    rows = running_sums(docs, order, "_size")
    total = rows.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    middle = F.col("before") + F.col("_size") / 2
    rows = rows.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    # One row per shard: at which place of the global order it starts.
    starts = rows.groupBy("shard").agg(F.min("index").alias("_start"))
    return (rows.join(F.broadcast(starts), "shard").withColumn("slot", F.col("index") - F.col("_start"))
            .select(*[c for c in docs.columns if c != "_size"], "shard", "slot"))
