"""Order-dependent computations spread over the cluster.

Request batches are processed "as if one at a time in seq order". Two building blocks make that
parallel without ever putting one hot key, or the whole batch, into a single window task:

* ``running_sum``: per-key running sums in seq order. Rows are cut into (key, seq-bucket) pieces; each
  piece gets a local running sum, and the piece totals (one row per piece, tiny) get a running sum per
  key that is joined back as an offset. A hot key is therefore split across as many tasks as it has
  buckets.
* ``assign_ids``: gap-free increasing surrogate keys in seq order. Rows are counted per seq bucket, the
  bucket counts (one row per bucket) are turned into offsets, and rows are numbered within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a seq bucket: at most this many rows of one key share one window task.
BUCKET_WIDTH = 1 << 16


def _bucket(order: str, width: int) -> Column:
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def _join_on_keys(rows: DataFrame, pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-(key, bucket) values to rows; NULL keys match NULL keys (they form one group)."""
    r, p = rows.alias("_r"), pieces.alias("_p")
    cond = [F.col(f"_r.{k}").eqNullSafe(F.col(f"_p.{k}")) for k in keys] + [F.col("_r._bkt") == F.col("_p._bkt")]
    extra = [F.col(f"_p.{c}") for c in pieces.columns if c not in keys and c != "_bkt"]
    return r.join(p, cond, "inner").select("_r.*", *extra)


def running_sums(df: DataFrame, keys: list[str], order: str, values: dict[str, Column],
                 inclusive: bool = False, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add, for each output name, the sum of its value over earlier rows of the same key.

    ``inclusive`` also counts the row itself. ``order`` must be unique within a key. Sums over no rows
    are 0.
    """
    end = 0 if inclusive else -1
    names = list(values)
    base = df.withColumn("_bkt", _bucket(order, width))
    for n, v in values.items():
        base = base.withColumn(f"_v_{n}", v)
    w_local = Window.partitionBy(*keys, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = base
    for n in names:
        local = local.withColumn(f"_l_{n}", F.coalesce(F.sum(f"_v_{n}").over(w_local), F.lit(0)))
    totals = base.groupBy(*keys, "_bkt").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    w_bucket = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bkt", *[
        F.coalesce(F.sum(f"_t_{n}").over(w_bucket), F.lit(0)).alias(f"_o_{n}") for n in names])
    out = _join_on_keys(local, offsets, keys)
    for n in names:
        out = out.withColumn(n, F.col(f"_l_{n}") + F.col(f"_o_{n}"))
    drop = ["_bkt"] + [f"_{p}_{n}" for n in names for p in ("v", "l", "o")]
    return out.drop(*drop)


def running_min(df: DataFrame, keys: list[str], order: str, value: str, out: str, inclusive: bool = True,
                width: int = BUCKET_WIDTH) -> DataFrame:
    """Per-key running minimum of ``value`` over earlier rows (and the row itself when inclusive).

    NULL values are skipped; the result is NULL when no earlier row has a value.
    """
    end = 0 if inclusive else -1
    base = df.withColumn("_bkt", _bucket(order, width))
    w_local = Window.partitionBy(*keys, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumn("_lm", F.min(value).over(w_local))
    totals = base.groupBy(*keys, "_bkt").agg(F.min(value).alias("_tm"))
    w_bucket = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bkt", F.min("_tm").over(w_bucket).alias("_om"))
    return (_join_on_keys(local, offsets, keys)
            .withColumn(out, F.least(F.col("_lm"), F.col("_om")))
            .drop("_bkt", "_lm", "_om"))


def last_before(df: DataFrame, keys: list[str], order: str, value: Column, present: Column, out: str,
                inclusive: bool = False, width: int = BUCKET_WIDTH) -> DataFrame:
    """Per key, the ``value`` of the latest earlier row where ``present`` holds (NULL when none).

    The value is carried in a struct so that a present NULL value is told apart from "no such row";
    the output column is that struct's single field ``v``.
    """
    end = 0 if inclusive else -1
    base = (df.withColumn("_bkt", _bucket(order, width))
            .withColumn("_pv", F.when(present, F.struct(value.alias("v")))))
    w_local = Window.partitionBy(*keys, "_bkt").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = base.withColumn("_lv", F.last("_pv", ignorenulls=True).over(w_local))
    totals = base.groupBy(*keys, "_bkt").agg(F.max_by("_pv", F.when(F.col("_pv").isNotNull(), F.col(order))).alias("_tv"))
    w_bucket = Window.partitionBy(*keys).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bkt", F.last("_tv", ignorenulls=True).over(w_bucket).alias("_ov"))
    return (_join_on_keys(local, offsets, keys)
            .withColumn(out, F.coalesce(F.col("_lv"), F.col("_ov")).getField("v"))
            .withColumn(f"{out}_found", F.coalesce(F.col("_lv"), F.col("_ov")).isNotNull())
            .drop("_bkt", "_pv", "_lv", "_ov"))


def row_ranks(df: DataFrame, keys: list[str], order: str, out: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """1-based rank of each row within its key in ``order`` order (``order`` unique within a key)."""
    return running_sums(df, keys, order, {out: F.lit(1)}, inclusive=True, width=width)


def assign_ids(df: DataFrame, order: str, base: Column | int, out: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """New ids base+1, base+2, ... in ``order`` order, gap-free.

    ``base`` may be a literal or a column holding the current maximum (constant over the rows).
    """
    b = df.withColumn("_bkt", _bucket(order, width))
    counts = b.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    # One row per non-empty bucket: a global window here orders bucket counts, not the rows.
    w_all = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bkt", F.coalesce(F.sum("_n").over(w_all), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_bkt").orderBy(order)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return (b.withColumn("_rn", F.row_number().over(w_in))
            .join(offsets, on="_bkt", how="inner")
            .withColumn(out, (base_col + F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_bkt", "_rn", "_off"))
