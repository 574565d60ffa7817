"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, its distinct turns in order, from rows of conv_id, turn, role and text.

    Null roles and texts become empty; rows without a conversation are left out.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), empty("role"), empty("text"))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """The text of a list of turns: each has a header with its role, its text and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _trained(turns: Column) -> Column:
    """Character ranges of the rendered text that count in training: texts and end marks of the trained role."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        text = state["at"] + F.length(_header(t))
        end = text + F.length(_body(t))
        span = F.array(F.struct(text.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.struct(end.cast("long").alias("at"), F.when(t["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def preference_pairs(turns: DataFrame, pairs: DataFrame) -> DataFrame:
    """Render each pair's longest common run of first turns once, and what follows on either side.

    ``turns`` has conv_id, turn, role and text; ``pairs`` has pair_id and the conversations ``chosen`` and
    ``rejected``. Returns, for each row of ``pairs``, ``pair_id``, ``n_common`` (turns in the prompt),
    ``prompt``, ``chosen``, ``rejected`` (the completions) and ``chosen_spans``, ``rejected_spans``: the
    character ranges of each completion to train on, which are the assistant's turns.

    Turns are equal if role and text are. Equal conversations have empty completions, and conversations that
    differ from the start have an empty prompt. An unknown or null conversation has no turns. A turn number
    that repeats with other content counts as several turns, by role and text. Other columns are ignored.
    """
    known = conversations(turns)
    side = lambda c: known.select(F.col("conv_id").alias(c), F.col("turns").alias(f"{c}_turns"))
    both = (pairs.select("pair_id", "chosen", "rejected").join(side("chosen"), "chosen", "left").join(side("rejected"), "rejected", "left"))
    none = F.array().cast("array<struct<role: string, text: string>>")
    both = both.select("pair_id", F.coalesce("chosen_turns", none).alias("c"), F.coalesce("rejected_turns", none).alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    both = both.withColumn("n", F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int"))
    rest = lambda c: F.slice(c, F.col("n") + 1, F.greatest(F.size(c), F.lit(1)))
    both = both.select("pair_id", "n", F.slice("c", F.lit(1), F.col("n")).alias("p"), rest("c").alias("c"), rest("r").alias("r"))
    return both.select("pair_id", F.col("n").cast("long").alias("n_common"), render(F.col("p")).alias("prompt"),
                       render(F.col("c")).alias("chosen"), render(F.col("r")).alias("rejected"),
                       _trained(F.col("c")).alias("chosen_spans"), _trained(F.col("r")).alias("rejected_spans"))
