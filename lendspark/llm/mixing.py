"""Mix sources to target weights: fixed-length blocks drawn by index.

The words of a source form one stream, cut into blocks of equal length. A source's target gives the number
of blocks to draw. The draws of all sources are dealt over the places of the output by one pseudorandom
permutation, so the counts of a shard's sources are a multinomial draw without replacement and the totals
come out exactly. The k-th draw of a source takes the block that the source's own permutation puts at k, so
no block is drawn again before all others were. Everything is index arithmetic and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import running_sums, small_side, written

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
SPACE, NOT_SPACE = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
# Draws of a source that are made in one task at a time.
_CHUNK = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, target`` for rows of ``source`` and ``size``.

    Sources by code point, null last, take ``weights`` in turn and share the sum of all sizes. A target
    stops at ``repeats`` times its source's size; the rest is shared again by weight among the others.
    The windows hold one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sources = sources.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(repeats))
    # In the order of cap per weight, full sources come first; what is left then sets one level for the rest.
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    sources = sources.withColumn("_level", left / F.sum("_weight").over(later))
    level = F.max(F.when(F.col("_cap") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(Window.partitionBy())
    target = F.least("_cap", F.coalesce(level * F.col("_weight"), F.col("_cap")))
    return sources.select("source", "source_size", target.alias("target"))


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``n`` - 1, as an expression; ``seed`` selects it.

    Each of three rounds turns the range by a seeded step and scrambles its largest power of two by steps
    that can be undone: an odd factor, a shift and an exclusive or.
    """
    power = F.pow(F.lit(2.0), F.floor(F.log2(n.cast("double")))).cast("long")
    half = F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double")) / 2)).cast("long")

    def turn(x: Column, i: Column) -> Column:
        x = F.pmod(x + F.pmod(F.xxhash64(seed, i), n), n)
        factor = F.pmod(F.xxhash64(seed, -i), F.lit(1 << 20)) * 2 + 1
        return F.transform(F.array(x), lambda v: F.when(v < power, scrambled(F.pmod(v * factor, power))).otherwise(v))[0]

    def scrambled(y: Column) -> Column:
        return y.bitwiseXOR(F.floor(y / half).cast("long"))

    # Array functions bind the number of each round once; plain nesting would repeat it many times over.
    return F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), index.cast("long"), turn)


def _pieces(words_before: Column, size: Column, block_words: int, text: Column | None) -> Column:
    """The parts of a row in each block: block, first word, length and, with ``text``, the words themselves."""
    blocks = F.sequence(F.floor(words_before / block_words), F.floor((words_before + size - 1) / block_words))

    def piece(block: Column, words: Column | None = None) -> Column:
        start = F.greatest(block * block_words, words_before)
        length = F.least((block + 1) * block_words, words_before + size) - start
        first = start - words_before
        part = [] if words is None else [F.array_join(F.slice(words, first.cast("int") + 1, length.cast("int")), "").alias("text")]
        return F.struct(block.alias("block"), first.alias("first"), length.alias("length"), *part)

    if text is None:
        return F.transform(blocks, lambda b: piece(b))
    # An array of one binds the text's words once for all of its blocks.
    words = F.regexp_extract_all(text, F.lit(f"{SPACE}*+{NOT_SPACE}++"), F.lit(0))
    return F.transform(F.array(words), lambda w: F.transform(blocks, lambda b: piece(b, w)))[0]


def mix_sources(docs: DataFrame, source_col: str = "source", size_col: str = "size", order: list[str] = ["doc_id"],
                text_col: str | None = None, seed: int = 0, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                weights: tuple[float, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """Draw a mixture of ``docs`` by source; ``size_col`` counts a row's words.

    Returns the rows and the mixture. The rows are those of ``docs`` with ``row`` (a unique number),
    ``source_size`` and ``target``. The mixture has ``shard``, ``slot`` (a block's place in the shard), ``row``,
    ``first`` and ``length``: which words of which row stand there. A block holds parts of several rows, and a
    long row lies in several blocks. With ``text_col``, the mixture also has the columns of ``docs``, with the
    text cut to these words.

    A null source is a source of its own; null sizes count as 0, and rows without words are never drawn.
    No word is drawn more than three times. Repeated rows count separately. Equal input and seed give the
    same mixture. Columns of ``docs`` with the names added here are replaced.
    """
    key = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")).alias("_key")
    docs = docs.drop("row", "index", "before", "source_size", "target", "shard", "slot", "first", "length")
    columns = [c for c in docs.columns if c != text_col]
    docs = written(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("_size")
    places = written(running_sums(docs.select("row", *order, key(source_col), size), [*order, "row"], "_size", ["_key"])
                     .select("row", "_key", "_size", "before"), "places")
    targets = source_targets(docs.select(F.col(source_col).alias("source"), size.alias("size")), weights)
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.when(F.col("source_size") > 0, F.least(
        F.round(F.col("target") * blocks / F.col("source_size")), blocks * MOST_REPEATS)).otherwise(0).cast("long")
    ends = F.sum("_draws").over(Window.orderBy(F.col("source").asc_nulls_last()))
    plan = written(targets.withColumn("_blocks", blocks).withColumn("_draws", draws).withColumn("_from", ends - F.col("_draws"))
                   .withColumn("_all", F.sum("_draws").over(Window.partitionBy())).select("*", key("source")), "sources")

    chunks = plan.where("_draws > 0").withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_draws") - 1) / _CHUNK))))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = (chunks.repartition(tasks, "_key", "_chunk")
             .withColumn("_k", F.explode(F.sequence(F.col("_chunk") * _CHUNK, F.least((F.col("_chunk") + 1) * _CHUNK, "_draws") - 1))))
    place = permuted(F.col("_from") + F.col("_k"), F.col("_all"), F.lit(seed))
    block = permuted(F.col("_k") % F.col("_blocks"), F.col("_blocks"), F.xxhash64("_key", F.lit(seed)))
    drawn = drawn.select("_key", block.alias("_block"), F.floor(place / shard_blocks).cast("int").alias("shard"),
                         (place % shard_blocks).cast("int").alias("slot"))

    parts = places.where("_size > 0")
    if text_col:
        parts = parts.join(docs, "row")
    pieces = _pieces(F.col("before"), F.col("_size"), block_words, F.col(text_col) if text_col else None)
    parts = parts.select("_key", "row", *(columns if text_col else []), F.explode(pieces).alias("_piece"))
    parts = parts.select("*", F.col("_piece.block").alias("_block"), "_piece.first", "_piece.length",
                         *([F.col("_piece.text").alias(text_col)] if text_col else [])).drop("_piece")
    # The few rows that the draws are made from hide how many there are; they must not be broadcast.
    mixture = drawn.hint("merge").join(parts, ["_key", "_block"]).drop("_key", "_block")
    described = docs.withColumn("_key", key(source_col)).join(small_side(plan.select("_key", "source_size", "target")), "_key")
    return described.drop("_key"), mixture
