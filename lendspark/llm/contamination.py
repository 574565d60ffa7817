"""Find passages of benchmark items in documents by a prefix-filtered containment join.

An item is cut into windows of consecutive words. Where a window occurs, its rarest word occurs too, so
only that word is joined with the words of the documents; word frequencies are counted over all documents.
Its place in the window then fixes where the window must start: starts outside the text are dropped, and
the remaining ones are compared word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import written

# ASCII characters other than letters and digits end a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
WINDOW = 13
# Windows of the benchmark that are broadcast at a time; a larger benchmark takes several passes.
WINDOWS_AT_ONCE = 500_000


def _words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """The distinct windows of all items: ``window`` (words joined by spaces), ``length`` and the ``items`` that hold it."""
    words = items.select(F.col(id_col).alias("item"), _words(_lower_ascii(F.col(text_col))).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1)))
    windows = words.select("item", "words", F.explode(starts).alias("start"))
    window = F.slice("words", F.col("start"), F.lit(width))
    return (windows.select("item", F.array_join(window, " ").alias("window"), F.size(window).alias("length"))
            .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


def _with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``word``, the window's rarest word over all ``docs``, and ``offset``, its place in the window."""
    places = windows.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word")).withColumn("word", F.lower("word"))
    vocabulary = places.select("word").distinct()
    seen = (docs.select(F.explode("words").alias("word")).withColumn("word", F.lower("word"))
            .join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarest = (places.join(F.broadcast(seen), "word", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("r")))
    return windows.join(rarest, "window").select("window", "length", "items", "r.offset", "r.word")


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW,
                 least_percent: int = 5) -> DataFrame:
    """Measure how much of every document lies in windows of ``width`` words that benchmark items hold too.

    Returns one row per input row: ``id_col``, ``text_hash`` (xxhash64 of the text), ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``items`` (ids of the items with occurring windows) and
    ``contaminated`` (at least one word and ``least_percent`` of all words are hit). Words are runs of
    letters, digits and non-ASCII characters, with A-Z in lower case; an item of fewer than ``width``
    words is one window. Null and empty texts have no words and are clean; items without words match
    nothing. Repeated rows each get a row. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("words"))
    windows = written(benchmark_windows(items, item_id_col, item_text_col, width), "windows")
    passes = max(1, -(-windows.count() // WINDOWS_AT_ONCE))
    found = None
    for i in range(passes):
        some = windows if passes == 1 else windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        wanted = _with_rarest_word(some, texts)
        if i == 0:  # an empty word after the last one of each text stands for the text itself
            end = [F.lit(None).cast(t).alias(c) for c, t in wanted.dtypes if c != "word"]
            wanted = wanted.unionByName(docs.sparkSession.range(1).select(*end, F.lit("").alias("word")))
        wanted = written(wanted, "rarest-words")
        last = F.array(F.lit(""))
        at = texts.select("id", "text_hash", "words", F.posexplode(F.concat("words", last)).alias("at", "word"))
        start = F.col("at") - F.col("offset")
        bounds = (start >= 0) & (start + F.col("length") <= F.size("words"))
        same = _lower_ascii(F.array_join(F.slice("words", start + 1, F.col("length")), " ")) == F.col("window")
        hits = (at.withColumn("word", F.lower("word")).join(F.broadcast(wanted), "word").where(F.col("window").isNull() | (bounds & same))
                .select("id", "text_hash", F.when(F.col("window").isNull(), F.col("at")).alias("n_words"),
                        F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), (start + F.col("length")).alias("end"))).alias("hit"), "items"))
        found = hits if found is None else found.unionByName(hits)
    per_text = found.groupBy("id", "text_hash").agg(
        F.count("n_words").alias("copies"), F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("hit")).alias("hits"), F.collect_set("items").alias("items"))
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, h: F.struct((a["n"] + F.greatest(h["end"] - F.greatest(h["start"], a["to"]), F.lit(0))).alias("n"),
                              F.greatest(h["end"], a["to"]).alias("to")), lambda a: a["n"].cast("long"))
    rows = per_text.select("id", "text_hash", "n_words", covered.alias("n_hit"), F.array_distinct(F.flatten("items")).alias("items"),
                           F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.drop("copy").withColumnRenamed("id", id_col).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words")))
