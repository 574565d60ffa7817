"""From raw documents to training shards: five stages, each working on all that the one before it kept.

Every stage takes (spark, docs, root) and returns the documents to go on with, with the columns ``COLUMNS``;
other columns are left out. ``run`` writes each result
under the session's checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.contamination import contaminated
from lendspark.llm.jobs import ROW_BYTES, SHARDS, table, word_count
from lendspark.llm.language import UNDETERMINED, identify, train
from lendspark.llm.mixing import mix_sources
from lendspark.llm.near_duplicates import near_duplicates
from lendspark.llm.sharding import contiguous_shards
from lendspark.llm.tables import small_side, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Below this score the languages can't be told apart.
LEAST_LANGUAGE_SCORE = 0.4


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a clear language; fill in missing language labels."""
    docs = docs.select(COLUMNS)
    found = identify(docs, train(docs), keep=docs.columns)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(clear).withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each set of repeated rows."""
    docs = docs.select(COLUMNS)
    groups = written(near_duplicates(docs).where("doc_id is not null"), "groups")
    others = written(groups.where("not kept").select("doc_id").distinct(), "others")
    kept = docs.join(small_side(others), "doc_id", "left_anti")
    repeated = written(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept.select(COLUMNS)
    ids = small_side(repeated)
    once = kept.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(ids, "doc_id", "left_anti").unionByName(once).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of benchmark items."""
    docs = docs.select(COLUMNS)
    found = contaminated(docs, table(spark, root, "benchmark")).where("contaminated").select("doc_id", "text_hash").distinct()
    found = small_side(written(found, "contaminated")).alias("f")
    same = F.xxhash64("text") == F.col("f.text_hash")
    return docs.join(found, same & docs.doc_id.eqNullSafe(F.col("f.doc_id")), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their weights; each row is the part of a document that stands in one drawn block."""
    docs = docs.select(COLUMNS)
    _, mixture = mix_sources(docs.withColumn("_words", word_count(F.col("text"))), size_col="_words", text_col="text")
    return mixture.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the mixture into shards of nearly equal bytes, in an order that mixes documents and sources."""
    docs = docs.select(COLUMNS)
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).withColumn("_order", F.xxhash64("doc_id", "text"))
    return contiguous_shards(sized, "size", SHARDS, ["_order"]).drop("_order")


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table of ``root``; returns the rows with their shard and slot."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
