"""Runnable corpus jobs: functions of (spark, root) over the Parquet tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendspark.llm.alignment import align_tokens, byte_level_tokens, score_links
from lendspark.llm.byte_bpe import ByteBpe, read_ranks
from lendspark.llm.contamination import contaminated
from lendspark.llm.language import identify, train
from lendspark.llm.license_texts import TEMPLATES
from lendspark.llm.licenses import scan_licenses
from lendspark.llm.mixing import mix_sources
from lendspark.llm.near_duplicates import near_duplicates
from lendspark.llm.nearest import top_scores
from lendspark.llm.page_archive import archive_pages, read_archive
from lendspark.llm.sharding import contiguous_shards
from lendspark.llm.whitening import whiten
from lendspark.llm.wordpieces import sentencepiece_vocabulary, token_counts
from lendspark.session import work_dir

SHARDS = 24
ROW_BYTES = 8


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group: at least 85 % of the union of two five-word shingle sets in common."""
    return near_duplicates(table(spark, root, "documents"), percent=85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes, with a checksum of each text."""
    docs = table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"))
    shards = contiguous_shards(docs, "size", SHARDS, ["doc_id", "text_crc32"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that lie in passages of benchmark items, and whether it counts as contaminated."""
    found = contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources by weight takes."""
    docs = table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    rows, mixture = mix_sources(docs)
    taken = mixture.groupBy("row").agg(F.sum("length").alias("taken"))
    return (rows.join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model trained on the labelled documents that are not held out."""
    docs = table(spark, root, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    return identify(docs, train(docs.where("not held_out")), keep=["doc_id", "held_out"])


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence text or notice in the documents, with its coverage and spans."""
    return scan_licenses(table(spark, root, "documents"), TEMPLATES)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files and list the records found when reading them back."""
    path = work_dir(spark, "warc")
    archive_pages(table(spark, root, "pages"), path)
    stored = F.col("record_type") == "response"
    return read_archive(spark, path).select(
        "page_id", F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under a 32k piece vocabulary in the folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(table(spark, root, "documents"), sentencepiece_vocabulary(path))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best integer inner products with all other vectors, for every vector whose id is divisible by 50."""
    return top_scores(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


@F.arrow_udf(StringType())
def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each array of token ids, four little-endian bytes an id."""
    return pa.array([hashlib.sha256(x.values.to_numpy(zero_copy_only=False).astype("<u4")).hexdigest() for x in ids])


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids under a multilingual byte-level BPE, and of the text decoded from them."""
    bpe = ByteBpe(read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    ids = table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a 32k piece vocabulary line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        aligned = align_tokens(table(spark, root, "documents"), byte_level_tokens(os.path.join(folder, "byte_bpe_50k.json")), f.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight leading principal components, each scaled to variance 1."""
    return whiten(table(spark, root, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
