"""The corpus pipeline on invented documents with nulls, repeats and columns that clash with added ones."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path):
    # Made-up texts: 20 clean ones, a copy, a benchmark passage, an empty text, a null text and a repeated row.
    clean = [" ".join(f"word{chr(97 + i)}{chr(97 + j)}" for j in range(20)) for i in range(20)]
    texts = [*clean, clean[3], "item " * 14, "", None]
    rows = [(i, t, "en" if i % 2 else None, "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({c: F.lit("clash") for c in ("score", "row", "index", "shard", "size")}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "item " * 14)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == set(range(20))
    assert sum(len(r.text.split()) for r in got) == 400
    assert {r.lang for r in got} == {"en"}
