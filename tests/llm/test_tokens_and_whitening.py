"""Byte-level BPE, alignment of two tokenizers and whitening, each against the public libraries or a plain version."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendspark.llm import jobs
from lendspark.llm.alignment import align_tokens, byte_level_tokens, score_links
from lendspark.llm.byte_bpe import SPLIT, ByteBpe, read_ranks
from lendspark.llm.whitening import eigenvalues_above, leading_eigenpairs, whiten

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts: contractions, scripts, control characters, special tokens as plain text, one very long word.
TEXTS = ["I'll say it's 12 o'clock,  isn't it?\n\n \tYes ", "", None, " ", "naïve Größe 東京タワー नमस्ते 🙂", "a\x00b\x1c\x85c　d",
         "<|endoftext|> <s> </s> <unk>", "x" * 30_000, "it has a ▁ in it", "½ ² Ⅷ é", "new \U000323b0 letter ՘ x", "a a a a", "a a a a"]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    letters = "  \n'stel 19.é東 " + "".join(chr(rng.randrange(0x20, 0xD800)) for _ in range(40))
    every = TEXTS + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(150)]
    return spark.createDataFrame(list(enumerate(every)), "doc_id long, text string").withColumn("ids", F.lit("clash")), every


def test_ids_equal_tiktoken_and_decode_to_the_text(texts):
    tokens = read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    bpe = ByteBpe(tokens)
    public = tiktoken.Encoding("t", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    got = texts[0].select("doc_id", bpe.encode(F.col("text")).alias("ids")).withColumn("data", bpe.decode(F.col("ids"))).collect()
    assert len(got) == len(texts[1])
    for r in got:
        text = texts[1][r.doc_id] or ""
        assert (r.ids, bytes(r.data)) == (public.encode_ordinary(text), text.encode())


def test_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="255 of the 256"):
        ByteBpe([b"a"])


def plain_alignment(text, first, second, tokens):
    """Groups and links from the tokens that own each byte."""
    a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
    parts = [[tokens[i] for i in a], [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                                      for i in b for p in [second.id_to_piece(i)]]]
    if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
        return 0, 0, "", Counter()
    owners = [[i for i, t in enumerate(p) for _ in t] for p in parts]
    ends = [set(np.cumsum([len(t) for t in p]).tolist()) for p in parts]
    cuts = [0, *sorted(ends[0] & ends[1])]
    groups = ["|".join(",".join(str(ids[i]) for i in sorted(set(o[x:y]))) for ids, o in zip((a, b), owners)) for x, y in zip(cuts, cuts[1:])]
    return len(a), len(b), ";".join(groups), Counter((a[i], b[j]) for i, j in set(zip(*owners)))


def test_alignment_equals_byte_owners(spark, texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    first, tokens = Tokenizer.from_file(path), byte_level_tokens(path)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    expected = [plain_alignment(t, first, second, tokens) for t in texts[1]]
    rows, highest = Counter(p for e in expected for p in e[3]), defaultdict(int)
    for (a, _), n in rows.items():
        highest[a] = max(highest[a], n)
    docs = texts[0].withColumn("n_a", F.lit("clash"))
    got = score_links(align_tokens(docs, tokens, second.serialized_model_proto(), keep=["doc_id", "n_a"])).collect()
    assert len(got) == len(expected)
    for r in got:
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (n_a, n_b, groups, len(groups.split(";")) if groups else 0)
        assert (r.n_links, r.count_sum) == (links.total(), sum(n * rows[p] for p, n in links.items()))
        assert r.n_best == sum(n for p, n in links.items() if rows[p] == highest[p[0]])
    assert got[0].n_links or got[1].n_links


def test_leading_eigenpairs_equal_numpy():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    for spectrum in ([9, 7, 5, 4, 3, 2, 1, .5, .1, .01, 1e-4, 0], [5, 5, 5, 2, 2, 1, 1, 1, 0, 0, 0, 0], [3, 3 - 1e-9, 1, *[1e-3] * 9], [0] * 12):
        m = basis * spectrum @ basis.T
        m = (m + m.T) / 2
        assert eigenvalues_above(m, 1.5) == sum(x > 1.5 for x in spectrum)
        values, vectors = leading_eigenpairs(m, 8)
        wanted = [x for x in spectrum if x][:8]
        assert np.allclose(values, wanted, atol=1e-12)
        assert np.allclose(vectors @ vectors.T, np.eye(len(wanted)), atol=1e-12)
        assert np.allclose(vectors @ m, values[:, None] * vectors, atol=1e-12)
    assert eigenvalues_above(np.array([[0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    good = rng.normal(size=(400, 10)) * np.arange(1, 11)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(7, good[7].tolist()), (8, good[8].tolist()[:9])]
    odd = [(1000, None), (1001, [None] * 10), (1002, [float("nan")] * 10), (1003, [float("inf")] + [0.0] * 9)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("whitened", F.lit("clash")).repartition(5)
    got = whiten(frame, keep=["vec_id", "whitened"]).collect()
    x = np.array([np.floor(1024 * np.array(v + [0.0] * (10 - len(v)))) + 100_000 for _, v in rows])
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    whole = len(x) * x.astype(int).astype(object) - x.astype(int).sum(0).astype(object)
    assert len(got) == 8 * len(rows)
    assert {r.n for r in got} == {len(rows)} and max(r.identity_error for r in got) < 1e-9
    for c in range(1, 9):
        mine = sorted((r.vec_id, int(r.deviation), r.whitened) for r in got if r.component == c)
        sign = np.sign(mine[0][2] * expected[0, c - 1])
        wanted = sorted((i, sum(d ** 2), sign * e) for (i, _), d, e in zip(rows, whole, expected[:, c - 1]))
        assert [m[:2] for m in mine] == [w[:2] for w in wanted]
        assert np.allclose([m[2] for m in mine], [w[2] for w in wanted], atol=1e-9)
        assert all(abs(r.explained - values[-c] / values.sum()) < 1e-9 for r in got if r.component == c)


def test_empty_and_equal_inputs(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(vectors).count() == 0 and whiten(vectors.where("false")).count() == 0
    assert {r.component for r in whiten(vectors.unionByName(spark.createDataFrame([(3, [5.0, 2.0])], vectors.schema))).collect()} == {1}


def test_registered_functions_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    for job in (jobs.encoded_documents, jobs.aligned_documents, jobs.whitened_vectors):
        assert job(spark, str(tmp_path)).count() == 0
