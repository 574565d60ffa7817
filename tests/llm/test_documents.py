"""Operators on document texts against brute force, on small invented rows with nulls, repeats and odd texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lendspark.llm.contamination import contaminated
from lendspark.llm.language import identify, train
from lendspark.llm.license_texts import TEMPLATES
from lendspark.llm.licenses import scan_licenses
from lendspark.llm.mixing import mix_sources, permuted, source_targets
from lendspark.llm.near_duplicates import near_duplicates
from lendspark.llm.sharding import contiguous_shards
from lendspark.llm.wordpieces import WORD_START, PieceCounter, token_counts

SCHEMA = "doc_id long, text string, source string, size long, id string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: chains of edited copies, exact copies, one very long text, and empty ones."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 4)))
    found = []
    for _ in range(12):
        words = [word() for _ in range(rng.randint(3, 90))]
        for _ in range(rng.randint(1, 9)):
            found.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
    found += [found[0].upper(), found[5], found[5], "", " \n\t", None, "one", "ONE", "x" * 3_000_000 + " y", "é è ü"]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, len((t or "").split()), "clash") for i, t in enumerate(found)]
    return rows + [rows[3], (None, "no id", "s1", 2, "clash")]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for i, t, *_ in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:  # spread the smallest id over links until nothing changes
        old = dict(root)
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if old == root:
            break
    got = near_duplicates(spark.createDataFrame(texts, SCHEMA), percent=85).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.n_shingles == len(sets[r.doc_id])
        assert r.component_id == root.get(r.doc_id)
        assert r.kept == (r.doc_id is None or r.doc_id == r.component_id)


def test_near_duplicates_are_found_among_thousands_just_below_the_threshold(spark):
    # Made-up pages of one template: any two have a similarity of 0.81, those of a pair 0.86.
    template = " ".join(f"t{i}" for i in range(120))
    tail = lambda i: " ".join([f"p{i // 2}-{k}" for k in range(4)] + [f"d{i}-{k}" for k in range(10)])
    pages = [(i, f"{template} {tail(i)}") for i in range(3000)]
    got = near_duplicates(spark.createDataFrame(pages, "doc_id long, text string"), percent=85).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_contamination_matches_brute_force(spark, texts):
    items = [(1, texts[0][1]), (2, texts[0][1].upper()), (3, "one"), (4, None), (5, "..."), (6, "a-b c")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    expected = []
    for i, t, *_ in texts:
        w, hit, of = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    of |= ids
        expected.append((str(i), len(w), len(hit), sorted(of), bool(hit) and 20 * len(hit) >= len(w)))
    got = contaminated(spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in got.collect()) == sorted(expected)


def test_shards_are_contiguous_gapless_and_even(spark, texts):
    rows = contiguous_shards(spark.createDataFrame(texts, SCHEMA), "size", 4, ["doc_id"]).collect()
    assert len(rows) == len(texts)
    total, most = sum(r.size for r in rows), max(r.size for r in rows)
    for s in range(4):
        own = sorted((r for r in rows if r.shard == s), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= most
    ids = [-1 if r.doc_id is None else r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    assert ids == sorted(ids)
    assert contiguous_shards(spark.createDataFrame([], SCHEMA), "size", 4, ["doc_id"]).count() == 0


def test_mixture_reaches_its_targets_and_keeps_texts_whole(spark, texts):
    docs = spark.createDataFrame([t for t in texts if len(t[1] or "") < 1e6], SCHEMA)
    rows, mixture = mix_sources(docs, block_words=4, text_col="text")
    pieces = mixture.collect()
    taken = {}
    for p in pieces:
        taken[p.source] = taken.get(p.source, 0) + p.length
        assert len(p.text.split()) >= p.length  # white space beyond ASCII doesn't end a word
    for r in rows.select("source", "target").distinct().collect():
        assert abs(taken.get(r.source, 0) - r.target) <= 8
    for r in rows.collect():
        own = sorted({(p["first"], p.text) for p in pieces if p.row == r.row})
        uses = sum(p.length for p in pieces if p.row == r.row)
        assert uses <= 3 * r["size"]
        if own and sum(len(re.findall(r"[^\x20\x09-\x0D]+", t)) for _, t in own) == r["size"]:
            assert "".join(t for _, t in own) == r.text.rstrip(" \n\t")


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(970 * 2 / 3) and got["c"] == pytest.approx(970 / 3)


def test_permutation_reaches_every_index(spark):
    for n in (1, 2, 3, 100, 257):
        got = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3))).collect()
        assert sorted(r[0] for r in got) == list(range(n))


def test_pieces_match_plain_greedy_search(spark, texts):
    vocabulary = [WORD_START, WORD_START + "ab", "abc", "a", "b", "bcd", "cde", "abcde", "c", "fg", "fghij"]

    def greedy(word: str) -> int:
        text, n = WORD_START + word, 0
        while text:
            size = next((k for k in range(len(text), 0, -1) if text[:k] in vocabulary), 0)
            n += 1 if size else len(text[0].encode())
            text = text[max(1, size):]
        return n

    counter = PieceCounter(vocabulary)
    words = {w for _, t, *_ in texts for w in (t or "").split() if len(w) < 1000}
    assert {w: counter[w] for w in words} == {w: greedy(w) for w in words}
    got = token_counts(spark.createDataFrame(texts, SCHEMA), vocabulary).collect()
    assert len(got) == len(texts) and all(r.n_words == len((t[1] or "").split()) for r, t in zip(got, texts))


def test_languages_of_unseen_words_and_odd_texts(spark):
    # Two made-up languages with different letters and one shared word.
    rows = [(i, " ".join(f"{a}{b} so" for b in letters), lang, "clash") for i, (lang, letters) in
            enumerate([("aa", "klm"), ("bb", "xyz")]) for a in letters]
    model = train(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))
    docs = spark.createDataFrame([(1, "kkl so"), (2, "XXZ, yyx!"), (3, None), (4, "12 ?"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert got[3].score == 0 and 0.5 < got[2].score <= 1
    assert {r.lang_pred for r in identify(docs, train(docs.withColumn("lang", F.lit(None).cast("string")))).collect()} == {"und"}


def test_every_license_template_is_told_from_the_others(spark):
    docs = spark.createDataFrame([(n, f"Notes. {t} End.") for n, t in TEMPLATES.items()], "doc_id string, text string")
    got = sorted((r.doc_id, r.license) for r in scan_licenses(docs, TEMPLATES).collect())
    assert got == sorted((n, n) for n in TEMPLATES)
    assert {"BSD-2-Clause", "GPL-2.0-or-later", "LGPL-2.1-or-later", "AGPL-3.0-or-later", "Apache-2.0 text"} <= {n for n, _ in got}


def test_licenses_are_found_with_small_changes_only(spark):
    template = " ".join(f"w{i}" for i in range(30))
    changed = template.replace("w7 ", "other ").replace("w20 ", "").upper()
    docs = [(1, f"é before. {template}, after"), (2, changed), (3, " ".join(template.split()[:20])), (4, None), (5, template + " x " + template)]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), {"T": template}).collect()
    assert sorted((r.doc_id, r.n_matched) for r in got) == [(1, 30), (2, 28), (5, 30), (5, 30)]
    span = next(r for r in got if r.doc_id == 1).spans[0]
    assert docs[0][1][span.start:span.end] == template


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "un deux"), (2, "10² ½ Ⅷ ①"), (3, "_ 7 .")], "doc_id long, text string").withColumn("lang", F.lit("fr"))
    assert {r.doc_id: r.lang_pred for r in identify(docs, train(docs)).collect()} == {1: "fr", 2: "und", 3: "und"}
