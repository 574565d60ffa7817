"""Language identification by words first, and by ever shorter character n-grams for words never seen.

A known word costs a language minus the logarithm of its relative frequency there. A word that no language
knows costs the mean over its longest character n-grams that any language knows. A text goes to the language
with the least mean cost per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.tables import written

UNDETERMINED = "und"
LONGEST_GRAM = 5
# Bound of the model: labelled texts per language.
TEXTS = 5_000
# Cost of a feature for a language that lacks it, above that language's rarest feature.
ABSENT = 1.0
# Words whose costs a worker remembers before it starts afresh.
REMEMBERED = 400_000
# The quick pattern also takes numerals such as ² and Ⅷ for letters; texts with these are split by the exact one.
_QUICK, _LETTERS = re.compile(r"[^\W\d_]+"), regex.compile(r"\p{L}+")


def _words(text: str) -> list[str]:
    found = _QUICK.findall(text)
    return found if all(map(str.isalpha, found)) else _LETTERS.findall(text)


class LanguageModel(NamedTuple):
    """Costs per language: one row of ``costs`` for each feature, which is a word or (padded) n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    costs: np.ndarray


class _WordCosts(dict):
    """Row numbers by word; the costs of a word not met before are worked out and added."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.grams = dict(zip(model.grams, map(tuple, model.costs[list(model.grams.values())].tolist())))
        self.costs = np.concatenate([model.costs, np.zeros((REMEMBERED, len(model.languages)), np.float32)])
        self.used = len(model.costs)

    def __missing__(self, word: str) -> int:
        padded = f" {word} "
        at = self.used
        self.used += 1
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [costs for i in range(len(padded) - n + 1) if (costs := self.grams.get(padded[i:i + n]))]
            if known:
                self.costs[at] = [sum(c) / len(known) for c in zip(*known)]
                break
        self[word] = at
        return at


def _costs(counts: pa.Table, languages: list[str], costs: list[np.ndarray]) -> dict[str, int]:
    """Append a row of costs for each feature and return the row numbers."""
    lang = np.searchsorted(np.array(languages), counts["lang"].to_pylist()).astype(np.int64)
    n = counts["n"].to_numpy()
    total = np.bincount(lang, n, len(languages))
    features = counts["feature"].combine_chunks().dictionary_encode()
    found = np.full((len(features.dictionary), len(languages)), np.nan)
    found[features.indices.to_numpy(), lang] = -np.log10(n / total[lang])
    if len(found):
        rarest = np.nan_to_num(np.nanmax(np.vstack([found, np.zeros(len(languages))]), 0))
        found = np.where(np.isnan(found), max(rarest) + ABSENT, found)
    start = sum(map(len, costs))
    costs.append(found.astype(np.float32))
    return {f: start + i for i, f in enumerate(features.dictionary.to_pylist())}


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = TEXTS) -> LanguageModel:
    """Learn a model from the rows with a language and a text.

    At most about ``texts`` different texts of each language are read, picked by hash, and copies of a text count
    once. The model holds every word and n-gram of these texts, so this bound keeps it small enough for every
    worker. Rows with a null text or language are left out; without any labelled row the model knows no language.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    different = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    sizes = {r.lang: r.n for r in different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.empty((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts / sizes[lang])])[F.col("lang")]
    picked = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    words = (picked.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]++")).alias("feature")).where("feature <> ''")
             .groupBy("lang", "feature").agg(F.count(F.lit(1)).alias("n")))
    words = written(words, "words")
    padded = F.concat(F.lit(" "), F.col("feature"), F.lit(" "))

    def grams(n: int) -> Column:
        last = F.length(padded) - (n - 1)
        starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(padded, i, F.lit(n)))

    every = F.explode(F.flatten(F.array(*[grams(n) for n in range(1, LONGEST_GRAM + 1)])))
    spread = words.repartition(docs.sparkSession.sparkContext.defaultParallelism, "feature")
    pieces = spread.select("lang", "n", every.alias("feature")).groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    pieces = pieces.withColumn("length", F.length("feature")).toArrow()
    costs: list[np.ndarray] = []
    known = _costs(words.toArrow(), languages, costs)
    short: dict[str, int] = {}
    for n in range(1, LONGEST_GRAM + 1):
        short |= _costs(pieces.filter(pc.equal(pieces["length"], n)), languages, costs)
    return LanguageModel(languages, known, short, np.concatenate(costs))


def _identify(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = None
        for b in batches:
            found, scores = [], []
            for text in b.column(b.num_columns - 1):
                words = _words((text.as_py() or "").lower()) if model.languages else []
                if not words:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                for i in range(0, len(words), REMEMBERED // 4):
                    if costs is None or costs.used + REMEMBERED // 4 > len(costs.costs):
                        costs = _WordCosts(model)
                    rows = np.fromiter(map(costs.__getitem__, words[i:i + REMEMBERED // 4]), np.int64)
                    total += costs.costs[rows].sum(0, dtype=np.float64)
                mean = total / len(words)
                best = int(mean.argmin())
                found.append(model.languages[best])
                scores.append(float(1 / (10 ** (mean[best] - mean)).sum()))
            yield pa.record_batch([*b.columns[:-1], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                  names=[*b.schema.names[:-1], "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """The language of every text: the columns ``keep``, ``lang_pred`` and ``score``, one row per input row.

    ``score`` runs from 0 to 1 and compares the mean costs per word: 1 / number of languages when nothing
    tells them apart, near 1 when one fits far better. Null texts and texts without letters are ``und`` with
    score 0, and so is every text if the model knows no language. Ties go to the first language by name.
    Whole texts count, however long. Other columns are ignored,
    and kept ones with the names added here are replaced.
    """
    keep = [c for c in keep if c not in ("lang_pred", "score")]
    docs = docs.select(*keep, F.col(text_col).alias("_text"))
    kept = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes[:-1])
    return docs.mapInArrow(_identify(model), f"{kept}, lang_pred string, score double")
