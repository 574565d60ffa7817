"""Find licence texts in documents: winnowed fingerprints pick candidates, banded alignment confirms them.

Templates are cut into overlapping runs of words. Of every few neighbouring runs the one with the smallest
hash is a fingerprint; an inverted index leads from it to its templates and places. Where a document holds
a fingerprint, the template is aligned with the words around it, along a band of diagonals.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.hashing import PUNCTUATION, mix, words_with_places

# Words in a fingerprint, and neighbouring runs of which one is kept.
RUN, WINDOW = 3, 4
LEAST_COVERAGE = 0.9


def _runs(words: np.ndarray) -> np.ndarray:
    total = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for i in range(RUN):
        total = mix(total + words[i:i + len(total)])
    return total


class LicenseIndex(NamedTuple):
    """Word hashes of each template, and sorted fingerprints with the template and place of each."""

    names: list[str]
    words: list[np.ndarray]
    prints: np.ndarray
    template: np.ndarray
    place: np.ndarray


def build_index(templates: dict[str, str]) -> LicenseIndex:
    """Index ``templates``; those of fewer than three words can't be told from chance and are refused."""
    words = [w[0] for w in words_with_places(pa.array(list(templates.values()), pa.string()), PUNCTUATION)]
    if short := [n for n, w in zip(templates, words) if len(w) < RUN]:
        raise ValueError(f"templates with fewer than {RUN} words: {short}")
    found = set()
    for t, w in enumerate(words):
        runs = _runs(w)
        for i in range(max(1, len(runs) - WINDOW + 1)):
            at = i + int(runs[i:i + WINDOW].argmin())
            found.add((int(runs[at]), t, at))
    rows = sorted(found)
    column = lambda i, kind: np.array([r[i] for r in rows], kind)
    return LicenseIndex(list(templates), words, column(0, np.uint64), column(1, int), column(2, int))


def align(template: np.ndarray, words: np.ndarray, diagonal: int, band: int) -> np.ndarray:
    """Places in ``words`` matched by the longest common subsequence near ``diagonal`` (place minus template place)."""
    width = 2 * band + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)  # one spare column at the end of the band
    same = np.zeros((len(template), width), bool)
    for i, w in enumerate(template):
        at = diagonal + i - band + np.arange(width)
        inside = (at >= 0) & (at < len(words))
        same[i, inside] = words[at[inside]] == w
        row = np.maximum(best[i, :-1] + same[i], best[i, 1:])  # a match, or a template word left out
        best[i + 1, :-1] = np.maximum.accumulate(row)
    i, d, places = len(template), width - 1, []
    while i and d >= 0:
        if d and best[i, d] == best[i, d - 1]:
            d -= 1
        elif same[i - 1, d] and best[i, d] == best[i - 1, d] + 1:
            places.append(diagonal + i - 1 - band + d)
            i -= 1
        else:
            i, d = i - 1, d + 1
    return np.array(places[::-1], int)


def find_licenses(words: np.ndarray, index: LicenseIndex, least: float = LEAST_COVERAGE) -> list[tuple[int, float, np.ndarray]]:
    """Template, coverage and matched places of each licence in a text, in text order; matches don't overlap."""
    runs = _runs(words)
    first = np.searchsorted(index.prints, runs)
    last = np.searchsorted(index.prints, runs, "right")
    tried = [(int(index.template[k]), int(i - index.place[k])) for i in np.flatnonzero(last > first) for k in range(first[i], last[i])]
    found, done = [], {}
    for t, diagonal in sorted(set(tried)):
        template = index.words[t]
        band = max(2, len(template) // 10)
        if t in done and diagonal - done[t] <= band:
            continue  # the band of the last alignment covers this diagonal
        done[t] = diagonal
        places = align(template, words, diagonal, band)
        if len(places) >= least * len(template):
            found.append((t, len(places) / len(template), places))
    chosen, taken = [], np.zeros(len(words), bool)
    for match in sorted(found, key=lambda m: (-len(m[2]), -m[1], m[0], m[2][0])):
        if not taken[match[2]].any():
            taken[match[2][0]:match[2][-1] + 1] = True
            chosen.append(match)
    return sorted(chosen, key=lambda m: m[2][0])


def _scan(index: LicenseIndex, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, out = [], []
            texts = b.column(b.num_columns - 1)
            for i, (words, start, end) in enumerate(words_with_places(texts, PUNCTUATION)):
                for t, coverage, places in find_licenses(words, index, least):
                    data = texts[i].as_py().encode()
                    spans = [[int(start[p[0]]), int(end[p[-1]])] for p in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1)]
                    spans = [{"start": len(data[:a].decode()), "end": len(data[:z].decode())} for a, z in spans]
                    row.append(i)
                    out.append((index.names[t], coverage, len(places), spans))
            kept = [c.take(pa.array(row, pa.int64())) for c in b.columns[:-1]]
            name, coverage, n, spans = zip(*out) if out else ((), (), (), ())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*kept, pa.array(name, pa.string()), pa.array(coverage, pa.float64()), pa.array(n, pa.int64()), pa.array(spans, span)],
                                  names=[*b.schema.names[:-1], "license", "coverage", "n_matched", "spans"])
    return run


def scan_licenses(docs: DataFrame, templates: dict[str, str], text_col: str = "text", keep: list[str] = ["doc_id"],
                  least: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each licence text in a document: ``keep``, ``license``, ``coverage``, ``n_matched`` and ``spans``.

    ``coverage`` is the share of the template's words found in order, at least ``least``; ``spans`` are the
    character ranges of unbroken runs of matched words. Case and punctuation don't count. Where templates
    overlap, the one with more matched words is reported. A text may hold a licence several times. Null and
    empty texts and texts without licences have no rows. Other columns are ignored,
    and kept ones with the names added here are replaced.
    """
    keep = [c for c in keep if c not in ("license", "coverage", "n_matched", "spans")]
    docs = docs.select(*keep, F.col(text_col).alias("_text"))
    kept = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes[:-1])
    return docs.mapInArrow(_scan(build_index(templates), least),
                           f"{kept}, license string, coverage double, n_matched long, spans array<struct<start: long, end: long>>")
