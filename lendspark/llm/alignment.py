"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenize the whole text. Where tokens of both end at the same byte and the next ones start with a space, the
text is cut into windows. A window is known by its token ids, most windows occur again and again, and so each is
aligned once and remembered.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.byte_bpe import SPLIT, byte_characters
from lendspark.llm.tables import small_side, written

# Most windows that a worker remembers, and most tokens of one.
REMEMBERED, WINDOW_TOKENS = 400_000, 64
# Characters of text that are aligned together.
BLOCK = 500_000
ADDED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
         "links": "array<struct<a: int, b: int, n: int>>"}


def byte_level_tokens(path: str) -> list[bytes]:
    """The tokens by id of a byte-level BPE in a tokenizers JSON file, without its special tokens."""
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["id"] for t in stored["added_tokens"]}
    byte = {c: i for i, c in enumerate(byte_characters())}
    by_id = {i: bytes(byte[c] for c in t) for t, i in stored["model"]["vocab"].items() if i not in special}
    return [by_id.get(i, b"") for i in range(max(by_id) + 1)]


def _piece_tokens(model) -> list[bytes]:
    """The bytes of each piece of a loaded SentencePiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


# A text without tokens: none of either, no groups and no links.
NOTHING = 0, 0, 0, "", np.empty(0, np.int64)


class Aligner(dict):
    """Aligns texts. As a dict it holds, by the token ids of a window, its groups as text and its links as packed ids.

    The tokens of both vocabularies stand in one tuple, by their first byte; ids of the second count from ``shift``.
    A window whose tokens hold different bytes has None.
    """

    def __init__(self, first: list[bytes], second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        super().__init__()
        ranks = {t: i for i, t in enumerate(first) if t}
        self.encode_a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = SentencePieceProcessor(model_proto=second)
        self.encode_b, self.shift, self.tokens = model.encode, len(first), [*first, *_piece_tokens(model)]
        self.length, self.spaced = np.array([len(t) for t in self.tokens]), np.array([t[:1] == b" " for t in self.tokens])
        self.numbers = np.arange(len(self.tokens)).astype(object)  # one integer object for each id, however often it is remembered
        self.lengths, self.shown = self.length.tolist(), [f",{i}" for i in range(len(self.tokens))]

    def __missing__(self, window: tuple[int, ...]) -> tuple[str, bytes] | None:
        shift, length, shown, tokens = self.shift, self.lengths, self.shown, self.tokens
        links, groups, a, b, a_bytes, b_bytes = [], "", "", "", b"", b""
        ahead = 0  # bytes by which the tokens of the first vocabulary are ahead of the second's
        for token in window:
            if token < shift:
                if not ahead and a:
                    groups += f"{a[1:]}|{b[1:]};"
                    a = b = ""
                elif b:
                    links.append(token << 32 | in_b)
                in_a = token
                a += shown[token]
                ahead += length[token]
                a_bytes += tokens[token]
            else:
                in_b = token - shift
                links.append(in_a << 32 | in_b)
                b += shown[in_b]
                ahead -= length[token]
                b_bytes += tokens[token]
        found = (f"{groups}{a[1:]}|{b[1:]}", array("q", links).tobytes()) if a_bytes == b_bytes else None
        if len(self) < REMEMBERED and len(window) <= WINDOW_TOKENS:
            self[window] = found
        return found

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """For each text: tokens of both, groups, the groups as text, and the packed ids of each link.

        All are empty if the bytes of the tokens aren't those of the text.
        """
        numbers = lambda ids: np.frombuffer(array("i", ids), np.int32)  # faster than np.array for a long list
        both = [[numbers(self.encode_a(" " + t)) for t in texts], [numbers(self.encode_b(t)) + self.shift for t in texts]]
        size = [[int(self.length[ids].sum()) for ids in side] for side in both]
        fits = [bool(t) and x == y for t, x, y in zip(texts, *size)]
        if not any(fits):
            yield from (NOTHING for _ in texts)
            return
        # From here on the texts that fit are one row of tokens, with a cut after each text.
        (a, a_last), (b, b_last) = ((np.concatenate(kept), np.cumsum([len(ids) for ids in kept]))
                                    for kept in ([ids for ids, f in zip(side, fits) if f] for side in both))
        a_ends, b_ends = self.length[a].cumsum(), self.length[b].cumsum()
        at = b_ends.searchsorted(a_ends)
        shared = b_ends[at] == a_ends
        i, j = shared.nonzero()[0] + 1, at[shared] + 1
        cut = np.ones(len(i), bool)
        cut[:-1] = self.spaced[a[i[:-1]]] & self.spaced[b[j[:-1]]]
        last = i.searchsorted(a_last)
        cut[last] = True
        merged = np.full(len(a) + len(b), -1)
        merged[0] = a[0]
        merged[np.arange(2, len(a) + 1) + at[:-1]] = a[1:]
        merged[merged < 0] = b
        ids, ends = tuple(self.numbers[merged]), (i + j)[cut].tolist()
        windows = [self[ids[p:q]] for p, q in zip([0, *ends], ends)]
        counts = zip(*(np.diff(x, prepend=0).tolist() for x in (a_last, b_last, last + 1, cut.cumsum()[last])))
        done = 0
        for f in fits:
            if not f:
                yield NOTHING
                continue
            *sizes, n = next(counts)
            own, done = windows[done:done + n], done + n
            yield NOTHING if None in own else (*sizes, ";".join([w[0] for w in own]), np.frombuffer(b"".join([w[1] for w in own]), np.int64))


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``BLOCK`` characters, so that few tokens are held at a time."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def _align(first: list[bytes], second: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(first, second)
        for batch in batches:
            row = 0
            for texts in _blocks(batch.column(batch.num_columns - 1)):
                found = list(aligner.align(texts))
                links = [np.unique(packed, return_counts=True) for *_, packed in found]
                pairs, n = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*links) if links else ((), ())))
                structs = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, n)], ["a", "b", "n"])
                ends = np.cumsum([0, *[len(x) for x, _ in links]])
                sizes = np.array([(*f[:3], len(f[4])) for f in found], np.int64).reshape(-1, 4).T
                yield pa.record_batch([*batch.slice(row, len(texts)).columns[:-1], *map(pa.array, sizes), pa.array([f[3] for f in found], pa.string()),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)], names=[*batch.schema.names[:-1], *ADDED])
                row += len(texts)
    return run


def align_tokens(docs: DataFrame, first: list[bytes], second: bytes, text_col: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """Align the tokens of every text under two vocabularies; one row per input row, with the columns ``keep``.

    ``first`` are the tokens of a byte-level BPE by id (see ``byte_level_tokens``), which reads the text with a space
    before it; ``second`` is a serialised SentencePiece model, which adds that space itself. Strings of special tokens
    are ordinary text. Added columns: the numbers of tokens ``n_a`` and ``n_b``; ``n_groups`` and ``groups``, the
    shortest runs of tokens that cover the same bytes, written ``a1,a2|b1;a3|b2,b3``; ``n_links``, the pairs of tokens
    that overlap; and ``links``, the distinct pairs of ids among them with the number ``n`` of occurrences. Null and
    empty texts have no tokens, nor have those that a tokenizer does not give back byte for byte. Kept columns with
    names added here are replaced.
    """
    keep = [c for c in keep if c not in ADDED]
    docs = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = ", ".join([f"`{c}` {t}" for c, t in docs.dtypes[:-1]] + [f"{c} {t}" for c, t in ADDED.items()])
    return docs.mapInArrow(_align(first, second), schema)


def score_links(aligned: DataFrame) -> DataFrame:
    """Say how usual the links of each row are: replaces ``links`` by ``n_best`` and ``count_sum``.

    A pair of ids counts once for every row that holds it linked. ``count_sum`` adds up the counts of a row's links;
    ``n_best`` is how many of them have the highest count of their first id, ties included. Both are 0 without links.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    links = rows.select("_row", F.inline("links"))
    highest = F.max("rows").over(Window.partitionBy("a"))  # at most as many rows as the second vocabulary has pieces
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("rows")).withColumn("best", F.col("rows") == highest)
    counts = small_side(written(counts, "link-counts"))
    scores = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("rows")).alias("count_sum"))
    return rows.drop("links", "n_best", "count_sum").join(scores, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])
