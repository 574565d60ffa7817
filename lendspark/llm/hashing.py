"""Vectorised word and shingle hashes over whole Arrow text columns.

A column's UTF-8 buffer is hashed in one pass: a word's hash is a polynomial in its bytes, taken from
running sums over the buffer, so no Python object is made per word. Arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


# One random value per byte; A-Z share those of a-z. White space (space and 0x09-0x0D) ends words.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[65:91] = _BYTE[97:123]
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True
# All ASCII characters but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_TABLES: dict[str, np.ndarray] = {}  # powers of the base, made once in each worker


def _text_hashes(data: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of one text, in order; A-Z count as a-z."""
    if not _TABLES:
        _TABLES.update(up=_powers(_BASE, _BLOCK), down=_powers(_INVERSE, _BLOCK))
    if len(data) > _BLOCK:  # very long texts go in blocks that end between words
        cut = np.flatnonzero(between[data[:_BLOCK]])
        if len(cut):
            cut = int(cut[-1])
            first = _text_hashes(data[:cut], between)
        else:  # one word fills the block
            cut = np.flatnonzero(between[data])
            cut = int(cut[0]) if len(cut) else len(data)
            whole = (_BYTE[data[:cut]] * _powers(_BASE, cut)).sum(keepdims=True)
            first = mix(whole), np.array([0]), np.array([cut])
        rest = _text_hashes(data[cut:], between)
        return (np.concatenate([first[0], rest[0]]), np.concatenate([first[1], rest[1] + cut]),
                np.concatenate([first[2], rest[2] + cut]))
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~between[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _TABLES["up"][:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _TABLES["down"][start]), start, end


def words_with_places(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, the hashes of its words and their first and end bytes; ``between`` marks the bytes around words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for a, b in zip(offsets[:-1], offsets[1:]):
        yield _text_hashes(data[a:b], between)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words ``[^\\x20\\x09-\\x0D]+`` with A-Z in lower case.

    A null or empty text has none.
    """
    return (found[0] for found in words_with_places(texts))


def shingles(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; of fewer words, the whole sequence is one shingle."""
    n = len(words)
    if not n:
        return words
    size = min(n, width)
    total = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * _BASE + words[i:n - size + 1 + i])
    return np.unique(total)
