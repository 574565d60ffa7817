"""Byte-level BPE: texts to token ids and back, for a vocabulary given as ranks.

The vocabulary becomes a SentencePiece BPE model: every byte stands for one printable character, and a piece's
score is its negative rank, so that the merges happen in the order of the ranks. A text is first split by a
pattern, and each part is encoded by itself.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Contractions, words, numbers and other signs, each with the space before it; then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Most distinct parts of texts whose ids a worker remembers.
REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: the byte's own if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return [chr(b if b in seen else next(others)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank: lines of a token in base64 and its rank, which count from 0."""
    with open(path, "rb") as f:
        found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    if sorted(found) != list(range(len(found))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [found[i] for i in range(len(found))]


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece model whose piece ids are the ranks of ``tokens``."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    missing = set(range(256)) - {t[0] for t in tokens if len(t) == 1}
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
    characters, model = byte_characters(), ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-rank)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)  # required; never used, as every byte is known
    model.trainer_spec.model_type = model.trainer_spec.BPE
    n = model.normalizer_spec
    n.name, n.add_dummy_prefix, n.remove_extra_whitespaces, n.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


def _characters(found: set[str]) -> str:
    """The inside of a character class that holds exactly ``found``."""
    codes = np.array(sorted(map(ord, found)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs if len(r))


class Splitter:
    """Splits texts by a pattern, with the letters and numbers of the Unicode version that tiktoken knows.

    The ``regex`` library may know a newer one. Texts with characters on which the two differ, which are rare,
    are split by a slower pattern that lists the characters of each class.
    """

    def __init__(self, pattern: str = SPLIT):
        from tiktoken import Encoding

        every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
        single = {bytes([i]): i for i in range(256)}
        self.pattern, self.listed, differ = pattern, pattern, set()
        for name in sorted(set(regex.findall(r"\\p\{\w+\}", pattern))):
            matches = Encoding("class", pat_str=name, mergeable_ranks=single, special_tokens={})
            known = set(matches.decode(matches.encode_ordinary(every)))
            differ |= known ^ set(regex.findall(name, every))
            inside = _characters(known)
            # Within brackets the class is a part of a larger one.
            self.listed = regex.sub(r"(\[[^]]*?)" + regex.escape(name), lambda m: m[1] + inside, self.listed)
            self.listed = self.listed.replace(name, f"[{inside}]")
        self.differ = "".join(sorted(differ))

    @cached_property
    def _plain(self):
        return regex.compile(self.pattern).findall, regex.compile(self.listed).findall, frozenset(self.differ)

    def __call__(self, text: str) -> list[str]:
        plain, listed, differ = self._plain
        return plain(text) if text.isascii() or differ.isdisjoint(text) else listed(text)


class _Encoder(dict):
    """The ids of each part of a text as four little-endian bytes each, worked out on first use."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.characters = dict(enumerate(byte_characters()))

    def __missing__(self, part: str) -> bytes:
        ids = np.array(self.encode(part.encode().decode("latin-1").translate(self.characters)), "<i4").tobytes()
        if len(self) < REMEMBERED:
            self[part] = ids
        return ids


class ByteBpe:
    """Column functions that encode and decode with one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT):
        self.tokens, self.model, self.splitter = tokens, piece_model(tokens), Splitter(pattern)

    def encode(self, text: Column) -> Column:
        """The token ids of each text, as ``array<int>``; special tokens in a text are ordinary text. Null has none."""
        model, splitter = self.model, self.splitter

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(model)
            for texts in batches:
                found = [b"".join(map(encoder.__getitem__, splitter(t.as_py() or ""))) for t in texts]
                ends = np.cumsum([0, *map(len, found)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that each array of token ids stands for. Null gives none; an id outside the vocabulary is an error."""
        tokens = self.tokens

        @F.arrow_udf("binary")
        def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pieces = pa.array(tokens, pa.large_binary())
            for rows in batches:
                rows = rows.fill_null([])
                taken = pieces.take(rows.flatten())
                at = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
                data = taken.buffers()[2].to_pybytes() if len(taken) else b""
                ends = np.cumsum([0, *rows.value_lengths().to_numpy(zero_copy_only=False)])
                yield pa.array([data[a:b] for a, b in zip(at[ends[:-1]], at[ends[1:]])] if len(taken) else [b""] * len(rows), pa.binary())
        return joined(ids)
