"""Token counts by greedy longest match, in one pass over each word and without building the pieces.

The vocabulary is a trie. A failure link leads from each node to the node that the search would be at after
the longest pieces so far were taken off, and the number of those pieces is stored with the link. A word is
then read once, character by character.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
# Most distinct words whose counts a worker remembers.
REMEMBERED = 500_000


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model file; those that start a word begin with ``WORD_START``."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_file=path)
    return [m.id_to_piece(i) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]


class PieceCounter(dict):
    """Number of pieces by word, worked out on first use.

    A character outside the vocabulary counts as one piece per UTF-8 byte.
    """

    def __init__(self, vocabulary: Iterable[str]):
        super().__init__()
        pieces = {p for p in vocabulary if p}
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        for p in sorted(pieces | {c for p in pieces for c in p}):
            node = 0
            for c in p:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                node = self.next[node][c]
            cost[node] = 1 if p in pieces else len(p.encode())
        # Breadth first: a node's link is known once its parent's and all shorter ones are.
        self.link, self.popped = [0] * len(cost), cost[:]
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for c, node in self.next[parent].items():
                waiting.append(node)
                if cost[node]:
                    continue  # the node is a piece itself: take it whole and go on from the root
                at, popped = self.link[parent], self.popped[parent]
                while c not in self.next[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                self.link[node], self.popped[node] = self.next[at][c], popped
        self.rest = [0] * len(cost)  # pieces still to take when the word ends at a node
        for node in range(1, len(cost)):
            at = node
            while at:
                self.rest[node] += self.popped[at]
                at = self.link[at]

    def __missing__(self, word: str) -> int:
        nodes, link, popped = self.next, self.link, self.popped
        at = total = 0
        for c in WORD_START + word:
            while c not in nodes[at]:
                if not at:
                    total += len(c.encode())
                    break
                total += popped[at]
                at = link[at]
            else:
                at = nodes[at][c]
        total += self.rest[at]
        if len(self) < REMEMBERED:
            self[word] = total
        return total


def _count(vocabulary: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for b in batches:
            words, tokens = [], []
            for text in b.column(b.num_columns - 1):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(counter.__getitem__, found)))
            yield pa.record_batch([*b.columns[:-1], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                  names=[*b.schema.names[:-1], "n_words", "n_tokens"])
    return run


def token_counts(docs: DataFrame, vocabulary: list[str], text_col: str = "text", keep: list[str] = ["doc_id"]) -> DataFrame:
    """``n_words`` and ``n_tokens`` of every text, with the columns ``keep``; one row per input row.

    Words are runs of characters other than white space. Each is split greedily into the longest pieces of
    ``vocabulary``, with ``WORD_START`` before it. Null and blank texts have no tokens. With an empty
    vocabulary every byte is a token. Other columns are ignored,
    and kept ones with the names added here are replaced.
    """
    keep = [c for c in keep if c not in ("n_words", "n_tokens")]
    docs = docs.select(*keep, F.col(text_col).alias("_text"))
    kept = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes[:-1])
    return docs.mapInArrow(_count(vocabulary), f"{kept}, n_words long, n_tokens long")
