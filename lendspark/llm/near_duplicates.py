"""Near-duplicate documents by an LSH forest over MinHash sketches, confirmed on full shingle sets.

1. Every text becomes its set of five-word shingles and a sketch of one byte for each of 256 hash functions.
   Equal sets collapse into one class, so exact copies never meet each other again.
2. The forest is 20 sorted orders of the classes, each by its own 12 bytes of the sketch. Two similar sets
   share the first three bytes in some order, so they are in one run there. Neighbours in a run are the first
   candidates; as the order goes on by the deeper bytes, they are the most alike.
3. Candidates whose sketches agree well enough are compared on their full sets; the links are joined into
   components.
4. Runs that hold more than neighbours and more than one component are then searched whole: all pairs of sets
   of different components are compared, by sketch and then exactly. Large runs are cut into blocks, and
   each pair of blocks is a piece of work of its own. Copies are in one component by then, so a large group of
   them costs little; many sets just below the threshold cost a comparison for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.components import connected_components
from lendspark.llm.hashing import mix, shingles, word_hashes
from lendspark.llm.tables import small_side, written

HASHES, TREES, DEPTH, LEAST_DEPTH = 256, 20, 12, 3
# Rows on either side of a set that are compared with it at first.
NEAR = 2
# Shingles in a block of a run; a set counts as at least ``ROW`` of them.
BLOCK, ROW = 400_000, 500
# A group's number holds its run and two block numbers of this many bits.
BITS = 17

_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _sketch(shingle: np.ndarray) -> bytes:
    """One byte of the smallest value of each hash function over a set."""
    h = (shingle >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(h), 4096):
        np.minimum(least, (h[i:i + 4096] * _FACTORS[:, None]).min(1), out=least)
    return mix(least.astype(np.uint64) + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32))).astype(np.uint8).tobytes()


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, keys, out = [], [], []
            for words in word_hashes(b.column(1)):
                s = shingles(words, width)
                n.append(len(s))
                keys.append(np.array([s.sum(), mix(s).sum()], np.uint64).tobytes() if len(s) else None)
                out.append(_sketch(s) if len(s) else None)
            yield pa.record_batch([b.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.array(out, pa.binary())], names=["id", "n_shingles", "set_key", "sketch"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shingles(w, width).view(np.int64) for w in word_hashes(b.column(1))]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int64)
            yield pa.record_batch([b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                                  names=["id", "shingles"])
    return run


def _bytes(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _runs(tree: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A number for each tree and first bytes of a label."""
    places = 256 ** np.arange(LEAST_DEPTH)
    return tree.astype(np.int64) * 256 ** LEAST_DEPTH + labels[..., :LEAST_DEPTH].astype(np.int64) @ places


def _runs_of(sketches: np.ndarray) -> np.ndarray:
    """The run of each sketch in each tree."""
    return _runs(np.arange(TREES), sketches[:, :TREES * DEPTH].reshape(-1, TREES, DEPTH))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rows in forest order: pairs of ids at most ``NEAR`` rows apart in a run, and runs that hold other pairs.

    The rows before a batch are kept from the previous one. The first and last run of a partition may go on
    in another one, so they are always named.
    """
    def found(pairs: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
        n, m = pairs.shape[1], len(runs)
        a, b = [pa.concat_arrays([pa.array(x, pa.int64()), pa.nulls(m, pa.int64())]) for x in (pairs.min(0), pairs.max(0))]
        return pa.record_batch([a, b, pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(runs, pa.int64())])], names=["a", "b", "run"])

    kept = None
    for b in batches:
        if not b.num_rows:
            continue
        rows = [_runs(b.column(0).to_numpy(), _bytes(b.column(1), DEPTH)), b.column(2).to_numpy()]
        old = 0 if kept is None else len(kept[0])
        named = [rows[0][:0 if old else 1]]
        rows = rows if kept is None else [np.concatenate(x) for x in zip(kept, rows)]
        pairs = [np.empty((2, 0), np.int64)]
        for d in range(1, min(NEAR + 1, len(rows[0]) - 1) + 1):
            at = np.arange(max(old, d), len(rows[0]))
            at = at[rows[0][at] == rows[0][at - d]]
            if d <= NEAR:
                pairs.append(np.stack([rows[1][at - d], rows[1][at]]))
            else:
                named.append(rows[0][at])
        kept = [x[-NEAR - 1:] for x in rows]
        yield found(np.hstack(pairs), np.unique(np.concatenate(named)))
    if kept is not None:
        yield found(np.empty((2, 0), np.int64), kept[0][-1:])


def _forest(classes: DataFrame) -> DataFrame:
    """The classes once for each tree, sorted by tree and label over the whole cluster."""
    rows = classes.select(F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "id", "sketch")
    rows = rows.select("tree", F.substring("sketch", F.col("tree") * DEPTH + 1, F.lit(DEPTH)).alias("label"), "id")
    order = ["tree", "label", "id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        runs = _runs_of(_bytes(b.column(2), HASHES))
        at = pa.array(np.repeat(np.arange(b.num_rows), TREES))
        yield pa.record_batch([b.column(0).take(at), b.column(1).take(at), pa.array(runs.ravel())], names=["id", "n_shingles", "run"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, int, np.ndarray, np.ndarray]]:
    """Each group of rows sorted by group: its rows, its tree, and the places of the two blocks to compare."""
    def whole(rows: pa.Table):
        group, part = rows.column(0)[0].as_py(), rows.column(1).to_numpy()
        one, other = group >> BITS & (1 << BITS) - 1, group & (1 << BITS) - 1
        return rows, (group >> 2 * BITS) // 256 ** LEAST_DEPTH, np.flatnonzero(part == one), np.flatnonzero(part == other)

    kept = []
    for b in batches:
        if not b.num_rows:
            continue
        group = b.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for start, end in zip(starts[:-1], starts[1:]):
            if kept and kept[-1].column(0)[0].as_py() != group[start]:
                yield whole(pa.Table.from_batches(kept))
                kept = []
            kept.append(b.slice(start, end - start))
    if kept:
        yield whole(pa.Table.from_batches(kept))


def _alike(least: float):
    """The rows of each group whose sketch agrees in at least that share of bytes with one of another component.

    Pairs that are in one run of an earlier tree too are left to that tree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tree, one, other in _groups(batches):
            component, sketches = rows.column(3).to_numpy(), _bytes(rows.column(4), HASHES)
            open_ = component[one][:, None] != component[other]
            runs = _runs_of(sketches)
            for t in range(tree if open_.any() else 0):
                open_ &= runs[one, t][:, None] != runs[other, t]
            a, b = np.nonzero(open_)
            a, b, hit = one[a], other[b], np.zeros(len(sketches), bool)
            for i in range(0, len(a), 1 << 15):
                x, y = a[i:i + (1 << 15)], b[i:i + (1 << 15)]
                close = np.count_nonzero(sketches[x] == sketches[y], axis=1) >= least * HASHES
                hit[x[close]] = hit[y[close]] = True
            if hit.any():
                yield from rows.select(range(4)).filter(pa.array(hit)).combine_chunks().to_batches()
    return run


def _common(sets: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of each set in ``one`` with each in ``other``."""
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = n[column] > 1
    row, column = row[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(one), len(other)), np.int64)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[at], column[at] - start] = 1
        total += (holds[one] @ holds[other].T).astype(np.int64)
    return total


def _tied(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links with the smallest node that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
    return nodes, nodes[least]


def _joined(percent: int):
    """Links between components of which two sets in a group are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, one, other in _groups(batches):
            component = rows.column(3).to_numpy()
            sets = [s.values.to_numpy() for s in rows.column(4)]
            size = np.array([len(s) for s in sets])
            common = _common(sets, one, other)
            linked = 100 * common >= percent * (size[one][:, None] + size[other] - common)
            a, b = np.nonzero(linked & (component[one][:, None] != component[other]))
            u, v = _tied(component[one[a]], component[other[b]])
            yield pa.record_batch([pa.array(u), pa.array(v)], names=["u", "v"])
    return run


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        share = (_bytes(b.column(2), HASHES) == _bytes(b.column(3), HASHES)).mean(1) if b.num_rows else np.empty(0)
        yield pa.record_batch([b.column(0), b.column(1), pa.array(share, pa.float64())], names=["a", "b", "agreement"])


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    sizes = F.size("set_a") + F.size("set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * (sizes - common)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    width: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of the set of distinct ``width``-word
    shingles; a shorter text is one shingle), ``component_id`` (smallest id reachable over links, itself
    included) and ``kept`` (whether the row is that document). Words are runs of characters other than
    white space, with A-Z in lower case.

    Null, empty and blank texts have no shingles and link with nothing. Rows with a null id keep a null
    ``component_id`` and are kept. Rows that repeat an id count as one document. Other columns are ignored.
    Candidates come from hashing, so a link can be missed; for a ``percent`` of 80 or more the chance for a pair
    at the threshold is below one in a million, however many other texts are similar to both.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = written(texts.mapInArrow(_sketches(width), "id long, n_shingles long, set_key binary, sketch binary"), "sketches")
    of_set = rows.where("id is not null and n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("class"))
    of_set = written(of_set, "sets")
    classes = (rows.join(of_set, (rows.id == of_set["class"]) & (rows.set_key == of_set.set_key), "left_semi")
               .select("id", "n_shingles", "sketch"))

    # Sketch agreement at the threshold less six standard deviations.
    share = percent / 100
    least = share - 6 * math.sqrt(share * (1 - share) / HASHES)
    seen = written(_forest(classes).mapInArrow(_neighbours, "a long, b long, run long").distinct(), "neighbours")
    sketch = lambda k: classes.select(F.col("id").alias(k), F.col("sketch").alias(f"sketch_{k}"))
    near = written(seen.where("a <> b").select("a", "b").join(sketch("a"), "a").join(sketch("b"), "b").select("a", "b", "sketch_a", "sketch_b")
                   .mapInArrow(_agreement, "a long, b long, agreement double").where(F.col("agreement") >= least), "pairs")

    def sets(ids: DataFrame) -> DataFrame:
        picked = texts.join(small_side(written(ids.distinct(), "picked")), "id", "left_semi")
        return written(picked.mapInArrow(_sets(width), "id long, shingles array<long>").dropDuplicates(["id"]), "shingles")

    links = _links(near, sets(near.select(F.explode(F.array("a", "b")).alias("id"))), percent)
    first = written(connected_components(links.toDF("u", "v")), "components")

    runs = written(seen.where("run is not null").select("run"), "runs")
    members = (classes.select("id", "n_shingles", "sketch").mapInArrow(_members, "id long, n_shingles long, run long")
               .join(small_side(runs), "run").join(first.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    members = written(members, "members")
    mixed = (members.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.sum(F.greatest("n_shingles", F.lit(ROW))).alias("size"))
             .where("low < high").select("run", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    blocks = (members.join(small_side(written(mixed, "mixed")), "run").withColumn("part", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    group = (F.shiftleft("run", 2 * BITS) + F.shiftleft(F.least("part", "other"), BITS) + F.greatest("part", "other")).alias("group")
    by_group = lambda rows: rows.repartition("group").sortWithinPartitions("group")
    alike = by_group(blocks.select(group, "part", "id", "component").join(classes.select("id", "sketch"), "id")
                     .select("group", "part", "id", "component", "sketch"))
    alike = written(alike.mapInArrow(_alike(least), "group long, part long, id long, component long"), "alike")
    more = by_group(alike.join(sets(alike.select("id")), "id").select("group", "part", "id", "component", "shingles"))
    second = connected_components(more.mapInArrow(_joined(percent), "u long, v long")).toDF("component", "final")

    final = (of_set.join(first.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")).join(second, "component", "left")
             .select("set_key", F.coalesce("final", "component").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (rows.drop("sketch").join(final, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
