"""Exact top-k inner products by a Voronoi join.

Vectors belong to the cell of their nearest pivot. From the pivot and a vector's distance to it follow bounds
on its score with any query, so a query's best cells give a score that its k-th best neighbour reaches at
least. Only vectors that can reach it are sent to the query's group, in parts of bounded size, and scored
there in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm.tables import written

PIVOTS = 64
# Queries that are solved together, and vectors that one task holds for them at a time.
GROUP_QUERIES, PART_VECTORS = 1024, 16_384


def _matrix(column, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _cells(pivots: np.ndarray):
    """Add each vector's cell and its distance to the cell's pivot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = _matrix(b.column(1).to_pylist(), pivots.shape[1])
            cell = ((pivots ** 2).sum(1) - 2 * v @ pivots.T).argmin(1) if len(v) else np.empty(0, int)
            away = np.sqrt(((v - pivots[cell]) ** 2).sum(1))
            yield pa.record_batch([*b.columns, pa.array(cell, pa.int32()), pa.array(away, pa.float64())],
                                  names=[*b.schema.names, "cell", "away"])
    return run


def _needs(pivots: np.ndarray, nearest: dict[int, list[float]], k: int):
    """For each query and cell, the least distance from the pivot at which a vector can still be among the best.

    ``nearest`` has each cell's smallest distances: their owners score at least pivot score - norm * distance.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.array(sorted(nearest), int)
        owner = np.array([c for c in cells for _ in nearest[c]], int)
        away = np.array([d for c in cells for d in nearest[c]])
        for b in batches:
            q = _matrix(b.column(1).to_pylist(), pivots.shape[1])
            norm, score = np.sqrt((q ** 2).sum(1))[:, None], q @ pivots.T
            sure = score[:, owner] - norm * away
            bound = np.partition(sure, -k, 1)[:, -k, None] if len(away) >= k else np.full((len(q), 1), -np.inf)
            with np.errstate(divide="ignore", invalid="ignore"):
                least = (bound - score[:, cells]) / norm
            least = np.where(norm > 0, least - 1e-6 * (1 + np.abs(least)), 0.0)
            yield pa.record_batch([pa.array(np.repeat(b.column(2).to_numpy(zero_copy_only=False), len(cells)), pa.int32()),
                                   pa.array(np.tile(cells, len(q)), pa.int32()), pa.array(least.ravel())], names=["group", "cell", "least"])
    return run


def _solve(k: int):
    def run(queries: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(part):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        width = max(map(len, [*queries.vector, *part.vector]))
        a, b = _matrix(queries.vector, width), _matrix(part.vector, width)
        if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 2 ** 53:  # beyond exact doubles
            a, b = a.astype(np.int64), b.astype(np.int64)
        ids, out = part.id.to_numpy(), []
        for query, own in zip(a, queries.id):
            scores, others = b @ query, np.flatnonzero(ids != own)
            if len(others) > k:
                others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
            best = others[np.lexsort([ids[others], -scores[others]])[:k]]
            out.append((np.full(len(best), own), ids[best], scores[best].astype(np.int64)))
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*out)))))
    return run


def quantised(vector: Column, factor: int = 256) -> Column:
    """Components as floor(factor * x); null if the vector or a component is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def top_scores(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    ``queries`` selects the rows to search for. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer rows if there are fewer other vectors.
    Vectors with a null id, and null or non-finite ones, take no part. Rows that repeat an id count once,
    with the smallest of its vectors. A shorter vector counts as filled with zeros. Scores must fit in a long.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col)).alias("vector"), queries.alias("asks"))
    rows = written(rows.where("id is not null and vector is not null").groupBy("id")
                   .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    asked = rows.where("asks").count()
    # Of equal vectors only those with the smallest ids can be among the best: k, and one for the query itself.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    data = rows.select("id", "vector", place.alias("place")).where(F.col("place") <= k + 1).drop("place")
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    width = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    pivots = _matrix([r.vector for r in sample], width) if sample else np.zeros((1, width))
    shape = "id long, vector array<long>"
    data = written(data.mapInArrow(_cells(pivots), f"{shape}, cell int, away double"), "cells")
    first = F.row_number().over(Window.partitionBy("cell").orderBy("away", "id"))
    nearest: dict[int, list[float]] = {}
    for r in data.select("cell", "away", first.alias("n")).where(F.col("n") <= k + 1).collect():  # k + 1 per pivot
        nearest.setdefault(r.cell, []).append(r.away)

    groups = max(1, -(-asked // GROUP_QUERIES))
    asking = (rows.where("asks").select("id", "vector").mapInArrow(_cells(pivots), f"{shape}, cell int, away double")
              .withColumn("group", F.floor((F.col("cell") + F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000) * groups / len(pivots)).cast("int")))
    needs = (asking.select("id", "vector", "group").mapInArrow(_needs(pivots, nearest, k + 1), "group int, cell int, least double")
             .groupBy("group", "cell").agg(F.min("least").alias("least")))
    parts = max(1, -(-data.count() // PART_VECTORS))
    sent = (data.join(needs, "cell").where("away >= least")
            .select("group", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "id", "vector"))
    every = asking.select("group", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vector")
    found = every.groupBy("group", "part").cogroup(sent.groupBy("group", "part")).applyInPandas(
        _solve(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
