"""Connected components of an edge table, as a loop of grouped minima and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.session import work_dir, write_and_read


def _written(edges: DataFrame) -> DataFrame:
    return write_and_read(edges, work_dir(edges.sparkSession, "components"))


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the edges; equal in two passes when nothing changed any more."""
    digest = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: tie neighbours of each node ``u`` to the smallest node of its neighbourhood.

    The minimum per node is a partial aggregate and comes back by a join, so a node with very many
    neighbours is spread over tasks rather than held in one group.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    if larger_only:
        least = least.select("u", F.least("u", "m").alias("m"))
        return edges.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    tied = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.unionByName(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (long columns ``u`` and ``v``).

    ``component`` is the smallest node that can be reached. Edges may repeat and point either way; loops
    and null ends are ignored. No edges give no rows. Alternating star steps leave each component a star
    around its smallest node after a number of passes that grows with the logarithm of its size; each
    pass is written to the shared checkpoint folder.
    """
    edges = _written(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_minimum(both, larger_only=True).where("u <> v").distinct()
        edges = _written(_towards_minimum(large, larger_only=False).where("u <> v").distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
