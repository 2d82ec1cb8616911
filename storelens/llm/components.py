"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has long columns ``u`` and ``v``; the result has ``node`` and
    ``root``, one row per node other than the roots themselves.

    Every round hangs the larger neighbours of each node, then the smaller
    ones, on the node's smallest neighbour, which shortens chains by a factor
    each time. It ends when a round leaves the edges as they were. A node with
    very many edges is split by Spark as a skewed join key.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        larger = _hang(both, F.col("v") > F.col("u"))
        edges = stored(_hang(larger, F.lit(True), keep_self=True))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _hang(edges: DataFrame, which, keep_self: bool = False) -> DataFrame:
    """For each ``u``, edges from its neighbours in ``which`` (and from itself) to the smallest of them all."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    hung = edges.where(which).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep_self:
        hung = hung.union(least)
    return hung.where("u <> v").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
