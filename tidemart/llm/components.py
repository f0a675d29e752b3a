"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.scratch import Scratch


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    roots = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(roots, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _join_parents(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; edges run from larger to smaller."""
    roots = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(roots, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(roots.select("u", F.col("m").alias("v"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, and nothing hangs on a node that hangs itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 OR up = 1 AND down = 1").isEmpty())


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``links (u, v)`` but each component's smallest.

    ``component`` is the smallest node reachable. Each round is written to shared
    storage; rounds end when every component is a star, after a number of rounds that
    grows with the logarithm of the longest chain. Links need not be distinct or
    ordered; loops and NULL ends are ignored.
    """
    edges = scratch.keep(links.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _are_stars(edges):
        moved = scratch.keep(_join_parents(_to_smallest(edges)))
        scratch.drop(edges)
        edges = moved
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
