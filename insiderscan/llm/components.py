"""Connected components of a graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` (long). Returns ``node`` and ``root`` for every node that
    reaches a smaller one; all others are their own root and absent. Rows with a null end, self-links and repeats
    change nothing. Alternates two steps until the links stay the same: each node first points its
    larger neighbours, then its smaller ones, at the smallest of them. This takes about as many
    rounds as the logarithm of the longest path. Neighbours are only ever aggregated to a minimum, so
    a node with millions of them is never gathered in one place.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("a is not null and b is not null and u <> v").distinct().checkpoint())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = _point_at_smallest(both, F.col("v") > F.col("u"))
        edges = _point_at_smallest(edges, F.lit(True)).checkpoint()
        after = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first())
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after


def _point_at_smallest(edges: DataFrame, moved) -> DataFrame:
    """For each ``u``, link those neighbours ``v`` that ``moved`` selects, and ``u``, to the smallest of all."""
    smallest = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    neighbours = edges.where(moved).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.unionAll(smallest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
