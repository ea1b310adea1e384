"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewledger.llm.rows import written


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of `links` (a, b) to the smallest node it can reach: (node, component).

    Each round hangs every node's larger neighbours under its smallest one, then
    its smaller ones, which halves the distances at least; the graph has become a
    set of stars when a round changes nothing.  Rounds are written to shared
    storage.  Neighbour lists are never collected: a node's
    smallest neighbour is a minimum, which is taken before the shuffle.
    """
    edges = written(_down(links.select("a", "b")), "component-edges")
    before = None
    while (now := _print_of(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _down(_to_smallest(both).where(F.col("b") > F.col("a")).select("b", "low"))
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = _down(
            edges.join(least, "a").select("b", "low").union(least.select("a", "low"))
        )
        edges = written(edges, "component-edges")
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())


def _to_smallest(both: DataFrame) -> DataFrame:
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(least, "a")


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node `a` to the smaller node `b`."""
    x, y = edges.columns
    return (
        edges.where(F.col(x) != F.col(y))
        .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .distinct()
    )


def _print_of(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first())
