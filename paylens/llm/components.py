"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.texts import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    moved = both.join(least.hint("merge"), "a").filter("b > a")
    return moved.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two long columns, one link a row; direction, repeats and
    links of a node to itself don't matter. Returns ``node`` and ``root``
    for every node with a link to another one. Stars are contracted in
    turns until nothing moves, which takes about the logarithm of the
    longest chain; each turn's links are written to the shared folder.
    Joins sort and merge: nothing that grows with the links is broadcast.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    state = None
    while True:
        now = staged(now, "links")
        # Equal sums over equal counts of 64-bit hashes: the same set of links.
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct()
            )
        state = seen
        now = _small_star(_large_star(now))
