"""Connected components of a graph held as a distributed table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimeflow.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Large-star and small-star steps alternate until every node hangs directly
    on the smallest node of its component.  No step adds edges, and the least
    neighbour of a hub is aggregated before the join that hands it out.
    Loops, repeated edges and edges with a null end are allowed and add nothing.
    """
    pairs = stored(_upward(edges))
    while not _is_stars(pairs):
        pairs = stored(_upward(_small_star(_upward(_large_star(pairs)))))
    below = pairs.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return below.union(pairs.select("a", "a").distinct())


def _upward(pairs: DataFrame) -> DataFrame:
    """Distinct edges, each from its smaller end ``a`` to its larger end ``b``."""
    return (
        pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def _is_stars(pairs: DataFrame) -> bool:
    """Whether each larger end has one edge and is no other edge's smaller end."""
    upper = pairs.select(F.col("a").alias("node"), F.lit(0).alias("above"))
    ends = upper.union(pairs.select("b", F.lit(1)))
    per_node = ends.groupBy("node").agg(F.sum("above").alias("above"), F.min("above").alias("least"))
    return per_node.where("above > 1 or above = 1 and least = 0").isEmpty()


def _least(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("least"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours to its least neighbour."""
    moved = pairs.join(_least(pairs), pairs.a == F.col("node"), "left")
    return moved.select(F.coalesce("least", "a").alias("a"), "b")


def _small_star(pairs: DataFrame) -> DataFrame:
    """Each node hands its smaller neighbours, and itself, to the least of them."""
    least = _least(pairs)
    moved = pairs.join(least, pairs.b == F.col("node")).select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select("least", "node"))
