"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathlens.session import checkpoint_dir


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour (or to itself)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _to_least_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return least.select("a", F.col("low").alias("b")).union(moved).distinct()


def _unsettled(links: DataFrame) -> bool:
    """Whether some node has two parents, or a parent that has one itself."""
    roles = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    odd = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 OR up = 1 AND down = 1")
    return not odd.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type, in any direction, with copies
    and self-links allowed; rows with a null are ignored. A component is named by its
    least node. Each round moves links towards the least node of the neighbourhood,
    first upwards and then downwards, so the number of rounds grows with the
    logarithm of the graph's size, also for long chains. Nothing is grouped whole:
    a round only takes minima and joins them back. Links are checkpointed every
    round into the session's checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    first, second = links.columns
    given = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    proper = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = given.where("a = b").select("a").distinct()
    while _unsettled(proper):
        proper = _to_least_below(_to_least_neighbour(proper)).checkpoint()
    roots = proper.select("b").distinct().union(alone.join(proper, "a", "left_anti")).distinct()
    return proper.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
