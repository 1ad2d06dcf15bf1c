"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for edges in bigint columns ``a`` and ``b``.

    Returns ``node`` and ``root`` for every node on an edge between two different nodes. Each
    round ties all neighbours of a node to the smallest of them, first the larger ones and then
    the smaller ones, until only stars around the roots are left; the number of rounds grows with
    the logarithm of the longest path. Rounds are cut by reliable checkpoints.
    """
    shared_root(edges.sparkSession)  # sets the checkpoint folder where the session has none
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.distinct().checkpoint()
    seen = None
    while (state := _state(pairs)) != seen:
        seen = state
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = down.union(low).distinct().checkpoint()
    roots = pairs.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _state(pairs: DataFrame) -> tuple:
    """Number and checksum of the edges; the same twice means that nothing moved."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(mixed)).first())
