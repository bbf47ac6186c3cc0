"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans import storage


def _large_star(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the node's smallest neighbour (or the node)."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    above = both.where("other > node").join(least, "node")
    return above.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every neighbour below a node, and the node, is linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).toDF("high", "low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of comparable ids; loops and repeated links are
    harmless. The alternation of large and small stars ends when every
    component is one star, after a number of passes that grows with the
    logarithm of the component's size. Each pass is stored, not collected.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    state, seen = storage.stored(links, "links"), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == seen or mark[0] == 0:
            return state.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = mark
        state = storage.stored(_small_star(_large_star(state)), "links")
