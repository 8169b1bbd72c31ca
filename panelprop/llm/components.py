"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprop.session import shared_root


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """For edges (a, b), one row (node, root) for each node: root is the smallest
    node of its component.

    Each step links a node's neighbours to the smallest of them, first the
    larger ones, then the smaller; the number of steps grows with the logarithm
    of the nodes. Only per-node minima are gathered, never a node's neighbours.
    Loops, repeated and reversed edges are harmless; nulls are skipped.
    """
    shared_root(edges.sparkSession)  # checkpoints go to the shared folder
    pair = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    down = edges.where("a != b").select(*pair("a", "b")).distinct().checkpoint()  # a > b
    seen, state = None, _state(down)
    while state != seen:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(*pair("b", "m")).unionByName(least.select("a", F.col("m").alias("b")))
        down = small.distinct().checkpoint()
        seen, state = state, _state(down)
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
