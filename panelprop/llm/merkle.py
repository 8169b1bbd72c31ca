"""Merkle trees over tables: one root that any changed row would change, and for
each row the proof that it belongs to the root.

Rows are leaves. In each group, and then over the groups, every two
consecutive nodes are hashed into one until a single node is left; a node
without a partner is hashed alone. Nodes are cut into aligned blocks of 1,024.
A block keeps each of its levels as one string of hex digests, so parents are
hashes of 128-byte substrings and a node's sibling is the substring beside it.
The roots of the blocks are the nodes of the next, 1,024 times smaller table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprop.session import shared_root

#: Levels that one block covers; it has up to 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 10
_DIGEST = 64  # hex digits of a SHA-256


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: each as its length in bytes, a colon and its
    text, so that no two rows are written alike. Null: a hyphen."""
    value = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*[value(c) for c in columns]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    joined = lambda node, step: F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"]))
    return F.aggregate(path, leaf, lambda node, step: F.sha2(joined(node, step), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf upwards."""
    return F.sha2(F.array_join(path.getField("digest"), ""), 256)


def _numbered(nodes: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``at``, a node's place in its group (from 0), and ``of``, the group's size."""
    keys = [F.col("grp"), *order, F.col("node"), F.col("_row")]  # equal rows are told apart, so many of them still spread
    ranged = nodes.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row")
    placed = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # An id is the place in the partition plus 2^33 times its number. A large group lies in many
    # partitions, so joining by both spreads it.
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    runs = placed.groupBy("_part", "grp").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    group = Window.partitionBy("grp")  # a row for each partition that holds some of it
    before = F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("_part", "grp", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("of"))
    return placed.join(runs, ["_part", "grp"]).withColumn("at", F.col("_id") + F.col("_shift")).drop("_part", "_id", "_shift")


def _parents(level: Column) -> Column:
    """The level above, from a level as one binary string of hex digests."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (2 * _DIGEST)).cast("int"))
    digest = lambda i: F.sha2(F.substring(level, i * (2 * _DIGEST) + 1, F.lit(2 * _DIGEST)), 256)
    return F.array_join(F.transform(runs, digest), "").cast("binary")


def _siblings(levels: Column, steps: Column, place: Column) -> Column:
    """The siblings that a node of the lowest level meets in its block."""

    def step(_, level: Column) -> Column:
        node = F.call_function("shiftright", place, level)
        beside = F.substring(F.element_at(levels, level + 1), node.bitwiseXOR(F.lit(1)) * _DIGEST + 1, F.lit(_DIGEST))
        return F.struct((node.bitwiseAND(F.lit(1)) == 1).alias("left"), beside.cast("string").alias("digest"))

    return F.transform(F.array_repeat(F.lit(0), steps), step)


def _climb(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes (grp, at, of, node, row) as (row, path, subroot, root).

    ``largest`` is the size of the largest group. ``finish`` takes the roots of
    the groups (grp, node) and returns them as (grp, path, subroot, root).
    """
    size = 1 << BLOCK_LEVELS
    member = F.struct("at", "node", "row")
    blocks = nodes.groupBy("grp", F.shiftright("at", BLOCK_LEVELS).alias("block")).agg(F.first("of").alias("of"), F.sort_array(F.collect_list(member)).alias("nodes"))
    steps = F.when(F.col("of") > size, BLOCK_LEVELS).otherwise(F.ceil(F.log2("of"))).cast("int")
    lowest = F.array(F.array_join(F.col("nodes.node"), "").cast("binary"))
    levels = F.aggregate(F.array_repeat(F.lit(0), F.col("steps")), lowest, lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    blocks = blocks.withColumn("steps", steps).withColumn("levels", levels).checkpoint()

    tops = blocks.select("grp", F.col("block").alias("at"), F.ceil(F.col("of") / size).alias("of"), F.element_at("levels", -1).cast("string").alias("node"))
    if largest <= size:
        above = finish(tops.select("grp", "node")).withColumn("block", F.lit(0).cast("long"))
    else:
        above = _climb(tops.withColumn("row", F.struct("grp", "at")), -(-largest // size), finish)
        above = above.select("row.grp", F.col("row.at").alias("block"), "path", "subroot", "root")
    opened = blocks.join(above.withColumnRenamed("path", "rest"), ["grp", "block"]).select("*", F.posexplode("nodes").alias("place", "member"))
    path = F.concat(_siblings(F.col("levels"), F.col("steps"), F.col("place")), "rest")
    return opened.select("member.row", path.alias("path"), "subroot", "root")


def prove_rows(rows: DataFrame, leaf: str, order: str, group: str) -> DataFrame:
    """Append path, subroot and root to rows that hold their digest in ``leaf``.

    The rows of each value of ``group`` form a tree, by ascending ``order``; the
    trees' roots (``subroot``), by ascending ``group``, form the tree of
    ``root``. Nulls come first and form a group of their own. Rows that share an
    order go by digest; repeated rows are leaves like others. ``path`` lists for
    each level whether the sibling stands to the left, and its digest (empty:
    no sibling). Columns with the new names are replaced; an empty table gives
    an empty one.
    """
    shared_root(rows.sparkSession)  # checkpoints go to the shared folder
    rows = rows.drop("path", "subroot", "root")
    own = F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0"))  # null first, then by bytes
    leaves = rows.select(own.alias("grp"), F.col(order).alias("order"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))

    def done(roots: DataFrame) -> DataFrame:
        return roots.select("grp", F.array().cast("array<struct<left:boolean,digest:string>>").alias("path"), F.col("node").alias("subroot"), F.col("node").alias("root"))

    def over_groups(roots: DataFrame) -> DataFrame:
        nodes = roots.select(F.lit("").alias("grp"), F.col("grp").alias("order"), "node", F.struct("grp", "node").alias("row"))
        numbered = _numbered(nodes, [F.col("order")])
        proven = _climb(numbered, numbered.agg(F.max("of")).first()[0] or 0, done)
        return proven.select("row.grp", "path", F.col("row.node").alias("subroot"), "root")

    numbered = _numbered(leaves, [F.col("order")])
    proven = _climb(numbered, numbered.agg(F.max("of")).first()[0] or 0, over_groups)
    return proven.select("row.*", "path", "subroot", "root")
