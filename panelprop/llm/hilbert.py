"""Sharding along a Hilbert curve, so that files can be skipped by several columns.

Each dimension is quantised at its quantiles. The cells form a grid that a
Hilbert curve walks through without jumps; rows sorted by their place on it
and cut into runs of equal size give shards that each cover a compact block of
the grid, whose column minima and maxima then rule out most shards for a
filter on any of the dimensions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelprop.session import shared_root


def _value(df: DataFrame, name: str) -> Column:
    """The column as a number or, of any other type, as text. Null comes first."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_quantiles(df: DataFrame, value: Column, parts: int) -> list[str]:
    """For k = 1 to parts - 1: the first text, in byte order, that with all before it
    holds k of ``parts`` shares of the rows. Only distinct texts are sorted."""
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).repartitionByRange("value")
    counts = counts.withColumn("part", F.spark_partition_id()).checkpoint()  # keeps the partition numbers
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sums = counts.groupBy("part").agg(F.sum("n").alias("n"))  # one row for each partition
    sums = sums.select("part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    running = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = counts.join(F.broadcast(sums), "part").select("value", "total", running.alias("upto"))
    found = placed.agg(*[F.min(F.when(F.col("upto") * parts >= F.col("total") * k, F.col("value"))) for k in range(1, parts)]).first()
    return [v for v in found if v is not None]


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a cell with ``bits`` bits in each dimension.

    The coordinates are turned, level by level, into the curve's own axes and
    Gray-decoded; their bits, read across the dimensions, are the index.
    """
    n = len(cells)
    item = lambda a, i: F.element_at(a, i + F.lit(1))

    def turn(axes: Column, step: Column) -> Column:
        low, i = step["low"], step["i"]  # low: the bits below this level's
        one, other = item(axes, F.lit(0)), item(axes, i)
        swap = one.bitwiseXOR(other).bitwiseAND(low)
        is_set = other.bitwiseAND(low + 1) != 0
        return F.transform(axes, lambda x, j: F.when(is_set, F.when(j == 0, x.bitwiseXOR(low)).otherwise(x)).when((j == 0) != (j == i), x.bitwiseXOR(swap)).otherwise(x))

    levels = [1 << b for b in reversed(range(bits))]
    steps = F.array(*[F.struct(F.lit(q - 1).alias("low"), F.lit(i).alias("i")) for q in levels[:-1] for i in range(n)])
    axes = F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn) if bits > 1 else F.array(*[c.cast("int") for c in cells])
    gray = F.transform(axes, lambda _, j: F.aggregate(F.slice(axes, 1, j + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))
    order = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(i).alias("i")) for q in levels for i in range(n)])
    bit = lambda x, q: F.when(x.bitwiseAND(q) != 0, 1).otherwise(0)
    code = lambda a: F.aggregate(order, F.lit(0).cast("long"), lambda acc, s: acc * 2 + bit(item(a, s["i"]), s["q"]))
    # The last axis tells at which levels the curve runs backwards.
    flips = lambda a: F.aggregate(F.array(*[F.lit(q) for q in levels[:-1]]), F.lit(0), lambda t, q: F.when(item(a, F.lit(n - 1)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
    return F.aggregate(F.array(gray), F.lit(0).cast("long"), lambda _, a: code(F.transform(a, lambda x: x.bitwiseXOR(flips(a)))))


def curve_position(df: DataFrame, dimensions: Sequence[str], bits: int = 4) -> Column:
    """The Hilbert index of each row over the quantiles of ``dimensions``."""
    parts, cells = 1 << bits, []
    for name in dimensions:
        value = _value(df, name)
        if isinstance(df.schema[name].dataType, NumericType):
            cuts = df.select(F.percentile_approx(value, [k / parts for k in range(1, parts)])).first()[0] or ()
        else:
            cuts = text_quantiles(df, value, parts)
        # A frequent value holds several quantiles; the next one's cell lies as many further on.
        cells.append(sum((F.when(value > cut, 1).otherwise(0) for cut in cuts), F.lit(0)))
    return hilbert_index(cells, bits)


def assign_shards(df: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 4) -> DataFrame:
    """Append curve (Hilbert index), shard (0 to shards - 1) and slot (gapless from 0).

    Rows in curve order are cut into runs whose row counts differ by one at
    most. Ties on the curve are ordered by a hash of the row, so a cell with
    many rows is spread over tasks. Nulls come first in their dimension; rows
    are all kept, repeated ones too; columns with these names are replaced.
    """
    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    df = df.drop("shard", "slot").withColumn("curve", curve_position(df, dimensions, bits))
    tie = F.xxhash64(*[F.col(c) for c in df.columns if c != "curve"])
    ranged = df.withColumn("_tie", tie).withColumn("_row", F.monotonically_increasing_id())
    ordered = ranged.repartitionByRange("curve", "_tie", "_row").sortWithinPartitions("curve", "_tie", "_row").drop("_tie", "_row")
    ordered = ordered.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # An id is the row's place in its partition plus 2^33 times the partition's number.
    part, before = F.shiftright("_id", 33), Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row for each partition
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    placed = ordered.withColumn("_part", part).join(F.broadcast(parts), "_part")
    placed = placed.withColumn("_place", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1))
    placed = placed.withColumn("shard", F.expr(f"cast(_place * {shards} div _all as int)"))
    placed = placed.withColumn("slot", F.expr(f"_place - (shard * _all + {shards - 1}) div {shards}"))
    return placed.drop("_part", "_before", "_all", "_id", "_place")
