"""Training rows as NumPy blocks, for fits that pass over them many times.

Boosted trees and neural networks need a sum over all rows hundreds of times,
each time with other parameters. Planning a query for each would take longer
than the sums, so the rows are packed once and kept by the executors, and every
pass is one small job over the blocks. This is the one place where the library
works on RDDs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one partition at least and at most, and the partitions that are enough to
#: keep executors busy: every pass pays for each of them.
PARTITION_ROWS, MOST_PARTITION_ROWS, PARTITIONS = 25_000, 200_000, 48


@dataclass
class Block:
    """Distinct rows: features (a row each), label, copies of the row, and weight of one copy."""

    x: np.ndarray
    y: np.ndarray
    copies: np.ndarray
    weight: np.ndarray


@dataclass
class Blocks:
    """All blocks, with the number of features and of rows (copies counted)."""

    rdd: RDD
    width: int
    rows: int


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long number lists as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def score_column(logits: Callable[[np.ndarray], np.ndarray], features: Column | str) -> Column:
    """The result of ``logits`` for the rows of an array column."""

    def score(x: pd.Series) -> pd.Series:
        return pd.Series(logits(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    return F.pandas_udf(score, "double")(features)


def partitions(rows: int) -> int:
    """How many partitions ``rows`` rows are packed into."""
    return max(1, math.ceil(rows / min(MOST_PARTITION_ROWS, max(PARTITION_ROWS, rows / PARTITIONS))))


def distinct_rows(rows: DataFrame, features: str = "features", label: str = "target", weight: str | None = None) -> tuple[DataFrame, int, int]:
    """Rows (x, y, weight, copies) in the partitions and order that blocks are made
    from, with the number of features and of rows. Equal rows become one row with a
    count; partitions and their order depend on the rows alone."""
    rows = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), (F.col(weight) if weight else F.lit(1.0)).cast("double").alias("weight"))
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    distinct = rows.groupBy("x", "y", "weight").agg(F.count(F.lit(1)).cast("double").alias("copies"))
    return distinct.repartition(partitions(count), "x", "y").sortWithinPartitions("x", "y", "weight"), width or 0, count


def pack_rows(rows: DataFrame, features: str = "features", label: str = "target", weight: str | None = None) -> Blocks:
    """Pack rows into blocks. Groups of copies take no room, and sums over the
    blocks, and so fits, are repeatable."""
    placed, width, count = distinct_rows(rows, features, label, weight)

    def pack(batches):
        for batch in batches:
            parts = [matrix(batch.column("x")), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "copies", "weight"))]
            yield pa.RecordBatch.from_arrays([pa.array([p.astype(np.float64).tobytes()], pa.binary()) for p in parts], ["x", "y", "copies", "weight"])

    def unpack(row) -> Block:
        x, *others = (np.frombuffer(row[c], np.float64) for c in ("x", "y", "copies", "weight"))
        return Block(x.reshape(len(others[0]), -1), *others)

    packed = placed.mapInArrow(pack, "x binary, y binary, copies binary, weight binary")
    return Blocks(packed.rdd.map(unpack), width, count)
