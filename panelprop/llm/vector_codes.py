"""Vectors as short codes: each of their parts is named by the nearest entry of a codebook.

Components are taken as whole numbers, so sums and distances are exact and the
codebooks do not depend on how rows are spread. The nearest entry is found by
equal-average search: entries are ordered by the sum of their components, and
a part is compared outwards from its own sum. Once the squared gap between the
sums, divided by the dimension, exceeds the best distance, no entry farther out
can be nearer.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelprop.operators.joins import skew_safe_join
from panelprop.session import shared_root

#: A component of 1 becomes this whole number.
SCALE = 256
_FAR = 1 << 62


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point (a row of whole numbers) the number of the nearest row of
    ``book``, the lowest on ties, and the squared distance."""
    dimension, entries = max(1, points.shape[1]), len(book)
    order = np.argsort(book.sum(1), kind="stable")
    sums, total = book.sum(1)[order], points.sum(1)
    best, found = np.full(len(points), _FAR // dimension), np.full(len(points), entries)
    start, everyone = np.searchsorted(sums, total), np.arange(len(points))
    walks = [(1, start, everyone), (-1, start - 1, everyone)]
    while walks:
        going = []
        for step, at, active in walks:
            active = active[(at[active] >= 0) & (at[active] < entries)]
            gap = sums[at[active]] - total[active]
            active = active[gap * gap <= dimension * best[active]]
            entry = order[at[active]]
            distance = ((points[active] - book[entry]) ** 2).sum(1)
            better = (distance < best[active]) | ((distance == best[active]) & (entry < found[active]))
            best[active[better]], found[active[better]] = distance[better], entry[better]
            at[active] += step
            if len(active):
                going.append((step, at, active))
        walks = going
    return found, best


def _whole_parts(vectors: pa.Array, parts: int, length: int) -> np.ndarray:
    """floor(SCALE * x) of all components, by vector, part and place in the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not np.all(vectors.value_lengths().to_numpy(zero_copy_only=False) == length):
        raise ValueError(f"vectors differ in length; the first has {length} components")
    whole = np.floor(values * SCALE)
    if len(whole) and np.abs(whole).max() * max(1, length // parts) >= 1 << 29:  # squares of sums stay below 2^62
        raise ValueError("components are too large for exact distances")
    return whole.astype(np.int64).reshape(len(vectors), parts, length // parts)


class Codes(NamedTuple):
    """Coded rows, and the codebooks they refer to by part, entry and place."""

    rows: DataFrame
    codebooks: np.ndarray

    @property
    def digest(self) -> str:
        """SHA-256 of all numbers of the codebooks, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def _improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, dimension = books.shape

    def add_up(batches):
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = _whole_parts(batch.column(0), parts, parts * dimension)
            for p in range(parts):
                found, _ = nearest(points[:, p], books[p])
                counts[p] += np.bincount(found, minlength=entries)
                for place in range(dimension):
                    np.add.at(totals[p, :, place], found, points[:, p, place])
        used = np.flatnonzero(counts)
        values = np.column_stack([counts.reshape(-1, 1), totals.reshape(-1, dimension)])[used]
        place = np.tile(np.arange(dimension + 1), len(used))  # the count goes before the sums
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, dimension + 1)), pa.array(place), pa.array(values.ravel())], ["entry", "place", "total"])

    sums = vectors.mapInArrow(add_up, "entry long, place long, total long").groupBy("entry", "place").agg(F.sum("total").alias("total"))
    table = np.zeros((parts * entries, dimension + 1), np.int64)
    for entry, place, total in sums.collect():  # as many numbers as the codebooks hold
        table[entry, place] = total
    counts = table[:, :1]
    return np.where(counts > 0, table[:, 1:] // np.maximum(counts, 1), books.reshape(-1, dimension)).reshape(books.shape)


def encode_vectors(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2
) -> Codes:
    """Train a codebook for each part and append ``code`` (two hex digits a part)
    and ``error`` (squared distance between the vector and what its code means).

    Rows whose vector is null or holds a null or non-finite component are left
    out. The codebooks start with the parts of the rows with the smallest keys
    (nulls last; equal keys by vector; fewer entries if there are fewer rows) and
    are improved ``rounds`` times. Repeated rows count each time. Columns named
    code or error are replaced. An empty table gives an empty one. Vectors must
    be of one length, a multiple of ``parts``, and a part's components below
    2^21 divided by their number, or the job fails.
    """
    if not 1 <= entries <= 256:
        raise ValueError("two hex digits name 1 to 256 entries")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.drop("code", "error").where(F.col(vector).isNotNull() & finite)
    first = kept.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    length = len(first[0][0]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = _whole_parts(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts, length).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _improved(kept.select(vector), books)

    def encode(batches):
        for batch in batches:
            points = _whole_parts(batch.column(vector), parts, length)
            code, error = np.empty((len(points), parts), np.uint8), np.zeros(len(points), np.int64)
            for p in range(parts):
                found, distance = nearest(points[:, p], books[p])
                code[:, p], error = found, error + distance
            digits = code.tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.string()), pa.array(error)], [*batch.schema.names, "code", "error"])

    schema = StructType([*kept.schema.fields, StructField("code", StringType()), StructField("error", LongType())])
    return Codes(kept.mapInArrow(encode, schema), books)


def with_group_error(coded: DataFrame, group: str, to: str) -> DataFrame:
    """Append the sum of ``error`` over all rows with the same ``group`` (nulls together)."""
    shared_root(coded.sparkSession)  # checkpoints go to the shared folder
    keyed = coded.drop(to).withColumn("_group", F.to_json(F.struct(F.col(group).alias("g")))).checkpoint()  # never null
    return skew_safe_join(keyed, keyed.groupBy("_group").agg(F.sum("error").alias(to)), ["_group"], "inner").drop("_group")
