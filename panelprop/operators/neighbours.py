"""Exact k-nearest-neighbour search in boxes.

Vectors are turned so that the axes along which they differ most come first.
A bounded sample of the candidate rows is halved along them again and again;
the parts are groups, each with the box that its rows fill, and groups that lie
close together form a cell. Each query row first searches its own cell. Its k-th
neighbour there limits how far away better ones can be, and only cells with a
box within that limit are searched too.

Cells and their query rows are cut into blocks of bounded size. A pair of blocks
meets in one co-grouped task, which halves its rows further, into small groups.
A matrix product estimates the distances of query rows to the groups that they can
need, nearest first; exact distances are computed only for the rows within the
limit, which shrinks as neighbours are found. No pair list is materialised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelprop.operators.blocks import matrix
from panelprop.session import shared_root

#: Rows of one block: a share of the rows, so that all tasks get some, within these bounds.
LEAST_BLOCK_ROWS, MOST_BLOCK_ROWS = 2048, 131_072
#: Blocks of query rows that keep executors busy, if there are enough rows.
QUERY_BLOCKS = 64
#: Candidate rows in one group, sampled rows, and how many of them a group of all rows needs.
GROUP_ROWS, SAMPLE_ROWS, SAMPLED_IN_GROUP = 512, 8192, 16
#: Axes along which groups are cut and have bounds.
AXES = 8
#: Query rows that are compared at a time, and values computed at a time.
_QUERY_ROWS, _CHUNK_VALUES = 1024, 1 << 19
#: Squared lengths that single precision holds with ease.
_MOST_SINGLE = 1e30

_ROW = "id long, vec array<double>, home int"


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def _error(width: int) -> float:
    """What an estimated squared distance may be off, as a share of both squared
    lengths; rounding in single precision stays below half of it."""
    return 1.2e-7 * (width + 16)


def _exact(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    gaps = x - others
    return np.einsum("ij,ij->i", gaps, gaps)


def _slices(rows: int, width: int):
    step = max(1, _CHUNK_VALUES // max(1, width))
    return (slice(start, start + step) for start in range(0, rows, step))


@dataclass
class _Axes:
    """The directions in which vectors differ most, seen from their mean."""

    mean: np.ndarray
    directions: np.ndarray

    @staticmethod
    def of(sample: np.ndarray) -> _Axes:
        with np.errstate(all="ignore"):
            mean = sample.mean(0)
            spread = (sample - mean).T @ (sample - mean)
        if not np.isfinite(spread).all():  # too large to multiply: the axes as they are
            return _Axes(np.zeros(len(mean)), np.eye(len(mean))[:, :AXES])
        return _Axes(mean, np.linalg.eigh(spread)[1][:, ::-1][:, :AXES])

    def places(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.directions


@dataclass
class _Cuts:
    """Halves of halves of some places: the axis and the value of each cut, level by level."""

    axis: np.ndarray
    value: np.ndarray

    @staticmethod
    def of(places: np.ndarray, groups: float) -> _Cuts:
        """Cuts into about so many groups."""
        count = (1 << max(0, round(np.log2(max(1.0, groups))))) - 1
        cuts, parts = _Cuts(np.zeros(count, np.int64), np.zeros(count)), [places]
        for node in range(count):
            part, parts[node] = parts[node], None
            if len(part):
                cuts.axis[node] = part.var(0).argmax()
                cuts.value[node] = np.median(part[:, cuts.axis[node]])
            above = part[:, cuts.axis[node]] > cuts.value[node]
            parts += [part[~above], part[above]]
        return cuts

    def groups(self, places: np.ndarray) -> np.ndarray:
        """The number of each place's group; groups with close numbers lie close together."""
        node, row = np.zeros(len(places), np.int64), np.arange(len(places))
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (places[row, self.axis[node]] > self.value[node])
        return node - len(self.axis)


@dataclass
class _Groups:
    """Groups of rows: the middle of each one's box, how far its rows lie from there
    along every axis (negative: no rows), and its cell."""

    pivots: np.ndarray
    radius: np.ndarray
    cell: np.ndarray
    axes: _Axes | None = None

    def least(self, x: np.ndarray) -> np.ndarray:
        """What the squared distances of the rows of each group to those of ``x`` are at least."""
        places = (self.axes.places(x) if self.axes else x).T
        radius = np.broadcast_to(self.radius.reshape(len(self.pivots), -1), self.pivots.shape).T
        found = np.zeros((len(self.pivots), len(x)))
        for place, middle, most in zip(places, self.pivots.T, radius):
            gap = place - middle[:, None]
            np.abs(gap, out=gap)
            gap -= most[:, None]
            np.maximum(gap, 0, out=gap)
            gap *= gap
            found += gap
        found[(radius < 0).any(0)] = np.inf
        return found

    def reach(self, x: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """The limit (a squared distance) of each row, with room for rounding in ``least``."""
        size = np.sqrt(_lengths(x)) + (np.linalg.norm(self.axes.mean) if self.axes else 0)
        return (np.sqrt(limit) * (1 + 1e-9) + 1e-12 * size) ** 2


def _with_home(axes: _Axes, cuts: _Cuts):
    """Adds each row's group and its place along the axes."""

    def run(batches):
        for rows in batches:
            if rows.num_rows:
                places = axes.places(matrix(rows.column("vec")))
                place = pa.ListArray.from_arrays(np.arange(0, places.size + 1, places.shape[1], dtype=np.int32), places.ravel())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("vec"), pa.array(cuts.groups(places).astype(np.int32)), place], ["id", "vec", "home", "place"]
                )

    return run


def _other_cells(groups: _Groups):
    """One row for each further cell that can hold a neighbour of a query row."""
    order = np.argsort(groups.cell, kind="stable")
    cells, first = np.unique(groups.cell[order], return_index=True)

    def run(batches):
        for rows in batches:
            if not rows.num_rows:
                continue
            x, home = matrix(rows.column("vec")), rows.column("home").to_numpy()
            limit = rows.column("limit").to_numpy(zero_copy_only=False)
            for part in _slices(len(x), len(order)):
                least = groups.least(x[part])
                able = np.logical_or.reduceat((~(least > groups.reach(x[part], limit[part])) & (groups.radius.reshape(len(order), -1)[:, :1] >= 0))[order], first, axis=0).T
                row, cell = np.nonzero(able & (cells != groups.cell[home[part]][:, None]))
                for some in _slices(len(row), x.shape[1]):
                    found = rows.take(pa.array(row[some] + part.start))
                    yield pa.RecordBatch.from_arrays([*(found.column(c) for c in ("id", "vec", "home", "limit")), pa.array(cells[cell[some]].astype(np.int32))], ["id", "vec", "home", "limit", "cell"])

    return run


class _Block:
    """Candidate rows of one task in small groups, ready for estimates."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, axes: _Axes, most_length: float):
        places = axes.places(x)
        home = _Cuts.of(places[::8], len(x) / GROUP_ROWS).groups(places)
        order = np.argsort(home, kind="stable")
        self.ids, self.x, places = ids[order], x[order], places[order]
        starts = np.flatnonzero(np.diff(home[order], prepend=-1))
        self.first = np.union1d(starts, np.arange(0, len(x), 4 * GROUP_ROWS))
        self.last = np.append(self.first[1:], len(x))
        low, high = (f.reduceat(places, self.first) for f in (np.minimum, np.maximum))
        middle = low / 2 + high / 2
        self.groups = _Groups(middle, np.maximum(high - middle, middle - low), np.zeros(len(middle), np.int32), axes)
        lengths = _lengths(self.x)
        self.longest = lengths.max()
        self.number = np.float32 if max(self.longest, most_length) < _MOST_SINGLE else np.float64
        self.terms = np.column_stack([self.x, lengths * (1 - _error(x.shape[1])), np.ones(len(x))]).astype(self.number)

    def estimator(self, x: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """What gives, times ``terms``, by how much squared distances exceed the limit at least."""
        error, most = _error(x.shape[1]), np.finfo(self.number).max / 4
        own = _lengths(x) * (1 - error) - np.minimum(limit * (1 + error), most)
        return np.column_stack([-2 * x, np.ones(len(x)), own]).astype(self.number)


def _first_limit(x: np.ndarray, ids: np.ndarray, block: _Block, at: np.ndarray, k: int, exclude_self: bool) -> np.ndarray:
    """A squared distance within which each row of ``x`` has k of the rows ``at``."""
    if len(at) < k:
        return np.full(len(x), np.inf)
    least = block.estimator(x, np.zeros(len(x))) @ block.terms[at].T
    if exclude_self:
        least[ids[:, None] == block.ids[at]] = np.inf
    return np.maximum(0, np.partition(least, k - 1, axis=1)[:, k - 1].astype(np.float64)) + 2 * _error(x.shape[1]) * (_lengths(x) + block.longest)


def _closest(x: np.ndarray, ids: np.ndarray, limit: np.ndarray, block: _Block, k: int, exclude_self: bool):
    """(row of x, id, squared distance) of the k nearest rows of the block for each
    row of ``x`` within its limit."""
    least = block.groups.least(x)
    nearest_first = np.argsort(least.mean(1), kind="stable")
    within, width = limit, 8
    if np.isinf(limit).any():
        at = np.concatenate([np.arange(block.first[g], block.last[g]) for g in nearest_first[:4]])
        within = np.minimum(limit, _first_limit(x, ids, block, at, k, exclude_self))
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    while len(nearest_first):
        reach, estimator = block.groups.reach(x, within), block.estimator(x, within)
        nearest_first = nearest_first[~(least[nearest_first] > reach).all(1)]
        now, nearest_first, width = nearest_first[:width], nearest_first[width:], 2 * width
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for g in now:
            able = np.flatnonzero(~(least[g] > reach))
            over = (estimator if len(able) == len(x) else estimator[able]) @ block.terms[block.first[g] : block.last[g]].T
            some = np.flatnonzero(over.min(1) <= 0)  # mostly few
            if len(some):
                q, r = np.nonzero(over[some] <= 0)
                hits.append((able[some[q]], r + block.first[g]))
        q, r = (np.concatenate(c) for c in zip(*hits))
        if not len(q):
            continue
        found = np.concatenate([_exact(x[q[part]], block.x[r[part]]) for part in _slices(len(q), x.shape[1])])
        kept = np.isfinite(found) & (found <= within[q])
        if exclude_self:
            kept &= ids[q] != block.ids[r]
        q, near, found = (np.concatenate(both) for both in zip(best, (q[kept], block.ids[r[kept]], found[kept])))
        order = np.lexsort((near, found, q))
        q, near, found = q[order], near[order], found[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        within = within.copy()
        within[q[rank == k - 1]] = np.minimum(within[q[rank == k - 1]], found[rank == k - 1])
        best = tuple(v[rank < k] for v in (q, near, found))
    return best


def _nearest_in_block(k: int, exclude_self: bool, axes: _Axes):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and rows.num_rows:
            x, others = (matrix(t["vec"].combine_chunks()) for t in (queries, rows))
            ids, limit = (queries[c].to_numpy() for c in ("id", "limit"))
            block = _Block(rows["id"].to_numpy(), others, axes, _lengths(x).max())
            places = axes.places(x)
            order = np.argsort(_Cuts.of(places, len(x) / _QUERY_ROWS).groups(places), kind="stable")
            for start in range(0, len(x), _QUERY_ROWS):
                part = order[start : start + _QUERY_ROWS]
                q, near, distance = _closest(x[part], ids[part], limit[part], block, k, exclude_self)
                found.append((ids[part][q], near, distance))
        return pa.table(dict(zip(("qid", "nid", "dist2"), (np.concatenate(c) for c in zip(*found)))))

    return run


def _search(queries: DataFrame, rows: DataFrame, k: int, exclude_self: bool, block_rows: int, axes: _Axes) -> DataFrame:
    """The k nearest rows of each query row in each block of the ``cell`` that it is sent to."""
    query_rows = min(block_rows, max(LEAST_BLOCK_ROWS, queries.count() // QUERY_BLOCKS))
    blocks = lambda df, name, size: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    sizes = F.broadcast(blocks(queries, "q_blocks", query_rows).join(blocks(rows, "r_blocks", block_rows), "cell"))  # at most one row for each group
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = queries.join(sizes, "cell").select("cell", own("q_blocks").alias("qb"), every("r_blocks").alias("rb"), "id", "vec", "limit")
    right = rows.join(sizes, "cell").select("cell", every("q_blocks").alias("qb"), own("r_blocks").alias("rb"), "id", "vec")
    keys = ["cell", "qb", "rb"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_nearest_in_block(k, exclude_self, axes), "qid long, nid long, dist2 double")


def k_nearest(
    query: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vec_col: str = "features",
    exclude_self: bool = True,
    block_rows: int | None = None,
) -> DataFrame:
    """(qid, nid, dist, rank): the k nearest candidate rows of every query row.

    Distances are Euclidean; ties go to the smaller id; with ``exclude_self``
    a row is never its own neighbour (matched by id, not by zero distance).
    Rows without a vector, or with a component that is no finite number, take no part.
    """
    shared_root(query.sparkSession)  # checkpoints go to the shared folder
    finite = lambda v: F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False))  # NaN is above infinity
    queries, rows = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec")).where(F.col("vec").isNotNull() & F.forall("vec", finite))
        for df in (query, candidates)
    )
    count = rows.count()
    block_rows = block_rows or min(MOST_BLOCK_ROWS, max(LEAST_BLOCK_ROWS, count // 8))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vec").toArrow()
    if not sample.num_rows:
        return query.sparkSession.createDataFrame([], "qid long, nid long, dist double, rank int")
    sample = matrix(sample["vec"].combine_chunks())
    axes = _Axes.of(sample)
    cuts = _Cuts.of(axes.places(sample), min(len(sample) / min(SAMPLED_IN_GROUP, block_rows), count / min(GROUP_ROWS, block_rows)))

    # Of equal vectors, only those with the k + 1 smallest ids can be among the k nearest of a row.
    copies = Window.partitionBy("vec").orderBy("id")
    rows = rows.withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    rows, queries = (df.mapInArrow(_with_home(axes, cuts), f"{_ROW}, place array<double>") for df in (rows, queries))
    rows, queries = rows.checkpoint(), queries.drop("place").checkpoint()
    width = axes.directions.shape[1]
    low, high, held = np.zeros((len(cuts.axis) + 1, width)), np.full((len(cuts.axis) + 1, width), -2.0), np.zeros(len(cuts.axis) + 1)
    bounds = [F.array(*[bound(F.col("place")[axis]) for axis in range(width)]).alias(name) for name, bound in (("low", F.min), ("high", F.max))]
    for group in rows.groupBy("home").agg(*bounds, F.count(F.lit(1)).alias("rows")).collect():
        low[group.home], high[group.home], held[group.home] = group.low, group.high, group.rows
    middle = low / 2 + high / 2
    groups = _Groups(middle, np.where(held[:, None] > 0, np.maximum(high - middle, middle - low), -1), ((np.cumsum(held) - held) // block_rows).astype(np.int32), axes)
    cells = F.array(*[F.lit(int(c)) for c in groups.cell])
    rows, queries = (df.withColumn("cell", cells[F.col("home")]) for df in (rows.drop("place"), queries))

    best = Window.partitionBy("qid").orderBy("dist2", "nid")
    nearest = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).checkpoint()
    found = nearest(_search(queries.withColumn("limit", F.lit(float("inf"))), rows, k, exclude_self, block_rows, axes))
    if groups.cell[-1] > 0:
        limits = found.groupBy(F.col("qid").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.max("dist2")).alias("limit"))
        limited = queries.drop("cell").join(limits, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
        others = limited.mapInArrow(_other_cells(groups), f"{_ROW}, limit double, cell int").checkpoint()
        found = nearest(found.drop("rank").unionByName(_search(others, rows, k, exclude_self, block_rows, axes)))
    return found.select("qid", "nid", F.sqrt("dist2").alias("dist"), F.col("rank").cast("int").alias("rank"))
