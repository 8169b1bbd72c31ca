"""Decision trees grown on blocks of binned rows.

Every level of a tree is one job: each partition adds up its rows by node,
feature and bin, the sums meet by feature, and only the best split of each
node reaches the driver. With a leaf budget the result is that of growing best
leaf first: nodes that such growth would not reach are dropped level by level.
"""

from __future__ import annotations

import heapq
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features, and nodes, whose sums are held at a time.
_SLICE, _NODES = 64, 256
#: Rows of one matrix product.
_PRODUCT_ROWS = 4096
#: Statistics of a block's rows: gradient, hessian and number of rows, an array each.
Statistics = Callable[[object, int, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def bin_edges(rows: DataFrame, features: str = "features", bins: int = 256) -> list[np.ndarray]:
    """For each feature the ascending values that splits may compare with: its
    quantiles, which are all its values if these are few. The greatest value is
    left out, as no row is above it."""
    shares = [k / bins for k in range(1, bins)]
    long = rows.select(F.posexplode(features).alias("feature", "value"))
    found = {r[0]: (np.unique(r[1]), r[2]) for r in long.groupBy("feature").agg(F.percentile_approx("value", shares, 100 * bins), F.max("value")).collect()}
    return [values[values != most] for values, most in (found[k] for k in range(len(found)))]


def to_bins(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value: the number of edges below it."""
    return np.stack([np.searchsorted(e, x[:, k], "left") for k, e in enumerate(edges)], 1).astype(np.uint8) if edges else x.astype(np.uint8)


@dataclass(frozen=True)
class Rules:
    """When and how well a node splits.

    The quality of a node is that of boosting, (|G| - l1)^2 / (H + l2), or the
    impurity of its class shares if ``impurity`` is ``gini`` or ``entropy``
    (then G are the positives and H all rows)."""

    max_depth: int = 3
    max_leaves: int | None = None
    l1: float = 0.0
    l2: float = 0.0
    min_gain: float = 0.0
    min_hessian: float = 0.0
    min_split_rows: float = 2
    impurity: str | None = None

    def pull(self, gradient):
        """The gradient that is left after the L1 penalty."""
        return np.sign(gradient) * np.maximum(np.abs(gradient) - self.l1, 0)

    def quality(self, gradient, hessian):
        if self.impurity == "entropy":
            part = lambda n: np.where(n > 0, n * np.log(np.maximum(n, 1e-300) / np.maximum(hessian, 1e-300)), 0)
            return 2 * (part(gradient) + part(hessian - gradient))
        return self.pull(gradient) ** 2 / np.maximum(hessian + self.l2, 1e-300)


class Split(NamedTuple):
    gain: float
    feature: int
    bin: int
    left: tuple[float, float, float]
    right: tuple[float, float, float]


@dataclass
class Tree:
    """Nodes by number; the root is 0, leaves have feature -1. Rows whose feature
    is at most ``threshold`` (in bins: ``bin``) go left."""

    feature: list = field(default_factory=list)
    bin: list = field(default_factory=list)
    threshold: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    sums: list = field(default_factory=list)
    value: list = field(default_factory=list)

    def add(self, sums) -> int:
        for name, start in (("feature", -1), ("bin", 0), ("threshold", 0.0), ("left", 0), ("right", 0), ("sums", tuple(map(float, sums))), ("value", 0.0)):
            getattr(self, name).append(start)
        return len(self.feature) - 1

    def leaf_of(self, x: np.ndarray, binned: bool = False) -> np.ndarray:
        """The leaf that each row falls into."""
        feature, cut, left, right = (np.array(v) for v in (self.feature, self.bin if binned else self.threshold, self.left, self.right))
        inner, own = feature >= 0, np.arange(len(feature))
        further = np.stack([np.where(inner, left, own), np.where(inner, right, own)], 1).ravel()  # leaves lead to themselves
        values, first, feature = x.ravel(), np.arange(len(x)) * x.shape[1], np.maximum(feature, 0)
        node = np.zeros(len(x), np.int64)
        while inner.take(node).any():
            node = further.take(2 * node + (values.take(first + feature.take(node)) > cut.take(node)))
        return node

    def values(self, x: np.ndarray, binned: bool = False) -> np.ndarray:
        return np.array(self.value)[self.leaf_of(x, binned)]

    def paths(self) -> Iterable[tuple[int, list[tuple[int, float, bool]]]]:
        """Each leaf with the (feature, threshold, goes right) of the splits above it."""
        waiting = [(0, [])]
        while waiting:
            node, path = waiting.pop()
            if self.feature[node] < 0:
                yield node, path
            else:
                step = (self.feature[node], self.threshold[node])
                waiting += [(self.right[node], [*path, (*step, True)]), (self.left[node], [*path, (*step, False)])]


def _add_by_bin(x: np.ndarray, node: np.ndarray, values: Sequence[np.ndarray], nodes: int, sizes: np.ndarray) -> np.ndarray:
    """Sums of each of ``values`` by node and, one feature after the other, bin.

    ``node`` ascends. Features with two bins, as all indicators have, are added up
    together by matrix products."""
    first, out = np.cumsum(sizes) - sizes, np.zeros((len(values), nodes, sizes.sum()))
    two = np.flatnonzero(sizes == 2)
    for k in np.flatnonzero(sizes != 2):
        cell = node * sizes[k] + x[:, k]
        out[:, :, first[k] : first[k] + sizes[k]] = [np.bincount(cell, v, nodes * sizes[k]).reshape(nodes, -1) for v in values]
    if len(two):
        stacked, ends = np.stack(values), np.searchsorted(node, np.arange(nodes + 1))
        for at, (begin, end) in enumerate(zip(ends, ends[1:])):
            for start in range(begin, end, _PRODUCT_ROWS):
                part = slice(start, min(end, start + _PRODUCT_ROWS))
                upper = (stacked[:, part] @ x[part].astype(np.float64))[:, two]
                out[:, at, first[two] + 1] += upper
                out[:, at, first[two]] += stacked[:, part].sum(1, keepdims=True) - upper
    return out


def _best(item: tuple[int, np.ndarray], columns: np.ndarray, sizes: np.ndarray, rules: Rules) -> list[tuple]:
    """For each node (sums by node, feature and bin) its totals and best split among a slice's features."""
    begin, held = item
    own = sizes[columns[begin : begin + _SLICE]]
    sums = np.zeros((*held.shape[:2], len(own), own.max()))
    sums[:, :, np.repeat(np.arange(len(own)), own), np.concatenate([np.arange(size) for size in own])] = held
    left = np.cumsum(sums, -1)
    total = left[..., -1:]
    right = total - left
    with np.errstate(invalid="ignore", divide="ignore"):
        gain = (rules.quality(left[0], left[1]) + rules.quality(right[0], right[1]) - rules.quality(total[0], total[1])) / 2
    fits = (left[2] > 0.5) & (right[2] > 0.5) & (total[2] >= rules.min_split_rows) & (np.minimum(left[1], right[1]) >= rules.min_hessian)
    gain = np.where(fits & (gain > rules.min_gain + 1e-12), gain, -np.inf).reshape(sums.shape[1], -1)
    best = gain.argmax(1)
    out = []
    for node, at in enumerate(best):
        f, b = divmod(int(at), sums.shape[-1])
        split = Split(float(gain[node, at]), int(columns[begin + f]), b, tuple(left[:, node, f, b].tolist()), tuple(right[:, node, f, b].tolist()))
        out.append((tuple(total[:, node, 0, 0].tolist()), split if np.isfinite(split.gain) else None))
    return out


def _search(blocks: RDD, statistics: Statistics, tree: Tree, nodes: list[int], columns: np.ndarray, sizes: np.ndarray, rules: Rules) -> list[tuple]:
    """Totals and best split of each of ``nodes``."""

    def add_up(number: int, parts):
        place = np.full(len(tree.feature), -1)
        place[nodes] = np.arange(len(nodes))
        parts = [(block, place[tree.leaf_of(block.x, True)], *statistics(block, number, k)) for k, block in enumerate(parts)]
        for begin in range(0, len(columns), _SLICE):
            own = columns[begin : begin + _SLICE]
            sums = 0
            for block, at, *values in parts:
                used = np.flatnonzero((at >= 0) & (values[2] > 0))
                used = used[np.argsort(at[used].astype(np.uint16), kind="stable")]
                x = block.x.take(used, 0)
                sums = sums + _add_by_bin(x if len(own) == x.shape[1] else x[:, own], at[used], [v[used] for v in values], len(nodes), sizes[own])
            if parts:
                yield begin, sums

    sums, parts = blocks.mapPartitionsWithIndex(add_up), blocks.getNumPartitions()
    if parts > 1:  # else they are complete
        sums = sums.reduceByKey(operator.add, min(-(-len(columns) // _SLICE), parts))
    found = [best for _, best in sorted(sums.map(lambda item: (item[0], _best(item, columns, sizes, rules))).collect(), key=lambda x: x[0])]
    choose = lambda options: max((s for _, s in options if s), key=lambda s: (s.gain, -s.feature), default=None)
    return [(options[0][0], choose(options)) for options in zip(*found)]


def _first_splits(splits: dict[int, Split], tree: Tree, budget: int) -> set[int]:
    """The nodes that split if always the best leaf does, ``budget`` times at most."""
    queue, chosen = [(-splits[0].gain, 0)] if 0 in splits else [], set()
    while queue and len(chosen) < budget:
        node = heapq.heappop(queue)[1]
        chosen.add(node)
        for child in (tree.left[node], tree.right[node]):
            if child in splits:
                heapq.heappush(queue, (-splits[child].gain, child))
    return chosen


def grow(blocks: RDD, statistics: Statistics, edges: list[np.ndarray], rules: Rules, columns: Sequence[np.ndarray] | None = None) -> Tree:
    """Grow one tree on blocks whose ``x`` holds bins. ``columns`` names the
    features that may split the nodes of each level (default: all)."""
    columns = columns or [np.arange(len(edges))] * rules.max_depth
    sizes, tree = np.array([len(e) + 1 for e in edges], np.int64), Tree()
    tree.add((0, 0, 0))
    level, splits = [0], {}
    for own in columns[: rules.max_depth]:
        found = []
        for begin in range(0, len(level), _NODES):
            found += _search(blocks, statistics, tree, level[begin : begin + _NODES], own, sizes, rules)
        if level == [0] and found:
            tree.sums[0] = found[0][0]
        new = {node: split for node, (_, split) in zip(level, found) if split}
        for node, split in new.items():
            tree.feature[node], tree.bin[node], tree.threshold[node] = split.feature, split.bin, float(edges[split.feature][split.bin])
            tree.left[node], tree.right[node] = tree.add(split.left), tree.add(split.right)
        splits |= new
        if rules.max_leaves:
            kept = _first_splits(splits, tree, rules.max_leaves - 1)
            for node in splits.keys() - kept:
                tree.feature[node] = -1
            splits = {node: split for node, split in splits.items() if node in kept}
        level = [child for node in new if node in splits for child in (tree.left[node], tree.right[node])]
        if not level:
            break
    return tree
