"""Gradient-boosted trees with second-order steps and regularised leaves.

Each tree is fitted to the gradient p - y and the hessian p (1 - p) of the
logistic loss. A leaf adds -rate * pull(G) / (H + l2), where pull takes the L1
penalty off the gradient sum. Besides plain boosting there are two modes:
``goss`` keeps the rows with the largest gradients and a weighted sample of
the others, and ``dart`` leaves out some earlier trees while a new one is
fitted and then shares their weight with it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprop.operators.blocks import Blocks, pack_rows
from panelprop.operators.trees import Rules, Tree, bin_edges, grow, to_bins
from panelprop.session import shared_root

MODES = ("gbdt", "goss", "dart")
_CHECKPOINT_TREES = 25
_GRADIENT_STEPS = 4096


@dataclass(frozen=True)
class Boosting:
    """Settings of a fit. Shares of rows and columns are drawn anew for each tree."""

    rounds: int = 100
    rate: float = 0.1
    max_depth: int = 3
    max_leaves: int | None = None
    l1: float = 0.0
    l2: float = 1.0
    min_gain: float = 0.0
    min_hessian: float = 1.0
    row_sample: float = 1.0
    column_sample: float = 1.0
    level_column_sample: float = 1.0  # of the tree's columns, for each level
    mode: str = "gbdt"
    top_share: float = 0.2  # goss: rows kept for their large gradients
    other_share: float = 0.1  # goss: sampled rows
    drop_rate: float = 0.1  # dart: chance of a tree to be left out
    bins: int = 256
    seed: int = 42

    @property
    def rules(self) -> Rules:
        return Rules(self.max_depth, self.max_leaves, self.l1, self.l2, self.min_gain, self.min_hessian)


@dataclass
class _Rows:
    """Binned rows with their present log-odds."""

    x: np.ndarray
    y: np.ndarray
    copies: np.ndarray
    weight: np.ndarray
    logit: np.ndarray

    def moved(self, steps: Sequence[tuple[Tree, float]]) -> _Rows:
        """The rows after trees were added with the given weights."""
        return replace(self, logit=self.logit + sum(scale * tree.values(self.x, True) for tree, scale in steps))


def _slopes(rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-rows.logit))
    return p - rows.y, p * (1 - p)


def _large_gradient(blocks: RDD, share: float) -> float:
    """The absolute gradient that about ``share`` of the rows exceed."""

    def count(parts):
        yield sum((np.bincount((np.abs(_slopes(rows)[0]) * (_GRADIENT_STEPS - 1)).astype(int), rows.copies, _GRADIENT_STEPS) for rows in parts), np.zeros(_GRADIENT_STEPS))

    counts = blocks.mapPartitions(count).treeReduce(np.add)
    above = np.cumsum(counts[::-1])[::-1]
    return float(np.searchsorted(-above, -share * above[0], "left")) / (_GRADIENT_STEPS - 1)


def _statistics(settings: Boosting, number: int, large: float | None):
    """What a tree learns from each row: sampled copies with their slopes."""

    def of(rows: _Rows, partition: int, k: int):
        gradient, hessian = _slopes(rows)
        random = np.random.default_rng([settings.seed, number, partition, k])
        kept, factor = rows.copies, 1.0
        if settings.row_sample < 1:
            kept = random.binomial(kept.astype(int), settings.row_sample).astype(float)
        if large is not None:
            chance = min(1.0, settings.other_share / max(1e-9, 1 - settings.top_share))
            top = np.abs(gradient) >= large
            kept, factor = np.where(top, kept, random.binomial(kept.astype(int), chance)), np.where(top, 1.0, 1 / chance)
        return gradient * kept * rows.weight * factor, hessian * kept * rows.weight * factor, kept

    return of


@dataclass
class BoostedTrees:
    """A fitted sum of trees; ``start`` is the log-odds before the first."""

    start: float
    trees: list[Tree] = field(default_factory=list)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((tree.values(x) for tree in self.trees), np.zeros(len(x)))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> BoostedTrees:
        stored = json.loads(text)
        return BoostedTrees(stored["start"], [Tree(**tree) for tree in stored["trees"]])

    def leaves(self) -> list[tuple]:
        """(tree, leaf, rows, gradient, hessian, value, features) of all leaves,
        both numbered from 1; features are those on the leaf's path."""
        out = []
        for number, tree in enumerate(self.trees, 1):
            for leaf, (node, path) in enumerate(tree.paths(), 1):
                gradient, hessian, rows = tree.sums[node]
                out.append((number, leaf, int(round(rows)), gradient, hessian, tree.value[node], sorted({f for f, *_ in path})))
        return out


def _binned(packed: Blocks, edges: list[np.ndarray], start: float) -> RDD:
    return packed.rdd.map(lambda b: _Rows(to_bins(b.x, edges), b.y, b.copies, b.weight, np.full(len(b.y), start)))


def fit_boosted_trees(
    rows: DataFrame, settings: Boosting = Boosting(), features: str = "features", label: str = "target", weight: str | None = None
) -> BoostedTrees:
    """Fit on rows with a feature array and a label of 0 or 1. If only one class
    is there, the model has no trees and its log-odds are infinite."""
    if settings.mode not in MODES:
        raise ValueError(f"unknown mode {settings.mode!r}; expected one of {MODES}")
    shared_root(rows.sparkSession)  # checkpoints go to the shared folder
    each = F.col(weight).cast("double") if weight else F.lit(1.0)
    positive, total = rows.agg(F.sum(F.when(F.col(label) == 1, each).otherwise(0.0)), F.sum(each)).first()
    if not total or positive in (0, total):
        return BoostedTrees(float("inf") if total and positive else float("-inf"))
    model = BoostedTrees(float(np.log(positive / (total - positive))))
    edges = bin_edges(rows, features, settings.bins)
    blocks = _binned(pack_rows(rows, features, label, weight), edges, model.start).persist(StorageLevel.MEMORY_AND_DISK)
    choice, pending, scales = np.random.default_rng(settings.seed), [], []
    some = lambda columns, share: np.sort(choice.choice(columns, max(1, int(share * len(columns))), replace=False))
    for number in range(settings.rounds):
        dropped = [k for k in range(number) if choice.random() < settings.drop_rate] if settings.mode == "dart" else []
        pending += [(model.trees[k], -scales[k]) for k in dropped]
        before = blocks
        if pending:
            blocks = blocks.map(lambda rows, steps=tuple(pending): rows.moved(steps)).persist(StorageLevel.MEMORY_AND_DISK)
            if number % _CHECKPOINT_TREES == 0:
                blocks.checkpoint()  # else a lost executor would repeat all trees
        columns = some(np.arange(len(edges)), settings.column_sample)
        levels = [some(columns, settings.level_column_sample) for _ in range(settings.max_depth)]
        large = _large_gradient(blocks, settings.top_share) if settings.mode == "goss" else None
        tree = grow(blocks, _statistics(settings, number, large), edges, settings.rules, levels)
        tree.value = [float(-settings.rate * settings.rules.pull(g) / max(h + settings.l2, 1e-300)) for g, h, _ in tree.sums]
        if before is not blocks:
            before.unpersist()
        model.trees.append(tree)
        scales.append(1 / (1 + len(dropped)))
        for k in dropped:
            scales[k] *= len(dropped) / (1 + len(dropped))
        pending = [(model.trees[k], scales[k]) for k in [*dropped, number]]
    blocks.unpersist()
    for tree, scale in zip(model.trees, scales):
        tree.value = [scale * value for value in tree.value]
    return model


def fit_decision_tree(
    rows: DataFrame, max_depth: int = 3, min_rows: int = 10, impurity: str = "gini", bins: int = 256,
    features: str = "features", label: str = "target", weight: str | None = None,
) -> Tree:
    """A single tree whose leaves hold the share of label 1. No node with fewer than ``min_rows`` rows splits."""
    edges = bin_edges(rows, features, bins)
    blocks = _binned(pack_rows(rows, features, label, weight), edges, 0.0).persist(StorageLevel.MEMORY_AND_DISK)
    shares = lambda block, *_: (block.y * block.copies * block.weight, block.copies * block.weight, block.copies)
    tree = grow(blocks, shares, edges, Rules(max_depth, min_split_rows=min_rows, impurity=impurity))
    blocks.unpersist()
    tree.value = [float(positive / total) if total else 0.0 for positive, total, _ in tree.sums]
    return tree
