"""Boosted trees, decision trees and their attributions against plain versions."""

import numpy as np
import pytest

from panelprop.operators import blocks, trees
from panelprop.operators import models as mdl
from panelprop.operators.boosting import BoostedTrees, Boosting, fit_boosted_trees, fit_decision_tree
from panelprop.operators.trees import Tree


def _table(spark, n=600, seed=0, parts=3):
    """Made-up rows: few distinct values, a signal in the first two features, repeated rows."""
    pick = np.random.default_rng(seed)
    x = np.column_stack([pick.integers(0, 9, n), pick.integers(0, 2, n), pick.normal(0, 1, n).round(1), pick.integers(0, 4, n)]).astype(float)
    y = (pick.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 4) / 2 - x[:, 1]))).astype(int)
    x, y = np.concatenate([x, x[:40]]), np.concatenate([y, y[:40]])
    return spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, y)], "features array<double>, target int").repartition(parts), x, y


def _plain(x, y, s: Boosting):
    """Boosting by trying every value of every feature: the leaves' (rows, gradient, hessian, value) of each tree."""
    logit, out = np.full(len(y), np.log(y.mean() / (1 - y.mean()))), []
    pull = lambda g: np.sign(g) * max(abs(g) - s.l1, 0)
    quality = lambda g, h: pull(g) ** 2 / (h + s.l2)
    for _ in range(s.rounds):
        p = 1 / (1 + np.exp(-logit))
        g, h = p - y, p * (1 - p)

        def best(rows, depth):
            options = []
            for f in range(x.shape[1] if depth < s.max_depth else 0):
                for cut in np.unique(x[rows, f])[:-1]:
                    a, b = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                    gain = (quality(g[a].sum(), h[a].sum()) + quality(g[b].sum(), h[b].sum()) - quality(g[rows].sum(), h[rows].sum())) / 2
                    if min(h[a].sum(), h[b].sum()) >= s.min_hessian and gain > s.min_gain + 1e-12:
                        options.append((gain, a, b))
            return max(options, key=lambda o: o[0], default=None)

        leaves = [(np.arange(len(y)), 0)]
        while len(leaves) < (s.max_leaves or 1 << s.max_depth):
            found = [(best(rows, depth), k) for k, (rows, depth) in enumerate(leaves)]
            found = [(b, k) for b, k in found if b]
            if not found:
                break
            (_, a, b), k = max(found, key=lambda o: o[0][0])
            depth = leaves.pop(k)[1] + 1
            leaves += [(a, depth), (b, depth)]
        tree = []
        for rows, _ in leaves:
            value = -s.rate * pull(g[rows].sum()) / (h[rows].sum() + s.l2)
            tree.append((len(rows), g[rows].sum(), h[rows].sum(), value))
            logit[rows] += value
        out.append(sorted(tree))
    return out, logit


@pytest.mark.parametrize("settings", [
    Boosting(rounds=4, max_depth=3), Boosting(rounds=4, max_depth=4, max_leaves=6, l1=0.5, l2=2, min_gain=0.1, min_hessian=5),
    Boosting(rounds=2, max_depth=5, max_leaves=31, l2=0.0, min_hessian=0.0),
])
def test_trees_equal_a_search_of_all_splits(spark, settings, monkeypatch):
    monkeypatch.setattr("panelprop.operators.blocks.PARTITION_ROWS", 200)  # several partitions
    rows, x, y = _table(spark)
    model = fit_boosted_trees(rows, settings)
    want, logit = _plain(x, y, settings)
    for number, tree in enumerate(want, 1):
        got = sorted((n, g, h, v) for t, _, n, g, h, v, _ in model.leaves() if t == number)
        assert np.allclose(got, tree, atol=1e-9)
    assert np.allclose(model.logits(x), logit)


def test_column_sampling_and_modes(spark):
    rows, x, y = _table(spark)
    loss = lambda m: np.logaddexp(0, np.where(y == 1, -1, 1) * m.logits(x)).mean()
    start = loss(BoostedTrees(float(np.log(y.mean() / (1 - y.mean())))))
    half = fit_boosted_trees(rows, Boosting(rounds=12, column_sample=0.5))
    used = [{f for t, *_, path in half.leaves() if t == k for f in path} for k in range(1, 13)]
    assert all(len(u) <= 2 for u in used) and len(set.union(*used)) > 2
    for mode in ("gbdt", "goss", "dart"):
        settings = Boosting(rounds=12, rate=0.3, mode=mode, row_sample=0.9, drop_rate=0.3)
        model = fit_boosted_trees(rows, settings)
        assert loss(model) < start - 0.05
        assert fit_boosted_trees(rows.repartition(5), settings).to_json() == model.to_json()
    with pytest.raises(ValueError):
        fit_boosted_trees(rows, Boosting(mode="other"))


def test_one_class_and_no_rows(spark):
    rows, x, _ = _table(spark, 50)
    assert fit_boosted_trees(rows.where("target = 1")).logits(x[:1])[0] == np.inf
    assert fit_boosted_trees(rows.limit(0)).logits(x[:1])[0] == -np.inf


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_small_nodes_do_not_split(spark, impurity):
    rows, x, y = _table(spark, 200)
    tree = fit_decision_tree(rows, max_depth=8, min_rows=30, impurity=impurity)
    inner = [n for f, (_, _, n) in zip(tree.feature, tree.sums) if f >= 0]
    assert inner and min(inner) >= 30
    leaf = tree.leaf_of(x)
    for k in set(leaf):
        assert tree.value[k] == pytest.approx(y[leaf == k].mean()) and tree.sums[k][2] == (leaf == k).sum()


def test_saved_trees_score_alike(spark, tmp_path):
    rows, *_ = _table(spark, 200)
    for spec in (mdl.boosted_trees(rounds=3), mdl.decision_tree()):
        model = mdl.fit_classifier(spec, rows)
        model.save(str(tmp_path / spec.kind))
        again = mdl.load_classifier(str(tmp_path / spec.kind), spec)
        assert sorted(model.score(rows).select("probability").collect()) == sorted(again.score(rows).select("probability").collect())


def test_more_rows_fill_partitions_before_there_are_more():
    assert [blocks.partitions(n) for n in (0, 25_000, 60_000, 1_000_000)] == [1, 1, 3, 40]
    assert blocks.partitions(9_000_000) == 48 and blocks.partitions(40_000_000) == 200


def test_sums_have_room_for_the_bins_of_each_feature_only():
    x, node = np.array([[0, 2], [1, 0], [1, 2]], np.uint8), np.array([0, 1, 1])
    sums = trees._add_by_bin(x, node, [np.array([1.0, 2.0, 4.0])], 2, np.array([2, 3]))
    assert sums.tolist() == [[[1, 0, 0, 0, 1], [0, 6, 2, 0, 4]]]


def test_indicators_are_added_up_together(monkeypatch):
    random = np.random.default_rng(3)
    sizes, node = np.array([2, 5, 2, 1, 2]), np.sort(random.integers(0, 4, 900)) // 2 * 2  # nodes 1 and 3 are empty
    x = np.stack([random.integers(0, size, 900) for size in sizes], 1).astype(np.uint8)
    values, passes, bincount = [random.normal(size=900), np.ones(900)], [], np.bincount
    monkeypatch.setattr(trees, "_PRODUCT_ROWS", 100)
    monkeypatch.setattr(np, "bincount", lambda *a: passes.append(1) or bincount(*a))
    got = trees._add_by_bin(x, node, values, 4, sizes)
    assert len(passes) == 4  # two features with other than two bins, two values
    first = np.cumsum(sizes) - sizes
    for n in range(4):
        for k, size in enumerate(sizes):
            for b in range(size):
                own = (node == n) & (x[:, k] == b)
                assert np.allclose(got[:, n, first[k] + b], [v[own].sum() for v in values])


def test_indicators_have_two_bins(spark):
    rows = spark.createDataFrame([([float(k % 2), float(k == 7), 3.0],) for k in range(1000)], "features array<double>")
    assert [e.tolist() for e in trees.bin_edges(rows)] == [[0.0], [0.0], []]


def test_rows_find_their_leaf():
    tree = Tree()
    for _ in range(5):
        tree.add((0, 0, 0))
    tree.feature[0], tree.threshold[0], tree.left[0], tree.right[0] = 1, 0.5, 1, 2
    tree.feature[2], tree.threshold[2], tree.left[2], tree.right[2] = 0, 3.0, 3, 4
    x = np.array([[9.0, 0.5], [3.0, 0.6], [3.1, 0.6], [np.nan, 7.0]])
    assert tree.leaf_of(x).tolist() == tree.leaf_of(np.asfortranarray(x)).tolist() == [1, 3, 4, 3]
    assert len(tree.leaf_of(x[:0])) == 0
