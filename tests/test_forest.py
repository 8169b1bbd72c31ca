import numpy as np
import pytest

from panelprop.operators import forest
from panelprop.operators import models as mdl
from panelprop.operators.trees import Rules


def _rows(spark, n, seed=3):
    """Made-up rows whose label follows two of six features, with some noise."""
    random = np.random.default_rng(seed)
    x = np.round(random.normal(size=(n, 6)), 2)
    x[:, 3:] = x[:, 3:] > 0
    y = ((x[:, 0] + x[:, 3] + random.normal(size=n) * 0.3) > 0.5).astype(int)
    return spark.createDataFrame([(row.tolist(), int(v)) for row, v in zip(x, y)], "features array<double>, target int"), x, y


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_a_part_with_all_features_tells_distinct_rows_apart(impurity):
    random = np.random.default_rng(1)
    x = np.unique(random.integers(0, 9, (500, 4)), axis=0).astype(np.uint8)
    y = random.integers(0, 2, len(x)).astype(float)
    part = forest.grow_part(x, np.stack([y, np.ones(len(x)), np.ones(len(x))]), 30, 4, np.full(4, 9), Rules(impurity=impurity), random)
    assert (forest.part_values(part, x) == y).mean() > 0.97  # nodes without any gain stay leaves


def test_the_driver_holds_no_more_nodes_for_more_rows(spark):
    held, below = [], []
    for n in (300, 3000):
        model = mdl.fit_classifier(mdl.random_forest(n_trees=4), _rows(spark, n)[0]).model
        held.append(sum(len(top.feature) for top in model.tops))
        below.append(sum(len(part.cut) for part in model.parts.collect()))
    assert held[0] == held[1] and below[1] > 3 * below[0]


def test_trees_cut_into_groups_know_the_labels(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(forest, "GROUP_ROWS", 100)
    rows, x, y = _rows(spark, 1500)
    model = mdl.fit_classifier(mdl.random_forest(n_trees=20), rows)
    assert all(len(top.feature) > 9 for top in model.model.tops)
    scored = model.score(rows).select("features", "target", "probability").collect()
    assert len(scored) == len(y) and np.mean([(r.probability > 0.5) == r.target for r in scored]) > 0.97
    fresh, *_ = _rows(spark, 1500, seed=4)
    new = model.score(fresh).select("features", "target", "probability").collect()
    assert np.mean([(r.probability > 0.5) == r.target for r in new]) > 0.85
    model.save(str(tmp_path))
    again = mdl.load_classifier(str(tmp_path), model.spec).score(fresh).select("features", "target", "probability").collect()
    assert sorted(again) == sorted(new)


def test_depth_weights_and_few_rows(spark, monkeypatch):
    monkeypatch.setattr(forest, "GROUP_ROWS", 50)
    rows, *_ = _rows(spark, 400)
    shallow = mdl.fit_classifier(mdl.random_forest(n_trees=1, max_depth=2), mdl.class_weights(rows), weight_col="weight")
    assert 1 < shallow.score(rows).select("probability").distinct().count() <= 4
    one = mdl.fit_classifier(mdl.random_forest(n_trees=9), rows.where("target = 1").limit(1))
    assert {r.probability for r in one.score(rows).select("probability").collect()} == {1.0}
