"""Fitted models against closed forms and laws, on the smallest tables."""

import os

import numpy as np
import pytest

from panelprop.operators import models as mdl
from panelprop.plans import modelling as M
from tests.compare import data_root


@pytest.fixture(scope="module")
def matrix(spark):
    m, prep = M.training_matrix(spark, os.path.join(data_root(), "sf0.01"))
    return m.cache(), prep


def _arrays(df):
    pdf = df.select("features", "target").toPandas()
    return np.vstack(pdf.features.to_numpy()), pdf.target.to_numpy().astype(float)


def test_gaussian_naive_bayes_closed_form(matrix):
    m, _ = matrix
    rows = M.fit_rows(m)
    got = mdl.fit_classifier(mdl.gaussian_naive_bayes(), rows).score(m.where("set_type = 'test'")).select("features", "probability").toPandas()
    X, y = _arrays(rows)
    eps = 1e-9 * X.var(axis=0).max()
    Xt = np.vstack(got.features.to_numpy())
    logp = []
    for c in (0, 1):
        Xc = X[y == c]
        var = Xc.var(0) + eps
        logp.append(np.log(len(Xc) / len(X)) - 0.5 * np.log(2 * np.pi * var).sum() - 0.5 * (((Xt - Xc.mean(0)) ** 2) / var).sum(1))
    expected = 1 / (1 + np.exp(logp[0] - logp[1]))
    assert np.allclose(got.probability.to_numpy(), expected, atol=1e-9)


def _newton_logistic(X, y, C):
    n, d = X.shape
    Z = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1) / (C * n)
    reg[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-Z @ w))
        g = Z.T @ (p - y) / n + reg @ w
        H = (Z * (p * (1 - p))[:, None]).T @ Z / n + reg
        w -= np.linalg.solve(H, g)
    return w


def test_logistic_regression_reaches_the_unique_optimum(matrix):
    m, _ = matrix
    rows = M.fit_rows(m)
    fitted = mdl.fit_classifier(mdl.logistic_regression(C=1.0), rows)
    X, y = _arrays(rows)
    w = _newton_logistic(X, y, 1.0)
    lr = fitted.model.stages[-1]
    got = np.append(lr.coefficients.toArray(), lr.intercept)
    Z = np.hstack([X, np.ones((len(X), 1))])
    assert np.allclose(1 / (1 + np.exp(-Z @ got)), 1 / (1 + np.exp(-Z @ w)), atol=1e-4)


def test_linear_attributions_add_up(matrix):
    m, _ = matrix
    rows = M.fit_rows(m)
    fitted = mdl.fit_classifier(mdl.logistic_regression(), rows)
    lr = fitted.model.stages[-1]
    coef = list(lr.coefficients.toArray())
    sums = [sum(r["values"]) for r in M.linear_attributions(rows, coef).select("values").collect()]
    X, _ = _arrays(rows)
    mean_logit = lr.intercept + X.mean(0) @ np.array(coef)
    logits = lr.intercept + X @ np.array(coef)
    got = np.sort(sums)
    assert np.allclose(np.sort(logits - mean_logit), got, atol=1e-9)


def test_tree_has_few_leaves_and_forest_is_deterministic(matrix):
    m, _ = matrix
    rows = M.fit_rows(m)
    test = m.where("set_type = 'test'")
    tree = mdl.fit_classifier(mdl.decision_tree(), rows).score(test)
    assert tree.select("probability").distinct().count() <= 8
    a = mdl.fit_classifier(mdl.random_forest(n_trees=5, max_depth=5), rows).score(test).select("probability").collect()
    b = mdl.fit_classifier(mdl.random_forest(n_trees=5, max_depth=5), rows).score(test).select("probability").collect()
    assert a == b
    assert all(0.0 <= r.probability <= 1.0 for r in a)


def test_feature_matrix_layout(matrix):
    m, prep = matrix
    fit = m.where("set_type = 'train'").select("features").toPandas()
    X = np.vstack(fit.features.to_numpy())
    k = len(prep.numeric)
    means, stds = X[:, :k].mean(0), X[:, :k].std(0)
    assert np.allclose(means, 0, atol=1e-9)
    assert np.all((np.abs(stds - 1) < 1e-9) | (stds < 1e-12))
    start = k
    for c in prep.categorical:
        width = len(prep.levels[c])
        assert np.allclose(X[:, start : start + width].sum(1), 1.0)
        start += width
    assert start == X.shape[1] == len(prep.feature_names())


def test_learning_curve_subsets_grow(spark):
    out = M.learning_curve(spark, os.path.join(data_root(), "sf0.001")).toPandas().sort_values(["fold", "fraction"])
    assert len(out) == 10
    for _, g in out.groupby("fold"):
        assert list(g.fraction) == [0.2, 0.4, 0.6, 0.8, 1.0]
        assert (np.diff(g.train_rows.to_numpy()) >= 0).all()
    vals = out[["train_roc_auc", "validation_roc_auc"]].to_numpy(dtype=float)
    finite = vals[~np.isnan(vals)]
    assert np.all((finite >= 0) & (finite <= 1))
    # a tiny training subset may hold one class only, leaving its AUC undefined
    assert not np.isnan(out.validation_roc_auc.to_numpy(dtype=float)).any()
