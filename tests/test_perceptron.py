"""Networks: gradients against finite differences, solvers against each other."""

import numpy as np
import pytest

from panelprop.operators import models as mdl
from panelprop.operators.perceptron import ACTIVATIONS, Network, Perceptron, fit_networks


@pytest.mark.parametrize("activation", ACTIVATIONS)
@pytest.mark.parametrize("hidden", [(), (3,), (4, 2)])
def test_gradients_match_finite_differences(activation, hidden):
    pick = np.random.default_rng(1)
    x, y, share = pick.normal(size=(30, 5)), pick.integers(0, 2, 30), pick.integers(1, 4, 30)
    net = Network(hidden=hidden, activation=activation)
    weights = net.start(5)
    assert [layer.shape for layer in net.layers(weights)] == [(a + 1, b) for a, b in zip([5, *hidden], [*hidden, 1])]
    _, gradient = net.loss_and_gradient(weights, x, y, share)
    for k in range(len(weights)):
        step = np.zeros(len(weights))
        step[k] = 1e-6
        ends = [net.loss_and_gradient(weights + sign * step, x, y, share)[0] for sign in (1, -1)]
        assert gradient[k] == pytest.approx((ends[0] - ends[1]) / 2e-6, abs=1e-4)


def _table(spark, n=300):
    """Made-up rows whose label follows from the product of two features, some of them repeated."""
    pick = np.random.default_rng(4)
    x = pick.normal(size=(n, 3)).round(2)
    y = (x[:, 0] * x[:, 1] + 0.3 * pick.normal(size=n) > 0).astype(int)
    rows = [(a.tolist(), int(b)) for a, b in zip(x, y)]
    return spark.createDataFrame([*rows, *rows[:50], *rows[:50]], "features array<double>, target int").repartition(3)


def test_all_solvers_learn_what_a_line_cannot(spark, monkeypatch):
    monkeypatch.setattr("panelprop.operators.blocks.PARTITION_ROWS", 150)  # several partitions
    rows = _table(spark)
    nets = [Network(activation="tanh", solver="lbfgs"), Network(activation="tanh", rate=0.05), Network(activation="identity", solver="lbfgs")]
    nets += [Network(activation="tanh", solver="sgd", schedule=s, rate=0.3, max_iter=40) for s in ("constant", "invscaling", "adaptive")]
    fitted = fit_networks(rows, nets)
    lbfgs, adam, line, *descents = [f.train_loss for f in fitted]
    assert lbfgs < 0.35 and adam < 0.4 and line > 0.6 and all(d < 0.6 for d in descents)
    short = Network(activation="tanh", max_iter=5)
    first, again = (fit_networks(r, [short])[0].weights for r in (rows, rows.repartition(7)))
    assert (first == again).all()  # however the rows are spread
    copy = Perceptron.from_json(fitted[0].to_json())
    assert copy.net == nets[0] and (copy.weights == fitted[0].weights).all()


def test_a_network_without_hidden_units_is_the_logistic_model(spark):
    rows = _table(spark)
    net = fit_networks(rows, [Network(hidden=(), solver="lbfgs", alpha=1.0, max_iter=500)])[0]
    model = mdl.fit_classifier(mdl.logistic_regression(C=1.0), rows).model.stages[-1]
    assert net.weights == pytest.approx([*model.coefficients, model.intercept], abs=1e-3)


def test_unknown_settings_are_errors():
    for wrong in ({"activation": "step"}, {"solver": "newton"}, {"schedule": "daily"}):
        with pytest.raises(ValueError):
            Network(**wrong)


def test_slopes_are_taken_for_hidden_units_only(monkeypatch):
    seen, (activate, slope) = [], ACTIVATIONS["tanh"]
    monkeypatch.setitem(ACTIVATIONS, "tanh", (activate, lambda a: seen.append(a.shape[1]) or slope(a)))
    net = Network(hidden=(4, 2), activation="tanh")
    net.loss_and_gradient(net.start(5), np.ones((3, 5)), np.ones(3), np.ones(3))
    assert seen == [2, 4]  # not for the five features
