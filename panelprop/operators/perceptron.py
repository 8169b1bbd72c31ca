"""Feed-forward networks with one logistic output, trained on all executors.

Each step is one job: the partitions add up loss and gradient of their rows by
back-propagation, and the driver moves the weights. Several networks can be
trained at once; they share the passes over the rows, so comparing many
settings takes about as long as fitting the slowest.
"""

from __future__ import annotations

import json
from collections.abc import Generator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from panelprop.operators.blocks import Block, pack_rows

#: Activation of the hidden units, and its slope given the activated value.
ACTIVATIONS = {
    "identity": (lambda z: z, lambda a: np.ones_like(a)),
    "logistic": (lambda z: 1 / (1 + np.exp(-np.clip(z, -500, 500))), lambda a: a * (1 - a)),
    "tanh": (np.tanh, lambda a: 1 - a * a),
    "relu": (lambda z: np.maximum(z, 0), lambda a: (a > 0).astype(float)),
}
SCHEDULES = ("constant", "invscaling", "adaptive")
_PATIENCE = 10  # passes without improvement before a fit ends or slows down
_MEMORY = 10  # steps that lbfgs remembers
#: Loss and gradient at the asked weights, over all rows (None) or one batch.
Fit = Generator[tuple[np.ndarray, int | None], tuple[float, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Network:
    """Settings of a fit. ``alpha`` is the L2 penalty alpha / (2 rows) * |w|^2 on
    the weights without the intercepts; ``batches`` are the steps of one pass."""

    hidden: tuple[int, ...] = (16,)
    activation: str = "relu"
    solver: str = "adam"
    schedule: str = "constant"
    rate: float = 0.01
    power: float = 0.5
    alpha: float = 1e-4
    momentum: float = 0.9
    max_iter: int = 200
    tol: float = 1e-4
    batches: int = 2
    seed: int = 42

    def __post_init__(self):
        for value, known in ((self.activation, ACTIVATIONS), (self.solver, SOLVERS), (self.schedule, SCHEDULES)):
            if value not in known:
                raise ValueError(f"unknown setting {value!r}; expected one of {tuple(known)}")

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """The weights as one matrix for each layer; the last row holds the intercepts."""
        behind = sum((a + 1) * b for a, b in zip(self.hidden, [*self.hidden[1:], 1]))
        first = self.hidden[0] if self.hidden else 1
        sizes, out, at = [(len(weights) - behind) // first - 1, *self.hidden, 1], [], 0
        for a, b in zip(sizes, sizes[1:]):
            out.append(weights[at : at + (a + 1) * b].reshape(a + 1, b))
            at += (a + 1) * b
        return out

    def start(self, width: int) -> np.ndarray:
        """Small random weights, the smaller the more units they join."""
        random, parts, sizes = np.random.default_rng(self.seed), [], [width, *self.hidden, 1]
        for a, b in zip(sizes, sizes[1:]):
            limit = np.sqrt((2 if self.activation == "logistic" else 6) / (a + b))
            parts.append(random.uniform(-limit, limit, (a + 1) * b))
        return np.concatenate(parts)

    def penalised(self, weights: np.ndarray) -> np.ndarray:
        """The weights with the intercepts set to 0."""
        return np.concatenate([np.vstack([layer[:-1], np.zeros(layer.shape[1])]).ravel() for layer in self.layers(weights)])

    def logits(self, weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The output before the logistic function, and the values that enter each layer."""
        values, layers = [x], self.layers(weights)
        for layer in layers[:-1]:
            values.append(ACTIVATIONS[self.activation][0](values[-1] @ layer[:-1] + layer[-1]))
        return (values[-1] @ layers[-1][:-1] + layers[-1][-1])[:, 0], values

    def loss_and_gradient(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[float, np.ndarray]:
        """Summed log loss of the rows, each counted ``share`` times, and its gradient."""
        (logit, values), layers = self.logits(weights, x), self.layers(weights)
        loss = float((np.logaddexp(0, np.where(y == 1, -logit, logit)) * share).sum())
        slope, parts = ((1 / (1 + np.exp(-np.clip(logit, -500, 500))) - y) * share)[:, None], []
        for at in range(len(layers) - 1, -1, -1):
            parts.append(np.vstack([values[at].T @ slope, slope.sum(0)]).ravel())
            if at:  # nothing lies before the features
                slope = (slope @ layers[at][:-1].T) * ACTIVATIONS[self.activation][1](values[at])
        return loss, np.concatenate(parts[::-1])


def _in_steps(net: Network, weights: np.ndarray, move) -> Fit:
    """Passes over the batches in changing order until the loss stops falling.
    ``move(gradient, step, rate)`` returns the change of the weights."""
    random, rate, step, best, waited = np.random.default_rng(net.seed), net.rate, 0, np.inf, 0
    for _ in range(net.max_iter):
        total = 0.0
        for batch in random.permutation(net.batches):
            loss, gradient = yield weights, int(batch)
            step += 1
            weights = weights + move(gradient, step, rate / step**net.power if net.schedule == "invscaling" else rate)
            total += loss / net.batches
        waited = waited + 1 if total > best - net.tol else 0
        best = min(best, total)
        if waited >= _PATIENCE:
            if net.schedule != "adaptive" or rate < 1e-6:
                break
            rate, waited = rate / 5, 0
    return weights


def _sgd(net: Network, weights: np.ndarray) -> Fit:
    """Gradient descent with Nesterov's momentum."""
    speed = np.zeros_like(weights)

    def move(gradient, _, rate):
        speed[:] = net.momentum * speed - rate * gradient
        return net.momentum * speed - rate * gradient

    return (yield from _in_steps(net, weights, move))


def _adam(net: Network, weights: np.ndarray) -> Fit:
    """Steps scaled by running means of the gradient and its square."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def move(gradient, step, rate):
        mean[:] = 0.9 * mean + 0.1 * gradient
        square[:] = 0.999 * square + 0.001 * gradient**2
        return -rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    return (yield from _in_steps(net, weights, move))


def _lbfgs(net: Network, weights: np.ndarray) -> Fit:
    """Quasi-Newton steps over all rows; every evaluation counts as a pass."""
    loss, gradient = yield weights, None
    changes: list[tuple[np.ndarray, np.ndarray]] = []
    passes = 1
    while passes < net.max_iter and np.abs(gradient).max() > 1e-6:
        direction, factors = -gradient, []
        for s, y in reversed(changes):
            factors.append(s @ direction / (s @ y))
            direction = direction - factors[-1] * y
        if changes:
            s, y = changes[-1]
            direction = direction * (s @ y) / (y @ y)
        for (s, y), factor in zip(changes, reversed(factors)):
            direction = direction + (factor - y @ direction / (s @ y)) * s
        length = 1.0 if changes else min(1.0, 1 / np.abs(gradient).sum())
        while passes < net.max_iter:
            there, passes = weights + length * direction, passes + 1
            new_loss, new_gradient = yield there, None
            if new_loss <= loss + 1e-4 * length * (gradient @ direction):
                break
            length /= 2
        else:
            break
        s, y = there - weights, new_gradient - gradient
        if s @ y > 1e-12:
            changes = [*changes, (s, y)][-_MEMORY:]
        done = loss - new_loss < 1e-9 * max(1.0, abs(loss))
        weights, loss, gradient = there, new_loss, new_gradient
        if done:
            break
    return weights


SOLVERS = {"lbfgs": _lbfgs, "sgd": _sgd, "adam": _adam}


@dataclass
class Perceptron:
    """A fitted network and the mean log loss of its training rows."""

    net: Network
    weights: np.ndarray
    train_loss: float = float("nan")

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.net.logits(self.weights, x)[0]

    def to_json(self) -> str:
        return json.dumps({"net": {**self.net.__dict__}, "weights": self.weights.tolist(), "train_loss": self.train_loss})

    @staticmethod
    def from_json(text: str) -> Perceptron:
        stored = json.loads(text)
        net = Network(**{**stored["net"], "hidden": tuple(stored["net"]["hidden"])})
        return Perceptron(net, np.array(stored["weights"]), stored["train_loss"])


def _evaluate(blocks: RDD, asked: Sequence[tuple[Network, np.ndarray, int | None]]) -> list[np.ndarray]:
    """For each request the summed weight of its rows, their loss and gradient."""

    def rows_of(block: Block, batch: int | None, batches: int) -> tuple[np.ndarray, ...]:
        share = block.copies
        if batch is not None:  # copies are dealt out evenly, the rest by turns
            turn = (np.arange(len(share)) + batch) % batches
            share = share // batches + (turn < share % batches)
        share = share * block.weight
        used = share > 0
        return (block.x, block.y, share) if used.all() else (block.x[used], block.y[used], share[used])

    def of(block: Block) -> np.ndarray:
        found, taken = [], {}  # networks that ask for the same batch share its rows
        for net, weights, batch in asked:
            key = batch, batch is not None and net.batches
            if key not in taken:
                taken[key] = rows_of(block, *key)
            loss, gradient = net.loss_and_gradient(weights, *taken[key])
            found += [[taken[key][2].sum(), loss], gradient]
        return np.concatenate(found)

    sums = blocks.map(of).treeReduce(np.add)
    return np.split(sums, np.cumsum([len(weights) + 2 for _, weights, _ in asked])[:-1])


def fit_networks(rows: DataFrame, nets: Sequence[Network], features: str = "features", label: str = "target", weight: str | None = None) -> list[Perceptron]:
    """Fit each network on rows with a feature array and a label of 0 or 1."""
    packed = pack_rows(rows, features, label, weight)
    if not packed.rows:
        raise ValueError("there are no rows to fit a network on")
    blocks = packed.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    fits = {k: SOLVERS[net.solver](net, net.start(packed.width)) for k, net in enumerate(nets)}
    asked, fitted = {k: next(fit) for k, fit in fits.items()}, {}
    while asked:
        results = _evaluate(blocks, [(nets[k], *request) for k, request in asked.items()])
        for (k, (weights, _)), sums in zip(list(asked.items()), results):
            held, penalty = nets[k].penalised(weights), nets[k].alpha / packed.rows
            loss, gradient = float(sums[1]) / max(sums[0], 1e-300), sums[2:] / max(sums[0], 1e-300)
            try:
                asked[k] = fits[k].send((loss + penalty / 2 * float(held @ held), gradient + penalty * held))
            except StopIteration as end:
                fitted[k] = end.value
                del asked[k]
    losses = _evaluate(blocks, [(net, fitted[k], None) for k, net in enumerate(nets)])
    blocks.unpersist()
    return [Perceptron(net, fitted[k], float(found[1] / found[0])) for k, (net, found) in enumerate(zip(nets, losses))]
