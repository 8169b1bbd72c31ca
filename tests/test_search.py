"""Adaptive search on made-up loss surfaces."""

import math
import random
from statistics import mean
from panelprop.plans.candidates import CLASSIFIERS, propose_candidates


def _loss(t):
    return (t["x"] - 7) ** 2 / 10 + (math.log10(t["rate"]) + 2) ** 2 + abs(t["trees"] - 600) / 1000 + (t["mode"] != "b")


def test_candidates_follow_what_worked():
    tried = propose_candidates(40, [], seed=5)
    assert {c.classifier for c in tried} == set(CLASSIFIERS)
    losses = [(c, 0.1 if c.classifier == "mlp" else math.inf if c.classifier == "knn" else 0.6) for c in tried]
    found = propose_candidates(30, losses, seed=5, pinned={"max_iter": 9})
    kinds = [c.classifier for c in found]
    assert kinds.count("mlp") > 10 and kinds.count("knn") < 3 and found == propose_candidates(30, losses, seed=5, pinned={"max_iter": 9})
    assert all(c.params.get("max_iter", 9) == 9 for c in found) and all(c.spec for c in found)
