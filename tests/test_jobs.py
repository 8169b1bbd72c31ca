"""Training-side jobs on the smallest tables: sweep logging and timeouts,
registry round trip."""

import os

import pytest
from panelprop.plans.candidates import Candidate
from panelprop.plans.gold import build_gold_training
from tests.compare import data_root


@pytest.fixture(scope="module")
def gold(spark):
    return build_gold_training(spark, os.path.join(data_root(), "sf0.001")).cache()


def test_spec_from_logged_trial():
    assert Candidate.from_trial("logistic_regression", "none", "{'C': 0.5, 'max_depth': 3}").spec.params["C"] == 0.5
    assert Candidate.from_trial("knn", None, None).spec.kind == "knn"
    assert Candidate.from_trial("lightgbm", "SMOTE", "{'num_leaves': 7}").spec.params["max_leaves"] == 7
    assert Candidate.from_trial("xgboost", "none", "{'C': 1.0, 'max_depth': 7, 'learning_rate': 0.2}").spec.params | {"rounds": 100} == {
        "rounds": 100, "max_depth": 7, "rate": 0.2, "row_sample": 0.8}
