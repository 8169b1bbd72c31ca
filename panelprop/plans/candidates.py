"""Tuning candidates: a classifier with its parameters and a sampler.

A candidate is drawn by the hyperparameter search or read back from a logged
trial; either way the same code fits it, so a refit repeats what the trial did:
preprocess, oversample the minority class, thin the majority class, and fit.
"""

from __future__ import annotations

import ast
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprop.functions.random import with_row_ids
from panelprop.operators import models as mdl
from panelprop.operators import oversampling as ov
from panelprop.operators.preprocess import FeatureMatrixModel, fit_feature_matrix, numeric_columns
from panelprop.operators.sampling import random_undersample
from panelprop.operators.search import FIRST_TRIALS, Between, OneOf, Space, propose
from panelprop.plans import settings as s
from panelprop.session import shared_root

ID_COLS = [s.CLIENT_KEY, s.PERIOD_COL, "set_type", s.LABEL]

_BOOSTING = {
    "n_estimators": "rounds", "max_depth": "max_depth", "learning_rate": "rate", "subsample": "row_sample", "colsample_bytree": "column_sample",
    "reg_alpha": "l1", "reg_lambda": "l2", "min_child_weight": "min_hessian",
}
#: For each classifier name in logged trials: what builds it, and which logged
#: parameter sets which argument. Other logged parameters do not apply to it.
CLASSIFIERS: dict[str, tuple[Callable[..., mdl.ClassifierSpec], dict[str, str]]] = {
    "logistic_regression": (mdl.logistic_regression, {"C": "C", "max_iter": "max_iter"}),
    "decision_tree": (mdl.decision_tree, {"max_depth": "max_depth", "criterion": "impurity", "min_samples_split": "min_rows"}),
    "random_forest": (
        mdl.random_forest, {"n_estimators": "n_trees", "max_depth": "max_depth", "max_features": "subset", "criterion": "impurity"},
    ),
    "xgboost": (mdl.boosted_trees, {**_BOOSTING, "gamma": "min_gain", "colsample_bylevel": "level_column_sample"}),
    "lightgbm": (mdl.boosted_trees_leaf_budget, {**_BOOSTING, "num_leaves": "max_leaves", "boosting_type": "mode"}),
    "gaussian_nb": (mdl.gaussian_naive_bayes, {}),
    "mlp": (mdl.multilayer_perceptron, {
        "hidden_layer_sizes": "hidden", "max_iter": "max_iter", "activation": "activation", "solver": "solver", "alpha": "alpha",
        "learning_rate": "schedule", "power_t": "power", "tol": "tol", "momentum": "momentum",
    }),
    "knn": (mdl.knn, {"n_neighbors": "k"}),
}
#: Classifiers whose classes can be weighted by ``class_weight``.
WEIGHTED = ("logistic_regression", "decision_tree", "random_forest")

#: For each sampler name in logged trials: what makes its rows, and which
#: logged parameter sets which argument.
SAMPLERS: dict[str, tuple[Callable[..., DataFrame], dict[str, str]]] = {
    "SMOTE": (ov.smote, {"k_neighbors": "k"}),
    "BorderlineSMOTE": (ov.borderline_smote, {"k_neighbors": "k", "m_neighbors": "m"}),
    "ADASYN": (ov.adasyn, {"n_neighbors": "n_neighbours"}),
}


def _arguments(params: Mapping, names: Mapping[str, str]) -> dict:
    return {names[p]: value for p, value in params.items() if p in names and value is not None}


@dataclass(frozen=True)
class Candidate:
    """What a trial tries. Parameters bear the names that trials are logged with."""

    classifier: str = "logistic_regression"
    sampler: str = "none"
    params: dict = field(default_factory=dict)
    sampler_params: dict = field(default_factory=dict)

    @staticmethod
    def from_trial(classifier_type: str | None, sampler_type: str | None, params: str | None) -> Candidate:
        """Read a logged trial; without a classifier, a plain logistic model."""
        logged = ast.literal_eval(params) if params else {}
        sampler_params = logged.pop("sampler_params", {})
        return Candidate(classifier_type or "logistic_regression", sampler_type or "none", logged, sampler_params)

    def logged_params(self) -> str:
        """The text that ``from_trial`` reads."""
        extra = {"sampler_params": self.sampler_params} if self.sampler_params else {}
        return str({"classifier__type": self.classifier, **self.params, **extra})

    @property
    def spec(self) -> mdl.ClassifierSpec:
        if self.classifier not in CLASSIFIERS:
            raise ValueError(f"unknown classifier {self.classifier!r}; expected one of {sorted(CLASSIFIERS)}")
        build, names = CLASSIFIERS[self.classifier]
        return build(**_arguments(self.params, names))

    def resample(self, rows: DataFrame, seed: int = s.SEED) -> DataFrame:
        """Rebalance preprocessed training rows (``features``, label): the sampler
        adds minority rows, then as many majority rows as there are minority
        rows are kept. Without a sampler, the rows as they are."""
        if self.sampler == "none":
            return rows
        if self.sampler not in SAMPLERS:
            raise ValueError(f"unknown sampler {self.sampler!r}; expected one of {sorted(SAMPLERS)}")
        make, names = SAMPLERS[self.sampler]
        shared_root(rows.sparkSession)  # checkpoints go to the shared folder
        own = with_row_ids(rows.select("features", s.LABEL)).checkpoint()
        made = make(own, label=s.LABEL, seed=seed, **_arguments(self.sampler_params, names))
        both = own.select("features", s.LABEL).unionByName(made.select("features", F.col("y").alias(s.LABEL)))
        return random_undersample(both, s.LABEL, majority=0, ratio=1.0, seed=seed).checkpoint()

    def fit(self, rows: DataFrame, seed: int = s.SEED):
        """Fit the classifier on preprocessed rows, after resampling them."""
        rows = self.resample(rows, seed)
        if self.params.get("class_weight") == "balanced" and self.classifier in WEIGHTED:
            return mdl.fit_classifier(self.spec, mdl.class_weights(rows, s.LABEL), weight_col="weight")
        return mdl.fit_classifier(self.spec, rows)

    def fit_with_preprocessing(self, gold: DataFrame, seed: int = s.SEED) -> tuple[FeatureMatrixModel, mdl.FittedClassifier]:
        """Fit preprocessing and classifier on gold rows with a label of 0 or 1."""
        prep = fit_feature_matrix(gold, numeric_columns(gold, exclude=ID_COLS), s.CATEGORICAL_FEATURES)
        return prep, self.fit(prep.transform(gold).select("features", s.LABEL), seed)


# -- search ------------------------------------------------------------------------

_BOOSTING_SPACE: Space = {
    "n_estimators": Between(100, 2000, 100), "max_depth": Between(1, 10, 1), "learning_rate": Between(0.0001, 0.5, by_magnitude=True),
    "subsample": Between(0.5, 1.0), "colsample_bytree": Between(0.5, 1.0), "min_child_weight": Between(1, 100, by_magnitude=True),
    "reg_alpha": Between(0.0001, 1, by_magnitude=True), "reg_lambda": Between(1, 4, by_magnitude=True),
}
#: What the search draws for each classifier and each sampler.
SEARCH_SPACE: dict[str, Space] = {
    "logistic_regression": {"C": Between(0.1, 2.0), "class_weight": OneOf(("balanced", None))},
    "decision_tree": {
        "max_depth": Between(1, 30, 1), "criterion": OneOf(("gini", "entropy")), "min_samples_split": OneOf((2, 5, 10, 50, 100, 300, 500, 1000)),
    },
    "random_forest": {
        "n_estimators": Between(10, 1200, 1, by_magnitude=True), "max_depth": OneOf((2, 3, 4, 30)),
        "max_features": OneOf(("sqrt", "log2", "all")), "criterion": OneOf(("gini", "entropy")), "class_weight": OneOf(("balanced", None)),
    },
    "xgboost": {**_BOOSTING_SPACE, "gamma": Between(0.0001, 5, by_magnitude=True), "colsample_bylevel": Between(0.5, 1.0)},
    "lightgbm": {**_BOOSTING_SPACE, "num_leaves": Between(2, 120, 1), "boosting_type": OneOf(("gbdt", "dart", "goss"))},
    "gaussian_nb": {},
    "mlp": {
        "hidden_layer_sizes": OneOf(((8,), (16,), (32,), (16, 16))), "max_iter": Between(150, 350, 1),
        "activation": OneOf(("identity", "logistic", "tanh", "relu", "relu")), "solver": OneOf(("lbfgs", "sgd", "adam", "adam", "adam")),
        "alpha": Between(0.0001, 0.01), "learning_rate": OneOf(("constant", "invscaling", "adaptive")), "power_t": Between(0.1, 0.9),
        "tol": Between(0.0001, 0.01), "momentum": Between(0.8, 1.0),
    },
    "knn": {"n_neighbors": Between(1, 14, 1)},
}
SAMPLER_SPACE: dict[str, Space] = {
    "none": {},
    "SMOTE": {"k_neighbors": Between(1, 10, 1)},
    "BorderlineSMOTE": {"k_neighbors": Between(1, 10, 1), "m_neighbors": Between(1, 10, 1)},
    "ADASYN": {"n_neighbors": Between(1, 10, 1)},
}
KINDS: Space = {"classifier": OneOf(tuple(SEARCH_SPACE)), "sampler": OneOf(tuple(SAMPLER_SPACE))}


def _filled(kinds: Mapping[str, object], draw: Callable[[Space, str, object], dict], pinned: Mapping[str, object]) -> Candidate:
    """A candidate of the given kinds; ``draw`` finds the parameters of each."""
    parts = [draw(space[kinds[name]], name, kinds[name]) for name, space in (("classifier", SEARCH_SPACE), ("sampler", SAMPLER_SPACE))]
    return Candidate(kinds["classifier"], kinds["sampler"], *({k: pinned.get(k, v) for k, v in part.items()} for part in parts))


def draw_candidates(n: int, seed: int = s.SEED, pinned: Mapping[str, object] | None = None) -> list[Candidate]:
    """``n`` random candidates. ``pinned`` fixes parameters by name, for every
    classifier or sampler that has them."""
    rng = random.Random(seed)
    some = lambda space, *_: {name: choose(rng) for name, choose in space.items()}
    return [_filled(some(KINDS), some, pinned or {}) for _ in range(n)]


def propose_candidates(
    n: int, tried: Sequence[tuple[Candidate, float]], seed: int = s.SEED, pinned: Mapping[str, object] | None = None
) -> list[Candidate]:
    """The next ``n`` candidates, given the losses of those tried. The choice of
    classifier and sampler is learned from all, their parameters from trials with the same."""
    if len(tried) < FIRST_TRIALS:
        return draw_candidates(n, seed + len(tried), pinned)
    rng, out = random.Random(f"{seed} {len(tried)}"), []

    def learned(_, name: str, kind: object) -> dict:
        own = [(c.params if name == "classifier" else c.sampler_params, loss) for c, loss in tried if getattr(c, name) == kind]
        return propose((SEARCH_SPACE if name == "classifier" else SAMPLER_SPACE)[kind], own, rng)

    for _ in range(n):
        kinds = propose(KINDS, [({"classifier": c.classifier, "sampler": c.sampler}, loss) for c, loss in tried], rng)
        out.append(_filled(kinds, learned, pinned or {}))
    return out
