"""Classifiers on a feature array column.

``fit_classifier`` fits what a spec names and returns a model whose ``score``
adds the positive-class probability. Trees, forests and networks are the
library's own, the others MLlib's. Rows are weighted when a weight column is
given.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprop.functions.random import with_row_ids
from panelprop.operators.blocks import score_column
from panelprop.operators.boosting import BoostedTrees, Boosting, fit_boosted_trees, fit_decision_tree
from panelprop.operators.forest import Forest, fit_forest
from panelprop.operators.perceptron import Network, Perceptron, fit_networks
from panelprop.session import shared_root

SEED = 42


@dataclass
class ClassifierSpec:
    """A classifier type and its parameters."""

    kind: str
    params: dict = field(default_factory=dict)


def logistic_regression(C: float = 1.0, max_iter: int = 200) -> ClassifierSpec:
    """L2 logistic model minimising mean log loss + ||w||^2 / (2 C n)."""
    return ClassifierSpec("logistic_regression", {"C": C, "max_iter": max_iter})


def decision_tree(max_depth: int = 3, min_rows: int = 10, impurity: str = "gini", bins: int = 256) -> ClassifierSpec:
    """Single tree. Nodes with fewer than ``min_rows`` rows do not split."""
    return ClassifierSpec("decision_tree", {"max_depth": max_depth, "min_rows": min_rows, "impurity": impurity, "bins": bins})


def random_forest(n_trees: int = 100, max_depth: int = 30, subset: str = "sqrt", impurity: str = "gini") -> ClassifierSpec:
    return ClassifierSpec("random_forest", {"n_trees": n_trees, "max_depth": min(30, max_depth), "subset": subset, "impurity": impurity})


def boosted_trees(rounds: int = 100, max_depth: int = 3, rate: float = 0.1, row_sample: float = 0.8, **more) -> ClassifierSpec:
    """Boosted trees; ``more`` are further settings of ``boosting.Boosting``."""
    return ClassifierSpec("boosted_trees", {"rounds": rounds, "max_depth": max_depth, "rate": rate, "row_sample": row_sample, **more})


def boosted_trees_leaf_budget(
    rounds: int = 100, max_leaves: int = 31, rate: float = 0.1, row_sample: float = 0.8, max_depth: int = 5, **more
) -> ClassifierSpec:
    """Boosted trees that grow best leaf first, to ``max_leaves`` leaves at most."""
    return boosted_trees(rounds, max_depth, rate, row_sample, max_leaves=max_leaves, **more)


def gaussian_naive_bayes() -> ClassifierSpec:
    return ClassifierSpec("gaussian_nb", {})


def multilayer_perceptron(hidden: tuple[int, ...] = (16,), max_iter: int = 200, **more) -> ClassifierSpec:
    """Feed-forward network; ``more`` are further settings of ``perceptron.Network``."""
    return ClassifierSpec("mlp", {"hidden": list(hidden), "max_iter": max_iter, **more})


def _estimator(spec: ClassifierSpec, n_rows: float, weight_col: str | None, label: str):
    p = spec.params
    common = {"featuresCol": "_vec", "labelCol": label}
    w = {"weightCol": weight_col} if weight_col else {}
    if spec.kind == "logistic_regression":
        return LogisticRegression(
            **common, **w, regParam=1.0 / (p.get("C", 1.0) * n_rows), elasticNetParam=0.0, standardization=False,
            maxIter=p.get("max_iter", 200), tol=1e-12, family="auto",
        )
    if spec.kind == "gaussian_nb":
        return NaiveBayes(**common, **w, modelType="gaussian")
    raise ValueError(f"unknown classifier {spec.kind!r}")


@dataclass
class FittedClassifier:
    spec: ClassifierSpec
    model: PipelineModel

    def score(self, df: DataFrame, features: str = "features", out: str = "probability") -> DataFrame:
        """Add the positive-class probability (and per-class probabilities as ``_proba``)."""
        vec = df.withColumn("_vec", array_to_vector(F.col(features)))
        scored = self.model.transform(vec)
        proba = vector_to_array(F.col("probability"))
        keep = [c for c in df.columns]
        return scored.select(*keep, proba.alias("_proba")).withColumn(out, F.col("_proba")[1])

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


#: What reads back the models that are the library's own.
OWN_MODELS = {"decision_tree": BoostedTrees, "boosted_trees": BoostedTrees, "mlp": Perceptron}


@dataclass
class OwnClassifier:
    """Boosted trees, a network, or one tree whose leaves hold shares of label 1."""

    spec: ClassifierSpec
    model: BoostedTrees | Perceptron

    def score(self, df: DataFrame, features: str = "features", out: str = "probability") -> DataFrame:
        """Add the positive-class probability (and both probabilities as ``_proba``)."""
        found = score_column(self.model.logits, features)
        p = found if self.spec.kind == "decision_tree" else F.lit(1.0) / (F.lit(1.0) + F.exp(-found))
        return df.withColumn(out, p).withColumn("_proba", F.array(F.lit(1.0) - F.col(out), F.col(out)))

    def save(self, path: str) -> None:
        SparkSession.getActiveSession().createDataFrame([(self.model.to_json(),)], "model string").write.mode("overwrite").parquet(path)


@dataclass
class ForestClassifier:
    """A random forest; the lower parts of its trees are a table."""

    spec: ClassifierSpec
    model: Forest

    def score(self, df: DataFrame, features: str = "features", out: str = "probability") -> DataFrame:
        """Add the positive-class probability (and both probabilities as ``_proba``)."""
        return self.model.score(df, features, out).withColumn("_proba", F.array(F.lit(1.0) - F.col(out), F.col(out)))

    def save(self, path: str) -> None:
        self.model.parts.write.mode("overwrite").parquet(f"{path}/parts")
        self.model.parts.sparkSession.createDataFrame([(self.model.to_json(),)], "model string").write.mode("overwrite").parquet(f"{path}/model")


def knn(k: int = 5) -> ClassifierSpec:
    return ClassifierSpec("knn", {"k": k})


def _row_id(df: DataFrame):
    return F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


@dataclass
class NeighbourClassifier:
    """k-NN classifier: the positive share among the k nearest training rows
    (exact blocked search; the training rows are the model)."""

    spec: ClassifierSpec
    train: DataFrame
    label: str = "target"

    def score(self, df: DataFrame, features: str = "features", out: str = "probability") -> DataFrame:
        from panelprop.operators.neighbours import k_nearest

        k = int(self.spec.params.get("k", 5))
        ref = self.train.select(F.col("_nid").alias("vec_id"), F.col("features"))
        q = df.withColumn("_qid", _row_id(df))
        query = q.select(F.col("_qid").alias("vec_id"), F.col(features).alias("features")).dropDuplicates(["vec_id"])
        nb = k_nearest(query, ref, k, exclude_self=False)
        labels = self.train.select(F.col("_nid").alias("nid"), F.col(self.label).alias("_y"))
        share = nb.join(labels, "nid").groupBy(F.col("qid").alias("_qid")).agg(F.avg(F.col("_y").cast("double")).alias(out))
        scored = q.join(share, "_qid", "left").drop("_qid")
        return scored.withColumn("_proba", F.array(F.lit(1.0) - F.col(out), F.col(out)))

    def save(self, path: str) -> None:
        self.train.select("_nid", "features", self.label).write.mode("overwrite").parquet(path)


def fit_classifier(
    spec: ClassifierSpec,
    rows: DataFrame,
    features: str = "features",
    label: str = "target",
    weight_col: str | None = None,
):
    """Fit on rows holding a feature array and a 0/1 (or 0..k-1) label."""
    if spec.kind == "knn":
        shared_root(rows.sparkSession)  # checkpoints go to the shared folder
        keyed = with_row_ids(rows.select(F.col(features).alias("features"), F.col(label)), "_nid").checkpoint()
        return NeighbourClassifier(spec, keyed, label)
    if spec.kind == "boosted_trees":
        return OwnClassifier(spec, fit_boosted_trees(rows, Boosting(**spec.params), features, label, weight_col))
    if spec.kind == "decision_tree":
        return OwnClassifier(spec, BoostedTrees(0.0, [fit_decision_tree(rows, **spec.params, features=features, label=label, weight=weight_col)]))
    if spec.kind == "random_forest":
        return ForestClassifier(spec, fit_forest(rows, **spec.params, seed=SEED, features=features, label=label, weight=weight_col))
    if spec.kind == "mlp":
        net = Network(**{**spec.params, "hidden": tuple(spec.params["hidden"])})
        return OwnClassifier(spec, fit_networks(rows, [net], features, label, weight_col)[0])
    n_rows = rows.agg(F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))).first()[0] or 1.0
    est = _estimator(spec, float(n_rows), weight_col, label)
    prepared = rows.withColumn("_vec", array_to_vector(F.col(features))).withColumn(label, F.col(label).cast("double"))
    model = Pipeline(stages=[est]).fit(prepared)
    return FittedClassifier(spec, model)


def load_classifier(path: str, spec: ClassifierSpec, label: str = "target"):
    if spec.kind == "knn":
        return NeighbourClassifier(spec, SparkSession.getActiveSession().read.parquet(path), label)
    if spec.kind == "random_forest":
        read = SparkSession.getActiveSession().read
        return ForestClassifier(spec, Forest.from_json(read.parquet(f"{path}/model").first().model, read.parquet(f"{path}/parts")))
    if spec.kind in OWN_MODELS:
        return OwnClassifier(spec, OWN_MODELS[spec.kind].from_json(SparkSession.getActiveSession().read.parquet(path).first().model))
    return FittedClassifier(spec, PipelineModel.load(path))


def class_weights(df: DataFrame, label: str = "target", out: str = "weight") -> DataFrame:
    """Balanced row weights n / (classes * n_class), from one grouped count
    (one row per class, so its size is bounded by the class count)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    w = counts.select(
        label, (F.sum("_nc").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_nc"))).alias(out)
    )
    return df.join(F.broadcast(w), label, "left")
