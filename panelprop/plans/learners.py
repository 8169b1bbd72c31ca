"""Jobs that look closer at boosted trees and networks fitted on the gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators import metrics as m
from panelprop.operators import models as mdl
from panelprop.operators.attribution import tree_shapley
from panelprop.operators.blocks import score_column
from panelprop.operators.boosting import Boosting, fit_boosted_trees
from panelprop.operators.perceptron import SCHEDULES, Network, fit_networks
from panelprop.operators.ranking import join_on_keys
from panelprop.plans import settings as s
from panelprop.plans.modelling import fit_rows, training_matrix
from panelprop.session import run_folder
from panelprop.sources.tables import overwrite_table

#: Penalised trees: few rows or little gain do not make a leaf.
PENALISED = Boosting(rounds=100, rate=0.1, max_depth=5, max_leaves=31, l1=0.5, l2=2.0, min_gain=0.1, min_hessian=5.0, column_sample=0.5, seed=s.SEED)
#: One network for each activation, solver and, where it has one, rate schedule.
NETWORKS = [
    Network(activation=activation, solver=solver, schedule=schedule, seed=s.SEED)
    for activation in ("identity", "logistic", "tanh", "relu")
    for solver, schedules in (("lbfgs", SCHEDULES[:1]), ("sgd", SCHEDULES), ("adam", SCHEDULES[:1]))
    for schedule in schedules
]


def regularised_boosting(spark: SparkSession, data_dir: str, scores_dir: str | None = None) -> DataFrame:
    """Every leaf of penalised boosted trees fitted on the train rows. The test
    rows' probabilities are written to ``scores_dir``."""
    matrix, _ = training_matrix(spark, data_dir)
    model = fit_boosted_trees(fit_rows(matrix), PENALISED)
    if model.trees:
        scored = mdl.OwnClassifier(mdl.boosted_trees(), model).score(matrix.where("set_type = 'test'"))
        overwrite_table(scored.select(s.CLIENT_KEY, s.PERIOD_COL, s.LABEL, "probability"), scores_dir or run_folder(spark, "boosting_scores"))
    return spark.createDataFrame(model.leaves(), "tree int, leaf int, rows bigint, gradient double, hessian double, value double, features array<int>")


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact attributions of the boosted trees' log-odds for each train row, with
    all train rows as background. No rows if these have one class only."""
    rows = fit_rows(training_matrix(spark, data_dir)[0])
    model = mdl.fit_classifier(mdl.boosted_trees(), rows).model
    explained = tree_shapley(model, rows if model.trees else rows.limit(0), rows)
    return explained.select(s.CLIENT_KEY, s.PERIOD_COL, F.posexplode("values").alias("feature_index", "value"), "base", "score")


def compare_networks(train: DataFrame, test: DataFrame, nets: list[Network]) -> DataFrame:
    """Fit all networks at once and test them: one row for each, with the log loss
    of the train rows, and ROC AUC and Brier score of the test rows."""
    fitted = fit_networks(train, nets)
    logits = F.array(*[score_column(net.logits, "features") for net in fitted])
    scored = test.select(F.col(s.LABEL).alias("y"), F.posexplode(logits).alias("net", "logit")).withColumn("s", 1 / (1 + F.exp(-F.col("logit"))))
    ranking = m.ranking_metrics(m.threshold_table(scored, ["net"]), ["net"]).select("net", "rows", "roc_auc")
    tested = join_on_keys(ranking, m.brier(scored, ["net"]), ["net"])
    names = [(k, f.net.activation, f.net.solver, f.net.schedule if f.net.solver == "sgd" else None, f.train_loss) for k, f in enumerate(fitted)]
    known = train.sparkSession.createDataFrame(names, "net int, activation string, solver string, schedule string, train_log_loss double")
    return known.join(tested, "net", "left").select(
        "activation", "solver", "schedule", "train_log_loss", F.coalesce("rows", F.lit(0)).cast("long").alias("test_rows"), "roc_auc", "brier"
    )


def network_settings_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How activation, solver and rate schedule change the network's fit and test results."""
    matrix, _ = training_matrix(spark, data_dir)
    return compare_networks(fit_rows(matrix), matrix.where(f"set_type = 'test' and {s.LABEL} in (0, 1)"), NETWORKS)
