"""Jobs on fitted trees, networks and poverty levels, and the predictions backfill."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelprop.operators.perceptron import Network
from panelprop.plans import learners, modelling, survey
from panelprop.plans.gold import build_gold_serving
from panelprop.sources.tables import PartitionedTable, create_layer_namespaces
from tests.compare import data_root


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def test_leaves_cover_all_train_rows_and_keep_the_limits(spark, small_dir, tmp_path):
    leaves = learners.regularised_boosting(spark, small_dir, str(tmp_path / "scores")).collect()
    gold = modelling.feature_matrix(spark, small_dir)
    rows, s = modelling.fit_rows(gold).count(), learners.PENALISED
    for number in range(1, s.rounds + 1):
        own = [r for r in leaves if r.tree == number]
        assert sum(r["rows"] for r in own) == rows and sorted(r.leaf for r in own) == list(range(1, len(own) + 1))
        assert len(own) == 1 or all(r.hessian >= s.min_hessian for r in own)
    assert abs(sum(r.gradient for r in leaves if r.tree == 1)) < 1e-9
    for r in leaves:
        want = -0.1 * np.sign(r.gradient) * max(0, abs(r.gradient) - 0.5) / (r.hessian + 2)
        assert r.value == pytest.approx(want) and r.features == sorted(set(r.features))
    assert spark.read.parquet(str(tmp_path / "scores")).where("probability between 0 and 1").count() == gold.where("set_type = 'test'").count()


def test_tree_attributions_add_up_for_every_row(spark, small_dir):
    values = learners.tree_shapley_values(spark, small_dir)
    rows = values.groupBy("cifidnbr", "adjusted_effective_date", "score", "base").agg(F.sum("value").alias("v"), F.countDistinct("feature_index").alias("n"), F.count("value").alias("all")).collect()
    base = sum(r.score * r["all"] for r in rows) / sum(r["all"] for r in rows)
    for r in rows:  # repeated rows stay
        assert r.v / (r["all"] / r.n) == pytest.approx(r.score - r.base, abs=1e-6) and r.base == pytest.approx(base, abs=1e-6)


def test_networks_are_compared_on_the_same_rows(spark, small_dir):
    matrix = modelling.feature_matrix(spark, small_dir).cache()
    train, test = modelling.fit_rows(matrix), matrix.where("set_type = 'test' and target in (0, 1)")
    nets = [Network(activation=a, solver=v, max_iter=30) for a, v in (("relu", "lbfgs"), ("tanh", "adam"), ("relu", "sgd"))]
    found = learners.compare_networks(train, test, nets).collect()
    assert {(r.activation, r.solver, r.schedule) for r in found} == {("relu", "lbfgs", None), ("tanh", "adam", None), ("relu", "sgd", "constant")}
    assert {r.test_rows for r in found} == {test.count()}
    p = train.agg(F.avg("target")).first()[0]
    assert all(r.train_log_loss < -p * np.log(p) - (1 - p) * np.log(1 - p) for r in found if r.solver != "sgd")
    assert len(learners.NETWORKS) == len(set(learners.NETWORKS)) == 20


def test_every_labelled_test_household_gets_a_score_and_every_level_a_curve(spark, sf_dir):
    persons = survey.current_persons(spark.read.parquet(f"{sf_dir}/survey_responses.parquet"))
    scored = survey.household_poverty_classifier(spark, sf_dir).cache()
    heads = survey.hh.household_table(persons).where("time_period in (7, 8) and poverty_level is not null")
    assert scored.count() == heads.count() > 100
    assert survey.macro_roc_auc(scored) > 0.55

    curves = survey.level_curves(scored).collect()
    ends = {r.level: r for r in sorted(curves, key=lambda r: -r.threshold)}  # the lowest threshold of each level
    assert len(ends) == 4 and sum(r.baseline for r in ends.values()) == pytest.approx(1)
    assert all(r.fpr == r.tpr == 1 and r.precision == pytest.approx(r.baseline) for r in ends.values())


def test_levels_without_positives_have_no_rates(spark):
    rows = [("extreme", 0.7, 0.1, 0.1, 0.1), ("moderate", 0.2, 0.6, 0.1, 0.1)]
    scored = spark.createDataFrame(rows, "poverty_level string, p_extreme double, p_moderate double, p_vulnerable double, p_not_vulnerable double")
    found = {r.level: r for r in survey.level_curves(scored).collect()}
    assert found["vulnerable"].tpr is found["vulnerable"].roc_auc is found["vulnerable"].average_precision is None
    assert found["vulnerable"].fpr == 1 and found["extreme"].average_precision == 1


def test_a_partition_is_replaced_alone(spark, tmp_path):
    create_layer_namespaces(spark, "layers_test", str(tmp_path))
    table = PartitionedTable(spark, "layers_test_gold.scores", str(tmp_path / "scores"), "period")
    rows = lambda period, *values: spark.createDataFrame([(period, v) for v in values], "period string, value double")
    for part in (rows("2024-01-01", 1.0, 2.0), rows("2024-07-01", 3.0), rows("2024-01-01", 5.0)):
        table.replace(part)
    assert sorted(tuple(r) for r in table.read().select("period", "value").collect()) == [("2024-01-01", 5.0), ("2024-07-01", 3.0)]
