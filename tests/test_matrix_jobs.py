"""Jobs on the model matrix, and small reports, against what their inputs imply."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelprop.plans import audits, modelling, responders
from tests.compare import data_root


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def gold(spark, small_dir):
    return modelling.feature_matrix(spark, small_dir).cache()


def test_attributions_cover_every_train_row_and_are_centred(spark, small_dir, gold):
    values = modelling.shapley_values(spark, small_dir).cache()
    width = len(gold.first().features)
    assert values.count() == gold.where("set_type = 'train'").count() * width
    means = values.groupBy("feature_index").agg(F.avg("value").alias("m")).collect()
    assert len(means) == width and max(abs(r.m) for r in means) < 1e-9

    summary = {r.feature_index: r for r in modelling.shapley_summary(spark, small_dir).collect()}
    assert len(summary) == width and len({r["rows"] for r in summary.values()}) == 1
    assert 0 < summary[0]["rows"] <= gold.where("set_type = 'train'").count()
    assert all(0 <= r.mean_abs < modelling.SHAPLEY_LIMIT and abs(r.median) < modelling.SHAPLEY_LIMIT for r in summary.values())


def test_cross_validation_reports_each_fold(spark, small_dir, gold):
    rows = modelling.cross_validate(spark, small_dir).orderBy("fold").collect()
    train = gold.where("set_type = 'train' and target in (0, 1)")
    share = train.agg(F.avg("target")).first()[0]
    assert [r.fold for r in rows] == [0, 1]
    for r in rows:
        assert abs(r.response_rate - share) < 4 / train.count()
        assert r.average_precision == pytest.approx(r.lift * r.response_rate)
        # A wrong hard prediction costs -ln(1e-15), a right one next to nothing.
        assert r.log_loss == pytest.approx((1 - r.accuracy) * -np.log(1e-15), rel=1e-2, abs=1e-9)


@pytest.mark.parametrize("job", [modelling.boosted_trees_leaf_budget, modelling.multilayer_perceptron])
def test_classifiers_score_each_test_row(spark, small_dir, gold, job):
    scored = job(spark, small_dir).collect()
    assert len(scored) == gold.where("set_type = 'test'").count()
    assert all(0 <= r.probability <= 1 for r in scored) and len({r.probability for r in scored}) > 1


def test_sql_safe_names_keep_case(spark, small_dir):
    rows = audits.sql_safe_column_names_report(spark, small_dir).orderBy("position").collect()
    table = spark.read.parquet(f"{small_dir}/enrichment_snapshots.parquet")
    assert [r.old_name for r in rows] == table.columns
    assert "Urbanicity" in [r.new_name for r in rows]


def test_member_types_are_as_declared(spark, small_dir):
    rows = {r.column_name: r for r in audits.schema_type_check(spark, small_dir).collect()}
    assert len(rows) == 11 and rows["TOTPREM"].actual_type == "decimal(12,2)"
    assert all(r.success == (r.actual_type == r.expected_type) for r in rows.values())


def test_resampling_thins_negatives_only(spark, small_dir):
    rows = {(r.stage, r.label): r for r in responders.resampling_profile(spark, small_dir).collect()}
    assert rows["after", 1]["rows"] == rows["before", 1]["rows"] and rows["after", 1]["diff"] == 0
    assert rows["after", 0]["rows"] < rows["before", 0]["rows"] and rows["before", 0]["diff"] is None
    for stage in ("before", "after"):
        assert rows[stage, 0].share + rows[stage, 1].share == pytest.approx(1)
