"""Reviews of written scores against SQL and small made-up cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelprop.plans import monitoring, score_review
from tests.compare import data_root, diff, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews_match_expected_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert diff(score_review.promotion_review(spark, d), duck(d), score_review.PROMOTION_REVIEW_SQL) is None
    assert diff(score_review.outdated_scores(spark, d), duck(d), score_review.OUTDATED_SCORES_SQL) is None


def test_a_removal_at_the_same_time_ends_a_championship(spark):
    at = lambda day: dt.datetime(2023, 1, day)
    events = [("m", 1, "Champion", "set", at(1)), ("m", 2, "Champion", "set", at(1)), ("m", 2, "Champion", "removed", at(1)), ("m", 3, "Champion", "set", at(2))]
    events = spark.createDataFrame(events, "model_name string, version long, alias string, action string, event_time timestamp")
    periods = spark.createDataFrame([("m", dt.date(2022, 12, 31)), ("m", dt.date(2023, 1, 1)), ("m", dt.date(2023, 1, 2))], "model_name string, period_start date")
    got = {r.period_start.day: r.champion_version for r in score_review.champions_at(events, periods).collect()}
    assert got == {1: 1, 2: 3}


def test_drift_from_period_to_period(spark, sf_dir):
    rows = monitoring.feature_drift_by_period(spark, sf_dir).collect()
    assert len({(r.adjusted_effective_date, r.feature) for r in rows}) == len(rows) == 5 * 18
    assert all(r.psi >= 0 and r.bins > 0 and r.previous_period < r.adjusted_effective_date for r in rows)
