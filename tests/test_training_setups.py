"""Training as logged trials state it, on small tables made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelprop.operators import models as mdl
from panelprop.operators.periods import Calendar
from panelprop.plans import calendar_runs
from panelprop.plans import settings as s
from panelprop.plans.candidates import CLASSIFIERS, SAMPLERS, SEARCH_SPACE, Candidate, draw_candidates
from panelprop.plans.gold import build_gold_training
from panelprop.plans.modelling import backtest
from tests.compare import data_root

PERIODS = ["2022-01-01", "2022-07-01", "2023-01-01"]


def made_up_gold(spark, n=60):
    """Income and age tell the classes apart, but not fully; each row occurs twice."""
    rng, rows = np.random.default_rng(5), []
    for period in PERIODS:
        for i in range(n):
            y = int(i % 4 == 0)
            set_type = "test" if period == PERIODS[-1] else "train"
            row = (f"c{i}", float(rng.normal(40 + 8 * y, 6)), float(rng.normal(y, 1)), "AB"[i % 2], y, period, set_type)
            rows += [row, row]
    df = spark.createDataFrame(rows, "cifidnbr string, age_cust double, home_value double, segment string, target int, adjusted_effective_date string, set_type string")
    return df.withColumns({c: F.lit("x") for c in s.CATEGORICAL_FEATURES if c != "segment"})


def vectors(spark):
    rows = [([float(i % 7), float(i % 3)], int(i < 6)) for i in range(60)]
    return spark.createDataFrame([*rows, rows[0], rows[0]], "features array<double>, target int")


@pytest.mark.parametrize("sampler", ["SMOTE", "BorderlineSMOTE"])
def test_resampling_counts_hold_for_repeated_rows(spark, sampler):
    rows = vectors(spark)  # 8 minority rows, three of them equal, and 54 others
    made = Candidate(sampler=sampler, sampler_params={"k_neighbors": 3}).resample(rows)
    counts = {r.target: r["count"] for r in made.groupBy("target").count().collect()}
    added = {"SMOTE": 54 // 2 - 8}.get(sampler, counts[1] - 8)
    assert added in (0, 54 // 2 - 8) and counts == {1: 8 + added, 0: 8 + added}


def test_without_sampler_rows_stay(spark):
    rows = vectors(spark)
    assert Candidate().resample(rows) is rows


def test_repeated_rows_vote_once_each(spark):
    rows = spark.createDataFrame([([0.0], 1), ([0.0], 1), ([1.0], 0), ([9.0], 0)], "features array<double>, target int")
    model = mdl.fit_classifier(mdl.knn(3), rows)
    assert model.score(spark.createDataFrame([([0.0],)], "features array<double>")).first().probability == pytest.approx(2 / 3)


def test_logged_parameters_come_back():
    drawn = draw_candidates(60, seed=3, pinned={"n_estimators": 7})
    assert {c.classifier for c in drawn} == set(CLASSIFIERS) == set(SEARCH_SPACE)
    assert {c.sampler for c in drawn} == {"none", *SAMPLERS}
    assert all(c.params.get("n_estimators", 7) == 7 for c in drawn)
    for c in drawn:
        again = Candidate.from_trial(c.classifier, c.sampler, c.logged_params())
        assert again.spec == c.spec and again.sampler_params == c.sampler_params
    with pytest.raises(ValueError):
        Candidate("perceptron").spec


def test_backtest_knows_only_earlier_periods(spark):
    gold = made_up_gold(spark)
    full = {r.adjusted_effective_date: r for r in backtest(gold).collect()}
    assert {p: (r.train_rows, r.test_rows, r.positives) for p, r in full.items()} == {PERIODS[1]: (120, 120, 30), PERIODS[2]: (240, 120, 30)}
    changed = gold.withColumn("home_value", F.when(F.col(s.PERIOD_COL) == PERIODS[2], F.col("home_value") * -50).otherwise(F.col("home_value")))
    again = {r.adjusted_effective_date: r for r in backtest(changed).collect()}
    assert again[PERIODS[1]].brier == pytest.approx(full[PERIODS[1]].brier, abs=1e-9) and again[PERIODS[2]].brier != full[PERIODS[2]].brier
    one_class = gold.where((F.col(s.PERIOD_COL) != PERIODS[0]) | (F.col("target") == 0))
    first = backtest(one_class).where(F.col(s.PERIOD_COL) == PERIODS[1]).first()
    assert first.train_rows == 90 and first.roc_auc is None and first.brier is None


def test_calendars_are_checked():
    Calendar.of(["2022-01-01", "2022-07-01"], ["2023-01-01"]).require_valid(training=True)
    bad = [Calendar.of(["2022-01-01"]), Calendar.of(["2022-01-01"], ["2022-01-01"]), Calendar.of(["2022-01-01", "2022-07-01"], ["2023-07-01"])]
    for calendar in bad:
        with pytest.raises(ValueError):
            calendar.require_valid(training=True)
    with pytest.raises(ValueError):
        Calendar.of(["2022-01-01"], ["2022-07-01"]).require_valid(training=False)


def test_calendar_runs_repeat_the_gold_table(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    rows = calendar_runs.calendar_feature_runs(spark, folder, str(tmp_path / "audit")).cache()
    columns = ["cifidnbr", "age_cust", "segment", "hhaua", "target", "adjusted_effective_date", "set_type"]
    as_text = lambda df: sorted(map(str, df.select(*columns).collect()))
    assert as_text(rows.where("run_name = 'feature_2024h1'")) == as_text(build_gold_training(spark, folder))
    audit = {r.run_name: r for r in spark.read.parquet(str(tmp_path / "audit")).collect()}
    assert {r.run_name for r in rows.select("run_name").distinct().collect()} <= {n for n, r in audit.items() if r.valid}
    assert all(r.reason for r in audit.values() if not r.valid)
