"""Operator behaviour on small rows built here, including odd ones."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelprop.functions.text import snake_name, sql_safe_name
from panelprop.operators import metrics as m
from panelprop.operators import periods as per
from panelprop.operators.columns import (
    ColumnCollisionError,
    decimals_to_double,
    filter_from_date,
    integers_to_double,
    normalize_column_names,
    recode_values,
)
from panelprop.operators.member_features import add_member_features
from panelprop.operators.rare_levels import lump_rare_levels
from panelprop.sources.upsert import keyed_upsert, latest_per_key

D = dt.date


def test_snake_names():
    for name in ["column_a", "column a", "column #a", "column   a"]:
        assert snake_name(name) == "column_a"
    assert snake_name("column ?b") == "column_b"
    assert snake_name("column 1") == "column_1"
    assert snake_name("CamelCase") == "camelcase"
    assert snake_name("niño año") == "niño_año"
    assert sql_safe_name("niño Año") == "ni_o_A_o"


def test_normalize_rejects_collisions(spark):
    df = spark.createDataFrame([], "`column a` string, `column#a` string")
    with pytest.raises(ColumnCollisionError):
        normalize_column_names(df)


def test_recode_unmapped_become_null(spark):
    df = spark.createDataFrame([("a", "Strongly Agree"), ("b", "Disagree"), ("c", None)], "name string, comment string")
    full = {"Strongly Agree": "Positive", "Disagree": "Negative"}
    out = recode_values(df, "comment", full, "sentiment").orderBy("name").collect()
    assert [r.sentiment for r in out] == ["Positive", "Negative", None]
    part = {"Disagree": "Negative"}
    out = recode_values(df, "comment", part).orderBy("name").collect()
    assert [r.comment for r in out] == [None, "Negative", None]


def _members(spark, rows, schema):
    base = {
        "cifidnbr": "1", "eff_beg_dt": D(2023, 1, 1), "embrtyp": "IND", "segment": "X", "birthdte": None, "mbrdt": None,
        "custage": 50, "yearsmember": 10, "yrspurch": 5, "hhwrapown": 0, "totprem": Decimal("100.00"),
        "tradprem": Decimal("10.00"), "ulprem": Decimal("20.00"), "vulprem": Decimal("30.00"), "totsa": Decimal("100.00"),
        "tradsa": Decimal("10.00"), "ulsa": Decimal("20.00"), "vulsa": Decimal("30.00"), "hhaua": Decimal("5.00"),
        "propassets": Decimal("13.00"),
    }
    cols = list(base)
    types = (
        "cifidnbr string, eff_beg_dt date, embrtyp string, segment string, birthdte date, mbrdt date, custage int, "
        "yearsmember int, yrspurch int, hhwrapown int, totprem decimal(12,2), tradprem decimal(12,2), ulprem decimal(12,2), "
        "vulprem decimal(12,2), totsa decimal(14,2), tradsa decimal(14,2), ulsa decimal(14,2), vulsa decimal(14,2), "
        "hhaua decimal(14,2), propassets decimal(14,2)"
    )
    data = [tuple({**base, **r}[c] for c in cols) for r in rows]
    return add_member_features(spark.createDataFrame(data, types))


def test_retirement_age_by_birth_year(spark):
    years = [1900, 1941, 1942, 1943, 1953, 1954, 1955, 1956, 1957, 1958, 1959, 1960, 2000]
    expected = [65, 65, 65, 66, 66, 66, 66.1667, 66.3333, 66.5, 66.6667, 66.8333, 67, 67]
    df = _members(spark, [{"cifidnbr": str(i), "birthdte": D(y, 1, 1)} for i, y in enumerate(years)] + [{"cifidnbr": "x"}], None)
    got = {r.cifidnbr: r.socsec_full_retire_age for r in df.collect()}
    assert [got[str(i)] for i in range(len(years))] == expected
    assert got["x"] is None


def test_age_imputation_and_generation(spark):
    rows = [
        {"cifidnbr": "a", "custage": None, "embrtyp": "JUV"},
        {"cifidnbr": "b", "custage": None, "embrtyp": None},
        {"cifidnbr": "c", "custage": -3},
        {"cifidnbr": "d", "custage": 120},
        {"cifidnbr": "e", "birthdte": D(1945, 6, 1)},
        {"cifidnbr": "f", "birthdte": D(1946, 6, 1)},
        {"cifidnbr": "g", "birthdte": D(2010, 6, 1)},
        {"cifidnbr": "h", "birthdte": D(2011, 6, 1)},
    ]
    got = {r.cifidnbr: r for r in _members(spark, rows, None).collect()}
    assert [got[k].age_cust for k in "abcd"] == [10, 40, 0, 99]
    assert [got[k].age_segment for k in "efgh"] == ["F Seniors", "E LeadBoomers", "A GenZ", "UNKNOWN"]


def test_share_and_asset_quirks(spark):
    rows = [
        {"cifidnbr": "a"},
        {"cifidnbr": "b", "ulprem": None},
        {"cifidnbr": "c", "totprem": Decimal("0.50")},
        {"cifidnbr": "d", "tradsa": None},
        {"cifidnbr": "e", "hhaua": None},
    ]
    got = {r.cifidnbr: r for r in _members(spark, rows, None).collect()}
    assert got["a"].pct_cvlprem_totprem == pytest.approx(0.6)
    assert got["b"].pct_cvlprem_totprem == 1.0
    assert got["c"].pct_cvlprem_totprem == 0.0
    assert got["a"].pct_cvlsa_totsa == pytest.approx(0.1)
    assert got["d"].pct_cvlsa_totsa == pytest.approx(0.5)
    assert got["e"].hh_aua is None and got["e"].hhaua == Decimal("1000000.00")


def test_tenure_imputation_and_assets_per_year(spark):
    rows = [
        {"cifidnbr": "a", "yearsmember": None, "yrspurch": 100},
        {"cifidnbr": "b", "yearsmember": None, "yrspurch": -100},
        {"cifidnbr": "c", "yearsmember": 200, "yrspurch": 13},
        {"cifidnbr": "d", "yearsmember": 0, "propassets": Decimal("13.00")},
        {"cifidnbr": "e", "yearsmember": 1, "propassets": Decimal("13.00")},
    ]
    got = {r.cifidnbr: r for r in _members(spark, rows, None).collect()}
    assert [got[k].yearsmember for k in "abc"] == [99, 25, 99]
    assert got["d"].tot_aum_per_yrmbr == 26.0
    assert got["e"].tot_aum_per_yrmbr == 13.0


def test_filter_from_date_is_inclusive_and_typed(spark):
    df = spark.createDataFrame([(str(i), D(2023, i, 1)) for i in range(1, 5)], "id string, date_col date")
    assert filter_from_date(df, "date_col", "2023-02-01").count() == 3
    assert filter_from_date(df, "date_col", "2023-01-01").count() == 4
    assert filter_from_date(df, "date_col", "2023-05-01").count() == 0
    with pytest.raises(TypeError):
        filter_from_date(df.withColumn("date_col", F.col("date_col").cast("string")), "date_col", "2023-01-01")


@pytest.mark.parametrize(
    "dates, periods, expected",
    [
        ([D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)], [D(2023, 1, 15), D(2023, 2, 15)], {D(2023, 1, 15): D(2023, 1, 1), D(2023, 2, 15): D(2023, 2, 1)}),
        ([D(2023, 1, 1), D(2023, 2, 1)], [D(2023, 1, 15), D(2023, 1, 20)], {D(2023, 1, 15): D(2023, 1, 1), D(2023, 1, 20): D(2023, 2, 1)}),
        ([], [D(2023, 1, 15)], {}),
        ([D(2023, 1, 1)], [], {}),
        ([D(2023, 1, 1), D(2023, 2, 1)], [D(2023, 12, 15)], {D(2023, 12, 15): D(2023, 2, 1)}),
        ([D(2023, 1, 1), D(2023, 6, 1)], [D(2023, 1, 2), D(2023, 1, 3)], {D(2023, 1, 2): D(2023, 1, 1), D(2023, 1, 3): D(2023, 6, 1)}),
        ([D(2023, 1, 1), None, D(2023, 1, 1)], [D(2023, 1, 9)], {D(2023, 1, 9): D(2023, 1, 1)}),
    ],
)
def test_greedy_nearest_match(dates, periods, expected):
    assert per.greedy_nearest_match(dates, periods) == expected


def test_align_and_label(spark):
    df = spark.createDataFrame([(str(i), D(2023, i, 1)) for i in range(1, 6)], "id string, effective_date date")
    periods = [D(2023, 1, 15), D(2023, 2, 7), D(2023, 3, 15), D(2023, 3, 28), D(2023, 5, 15)]
    out = per.align_to_periods(df, "effective_date", periods).orderBy("id").collect()
    assert [r.adjusted_effective_date for r in out] == ["2023-01-15", "2023-02-07", "2023-03-15", "2023-03-28", "2023-05-15"]
    cal = per.Calendar.of(train=["2023-01-15", "2023-02-07"], test=["2023-03-15", "2023-03-28"])
    labelled = per.label_set_type(per.align_to_periods(df, "effective_date", periods), cal).orderBy("id").collect()
    assert [r.set_type for r in labelled] == ["train", "train", "test", "test", None]


def _audit(spark, rows):
    df = spark.createDataFrame(rows, "run_name string, mode string, set_type string, period_start string")
    return {r.run_name: r for r in per.calendar_audit(df).collect()}


def test_calendar_audit_rules(spark):
    rows = [
        ("ok", "feature", "train", "2023-01-01"), ("ok", "feature", "train", "2023-02-01"), ("ok", "feature", "test", "2023-03-01"), ("ok", "feature", "test", "2023-04-01"),
        ("unsorted", "feature", "train", "2023-02-01"), ("unsorted", "feature", "train", "2023-01-01"), ("unsorted", "feature", "test", "2023-03-01"),
        ("serving_mixed", "inference", "serving", "2023-01-01"), ("serving_mixed", "inference", "train", "2022-12-01"),
        ("no_test", "feature", "train", "2023-01-01"),
        ("slash", "feature", "train", "2023/01/01"), ("slash", "feature", "test", "2023-02-01"),
        ("padded", "feature", "train", " 2023-01-01"), ("padded", "feature", "test", "2023-02-01"),
        ("reversed", "feature", "train", "2023-03-01"), ("reversed", "feature", "test", "2023-01-01"),
        ("gap", "feature", "train", "2023-01-01"), ("gap", "feature", "train", "2023-02-01"), ("gap", "feature", "train", "2023-03-01"), ("gap", "feature", "test", "2023-05-01"),
        ("close", "feature", "train", "2023-01-01"), ("close", "feature", "train", "2023-01-10"), ("close", "feature", "test", "2023-02-01"), ("close", "feature", "test", "2023-02-20"),
        ("serving_empty", "inference", "serving", None),
        ("serving_bad", "inference", "serving", "2023-01-01"), ("serving_bad", "inference", "serving", "2023-01-10"), ("serving_bad", "inference", "serving", "2023-03-01"),
    ]
    got = _audit(spark, rows)
    assert got["ok"].valid and got["unsorted"].valid
    assert got["serving_empty"].reason == "mode"  # an inference run needs a serving date
    assert got["serving_mixed"].reason == "mode" and got["no_test"].reason == "mode"
    assert got["slash"].reason == "format" and got["padded"].reason == "format"
    assert got["reversed"].reason == "order"
    assert got["gap"].reason == "cadence" and got["close"].reason == "cadence" and got["serving_bad"].reason == "cadence"


def test_rare_levels_strict_threshold_and_nulls(spark):
    cats = ["A"] * 2 + ["B"] * 3 + ["C"] + ["D"] * 4
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(cats)], "id string, category string")
    out = {r.category for r in lump_rare_levels(df, ["category"], 20).collect()}
    assert out == {"A", "B", "Others", "D"}
    with_null = spark.createDataFrame([("1", "A"), ("2", None), ("3", None), ("4", None)], "id string, category string")
    got = [r.category for r in lump_rare_levels(with_null, ["category"], 30).orderBy("id").collect()]
    assert got == ["Others", None, None, None]


def test_casts_keep_label_and_other_types(spark):
    df = spark.createDataFrame(
        [(Decimal("1.0"), Decimal("1.10"), 3, 7, 8)], "id decimal(10,1), feature_a decimal(10,2), value int, Target int, big bigint"
    )
    out = dict(integers_to_double(decimals_to_double(df)).dtypes)
    assert out == {"id": "double", "feature_a": "double", "value": "double", "Target": "int", "big": "bigint"}


def test_ranking_metrics_example(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (1, 0, 0.4), (1, 1, 0.35), (1, 1, 0.8)], "g int, y int, s double")
    r = m.ranking_metrics(m.threshold_table(df, ["g"]), ["g"]).first()
    assert r.roc_auc == pytest.approx(0.75)
    assert r.auprc == pytest.approx(0.8333333333)
    assert r.auprc_lift == pytest.approx(1.6666666667)


def test_ranking_metrics_ties_and_missing_class(spark):
    df = spark.createDataFrame([(1, 0, 0.5), (1, 1, 0.5), (2, 1, 0.3)], "g int, y int, s double")
    got = {r.g: r for r in m.ranking_metrics(m.threshold_table(df, ["g"]), ["g"]).collect()}
    assert got[1].roc_auc == pytest.approx(0.5)
    assert got[2].roc_auc is None


def test_keyed_upsert_null_overwrites_and_schema_grows(spark):
    target = spark.createDataFrame([(1, 5, 6), (2, 1, 1), (None, 9, 9)], "k int, a int, b int")
    batch = spark.createDataFrame([(1, None, 7), (3, 3, 3), (None, 8, 8)], "k int, a int, c int")
    out = sorted(keyed_upsert(target, batch, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.a or 0))
    assert [tuple(r) for r in out] == [(1, None, 6, 7), (2, 1, 1, None), (3, 3, None, 3), (None, 8, None, 8), (None, 9, 9, None)]


def test_latest_per_key_is_idempotent(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("a", 2, 5), ("b", 1, 1), ("b", 1, 1)]
    df = spark.createDataFrame(rows, "k string, ts int, v int")
    once = latest_per_key(df, ["k"], ["ts", "v"])
    twice = latest_per_key(once.unionByName(df), ["k"], ["ts", "v"])
    assert sorted(map(tuple, once.collect())) == [("a", 2, 5), ("b", 1, 1)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_python_model_scoring(spark):
    from panelprop.functions.scoring import positive_class_probability

    class Halves:
        """A stand-in model: probability is half the first feature."""

        def predict_proba(self, frame):
            import numpy as np

            p = frame["a"].to_numpy() / 2.0
            return np.column_stack([1 - p, p])

    df = spark.createDataFrame([(0.2, 1.0), (1.0, 0.0)], "a double, b double")
    score = positive_class_probability(Halves(), ["a", "b"])
    got = [r.p for r in df.select(score("a", "b").alias("p")).collect()]
    assert got == pytest.approx([0.1, 0.5])


def test_household_rollup_matches_pandas(spark):
    import numpy as np
    import pandas as pd

    from panelprop.plans.survey import household_rollup

    rng = np.random.default_rng(8)
    n = 40
    pdf = pd.DataFrame({"Id": [f"p{i}" for i in range(n)], "idhogar": [f"h{i % 7}" for i in range(n)], "time_period": 1})
    for c in ["v18q", "dis", "escolari", "age", "rez_esc", "mobilephone", "computer", "television"] + [f"instlevel{i}" for i in range(1, 10)]:
        pdf[c] = rng.integers(0, 3, n)
    pdf.loc[3, "rez_esc"] = None
    df = spark.createDataFrame(pdf.astype({"rez_esc": "float"})).withColumn("rez_esc", F.when(~F.isnan("rez_esc"), F.col("rez_esc")).cast("int"))
    aggs = ["v18q-min", "escolari-std", "age-range_", "dis-sum", "rez_esc-max", "v18q-count"]
    got = household_rollup(df, aggs).toPandas().set_index("idhogar").sort_index()
    g = pdf.groupby("idhogar")
    assert np.allclose(got["v18q-min"], g["v18q"].min())
    assert np.allclose(got["escolari-std"], g["escolari"].std(ddof=1))
    assert np.allclose(got["age-range_"], g["age"].max() - g["age"].min())
    assert np.allclose(got["dis-sum"], g["dis"].sum())
    assert np.allclose(got["rez_esc-max"], g["rez_esc"].max())
    assert np.allclose(got["v18q-count"], g["v18q"].count())


def test_layer_namespaces_and_overwrite_sink(spark):
    import tempfile

    from panelprop.sources.tables import create_layer_namespaces, layer_path, overwrite_table

    root = tempfile.mkdtemp(prefix="run-layers-")
    names = create_layer_namespaces(spark, "dev", root)
    assert names == ["dev_bronze", "dev_silver", "dev_gold", "dev_assets"]
    assert {n for n in names} <= {r.namespace for r in spark.sql("SHOW DATABASES").collect()}
    path = layer_path(root, "dev", "silver", "members")
    first = overwrite_table(spark.createDataFrame([(1, "a")], "k int, v string"), path, ["k"])
    assert first.count() == 1
    second = overwrite_table(spark.createDataFrame([(2, 3.5)], "k int, w double"), path, ["k"])
    assert sorted(second.columns) == ["k", "w"] and second.count() == 1 and second.first().w == 3.5
    with pytest.raises(ValueError):
        layer_path(root, "dev", "platinum", "x")
