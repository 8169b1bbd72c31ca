"""Evaluation jobs over the scores written by registered model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprop.functions.random import uniform
from panelprop.functions.text import clean_category, trim_spaces
from panelprop.operators import calibration as cal
from panelprop.operators import metrics as m
from panelprop.operators.ranking import rank_within
from panelprop.plans.settings import SEED
from panelprop.sources.tables import read_table

VERSION = ["model_name", "model_version"]
QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
CALIBRATION_SHARE = 0.5


def labelled_scores(scores: DataFrame, score_set: str = "test") -> DataFrame:
    """Rows of one score set with an observed 0/1 outcome and a score, as
    (model_name, model_version, cifidnbr, s, y, pred)."""
    rows = scores.where(
        (F.col("score_set") == score_set) & F.col("responded").isin(0, 1) & F.col("score").isNotNull()
    ).select(*VERSION, "cifidnbr", "period_start", F.col("score").alias("s"), F.col("responded").alias("y"))
    return m.with_prediction(rows)


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(read_table(spark, data_dir, "campaign_scores"))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of each version's test probabilities."""
    return m.brier(_test_rows(spark, data_dir), VERSION)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of hard predictions (score >= 0.5)."""
    return m.classification_metrics(_test_rows(spark, data_dir), VERSION).select(
        *VERSION, "rows", "precision", "recall", "f1", "accuracy"
    )


def hard_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss of hard 0/1 predictions, and of the probabilities themselves."""
    return m.log_losses(_test_rows(spark, data_dir), VERSION)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    t = m.threshold_table(_test_rows(spark, data_dir), VERSION)
    return m.ranking_metrics(t, VERSION).select(*VERSION, "roc_auc")


def average_precision_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = m.threshold_table(_test_rows(spark, data_dir), VERSION)
    return m.ranking_metrics(t, VERSION).select(*VERSION, "auprc", "auprc_baseline", "auprc_lift")


def test_report_of(rows: DataFrame, group_cols=VERSION) -> DataFrame:
    """The nine test metrics per group in one row."""
    found = m.score_metrics(m.threshold_table(rows, group_cols), group_cols)
    names = ["log_loss", "precision", "recall", "f1", "roc_auc", "auprc", "auprc_baseline", "auprc_lift", "brier"]
    return found.select(*group_cols, *[F.col(c).alias(f"test_{c}") for c in names])


def test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_report_of(_test_rows(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_curve(m.threshold_table(_test_rows(spark, data_dir), VERSION), VERSION)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.precision_recall_curve(m.threshold_table(_test_rows(spark, data_dir), VERSION), VERSION)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.confusion_matrix(_test_rows(spark, data_dir), VERSION)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.calibration_curve(_test_rows(spark, data_dir), VERSION)


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.gains_by_decile(_test_rows(spark, data_dir), VERSION, "cifidnbr")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score percentiles per version and score set (rank error below 0.001 n)."""
    rows = read_table(spark, data_dir, "campaign_scores").where(F.col("score").isNotNull())
    return m.score_quantiles(rows.withColumnRenamed("score", "s"), [*VERSION, "score_set"], QUANTILES)


def stratified_calibration_split(spark: SparkSession, data_dir: str, share: float = CALIBRATION_SHARE) -> DataFrame:
    """Within each version and label, exactly round(n * share) (half up) random
    rows go to 'calibration'; the rest stay 'test'."""
    rows = read_table(spark, data_dir, "campaign_scores").where(
        (F.col("score_set") == "test") & F.col("responded").isin(0, 1)
    ).select("cifidnbr", *VERSION, "responded")
    groups = [*VERSION, "responded"]
    ranked = rank_within(
        rows.withColumn("_u", uniform(SEED, "calibration_split", "cifidnbr", *VERSION)), groups, "_u", tiebreak=["cifidnbr"]
    )
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n") * F.lit(share) + F.lit(0.5))
    return ranked.join(sizes, groups).select(
        "cifidnbr", *VERSION, "responded", F.when(F.col("rank") <= cut, "calibration").otherwise("test").alias("split")
    )


def _calibration_inputs(spark: SparkSession, data_dir: str):
    scores = read_table(spark, data_dir, "campaign_scores")
    fit = labelled_scores(scores, "calibration")
    apply = scores.where((F.col("score_set") == "test") & F.col("score").isNotNull()).select(
        "cifidnbr", *VERSION, "score", F.col("score").alias("s")
    )
    return fit, apply


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt scaling fitted on calibration rows, applied to test rows."""
    fit, apply = _calibration_inputs(spark, data_dir)
    params = cal.platt_fit(fit, VERSION)
    return cal.platt_apply(apply, params, VERSION).select("cifidnbr", *VERSION, "score", "calibrated")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    fit, apply = _calibration_inputs(spark, data_dir)
    models = cal.isotonic_fit(fit, VERSION)
    return cal.isotonic_apply(apply, models, VERSION).select("cifidnbr", *VERSION, "score", "calibrated")


def latest_member_segment(members: DataFrame, asof: DataFrame, key: str, date_col: str) -> DataFrame:
    """As-of lookup: each (key, date) of ``asof`` gets the cleaned segment of
    the member's latest snapshot on or before that date.

    Snapshots are first reduced to one winner per (client, snapshot date), so
    a hot client contributes one row per date. Snapshots and wanted dates of a
    client then lie in one sequence, in which each date looks back.
    """
    per_day = members.groupBy(trim_spaces("CIFIDNBR").alias(key), F.col("EFF_BEG_DT").alias("_day")).agg(
        F.max(F.struct(F.col("LOAD_TS").alias("ts"), clean_category("SEGMENT").alias("seg"))).alias("_v")
    )
    wanted = asof.select(key, F.col(date_col).alias("_day")).distinct()
    both = per_day.withColumn("_wanted", F.lit(False)).unionByName(wanted.withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy("_day", "_wanted").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_v", F.last("_v", ignorenulls=True).over(so_far)).where("_wanted")
    return found.select(key, F.col("_day").alias(date_col), F.col("_v.seg").alias("segment"))


def segment_lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate and AUPRC lift per version and member segment."""
    rows = _test_rows(spark, data_dir)
    seg = latest_member_segment(read_table(spark, data_dir, "member_snapshots"), rows, "cifidnbr", "period_start")
    tagged = rows.join(seg, ["cifidnbr", "period_start"], "left")
    groups = [*VERSION, "segment"]
    rk = m.ranking_metrics(m.threshold_table(tagged, groups), groups)
    return rk.select(*groups, "rows", (F.col("positives") / F.col("rows")).alias("response_rate"), "auprc_lift")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names) for the exact
# results above; tests compare the jobs with it.

_TEST_ROWS_CTE = """
WITH t AS (
  SELECT model_name, model_version, cifidnbr, period_start, score AS s, responded AS y,
         CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred
  FROM campaign_scores
  WHERE score_set = 'test' AND responded IN (0, 1) AND score IS NOT NULL
)"""

_THRESHOLDS_CTE = _TEST_ROWS_CTE + """,
th AS (
  SELECT model_name, model_version, s, SUM(y) AS pos, SUM(1 - y) AS neg
  FROM t GROUP BY model_name, model_version, s
),
c AS (
  SELECT *,
    SUM(pos) OVER (PARTITION BY model_name, model_version ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
    SUM(neg) OVER (PARTITION BY model_name, model_version ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
    SUM(pos) OVER (PARTITION BY model_name, model_version) AS p_all,
    SUM(neg) OVER (PARTITION BY model_name, model_version) AS n_all
  FROM th
),
r AS (
  SELECT model_name, model_version,
    CASE WHEN MAX(p_all) > 0 AND MAX(n_all) > 0
         THEN SUM(neg * (2 * tp - pos)) / (2.0 * MAX(p_all) * MAX(n_all)) END AS roc_auc,
    CASE WHEN MAX(p_all) > 0 THEN SUM(pos * tp / (tp + fp)) / MAX(p_all) ELSE 0.0 END AS auprc,
    MAX(p_all) / (MAX(p_all) + MAX(n_all)) AS auprc_baseline
  FROM c GROUP BY model_name, model_version
)"""

BRIER_SCORE_SQL = _TEST_ROWS_CTE + """
SELECT model_name, model_version, AVG((s - y) * (s - y)) AS brier FROM t GROUP BY 1, 2"""

CLASSIFICATION_METRICS_SQL = _TEST_ROWS_CTE + """,
k AS (
  SELECT model_name, model_version, COUNT(*) AS rows,
    SUM(CASE WHEN y = 1 AND pred = 1 THEN 1 ELSE 0 END) AS tp,
    SUM(CASE WHEN y = 0 AND pred = 1 THEN 1 ELSE 0 END) AS fp,
    SUM(CASE WHEN y = 1 AND pred = 0 THEN 1 ELSE 0 END) AS fn,
    SUM(CASE WHEN y = pred THEN 1 ELSE 0 END) AS correct
  FROM t GROUP BY 1, 2
),
pr AS (
  SELECT *, COALESCE(tp / NULLIF(tp + fp, 0), 0.0) AS precision, COALESCE(tp / NULLIF(tp + fn, 0), 0.0) AS recall FROM k
)
SELECT model_name, model_version, CAST(rows AS BIGINT) AS rows, precision, recall,
  COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0.0) AS f1, correct / rows AS accuracy
FROM pr"""

HARD_LOG_LOSS_SQL = _TEST_ROWS_CTE + """
SELECT model_name, model_version,
  AVG(-LN(CASE WHEN y = 1 THEN GREATEST(1e-15, LEAST(1 - 1e-15, pred)) ELSE 1 - GREATEST(1e-15, LEAST(1 - 1e-15, pred)) END)) AS log_loss,
  AVG(-LN(CASE WHEN y = 1 THEN GREATEST(1e-15, LEAST(1 - 1e-15, s)) ELSE 1 - GREATEST(1e-15, LEAST(1 - 1e-15, s)) END)) AS log_loss_proba
FROM t GROUP BY 1, 2"""

ROC_AUC_SQL = _THRESHOLDS_CTE + """
SELECT model_name, model_version, roc_auc FROM r"""

AVERAGE_PRECISION_LIFT_SQL = _THRESHOLDS_CTE + """
SELECT model_name, model_version, auprc, auprc_baseline,
  CASE WHEN auprc_baseline > 0 THEN auprc / auprc_baseline ELSE 0.0 END AS auprc_lift FROM r"""

ROC_CURVE_SQL = _THRESHOLDS_CTE + """
SELECT model_name, model_version, s AS threshold, fp / NULLIF(n_all, 0) AS fpr, tp / NULLIF(p_all, 0) AS tpr FROM c"""

PRECISION_RECALL_CURVE_SQL = _THRESHOLDS_CTE + """
SELECT model_name, model_version, s AS threshold, tp / (tp + fp) AS precision, tp / NULLIF(p_all, 0) AS recall,
  p_all / (p_all + n_all) AS baseline FROM c"""

CONFUSION_MATRIX_SQL = _TEST_ROWS_CTE + """,
v AS (SELECT DISTINCT model_name, model_version FROM t),
cells AS (SELECT * FROM v, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS p(actual, predicted)),
n AS (SELECT model_name, model_version, y AS actual, pred AS predicted, COUNT(*) AS rows FROM t GROUP BY 1, 2, 3, 4)
SELECT cells.model_name, cells.model_version, cells.actual, cells.predicted, CAST(COALESCE(n.rows, 0) AS BIGINT) AS rows,
  COALESCE(COALESCE(n.rows, 0) / NULLIF(SUM(COALESCE(n.rows, 0)) OVER (PARTITION BY cells.model_name, cells.model_version, cells.actual), 0), 0.0) AS share
FROM cells LEFT JOIN n USING (model_name, model_version, actual, predicted)"""

CALIBRATION_CURVE_SQL = _TEST_ROWS_CTE + """
SELECT model_name, model_version,
  CAST((s > 0.1)::INT + (s > 0.2)::INT + (s > 0.3)::INT + (s > 0.4)::INT + (s > 0.5)::INT
     + (s > 0.6)::INT + (s > 0.7)::INT + (s > 0.8)::INT + (s > 0.9)::INT AS INTEGER) AS bin,
  CAST(COUNT(*) AS BIGINT) AS rows, AVG(s) AS mean_score, AVG(y) AS response_rate
FROM t GROUP BY 1, 2, 3"""

TEST_REPORT_SQL = """
SELECT l.model_name, l.model_version, l.log_loss AS test_log_loss, c.precision AS test_precision, c.recall AS test_recall,
  c.f1 AS test_f1, a.roc_auc AS test_roc_auc, p.auprc AS test_auprc, p.auprc_baseline AS test_auprc_baseline,
  p.auprc_lift AS test_auprc_lift, b.brier AS test_brier
FROM ({ll}) l JOIN ({cm}) c USING (model_name, model_version) JOIN ({auc}) a USING (model_name, model_version)
JOIN ({ap}) p USING (model_name, model_version) JOIN ({br}) b USING (model_name, model_version)""".format(
    ll=HARD_LOG_LOSS_SQL, cm=CLASSIFICATION_METRICS_SQL, auc=ROC_AUC_SQL, ap=AVERAGE_PRECISION_LIFT_SQL, br=BRIER_SCORE_SQL
)

GAINS_BY_DECILE_SQL = _TEST_ROWS_CTE + """,
rk AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY s DESC, cifidnbr) AS r,
    COUNT(*) OVER (PARTITION BY model_name, model_version) AS n,
    AVG(y) OVER (PARTITION BY model_name, model_version) AS rate
  FROM t
),
d AS (
  SELECT model_name, model_version, CAST(CEIL(10.0 * r / n) AS INTEGER) AS decile, COUNT(*) AS rows, SUM(y) AS responders, MAX(rate) AS rate
  FROM rk GROUP BY 1, 2, 3
)
SELECT model_name, model_version, decile, CAST(rows AS BIGINT) AS rows, CAST(responders AS BIGINT) AS responders,
  responders / rows AS response_rate,
  SUM(responders) OVER (PARTITION BY model_name, model_version ORDER BY decile) / NULLIF(SUM(responders) OVER (PARTITION BY model_name, model_version), 0) AS cum_capture,
  (responders / rows) / NULLIF(rate, 0) AS lift
FROM d"""

SEGMENT_LIFT_REPORT_SQL = _TEST_ROWS_CTE + """,
snaps AS (
  SELECT trim(CIFIDNBR, ' ') AS cid, EFF_BEG_DT AS snap, LOAD_TS AS ts,
    lower(regexp_replace(regexp_replace(SEGMENT, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[^A-Za-z0-9_]+', '_', 'g')) AS seg
  FROM member_snapshots
),
latest_seg AS (
  SELECT t.model_name, t.model_version, t.cifidnbr, t.s, t.y,
    (SELECT seg FROM snaps WHERE snaps.cid = t.cifidnbr AND snaps.snap <= t.period_start
     ORDER BY snap DESC, ts DESC, seg DESC NULLS LAST LIMIT 1) AS segment
  FROM t
),
th AS (SELECT model_name, model_version, segment, s, SUM(y) AS pos, SUM(1 - y) AS neg FROM latest_seg GROUP BY 1, 2, 3, 4),
c AS (
  SELECT *,
    SUM(pos) OVER (PARTITION BY model_name, model_version, segment ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
    SUM(neg) OVER (PARTITION BY model_name, model_version, segment ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
    SUM(pos) OVER (PARTITION BY model_name, model_version, segment) AS p_all,
    SUM(neg) OVER (PARTITION BY model_name, model_version, segment) AS n_all
  FROM th
)
SELECT model_name, model_version, segment, CAST(MAX(p_all) + MAX(n_all) AS BIGINT) AS rows,
  MAX(p_all) / (MAX(p_all) + MAX(n_all)) AS response_rate,
  CASE WHEN MAX(p_all) > 0 THEN (SUM(pos * tp / (tp + fp)) / MAX(p_all)) / (MAX(p_all) / (MAX(p_all) + MAX(n_all))) ELSE 0.0 END AS auprc_lift
FROM c GROUP BY 1, 2, 3"""
