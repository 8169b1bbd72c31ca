"""Jobs over the tuning-run and model-registry tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators import selection as sel
from panelprop.session import run_folder
from panelprop.sources.tables import read_table


def median_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trial summarised by the median of its per-fold metrics."""
    return sel.median_fold_metrics(read_table(spark, data_dir, "trial_fold_metrics"))


def _trials(spark, data_dir):
    return read_table(spark, data_dir, "trials"), sel.median_fold_metrics(read_table(spark, data_dir, "trial_fold_metrics"))


def best_trial_latest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.best_trial_latest_sweep(*_trials(spark, data_dir))


def best_trial_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.best_trial_overall(*_trials(spark, data_dir)).select(
        "experiment_name", "resampling", "run_id", "median_cv_log_loss"
    )


def score_trials_per_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.trials_per_classifier(*_trials(spark, data_dir))


def _registry(spark, data_dir):
    return read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "alias_events")


def current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    versions, events = _registry(spark, data_dir)
    return sel.current_holders(events, versions).select("model_name", "champion_version", "challenger_version")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest challenger against the current champion, metric by metric."""
    versions, events = _registry(spark, data_dir)
    pairs = sel.challenger_and_champion(versions, events).where(F.col("champion_version").isNotNull())
    return sel.compare_metrics(pairs.select("model_name", "ch", "cp")).select(
        "model_name", "metric", "challenger_value", "champion_value", "better"
    )


def decide_promotions(versions: DataFrame, events: DataFrame, mode: str = "enabled") -> DataFrame:
    pairs = sel.challenger_and_champion(versions, events)
    decided = sel.promotion(pairs, mode)
    same = F.col("challenger_version").eqNullSafe(F.col("champion_version"))
    no_challenger = F.col("challenger_version").isNull()
    return decided.withColumn(
        "promoted", F.when(same | no_challenger, F.lit(False)).otherwise(F.col("promoted"))
    ).select("model_name", "challenger_version", "champion_version", "promoted")


def alias_changes(decisions: DataFrame, at: dt.datetime) -> DataFrame:
    """Alias events that carry out the promotions: the challenger becomes
    Champion and loses Challenger; the previous champion loses Champion."""
    promoted = decisions.where("promoted")
    ts = F.lit(at).cast("timestamp")
    set_champion = promoted.select("model_name", F.col("challenger_version").alias("version"), F.lit("Champion").alias("alias"), F.lit("set").alias("action"), ts.alias("event_time"))
    drop_challenger = promoted.select("model_name", F.col("challenger_version").alias("version"), F.lit("Challenger").alias("alias"), F.lit("removed").alias("action"), ts.alias("event_time"))
    drop_old = promoted.where(F.col("champion_version").isNotNull()).select(
        "model_name", F.col("champion_version").alias("version"), F.lit("Champion").alias("alias"), F.lit("removed").alias("action"), ts.alias("event_time")
    )
    return drop_old.unionByName(set_champion).unionByName(drop_challenger)


def champion_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide per model whether its newest Challenger replaces the Champion;
    record the decisions and the resulting alias events."""
    versions, events = _registry(spark, data_dir)
    decisions = decide_promotions(versions, events)
    base = out_dir or run_folder(spark, "champion_validation")
    decided_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    decisions.withColumn("decided_at", F.lit(decided_at)).write.mode("append").parquet(f"{base}/decisions")
    recorded = spark.read.parquet(f"{base}/decisions").where(F.col("decided_at") == F.lit(decided_at))  # not those of earlier runs
    changes = alias_changes(recorded, decided_at)
    changes.write.mode("append").parquet(f"{base}/alias_events")
    return decisions


def promotion_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    versions, events = _registry(spark, data_dir)
    return sel.promotion_history(versions, events)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the registry jobs.

MEDIAN_FOLD_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trial_fold_metrics)
SELECT run_id, CAST(COUNT(DISTINCT fold) AS BIGINT) AS n_folds,
  MEDIAN(log_loss) AS median_cv_log_loss, MEDIAN(accuracy) AS median_cv_accuracy, MEDIAN(precision) AS median_cv_precision,
  MEDIAN(recall) AS median_cv_recall, MEDIAN(f1) AS median_cv_f1, MEDIAN(roc_auc) AS median_cv_roc_auc,
  MEDIAN(average_precision) AS median_cv_average_precision, MEDIAN(response_rate) AS median_cv_response_rate,
  MEDIAN(lift) AS median_cv_lift
FROM d GROUP BY run_id"""

_ELIGIBLE_CTE = """
WITH med AS (SELECT run_id, MEDIAN(log_loss) AS loss FROM (SELECT DISTINCT * FROM trial_fold_metrics) GROUP BY run_id),
el AS (
  SELECT t.*, med.loss FROM trials t JOIN med USING (run_id)
  WHERE t.parent_run_id IS NOT NULL AND t.status = 'FINISHED' AND t.result_tag = 'OK'
)"""

BEST_TRIAL_LATEST_SWEEP_SQL = _ELIGIBLE_CTE + """,
latest AS (SELECT experiment_name, arg_max(parent_run_id, (start_time, run_id)) AS sweep FROM el GROUP BY 1),
ins AS (SELECT el.* FROM el JOIN latest ON el.experiment_name = latest.experiment_name AND el.parent_run_id = latest.sweep)
SELECT experiment_name, parent_run_id, run_id, classifier_type, loss AS median_cv_log_loss
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment_name ORDER BY loss, run_id) AS rn FROM ins) WHERE rn = 1"""

BEST_TRIAL_OVERALL_SQL = _ELIGIBLE_CTE + """
SELECT experiment_name, resampling, run_id, loss AS median_cv_log_loss
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment_name, resampling ORDER BY loss, run_id) AS rn FROM el) WHERE rn = 1"""

SCORE_TRIALS_PER_CLASSIFIER_SQL = _ELIGIBLE_CTE + """
SELECT t.experiment_name, t.classifier_type, t.sampler_type, CAST(COUNT(*) AS BIGINT) AS trials,
  CAST(SUM(CASE WHEN t.status = 'FAILED' OR t.result_tag = 'FAIL' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
  MIN(el.loss) AS best_loss
FROM trials t LEFT JOIN el USING (run_id)
WHERE t.parent_run_id IS NOT NULL
GROUP BY 1, 2, 3"""

_HOLDERS_CTE = """
WITH last AS (
  SELECT model_name, alias, version, arg_max(action, (event_time, action = 'set')) AS action
  FROM alias_events GROUP BY 1, 2, 3
),
holders AS (
  SELECT m.model_name,
    (SELECT MAX(version) FROM last WHERE last.model_name = m.model_name AND alias = 'Champion' AND action = 'set') AS champion_version,
    (SELECT MAX(version) FROM last WHERE last.model_name = m.model_name AND alias = 'Challenger' AND action = 'set') AS challenger_version
  FROM (SELECT DISTINCT model_name FROM model_versions) m
)"""

CURRENT_CHAMPION_SQL = _HOLDERS_CTE + """
SELECT model_name, champion_version, challenger_version FROM holders"""

COMPARE_MODELS_SQL = _HOLDERS_CTE + """,
pairs AS (
  SELECT h.model_name, ch.test_log_loss AS ch_ll, cp.test_log_loss AS cp_ll, ch.test_roc_auc AS ch_auc, cp.test_roc_auc AS cp_auc,
    ch.test_auprc_lift AS ch_lift, cp.test_auprc_lift AS cp_lift
  FROM holders h
  LEFT JOIN model_versions ch ON ch.model_name = h.model_name AND ch.version = h.challenger_version
  LEFT JOIN model_versions cp ON cp.model_name = h.model_name AND cp.version = h.champion_version
  WHERE h.champion_version IS NOT NULL
)
SELECT model_name, 'test_log_loss' AS metric, ch_ll AS challenger_value, cp_ll AS champion_value, COALESCE(-ch_ll > -cp_ll, FALSE) AS better FROM pairs
UNION ALL SELECT model_name, 'test_roc_auc', ch_auc, cp_auc, COALESCE(ch_auc > cp_auc, FALSE) FROM pairs
UNION ALL SELECT model_name, 'test_auprc_lift', ch_lift, cp_lift, COALESCE(ch_lift > cp_lift, FALSE) FROM pairs"""

CHAMPION_VALIDATION_SQL = _HOLDERS_CTE + """
SELECT h.model_name, h.challenger_version, h.champion_version,
  CASE
    WHEN h.challenger_version IS NULL OR h.challenger_version = h.champion_version THEN FALSE
    WHEN h.champion_version IS NULL THEN COALESCE(ch.test_roc_auc >= 0.7 OR ch.test_auprc_lift >= 2, FALSE)
    ELSE COALESCE(ch.test_log_loss < cp.test_log_loss, FALSE) AND COALESCE(ch.test_roc_auc > cp.test_roc_auc, FALSE)
         AND COALESCE(ch.test_auprc_lift > cp.test_auprc_lift, FALSE)
  END AS promoted
FROM holders h
LEFT JOIN model_versions ch ON ch.model_name = h.model_name AND ch.version = h.challenger_version
LEFT JOIN model_versions cp ON cp.model_name = h.model_name AND cp.version = h.champion_version"""

PROMOTION_DECISION_SQL = """
WITH prior AS (
  SELECT v.model_name, v.version, e.version AS cv, arg_max(e.action, (e.event_time, e.action = 'set')) AS action
  FROM model_versions v JOIN alias_events e
    ON e.model_name = v.model_name AND e.alias = 'Champion' AND e.event_time < v.registered_at
  GROUP BY 1, 2, 3
),
champ AS (SELECT model_name, version, MAX(cv) AS champion_version FROM prior WHERE action = 'set' GROUP BY 1, 2),
base AS (
  SELECT v.model_name, v.version, c.champion_version,
    CASE WHEN c.champion_version IS NULL THEN COALESCE(v.test_roc_auc >= 0.7 OR v.test_auprc_lift >= 2, FALSE)
         ELSE COALESCE(v.test_log_loss < cp.test_log_loss, FALSE) AND COALESCE(v.test_roc_auc > cp.test_roc_auc, FALSE)
              AND COALESCE(v.test_auprc_lift > cp.test_auprc_lift, FALSE) END AS enabled
  FROM model_versions v LEFT JOIN champ c USING (model_name, version)
  LEFT JOIN model_versions cp ON cp.model_name = v.model_name AND cp.version = c.champion_version
)
SELECT model_name, version, 'enabled' AS mode, champion_version, enabled AS promote FROM base
UNION ALL SELECT model_name, version, 'dry_run', champion_version, TRUE FROM base
UNION ALL SELECT model_name, version, 'disabled', champion_version, FALSE FROM base"""
