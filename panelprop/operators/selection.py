"""Model selection over trial, metric, version and alias tables.

Trials and their fold metrics are tables; choosing the best trial, comparing
a challenger with the champion and deciding promotions are joins and
aggregates over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLD_METRICS = [
    "log_loss",
    "accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
    "average_precision",
    "response_rate",
    "lift",
]
# Metrics compared between a challenger and the champion; True when larger is better.
COMPARED_METRICS = [("test_log_loss", False), ("test_roc_auc", True), ("test_auprc_lift", True)]
MIN_ROC_AUC = 0.7
MIN_AUPRC_LIFT = 2.0
MODES = ("enabled", "dry_run", "disabled")


def median_fold_metrics(fold_metrics: DataFrame, metrics: Sequence[str] = FOLD_METRICS) -> DataFrame:
    """Per run: distinct folds and the median of each metric over its folds.

    Exact repeats count once. The median of two folds is their mean;
    NULLs are skipped and an infinite loss stays infinite.
    """
    distinct = fold_metrics.dropDuplicates()
    return distinct.groupBy("run_id").agg(
        F.count_distinct("fold").alias("n_folds"),
        *[F.median(m).alias(f"median_cv_{m}") for m in metrics],
    )


def eligible_trials(trials: DataFrame, medians: DataFrame) -> DataFrame:
    """Finished, OK child runs that have fold metrics, with their loss."""
    ok = trials.where(
        F.col("parent_run_id").isNotNull() & (F.col("status") == "FINISHED") & (F.col("result_tag") == "OK")
    )
    return ok.join(medians, "run_id", "inner")


def best_trial_latest_sweep(trials: DataFrame, medians: DataFrame, loss: str = "median_cv_log_loss") -> DataFrame:
    """Per experiment, the latest sweep (parent of the newest eligible trial,
    ties by larger run id) and its eligible trial with the lowest loss (ties by
    smaller run id)."""
    el = eligible_trials(trials, medians)
    latest = el.groupBy("experiment_name").agg(
        F.max_by("parent_run_id", F.struct("start_time", "run_id")).alias("_sweep")
    )
    in_sweep = el.join(latest, "experiment_name").where(F.col("parent_run_id") == F.col("_sweep"))
    best = in_sweep.groupBy("experiment_name").agg(
        F.min_by(F.struct("parent_run_id", "run_id", "classifier_type", F.col(loss).alias("loss")), F.struct(loss, "run_id")).alias("_b")
    )
    return best.select(
        "experiment_name",
        F.col("_b.parent_run_id").alias("parent_run_id"),
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.classifier_type").alias("classifier_type"),
        F.col("_b.loss").alias(loss),
    )


def best_trial_overall(trials: DataFrame, medians: DataFrame, loss: str = "median_cv_log_loss") -> DataFrame:
    """Per experiment and resampling flag, the eligible trial with the lowest loss."""
    el = eligible_trials(trials, medians)
    best = el.groupBy("experiment_name", "resampling").agg(
        F.min_by(F.struct("run_id", F.col(loss).alias("loss"), "params", "classifier_type", "sampler_type"), F.struct(loss, "run_id")).alias("_b")
    )
    return best.select(
        "experiment_name",
        "resampling",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.loss").alias(loss),
        F.col("_b.params").alias("params"),
        F.col("_b.classifier_type").alias("classifier_type"),
        F.col("_b.sampler_type").alias("sampler_type"),
    )


def trials_per_classifier(trials: DataFrame, medians: DataFrame, loss: str = "median_cv_log_loss") -> DataFrame:
    """Child runs per (experiment, classifier, sampler): trials, failures, best loss."""
    children = trials.where(F.col("parent_run_id").isNotNull())
    eligible = eligible_trials(trials, medians).select("run_id", F.col(loss).alias("_loss"))
    j = children.join(eligible, "run_id", "left")
    failed = (F.col("status") == "FAILED") | (F.col("result_tag") == "FAIL")
    return j.groupBy("experiment_name", "classifier_type", "sampler_type").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.coalesce(failed, F.lit(False))).alias("failed"),
        F.min("_loss").alias("best_loss"),
    )


def current_holders(alias_events: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per registered model with its Champion and Challenger versions."""
    per_version = alias_events.groupBy("model_name", "alias", "version").agg(
        F.max_by("action", F.struct("event_time", F.col("action") == "set")).alias("_last")
    )
    holders = per_version.where(F.col("_last") == "set").groupBy("model_name").agg(
        F.max(F.when(F.col("alias") == "Champion", F.col("version"))).alias("champion_version"),
        F.max(F.when(F.col("alias") == "Challenger", F.col("version"))).alias("challenger_version"),
    )
    models = versions.select("model_name").distinct()
    return models.join(holders, "model_name", "left")


def compare_metrics(pairs: DataFrame) -> DataFrame:
    """Long table (metric, challenger_value, champion_value, better) for rows
    holding ``ch`` and ``cp`` structs of version metrics."""
    items = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"ch.{m}").alias("challenger_value"),
                F.col(f"cp.{m}").alias("champion_value"),
                (
                    (F.col(f"ch.{m}") > F.col(f"cp.{m}")) if larger else (-F.col(f"ch.{m}") > -F.col(f"cp.{m}"))
                ).alias("better"),
            )
            for m, larger in COMPARED_METRICS
        ]
    )
    keep = [c for c in pairs.columns if c not in ("ch", "cp")]
    return pairs.select(*keep, F.explode(items).alias("_m")).select(
        *keep, "_m.metric", "_m.challenger_value", "_m.champion_value", F.coalesce(F.col("_m.better"), F.lit(False)).alias("better")
    )


def _metrics_struct(versions: DataFrame, name: str) -> DataFrame:
    return versions.select(
        "model_name", F.col("version").alias(f"{name}_version"), F.struct(*[m for m, _ in COMPARED_METRICS]).alias(name)
    )


def challenger_and_champion(versions: DataFrame, alias_events: DataFrame) -> DataFrame:
    h = current_holders(alias_events, versions)
    ch = _metrics_struct(versions, "ch").withColumnRenamed("ch_version", "challenger_version")
    cp = _metrics_struct(versions, "cp").withColumnRenamed("cp_version", "champion_version")
    return h.join(ch, ["model_name", "challenger_version"], "left").join(cp, ["model_name", "champion_version"], "left")


def first_promotion_ok(ch_col: str = "ch"):
    return F.coalesce(
        (F.col(f"{ch_col}.test_roc_auc") >= MIN_ROC_AUC) | (F.col(f"{ch_col}.test_auprc_lift") >= MIN_AUPRC_LIFT), F.lit(False)
    )


def promotion(pairs: DataFrame, mode: str = "enabled") -> DataFrame:
    """Add ``promoted`` to rows holding challenger (``ch``) and champion (``cp``)
    metric structs; the champion struct is NULL when there is none."""
    all_better = None
    for m, larger in COMPARED_METRICS:
        cmp = (F.col(f"ch.{m}") > F.col(f"cp.{m}")) if larger else (F.col(f"ch.{m}") < F.col(f"cp.{m}"))
        cmp = F.coalesce(cmp, F.lit(False))
        all_better = cmp if all_better is None else all_better & cmp
    if mode == "enabled":
        decision = F.when(F.col("champion_version").isNull(), first_promotion_ok()).otherwise(all_better)
    elif mode == "dry_run":
        decision = F.lit(True)
    elif mode == "disabled":
        decision = F.lit(False)
    else:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    return pairs.withColumn("promoted", decision)


def promotion_history(versions: DataFrame, alias_events: DataFrame) -> DataFrame:
    """For every version and mode: the Champion just before it was registered
    and whether it would have been promoted."""
    champ_events = alias_events.where(F.col("alias") == "Champion").select(
        "model_name", F.col("version").alias("_cv"), "action", "event_time"
    )
    v = versions.select("model_name", "version", "registered_at")
    prior = v.join(champ_events, (v.model_name == champ_events.model_name) & (champ_events.event_time < v.registered_at), "left").select(
        v.model_name, v.version, champ_events._cv, champ_events.action, champ_events.event_time
    )
    last_per = prior.groupBy("model_name", "version", "_cv").agg(F.max_by("action", F.struct("event_time", F.col("action") == "set")).alias("_last"))
    champ = last_per.where(F.col("_last") == "set").groupBy("model_name", "version").agg(F.max("_cv").alias("champion_version"))
    base = v.join(champ, ["model_name", "version"], "left")
    ch = _metrics_struct(versions, "ch").withColumnRenamed("ch_version", "version")
    cp = _metrics_struct(versions, "cp").withColumnRenamed("cp_version", "champion_version")
    pairs = base.join(ch, ["model_name", "version"]).join(cp, ["model_name", "champion_version"], "left")
    out = None
    for mode in MODES:
        part = promotion(pairs, mode).select(
            "model_name", "version", F.lit(mode).alias("mode"), "champion_version", F.col("promoted").alias("promote")
        )
        out = part if out is None else out.unionByName(part)
    return out
