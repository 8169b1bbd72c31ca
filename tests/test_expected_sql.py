"""Each job against the SQL statement of its expected result, over the sf0.01 tables."""

import os

import pytest

from panelprop.plans import audits, embeddings, gold, modelling, registry, scores, silver, survey
from tests.compare import data_root, diff, duck

CASES = [
    (audits.clean_categories, audits.CLEAN_CATEGORIES_SQL),
    (audits.nearest_snapshot_match, audits.NEAREST_SNAPSHOT_MATCH_SQL),
    (audits.period_calendar_audit, audits.PERIOD_CALENDAR_AUDIT_SQL),
    (audits.snapshot_cadence_audit, audits.SNAPSHOT_CADENCE_AUDIT_SQL),
    (audits.lump_rare_levels_fit_apply, audits.LUMP_RARE_LEVELS_FIT_APPLY_SQL),
    (audits.recode_values, audits.RECODE_VALUES_SQL),
    (audits.timestamp_period_alignment, audits.TIMESTAMP_PERIOD_ALIGNMENT_SQL),
    (audits.decimal_integer_casts, audits.DECIMAL_INTEGER_CASTS_SQL),
    (audits.member_derived_features, audits.MEMBER_DERIVED_FEATURES_SQL),
    (audits.not_null_check, audits.NOT_NULL_CHECK_SQL),
    (audits.range_check, audits.RANGE_CHECK_SQL),
    (audits.in_set_check, audits.IN_SET_CHECK_SQL),
    (audits.class_balance, audits.CLASS_BALANCE_SQL),
    (audits.member_bronze_upsert, audits.MEMBER_BRONZE_UPSERT_SQL),
    (silver.member_silver, silver.MEMBER_SILVER_SQL),
    (silver.enrichment_silver_table, silver.ENRICHMENT_SILVER_SQL),
    (silver.responder_silver_table, silver.RESPONDER_SILVER_SQL),
    (silver.serving_silver_job, silver.SERVING_SILVER_SQL),
    (gold.gold_training_table, gold.GOLD_TRAINING_TABLE_SQL),
    (gold.gold_serving_table, gold.GOLD_SERVING_TABLE_SQL),
    (gold.gold_quality_report, gold.GOLD_QUALITY_REPORT_SQL),
    (scores.brier_score, scores.BRIER_SCORE_SQL),
    (scores.test_report, scores.TEST_REPORT_SQL),
    (scores.roc_curve, scores.ROC_CURVE_SQL),
    (scores.precision_recall_curve, scores.PRECISION_RECALL_CURVE_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.calibration_curve, scores.CALIBRATION_CURVE_SQL),
    (scores.classification_metrics, scores.CLASSIFICATION_METRICS_SQL),
    (scores.hard_log_loss, scores.HARD_LOG_LOSS_SQL),
    (scores.roc_auc, scores.ROC_AUC_SQL),
    (scores.average_precision_lift, scores.AVERAGE_PRECISION_LIFT_SQL),
    (scores.gains_by_decile, scores.GAINS_BY_DECILE_SQL),
    (scores.segment_lift_report, scores.SEGMENT_LIFT_REPORT_SQL),
    (registry.median_fold_metrics, registry.MEDIAN_FOLD_METRICS_SQL),
    (registry.best_trial_latest_sweep, registry.BEST_TRIAL_LATEST_SWEEP_SQL),
    (registry.best_trial_overall, registry.BEST_TRIAL_OVERALL_SQL),
    (registry.score_trials_per_classifier, registry.SCORE_TRIALS_PER_CLASSIFIER_SQL),
    (registry.current_champion, registry.CURRENT_CHAMPION_SQL),
    (registry.compare_models, registry.COMPARE_MODELS_SQL),
    (registry.champion_validation, registry.CHAMPION_VALIDATION_SQL),
    (registry.promotion_decision, registry.PROMOTION_DECISION_SQL),
    (survey.survey_batch_period_guard, survey.SURVEY_BATCH_PERIOD_GUARD_SQL),
    (survey.collapse_indicators, survey.COLLAPSE_INDICATORS_SQL),
    (survey.person_ratios, survey.PERSON_RATIOS_SQL),
    (survey.prune_column_groups, survey.PRUNE_COLUMN_GROUPS_SQL),
    (survey.poverty_level_labels, survey.POVERTY_LEVEL_LABELS_SQL),
    (modelling.impute_median, modelling.IMPUTE_MEDIAN_SQL),
    (modelling.standardize, modelling.STANDARDIZE_SQL),
    (modelling.impute_mode, modelling.IMPUTE_MODE_SQL),
    (modelling.one_hot_encode, modelling.ONE_HOT_ENCODE_SQL),
    (modelling.balanced_class_weights, modelling.BALANCED_CLASS_WEIGHTS_SQL),
    (modelling.temporal_split, modelling.TEMPORAL_SPLIT_SQL),
    (embeddings.knn_classifier, embeddings.KNN_CLASSIFIER_SQL),
    (embeddings.adasyn, embeddings.ADASYN_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf_dir, con, job, sql):
    assert diff(job(spark, sf_dir), con, sql) is None


ODD = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def odd_con():
    if not os.path.isdir(ODD):
        pytest.skip("no odd tables next to the scale folders")
    return duck(ODD)


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, odd_con, job, sql):
    """The same on a copy of the tables with NULLs, repeated rows and repeated keys."""
    assert diff(job(spark, ODD), odd_con, sql) is None
