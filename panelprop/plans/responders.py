"""Sampling jobs on the responder extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators import sampling as smp
from panelprop.plans.settings import NON_RESPONSE_RATIO, SEED
from panelprop.sources.tables import read_table

RESPONDER_COLUMNS = ["customer_id_number", "purchase_period_begin_timestamp", "product_line", "Target"]


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All positives and a reproducible share of negatives (about four per positive)."""
    resp = read_table(spark, data_dir, "responders").select(*RESPONDER_COLUMNS)
    return smp.downsample_negatives(resp, "Target", NON_RESPONSE_RATIO, SEED)


def resampling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    resp = read_table(spark, data_dir, "responders").select(*RESPONDER_COLUMNS)
    after = smp.downsample_negatives(resp, "Target", NON_RESPONSE_RATIO, SEED)
    return smp.resampling_profile(resp, after, "Target")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    resp = read_table(spark, data_dir, "responders").where(F.col("Target").isin(0, 1)).select(
        "customer_id_number", "purchase_period_begin_timestamp", "Target"
    )
    return smp.stratified_folds(resp, "Target", 2, SEED)
