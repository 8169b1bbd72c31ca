"""The feature job for every period calendar that was asked for."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators.periods import Calendar, calendar_audit
from panelprop.plans.gold import build_gold_serving, build_gold_training
from panelprop.session import run_folder
from panelprop.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

_COLUMNS = [
    "cifidnbr", "age_cust", "age_segment", "segment", "hhaua", "mbr_yrs", "est_household_income", "urbanicity", "target",
    "adjusted_effective_date", "set_type",
]
_NO_ROWS = (
    "run_name string, mode string, cifidnbr string, age_cust double, age_segment string, segment string, hhaua double, mbr_yrs double, "
    "est_household_income bigint, urbanicity string, target int, adjusted_effective_date string, set_type string"
)


def valid_calendars(requested: DataFrame, audit: DataFrame) -> dict[tuple[str, Calendar], list[str]]:
    """The names of the valid runs by what they ask for: mode and periods.

    Calendars are settings, a few dates a run, so they are read on the driver."""
    dates = requested.where("period_start is not null").join(audit.where("valid").select("run_name"), "run_name")
    lists = dates.groupBy("run_name", "mode").agg(
        *[F.collect_set(F.when(F.col("set_type") == part, F.col("period_start"))).alias(part) for part in ("train", "test", "serving")]
    )
    runs: dict[tuple[str, Calendar], list[str]] = {}
    for r in lists.orderBy("run_name").collect():
        runs.setdefault((r["mode"], Calendar.of(r.train, r.test, r.serving)), []).append(r.run_name)
    return runs


def calendar_feature_runs(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Model-ready rows of every valid run, each with its own periods.

    Runs that ask for the same periods are built once. Rejected runs are
    logged and written with their reasons to ``report_dir``.
    """
    requested = read_table(spark, data_dir, "run_calendars")
    audit = overwrite_table(calendar_audit(requested), report_dir or run_folder(spark, "calendar_audit"))
    for r in audit.where("not valid").collect():
        log.warning("run %s is rejected: %s", r.run_name, r.reason)
    stacked = spark.createDataFrame([], _NO_ROWS)
    for (mode, calendar), names in valid_calendars(requested, audit).items():
        if mode == "feature":
            gold = build_gold_training(spark, data_dir, calendar)
        else:
            gold = build_gold_serving(spark, data_dir, calendar).withColumns({"target": F.lit(None).cast("int"), "set_type": F.lit(None).cast("string")})
        run = F.explode(F.array(*[F.lit(n) for n in names]))
        stacked = stacked.unionByName(gold.select(run.alias("run_name"), F.lit(mode).alias("mode"), *_COLUMNS))
    return stacked
