"""Household poverty survey jobs: batch checks, the bronze table, column
groups, household rows and a poverty-level classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelprop.operators import household as hh
from panelprop.operators import metrics as m
from panelprop.operators import models as mdl
from panelprop.operators.preprocess import fit_feature_matrix
from panelprop.session import run_folder
from panelprop.sources.batches import BronzeTable, batch_order, period_guard
from panelprop.sources.tables import overwrite_table, read_table

SURVEY_KEYS = ["Id", "idhogar", "time_period"]
TRAIN_WAVES = [1, 2, 3, 4, 5, 6]
TEST_WAVES = [7, 8]
LEVEL_ORDER = ["extreme", "moderate", "vulnerable", "not vulnerable"]

# Person aggregates per household selected as model features, as
# "{column}-{statistic}"; range_ is max - min and std the sample deviation.
SELECTED_HOUSEHOLD_AGGREGATES = [
    "v18q-min", "v18q-sum", "v18q-count", "v18q-std", "v18q-range_",
    "dis-min", "dis-max", "dis-sum",
    "female-min", "female-max", "female-sum", "female-std", "female-range_",
    "estadocivil1-min", "estadocivil1-max", "estadocivil1-sum",
    "estadocivil2-min", "estadocivil2-max", "estadocivil2-std",
    "estadocivil3-min", "estadocivil3-max", "estadocivil3-std",
    "estadocivil4-min", "estadocivil4-max",
    "estadocivil5-min", "estadocivil5-max", "estadocivil5-sum",
    "estadocivil6-min", "estadocivil6-max",
    "estadocivil7-min", "estadocivil7-max", "estadocivil7-sum", "estadocivil7-std",
    "parentesco1-min", "parentesco1-max", "parentesco1-std",
    "parentesco2-min", "parentesco2-max", "parentesco2-std",
    "parentesco3-min", "parentesco3-max", "parentesco3-sum",
    "parentesco4-min", "parentesco4-max", "parentesco4-sum",
    "parentesco5-min", "parentesco5-max",
    "parentesco6-min", "parentesco6-max", "parentesco6-sum",
    "parentesco7-min", "parentesco7-max",
    "parentesco8-min", "parentesco8-max",
    "parentesco9-min", "parentesco9-max", "parentesco9-sum",
    "parentesco10-min", "parentesco10-max",
    "parentesco11-min", "parentesco11-max", "parentesco11-sum",
    "parentesco12-min", "parentesco12-max", "parentesco12-sum",
    "instlevel1-min", "instlevel1-max", "instlevel1-sum",
    "instlevel2-min", "instlevel2-max", "instlevel2-sum", "instlevel2-std",
    "instlevel3-min", "instlevel3-max", "instlevel3-sum", "instlevel3-std",
    "instlevel4-min", "instlevel4-max", "instlevel4-sum", "instlevel4-std",
    "instlevel5-min", "instlevel5-max", "instlevel5-sum",
    "instlevel6-min", "instlevel6-max",
    "instlevel7-min", "instlevel7-max",
    "instlevel8-min", "instlevel8-max", "instlevel8-sum", "instlevel8-std",
    "instlevel9-min", "instlevel9-max",
    "mobilephone-min", "mobilephone-std", "mobilephone-range_",
    "rez_esc-min", "rez_esc-max",
    "escolari-min", "escolari-max", "escolari-sum", "escolari-std", "escolari-range_",
    "age-min", "age-max", "age-sum", "age-std", "age-range_",
    "inst-max", "inst-std", "inst-range_",
    "escolari_normalized_by_age-min", "escolari_normalized_by_age-max", "escolari_normalized_by_age-sum",
    "escolari_normalized_by_age-std", "escolari_normalized_by_age-range_",
    "inst_normalized_by_age-max", "inst_normalized_by_age-std", "inst_normalized_by_age-range_",
    "tech-min", "tech-sum", "tech-std", "tech-range_",
]


def _stat(name: str):
    col, stat = name.rsplit("-", 1)
    c = F.col(col)
    if stat == "min":
        return F.min(c)
    if stat == "max":
        return F.max(c)
    if stat == "sum":
        return F.sum(c)
    if stat == "count":
        return F.count(c)
    if stat == "std":
        return F.stddev_samp(c)
    if stat == "range_":
        return F.max(c) - F.min(c)
    raise ValueError(f"unknown statistic in {name!r}")


def household_rollup(persons: DataFrame, aggregates: Sequence[str] = SELECTED_HOUSEHOLD_AGGREGATES,
                     household: str = "idhogar", wave: str = "time_period") -> DataFrame:
    """Person rows to one row per household and wave, with the selected
    aggregates named ``{column}-{statistic}``, in one aggregate."""
    p = hh.person_ratios(hh.collapse_indicators(persons, {"inst": hh.INDICATOR_GROUPS["inst"]}))
    return p.groupBy(household, wave).agg(*[_stat(a).cast("double").alias(a) for a in aggregates])


# -- batch files ---------------------------------------------------------------

def survey_batch_period_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch file: expected wave, rows and rows of another wave."""
    df = read_table(spark, data_dir, "survey_responses")
    return period_guard(df).select("source_file", "expected_period", "rows", "mismatched", "passed")


def ingest_batch_files(
    spark: SparkSession,
    files: Sequence[str],
    schema: StructType,
    table_root: str,
    file_col: str = "source_file",
    time_col: str = "loaded_at",
) -> tuple[BronzeTable, DataFrame, list]:
    """Load CSV batch files into the bronze survey table in load order.

    Each file is read with its header against the declared schema (columns
    missing from a file stay missing, so the table grows when they appear).
    Columns are matched by name and undeclared ones left out. Rows of a batch
    whose wave differs from the one in its name are counted in ``_guards``;
    a batch with a repeated key is rejected whole. Batches already in the
    commit log are skipped, so an interrupted load resumes where it stopped.
    Returns the table, the guard report and the per-batch results.
    """
    from concurrent.futures import ThreadPoolExecutor

    def header(path: str) -> list[str]:
        return spark.read.option("header", True).csv(path).columns

    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = dict(zip(files, pool.map(header, files)))
    frames = {}
    for path in files:
        declared = {f.name: f for f in schema.fields}
        fields = [declared.get(name, StructField(name, StringType())) for name in headers[path]]  # in the file's own order
        frames[path] = spark.read.option("header", True).schema(StructType(fields)).csv(path).select(*[f.name for f in schema.fields if f.name in headers[path]])
    tagged = None
    for path, df in frames.items():
        part = df.select(F.lit(path).alias("_path"), F.col(file_col), F.col(time_col))
        tagged = part if tagged is None else tagged.unionByName(part)
    order = batch_order(tagged, "_path", time_col)
    table = BronzeTable(spark, table_root, SURVEY_KEYS, partition_by=["time_period"])
    guards = None
    for path in order:
        g = period_guard(frames[path], file_col)
        guards = g if guards is None else guards.unionByName(g)
    if guards is not None:
        guards.write.mode("append").parquet(f"{table_root}/_guards")
    results = table.apply_all([(path.rsplit("/", 1)[-1], frames[path]) for path in order])
    return table, guards, results


# -- person-level views ---------------------------------------------------------

def collapse_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    df = hh.collapse_indicators(read_table(spark, data_dir, "survey_responses"))
    return df.select("Id", "time_period", "source_file", "inst", "elec", "wall_quality")


def person_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    df = hh.person_ratios(hh.collapse_indicators(read_table(spark, data_dir, "survey_responses")))
    return df.select("Id", "time_period", "source_file", "escolari_normalized_by_age", "inst_normalized_by_age", "tech")


def prune_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return hh.prune_column_groups(read_table(spark, data_dir, "survey_responses"))


def poverty_level_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "survey_responses")
    return df.groupBy("time_period", hh.poverty_label("Target").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


# -- households ---------------------------------------------------------------------

def household_features(bronze: DataFrame) -> DataFrame:
    """Household table plus the selected person aggregates."""
    base = hh.household_table(bronze)
    roll = household_rollup(bronze)
    return base.join(roll, ["idhogar", "time_period"])


def poverty_classifier(households: DataFrame, train_waves=TRAIN_WAVES, test_waves=TEST_WAVES) -> DataFrame:
    """Multinomial logistic model of poverty level on household features;
    one row per test household with the four class probabilities."""
    labelled = households.where(F.col("poverty_level").isNotNull())
    idx = F.array_position(F.array(*[F.lit(x) for x in LEVEL_ORDER]), F.col("poverty_level")) - 1
    labelled = labelled.withColumn("_label", idx.cast("int"))
    feature_cols = [c for c, t in households.dtypes if c not in ("idhogar", "time_period", "poverty_level") and t in ("int", "bigint", "double")]
    train = labelled.where(F.col("time_period").isin(list(train_waves)))
    test = labelled.where(F.col("time_period").isin(list(test_waves)))
    prep = fit_feature_matrix(train, feature_cols, [])
    model = mdl.fit_classifier(mdl.logistic_regression(C=1.0), prep.transform(train), label="_label")
    scored = model.score(prep.transform(test))
    probs = [F.coalesce(F.col("_proba")[i], F.lit(0.0)).alias(f"p_{name.replace(' ', '_')}") for i, name in enumerate(LEVEL_ORDER)]
    best = F.array_position(F.col("_proba"), F.array_max("_proba")).cast("int") - 1
    names = F.array(*[F.lit(x) for x in LEVEL_ORDER])
    return scored.select("idhogar", "time_period", "poverty_level", *probs, F.element_at(names, best + 1).alias("predicted_level"))


def household_poverty_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every labelled household of the test waves, from
    the latest load of each person."""
    households = household_features(current_persons(read_table(spark, data_dir, "survey_responses")))
    return poverty_classifier(overwrite_table(households, run_folder(spark, "households")))


def _level_thresholds(scored: DataFrame) -> DataFrame:
    """The threshold table of each level against the others."""
    levels = [F.struct(F.lit(x).alias("level"), (F.col("poverty_level") == x).cast("int").alias("y"), F.col(f"p_{x.replace(' ', '_')}").alias("s")) for x in LEVEL_ORDER]
    return m.threshold_table(scored.select(F.explode(F.array(*levels)).alias("l")).select("l.*"), ["level"])


def level_curves(scored: DataFrame) -> DataFrame:
    """ROC and precision-recall curves of each poverty level against the others,
    a row for each threshold, with the areas under them. What needs positives, or
    negatives, is NULL without them."""
    thresholds = _level_thresholds(scored)
    areas = m.ranking_metrics(thresholds, ["level"]).select("level", "roc_auc", F.when(F.col("positives") > 0, F.col("auprc")).alias("average_precision"))
    return m.threshold_rates(thresholds, ["level"]).join(F.broadcast(areas), "level")  # four levels


def poverty_level_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the household classifier tells each level from the others."""
    return level_curves(overwrite_table(household_poverty_classifier(spark, data_dir), run_folder(spark, "poverty_scores")))


def macro_roc_auc(scored: DataFrame) -> float | None:
    """Mean one-vs-rest ROC AUC over the four levels."""
    aucs = m.ranking_metrics(_level_thresholds(scored), ["level"]).collect()
    vals = [r.roc_auc for r in aucs if r.roc_auc is not None]
    return sum(vals) / len(vals) if vals else None


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the survey jobs.

SURVEY_BATCH_PERIOD_GUARD_SQL = """
SELECT source_file, CAST(NULLIF(regexp_extract(source_file, 'survey_wave([0-9]+)', 1), '') AS INTEGER) AS expected_period,
  CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(SUM(CASE WHEN time_period = CAST(NULLIF(regexp_extract(source_file, 'survey_wave([0-9]+)', 1), '') AS INTEGER) THEN 0 ELSE 1 END) AS BIGINT) AS mismatched,
  SUM(CASE WHEN time_period = CAST(NULLIF(regexp_extract(source_file, 'survey_wave([0-9]+)', 1), '') AS INTEGER) THEN 0 ELSE 1 END) = 0 AS passed
FROM survey_responses GROUP BY 1, 2"""


def _first_set_sql(flags) -> str:
    whens = " ".join(f"WHEN {f} = 1 THEN {i}" for i, f in enumerate(flags, start=1))
    return f"CASE {whens} END"


_INST_SQL = _first_set_sql(hh.INDICATOR_GROUPS["inst"])

COLLAPSE_INDICATORS_SQL = f"""
SELECT Id, time_period, source_file, {_INST_SQL} AS inst, {_first_set_sql(hh.INDICATOR_GROUPS["elec"])} AS elec,
  {_first_set_sql(hh.INDICATOR_GROUPS["wall_quality"])} AS wall_quality
FROM survey_responses"""

PERSON_RATIOS_SQL = f"""
SELECT Id, time_period, source_file, escolari::DOUBLE / NULLIF(age, 0) AS escolari_normalized_by_age,
  ({_INST_SQL})::DOUBLE / NULLIF(age, 0) AS inst_normalized_by_age,
  CAST(mobilephone + v18q + computer + television AS INTEGER) AS tech
FROM survey_responses"""

PRUNE_COLUMN_GROUPS_SQL = f"""
SELECT * EXCLUDE ({", ".join(hh.PRUNED_COLUMNS)}) FROM survey_responses"""

POVERTY_LEVEL_LABELS_SQL = """
SELECT time_period, CASE Target WHEN 1 THEN 'extreme' WHEN 2 THEN 'moderate' WHEN 3 THEN 'vulnerable' WHEN 4 THEN 'not vulnerable' END AS label,
  CAST(COUNT(*) AS BIGINT) AS rows
FROM survey_responses GROUP BY 1, 2"""


def current_persons(responses: DataFrame) -> DataFrame:
    """One row per person and wave: the latest load (then the later file)."""
    from panelprop.sources.upsert import latest_per_key

    return latest_per_key(responses, SURVEY_KEYS, ["loaded_at", "source_file"])


def household_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected person aggregates per household and wave, over the latest load
    of every person."""
    return household_rollup(current_persons(read_table(spark, data_dir, "survey_responses")))
