"""Jobs that inspect, clean and check the raw member, enrichment and
responder extracts."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.functions.text import clean_category, snake_name, sql_safe_name, trim_spaces
from panelprop.operators import periods as per
from panelprop.operators import quality as q
from panelprop.operators.columns import normalize_column_names, numeric_to_double, recode, rename_plan, utc_date
from panelprop.operators.member_features import FEATURE_COLUMNS, add_member_features
from panelprop.operators.rare_levels import RareLevelLumper
from panelprop.plans import settings as s
from panelprop.plans.gold import MEMBER_FEATURES_SQL
from panelprop.plans.silver import greedy_match_sql
from panelprop.session import run_folder
from panelprop.sources.tables import overwrite_table, read_table
from panelprop.sources.upsert import latest_per_key

# Travel-interest codes and their labels.
TRAVEL_INTEREST_LABELS = {"Y": "Interested", "N": "Not interested"}

# Expected source types of the member extract.
MEMBER_SOURCE_TYPES = [
    ("CIFIDNBR", "string"),
    ("EFF_BEG_DT", "date"),
    ("EMBRTYP", "string"),
    ("SEGMENT", "string"),
    ("BIRTHDTE", "date"),
    ("MBRDT", "date"),
    ("CUSTAGE", "int"),
    ("YEARSMEMBER", "int"),
    ("YRSPURCH", "int"),
    ("HHWRAPOWN", "int"),
    ("TOTPREM", "decimal(12,2)"),
]
# Inclusive allowed ranges of member values.
MEMBER_RANGES = [("CUSTAGE", 0, 120), ("YEARSMEMBER", 0, 99), ("YRSPURCH", 0, 99), ("TOTPREM", 0, 10_000_000)]
# Allowed member levels.
MEMBER_TYPES = ["IND", "JNT", "ORG", "GRP", "JUV"]
MEMBER_SEGMENTS = [
    "Mass Market",
    "Mass Affluent",
    "Emerging Affluent",
    "High Net Worth",
    "Young Family",
    "Pre-Retiree",
    "Retiree",
    "AGE UNKNOWN",
]


def _rename_report(spark: SparkSession, df: DataFrame, rule, with_collision: bool) -> DataFrame:
    rows = rename_plan(df.columns, rule)
    if with_collision:
        return spark.createDataFrame(rows, "position int, old_name string, new_name string, collision boolean")
    return spark.createDataFrame([r[:3] for r in rows], "position int, old_name string, new_name string")


def normalize_column_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the enrichment columns are renamed to lower-case snake names."""
    return _rename_report(spark, read_table(spark, data_dir, "enrichment_snapshots"), snake_name, True)


def sql_safe_column_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rename_report(spark, read_table(spark, data_dir, "enrichment_snapshots"), sql_safe_name, False)


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category values of member segment and enrichment urbanicity with
    their cleaned codes and row counts."""
    seg = read_table(spark, data_dir, "member_snapshots").select(F.lit("segment").alias("column_name"), F.col("SEGMENT").alias("raw_value"))
    urb = read_table(spark, data_dir, "enrichment_snapshots").select(F.lit("urbanicity").alias("column_name"), F.col("Urbanicity").alias("raw_value"))
    counted = seg.unionByName(urb).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column_name", "raw_value", clean_category("raw_value").alias("clean"), "rows")


def nearest_snapshot_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each calendar period matched one-to-one to a member snapshot date."""
    members = read_table(spark, data_dir, "member_snapshots")
    pairs = per.nearest_snapshot_match(members, "EFF_BEG_DT", s.DEFAULT_CALENDAR.all_periods)
    return spark.createDataFrame(
        [(p, d, (d - p).days) for p, d in pairs], "period_start date, snapshot_date date, gap_days int"
    )


def period_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return per.calendar_audit(read_table(spark, data_dir, "run_calendars")).select("run_name", "mode", "n_dates", "valid", "reason")


def snapshot_cadence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "member_snapshots").select(
        trim_spaces("CIFIDNBR").alias("cifidnbr"), F.col("EFF_BEG_DT").alias("eff_beg_dt")
    )
    return per.cadence_audit(members, "cifidnbr", "eff_beg_dt")


def lump_rare_levels_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent segment levels learned on training-period snapshots, applied
    to serving-period snapshots."""
    members = read_table(spark, data_dir, "member_snapshots")
    cal = s.DEFAULT_CALENDAR
    fit_rows = members.where((F.col("EFF_BEG_DT") >= F.lit(cal.first_training_period)) & (F.col("EFF_BEG_DT") < F.lit(s.fit_period_end(cal))))
    lumper = RareLevelLumper.fit(fit_rows.select(F.col("SEGMENT").alias("segment")), ["segment"], s.RARE_LEVEL_THRESHOLD_PCT)
    apply_rows = members.where(F.col("EFF_BEG_DT") >= F.lit(min(cal.serving)))
    counted = apply_rows.groupBy(F.col("SEGMENT").alias("segment")).agg(F.count(F.lit(1)).alias("apply_rows"))
    return counted.select("segment", lumper.lumped("segment").alias("lumped"), "apply_rows")


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    enr = read_table(spark, data_dir, "enrichment_snapshots")
    counted = enr.groupBy(F.col("INTEREST_TRAVEL").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_value", recode("raw_value", TRAVEL_INTEREST_LABELS).alias("label"), "rows")


def timestamp_period_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responder outcomes per aligned training period and label."""
    resp = read_table(spark, data_dir, "responders").select(
        utc_date("purchase_period_begin_timestamp").alias("period_date"), F.col("Target").alias("target")
    )
    cal = s.DEFAULT_CALENDAR
    resp = resp.where(F.col("period_date") >= F.lit(cal.first_training_period))
    aligned = per.align_to_periods(resp, "period_date", cal.training_periods)
    return aligned.groupBy("adjusted_effective_date", "target").agg(F.count(F.lit(1)).alias("rows"))


def decimal_integer_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = numeric_to_double(read_table(spark, data_dir, "member_snapshots"), label=s.LABEL)
    return out.select("CIFIDNBR", "EFF_BEG_DT", "CUSTAGE", "TOTPREM", "HHAUA", "LOAD_TS")


def member_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived features for every member snapshot row."""
    df = add_member_features(normalize_column_names(read_table(spark, data_dir, "member_snapshots")))
    return df.select("cifidnbr", "eff_beg_dt", *FEATURE_COLUMNS)


def schema_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.column_type_report(read_table(spark, data_dir, "member_snapshots"), MEMBER_SOURCE_TYPES)


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    resp = read_table(spark, data_dir, "responders")
    g = resp.groupBy(utc_date("purchase_period_begin_timestamp").alias("period_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("Target").isNull()).alias("null_target")
    )
    return g.withColumn("success", F.col("null_target") == 0)


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "member_snapshots")
    report = q.validate(members, [q.expect_between(c, lo, hi) for c, lo, hi in MEMBER_RANGES])
    bounds = spark.createDataFrame([(c, float(lo), float(hi)) for c, lo, hi in MEMBER_RANGES], "column_name string, min_value double, max_value double")
    return report.join(bounds, "column_name").select("column_name", "min_value", "max_value", "unexpected_count", "success")


def in_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disallowed member levels with their row counts (NULL ignored)."""
    members = read_table(spark, data_dir, "member_snapshots")
    long = members.select(
        F.explode(
            F.array(
                F.struct(F.lit("EMBRTYP").alias("column_name"), F.col("EMBRTYP").alias("value"), F.col("EMBRTYP").isin(MEMBER_TYPES).alias("ok")),
                F.struct(F.lit("SEGMENT").alias("column_name"), F.col("SEGMENT").alias("value"), F.col("SEGMENT").isin(MEMBER_SEGMENTS).alias("ok")),
            )
        ).alias("_v")
    ).select("_v.*")
    return long.where(F.col("value").isNotNull() & ~F.col("ok")).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    resp = read_table(spark, data_dir, "responders")
    g = resp.groupBy(utc_date("purchase_period_begin_timestamp").alias("period_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Target") == 1).alias("positives"),
        F.count_if(F.col("Target") == 0).alias("negatives"),
    )
    return g.withColumn("other", F.col("rows") - F.col("positives") - F.col("negatives")).withColumn(
        "prevalence", F.try_divide(F.col("positives").cast("double"), F.col("positives") + F.col("negatives"))
    ).select("period_date", "rows", "positives", "negatives", "other", "prevalence")


def current_members(raw: DataFrame) -> DataFrame:
    """One current row per (trimmed client, snapshot date): latest load wins,
    then the larger total premium (NULL lowest); rows equal in both are
    ordered by their remaining columns in table order (NULL lowest), so the
    result never depends on row order."""
    df = normalize_column_names(raw).withColumn("cifidnbr", trim_spaces("cifidnbr"))
    return latest_per_key(df, ["cifidnbr", "eff_beg_dt"], ["load_ts", "totprem"])


def member_bronze_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bronze member table with one current row per client and date.

    Re-running over the same rows (or over the written table plus any rows
    already applied) yields the same table.
    """
    table = current_members(read_table(spark, data_dir, "member_snapshots"))
    path = out_dir or run_folder(spark, "bronze_members")
    written = overwrite_table(table, path, partition_by=["eff_beg_dt"])
    return written.select("cifidnbr", "eff_beg_dt", "custage", "totprem", "load_ts")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the audit jobs.

CLEAN_CATEGORIES_SQL = """
WITH raw AS (
  SELECT 'segment' AS column_name, SEGMENT AS raw_value FROM member_snapshots
  UNION ALL SELECT 'urbanicity', Urbanicity FROM enrichment_snapshots
)
SELECT column_name, raw_value,
  lower(regexp_replace(regexp_replace(raw_value, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g'), '[^A-Za-z0-9_]+', '_', 'g')) AS clean,
  CAST(COUNT(*) AS BIGINT) AS rows
FROM raw GROUP BY 1, 2"""

NEAREST_SNAPSHOT_MATCH_SQL = "WITH " + greedy_match_sql(
    "SELECT DISTINCT EFF_BEG_DT AS d FROM member_snapshots WHERE EFF_BEG_DT IS NOT NULL", s.DEFAULT_CALENDAR.all_periods
) + """
SELECT period_start, snapshot_date, CAST(date_diff('day', period_start, snapshot_date) AS INTEGER) AS gap_days FROM matches"""

SNAPSHOT_CADENCE_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT trim(CIFIDNBR, ' ') AS cifidnbr, EFF_BEG_DT AS d FROM member_snapshots WHERE EFF_BEG_DT IS NOT NULL),
g AS (SELECT cifidnbr, date_diff('day', LAG(d) OVER (PARTITION BY cifidnbr ORDER BY d), d) AS gap FROM p)
SELECT cifidnbr, CAST(COUNT(*) AS BIGINT) AS n_dates, CAST(MIN(gap) AS INTEGER) AS min_gap, CAST(MAX(gap) AS INTEGER) AS max_gap,
  MAX(gap) - MIN(gap) <= 5 AS consistent
FROM g GROUP BY cifidnbr HAVING COUNT(*) >= 3"""

PERIOD_CALENDAR_AUDIT_SQL = """
WITH e AS (
  SELECT run_name, mode, set_type, period_start,
    CASE WHEN regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(period_start AS DATE) END AS d
  FROM run_calendars WHERE period_start IS NOT NULL
),
runs AS (SELECT run_name, first(mode) AS mode FROM run_calendars GROUP BY 1),
st AS (
  SELECT run_name, COUNT(*) AS n_dates,
    SUM(CASE WHEN set_type = 'train' THEN 1 ELSE 0 END) AS n_train,
    SUM(CASE WHEN set_type = 'test' THEN 1 ELSE 0 END) AS n_test,
    SUM(CASE WHEN set_type = 'serving' THEN 1 ELSE 0 END) AS n_serving,
    SUM(CASE WHEN d IS NULL THEN 1 ELSE 0 END) AS bad,
    MAX(CASE WHEN set_type = 'train' THEN d END) AS max_train,
    MIN(CASE WHEN set_type = 'test' THEN d END) AS min_test
  FROM e GROUP BY 1
),
sc AS (
  SELECT e.run_name, e.d FROM e JOIN runs USING (run_name)
  WHERE e.d IS NOT NULL AND ((runs.mode = 'feature' AND e.set_type IN ('train', 'test')) OR (runs.mode <> 'feature' AND e.set_type = 'serving'))
),
gaps AS (SELECT run_name, date_diff('day', LAG(d) OVER (PARTITION BY run_name ORDER BY d), d) AS gap FROM sc),
cad AS (SELECT run_name, COUNT(*) AS n_scope, MAX(gap) - MIN(gap) AS spread FROM gaps GROUP BY 1),
j AS (
  SELECT runs.run_name, runs.mode, CAST(COALESCE(st.n_dates, 0) AS INTEGER) AS n_dates,
    CASE WHEN runs.mode = 'feature' THEN COALESCE(st.n_train, 0) > 0 AND COALESCE(st.n_test, 0) > 0 AND COALESCE(st.n_serving, 0) = 0
         WHEN runs.mode = 'inference' THEN COALESCE(st.n_serving, 0) > 0 AND COALESCE(st.n_train, 0) = 0 AND COALESCE(st.n_test, 0) = 0 ELSE FALSE END AS mode_ok,
    COALESCE(st.bad, 0) = 0 AS format_ok,
    CASE WHEN runs.mode = 'feature' THEN COALESCE(st.max_train < st.min_test, FALSE) ELSE TRUE END AS order_ok,
    COALESCE(COALESCE(cad.n_scope, 0) < 3 OR cad.spread <= 5, FALSE) AS cadence_ok
  FROM runs LEFT JOIN st USING (run_name) LEFT JOIN cad USING (run_name)
)
SELECT run_name, mode, n_dates,
  mode_ok AND format_ok AND order_ok AND cadence_ok AS valid,
  CASE WHEN NOT mode_ok THEN 'mode' WHEN NOT format_ok THEN 'format' WHEN NOT order_ok THEN 'order' WHEN NOT cadence_ok THEN 'cadence' END AS reason
FROM j"""

LUMP_RARE_LEVELS_FIT_APPLY_SQL = """
WITH fit AS (SELECT SEGMENT FROM member_snapshots WHERE EFF_BEG_DT >= DATE '2022-01-01' AND EFF_BEG_DT < DATE '2024-01-01'),
freq AS (SELECT SEGMENT FROM fit WHERE SEGMENT IS NOT NULL GROUP BY SEGMENT HAVING 100.0 * COUNT(*) / (SELECT COUNT(*) FROM fit) >= 5),
app AS (SELECT SEGMENT AS segment, COUNT(*) AS apply_rows FROM member_snapshots WHERE EFF_BEG_DT >= DATE '2024-07-01' GROUP BY 1)
SELECT segment, CASE WHEN segment IS NULL THEN NULL WHEN segment IN (SELECT SEGMENT FROM freq) THEN segment ELSE 'Others' END AS lumped,
  CAST(apply_rows AS BIGINT) AS apply_rows
FROM app"""

RECODE_VALUES_SQL = """
SELECT INTEREST_TRAVEL AS raw_value,
  CASE INTEREST_TRAVEL WHEN 'Y' THEN 'Interested' WHEN 'N' THEN 'Not interested' END AS label,
  CAST(COUNT(*) AS BIGINT) AS rows
FROM enrichment_snapshots GROUP BY 1"""

TIMESTAMP_PERIOD_ALIGNMENT_SQL = "WITH src AS (SELECT CAST(purchase_period_begin_timestamp AS DATE) AS pdate, Target FROM responders WHERE CAST(purchase_period_begin_timestamp AS DATE) >= DATE '2022-01-01'),\n" + greedy_match_sql("SELECT DISTINCT pdate AS d FROM src WHERE pdate IS NOT NULL", s.DEFAULT_CALENDAR.training_periods) + """
SELECT strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date, src.Target AS target, CAST(COUNT(*) AS BIGINT) AS rows
FROM src JOIN matches m ON src.pdate = m.snapshot_date GROUP BY 1, 2"""

DECIMAL_INTEGER_CASTS_SQL = """
SELECT CIFIDNBR, EFF_BEG_DT, CUSTAGE::DOUBLE AS CUSTAGE, TOTPREM::DOUBLE AS TOTPREM, HHAUA::DOUBLE AS HHAUA,
  CAST(LOAD_TS AS TIMESTAMP) AS LOAD_TS
FROM member_snapshots"""

NOT_NULL_CHECK_SQL = """
SELECT CAST(purchase_period_begin_timestamp AS DATE) AS period_date, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) - COUNT(Target) AS BIGINT) AS null_target, COUNT(*) = COUNT(Target) AS success
FROM responders GROUP BY 1"""

RANGE_CHECK_SQL = """
WITH c AS (
  SELECT SUM(CASE WHEN CUSTAGE NOT BETWEEN 0 AND 120 THEN 1 ELSE 0 END) AS a,
    SUM(CASE WHEN YEARSMEMBER NOT BETWEEN 0 AND 99 THEN 1 ELSE 0 END) AS b,
    SUM(CASE WHEN YRSPURCH NOT BETWEEN 0 AND 99 THEN 1 ELSE 0 END) AS c,
    SUM(CASE WHEN TOTPREM NOT BETWEEN 0 AND 10000000 THEN 1 ELSE 0 END) AS d
  FROM member_snapshots
)
SELECT 'CUSTAGE' AS column_name, 0.0 AS min_value, 120.0 AS max_value, CAST(COALESCE(a, 0) AS BIGINT) AS unexpected_count, COALESCE(a, 0) = 0 AS success FROM c
UNION ALL SELECT 'YEARSMEMBER', 0.0, 99.0, CAST(COALESCE(b, 0) AS BIGINT), COALESCE(b, 0) = 0 FROM c
UNION ALL SELECT 'YRSPURCH', 0.0, 99.0, CAST(COALESCE(c, 0) AS BIGINT), COALESCE(c, 0) = 0 FROM c
UNION ALL SELECT 'TOTPREM', 0.0, 10000000.0, CAST(COALESCE(d, 0) AS BIGINT), COALESCE(d, 0) = 0 FROM c"""

IN_SET_CHECK_SQL = """
SELECT 'EMBRTYP' AS column_name, EMBRTYP AS value, CAST(COUNT(*) AS BIGINT) AS rows FROM member_snapshots
WHERE EMBRTYP IS NOT NULL AND EMBRTYP NOT IN ('IND', 'JNT', 'ORG', 'GRP', 'JUV') GROUP BY 1, 2
UNION ALL
SELECT 'SEGMENT', SEGMENT, CAST(COUNT(*) AS BIGINT) FROM member_snapshots
WHERE SEGMENT IS NOT NULL AND SEGMENT NOT IN ('Mass Market', 'Mass Affluent', 'Emerging Affluent', 'High Net Worth',
  'Young Family', 'Pre-Retiree', 'Retiree', 'AGE UNKNOWN') GROUP BY 1, 2"""

CLASS_BALANCE_SQL = """
SELECT CAST(purchase_period_begin_timestamp AS DATE) AS period_date, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(SUM(CASE WHEN Target = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
  CAST(SUM(CASE WHEN Target = 0 THEN 1 ELSE 0 END) AS BIGINT) AS negatives,
  CAST(SUM(CASE WHEN Target IN (0, 1) THEN 0 ELSE 1 END) AS BIGINT) AS other,
  SUM(CASE WHEN Target = 1 THEN 1 ELSE 0 END) / NULLIF(SUM(CASE WHEN Target IN (0, 1) THEN 1 ELSE 0 END), 0) AS prevalence
FROM responders GROUP BY 1"""

MEMBER_BRONZE_UPSERT_SQL = """
SELECT trimmed_id AS cifidnbr, EFF_BEG_DT AS eff_beg_dt, CUSTAGE AS custage, TOTPREM AS totprem, CAST(LOAD_TS AS TIMESTAMP) AS load_ts
FROM (
  SELECT *, trim(CIFIDNBR, ' ') AS trimmed_id,
    ROW_NUMBER() OVER (PARTITION BY trim(CIFIDNBR, ' '), EFF_BEG_DT ORDER BY LOAD_TS DESC, TOTPREM DESC NULLS LAST,
      EMBRTYP DESC NULLS LAST, SEGMENT DESC NULLS LAST, BIRTHDTE DESC NULLS LAST, MBRDT DESC NULLS LAST, CUSTAGE DESC NULLS LAST, YEARSMEMBER DESC NULLS LAST, YRSPURCH DESC NULLS LAST, HHWRAPOWN DESC NULLS LAST, TOTPREM DESC NULLS LAST, TRADPREM DESC NULLS LAST, ULPREM DESC NULLS LAST, VULPREM DESC NULLS LAST, TOTSA DESC NULLS LAST, TRADSA DESC NULLS LAST, ULSA DESC NULLS LAST, VULSA DESC NULLS LAST, HHAUA DESC NULLS LAST, PROPASSETS DESC NULLS LAST, LOAD_TS DESC NULLS LAST) AS rn
  FROM member_snapshots
) WHERE rn = 1"""

MEMBER_DERIVED_FEATURES_SQL = f"""
SELECT CIFIDNBR AS cifidnbr, EFF_BEG_DT AS eff_beg_dt,
{MEMBER_FEATURES_SQL.replace("AS hhaua_capped", "AS hhaua").replace("AS yearsmember_imputed", "AS yearsmember")}
FROM member_snapshots"""
