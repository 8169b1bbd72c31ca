"""Silver jobs: per source, normalise names and ids, align snapshots to the
calendar's periods and label each row's split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators.columns import filter_from_date, normalize_column_names, normalize_key, timestamp_to_date
from panelprop.operators.periods import Calendar, align_to_periods, label_serving, label_set_type
from panelprop.plans.settings import CLIENT_KEY, DEFAULT_CALENDAR
from panelprop.session import run_folder
from panelprop.sources.tables import overwrite_table, read_table


def _align(df: DataFrame, date_col: str, calendar: Calendar, training: bool, source_timestamp: str | None = None) -> DataFrame:
    if training:
        df = filter_from_date(df, date_col, calendar.first_training_period)
        aligned = align_to_periods(df, date_col, calendar.training_periods, source_timestamp=source_timestamp)
        return label_set_type(aligned, calendar)
    return label_serving(align_to_periods(df, date_col, calendar.serving, source_timestamp=source_timestamp))


def members_silver(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, training: bool = True) -> DataFrame:
    """Member snapshots on matched dates, with period and split."""
    df = normalize_key(normalize_column_names(raw), CLIENT_KEY)
    return _align(df, "eff_beg_dt", calendar, training)


def enrichment_silver(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, training: bool = True) -> DataFrame:
    """Enrichment snapshots with the client id renamed, trimmed and aligned."""
    df = normalize_column_names(raw)
    df = normalize_key(df, CLIENT_KEY, source="client_id")
    df = df.select(CLIENT_KEY, *[c for c in df.columns if c != CLIENT_KEY])
    return _align(df, "eff_beg_dt", calendar, training)


def responders_silver(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Campaign outcomes as labels on their period's UTC date; labels are not filtered."""
    df = normalize_column_names(raw)
    df = df.withColumn("_source_ts", F.col("purchase_period_begin_timestamp"))
    df = timestamp_to_date(df, "purchase_period_begin_timestamp")
    df = normalize_key(df, CLIENT_KEY, source="customer_id_number")
    df = df.select(CLIENT_KEY, *[c for c in df.columns if c != CLIENT_KEY])
    return _align(df, "purchase_period_begin_timestamp", calendar, True, "_source_ts").drop("_source_ts")


def _written(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = out_dir or run_folder(spark, name)
    return overwrite_table(df, path, spark=spark)


def member_silver_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the silver member table (training mode) and return it."""
    df = members_silver(read_table(spark, data_dir, "member_snapshots"))
    return _written(spark, df, "silver_members", out_dir)


def enrichment_silver_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = enrichment_silver(read_table(spark, data_dir, "enrichment_snapshots"))
    return _written(spark, df, "silver_enrichment", out_dir)


def responder_silver_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    df = responders_silver(read_table(spark, data_dir, "responders"))
    return _written(spark, df, "silver_responders", out_dir)


def serving_silver_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write serving-period member and enrichment tables; return both, tagged."""
    base = out_dir or run_folder(spark, "silver_serving")
    members = overwrite_table(
        members_silver(read_table(spark, data_dir, "member_snapshots"), training=False), f"{base}/members"
    )
    enrichment = overwrite_table(
        enrichment_silver(read_table(spark, data_dir, "enrichment_snapshots"), training=False), f"{base}/enrichment"
    )
    cols = [CLIENT_KEY, "eff_beg_dt", "adjusted_effective_date", "set_type"]
    return members.select(F.lit("members").alias("source"), *cols).unionByName(
        enrichment.select(F.lit("enrichment").alias("source"), *cols)
    )


def member_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_silver_job(spark, data_dir).select(
        CLIENT_KEY, "eff_beg_dt", "segment", "custage", "totprem", "adjusted_effective_date", "set_type"
    )


def enrichment_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment_silver_job(spark, data_dir).select(
        CLIENT_KEY, "eff_beg_dt", "est_household_income", "urbanicity", "adjusted_effective_date", "set_type"
    )


def responder_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return responder_silver_job(spark, data_dir).select(
        CLIENT_KEY, "purchase_period_begin_timestamp", "product_line", "target", "adjusted_effective_date", "set_type"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the silver jobs. The greedy one-to-one date match
# is unrolled into one step per period.

def greedy_match_sql(dates_sql: str, periods, name: str = "matches", prefix: str = "") -> str:
    """CTEs ending in ``{name}(period_start, snapshot_date)``; ``dates_sql``
    selects distinct non-NULL dates as column ``d``."""
    d, m = f"{prefix}d", f"{prefix}m"
    ctes = [f"{d}0 AS ({dates_sql})"]
    picks = []
    for i, p in enumerate(sorted(periods), start=1):
        lit = f"DATE '{p.isoformat()}'"
        ctes.append(
            f"{m}{i} AS (SELECT {lit} AS period_start, d AS snapshot_date FROM {d}{i - 1} "
            f"ORDER BY ABS(date_diff('day', {lit}, d)), d LIMIT 1)"
        )
        ctes.append(f"{d}{i} AS (SELECT d FROM {d}{i - 1} WHERE d NOT IN (SELECT snapshot_date FROM {m}{i}))")
        picks.append(f"SELECT * FROM {m}{i}")
    ctes.append(f"{name} AS (" + " UNION ALL ".join(picks) + ")")
    return ",\n".join(ctes)


def _set_type_sql(col: str = "m.period_start") -> str:
    test = ", ".join(f"DATE '{d.isoformat()}'" for d in DEFAULT_CALENDAR.test)
    return f"CASE WHEN {col} IN ({test}) THEN 'test' ELSE 'train' END"


_FIRST = f"DATE '{DEFAULT_CALENDAR.first_training_period.isoformat()}'"

MEMBER_SILVER_SQL = f"""
WITH src AS (SELECT * FROM member_snapshots WHERE EFF_BEG_DT >= {_FIRST}),
{greedy_match_sql("SELECT DISTINCT EFF_BEG_DT AS d FROM src WHERE EFF_BEG_DT IS NOT NULL", DEFAULT_CALENDAR.training_periods)}
SELECT trim(src.CIFIDNBR, ' ') AS cifidnbr, src.EFF_BEG_DT AS eff_beg_dt, src.SEGMENT AS segment, src.CUSTAGE AS custage,
  src.TOTPREM AS totprem, strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date, {_set_type_sql()} AS set_type
FROM src JOIN matches m ON src.EFF_BEG_DT = m.snapshot_date"""

ENRICHMENT_SILVER_SQL = f"""
WITH src AS (SELECT * FROM enrichment_snapshots WHERE EFF_BEG_DT >= {_FIRST}),
{greedy_match_sql("SELECT DISTINCT EFF_BEG_DT AS d FROM src WHERE EFF_BEG_DT IS NOT NULL", DEFAULT_CALENDAR.training_periods)}
SELECT trim(src.CLIENT_ID, ' ') AS cifidnbr, src.EFF_BEG_DT AS eff_beg_dt, src.EST_HOUSEHOLD_INCOME AS est_household_income,
  src.Urbanicity AS urbanicity, strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date, {_set_type_sql()} AS set_type
FROM src JOIN matches m ON src.EFF_BEG_DT = m.snapshot_date"""

RESPONDER_SILVER_SQL = f"""
WITH src AS (
  SELECT *, CAST(purchase_period_begin_timestamp AS DATE) AS pdate FROM responders
  WHERE CAST(purchase_period_begin_timestamp AS DATE) >= {_FIRST}
),
{greedy_match_sql("SELECT DISTINCT pdate AS d FROM src WHERE pdate IS NOT NULL", DEFAULT_CALENDAR.training_periods)}
SELECT trim(src.customer_id_number, ' ') AS cifidnbr, src.pdate AS purchase_period_begin_timestamp, src.product_line,
  src.Target AS target, strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date, {_set_type_sql()} AS set_type
FROM src JOIN matches m ON src.pdate = m.snapshot_date"""

SERVING_SILVER_SQL = f"""
WITH {greedy_match_sql("SELECT DISTINCT EFF_BEG_DT AS d FROM member_snapshots WHERE EFF_BEG_DT IS NOT NULL", DEFAULT_CALENDAR.serving, "mm", "mem_")},
{greedy_match_sql("SELECT DISTINCT EFF_BEG_DT AS d FROM enrichment_snapshots WHERE EFF_BEG_DT IS NOT NULL", DEFAULT_CALENDAR.serving, "em", "enr_")}
SELECT 'members' AS source, trim(s.CIFIDNBR, ' ') AS cifidnbr, s.EFF_BEG_DT AS eff_beg_dt,
  strftime(mm.period_start, '%Y-%m-%d') AS adjusted_effective_date, 'serving' AS set_type
FROM member_snapshots s JOIN mm ON s.EFF_BEG_DT = mm.snapshot_date
UNION ALL
SELECT 'enrichment', trim(e.CLIENT_ID, ' '), e.EFF_BEG_DT, strftime(em.period_start, '%Y-%m-%d'), 'serving'
FROM enrichment_snapshots e JOIN em ON e.EFF_BEG_DT = em.snapshot_date"""
