"""Gold jobs: model-ready member tables for training and for serving."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators import quality as q
from panelprop.operators.columns import normalize_column_names, numeric_to_double, sentinels_to_null
from panelprop.operators.joins import hot_keys, skew_safe_join
from panelprop.operators.member_features import add_member_features
from panelprop.operators.periods import Calendar
from panelprop.operators.rare_levels import lump_rare_levels
from panelprop.plans import settings as s
from panelprop.plans.settings import DEFAULT_CALENDAR as _CAL
from panelprop.plans.silver import enrichment_silver, members_silver, responders_silver
from panelprop.plans.silver import greedy_match_sql as _greedy
from panelprop.session import run_folder
from panelprop.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

ENRICHMENT_FEATURES = ["est_household_income", "home_value", "num_children", "urbanicity", "net_worth_band"]

#: Columns as extracted that tell a client's snapshot rows apart.
SOURCE_COLUMNS = ["birthdte", "totprem", "propassets", "load_ts"]

GOLD_TRAINING_TYPES = [
    ("cifidnbr", "string"),
    ("age_cust", "double"),
    ("age_segment", "string"),
    ("segment", "string"),
    ("embrtyp", "string"),
    ("socsec_full_retire_age", "double"),
    ("pct_cvlprem_totprem", "double"),
    ("pct_cvlsa_totsa", "double"),
    ("hh_aua", "double"),
    ("hhaua", "double"),
    ("hh_own_wrap", "double"),
    ("yearsmember", "double"),
    ("mbr_yrs", "double"),
    ("tot_aum_per_yrmbr", "double"),
    ("est_household_income", "bigint"),
    ("home_value", "double"),
    ("num_children", "double"),
    ("urbanicity", "string"),
    ("net_worth_band", "string"),
    ("target", "int"),
    ("adjusted_effective_date", "string"),
    ("set_type", "string"),
]
GOLD_SERVING_TYPES = [t for t in GOLD_TRAINING_TYPES if t[0] not in ("target", "set_type")]


def gold_table(
    members: DataFrame,
    enrichment: DataFrame,
    responders: DataFrame | None = None,
    *,
    rare_threshold_pct: float = s.RARE_LEVEL_THRESHOLD_PCT,
) -> DataFrame:
    """Join aligned members, enrichment and (when training) labels into the gold table.

    Features are derived per member row; placeholder levels become NULL and
    rare segment levels become ``Others`` (counted on these rows). Labels and
    enrichment join on (client, period), so repeated right keys multiply rows.
    Training keeps rows with a label; they join first, which removes most rows. Ints and decimals
    other than the label become double.

    The placeholder client makes one join key very large; both joins salt
    such hot keys so no task receives all of their rows.
    """
    training = responders is not None
    keys = [s.CLIENT_KEY, s.PERIOD_COL]
    m = add_member_features(members)
    m = sentinels_to_null(m, s.SENTINELS)
    m = lump_rare_levels(m, s.RARE_LEVEL_COLUMNS, rare_threshold_pct)
    e = enrichment.select(*keys, *ENRICHMENT_FEATURES)
    hot = hot_keys(m, keys)
    if training:
        labels = responders.select(*keys, s.LABEL).where(F.col(s.LABEL).isNotNull())
        m = skew_safe_join(m, labels, keys, "inner", hot=hot, spread_by=SOURCE_COLUMNS)
    joined = skew_safe_join(m, e, keys, "left", hot=hot, spread_by=SOURCE_COLUMNS)
    if training:
        cols = [s.CLIENT_KEY, *s.GOLD_FEATURES, s.LABEL, s.PERIOD_COL, "set_type"]
    else:
        cols = [s.CLIENT_KEY, *s.GOLD_FEATURES, s.PERIOD_COL]
    out = normalize_column_names(joined.select(*cols))
    return numeric_to_double(out, label=s.LABEL)


def gold_expectations(training: bool = True) -> list[q.Expectation]:
    types = GOLD_TRAINING_TYPES if training else GOLD_SERVING_TYPES
    rules = [q.expect_type(c, t) for c, t in types]
    if training:
        rules.append(q.expect_not_null(s.LABEL))
        rules.append(q.expect_between(s.LABEL, 0, 1))
    rules += [
        q.expect_between("age_cust", 0, 99),
        q.expect_between("pct_cvlprem_totprem", 0, 1),
        q.expect_between("pct_cvlsa_totsa", 0, 1),
        q.expect_between("hhaua", 0, 1_000_000),
    ]
    if training:
        rules.append(q.expect_in_set("set_type", ["train", "test"]))
    return rules


def build_gold_training(spark: SparkSession, data_dir: str, calendar: Calendar = _CAL) -> DataFrame:
    calendar.require_valid(training=True)
    return gold_table(
        members_silver(read_table(spark, data_dir, "member_snapshots"), calendar),
        enrichment_silver(read_table(spark, data_dir, "enrichment_snapshots"), calendar),
        responders_silver(read_table(spark, data_dir, "responders"), calendar),
    )


def build_gold_serving(spark: SparkSession, data_dir: str, calendar: Calendar = _CAL) -> DataFrame:
    calendar.require_valid(training=False)
    return gold_table(
        members_silver(read_table(spark, data_dir, "member_snapshots"), calendar, training=False),
        enrichment_silver(read_table(spark, data_dir, "enrichment_snapshots"), calendar, training=False),
    )


def write_if_valid(df: DataFrame, report: DataFrame, path: str, partition_by=()) -> tuple[DataFrame, bool]:
    """Write the table only when every suite passes; return the table to use next."""
    ok = q.passes(report)
    if ok:
        return overwrite_table(df, path, partition_by), True
    log.warning("quality gate failed; %s not written: %s", path, q.gate(report))
    return df, False


def gold_training_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, calendar: Calendar = _CAL, known_outcomes: bool = False
) -> tuple[DataFrame, DataFrame, bool]:
    """Build the gold training table, run the gate, write it if the gate passes.

    With ``known_outcomes``, rows whose label is neither 0 nor 1 are left out first."""
    gold = build_gold_training(spark, data_dir, calendar)
    if known_outcomes:
        gold = gold.where(F.col(s.LABEL).isin(0, 1))
    base = out_dir or run_folder(spark, "gold_training")
    staged = overwrite_table(gold, f"{base}/_staged")
    report = q.validate(staged, gold_expectations(True))
    table, written = write_if_valid(staged, report, f"{base}/table")
    return table, report, written


def model_input(spark: SparkSession, data_dir: str, out_dir: str, calendar: Calendar = _CAL) -> DataFrame:
    """The gold rows that models are trained and tested on: those with a known
    outcome. Raises ``ValueError`` if they fail the quality gate."""
    gold, report, written = gold_training_job(spark, data_dir, out_dir, calendar, known_outcomes=True)
    if not written:
        raise ValueError(f"the gold training table failed its quality gate: {q.gate(report)}")
    return gold


def gold_serving_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, calendar: Calendar = _CAL
) -> tuple[DataFrame, DataFrame, bool]:
    gold = build_gold_serving(spark, data_dir, calendar)
    base = out_dir or run_folder(spark, "gold_serving")
    staged = overwrite_table(gold, f"{base}/_staged")
    report = q.validate(staged, gold_expectations(False))
    table, written = write_if_valid(staged, report, f"{base}/table")
    return table, report, written


def gold_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold training table (written only when its quality gate passes)."""
    return gold_training_job(spark, data_dir)[0]


def gold_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold_serving_job(spark, data_dir)[0]


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's report on the gold training table, one row per rule."""
    gold = build_gold_training(spark, data_dir)
    return q.validate(gold, gold_expectations(True))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the gold tables.


MEMBER_FEATURES_SQL = """
  LEAST(99, GREATEST(0, COALESCE(CUSTAGE, CASE WHEN EMBRTYP = 'JUV' THEN 10 ELSE 40 END))) AS age_cust,
  CASE WHEN year(BIRTHDTE) <= 1945 THEN 'F Seniors' WHEN year(BIRTHDTE) <= 1955 THEN 'E LeadBoomers'
       WHEN year(BIRTHDTE) <= 1964 THEN 'D TailBoomers' WHEN year(BIRTHDTE) <= 1974 THEN 'C GenX'
       WHEN year(BIRTHDTE) <= 1990 THEN 'B Millennial' WHEN year(BIRTHDTE) <= 2010 THEN 'A GenZ' ELSE 'UNKNOWN' END AS age_segment,
  CASE WHEN BIRTHDTE IS NULL THEN NULL WHEN year(BIRTHDTE) <= 1942 THEN 65.0 WHEN year(BIRTHDTE) <= 1954 THEN 66.0
       WHEN year(BIRTHDTE) = 1955 THEN 66.1667 WHEN year(BIRTHDTE) = 1956 THEN 66.3333 WHEN year(BIRTHDTE) = 1957 THEN 66.5
       WHEN year(BIRTHDTE) = 1958 THEN 66.6667 WHEN year(BIRTHDTE) = 1959 THEN 66.8333 ELSE 67.0 END AS socsec_full_retire_age,
  CASE WHEN TOTPREM IS NULL OR TOTPREM < 1 THEN 0.0
       WHEN TRADPREM IS NULL OR ULPREM IS NULL OR VULPREM IS NULL THEN 1.0
       ELSE LEAST(1.0, (TRADPREM::DOUBLE + ULPREM::DOUBLE + VULPREM::DOUBLE) / TOTPREM::DOUBLE) END AS pct_cvlprem_totprem,
  CASE WHEN TOTSA IS NULL OR TOTSA < 1 THEN 0.0
       ELSE LEAST(1.0, COALESCE(TRADSA::DOUBLE, COALESCE(ULSA::DOUBLE, 0) + COALESCE(VULSA::DOUBLE, 0)) / TOTSA::DOUBLE) END AS pct_cvlsa_totsa,
  CASE WHEN HHAUA IS NULL THEN NULL WHEN HHAUA > 0 THEN 1 ELSE 0 END AS hh_aua,
  COALESCE(LEAST(HHAUA, 1000000), 1000000) AS hhaua_capped,
  CASE WHEN COALESCE(HHWRAPOWN, 0) > 0 THEN 1 ELSE 0 END AS hh_own_wrap,
  LEAST(99, COALESCE(YEARSMEMBER, CASE WHEN YRSPURCH > 0 THEN YRSPURCH END, 25)) AS yearsmember_imputed,
  CASE WHEN MBRDT IS NULL THEN LEAST(99, COALESCE(YEARSMEMBER, CASE WHEN YRSPURCH > 0 THEN YRSPURCH END, 25))::DOUBLE
       ELSE GREATEST(0.0, date_diff('day', MBRDT, EFF_BEG_DT) / 365.25) END AS mbr_yrs,
  PROPASSETS::DOUBLE / GREATEST(0.5, LEAST(99, COALESCE(YEARSMEMBER, CASE WHEN YRSPURCH > 0 THEN YRSPURCH END, 25))) AS tot_aum_per_yrmbr"""

def _gold_sql(training: bool) -> str:
    first = f"DATE '{_CAL.first_training_period.isoformat()}'"
    periods = _CAL.training_periods if training else _CAL.serving
    where = f"WHERE EFF_BEG_DT >= {first}" if training else ""
    test = ", ".join(f"DATE '{d.isoformat()}'" for d in _CAL.test)
    set_type = f", CASE WHEN m.period_start IN ({test}) THEN 'test' ELSE 'train' END AS set_type" if training else ""
    parts = [
        f"ms AS (SELECT * FROM member_snapshots {where})",
        _greedy("SELECT DISTINCT EFF_BEG_DT AS d FROM ms WHERE EFF_BEG_DT IS NOT NULL", periods, "mmatch", "mem_"),
        f"es AS (SELECT * FROM enrichment_snapshots {where})",
        _greedy("SELECT DISTINCT EFF_BEG_DT AS d FROM es WHERE EFF_BEG_DT IS NOT NULL", periods, "ematch", "enr_"),
        f"""members AS (
  SELECT trim(ms.CIFIDNBR, ' ') AS cifidnbr, strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date,
    ms.EMBRTYP AS embrtyp, NULLIF(ms.SEGMENT, 'AGE UNKNOWN') AS seg0, {MEMBER_FEATURES_SQL} {set_type}
  FROM ms JOIN mmatch m ON ms.EFF_BEG_DT = m.snapshot_date
)""",
        """feat AS (SELECT *, NULLIF(age_segment, 'UNKNOWN') AS ageseg0 FROM members)""",
        """seg_share AS (SELECT seg0, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM feat) AS pct FROM feat GROUP BY seg0)""",
        """age_share AS (SELECT ageseg0, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM feat) AS pct FROM feat GROUP BY ageseg0)""",
        """lumped AS (
  SELECT feat.*,
    CASE WHEN feat.seg0 IS NULL THEN NULL WHEN s.pct < 5 THEN 'Others' ELSE feat.seg0 END AS segment_l,
    CASE WHEN feat.ageseg0 IS NULL THEN NULL WHEN a.pct < 5 THEN 'Others' ELSE feat.ageseg0 END AS age_segment_l
  FROM feat LEFT JOIN seg_share s ON feat.seg0 = s.seg0 LEFT JOIN age_share a ON feat.ageseg0 = a.ageseg0
)""",
        """enr AS (
  SELECT trim(es.CLIENT_ID, ' ') AS cifidnbr, strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date,
    es.EST_HOUSEHOLD_INCOME AS est_household_income, es.HOME_VALUE AS home_value, es.NUM_CHILDREN AS num_children,
    es.Urbanicity AS urbanicity, es.NET_WORTH_BAND AS net_worth_band
  FROM es JOIN ematch m ON es.EFF_BEG_DT = m.snapshot_date
)""",
    ]
    if training:
        parts += [
            f"rs AS (SELECT *, CAST(purchase_period_begin_timestamp AS DATE) AS pdate FROM responders WHERE CAST(purchase_period_begin_timestamp AS DATE) >= {first})",
            _greedy("SELECT DISTINCT pdate AS d FROM rs WHERE pdate IS NOT NULL", periods, "rmatch", "rsp_"),
            """lab AS (
  SELECT trim(rs.customer_id_number, ' ') AS cifidnbr, strftime(m.period_start, '%Y-%m-%d') AS adjusted_effective_date, rs.Target AS target
  FROM rs JOIN rmatch m ON rs.pdate = m.snapshot_date
)""",
        ]
    label_join = "LEFT JOIN lab ON lab.cifidnbr = l.cifidnbr AND lab.adjusted_effective_date = l.adjusted_effective_date" if training else ""
    label_cols = ", lab.target, l.adjusted_effective_date, l.set_type" if training else ", l.adjusted_effective_date"
    label_filter = "WHERE lab.target IS NOT NULL" if training else ""
    return "WITH " + ",\n".join(parts) + f"""
SELECT l.cifidnbr, l.age_cust::DOUBLE AS age_cust, l.age_segment_l AS age_segment, l.segment_l AS segment, l.embrtyp,
  l.socsec_full_retire_age::DOUBLE AS socsec_full_retire_age, l.pct_cvlprem_totprem, l.pct_cvlsa_totsa,
  l.hh_aua::DOUBLE AS hh_aua, l.hhaua_capped::DOUBLE AS hhaua, l.hh_own_wrap::DOUBLE AS hh_own_wrap,
  l.yearsmember_imputed::DOUBLE AS yearsmember, l.mbr_yrs, l.tot_aum_per_yrmbr,
  e.est_household_income, e.home_value, e.num_children::DOUBLE AS num_children, e.urbanicity, e.net_worth_band
  {label_cols}
FROM lumped l
LEFT JOIN enr e ON e.cifidnbr = l.cifidnbr AND e.adjusted_effective_date = l.adjusted_effective_date
{label_join}
{label_filter}"""


GOLD_TRAINING_TABLE_SQL = _gold_sql(True)
GOLD_SERVING_TABLE_SQL = _gold_sql(False)

GOLD_QUALITY_REPORT_SQL = f"""
WITH g AS ({GOLD_TRAINING_TABLE_SQL}),
c AS (
  SELECT
    SUM(CASE WHEN target IS NULL THEN 1 ELSE 0 END) AS target_null,
    SUM(CASE WHEN target NOT BETWEEN 0 AND 1 THEN 1 ELSE 0 END) AS target_range,
    SUM(CASE WHEN age_cust NOT BETWEEN 0 AND 99 THEN 1 ELSE 0 END) AS age_range,
    SUM(CASE WHEN pct_cvlprem_totprem NOT BETWEEN 0 AND 1 THEN 1 ELSE 0 END) AS prem_range,
    SUM(CASE WHEN pct_cvlsa_totsa NOT BETWEEN 0 AND 1 THEN 1 ELSE 0 END) AS sa_range,
    SUM(CASE WHEN hhaua NOT BETWEEN 0 AND 1000000 THEN 1 ELSE 0 END) AS hhaua_range,
    SUM(CASE WHEN set_type NOT IN ('train', 'test') THEN 1 ELSE 0 END) AS set_bad
  FROM g
),
rules AS (
  SELECT 'missingness_check' AS suite, 'target' AS column_name, 'not_be_null' AS rule, COALESCE(target_null, 0) AS n FROM c
  UNION ALL SELECT 'numerical_ranges', 'target', 'be_between', COALESCE(target_range, 0) FROM c
  UNION ALL SELECT 'numerical_ranges', 'age_cust', 'be_between', COALESCE(age_range, 0) FROM c
  UNION ALL SELECT 'numerical_ranges', 'pct_cvlprem_totprem', 'be_between', COALESCE(prem_range, 0) FROM c
  UNION ALL SELECT 'numerical_ranges', 'pct_cvlsa_totsa', 'be_between', COALESCE(sa_range, 0) FROM c
  UNION ALL SELECT 'numerical_ranges', 'hhaua', 'be_between', COALESCE(hhaua_range, 0) FROM c
  UNION ALL SELECT 'categorical_options', 'set_type', 'be_in_set', COALESCE(set_bad, 0) FROM c
  UNION ALL SELECT 'schema_check', column_name, 'be_of_type', 0 FROM (VALUES {", ".join(f"('{c}')" for c, _ in GOLD_TRAINING_TYPES)}) v(column_name)
)
SELECT suite, column_name, rule, CAST(n AS BIGINT) AS unexpected_count, n = 0 AS success,
  bool_and(n = 0) OVER (PARTITION BY suite) AS suite_success
FROM rules"""
