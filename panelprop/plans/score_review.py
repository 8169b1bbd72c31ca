"""Later looks at written scores: promotions against outcomes, and scores whose
member data was corrected since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.functions.text import trim_spaces
from panelprop.operators import metrics as m
from panelprop.sources.tables import read_table


def champions_at(events: DataFrame, periods: DataFrame) -> DataFrame:
    """The champion of each (model_name, period_start) at midnight UTC of that day.

    A version holds the alias if its latest event by then set it (a removal at
    the same time wins); of several holders the highest version counts.
    """
    start = F.to_timestamp(F.concat(F.col("period_start").cast("string"), F.lit("T00:00:00Z")))
    known = periods.join(events.where("alias = 'Champion'"), "model_name").where(F.col("event_time") <= start)
    last = known.groupBy("model_name", "period_start", "version").agg(F.max_by("action", F.struct("event_time", F.col("action") != "set")).alias("last"))
    return last.where("last = 'set'").groupBy("model_name", "period_start").agg(F.max("version").alias("champion_version"))


def promotion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each half-year's champion against every other version, by the outcomes
    that came in for clients that both scored; periods a version was trained on
    do not count for it."""
    client = ["model_name", "period_start", "cifidnbr"]
    counted = read_table(spark, data_dir, "score_history").where(
        F.col("responded").isin(0, 1) & F.col("score").isNotNull() & (F.col("period_role") != "train")
    )
    latest = counted.groupBy(*client, "model_version").agg(F.max(F.struct("score_id", "score", "responded")).alias("v"))
    # A client has one entry for each registered version at most.
    scored = latest.groupBy(*client).agg(F.collect_list(F.struct("model_version", "v.score", "v.responded")).alias("versions"))
    champions = champions_at(read_table(spark, data_dir, "alias_events"), counted.select("model_name", "period_start").distinct())
    is_champion = lambda v: v["model_version"] == F.col("champion_version")
    pairs = scored.join(champions, ["model_name", "period_start"]).select(
        "model_name", "period_start", "champion_version",
        F.explode(F.filter("versions", is_champion)).alias("own"), F.filter("versions", lambda v: ~is_champion(v)).alias("rivals"),
    ).select("*", F.explode("rivals").alias("rival"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}.score").alias("s")) for side in ("own", "rival")])
    rows = pairs.select(
        "model_name", "period_start", "champion_version", F.col("rival.model_version").alias("rival_version"), F.col("own.responded").alias("y"), F.explode(sides).alias("x")
    ).select("*", "x.*")
    key = ["model_name", "period_start", "champion_version", "rival_version"]
    found = m.ranking_metrics(m.threshold_table(rows, [*key, "side"]), [*key, "side"])
    auc = lambda side: F.max(F.when(F.col("side") == side, F.col("roc_auc")))
    return found.groupBy(*key).agg(
        F.max("rows").alias("clients"), F.max("positives").alias("responders"), auc("own").alias("champion_auc"), auc("rival").alias("rival_auc")
    )


def outdated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores whose member rows were loaded again later with other values, and
    the columns in which the latest load differs.

    Only clients and dates with several loads are compared. Values are compared
    one by one, so any number of rows may share a client and date.
    """
    raw = read_table(spark, data_dir, "member_snapshots")
    compared = sorted(c for c in raw.columns if c not in ("CIFIDNBR", "EFF_BEG_DT", "LOAD_TS"))
    place = ["client", "snapshot_date"]
    members = raw.select(trim_spaces("CIFIDNBR").alias("client"), F.col("EFF_BEG_DT").alias("snapshot_date"), F.col("LOAD_TS").alias("loaded"), *compared)
    loads = members.groupBy(*place).agg(F.min("loaded").alias("first"), F.max("loaded").alias("latest_loaded_at")).where("latest_loaded_at > first").drop("first")
    scores = read_table(spark, data_dir, "score_history").select(
        "score_id", "cifidnbr", "model_name", "model_version", "snapshot_date", "snapshot_loaded_at", trim_spaces("cifidnbr").alias("client")
    )
    stale = scores.select(*place, "snapshot_loaded_at").distinct().join(loads, place).where("snapshot_loaded_at < latest_loaded_at")
    rows = members.join(stale, place).where("loaded in (snapshot_loaded_at, latest_loaded_at)")
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in compared])
    scored = F.col("loaded") == F.col("snapshot_loaded_at")
    load = [*place, "snapshot_loaded_at", "latest_loaded_at"]
    sides = rows.select(*load, scored.alias("scored"), F.explode(values).alias("v")).groupBy(*load, "v").agg(F.max("scored").alias("before"), F.max(~F.col("scored")).alias("after"))
    changes = sides.groupBy(*load).agg(
        F.max("before").alias("known"), F.array_sort(F.collect_set(F.when(F.col("before") != F.col("after"), F.col("v.column")))).alias("changed_columns")
    ).where(F.col("known") & (F.size("changed_columns") > 0))
    return scores.join(changes, [*place, "snapshot_loaded_at"]).select(
        "score_id", "cifidnbr", "model_name", "model_version", "snapshot_date", "snapshot_loaded_at", "latest_loaded_at", "changed_columns"
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names).

PROMOTION_REVIEW_SQL = """
WITH s AS (
  SELECT * FROM score_history WHERE responded IN (0, 1) AND score IS NOT NULL AND period_role <> 'train'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_name, model_version, cifidnbr, period_start ORDER BY score_id DESC) = 1
),
e AS (
  SELECT p.model_name, p.period_start, version, action
  FROM (SELECT DISTINCT model_name, period_start FROM s) p JOIN alias_events a
    ON a.model_name = p.model_name AND alias = 'Champion' AND event_time <= CAST(period_start AS TIMESTAMP)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY p.model_name, p.period_start, version ORDER BY event_time DESC, action) = 1
),
c AS (SELECT model_name, period_start, MAX(version) AS champion_version FROM e WHERE action = 'set' GROUP BY ALL),
j AS (
  SELECT c.*, r.model_version AS rival_version, o.responded AS y, o.score AS own, r.score AS rival
  FROM c JOIN s o ON o.model_name = c.model_name AND o.period_start = c.period_start AND o.model_version = c.champion_version
  JOIN s r ON r.model_name = c.model_name AND r.period_start = c.period_start AND r.cifidnbr = o.cifidnbr AND r.model_version <> c.champion_version
),
k AS (
  SELECT *, RANK() OVER (w ORDER BY own) + (COUNT(*) OVER (PARTITION BY model_name, period_start, rival_version, own) - 1) / 2.0 AS own_rank,
    RANK() OVER (w ORDER BY rival) + (COUNT(*) OVER (PARTITION BY model_name, period_start, rival_version, rival) - 1) / 2.0 AS rival_rank
  FROM j WINDOW w AS (PARTITION BY model_name, period_start, rival_version)
),
g AS (
  SELECT model_name, period_start, champion_version, rival_version, COUNT(*) AS clients, CAST(SUM(y) AS BIGINT) AS responders,
    SUM(own_rank * y) AS own_sum, SUM(rival_rank * y) AS rival_sum
  FROM k GROUP BY ALL
)
SELECT model_name, period_start, champion_version, rival_version, clients, responders,
  CASE WHEN responders BETWEEN 1 AND clients - 1 THEN (own_sum - responders * (responders + 1) / 2.0) / (responders * (clients - responders)) END AS champion_auc,
  CASE WHEN responders BETWEEN 1 AND clients - 1 THEN (rival_sum - responders * (responders + 1) / 2.0) / (responders * (clients - responders)) END AS rival_auc
FROM g"""

_COMPARED = (
    "BIRTHDTE CUSTAGE EMBRTYP HHAUA HHWRAPOWN MBRDT PROPASSETS SEGMENT TOTPREM TOTSA TRADPREM TRADSA ULPREM ULSA VULPREM VULSA YEARSMEMBER YRSPURCH"
).split()
_SETS = ", ".join(f"list_sort(list(DISTINCT COALESCE('=' || CAST({c} AS VARCHAR), ''))) AS {c}" for c in _COMPARED)
_CHANGED = ", ".join(f"CASE WHEN a.{c} <> b.{c} THEN '{c}' END" for c in _COMPARED)

OUTDATED_SCORES_SQL = f"""
WITH loads AS (SELECT TRIM(CIFIDNBR, ' ') AS client, EFF_BEG_DT AS day, LOAD_TS AS loaded, {_SETS} FROM member_snapshots GROUP BY ALL),
latest AS (SELECT * FROM loads QUALIFY ROW_NUMBER() OVER (PARTITION BY client, day ORDER BY loaded DESC) = 1),
found AS (
  SELECT s.score_id, s.cifidnbr, s.model_name, s.model_version, s.snapshot_date, s.snapshot_loaded_at, b.loaded AS latest_loaded_at,
    [x FOR x IN [{_CHANGED}] IF x IS NOT NULL] AS changed_columns
  FROM score_history s JOIN loads a ON a.client = TRIM(s.cifidnbr, ' ') AND a.day = s.snapshot_date AND a.loaded = s.snapshot_loaded_at
  JOIN latest b ON b.client = a.client AND b.day = a.day AND b.loaded > a.loaded
)
SELECT * FROM found WHERE len(changed_columns) > 0"""
