"""How scores, features, members and households change over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelprop.functions.text import clean_category, trim_spaces
from panelprop.operators import metrics as m
from panelprop.operators.household import poverty_label
from panelprop.operators.periods import Calendar
from panelprop.operators.ranking import join_on_keys, prefix_sums
from panelprop.plans import gold
from panelprop.plans.settings import CLIENT_KEY, DEFAULT_CALENDAR, PERIOD_COL
from panelprop.plans.silver import enrichment_silver, members_silver
from panelprop.session import run_folder
from panelprop.sources.tables import overwrite_table, read_table

VERSION = ["model_name", "model_version"]
#: Shares below this count as this much, so that empty bins have a logarithm.
LEAST_SHARE = 1e-4


def lift_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and lift per version and period, also by member segment, and
    their change against the version's pooled training periods."""
    members = read_table(spark, data_dir, "member_snapshots").groupBy(
        trim_spaces("CIFIDNBR").alias("cifidnbr"), F.col("EFF_BEG_DT").alias("snapshot_date"), F.col("LOAD_TS").alias("snapshot_loaded_at")
    ).agg(F.max(clean_category("SEGMENT")).alias("own"))
    scores = read_table(spark, data_dir, "score_history").where(F.col("responded").isin(0, 1) & F.col("score").isNotNull())
    rows = scores.join(members, ["cifidnbr", "snapshot_date", "snapshot_loaded_at"], "left")

    none, period = F.lit(None), F.col("period_start")
    part = lambda start, scope, segment: F.struct(start.cast("date").alias("period_start"), F.lit(scope).alias("scope"), segment.cast("string").alias("segment"))
    each = [part(period, "period", none), part(period, "segment", F.col("own"))]
    pooled = [part(none, "period", none), part(none, "segment", F.col("own"))]
    parts = F.when(F.col("period_role") == "train", F.array(*each, *pooled)).otherwise(F.array(*each))
    rows = rows.select(*VERSION, "period_role", F.col("score").alias("s"), F.col("responded").alias("y"), F.explode(parts).alias("part")).select("*", "part.*")

    groups = [*VERSION, "period_start", "period_role", "scope", "segment"]
    found = m.ranking_metrics(m.threshold_table(rows, groups), groups).withColumnRenamed("auprc_lift", "lift")
    base = found.where("period_start is null").select(*VERSION, "scope", "segment", F.col("roc_auc").alias("_auc"), F.col("lift").alias("_lift"))
    found = join_on_keys(found.where("period_start is not null"), base, [*VERSION, "scope", "segment"], "left")
    return found.select(
        *groups, "rows", F.col("positives").alias("responders"), "roc_auc", "lift",
        (F.col("roc_auc") - F.col("_auc")).alias("auc_change"), (F.col("lift") - F.col("_lift")).alias("lift_change"),
    )


def train_deciles(rows: DataFrame) -> dict[str, list[float]]:
    """For each feature of (feature, value): the distinct smallest values that a
    tenth, two tenths, ... of the values do not exceed."""
    counts = rows.where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    ends = counts.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    place = F.when(F.col("high") > F.col("low"), (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))).otherwise(0.0)
    placed = counts.join(F.broadcast(ends), "feature").select("feature", "value", "n", place.alias("place"))  # one row for each feature
    running = prefix_sums(placed, ["feature"], "place", ["n"], tiebreak=["value"], with_totals=True)
    edges = [F.min(F.when(F.col("cum_n") * 10 >= F.col("tot_n") * k, F.col("value"))) for k in range(1, 10)]
    return {r[0]: sorted(set(r[1])) for r in running.groupBy("feature").agg(F.array(*edges)).collect()}


def stability_index(train: DataFrame, serving: DataFrame, features: list[str]) -> DataFrame:
    """Population stability index of each feature: (feature, bins, psi).

    Numbers are binned at the deciles of the training rows, texts by value;
    missing values are a bin of their own. Null if either side has no rows.
    """
    numeric = [c for c in features if isinstance(train.schema[c].dataType, NumericType)]
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    values = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), number(c).alias("value")) for c in numeric])).alias("v")).select("v.*")
    edges = train_deciles(values)

    def binned(c: str):
        if c not in numeric:
            return F.concat(F.lit("="), F.col(c))
        above = sum((F.when(number(c) > e, 1).otherwise(0) for e in edges.get(c, [])), F.lit(0))
        return F.when(number(c).isNotNull(), above.cast("string"))

    def long(df: DataFrame, side: int) -> DataFrame:
        bins = F.array(*[F.struct(F.lit(c).alias("feature"), binned(c).alias("bin")) for c in features])
        return df.select(F.explode(bins).alias("b")).select("b.*", F.lit(side).alias("side"))

    counts = long(train, 0).unionByName(long(serving, 1)).groupBy("feature", "bin").agg(F.count_if(F.col("side") == 0).alias("t"), F.count_if(F.col("side") == 1).alias("s"))
    n_train, n_serving = train.count(), serving.count()
    if not n_train or not n_serving:
        return counts.groupBy("feature").agg(F.count(F.lit(1)).alias("bins"), F.lit(None).cast("double").alias("psi"))
    t, s = (F.greatest(F.col(c) / n, F.lit(LEAST_SHARE)) for c, n in (("t", n_train), ("s", n_serving)))
    return counts.groupBy("feature").agg(F.count(F.lit(1)).alias("bins"), F.sum((s - t) * F.log(s / t)).alias("psi"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has shifted from the training to the serving table."""
    folder = run_folder(spark, "feature_drift")
    train = overwrite_table(gold.build_gold_training(spark, data_dir).where("set_type = 'train'"), f"{folder}/train")
    serving = overwrite_table(gold.build_gold_serving(spark, data_dir), f"{folder}/serving")
    return stability_index(train, serving, [c for c in serving.columns if c not in (CLIENT_KEY, PERIOD_COL)])


def feature_drift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has shifted from each half-year to the next.

    All periods of the calendar are built as one table without labels, so rare
    levels are the same in all of them."""
    dates = DEFAULT_CALENDAR.all_periods
    calendar = Calendar.of(train=dates[:-1], test=dates[-1:])
    built = gold.gold_table(
        members_silver(read_table(spark, data_dir, "member_snapshots"), calendar),
        enrichment_silver(read_table(spark, data_dir, "enrichment_snapshots"), calendar),
    )
    rows = overwrite_table(built, run_folder(spark, "feature_drift_by_period"), [PERIOD_COL])
    features = [c for c in built.columns if c not in (CLIENT_KEY, PERIOD_COL)]
    names = spark.createDataFrame([(c,) for c in features], "feature string")
    found = []
    for before, now in zip(dates, dates[1:]):
        one = lambda day: rows.where(F.col(PERIOD_COL).cast("string") == day.isoformat())
        index = names.join(stability_index(one(before), one(now), features), "feature", "left")
        period = [F.lit(before.isoformat()).alias("previous_period"), F.lit(now.isoformat()).alias(PERIOD_COL)]
        found.append(index.select(*period, "feature", F.coalesce("bins", F.lit(0)).alias("bins"), "psi"))
    return reduce(DataFrame.unionByName, found)


def member_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's stretches of equal segment and type, with validity dates."""
    state = F.struct("LOAD_TS", clean_category("SEGMENT").alias("segment"), F.col("EMBRTYP").alias("embrtyp"))
    days = read_table(spark, data_dir, "member_snapshots").groupBy(trim_spaces("CIFIDNBR").alias("cifidnbr"), F.col("EFF_BEG_DT").alias("day")).agg(F.max(state).alias("v"))
    in_time = Window.partitionBy("cifidnbr").orderBy("day")  # one row for each client and date
    same = F.lag("day").over(in_time).isNotNull()
    for c in ("v.segment", "v.embrtyp"):
        same &= F.lag(c).over(in_time).eqNullSafe(F.col(c))
    stretches = days.withColumn("starts", (~same).cast("int")).withColumn("stretch", F.sum("starts").over(in_time))
    found = stretches.groupBy("cifidnbr", "stretch").agg(
        F.min("day").alias("valid_from"), F.first("v.segment").alias("segment"), F.first("v.embrtyp").alias("embrtyp"), F.count(F.lit(1)).alias("snapshots")
    )
    until = F.lead("valid_from").over(Window.partitionBy("cifidnbr").orderBy("valid_from"))
    return found.select("cifidnbr", "valid_from", until.alias("valid_to"), "segment", "embrtyp", "snapshots")


def poverty_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves of households between poverty levels from one wave to their next."""
    latest = F.struct("loaded_at", "source_file", "parentesco1", "Target")
    persons = read_table(spark, data_dir, "survey_responses").groupBy("Id", "idhogar", "time_period").agg(F.max(latest).alias("v"))
    head = F.struct(F.when(F.col("v.parentesco1") == 1, 0).otherwise(1).alias("rank"), "Id", F.col("v.Target").alias("target"))
    homes = persons.groupBy("idhogar", "time_period").agg(F.min(head).alias("h")).select("idhogar", "time_period", poverty_label("h.target").alias("level"))
    waves = Window.partitionBy("idhogar").orderBy("time_period")
    moves = homes.where("level is not null").select(
        "time_period", F.lead("time_period").over(waves).alias("next_period"), "level", F.lead("level").over(waves).alias("next_level")
    ).where("next_period is not null")
    counts = moves.groupBy("time_period", "next_period", "level", "next_level").agg(F.count(F.lit(1)).alias("households"))
    same_start = Window.partitionBy("time_period", "next_period", "level")
    return counts.withColumn("share", F.col("households") / F.sum("households").over(same_start))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables as views under their names).

POVERTY_MOBILITY_SQL = """
WITH p AS (
  SELECT * FROM survey_responses
  QUALIFY ROW_NUMBER() OVER (PARTITION BY Id, idhogar, time_period ORDER BY loaded_at DESC, source_file DESC) = 1
),
h AS (
  SELECT idhogar, time_period,
    CASE Target WHEN 1 THEN 'extreme' WHEN 2 THEN 'moderate' WHEN 3 THEN 'vulnerable' WHEN 4 THEN 'not vulnerable' END AS level
  FROM p QUALIFY ROW_NUMBER() OVER (PARTITION BY idhogar, time_period ORDER BY CASE WHEN parentesco1 = 1 THEN 0 ELSE 1 END, Id) = 1
),
m AS (
  SELECT time_period, level, LEAD(time_period) OVER w AS next_period, LEAD(level) OVER w AS next_level
  FROM h WHERE level IS NOT NULL WINDOW w AS (PARTITION BY idhogar ORDER BY time_period)
)
SELECT *, households / SUM(households) OVER (PARTITION BY time_period, next_period, level) AS share
FROM (
  SELECT time_period, next_period, level, next_level, COUNT(*) AS households
  FROM m WHERE next_period IS NOT NULL GROUP BY ALL
)"""
