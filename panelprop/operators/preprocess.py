"""Fitted preprocessing: median imputation, standardisation, category
cleaning, mode imputation and one-hot encoding into one feature array.

Fitting runs a handful of aggregates and brings back one number per numeric
column and the level list of each category column. Applying is a single
projection building an ``array<double>`` column inside whole-stage codegen.

Exact medians at scale: ``percentile_approx`` brackets the middle ranks
(its rank error is at most n / accuracy), the rows below the bracket are
counted, and the values inside it are ranked with bucketed running counts,
so no task ever holds all distinct values of a column.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprop.functions.text import clean_category
from panelprop.operators.ranking import prefix_sums

MEDIAN_ACCURACY = 100_000
#: Indicator columns of a feature matrix.
MAX_LEVELS = 10_000


def _num(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _long(df: DataFrame, cols: Sequence[str], value: callable) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("v")) for c in cols])
    return df.select(F.explode(items).alias("_kv")).select("_kv.*")


def _middle_shares(accuracy: int) -> list[float]:
    """Shares on both sides of the median, farther from it than an approximate rank can err."""
    return [max(0.0, 0.5 - 3.0 / accuracy), min(1.0, 0.5 + 3.0 / accuracy)]


def _bracket(n: int, near: Sequence[float], whole: Sequence[float], below: int, upto: int) -> tuple:
    """(n, below, lo, hi): a range that holds both middle ranks, and how many values lie below it."""
    return (n, below, *near) if below <= (n - 1) // 2 and upto > n // 2 else (n, 0, *whole)


def _medians_within(inside: DataFrame, brackets: dict) -> dict:
    """The median of each group from its values (column_name, v) inside the bracket."""
    if not brackets:
        return {}
    key = inside.schema["column_name"].dataType.simpleString()
    known = inside.sparkSession.createDataFrame([(k, *b) for k, b in brackets.items()], f"column_name {key}, n long, below long, lo double, hi double")
    counts = inside.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt")).join(F.broadcast(known), "column_name")
    place = F.when(F.col("hi") > F.col("lo"), (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))).otherwise(F.lit(0.0))
    ranked = prefix_sums(counts.withColumn("x", place), ["column_name"], "x", ["cnt"], tiebreak=["v"])
    at = lambda rank: F.min(F.when(F.col("below") + F.col("cum_cnt") > rank, F.col("v")))
    middle = ranked.groupBy("column_name").agg(at(F.floor((F.col("n") - 1) / 2)).alias("v1"), at(F.floor(F.col("n") / 2)).alias("v2"))
    return {r.column_name: (r.v1 + r.v2) / 2.0 for r in middle.collect()}


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = MEDIAN_ACCURACY) -> dict[str, float | None]:
    """Median of each column over non-NULL, non-NaN values, interpolating the
    two middle values for an even count. Only values near the medians become
    rows of their own."""
    medians: dict[str, float | None] = dict.fromkeys(cols)
    if not cols:
        return medians
    near = lambda x: F.percentile_approx(x, _middle_shares(accuracy), accuracy)
    ends = df.agg(*[F.struct(F.count(x), near(x), F.array(F.min(x), F.max(x))) for x in map(_num, cols)]).first()
    held = {c: end for c, end in zip(cols, ends) if end[0]}
    if not held:
        return medians
    sides = df.agg(*[F.struct(F.count_if(_num(c) < near[0]), F.count_if(_num(c) <= near[1])) for c, (_, near, _) in held.items()]).first()
    brackets = {c: _bracket(*end, *side) for (c, end), side in zip(held.items(), sides)}
    inside = lambda c: F.when(_num(c).between(*brackets[c][2:]), _num(c))
    return medians | _medians_within(_long(df, list(brackets), inside).where(F.col("v").isNotNull()), brackets)


def group_medians(long: DataFrame, group_col: str, value_col: str, accuracy: int = MEDIAN_ACCURACY) -> dict:
    """Exact median of ``value_col`` per group of a long table (NULL and NaN skipped)."""
    long = long.select(F.col(group_col).alias("column_name"), _num(value_col).alias("v")).where(F.col("v").isNotNull())
    near = F.percentile_approx("v", _middle_shares(accuracy), accuracy)
    ends = long.groupBy("column_name").agg(F.count("v").alias("n"), near.alias("near"), F.array(F.min("v"), F.max("v")).alias("whole")).collect()
    if not ends:
        return {}
    key = long.schema["column_name"].dataType.simpleString()
    ranges = lambda rows: F.broadcast(long.sparkSession.createDataFrame(rows, f"column_name {key}, lo double, hi double"))
    tagged = long.join(ranges([(r.column_name, *r.near) for r in ends]), "column_name").groupBy("column_name")
    sides = {r[0]: r[1:] for r in tagged.agg(F.count_if(F.col("v") < F.col("lo")), F.count_if(F.col("v") <= F.col("hi"))).collect()}
    brackets = {r.column_name: _bracket(*r[1:], *sides[r.column_name]) for r in ends}
    inside = long.join(ranges([(k, lo, hi) for k, (_, _, lo, hi) in brackets.items()]), "column_name").where("v between lo and hi")
    return _medians_within(inside.select("column_name", "v"), brackets)


def _level_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    long = _long(df, cols, lambda c: clean_category(c)).where(F.col("v").isNotNull())
    return long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))


def modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-NULL cleaned level of each column (smallest on ties)."""
    if not cols:
        return {}
    best = _level_counts(df, cols).groupBy("column_name").agg(F.min(F.struct(-F.col("cnt"), "v")).alias("b")).select("column_name", "b.v")
    return dict.fromkeys(cols) | dict(best.collect())


def category_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """The sorted cleaned levels of each column. More than MAX_LEVELS in all are
    an error: such a column is an identifier or free text, not a category."""
    levels: dict[str, list[str]] = {c: [] for c in cols}
    if not cols:
        return levels
    rows = _level_counts(df, cols).select("column_name", "v").limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"columns {list(cols)} have more than {MAX_LEVELS} levels; lump rare ones first")
    for column, level in rows:
        levels[column].append(level)
    return {c: sorted(v) for c, v in levels.items()}


@dataclass
class FeatureMatrixModel:
    """Fitted preprocessing; ``transform`` adds the feature array."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    def imputed(self, c: str) -> Column:
        med = self.medians.get(c)
        return F.coalesce(_num(c), F.lit(med).cast("double"))

    def scaled(self, c: str) -> Column:
        return (self.imputed(c) - F.lit(self.means[c])) / F.lit(self.stds[c])

    def category(self, c: str) -> Column:
        return F.coalesce(clean_category(c), F.lit(self.modes.get(c)).cast("string"))

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}={lvl}" for lvl in self.levels.get(c, [])]
        return names

    def indicators(self, c: str) -> Column:
        """An array with a 1 at the row's level."""
        levels = F.array(*[F.lit(x) for x in self.levels[c]])
        return F.transform(levels, lambda level: F.coalesce((level == self.category(c)).cast("double"), F.lit(0.0)))

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        scaled = F.array(*[self.scaled(c) for c in self.numeric]).cast("array<double>")
        return df.withColumn(out, F.concat(scaled, *[self.indicators(c) for c in self.categorical if self.levels.get(c)]))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureMatrixModel":
        return FeatureMatrixModel(**json.loads(text))


def fit_standardizer(df: DataFrame, cols: Sequence[str], medians: dict) -> tuple[dict, dict]:
    """Mean and population standard deviation of median-imputed values; a
    constant column uses 1."""
    if not cols:
        return {}, {}
    aggs = []
    for c in cols:
        x = F.coalesce(_num(c), F.lit(medians.get(c)).cast("double"))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    r = df.agg(*aggs).collect()[0]
    means = {c: float(r[f"m_{c}"]) if r[f"m_{c}"] is not None else 0.0 for c in cols}
    stds = {}
    for c in cols:
        sd = r[f"s_{c}"]
        stds[c] = float(sd) if sd is not None and sd > 0 else 1.0
    return means, stds


def fit_feature_matrix(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> FeatureMatrixModel:
    numeric, categorical = list(numeric), list(categorical)
    med = exact_medians(df, numeric)
    means, stds = fit_standardizer(df, numeric, med)
    return FeatureMatrixModel(numeric, categorical, med, means, stds, modes(df, categorical), category_levels(df, categorical))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Double and bigint columns in table order."""
    ex = {e.lower() for e in exclude}
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "bigint") and f.name.lower() not in ex]
