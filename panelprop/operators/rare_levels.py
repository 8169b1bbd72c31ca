"""Lumping of rare category levels into ``Others``.

A level is rare when ``100 * rows / all rows < threshold`` (strict), with
NULL rows counted in the total. All columns are counted in one aggregate over
an unpivoted view. At most ``100 / threshold`` levels per column can be
frequent, so the fitted level lists have a proven size bound and travel to
the executors as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OTHERS = "Others"
DEFAULT_THRESHOLD_PCT = 5.0


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, level, rows) for every level, NULL included, in one pass."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns])
        ).alias("_kv")
    ).select("_kv.*")
    return long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


@dataclass
class RareLevelLumper:
    """Fitted frequent levels per column."""

    frequent: dict[str, list[str]]
    threshold_pct: float = DEFAULT_THRESHOLD_PCT

    @staticmethod
    def fit(df: DataFrame, columns: Sequence[str], threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> "RareLevelLumper":
        counts = level_counts(df, columns)
        total = F.sum("rows").over(Window.partitionBy("column_name"))
        frequent_rows = (
            counts.withColumn("_total", total)
            .where(F.col("level").isNotNull() & (F.lit(100.0) * F.col("rows") / F.col("_total") >= F.lit(threshold_pct)))
            .select("column_name", "level")
            .collect()
        )
        frequent: dict[str, list[str]] = {c: [] for c in columns}
        for r in frequent_rows:
            frequent[r.column_name].append(r.level)
        return RareLevelLumper({c: sorted(v) for c, v in frequent.items()}, threshold_pct)

    def lumped(self, column: str, source=None):
        c = F.col(source or column)
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            c.isin(self.frequent.get(column, [])), c
        ).otherwise(F.lit(OTHERS))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.lumped(c) for c in self.frequent})


def lump_rare_levels(df: DataFrame, columns: Sequence[str], threshold_pct: float = DEFAULT_THRESHOLD_PCT) -> DataFrame:
    """Fit on ``df`` and apply to the same rows."""
    return RareLevelLumper.fit(df, columns, threshold_pct).transform(df)
