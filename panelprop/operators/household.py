"""Survey person rows to household features.

Indicator groups collapse to codes, person ratios are computed per row, and
households are one ``groupBy(household, wave)`` aggregate. The head of each
household is picked inside that same aggregate with ``min_by``, so no extra
join or window is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One-hot groups collapsed to a code: position of the first flag equal to 1.
INDICATOR_GROUPS = {
    "inst": [f"instlevel{i}" for i in range(1, 10)],
    "elec": ["public", "planpri", "noelec", "coopele"],
    "wall_quality": ["epared1", "epared2", "epared3"],
}
TECH_FLAGS = ["mobilephone", "v18q", "computer", "television"]
# Squared, redundant household-size and electricity columns dropped from models.
PRUNED_COLUMNS = [
    "SQBescolari",
    "SQBage",
    "SQBhogar_total",
    "SQBedjefe",
    "SQBhogar_nin",
    "SQBovercrowding",
    "SQBdependency",
    "SQBmeaned",
    "agesq",
    "tamhog",
    "hogar_total",
    "r4t3",
    "noelec",
    "coopele",
    "public",
    "planpri",
]
# Poverty level codes and their names.
POVERTY_LEVELS = {1: "extreme", 2: "moderate", 3: "vulnerable", 4: "not vulnerable"}


def first_set_flag(flags: Sequence[str]) -> Column:
    """1-based position of the first flag equal to 1; NULL when none is."""
    pos = F.array_position(F.array(*[F.col(f) for f in flags]), 1)
    return F.when(pos > 0, pos.cast("int"))


def collapse_indicators(df: DataFrame, groups: Mapping[str, Sequence[str]] = INDICATOR_GROUPS) -> DataFrame:
    return df.withColumns({name: first_set_flag(flags) for name, flags in groups.items()})


def person_ratios(df: DataFrame) -> DataFrame:
    """Schooling and education level relative to age, and a technology count.

    Needs ``inst`` (see ``collapse_indicators``)."""
    age = F.col("age")
    safe = F.when(age != 0, age)
    tech = None
    for f in TECH_FLAGS:
        tech = F.col(f) if tech is None else tech + F.col(f)
    return df.withColumns(
        {
            "escolari_normalized_by_age": F.col("escolari").cast("double") / safe,
            "inst_normalized_by_age": F.col("inst").cast("double") / safe,
            "tech": tech.cast("int"),
        }
    )


def prune_column_groups(df: DataFrame, drop: Sequence[str] = PRUNED_COLUMNS) -> DataFrame:
    lower = {c.lower() for c in drop}
    return df.select(*[c for c in df.columns if c.lower() not in lower])


def poverty_label(col: str = "Target") -> Column:
    pairs = []
    for k, v in POVERTY_LEVELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), F.col(col))


def household_table(persons: DataFrame, household: str = "idhogar", wave: str = "time_period") -> DataFrame:
    """One row per household and wave: person aggregates plus the head's
    household columns and poverty level (head: parentesco1 = 1, else the
    lowest person id)."""
    p = person_ratios(collapse_indicators(persons, {"inst": INDICATOR_GROUPS["inst"]}))
    head_rank = F.struct(F.when(F.col("parentesco1") == 1, 0).otherwise(1), F.col("Id"))
    head_values = F.struct("hhsize", "rooms", "overcrowding", "Target")
    g = p.groupBy(household, wave).agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.max("escolari").alias("escolari_max"),
        F.min("escolari").alias("escolari_min"),
        F.sum("age").alias("age_sum"),
        F.stddev_samp("age").alias("age_std"),
        F.max("inst").alias("inst_max"),
        (F.max("inst") - F.min("inst")).alias("inst_range_"),
        F.mean("escolari_normalized_by_age").alias("escolari_normalized_by_age_mean"),
        F.sum("tech").alias("tech_sum"),
        F.min_by(head_values, head_rank).alias("_head"),
    )
    return g.select(
        household,
        wave,
        "n_persons",
        "escolari_max",
        "escolari_min",
        F.col("age_sum").cast("long").alias("age_sum"),
        "age_std",
        "inst_max",
        "inst_range_",
        F.col("_head.hhsize").alias("hhsize"),
        F.col("_head.rooms").alias("rooms"),
        F.col("_head.overcrowding").alias("overcrowding"),
        "escolari_normalized_by_age_mean",
        "tech_sum",
        poverty_label("_head.Target").alias("poverty_level"),
    )
