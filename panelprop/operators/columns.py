"""Schema-level and row-level cleaning steps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from panelprop.functions.text import snake_name, sql_safe_name, trim_spaces


class ColumnCollisionError(ValueError):
    """Two columns would get the same name."""


def rename_plan(columns: Iterable[str], rule) -> list[tuple[int, str, str, bool]]:
    """(position, old, new, collision) for each column under a renaming rule."""
    cols = list(columns)
    new = [rule(c) for c in cols]
    counts: dict[str, int] = {}
    for n in new:
        key = n.lower()
        counts[key] = counts.get(key, 0) + 1
    return [(i + 1, o, n, counts[n.lower()] > 1) for i, (o, n) in enumerate(zip(cols, new))]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names and replace each run of non-word characters with ``_``.

    Raises ``ColumnCollisionError`` when two columns would share a name.
    """
    plan = rename_plan(df.columns, snake_name)
    clashes = sorted({n for _, _, n, c in plan if c})
    if clashes:
        raise ColumnCollisionError(f"normalised names collide: {clashes}")
    return df.toDF(*[n for _, _, n, _ in plan])


def sql_safe_column_names(df: DataFrame) -> DataFrame:
    """Replace characters outside ``[A-Za-z0-9_]`` in names; case is kept."""
    plan = rename_plan(df.columns, sql_safe_name)
    clashes = sorted({n for _, _, n, c in plan if c})
    if clashes:
        raise ColumnCollisionError(f"sql-safe names collide: {clashes}")
    return df.toDF(*[n for _, _, n, _ in plan])


def normalize_key(df: DataFrame, key: str = "cifidnbr", source: str | None = None) -> DataFrame:
    """Client id as a string without leading or trailing spaces (tabs stay)."""
    src = F.col(source if source else key)
    out = df.withColumn(key, trim_spaces(src.cast("string")))
    if source and source.lower() != key.lower():
        out = out.drop(source)
    return out


def utc_date(col: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def timestamp_to_date(df: DataFrame, col: str) -> DataFrame:
    """Drop the time of day, in UTC. A date column stays as it is."""
    return df if isinstance(df.schema[col].dataType, DateType) else df.withColumn(col, utc_date(col))


def filter_from_date(df: DataFrame, date_col: str, min_date: str | dt.date) -> DataFrame:
    """Keep rows with ``date_col >= min_date`` (inclusive; NULL drops).

    The comparison uses a typed date literal so the predicate reaches the
    Parquet scan. Raises ``TypeError`` unless the column is a date.
    """
    field = df.schema[date_col]
    if not isinstance(field.dataType, DateType):
        raise TypeError(f"{date_col} must be a date column, not {field.dataType.simpleString()}")
    if isinstance(min_date, str):
        min_date = dt.date.fromisoformat(min_date)
    return df.where(F.col(date_col) >= F.lit(min_date))


def recode(col: Column | str, mapping: Mapping) -> Column:
    """Dictionary lookup; unmapped values and NULL give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def recode_values(df: DataFrame, col: str, mapping: Mapping, new_col: str | None = None) -> DataFrame:
    """Map ``col`` through ``mapping`` in place, or into ``new_col``."""
    return df.withColumn(new_col or col, recode(col, mapping))


def sentinels_to_null(df: DataFrame, sentinels: Mapping[str, Iterable]) -> DataFrame:
    """Set the listed placeholder values of each column to NULL."""
    return df.withColumns(
        {c: F.when(~F.col(c).isin(list(vals)), F.col(c)) for c, vals in sentinels.items()}
    )


def _exempt(name: str, label: str | None) -> bool:
    return label is not None and name.lower() == label.lower()


def decimals_to_double(df: DataFrame, label: str | None = "target") -> DataFrame:
    """Cast every decimal column except the label (compared without case) to double."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name)
            if isinstance(f.dataType, DecimalType) and not _exempt(f.name, label)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def integers_to_double(df: DataFrame, label: str | None = "target") -> DataFrame:
    """Cast every 32-bit integer column except the label to double; long,
    short and byte columns stay."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name)
            if isinstance(f.dataType, IntegerType) and not _exempt(f.name, label)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def numeric_to_double(df: DataFrame, label: str | None = "target") -> DataFrame:
    """Both casts in one projection."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name)
            if isinstance(f.dataType, (DecimalType, IntegerType)) and not _exempt(f.name, label)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
