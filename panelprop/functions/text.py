"""Name and text normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_WORD = re.compile(r"\W+")
_NON_SQL = re.compile(r"[^A-Za-z0-9_]+")


def snake_name(name: str) -> str:
    """Lower-case a column name and turn each run of non-word characters
    (anything but a Unicode letter, digit or underscore) into one ``_``."""
    return _NON_WORD.sub("_", name.lower())


def sql_safe_name(name: str) -> str:
    """Replace each run of characters outside ``[A-Za-z0-9_]`` with ``_``; keep case."""
    return _NON_SQL.sub("_", name)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and other white space stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def clean_category(col: Column | str) -> Column:
    """Comparable category code: strip outer white space, replace each run of
    characters outside ``[A-Za-z0-9_]`` with ``_`` and lower-case. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(stripped, r"[^A-Za-z0-9_]+", "_"))
