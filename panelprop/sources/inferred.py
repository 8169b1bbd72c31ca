"""Batch files without a schema: types found from the values, table types that widen.

Files are read as text. The type of a column in a file is the narrowest that
fits all its values; the table's type is the widest so far. Rows are kept as
text until the table is written with its final types, so a column that turns
out to be text holds every value as it stood in its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprop.sources.tables import overwrite_table

#: From the narrowest to the widest; each can hold the values of those before.
TYPES = ("INT", "BIGINT", "DOUBLE", "STRING")
_WHOLE = r"^-?(0|[1-9][0-9]*)$"
_DECIMAL = r"^(-?((0|[1-9][0-9]*)\.[0-9]*|\.[0-9]+|(0|[1-9][0-9]*)(?=[eE]))([eE]-?[0-9]+)?|NaN|-?Infinity)$"


def _width(value: Column) -> Column:
    """The place in TYPES of the narrowest type that fits a text. Null and empty: null."""
    whole = value.rlike(_WHOLE)
    return (
        F.when(value == "", None)
        .when(whole & value.try_cast("int").isNotNull(), 0)
        .when(whole & value.try_cast("bigint").isNotNull(), 1)
        .when(value.rlike(_DECIMAL), 2)
        .when(value.isNotNull(), 3)
    )


def infer_types(rows: DataFrame, files: Sequence[str], file: str = "file") -> DataFrame:
    """(file, column_name, batch_type, table_type) for text columns.

    ``files`` lists the values of the column ``file`` in the order in which they
    are loaded. Types are NULL where no value was seen yet. Numbers with a plus
    sign, outer white space or a needless leading zero are text, as they would
    not come back as written.
    """
    columns = [c for c in rows.columns if c != file]
    values = rows.unpivot([file], columns, "column_name", "value")
    found = values.groupBy(file, "column_name").agg(F.max(_width(F.col("value"))).alias("width"))
    order = rows.sparkSession.createDataFrame([(name, k) for k, name in enumerate(files)], f"`{file}` string, place int")
    so_far = F.max("width").over(Window.partitionBy("column_name").orderBy("place"))  # a row for each file
    name = lambda width: F.get(F.array(*[F.lit(t) for t in TYPES]), width)
    return found.join(order, file).select(file, "column_name", name(F.col("width")).alias("batch_type"), name(so_far).alias("table_type"))


def write_typed(rows: DataFrame, types: DataFrame, path: str, file: str = "file") -> DataFrame:
    """Write all rows with the widest type that each column has in ``types``;
    columns without values become text."""
    widest = F.max(F.array_position(F.array(*[F.lit(t) for t in TYPES]), F.col("table_type")))
    final = dict(types.groupBy("column_name").agg(widest).collect())  # one row for each column
    typed = [F.when(F.col(c) != "", F.col(c)).cast(TYPES[(final.get(c) or len(TYPES)) - 1]).alias(c) for c in rows.columns if c != file]
    return overwrite_table(rows.select(file, *typed), path)
