"""Columns computed from texts in Arrow batches, and small tables that meet texts."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelprop.llm.words import small_batches
from panelprop.session import run_folder


def add_columns(
    df: DataFrame, fields: str, prepare: Callable[[], Callable[[pa.RecordBatch], list]], text: str = "text", max_bytes: int = 4 << 20
) -> DataFrame:
    """Append the columns named in the DDL string ``fields``.

    ``prepare`` runs once in each task and returns the function that makes the
    new columns of a batch. Columns of ``df`` that bear a new column's name
    (in any case) are replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches):
        compute = prepare()
        for batch in small_batches(batches, text, max_bytes):
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + list(compute(batch)), names + new.names)

    return df.mapInArrow(run, StructType(kept + new.fields))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read back.

    Spark then knows their size: joined with texts they are broadcast if they
    are small, and the texts need no shuffle; otherwise both are shuffled."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
