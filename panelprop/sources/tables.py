"""Table scans and sinks over Parquet folders.

Tables live as ``{root}/{env}_{layer}/{name}``; a job replaces a table's data
and schema with ``overwrite_table``, optionally partitioned by period so later
readers prune partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold", "assets")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet`` (filters and projections are pushed down)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def layer_path(root: str, env: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{env}_{layer}/{name}"


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Replace the table at ``path`` (data and schema) and return it read back.

    Reading back cuts the lineage: later steps scan the written files instead
    of recomputing the plan.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = spark or df.sparkSession
    return spark.read.parquet(path)


def create_layer_namespaces(spark: SparkSession, env: str, location_root: str | None = None) -> list[str]:
    """Create one namespace per layer, named ``{env}_{layer}`` (the session
    catalog does not accept dotted names)."""
    names = []
    for layer in LAYERS:
        name = f"{env}_{layer}"
        location = f" LOCATION '{location_root.rstrip('/')}/{name}'" if location_root else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location}")
        names.append(name)
    return names


@dataclass(frozen=True)
class PartitionedTable:
    """A catalog table clustered by one column. Rows are written a partition at a
    time: those of other values of the column stay as they are."""

    spark: SparkSession
    name: str
    path: str
    by: str

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows with their values of the column."""
        rows = rows.select(*[c for c in rows.columns if c != self.by], self.by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.by).parquet(self.path)
        if not self.spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY (`{self.by}`) LOCATION '{self.path}'")
        self.spark.catalog.recoverPartitions(self.name)  # the catalog keeps a list of them

    def read(self) -> DataFrame:
        return self.spark.table(self.name)
