"""Continuous keyed upsert of rows arriving as a stream of files.

Each micro-batch is reduced to one row per key (largest ordering values) and
written under ``{table}/changes/batch_id=N``. The write for a batch id
replaces any earlier attempt, and the stream's checkpoint records which files
each batch id covered, so a restart after a failure replays the same batch
into the same folder: no duplicates and no loss.

The current table is merge-on-read: the latest compacted snapshot plus the
change folders after it, reduced once more per key. Ordering is by the rows'
own load time, never by arrival, so reloads that arrive late (even a year
late) still replace older rows; nothing is dropped for lateness and no
streaming state grows with the key count. ``compact`` folds the change
folders into a new snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from panelprop.sources.upsert import latest_per_key


class StreamingUpsertTable:
    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.prepare = prepare or (lambda df: df)

    # -- writing ---------------------------------------------------------
    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        reduced = latest_per_key(self.prepare(batch), self.keys, self.order)
        reduced.write.mode("overwrite").parquet(f"{self.table_dir}/changes/batch_id={batch_id}")

    def run(
        self,
        source_dir: str,
        schema: StructType,
        checkpoint_dir: str,
        max_files_per_trigger: int = 1,
        file_format: str = "parquet",
    ) -> None:
        """Process every file available now, then stop (restartable)."""
        stream = (
            self.spark.readStream.format(file_format)
            .schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(source_dir)
        )
        query = (
            stream.writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    # -- reading ----------------------------------------------------------
    def _snapshot(self) -> tuple[DataFrame | None, int]:
        try:
            snaps = self.spark.read.parquet(f"{self.table_dir}/snapshots")
        except AnalysisException:
            return None, -1
        upto = snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            return None, -1
        return snaps.where(F.col("upto") == F.lit(upto)).drop("upto"), upto

    def current(self) -> DataFrame:
        snap, upto = self._snapshot()
        try:
            changes = self.spark.read.parquet(f"{self.table_dir}/changes")
            changes = changes.where(F.col("batch_id") > F.lit(upto)).drop("batch_id")
        except AnalysisException:
            changes = None
        parts = [p for p in (snap, changes) if p is not None]
        if not parts:
            raise ValueError(f"nothing has been written to {self.table_dir}")
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return latest_per_key(rows, self.keys, self.order)

    def compact(self) -> DataFrame:
        """Fold the change folders into a new snapshot and return the table.

        Snapshots are kept per last folded batch id; readers take the newest."""
        changes = self.spark.read.parquet(f"{self.table_dir}/changes")
        upto = changes.agg(F.max("batch_id")).first()[0]
        self.current().write.mode("overwrite").parquet(f"{self.table_dir}/snapshots/upto={upto}")
        return self.current()


def member_keying(df: DataFrame) -> DataFrame:
    """Member extract rows keyed by trimmed client id and snapshot date."""
    from panelprop.functions.text import trim_spaces
    from panelprop.operators.columns import normalize_column_names

    out = normalize_column_names(df)
    return out.withColumn("cifidnbr", trim_spaces("cifidnbr"))


MEMBER_KEYS = ["cifidnbr", "eff_beg_dt"]
MEMBER_ORDER: list[str | Column] = ["load_ts", "totprem"]
SURVEY_KEYS = ["Id", "idhogar", "time_period"]
SURVEY_ORDER = ["loaded_at", "source_file"]
