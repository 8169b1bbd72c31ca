"""Bronze table fed by keyed-upsert batches, stored merge-on-read.

Accepted batches are written as-is under ``{root}/batches/_seq=N`` and then
recorded in the commit log ``{root}/_commits``. The current table is the
merge of all committed batches: per key and column, the value from the latest
batch that holds the key and has the column. That equals applying the batches
one by one as upserts (matches updated, a batch NULL overwrites, new keys
inserted, new columns added, target-only columns kept), but costs one shuffle
however many batches there are. ``compact`` writes the merged table
partitioned by period.

``apply_all`` checks all pending batches in one aggregate (rows and repeated
keys per batch), writes the accepted ones in one partitioned write and logs
them in one commit entry, so a load either commits or leaves no trace: a
restart resumes at the first unapplied batch. A batch whose name is already
logged is skipped, so replaying it changes nothing. A batch that holds one key
twice is rejected whole and logged as rejected.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = (
    "seq int, batch string, status string, rows bigint, duplicate_keys bigint, "
    "columns array<string>, committed_at timestamp"
)


@dataclass
class BatchResult:
    batch: str
    status: str
    rows: int
    duplicate_keys: int


class BronzeTable:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    # -- commit log -----------------------------------------------------
    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _log(self) -> list:
        return sorted(self.commits().collect(), key=lambda r: r.seq)

    # -- applying ---------------------------------------------------------
    def apply(self, name: str, batch: DataFrame) -> BatchResult:
        return self.apply_all([(name, batch)])[0]

    def apply_all(self, batches: Iterable[tuple[str, DataFrame]]) -> list[BatchResult]:
        """Apply batches in the given order, skipping those already logged."""
        batches = list(batches)
        log = self._log()
        done = {r.batch: r for r in log}
        next_seq = max((r.seq for r in log), default=0) + 1
        pending: list[tuple[int, str, DataFrame]] = []
        planned: dict[str, int] = {}
        for name, df in batches:
            if name in done or name in planned:
                continue
            planned[name] = next_seq
            pending.append((next_seq, name, df))
            next_seq += 1
        stats: dict[int, tuple[int, int]] = {}
        if pending:
            tagged = None
            for seq, _, df in pending:
                part = df.withColumn("_seq", F.lit(seq))
                tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
            key_ok = None
            for k in self.keys:
                term = F.col(k).isNotNull()
                key_ok = term if key_ok is None else key_ok & term
            # one pass: rows per batch and keys held more than once (NULL keys never match)
            per_key = tagged.groupBy("_seq", *self.keys).agg(
                F.count(F.lit(1)).alias("_n"), F.first(key_ok).alias("_key_ok")
            )
            counts = per_key.groupBy("_seq").agg(
                F.sum("_n").alias("rows"), F.count_if((F.col("_n") > 1) & F.col("_key_ok")).alias("dups")
            )
            for r in counts.collect():
                stats[r["_seq"]] = (int(r.rows), int(r.dups))
            accepted = [seq for seq, _, _ in pending if stats.get(seq, (0, 0))[1] == 0]
            if accepted:
                (
                    tagged.where(F.col("_seq").isin(accepted))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("_seq")
                    .parquet(f"{self.root}/batches")
                )
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            entries = [
                (seq, name, "applied" if seq in accepted else "rejected", stats.get(seq, (0, 0))[0], stats.get(seq, (0, 0))[1], df.columns, now)
                for seq, name, df in pending
            ]
            self.spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                f"{self.root}/_commits/part-{pending[0][0]:06d}-{uuid.uuid4().hex[:8]}"
            )
        out = []
        for name, _ in batches:
            if name in done:
                r = done[name]
                out.append(BatchResult(name, "skipped", r.rows, r.duplicate_keys))
            elif name in planned and planned[name] is not None:
                seq = planned[name]
                rows, dups = stats.get(seq, (0, 0))
                out.append(BatchResult(name, "rejected" if dups else "applied", rows, dups))
                planned[name] = None
            else:
                out.append(BatchResult(name, "skipped", 0, 0))
        return out

    # -- reading ----------------------------------------------------------
    def current(self) -> DataFrame:
        """The merged table: one row per key (rows with a NULL key kept as they are)."""
        applied = [r for r in self._log() if r.status == "applied"]
        if not applied:
            raise ValueError(f"no batch has been applied to {self.root}")
        columns: list[str] = []
        for r in applied:
            for c in r.columns:
                if c not in columns:
                    columns.append(c)
        rows = self.spark.read.parquet(f"{self.root}/batches").where(F.col("_seq").isin([r.seq for r in applied]))
        key_ok = None
        for k in self.keys:
            term = F.col(k).isNotNull()
            key_ok = term if key_ok is None else key_ok & term
        values = [c for c in columns if c not in self.keys]

        def having(c: str):
            seqs = [r.seq for r in applied if c in r.columns]
            return F.when(F.col("_seq").isin(seqs), F.col("_seq"))

        merged = rows.where(key_ok).groupBy(*self.keys).agg(*[F.max_by(F.col(c), having(c)).alias(c) for c in values])
        orphans = rows.where(~key_ok).select(*columns)
        return merged.select(*columns).unionByName(orphans)

    def compact(self) -> DataFrame:
        """Write the merged table (partitioned by period) and return it read back."""
        path = f"{self.root}/current"
        current = self.current()
        writer = current.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        return self.spark.read.schema(current.schema).parquet(path)


def batch_order(files: DataFrame, file_col: str, time_col: str) -> list[str]:
    """Batch names in load order: by earliest load time, then by name."""
    rows = files.groupBy(file_col).agg(F.min(time_col).alias("_first")).collect()
    return [r[file_col] for r in sorted(rows, key=lambda r: (r["_first"] is None, r["_first"], r[file_col]))]


def period_guard(df: DataFrame, file_col: str = "source_file", period_col: str = "time_period", pattern: str = r"survey_wave(\d+)") -> DataFrame:
    """Per batch file: expected period from the file name, rows, and rows whose
    period differs from it (NULL counts as different). Every row is checked."""
    expected = F.regexp_extract(F.col(file_col), pattern, 1)
    tagged = df.withColumn("expected_period", F.when(expected != "", expected.cast("int")))
    mismatch = ~F.coalesce(F.col(period_col) == F.col("expected_period"), F.lit(False))
    return tagged.groupBy(file_col, "expected_period").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(mismatch).alias("mismatched")
    ).withColumn("passed", F.col("mismatched") == 0)
