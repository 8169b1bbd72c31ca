"""Reproducible randomness that does not depend on partitioning.

``uniform(seed, purpose, *keys)`` hashes the seed, a purpose tag and the row's
key columns with MD5 and maps the first 32 bits to [0, 1). The same row always
draws the same number, whatever the partitioning or the executor count.

Exact repeats of a row cannot be told apart by content, so ``with_copy_index``
counts them with one aggregate (combined map-side, so a huge group of copies
costs no more than a small one) and re-expands each group in bounded chunks,
numbering the copies 0..n-1. Together with the content hash that number is a
key that is unique per row and independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL_TOKEN = "␀"


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit(_NULL_TOKEN)) for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def content_hash(cols: list[str]) -> Column:
    """Stable hash of a row's values (NULL-aware)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def expand_counts(df: DataFrame, count_col: str, index_col: str = "_copy", chunk: int = 65536) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the replicas.

    A first explode makes one row per chunk of at most ``chunk`` replicas; the
    chunks are spread over the cluster before the second explode, so one very
    large count never lands in a single task.
    """
    n = F.col(count_col).cast("long")
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long")))
    )
    spread = chunked.repartition("_chunk", *df.columns)
    start = F.col("_chunk") * chunk
    end = F.least(n, start + chunk) - 1
    return spread.withColumn(index_col, F.explode(F.sequence(start, end))).drop("_chunk", count_col)


def with_copy_index(df: DataFrame, key_col: str = "_row_key") -> DataFrame:
    """The same multiset of rows, each with a unique, partition-independent key."""
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    expanded = expand_counts(counted, "_copies")
    return expanded.withColumn(
        key_col, F.concat_ws("#", content_hash(cols), F.col("_copy").cast("string"))
    ).drop("_copy")


def with_row_ids(df: DataFrame, id_col: str = "vec_id") -> DataFrame:
    """The same rows with a 64-bit number each; repeated rows get different ones."""
    return with_copy_index(df, "_row_key").withColumn(id_col, F.xxhash64("_row_key")).drop("_row_key")
