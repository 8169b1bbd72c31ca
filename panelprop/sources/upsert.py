"""Keyed upserts on Parquet tables.

``latest_per_key`` keeps one row per key by the largest ordering struct. It
is one aggregate of ``max(struct(order..., row))``, combined map-side, so a
key holding a third of all rows costs a partial aggregate per task rather
than a single huge group. Applying it again to its own output, or to the
output plus rows already applied, returns the same table, so reruns are
idempotent.

``keyed_upsert`` is the general merge: matching rows are updated (a batch
NULL overwrites), new keys are inserted, batch-only columns are added (NULL
in untouched rows) and target-only columns keep their values. NULL keys
never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch holds one key more than once."""


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    ``order`` compares lexicographically; NULL sorts lowest. The remaining
    columns break any tie, so the result does not depend on row order.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(*df.columns)


def duplicate_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (all non-NULL) that appear more than once in a batch."""
    k = list(keys)
    nonnull = None
    for c in k:
        term = F.col(c).isNotNull()
        nonnull = term if nonnull is None else nonnull & term
    return batch.where(nonnull).groupBy(*k).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def keyed_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys`` with schema growth.

    A full outer join marks which side holds each key; each column is taken
    from the batch when the key is in the batch and the batch has that
    column, otherwise from the target. Rows with a NULL key never match and
    are carried over from both sides.
    """
    keys = list(keys)
    tcols, bcols = target.columns, batch.columns
    tl = {c.lower() for c in tcols}
    out_cols = tcols + [c for c in bcols if c.lower() not in tl]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in tcols], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in bcols], F.lit(True).alias("_in_b"))
    cond = None
    for k in keys:
        term = F.col(f"t_{k}") == F.col(f"b_{k}")
        cond = term if cond is None else cond & term
    j = t.join(b, cond, "full_outer")
    bl = {c.lower(): c for c in bcols}
    tlc = {c.lower(): c for c in tcols}
    sel = []
    for c in out_cols:
        in_b = c.lower() in bl
        in_t = c.lower() in tlc
        if in_b and in_t:
            sel.append(F.when(F.col("_in_b"), F.col(f"b_{bl[c.lower()]}")).otherwise(F.col(f"t_{tlc[c.lower()]}")).alias(c))
        elif in_b:
            sel.append(F.col(f"b_{bl[c.lower()]}").alias(c))
        else:
            sel.append(F.col(f"t_{tlc[c.lower()]}").alias(c))
    return j.select(*sel)
