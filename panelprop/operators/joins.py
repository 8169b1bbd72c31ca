"""Equi-joins that stay balanced when one key holds a large share of rows.

Hot keys are those with at least ``hot_share`` of the left rows, whatever the
size of the table, so there are at most ``1 / hot_share`` of them; one sketch
aggregate finds them. Left rows of a hot key are spread over ``salts`` buckets
by a hash of the row, and the right rows of that key are copied into every
bucket, so each left row still meets each matching right row exactly once and
the result equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float = HOT_SHARE) -> list[int]:
    """Hashes (``xxhash64``) of the keys that hold at least ``hot_share`` of the rows."""
    most = int(1 / hot_share)
    top = F.expr(f"approx_top_k(key, {most}, {100 * most})")
    total, found = df.select(F.xxhash64(*keys).alias("key")).agg(F.count("key"), top).first()
    return sorted(item["item"] for item in found or () if item["count"] >= hot_share * total)


def skew_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left", salts: int = SALTS, hot: list[int] | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``left.join(right, keys, how)`` for ``how`` in inner / left, with hot
    keys salted. Without hot keys it is the plain join.

    ``spread_by`` names the left columns that spread a hot key's rows (all by
    default); source columns are cheaper than derived ones, which would be
    computed once more for the hash."""
    keys = list(keys)
    if how not in ("inner", "left"):
        raise ValueError("skew_safe_join supports inner and left joins")
    hot = hot_keys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, keys, how)
    is_hot = F.xxhash64(*[F.col(k).cast(left.schema[k].dataType) for k in keys]).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    spread = left.withColumn("_salt", F.when(is_hot, F.pmod(row_hash, F.lit(salts))).otherwise(0).cast("int"))
    copied = right.withColumn("_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    return spread.join(copied, [*keys, "_salt"], how).drop("_salt")
