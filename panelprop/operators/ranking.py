"""Running totals and ranks within groups without single-task windows.

A window partitioned only by a label or a model version puts every row of
that group into one task. Instead, rows are cut into value-range buckets;
each bucket is ranked by its own small window, and the exclusive totals of
the earlier buckets (a table of groups x buckets rows) are added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 2048


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys may be NULL)."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _bucket(order_col: str, lo: float, hi: float, buckets: int, descending: bool):
    scaled = F.floor((F.col(order_col).cast("double") - F.lit(lo)) / F.lit(hi - lo) * F.lit(buckets))
    b = F.least(F.lit(buckets - 1), F.greatest(F.lit(0), scaled)).cast("int")
    return (F.lit(buckets - 1) - b) if descending else b


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    value_range: tuple[float, float] = (0.0, 1.0),
    buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
    with_totals: bool = False,
) -> DataFrame:
    """Add inclusive running sums ``cum_<v>`` of ``value_cols`` within each group
    (and, with ``with_totals``, the group totals ``tot_<v>`` taken from the
    small bucket table rather than another pass over the rows).

    Rows are ordered by ``order_col`` (ascending unless ``descending``) and
    then by ``tiebreak`` ascending. ``order_col`` should lie in
    ``value_range``; values outside are clamped into the end buckets, which
    keeps results exact but can make those buckets larger.
    """
    group_cols = list(group_cols)
    lo, hi = value_range
    tagged = df.withColumn("_bkt", _bucket(order_col, lo, hi, buckets, descending))

    totals = tagged.groupBy(*group_cols, "_bkt").agg(
        *[F.sum(v).alias(f"_bt_{v}") for v in value_cols]
    )
    wb = Window.partitionBy(*group_cols).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols,
        "_bkt",
        *[F.coalesce(F.sum(f"_bt_{v}").over(wb), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
        *([F.sum(f"_bt_{v}").over(wall).alias(f"tot_{v}") for v in value_cols] if with_totals else []),
    )

    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    wl = (
        Window.partitionBy(*group_cols, "_bkt")
        .orderBy(order, *[F.col(t).asc() for t in tiebreak])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.select(
        "*", *[F.sum(v).over(wl).alias(f"_loc_{v}") for v in value_cols]
    )
    out = join_on_keys(local, offsets, [*group_cols, "_bkt"], "left")
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.col(f"_loc_{v}"))
    drop = ["_bkt"] + [f"_off_{v}" for v in value_cols] + [f"_loc_{v}" for v in value_cols]
    return out.drop(*drop)


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    *,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    value_range: tuple[float, float] = (0.0, 1.0),
    buckets: int = DEFAULT_BUCKETS,
    rank_col: str = "rank",
) -> DataFrame:
    """1-based row number within each group by ``order_col`` then ``tiebreak``."""
    ranked = prefix_sums(
        df.withColumn("_one", F.lit(1).cast("long")),
        group_cols,
        order_col,
        ["_one"],
        descending=descending,
        tiebreak=tiebreak,
        value_range=value_range,
        buckets=buckets,
    )
    return ranked.withColumnRenamed("cum__one", rank_col).drop("_one")


def sorted_positions(df: DataFrame, order: Sequence, group_cols: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """1-based position of each row in a total order, restarting per group.

    A global sort range-partitions the rows by sampled boundaries of the full
    sort key, so heavy ties in a leading column are split across tasks as
    long as the key as a whole is unique. Each row's position is its index
    inside its sorted partition plus the row count of earlier partitions (a
    table with one row per partition). The sorted rows are checkpointed so
    both passes see the same partitioning.
    """
    from panelprop.session import shared_root

    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    group_cols = list(group_cols)
    ordered = df.orderBy(*[F.col(g) for g in group_cols], *order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    positioned = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_global", F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    )
    if group_cols:
        starts = positioned.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
        positioned = join_on_keys(positioned, starts, group_cols).withColumn(rank_col, F.col("_global") - F.col("_start") + 1)
        positioned = positioned.drop("_start")
    else:
        positioned = positioned.withColumn(rank_col, F.col("_global"))
    return positioned.drop("_pid", "_mid", "_first", "_before", "_global")
