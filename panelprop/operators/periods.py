"""Period calendars and alignment of snapshots to reporting periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MAX_CADENCE_SPREAD_DAYS = 5


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


@dataclass(frozen=True)
class Calendar:
    """Train, test and serving period start dates of one run."""

    train: tuple[dt.date, ...] = ()
    test: tuple[dt.date, ...] = ()
    serving: tuple[dt.date, ...] = field(default_factory=tuple)

    @staticmethod
    def of(train: Iterable = (), test: Iterable = (), serving: Iterable = ()) -> "Calendar":
        return Calendar(
            tuple(sorted(_as_date(d) for d in train)),
            tuple(sorted(_as_date(d) for d in test)),
            tuple(sorted(_as_date(d) for d in serving)),
        )

    @property
    def training_periods(self) -> list[dt.date]:
        return sorted(set(self.train) | set(self.test))

    @property
    def all_periods(self) -> list[dt.date]:
        return sorted(set(self.train) | set(self.test) | set(self.serving))

    @property
    def first_training_period(self) -> dt.date:
        return self.training_periods[0]

    def require_valid(self, training: bool, max_spread: int = MAX_CADENCE_SPREAD_DAYS) -> None:
        """Raise ``ValueError`` unless a job can run on these periods, by the
        rules of ``calendar_audit``: training needs train dates that all
        precede the test dates, serving needs serving dates, and the gaps
        between neighbouring dates differ by at most ``max_spread`` days."""
        if training and not (self.train and self.test):
            raise ValueError("training needs at least one train and one test period")
        if training and max(self.train) >= min(self.test):
            raise ValueError(f"train period {max(self.train)} does not precede test period {min(self.test)}")
        if not training and not self.serving:
            raise ValueError("inference needs at least one serving period")
        dates = self.training_periods if training else sorted(set(self.serving))
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        if len(gaps) > 1 and max(gaps) - min(gaps) > max_spread:
            raise ValueError(f"periods are unevenly spaced: {min(gaps)} to {max(gaps)} days apart")


def distinct_dates(df: DataFrame, date_col: str) -> list[dt.date]:
    """Distinct non-NULL dates of a column.

    The result is bounded by the number of calendar days the data spans (a few
    hundred per year), so it is a summary, not the data. Only the date column
    is read.
    """
    rows = df.select(F.col(date_col).alias("d")).where(F.col("d").isNotNull()).distinct().collect()
    return sorted(r.d for r in rows)


def greedy_nearest_match(dates: Sequence[dt.date], periods: Sequence[dt.date]) -> dict[dt.date, dt.date]:
    """Match periods to dates one-to-one.

    Periods in ascending order each take the unused date with the smallest
    absolute day gap, in either direction and with no limit; equal gaps go to
    the earlier date. Periods left without a date are absent from the result.
    """
    available = sorted(set(d for d in dates if d is not None))
    out: dict[dt.date, dt.date] = {}
    for p in sorted(set(periods)):
        if not available:
            break
        best = min(available, key=lambda d: (abs((d - p).days), d))
        out[p] = best
        available.remove(best)
    return out


def nearest_snapshot_match(df: DataFrame, date_col: str, periods: Sequence) -> list[tuple[dt.date, dt.date]]:
    """(period, snapshot date) pairs for the distinct dates of ``date_col``."""
    mapping = greedy_nearest_match(distinct_dates(df, date_col), [_as_date(p) for p in periods])
    return sorted(mapping.items())


def align_to_periods(
    df: DataFrame,
    date_col: str,
    periods: Sequence,
    out_col: str = "adjusted_effective_date",
    matches: Sequence[tuple[dt.date, dt.date]] | None = None,
    source_timestamp: str | None = None,
) -> DataFrame:
    """Keep rows on matched snapshot dates and add the period as a yyyy-MM-dd string.

    The filter is an ``isin`` on literal dates, which Parquet can use for
    row-group pruning; the period comes from a literal map lookup. When the
    date was derived from a timestamp column still present as
    ``source_timestamp``, the same days are also stated as timestamp ranges
    on that column, so the scan can prune by it too.
    """
    if matches is None:
        matches = nearest_snapshot_match(df, date_col, periods)
    if not matches:
        return df.where(F.lit(False)).withColumn(out_col, F.lit(None).cast("string"))
    snap_to_period = []
    for period, snap in matches:
        snap_to_period += [F.lit(snap), F.lit(period.isoformat())]
    kept = df.where(F.col(date_col).isin([s for _, s in matches]))
    if source_timestamp:
        ranges = None
        for _, snap in matches:
            start, end = (F.to_timestamp(F.lit(f"{day.isoformat()}T00:00:00Z")) for day in (snap, snap + dt.timedelta(days=1)))
            term = (F.col(source_timestamp) >= start) & (F.col(source_timestamp) < end)
            ranges = term if ranges is None else ranges | term
        kept = kept.where(ranges)
    return kept.withColumn(out_col, F.element_at(F.create_map(*snap_to_period), F.col(date_col)))


def label_set_type(
    df: DataFrame, calendar: Calendar, period_col: str = "adjusted_effective_date", out_col: str = "set_type"
) -> DataFrame:
    """``test`` or ``train`` by period (test wins if listed in both), else NULL."""
    test = [d.isoformat() for d in calendar.test]
    train = [d.isoformat() for d in calendar.train]
    expr = F.when(F.col(period_col).isin(test), F.lit("test")).when(F.col(period_col).isin(train), F.lit("train"))
    return df.withColumn(out_col, expr)


def label_serving(df: DataFrame, out_col: str = "set_type") -> DataFrame:
    return df.withColumn(out_col, F.lit("serving"))


def calendar_audit(
    calendars: DataFrame,
    run_col: str = "run_name",
    mode_col: str = "mode",
    set_col: str = "set_type",
    date_col: str = "period_start",
    max_spread: int = MAX_CADENCE_SPREAD_DAYS,
) -> DataFrame:
    """Validate each run's calendar: mode, date format, order and cadence.

    One row per run: ``n_dates`` non-NULL entries, ``valid`` and the first
    failing check (``mode``, ``format``, ``order``, ``cadence``) as ``reason``.
    Feature runs need train and test dates and no serving dates; inference
    runs take serving dates only. Dates must be exact ``yyyy-MM-dd``. The
    latest train date must precede the earliest test date. With three or more
    dates (train and test together, or serving), the longest minus the
    shortest gap between sorted neighbours is at most ``max_spread`` days.
    """
    raw = F.col(date_col)
    entries = calendars.where(raw.isNotNull()).withColumn(
        "_d", F.when(raw.rlike(DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))
    )
    feature = F.col(mode_col) == "feature"
    in_scope = F.when(feature, F.col(set_col).isin("train", "test")).otherwise(F.col(set_col) == "serving")
    w = Window.partitionBy(run_col).orderBy("_d")
    gaps = entries.where(in_scope & F.col("_d").isNotNull()).withColumn(
        "_gap", F.datediff("_d", F.lag("_d").over(w))
    )
    cadence = gaps.groupBy(run_col).agg(
        F.count(F.lit(1)).alias("_n_scope"),
        (F.max("_gap") - F.min("_gap")).alias("_spread"),
    )
    per_run = calendars.groupBy(run_col).agg(
        F.first(mode_col, ignorenulls=True).alias(mode_col),
    )
    stats = entries.groupBy(run_col).agg(
        F.count(F.lit(1)).cast("int").alias("n_dates"),
        F.count_if(F.col(set_col) == "train").alias("_n_train"),
        F.count_if(F.col(set_col) == "test").alias("_n_test"),
        F.count_if(F.col(set_col) == "serving").alias("_n_serving"),
        F.count_if(F.col("_d").isNull()).alias("_bad"),
        F.max(F.when(F.col(set_col) == "train", F.col("_d"))).alias("_max_train"),
        F.min(F.when(F.col(set_col) == "test", F.col("_d"))).alias("_min_test"),
    )
    j = per_run.join(stats, run_col, "left").join(cadence, run_col, "left")

    def n(c):
        return F.coalesce(F.col(c), F.lit(0))

    mode_ok = F.when(
        F.col(mode_col) == "feature", (n("_n_train") > 0) & (n("_n_test") > 0) & (n("_n_serving") == 0)
    ).when(F.col(mode_col) == "inference", (n("_n_serving") > 0) & (n("_n_train") == 0) & (n("_n_test") == 0)).otherwise(F.lit(False))
    format_ok = n("_bad") == 0
    order_ok = F.when(F.col(mode_col) == "feature", F.col("_max_train") < F.col("_min_test")).otherwise(F.lit(True))
    cadence_ok = (n("_n_scope") < 3) | (F.col("_spread") <= max_spread)
    reason = (
        F.when(~mode_ok, "mode").when(~format_ok, "format").when(~F.coalesce(order_ok, F.lit(False)), "order")
        .when(~F.coalesce(cadence_ok, F.lit(False)), "cadence")
    )
    return j.select(
        run_col,
        mode_col,
        F.coalesce(F.col("n_dates"), F.lit(0)).cast("int").alias("n_dates"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def cadence_audit(
    df: DataFrame, key_col: str, date_col: str, min_dates: int = 3, max_spread: int = MAX_CADENCE_SPREAD_DAYS
) -> DataFrame:
    """Per entity with at least ``min_dates`` distinct dates: shortest and
    longest gap between sorted neighbouring dates and whether they differ by
    at most ``max_spread`` days.

    Distinct (entity, date) pairs are formed first, so a hot entity with many
    repeated rows shrinks to one row per date before the window.
    """
    pairs = df.select(key_col, date_col).where(F.col(date_col).isNotNull()).distinct()
    w = Window.partitionBy(key_col).orderBy(date_col)
    gaps = pairs.withColumn("_gap", F.datediff(F.col(date_col), F.lag(date_col).over(w)))
    return (
        gaps.groupBy(key_col)
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            F.min("_gap").cast("int").alias("min_gap"),
            F.max("_gap").cast("int").alias("max_gap"),
        )
        .where(F.col("n_dates") >= min_dates)
        .withColumn("consistent", (F.col("max_gap") - F.col("min_gap")) <= max_spread)
    )
