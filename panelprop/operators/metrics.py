"""Evaluation of scored rows ``(group..., s, y)`` with s a probability and y 0/1.

ROC AUC, average precision and both curves share one threshold table: counts
of positives and negatives per distinct score (combined map-side), with
running totals by descending score computed in score-range buckets. Ties
enter together, as with a threshold rule ``s >= t``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelprop.operators.ranking import join_on_keys, prefix_sums, sorted_positions

CLIP = 1e-15
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
DECILES = 10


def with_prediction(df: DataFrame, score: str = "s", threshold: float = 0.5, out: str = "pred") -> DataFrame:
    return df.withColumn(out, (F.col(score) >= F.lit(threshold)).cast("int"))


def _div0(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, group_cols: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 1)).alias("tp"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 1)).alias("fp"),
        F.count_if((F.col(y) == 1) & (F.col(pred) == 0)).alias("fn"),
        F.count_if((F.col(y) == 0) & (F.col(pred) == 0)).alias("tn"),
    )


def classification_metrics(df: DataFrame, group_cols: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Precision, recall and F1 (0 when undefined) and accuracy of hard predictions."""
    c = confusion_counts(df, group_cols, y, pred)
    precision = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        c.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .withColumn("accuracy", _div0(F.col("tp") + F.col("tn"), F.col("rows")))
    )


def _neg_log_true(p, y):
    clipped = F.least(F.lit(1 - CLIP), F.greatest(F.lit(CLIP), p.cast("double")))
    return -F.log(F.when(y == 1, clipped).otherwise(F.lit(1.0) - clipped))


def log_losses(df: DataFrame, group_cols: Sequence[str], y="y", s="s", pred="pred") -> DataFrame:
    """Log loss on hard predictions (how candidates are ranked) and on probabilities."""
    return df.groupBy(*group_cols).agg(
        F.avg(_neg_log_true(F.col(pred), F.col(y))).alias("log_loss"),
        F.avg(_neg_log_true(F.col(s), F.col(y))).alias("log_loss_proba"),
    )


def brier(df: DataFrame, group_cols: Sequence[str], y="y", s="s") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.avg(F.pow(F.col(s) - F.col(y), 2)).alias("brier"))


def threshold_table(df: DataFrame, group_cols: Sequence[str], y: str = "y") -> DataFrame:
    """Per group and distinct score: pos, neg, running tp/fp (score >= t), P, N."""
    group_cols = list(group_cols)
    if not group_cols:
        raise ValueError("threshold_table needs at least one group column")
    per_score = df.groupBy(*group_cols, "s").agg(
        F.sum(F.col(y).cast("long")).alias("pos"), F.sum((1 - F.col(y)).cast("long")).alias("neg")
    )
    cum = prefix_sums(per_score, group_cols, "s", ["pos", "neg"], descending=True, with_totals=True)
    return (
        cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
        .withColumnRenamed("tot_pos", "P").withColumnRenamed("tot_neg", "N")
    )


def score_metrics(thresholds: DataFrame, group_cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """All metrics of a threshold table in one aggregate.

    Hard predictions are 1 from ``threshold`` on. ROC AUC is exact (ties count
    half), average precision step-wise; ``log_loss`` is that of the hard
    predictions. Every metric depends on the rows only through the counts of
    each score, so the rows themselves are read once.
    """
    pos, neg, s = F.col("pos"), F.col("neg"), F.col("s").cast("double")
    pred = (F.col("s") >= F.lit(threshold)).cast("int")
    loss = lambda p: pos * _neg_log_true(p, F.lit(1)) + neg * _neg_log_true(p, F.lit(0))
    g = thresholds.groupBy(*group_cols).agg(
        F.sum(neg * (2 * F.col("tp") - pos)).alias("_auc2"),
        F.sum(pos * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.sum(pos * pred).alias("_hits"),
        F.sum((pos + neg) * pred).alias("_chosen"),
        F.sum(loss(pred)).alias("_hard"),
        F.sum(loss(s)).alias("_soft"),
        F.sum(pos * F.pow(s - 1, 2) + neg * F.pow(s, 2)).alias("_squares"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    n, hits, chosen = F.col("P") + F.col("N"), F.col("_hits"), F.col("_chosen")
    return g.select(
        *group_cols,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc2") / (2.0 * F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).otherwise(F.lit(0.0)).alias("auprc"),
        _div0(F.col("P"), n).alias("auprc_baseline"),
        F.when(F.col("P") > 0, (F.col("_ap") / F.col("P")) / (F.col("P") / n)).otherwise(F.lit(0.0)).alias("auprc_lift"),
        _div0(hits, chosen).alias("precision"),
        _div0(hits, F.col("P")).alias("recall"),
        _div0(2 * hits, chosen + F.col("P")).alias("f1"),
        _div0(n - chosen - F.col("P") + 2 * hits, n).alias("accuracy"),
        (F.col("_hard") / n).alias("log_loss"),
        (F.col("_soft") / n).alias("log_loss_proba"),
        (F.col("_squares") / n).alias("brier"),
        F.col("P").alias("positives"),
        n.alias("rows"),
    )


def ranking_metrics(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The metrics that depend on the order of the scores only, with row counts."""
    return score_metrics(thresholds, group_cols).select(
        *group_cols, "roc_auc", "auprc", "auprc_baseline", "auprc_lift", "positives", "rows"
    )


def threshold_rates(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """What the rule "score >= threshold" would give, for each distinct score."""
    return thresholds.select(
        *group_cols,
        F.col("s").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("P") / (F.col("P") + F.col("N"))).alias("baseline"),
    )


def roc_curve(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return threshold_rates(thresholds, group_cols).select(*group_cols, "threshold", "fpr", "tpr")


def precision_recall_curve(thresholds: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return threshold_rates(thresholds, group_cols).select(*group_cols, "threshold", "precision", F.col("tpr").alias("recall"), "baseline")


def confusion_matrix(df: DataFrame, group_cols: Sequence[str], y="y", pred="pred") -> DataFrame:
    """Zero-filled counts for the four (actual, predicted) pairs, with the
    share of the actual class."""
    c = confusion_counts(df, group_cols, y, pred)
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("rows"))
            for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    long = c.select(*group_cols, F.explode(cells).alias("_c")).select(*group_cols, "_c.*")
    class_total = F.sum("rows").over(Window.partitionBy(*group_cols, "actual"))
    return long.withColumn("share", _div0(F.col("rows"), class_total))


def calibration_bin(s="s", edges=CALIBRATION_EDGES):
    """Number of inner edges strictly below the score (right-closed bins)."""
    col = F.col(s)
    total = None
    for e in edges:
        term = (col > F.lit(e)).cast("int")
        total = term if total is None else total + term
    return total


def calibration_curve(df: DataFrame, group_cols: Sequence[str], y="y", s="s") -> DataFrame:
    return (
        df.withColumn("bin", calibration_bin(s))
        .groupBy(*group_cols, "bin")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(s).alias("mean_score"), F.avg(F.col(y).cast("double")).alias("response_rate"))
    )


def gains_by_decile(df: DataFrame, group_cols: Sequence[str], id_col: str, y="y", s="s") -> DataFrame:
    """Cumulative gains and lift by score decile (score descending, ties by id).

    Scores tie heavily, so positions come from a global sort rather than from
    value-range buckets, which cannot split a tie group."""
    group_cols = list(group_cols)
    ranked = sorted_positions(df, [F.col(s).desc(), F.col(id_col).asc()], group_cols, rank_col="_r")
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.avg(F.col(y).cast("double")).alias("_rate"))
    dec = join_on_keys(ranked, sizes, group_cols).withColumn(
        "decile", F.ceil(F.lit(DECILES) * F.col("_r") / F.col("_n")).cast("int")
    )
    per = dec.groupBy(*group_cols, "decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(y).cast("long")).alias("responders"),
        F.first("_rate").alias("_rate"),
    )
    w = Window.partitionBy(*group_cols).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*group_cols)
    return per.select(
        *group_cols,
        "decile",
        "rows",
        "responders",
        (F.col("responders") / F.col("rows")).alias("response_rate"),
        F.try_divide(F.sum("responders").over(w).cast("double"), F.sum("responders").over(wall)).alias("cum_capture"),
        F.try_divide(F.col("responders") / F.col("rows"), F.col("_rate")).alias("lift"),
    )


def score_quantiles(df: DataFrame, group_cols: Sequence[str], probs: Sequence[float], s="s", accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) per group."""
    agg = df.groupBy(*group_cols).agg(F.percentile_approx(s, list(probs), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(p)) for p in probs])
    pairs = F.zip_with(qs, F.col("_v"), lambda q, v: F.struct(q.alias("q"), v.alias("score")))
    return agg.select(*group_cols, F.explode(pairs).alias("_z")).select(
        *group_cols, F.col("_z.q").alias("q"), F.col("_z.score").alias("score")
    )
