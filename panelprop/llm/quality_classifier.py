"""A text quality score learned from labelled documents.

Statistics of each text go through random Fourier features, whose products
approximate a Gaussian kernel, into a ridge regression. Its normal equations
are sums over rows, so every task adds up its own and only the sums meet. An
isotonic fit on labelled rows that the regression did not see turns its output
into a probability.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprop.llm.frames import add_columns
from panelprop.llm.words import byte_class, count_bytes, find_words, mix, text_bytes
from panelprop.session import shared_root

#: Random features, ridge penalty in rows, and score bins of the isotonic fit.
FEATURES, PENALTY, BINS = 256, 1.0, 1000
_CLASSES = [byte_class(x) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_", b"!?", b".,;:", b"\n", bytes(range(128, 256)))]


def statistics(column: pa.Array) -> np.ndarray:
    """One row for each text: length, word length, shares of character classes,
    of words like the one before, and of different words. Empty text: zeros."""
    words = find_words(column)
    size, n = np.maximum(np.diff(text_bytes(column)[1]), 1), np.maximum(words.counts, 1)
    share = [count_bytes(column, c) / size for c in _CLASSES]
    text = words.texts
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])) + 1
    keys = words.hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    different = np.bincount(text[order[np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))]], minlength=len(column))
    length = np.bincount(text, weights=words.ends - words.starts, minlength=len(column))
    repeats = np.diff(np.searchsorted(again, words.first))
    return np.stack([np.log1p(words.counts), length / n, *share, repeats / n, different / n], axis=1)


class Model(NamedTuple):
    """Centre and scale of the statistics, the random projection, the ridge
    weights, and the isotonic steps from raw to calibrated scores."""

    centre: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        near = np.clip((stats - self.centre) / self.scale, -4, 4)
        waves = np.cos(near @ self.projection + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(stats), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.calibrated)


def isotonic(x: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of good rows over ascending x (pooling neighbours that fall)."""
    pools: list[list[float]] = []
    for at, k, n in zip(x.tolist(), good.tolist(), rows.tolist()):
        pools.append([at, at, k, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, end, k, n = pools.pop()
            pools[-1] = [pools[-1][0], end, pools[-1][2] + k, pools[-1][3] + n]
    shares = [k / n for *_, k, n in pools]
    return np.array([e for p in pools for e in p[:2]]), np.repeat(shares, 2)


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("stats").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def fit(docs: DataFrame, labels: DataFrame, label: str, calibrate: Column, key: str = "doc_id", text: str = "text", seed: int = 7) -> Model:
    """Learn to tell texts whose ``label`` is 1 from those where it is 0.

    ``labels`` has ``key`` and ``label``; rows where the Boolean ``calibrate``
    (over its columns) is true fit the calibration, the others the regression.
    Null keys and labels are skipped; a repeated row counts each time. Without
    labelled rows the model gives every text 0.5.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    stats = add_columns(docs.select(key, text), "stats array<double>", lambda: lambda b: [pa.array(list(statistics(b.column(text))), pa.list_(pa.float64()))], text)
    known = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("y"), calibrate.alias("later"))
    rows = stats.select(key, "stats").join(known, key).select("stats", "y", "later").checkpoint()

    vector = array_to_vector("stats")
    summary = rows.agg(Summarizer.metrics("mean", "std").summary(vector).alias("s"), F.count(F.lit(1)).alias("n")).select(
        vector_to_array("s.mean"), vector_to_array("s.std"), "n"
    ).first() if not rows.isEmpty() else None
    draw = np.random.default_rng(seed)
    width = len(statistics(pa.array([""]))[0])
    centre, scale = (np.array(summary[0]), np.maximum(summary[1], 1e-6)) if summary else (np.zeros(width), np.ones(width))
    model = Model(
        centre, scale, draw.normal(0, 1 / np.sqrt(width), (width, FEATURES)), draw.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )
    if not summary:
        return model

    def products(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(_stats_of(batch))
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    sums = rows.where(~F.col("later")).mapInArrow(products, "i int, row array<double>")
    sums = sums.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row")).orderBy("i").collect()
    system = np.array([r.row for r in sums])
    weights = np.linalg.solve(system[:, :-1] + PENALTY * np.eye(FEATURES + 1), system[:, -1])
    model = model._replace(weights=weights)

    def raw_scores(batches):
        for batch in batches:
            raw = np.clip(model.features(_stats_of(batch)) @ weights, -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array(np.round(raw * BINS).astype(np.int32)), batch.column("y")], ["bin", "y"])

    bins = rows.where("later").mapInArrow(raw_scores, "bin int, y double").groupBy("bin").agg(F.sum("y"), F.count("y")).orderBy("bin").collect()
    if not bins:
        return model._replace(raw=np.array([0.0, 1.0]), calibrated=np.array([0.0, 1.0]))
    x, good, rows_in = np.array(bins, float).T
    raw, calibrated = isotonic(x / BINS, good, rows_in)
    return model._replace(raw=raw, calibrated=calibrated)


def score(df: DataFrame, model: Model, text: str = "text", to: str = "score") -> DataFrame:
    """Append the probability (0 to 1) that each text's label is 1. Null is
    scored like an empty text. All rows are kept; a column named like ``to`` is replaced."""
    return add_columns(df, f"`{to}` double", lambda: lambda b: [pa.array(model.score(statistics(b.column(text))))], text)
