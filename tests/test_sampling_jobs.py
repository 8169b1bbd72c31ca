"""Sampling jobs on the sf0.01 tables: the counts they fix, and bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from panelprop.plans import embeddings, responders, scores


def test_calibration_split_counts(spark, sf_dir):
    out = scores.stratified_calibration_split(spark, sf_dir)
    got = {(r.model_name, r.model_version, r.responded, r.split): r["count"] for r in out.groupBy("model_name", "model_version", "responded", "split").count().collect()}
    src = spark.read.parquet(f"{sf_dir}/campaign_scores.parquet").where("score_set = 'test' and responded in (0, 1)")
    for r in src.groupBy("model_name", "model_version", "responded").count().collect():
        cal = math.floor(r["count"] * 0.5 + 0.5)
        assert got.get((r.model_name, r.model_version, r.responded, "calibration"), 0) == cal
        assert got.get((r.model_name, r.model_version, r.responded, "test"), 0) == r["count"] - cal


def test_fold_sizes(spark, sf_dir):
    out = responders.stratified_folds(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/responders.parquet").where(F.col("Target").isin(0, 1))
    assert out.count() == src.count()
    sizes = {}
    for r in out.groupBy("Target", "fold").count().collect():
        sizes.setdefault(r.Target, {})[r.fold] = r["count"]
    for label, per_fold in sizes.items():
        assert abs(per_fold.get(0, 0) - per_fold.get(1, 0)) <= 1


def test_downsampling_bounds(spark, sf_dir):
    src = spark.read.parquet(f"{sf_dir}/responders.parquet")
    pos = src.where("Target = 1").count()
    neg = src.where("Target = 0").count()
    f = min(1.0, pos * 4 / (pos + neg))
    out = responders.downsample_negatives(spark, sf_dir)
    assert out.where("Target = 1").count() == pos
    assert out.where("Target is null or Target not in (0, 1)").count() == 0
    kept = out.where("Target = 0").count()
    assert abs(kept - neg * f) <= 3 * math.sqrt(neg * f * (1 - f))


def test_undersample_counts(spark, sf_dir):
    rows = embeddings.embedding_rows(spark, sf_dir)
    minority = rows.where("y = 1").count()
    out = embeddings.random_undersample(spark, sf_dir)
    assert out.where("y = 1").count() == minority
    assert out.where("y = 0").count() == minority
    assert out.select("vec_id").distinct().count() == out.count()


def test_borderline_seeds_are_in_danger(spark, sf_dir):
    pdf = embeddings.embedding_rows(spark, sf_dir).toPandas()
    pdf = pdf[pdf.features.notna() & pdf.y.notna()]
    X = np.vstack(pdf.features.to_numpy())
    y = pdf.y.to_numpy()
    ids = pdf.vec_id.to_numpy()
    danger = set()
    for i in np.where(y == 1)[0]:
        d2 = ((X - X[i]) ** 2).sum(1)
        order = sorted((d2[j], ids[j], j) for j in range(len(X)) if j != i)[:10]
        maj = sum(1 for _, _, j in order if y[j] == 0)
        if 5 <= maj < 10:
            danger.add(ids[i])
    out = embeddings.borderline_smote(spark, sf_dir).collect()
    n_min, n_maj = int((y == 1).sum()), int((y == 0).sum())
    assert len(out) == max(0, int(0.5 * n_maj - n_min))
    assert {r.seed_id for r in out} <= danger
