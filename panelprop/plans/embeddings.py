"""Rebalancing and neighbour jobs over embedding vectors.

The minority class is label 0 (``y = 1``); features are the embedding values
as doubles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.operators import oversampling as ov
from panelprop.operators.sampling import random_undersample as undersample
from panelprop.sources.tables import read_table

SEED = 42


def embedding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    e = read_table(spark, data_dir, "embeddings")
    return e.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("features"),
        F.when(F.col("label") == 0, 1).otherwise(0).alias("y"),
    )


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = embedding_rows(spark, data_dir)
    scores = ov.knn_scores(rows, "y", 5)
    return rows.select("vec_id", "y").join(scores, "vec_id", "left")


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = embedding_rows(spark, data_dir)
    return undersample(rows, "y", majority=0, ratio=1.0, seed=SEED, key_cols=["vec_id"]).select("vec_id", "y")


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.smote(embedding_rows(spark, data_dir), seed=SEED)


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.borderline_smote(embedding_rows(spark, data_dir), seed=SEED)


def adasyn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ov.adasyn_allocation(embedding_rows(spark, data_dir))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): brute-force neighbours over all pairs, for testing.

_ROWS_AND_PAIRS = """
WITH e AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, CASE WHEN label = 0 THEN 1 ELSE 0 END AS y FROM embeddings
),
pairs AS (
  SELECT a.vec_id AS q, a.y AS qy, b.vec_id AS n, b.y AS ny, list_distance(a.v, b.v) AS d
  FROM e a JOIN e b ON a.vec_id <> b.vec_id
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL AND b.y IS NOT NULL
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY q ORDER BY d, n) AS r FROM pairs)"""

KNN_CLASSIFIER_SQL = _ROWS_AND_PAIRS + """
SELECT e.vec_id, CAST(e.y AS INTEGER) AS y, AVG(ranked.ny::DOUBLE) AS probability
FROM e LEFT JOIN ranked ON ranked.q = e.vec_id AND ranked.r <= 5 GROUP BY 1, 2"""

ADASYN_SQL = _ROWS_AND_PAIRS + """,
counts AS (SELECT SUM(y) AS n_min, SUM(1 - y) AS n_maj FROM e WHERE v IS NOT NULL),
shares AS (
  SELECT q AS vec_id, SUM(CASE WHEN ny = 0 THEN 1 ELSE 0 END) / 5.0 AS share
  FROM ranked WHERE qy = 1 AND r <= 5 GROUP BY q
)
SELECT vec_id, share,
  CAST(ROUND(share / (SELECT SUM(share) FROM shares) * (SELECT GREATEST(0, FLOOR(0.5 * n_maj - n_min)) FROM counts)) AS BIGINT) AS n_synthetic
FROM shares"""
