"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables, and returns the documents that it keeps; the last returns
their token ids. Between stages documents are written as Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.llm import byte_bpe, decontamination, jaccard_join, line_frequency, quality_classifier
from panelprop.llm.frames import stored
from panelprop.llm.queries import MIN_QUALITY, bpe_ranks, quality_model
from panelprop.session import run_folder
from panelprop.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier takes for bad."""
    scored = quality_classifier.score(docs, quality_model(spark, docs, sf_dir), to="_score")
    return scored.where(F.col("_score") >= MIN_QUALITY).select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and those that are little but shared lines."""
    return line_frequency.apply_rules(docs).where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies.

    Of rows with the same id and text one stays. Rows without an id all stay."""
    groups = jaccard_join.similar_groups(docs).select("doc_id", "component_id").checkpoint()
    copies = stored(groups.where("component_id < doc_id").select("doc_id"), "copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = stored(repeated, "repeated-ids")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark."""
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document (four little-endian bytes an id), and how many."""
    coded = byte_bpe.encode(docs, bpe_ranks())
    return coded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_texts),
    ("byte BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, in the shared folder of the session."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
