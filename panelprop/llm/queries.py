"""The operators applied to the standard tables, with production settings.

Each function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprop.llm import (
    byte_bpe,
    decontamination,
    hilbert,
    host_reputation,
    jaccard_join,
    language_model,
    license_markup,
    merkle,
    quality_classifier,
    simhash,
    vector_codes,
)
from panelprop.llm import token_counts as counts
from panelprop.sources.tables import read_table


#: Documents that score less are taken for bad.
MIN_QUALITY = 0.3


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(key: str = "doc_id") -> Column:
    """A stable random number from 0 to 4 for each document, to hold some out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many unigram tokens each document has."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return counts.count_tokens(docs, counts.read_vocabulary(_tokenizer("piece_bpe_32k.model"))).drop("text")


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality_classifier.Model:
    """The quality classifier, learned from labelled documents outside the held-out fifth."""
    labels = read_table(spark, sf_dir, "labels").where(_remainder() != 0)
    return quality_classifier.fit(docs, labels, "quality", _remainder() == 1)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is taken for good."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.score(docs, quality_model(spark, docs, sf_dir))
    return scored.select("doc_id", (_remainder() == 0).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the words matched."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("leaks") > 0)
    return found.select("doc_id", F.array_sort("leaks").alias("leaks"))


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of equal row counts, compact in language, source and length."""
    whole = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"), "lang", "source"
    )
    placed = hilbert.assign_shards(docs, ["lang", "source", "size"], 8)
    none = F.lit(None).cast("int")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard"), "curve", "lang", "source")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of each document. The score is 1 with a whole
    notice, 0.5 with a phrase only, else 0."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = license_markup.scan_licenses(docs)
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, notices = F.col("phrase_places.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places.start").alias("first_word"), F.array_max("phrase_places.start").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, notices)).alias("labels"),
        F.when(F.size(notices) > 0, 1.0).when(F.size(base) > 0, 0.5).otherwise(0.0).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's BPE ids and of the bytes they decode to."""
    return bpe_digests(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def bpe_ranks() -> dict[bytes, int]:
    """The vocabulary of the byte-level tokenizer for many languages."""
    return byte_bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))


def bpe_digests(docs: DataFrame) -> DataFrame:
    """Number and SHA-256 of each document's ids, and SHA-256 of the bytes they decode to."""
    ranks = bpe_ranks()
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks).select("doc_id", "ids"), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages pass the address rules or, where none fits, by their host's reputation."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return host_reputation.judge_pages(pages).select("page_id", "host", "path", "rule", "verdict", "share_bound")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return jaccard_join.similar_groups(read_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable each document is; a fifth of them is kept out of the training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", (_remainder() == 1).alias("held_out"))
    return language_model.score_texts(docs, ~F.col("held_out"))


def row_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of each document in a hash tree over the table, by language.

    As a test of the tree, one document in seven is altered (its length is
    raised by one) after the tree was built; ``verified`` tells whether the
    row as it is now still leads to the root."""
    docs = read_table(spark, sf_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    now = F.when(altered, merkle.row_digest([c + 1 if i == 3 else c for i, c in enumerate(columns)]))
    leaves = docs.select("doc_id", "lang", merkle.row_digest(columns).alias("leaf"), now.alias("now"))
    proven = merkle.prove_rows(leaves, "leaf", "doc_id", "lang")
    folded = proven.withColumn("folded_root", merkle.fold(F.coalesce("now", "leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def similar_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    groups = simhash.similar_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A 16-byte code for each embedding, and how far codes are off, also by label."""
    coded = vector_codes.encode_vectors(read_table(spark, sf_dir, "embeddings"))
    errors = vector_codes.with_group_error(coded.rows.select("vec_id", "label", "code", "error"), "label", "label_error")
    return errors.select("vec_id", "code", "error", "label_error", F.lit(coded.digest).alias("codebooks_sha256"))
