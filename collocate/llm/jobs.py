"""Corpus jobs over a folder of Parquet tables.

Each job reads its whole table from ``sf_dir`` and returns one row per
document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm import (
    bitplane_clusters,
    decontamination,
    main_text,
    near_duplicates,
    pieces,
    quality,
    secrets,
    substring_dedup,
    suffix_tree_lm,
    toxicity,
    warc,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold() -> Column:
    """A document's fold of five, by which labels and statistics are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left after dropping passages of 50 words that earlier documents hold."""
    return substring_dedup.kept_digest(_table(spark, sf_dir, "documents"), 50)


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether it and its source pass the rules."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return quality.judge(docs).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives and describe the records read back."""
    return warc.archive_round_trip(_table(spark, sf_dir, "pages"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vocabulary ids of every document, and whether they decode to its exact text."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return (pieces.decode(pieces.encode(docs))
            .select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
                    (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact")))


def score_language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under models of four fifths of them."""
    return suffix_tree_lm.score_documents(_table(spark, sf_dir, "documents"), _fold() != 1)


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    return secrets.summarise(secrets.scan(_table(spark, sf_dir, "documents").select("doc_id", "text")))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their shingles."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), 85).drop("version")


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold at least four fifths of."""
    return decontamination.find_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from four fifths of the labels."""
    return toxicity.score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), _fold() != 0)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, without the template of its site."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding, with its distance to the centroid."""
    found = bitplane_clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))
    return (found.withColumn("centroid_sha256", bitplane_clusters.centroid_digest())
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
