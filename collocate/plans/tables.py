"""Input tables of a corpus folder.

A corpus folder holds one Parquet table per input:

``ngram_lines``   raw records ``(record_key, value)``
``ngram_counts``  typed landed rows ``(ngram, year, occurrences, pages, books, loaded_at)``
``stop_words``    the stop list ``(word)``
``gold_pairs``    labelled pairs ``(entry, related)``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.sources.lexicon import load_gold_pairs, load_stop_words, usable_stop_words
from collocate.sources.records import read_record_table, with_min_partitions


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_min_partitions(read_record_table(spark, table_path(data_dir, "ngram_lines")))


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_min_partitions(spark.read.parquet(table_path(data_dir, "ngram_counts")))


def stop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stop_words(spark.read.parquet(table_path(data_dir, "stop_words")))


def stop_words(spark: SparkSession, data_dir: str) -> list[str] | DataFrame:
    return usable_stop_words(stop_table(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_gold_pairs(spark.read.parquet(table_path(data_dir, "gold_pairs")))
