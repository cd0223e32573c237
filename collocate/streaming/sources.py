"""Streaming sources over Parquet files of raw records or landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collocate.sources.records import RECORD_SCHEMA

LANDED_SCHEMA = ("ngram string, year int, occurrences bigint, pages bigint, books bigint, "
                 "loaded_at timestamp")


def file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.  A file stream watches a folder
    or a glob; this lets a single existing file be streamed too."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _stream(spark: SparkSession, path: str, schema: str,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def record_stream(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw records ``(record_key, value)`` arriving as Parquet files under
    ``path`` (a folder or a glob)."""
    return _stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def landed_stream(spark: SparkSession, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed landed rows arriving as Parquet files under ``path``."""
    return _stream(spark, path, LANDED_SCHEMA, max_files_per_trigger)
