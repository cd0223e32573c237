"""Stage tables: intermediate results stored between the scoring steps.

Stages are Parquet tables partitioned by decade, so each step can run on its
own, a stopped run can resume, and a later read of one decade prunes the
others.  Reading goes through the fixed schema of the stage, so types come
back exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAIR_COUNTS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint"
WORD_COUNTS_SCHEMA = "decade int, word string, c bigint"
DECADE_TOTALS_SCHEMA = "decade int, n bigint"
FIRST_COUNTS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint, c1 bigint"
SCORES_SCHEMA = ("decade int, w1 string, w2 string, c12 bigint, c1 bigint, "
                 "c2 bigint, n bigint, pmi double")
QUARANTINE_SCHEMA = "record_key bigint, value string, reason string"

SAVE_MODES = ("overwrite", "error", "errorifexists", "ignore", "append")


def save_stage(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: str | None = "decade") -> None:
    """Write a stage.  ``overwrite`` replaces all earlier content of
    ``path``; ``error`` fails when data already exist there."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def contents(df: DataFrame) -> tuple:
    """Row count and order-free digest of ``df``: equal for tables with the same rows, values and types."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    return (df.dtypes, *df.agg(F.count("*"), F.sum(row)).first())


def load_stage(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stage back with its declared schema (columns in schema order).

    Raises ``FileNotFoundError`` for a stage that was never written, so a step
    run too early stops instead of scoring nothing.
    """
    from collocate import fs

    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    if not fs.exists(spark, path):
        # a finished stage without rows of one kind has no folder for it
        if fs.is_complete(spark, path.rsplit("/", 1)[0]):
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no stage at {path}: run the step that writes it first")
    return spark.read.schema(schema).parquet(path).select(*names)
