"""Intermediate tables and joins that hold up against very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's work folder and read it back.

    Later steps scan the columns they need instead of computing ``df`` again,
    and losing an executor loses nothing of it.  As the size on disk is known,
    Spark broadcasts the table only where it is small enough.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_totals(rows: DataFrame, totals: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join per-key ``totals`` back to ``rows`` on the integer or string column ``key``.

    A join straight after an aggregation by the same key keeps the
    aggregation's partitions, which Spark cannot split.  Joining on the
    complement (or reversed text) of the key deals both sides out anew, so that adaptive
    execution can split the rows of a very frequent key over many tasks.
    """
    flip = F.reverse if dict(rows.dtypes)[key] == "string" else F.bitwise_not
    flipped = totals.withColumn("flipped_key", flip(key)).drop(key)
    return (rows.withColumn("flipped_key", flip(key))
            .join(flipped, "flipped_key", how).drop("flipped_key"))
