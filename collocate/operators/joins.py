"""Joins against lookup tables whose size is measured before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES_CONF = "spark.collocate.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD = 16


def measured_bytes(df: DataFrame) -> int:
    """Size of the rows of ``df``: eight bytes a value plus the length of its
    text.  One aggregate over the lookup; no rows leave their tasks."""
    width = F.lit(ROW_OVERHEAD + 8 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
        elif not kind.isalpha():
            width = width + F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0))
    return df.agg(F.sum(width.cast("bigint"))).first()[0] or 0


def is_small(lookup: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether ``lookup`` is measured to be within ``max_bytes`` (default: the session's setting)."""
    limit = max_bytes if max_bytes is not None else int(lookup.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))
    return measured_bytes(lookup) <= limit


def bounded_broadcast(lookup: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Mark ``lookup`` for broadcast only when it is measured to be within
    ``max_bytes``; otherwise leave it to a shuffle join, whose skewed
    partitions adaptive execution splits."""
    return F.broadcast(lookup) if is_small(lookup, max_bytes) else lookup


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner",
                max_bytes: int | None = None) -> DataFrame:
    """Many-to-one join of ``df`` with ``lookup`` on ``on``."""
    return df.join(bounded_broadcast(lookup, max_bytes), on, how)


def join_totals(rows: DataFrame, totals: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join per-key ``totals`` back to ``rows`` in which some keys are very frequent.

    A join straight after an aggregation by the same keys would keep the aggregation's
    partitions, which Spark cannot split.  One more join column deals both sides out anew, so
    adaptive execution can split the rows of a very frequent key over many tasks."""
    dealt = F.xxhash64(*on)
    return (rows.withColumn("_dealt", dealt).join(totals.withColumn("_dealt", dealt), [*on, "_dealt"], how)
            .drop("_dealt"))
