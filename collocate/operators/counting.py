"""Pair counts, weighted word degrees and decade totals.

All three are sums, so Spark aggregates partially inside each map task
before the shuffle: a hot pair or word costs one row per task, not one row
per occurrence.  Word counts and totals are derived from the pair counts, so
the corpus is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_pairs(pairs: DataFrame) -> DataFrame:
    """``(decade, w1, w2, c12)``: summed weight per decade and pair."""
    return (pairs.groupBy("decade", "w1", "w2")
            .agg(F.sum("occurrences").cast("bigint").alias("c12")))


def count_words(pair_counts: DataFrame) -> DataFrame:
    """``(decade, word, c)``: each pair adds its weight to both of its ends,
    so a self-pair adds it twice.  This is weighted degree, not frequency."""
    return (pair_counts
            .select("decade", F.explode(F.array("w1", "w2")).alias("word"), "c12")
            .groupBy("decade", "word")
            .agg(F.sum("c12").cast("bigint").alias("c")))


def count_decades(pair_counts: DataFrame) -> DataFrame:
    """``(decade, n)``: total pair weight per decade."""
    return (pair_counts.groupBy("decade")
            .agg(F.sum("c12").cast("bigint").alias("n")))


def totals_from_word_counts(word_counts: DataFrame) -> DataFrame:
    """Decade totals from word counts (their sum is exactly 2n), which reads
    the smaller table.  Summed and halved as whole numbers, so every total is exact."""
    return (word_counts.groupBy("decade")
            .agg(F.sum(F.col("c").cast("decimal(28,0)")).alias("twice"))
            .select("decade", F.expr("twice div 2").alias("n")))
