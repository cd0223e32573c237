"""Attach word counts and decade totals to pairs, and score them by PMI.

``pmi = ln c12 + ln n - ln c(w1) - ln c(w2)``, natural logarithms in double
precision, with no smoothing or clipping; a self-pair subtracts its word's
term twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import join_lookup

SCORE_COLUMNS = ["decade", "w1", "w2", "c12", "c1", "c2", "n", "pmi"]


def attach_first_count(pair_counts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add ``c1`` = count of ``w1`` in the same decade."""
    lookup = word_counts.select("decade", F.col("word").alias("w1"), F.col("c").alias("c1"))
    return (join_lookup(pair_counts, lookup, ["decade", "w1"])
            .select("decade", "w1", "w2", "c12", "c1"))


def attach_second_count(df: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Add ``c2`` = count of ``w2`` in the same decade, looked up by ``w2``."""
    lookup = word_counts.select("decade", F.col("word").alias("w2"), F.col("c").alias("c2"))
    return (join_lookup(df, lookup, ["decade", "w2"])
            .select("decade", "w1", "w2", "c12", "c1", "c2"))


def attach_total(df: DataFrame, decade_totals: DataFrame) -> DataFrame:
    """Add ``n`` = total pair weight of the decade.  There is one total per
    decade, so the lookup is broadcast and the pairs are never shuffled by
    decade (which would put a whole decade in one task)."""
    return (join_lookup(df, decade_totals.select("decade", "n"), ["decade"])
            .select(*df.columns, "n"))


def pmi(c12="c12", n="n", c1="c1", c2="c2"):
    """The PMI expression over the four count columns."""
    return F.ln(c12) + F.ln(n) - F.ln(c1) - F.ln(c2)


def score_pmi(pair_stats: DataFrame) -> DataFrame:
    """Add ``pmi`` to enriched pairs ``(decade, w1, w2, c12, c1, c2, n)``."""
    return pair_stats.withColumn("pmi", pmi())


def score_pairs(pair_counts: DataFrame, word_counts: DataFrame,
                decade_totals: DataFrame) -> DataFrame:
    """Full scoring of pair counts: both word counts, the total, then PMI."""
    enriched = attach_total(
        attach_second_count(attach_first_count(pair_counts, word_counts), word_counts),
        decade_totals)
    return score_pmi(enriched).select(*SCORE_COLUMNS)
