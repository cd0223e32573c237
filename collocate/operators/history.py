"""How pairs and vocabulary develop from decade to decade.

Per-pair histories group by the pair: a pair has at most one row per
decade, so each group is small no matter how large the corpus.  Per-decade
profiles are aggregates with one row per decade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.operators.joins import join_lookup


def pmi_decade_change(scores: DataFrame) -> DataFrame:
    """``(w1, w2, decade, pmi_before, pmi_after, change)`` for every pair
    scored both in ``decade - 10`` and in ``decade``."""
    window = Window.partitionBy("w1", "w2").orderBy("decade")
    return (scores.select("w1", "w2", "decade", "pmi",
                          F.lag("decade").over(window).alias("prev_decade"),
                          F.lag("pmi").over(window).alias("pmi_before"))
            .where(F.col("prev_decade") == F.col("decade") - 10)
            .select("w1", "w2", "decade", "pmi_before", F.col("pmi").alias("pmi_after"),
                    (F.col("pmi") - F.col("pmi_before")).alias("change")))


def new_pairs_per_decade(scores: DataFrame) -> DataFrame:
    """Each pair at the earliest decade it is scored in, with c12 and pmi
    there.  A minimum over structs, so partial aggregation applies."""
    first = F.min(F.struct("decade", "c12", "pmi")).alias("first")
    return (scores.groupBy("w1", "w2").agg(first)
            .select("first.decade", "w1", "w2", "first.c12", "first.pmi"))


def pair_decade_span(scores: DataFrame) -> DataFrame:
    """First and last decade, number of decades and total weight per pair."""
    return (scores.groupBy("w1", "w2")
            .agg(F.min("decade").alias("first_decade"), F.max("decade").alias("last_decade"),
                 F.count(F.lit(1)).alias("decades"),
                 F.sum("c12").cast("bigint").alias("total_c12")))


def vocabulary_per_decade(word_counts: DataFrame) -> DataFrame:
    """Distinct words per decade, how many have no count in any earlier
    decade, and the decade's total degree."""
    first_seen = F.min("decade").over(Window.partitionBy("word"))
    return (word_counts.select("decade", "c", (F.col("decade") == first_seen).alias("is_new"))
            .groupBy("decade")
            .agg(F.count(F.lit(1)).alias("words"),
                 F.count_if("is_new").alias("new_words"),
                 F.sum("c").cast("bigint").alias("weight")))


def decade_summary(scores: DataFrame, word_counts: DataFrame, kept_records: DataFrame) -> DataFrame:
    """One profile row per scored decade.  ``kept_records`` holds
    ``(decade, records)``: the pairable records per decade."""
    per_decade = scores.groupBy("decade").agg(
        F.max("n").alias("n"), F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("w1") == F.col("w2")).alias("self_pairs"),
        F.min("pmi").alias("min_pmi"), F.max("pmi").alias("max_pmi"))
    vocab = word_counts.groupBy("decade").agg(F.count(F.lit(1)).alias("words"))
    joined = join_lookup(join_lookup(per_decade, vocab, ["decade"]), kept_records, ["decade"])
    return joined.select("decade", "n", "pairs", "words", "self_pairs",
                         F.col("records").cast("bigint").alias("records"), "min_pmi", "max_pmi")


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every pair scored in ``after`` with its count and score in both versions;
    those of ``before`` are NULL for a new pair."""
    old = before.select("decade", "w1", "w2", F.col("c12").alias("c12_before"), F.col("pmi").alias("pmi_before"))
    new = after.select("decade", "w1", "w2", F.col("c12").alias("c12_after"), F.col("pmi").alias("pmi_after"))
    return new.join(old, ["decade", "w1", "w2"], "left").select(
        "decade", "w1", "w2", "c12_before", "c12_after", "pmi_before", "pmi_after")
