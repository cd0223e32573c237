"""Profiles of decades and words: score histograms, word usage and word company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.functions.text import decade_of, normalize_text, tokenize
from collocate.operators.history import pmi_decade_change
from collocate.operators.joins import join_lookup
from collocate.operators.ranking import rank_score, top_k_by
from collocate.session import materialize


def score_histogram(scores: DataFrame) -> DataFrame:
    """``(decade, bin, pairs, share)`` with bins ``bin < pmi <= bin + 1``.

    All decades have the same bins, from the lowest to the highest in use; a
    pair is related at threshold t exactly if its bin is t or higher."""
    bins = materialize(scores.groupBy("decade", (F.ceil(rank_score()) - 1).cast("int").alias("bin"))
                       .agg(F.count("*").alias("pairs")))
    low, high = bins.agg(F.min("bin"), F.max("bin")).first()
    if low is None:
        return bins.withColumn("share", F.lit(None).cast("double"))
    every = (bins.groupBy("decade").agg(F.sum("pairs").alias("total"))
             .withColumn("bin", F.explode(F.sequence(F.lit(low), F.lit(high)))))
    pairs = F.coalesce("pairs", F.lit(0))
    return every.join(bins, ["decade", "bin"], "left").select(
        "decade", "bin", pairs.alias("pairs"), (pairs / F.col("total")).alias("share"))


def word_uses(ngrams: DataFrame) -> DataFrame:
    """``(word, year, uses)`` over every token of ``(ngram, year, occurrences)``, stop words included."""
    return (ngrams.select(F.explode(tokenize(normalize_text("ngram"))).alias("word"), "year", "occurrences")
            .groupBy("word", "year").agg(F.sum("occurrences").cast("bigint").alias("uses")))


def usage_by_year(ngrams: DataFrame, reach: int = 3) -> DataFrame:
    """``(word, year, uses, share, smoothed)`` over every token of ``(ngram,
    year, occurrences)``, stop words included.

    ``smoothed`` is the word's mean share over ``year - reach`` to ``year +
    reach``; years in which no word at all was used do not count."""
    uses = materialize(word_uses(ngrams))
    totals = uses.groupBy("year").agg(F.sum(F.col("uses").cast("decimal(38,0)")).cast("double").alias("total"))
    day = F.col("year").cast("bigint")
    spans = (totals.select(F.explode(F.sequence(day - reach, day + reach)).alias("year"))
             .groupBy("year").agg(F.count("*").alias("years")))
    years = materialize(totals.join(spans, "year"))
    # a word has at most one row per year, so its window stays small
    near = Window.partitionBy("word").orderBy(day).rangeBetween(-reach, reach)
    return (join_lookup(uses, years, ["year"])
            .withColumn("share", F.col("uses") / F.col("total"))
            .select("word", "year", "uses", "share", (F.sum("share").over(near) / F.col("years")).alias("smoothed")))


def decade_keywords(uses: DataFrame, k: int) -> DataFrame:
    """``(decade, rank, word, uses, elsewhere, keyness)``: the k words of each decade whose share of ``(word,
    year, uses)`` exceeds the one elsewhere most clearly, by the log-likelihood ratio."""
    own = materialize(uses.groupBy("word", decade_of("year").alias("decade")).agg(F.sum("uses").alias("uses")))
    words = own.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    decades = own.groupBy("decade").agg(F.sum("uses").alias("decade_uses"))
    everything = decades.agg(F.sum("decade_uses").alias("all_uses"))
    counts = (join_lookup(join_lookup(own, words, ["word"]), decades, ["decade"]).join(F.broadcast(everything))
              .withColumn("elsewhere", F.col("word_uses") - F.col("uses")))
    a, b, share = F.col("uses"), F.col("elsewhere"), F.col("word_uses") / F.col("all_uses")
    here, there = F.col("decade_uses") * share, (F.col("all_uses") - F.col("decade_uses")) * share
    keyness = 2 * (a * F.ln(a / here) + F.when(b > 0, b * F.ln(b / there)).otherwise(0.0))
    more = a.cast("decimal(38,0)") * F.col("all_uses") > F.col("decade_uses").cast("decimal(38,0)") * F.col("word_uses")
    ranked = top_k_by(counts.where(more).withColumn("keyness", keyness), ["decade"], [F.desc("keyness"), F.asc("word")], k)
    return ranked.select("decade", "rank", "word", "uses", "elsewhere", "keyness")


def meaning_change(scores: DataFrame) -> DataFrame:
    """``(word, decade, partners_before, partners_after, shared, similarity)``:
    the cosine between a word's partners (weighted by pmi, where positive) in a
    decade and in the one before."""
    positive = scores.where(rank_score() > 0)

    def by_word(pairs: DataFrame) -> DataFrame:
        # a self-pair makes a word its own partner once
        ends = F.when(F.col("w1") == F.col("w2"), F.array("w1")).otherwise(F.array("w1", "w2"))
        return pairs.withColumn("word", F.explode(ends)).groupBy("word", "decade")

    profiles = materialize(by_word(positive).agg(
        F.count("*").alias("partners"), F.sqrt(F.sum(F.col("pmi") * F.col("pmi"))).alias("length")))
    before = profiles.select("word", (F.col("decade") + 10).alias("decade"),
                             F.col("partners").alias("partners_before"), F.col("length").alias("length_before"))
    common = by_word(pmi_decade_change(positive)).agg(
        F.count("*").alias("shared"), F.sum(F.col("pmi_before") * F.col("pmi_after")).alias("product"))
    cosine = F.coalesce("product", F.lit(0.0)) / (F.col("length") * F.col("length_before"))
    return (profiles.join(before, ["word", "decade"]).join(common, ["word", "decade"], "left")
            .select("word", "decade", "partners_before", F.col("partners").alias("partners_after"),
                    F.coalesce("shared", F.lit(0)).alias("shared"), cosine.alias("similarity")))
