"""From usable n-gram rows to weighted, undirected context pairs.

Order matters: stop words are removed before the centre word is chosen,
and exactly one copy of the centre (by position) is removed before pairing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.functions.text import (
    centre_position,
    normalize_text,
    remove_stop_words,
    tokenize,
)
from collocate.operators.joins import bounded_broadcast, join_totals

# a short stop list as its entries, or one of any length as a table ``(word)``
StopWords = Iterable[str] | DataFrame


def without_stop_words(df: DataFrame, tokens: Column, stop_words: StopWords) -> DataFrame:
    """Add ``words``: ``tokens`` with every token that equals a stop entry removed (NULL stays NULL).

    Entries given one by one are looked up inside the expression.  A table of entries is joined: each
    distinct token list is looked up once, and its remaining words return to all its rows."""
    if not isinstance(stop_words, DataFrame):
        # a generated column is computed once a row, where a plain one would be again for every filter on it
        return df.select("*", F.explode(F.array(remove_stop_words(tokens, stop_words))).alias("words"))
    rows = df.withColumn("_tokens", tokens)
    kept = (rows.select("_tokens").distinct().select("_tokens", F.posexplode("_tokens").alias("_at", "word"))
            .join(bounded_broadcast(stop_words.select("word")), "word", "left_anti")
            .groupBy("_tokens").agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_kept")))
    words = F.when(F.col("_tokens").isNotNull(), F.coalesce("_kept.word", F.array().cast("array<string>")))
    return join_totals(rows, kept, ["_tokens"], "left").withColumn("words", words).drop("_tokens", "_kept")


def with_words(ngrams: DataFrame, stop_words: StopWords) -> DataFrame:
    """Add ``words``: the n-gram lower-cased, stripped to ``[a-z ]``, split
    into tokens, with every stop-word token removed."""
    return without_stop_words(ngrams, tokenize(normalize_text("ngram")), stop_words)


def keep_pairable(df: DataFrame) -> DataFrame:
    """Rows with at least two words left (a repeated word counts each time)."""
    return df.where(F.size("words") >= 2)


def with_centre(df: DataFrame) -> DataFrame:
    """Add ``centre_pos`` (0-based) and ``centre``."""
    return (df.withColumn("centre_pos", centre_position("words"))
            .withColumn("centre", F.get(F.col("words"), F.col("centre_pos"))))


def context_pairs(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One ``(decade, centre, context, occurrences)`` row, plus the columns in ``keep``, per word
    other than the centre's own position; repeats, including copies of the centre, stay.

    Uses ``posexplode`` plus a position filter rather than an array lambda so
    the step stays inside generated code.
    """
    if "centre_pos" not in df.columns:
        df = with_centre(df)
    return (df.select("decade", "centre", "centre_pos", "occurrences", *keep,
                      F.posexplode("words").alias("pos", "context"))
            .where(F.col("pos") != F.col("centre_pos"))
            .select("decade", "centre", "context", "occurrences", *keep))


def canonical_pairs(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Order each pair so that ``w1 <= w2`` (binary order)."""
    return pairs.select("decade",
                        F.least("centre", "context").alias("w1"),
                        F.greatest("centre", "context").alias("w2"),
                        "occurrences", *keep)


def pair_rows(ngrams: DataFrame, stop_words: StopWords, keep: Sequence[str] = ()) -> DataFrame:
    """Usable n-gram rows ``(ngram, decade, occurrences)`` to weighted
    canonical pairs ``(decade, w1, w2, occurrences)``, plus the columns in ``keep``."""
    return canonical_pairs(context_pairs(keep_pairable(with_words(ngrams, stop_words)), keep), keep)


def document_tokens(texts: Column) -> Column:
    """The tokens of a text, each cleaned like an n-gram; one without letters stays as an empty token."""
    marked = F.regexp_replace(F.lower(texts), "[^a-z \t\n\r]+", "#")
    tokens = F.array_remove(F.split(marked, "[ \t\n\r]+"), "")
    return F.when(F.size(tokens) > 0, F.split(F.translate(F.array_join(tokens, " "), "#", ""), " "))


def document_ngrams(tokens: Column, blank: Iterable[str] = (), size: int = 5) -> Column:
    """The words of every run of ``size`` consecutive tokens, overlapping; none for NULL and shorter texts.

    Empty tokens and those in ``blank`` keep their place in a run but are not among its words."""
    blank = sorted(set(blank))
    words = F.transform(tokens, lambda t: F.when(t.isin(blank), "").otherwise(t)) if blank else tokens
    windows = lambda t: F.transform(F.sequence(F.lit(1), F.size(t) - size + 1), lambda i: F.array_remove(F.slice(t, i, size), ""))
    # the outer list of one keeps the tokens from being cleaned anew for every window
    return F.flatten(F.transform(F.array(words), lambda t: F.when(F.size(t) >= size, windows(t)).otherwise(
        F.array().cast("array<array<string>>"))))


def clean_ngrams(pairable: DataFrame) -> DataFrame:
    """Merge rows whose cleaned word lists agree: one row per
    ``(decade, words)`` with summed occurrences and the number of distinct
    raw spellings merged.  Partial aggregation runs before the shuffle."""
    return (pairable.groupBy("decade", "words")
            .agg(F.sum("occurrences").alias("occurrences"),
                 F.count_distinct("ngram").alias("variants")))
