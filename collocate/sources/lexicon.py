"""Word-list inputs: the stop list and the labelled gold pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Longest stop list that becomes part of the cleaning expression; longer ones are joined.
MAX_INLINE_ENTRIES = 10_000


def load_stop_words(stop_words: DataFrame, column: str = "word") -> DataFrame:
    """The set of entries token matching uses: each entry lower-cased and
    stripped of surrounding spaces and tabs; empty results dropped.

    Entries are otherwise kept literally: one with an apostrophe, hyphen or
    accent can never equal a cleaned token, and stripping its punctuation
    would wrongly turn it into another word.
    """
    word = F.trim(F.lower(F.col(column)), F.lit(" \t"))
    return (stop_words.select(word.alias("word"))
            .where(F.col("word") != "")
            .distinct())


def usable_stop_words(stop_words: DataFrame, max_entries: int = MAX_INLINE_ENTRIES) -> list[str] | DataFrame:
    """A loaded stop list in the form that cleaning takes: its sorted entries, or
    the table itself where it has more than ``max_entries``."""
    bounded = stop_words.select("word").limit(max_entries + 1).collect()
    return stop_words.select("word") if len(bounded) > max_entries else sorted(row.word for row in bounded)


def read_stop_words(spark: SparkSession, path: str) -> list[str] | DataFrame:
    """Load a stop-word table (Parquet, column ``word``)."""
    return usable_stop_words(load_stop_words(spark.read.parquet(path)))


def default_stop_words() -> list[str]:
    """Spark ML's English stop list, cleaned like a supplied list."""
    from pyspark.ml.feature import StopWordsRemover

    words = {w.strip(" \t").lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    return sorted(w for w in words if w)


def load_gold_pairs(gold: DataFrame, entry: str = "entry",
                    related: str = "related") -> DataFrame:
    """Canonical unordered labelled pairs ``(w1, w2, related)``.

    An entry ``a,b`` is split at commas; entries without exactly two parts or
    with an empty part are dropped.  Parts are lower-cased and trimmed of
    spaces, then ordered so ``w1 <= w2``.  A pair labelled both ways counts
    as related.
    """
    parts = F.split(F.col(entry), ",")
    a = F.trim(F.lower(F.get(parts, 0)))
    b = F.trim(F.lower(F.get(parts, 1)))
    return (gold.select(F.size(parts).alias("n"), a.alias("a"), b.alias("b"),
                        F.col(related).alias("related"))
            .where((F.col("n") == 2) & (F.col("a") != "") & (F.col("b") != ""))
            .select(F.least("a", "b").alias("w1"), F.greatest("a", "b").alias("w2"),
                    "related")
            .groupBy("w1", "w2")
            .agg(F.bool_or("related").alias("related")))
