"""Words that keep similar company: nearest neighbours of sparse partner profiles.

A word's profile holds its partners of one decade, weighted by pmi where that is positive.  A
frequent partner is shared by very many words, so joining words on common partners would
emit nearly all pairs.  Instead the words of a decade are dealt into blocks, and every pair of
blocks is compared in one cell: the dot products of a few words at a time are summed up
in memory, and only the k best others of each word leave the cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.operators.ranking import rank_score
from collocate.session import materialize

# products and sums held at once while two blocks are compared
AT_ONCE = 1 << 22
FOUND_SCHEMA = "decade int, word string, other string, similarity double"


def profiles(scores: DataFrame) -> DataFrame:
    """``(decade, word, partner, weight)`` of every pair with a positive score, scaled so that the
    weights of a word have length 1.  A self-pair makes a word its own partner once."""
    ends = F.when(F.col("w1") == F.col("w2"), F.array(F.struct("w1", "w2"))).otherwise(
        F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w1").alias("w2"))))
    entries = (scores.where(rank_score() > 0).select("decade", F.explode(ends).alias("end"), "pmi")
               .select("decade", F.col("end.w1").alias("word"), F.col("end.w2").alias("partner"), "pmi"))
    own = Window.partitionBy("decade", "word")
    return entries.select("decade", "word", "partner", (F.col("pmi") / F.sqrt(F.sum(F.col("pmi") * F.col("pmi")).over(own)))
                          .alias("weight"))


def _codes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Both text columns as numbers of one dictionary."""
    both = pa.chunked_array([*left.chunks, *right.chunks], left.type).combine_chunks().dictionary_encode()
    codes = both.indices.to_numpy()
    return codes[:len(left)], codes[len(left):]


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for every count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _best_others(left: pa.Table, right: pa.Table, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a few words of ``left`` at a time: the word, the other word (both as row numbers of
    their table) and their similarity, for the k most similar others."""
    partner, other_partner = _codes(left.column("partner"), right.column("partner"))
    word, other = _codes(left.column("word"), right.column("word"))
    by_word, by_partner = np.argsort(word, kind="stable"), np.argsort(other_partner, kind="stable")
    weight, other_weight = left.column("weight").to_numpy()[by_word], right.column("weight").to_numpy()[by_partner]
    others, first_row, column = np.unique(other[by_partner], return_index=True, return_inverse=True)
    found_at = np.searchsorted(other_partner[by_partner], partner[by_word])
    sharing = np.searchsorted(other_partner[by_partner], partner[by_word], "right") - found_at
    words, begins = np.unique(word[by_word], return_index=True)
    begins = np.append(begins, len(by_word))
    products = np.concatenate([[0], np.cumsum(sharing)])[begins]
    start = 0
    while start < len(words):
        # as many words as fit, at least one
        stop = min(start + max(1, AT_ONCE // len(others)), int(np.searchsorted(products, products[start] + AT_ONCE, "right")) - 1)
        stop = max(stop, start + 1)
        entries = slice(begins[start], begins[stop])
        counts = sharing[entries]
        match = np.repeat(found_at[entries], counts) + _spread(counts)
        row = np.repeat(np.searchsorted(words, word[by_word][entries]) - start, counts)
        sums = np.bincount(row * len(others) + column[match], np.repeat(weight[entries], counts) * other_weight[match],
                           (stop - start) * len(others)).reshape(stop - start, -1)
        sums[words[start:stop, None] == others] = 0
        most = min(k, len(others))
        best = np.argpartition(-sums, most - 1, axis=1)[:, :most]
        value = np.take_along_axis(sums, best, axis=1)
        at, place = np.nonzero(value)
        yield by_word[begins[start + at]], by_partner[first_row[best[at, place]]], value[at, place]
        start = stop


def similar_words(scores: DataFrame, k: int, block_entries: int = 1_000_000) -> DataFrame:
    """``(decade, word, rank, other, similarity)``: the k words whose profiles have the highest
    cosine with the word's own.  Exact; words without a common partner are left out, and
    equal similarities rank by the other word.

    A cell compares two blocks of about ``block_entries`` partners, whatever the corpus size."""
    entries = materialize(profiles(scores))
    blocks = entries.groupBy("decade").agg(F.ceil(F.count("*") / block_entries).cast("int").alias("blocks"))
    dealt = entries.join(F.broadcast(blocks), "decade").withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    # renewed columns tell the two sides of the cells apart
    columns = [F.col(c).alias(c) for c in ("decade", "block", "other_block", "word", "partner", "weight")]
    left = dealt.withColumn("other_block", every).withColumnRenamed("own", "block").select(*columns)
    right = dealt.withColumn("block", every).withColumnRenamed("own", "other_block").select(*columns)

    def compare(key: tuple, own: pa.Table, others: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(own) and len(others):
            parts += _best_others(own, others, k)
        word, other, similarity = map(np.concatenate, zip(*parts, strict=True))
        return pa.table({"decade": pa.array([key[0].as_py()] * len(word), pa.int32()), "word": own.column("word").take(word),
                         "other": others.column("word").take(other), "similarity": np.minimum(similarity, 1.0)})

    cell = ["decade", "block", "other_block"]
    found = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInArrow(compare, FOUND_SCHEMA)
    best = Window.partitionBy("decade", "word").orderBy(F.desc("similarity"), "other")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("decade", "word", "rank", "other", "similarity"))
