"""Scanning errors and variant spellings: rare words one letter away from a far more common one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.operators.joins import join_lookup
from collocate.session import materialize
from collocate.sources.records import with_min_partitions

# how a word meets its neighbours in a pattern: with one letter blanked, with one letter less, or whole
BLANKED, SHORTENED, WHOLE = range(3)
PRIME = (1 << 31) - 1
BASES = (1_203_815_681, 734_902_117, 1_989_350_473, 415_627_139)
SLICE_LETTERS = 1 << 18


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * (int(powers[-1]) * base % PRIME) % PRIME])
    return powers[:count]


def _pattern_hashes(letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> tuple[np.ndarray, ...]:
    """Hashes of every word with each of its letters blanked, with each left out, and whole.

    A hash is a sum over the letters, so sums of what stands before and after a letter give all
    patterns of a word in time that grows with its length, not with the square of it."""
    lengths = ends - starts
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = _powers(base, int(lengths.max()) + 1)
    here = letters * powers[place] % PRIME
    # a letter after the one left out moves up by one place
    moved = letters * powers[np.maximum(place - 1, 0)] % PRIME
    upto, moved_upto = (np.concatenate([[0], np.cumsum(values)]) for values in (here, moved))
    whole = upto[ends] - upto[starts]
    blanked = np.repeat(whole, lengths) - here + powers[place]
    shortened = upto[:-1] - np.repeat(upto[starts], lengths) + np.repeat(moved_upto[ends], lengths) - moved_upto[1:]
    return blanked % PRIME, shortened % PRIME, whole % PRIME


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, uses, a, b, role)``: the patterns of each word of ``(id, uses, word)``, as 124-bit hashes."""
    for batch in batches:
        sizes = np.cumsum([len(word) for word in batch.column("word").to_pylist()])
        cuts = np.flatnonzero(np.diff(sizes // SLICE_LETTERS)) + 1
        for first, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if first == end:
                continue
            part = batch.slice(first, end - first)
            words = part.column("word").to_pylist()
            # 0 and 1 stand for no letter and a blanked one
            letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) + 2
            ends = np.cumsum([len(word) for word in words])
            starts = np.concatenate([[0], ends[:-1]])
            hashes = [np.concatenate(_pattern_hashes(letters, starts, ends, base)) for base in BASES]
            owner = np.repeat(np.arange(len(words)), ends - starts)
            owners = pa.array(np.concatenate([owner, owner, np.arange(len(words))]))
            role = np.repeat(np.array([BLANKED, SHORTENED, WHOLE], np.int32), [len(owner), len(owner), len(words)])
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(owners), part.column("uses").take(owners), pa.array(hashes[0] << 31 | hashes[1]),
                 pa.array(hashes[2] << 31 | hashes[3]), pa.array(role)], ["id", "uses", "a", "b", "role"])


def spelling_variants(uses: DataFrame, ratio: int = 100) -> DataFrame:
    """``(word, uses, suggestion, suggestion_uses)`` for every word of ``(word, uses)`` that has a
    neighbour with at least ``ratio`` times its uses; the suggestion is its most used neighbour.

    Neighbours meet on a shared pattern: two words that differ in one letter agree once that letter is
    blanked, and a word with a letter more becomes the shorter one once it is deleted.  A pattern has
    few words (the alphabet at one place), so no group grows with the corpus.  Words travel as
    numbers in text order and patterns as hashes, which keeps very long words cheap."""
    if ratio <= 1:
        raise ValueError("ratio must be above 1: a suggestion is more common than the word")
    # sorted first, so that the smaller number is the smaller word
    words = materialize(materialize(uses.select("word", "uses").orderBy("word"))
                        .withColumn("id", F.monotonically_increasing_id()))
    patterns = with_min_partitions(words.where("word IS NOT NULL").select("id", F.col("uses").cast("bigint").alias("uses"), "word")).mapInArrow(
        _patterns, "id bigint, uses bigint, a bigint, b bigint, role int")
    group = Window.partitionBy("a", "b")
    best = lambda role: F.min(F.when(F.col("role") == role, F.struct((-F.col("uses")).alias("rank"), "id"))).over(group)
    neighbour = (F.when(F.col("role") == BLANKED, best(BLANKED)).when(F.col("role") == SHORTENED, best(WHOLE))
                 .otherwise(best(SHORTENED)))
    # a word that is its own best match in a pattern has no more common neighbour there
    found = materialize(
        patterns.select("id", "uses", neighbour.alias("best")).groupBy("id")
        .agg(F.first("uses").alias("uses"), F.min("best").alias("best"))
        .where(-F.col("best.rank") >= F.col("uses") * ratio)
        .select("id", "uses", F.col("best.id").alias("other"), (-F.col("best.rank")).alias("suggestion_uses")))
    named = join_lookup(words.select("id", "word"), found, ["id"])
    return (join_lookup(words.select(F.col("id").alias("other"), F.col("word").alias("suggestion")), named, ["other"])
            .select("word", "uses", "suggestion", "suggestion_uses"))
