"""How much a score hangs on a few n-grams: ranges from a Poisson bootstrap.

The corpus is redrawn many times: each distinct n-gram gets a random Poisson weight of mean 1 that
multiplies its occurrences, and every pair is scored again.  The weights are hashes of the n-gram and
the redraw's number, so any task can compute them, all redraws come from one scan, and the
same seed gives the same ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.cleaning import pair_rows
from collocate.operators.joins import join_lookup
from collocate.session import materialize

# chance of a Poisson weight of at most 0, 1, 2, ...
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])
# up to so many n-grams of a key are kept themselves instead of its counts
FEW = 8


def poisson_weights(draws: np.ndarray, redraws: int) -> np.ndarray:
    """Weights ``(n-grams, redraws + 1)`` from the n-grams' hashes; the first is always 1."""
    mixed = draws.view(np.uint64)[:, None] + np.arange(1, redraws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    even = ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)) / float(1 << 53)
    return np.hstack([np.ones((len(draws), 1), np.int64), np.searchsorted(AT_MOST, even, "right")])


def pack(entries: np.ndarray, redraws: int) -> bytes:
    """A key's ``entries`` (draw, occurrences) as they are if they are few, else its count in every redraw.

    Few entries take less room than the counts, which any task can compute from them."""
    if len(entries) <= FEW:
        return b"\0" + entries.tobytes()
    return _pack_counts((poisson_weights(entries[:, 0].copy(), redraws) * entries[:, 1:]).sum(axis=0))


def _pack_counts(counts: np.ndarray) -> bytes:
    """Counts in the fewest bytes that hold the largest, after that number of bytes."""
    width = next(w for w in (1, 2, 4, 8) if int(counts.max()) < 1 << 8 * w)
    return bytes([width]) + counts.astype(f"u{width}").tobytes()


def unpack(packed: list[bytes], owner: np.ndarray, redraws: int) -> np.ndarray:
    """Counts ``(owners, redraws + 1)``, summed over what :func:`pack` made for each; ``owner`` counts up from 0."""
    counts = np.zeros((owner[-1] + 1 if len(owner) else 0, redraws + 1), np.int64)

    def add(owner: np.ndarray, rows: np.ndarray) -> None:
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        counts[owner[starts]] += np.add.reduceat(rows, starts, axis=0)

    widths = np.array([p[0] for p in packed], np.uint8)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        values = b"".join(packed[i][1:] for i in at)
        if width:
            add(owner[at], np.frombuffer(values, f"u{width}").reshape(len(at), -1).astype(np.int64))
            continue
        entries = np.frombuffer(values, np.int64).reshape(-1, 2)
        owners = np.repeat(owner[at], [len(packed[i]) // 16 for i in at])
        for part in (slice(i, i + 4096) for i in range(0, len(entries), 4096)):
            add(owners[part], poisson_weights(entries[part, 0].copy(), redraws) * entries[part, 1:])
    return counts


def _packed_runs(keys: list[str], redraws: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The packed entries of each key, taken together over its neighbouring rows of a batch."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            new = np.zeros(len(batch), bool)
            new[0] = True
            for key in keys:
                code = batch.column(key).dictionary_encode().indices.to_numpy()
                new[1:] |= code[1:] != code[:-1]
            starts = np.flatnonzero(new)
            entries = np.column_stack([batch.column(c).to_numpy() for c in ("draw", "occurrences")])
            packed = [pack(entries[i:j], redraws) for i, j in zip(starts, [*starts[1:], len(batch)], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(starts)) for k in keys), pa.array(packed, pa.binary())],
                                             [*keys, "counts"])
    return rows


def _joined_parts(redraws: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One packed value for each key from the ``parts`` of it that different tasks or batches packed."""
    def join(parts: list[bytes]) -> bytes:
        if len(parts) == 1:
            return parts[0]
        if not any(p[0] for p in parts) and sum(len(p) // 16 for p in parts) <= FEW:
            return b"\0" + b"".join(p[1:] for p in parts)
        return _pack_counts(unpack(parts, np.zeros(len(parts), np.int64), redraws)[0])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([join(p) for p in batch.column("parts").to_pylist()], pa.binary())
            keys = [c for c in batch.schema.names if c != "parts"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), counts], [*keys, "counts"])
    return rows


def _counts_per_redraw(entries: DataFrame, keys: list[str], redraws: int) -> DataFrame:
    """``keys`` and ``counts``, the packed count of each key in the corpus itself and in every redraw.

    Equal keys are brought together first; Spark splits those with very many n-grams over several
    tasks, whose sums are then added up."""
    schema = ", ".join(f"{k} {dict(entries.dtypes)[k]}" for k in keys) + ", counts binary"
    near = entries.select(*keys, "draw", "occurrences").hint("rebalance", *keys).sortWithinPartitions(*keys)
    parts = near.mapInArrow(_packed_runs(keys, redraws), schema).groupBy(*keys).agg(F.collect_list("counts").alias("parts"))
    return parts.mapInArrow(_joined_parts(redraws), schema)


def _ranges(share: float, redraws: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            stack = lambda name: unpack(batch.column(name).to_pylist(), np.arange(len(batch)), redraws)
            pair = stack("pair")
            used = np.maximum(pair, 1)  # a pair that a redraw lacks scores minus infinity there
            scores = np.log(used) + np.log(np.maximum(stack("total"), 1)) - np.log(np.maximum(stack("first"), 1)) \
                - np.log(np.maximum(stack("second"), 1))
            redrawn = np.sort(np.where(pair[:, 1:] > 0, scores[:, 1:], -np.inf), axis=1)
            tail = max(0, round(share * (redrawn.shape[1] + 1)) - 1)
            low, high = redrawn[:, tail], redrawn[:, -1 - tail]
            bound = lambda values: pa.array(values, mask=np.isinf(values))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("decade", "w1", "w2")), pa.array(scores[:, 0]),
                                              bound(low), bound(high)], ["decade", "w1", "w2", "pmi", "lower", "upper"])
    return rows


def pmi_ranges(ngrams: DataFrame, stop_words: Iterable[str], share: float = 0.05, redraws: int = 160, seed: int = 1) -> DataFrame:
    """``(decade, w1, w2, pmi, lower, upper)`` from usable n-grams ``(ngram, decade, occurrences)``.

    A redrawn score lies below ``lower``, and above ``upper``, with a chance of about ``share`` each.
    ``lower`` is NULL where the pair is missing from more redraws than that."""
    named = ngrams.withColumn("draw", F.xxhash64("ngram", F.lit(seed)))
    entries = materialize(pair_rows(named, stop_words, keep=["draw"]).groupBy("decade", "w1", "w2", "draw")
                          .agg(F.sum("occurrences").cast("bigint").alias("occurrences")))
    ends = (entries.select("decade", F.explode(F.array("w1", "w2")).alias("word"), "draw", "occurrences")
            .groupBy("decade", "word", "draw").agg(F.sum("occurrences").alias("occurrences")))
    whole = entries.groupBy("decade", "draw").agg(F.sum("occurrences").alias("occurrences"))
    pairs = _counts_per_redraw(entries, ["decade", "w1", "w2"], redraws).withColumnRenamed("counts", "pair")
    words = materialize(_counts_per_redraw(ends, ["decade", "word"], redraws))
    totals = materialize(_counts_per_redraw(whole, ["decade"], redraws)).withColumnRenamed("counts", "total")
    for word, counts in (("w1", "first"), ("w2", "second")):
        lookup = words.select("decade", F.col("word").alias(word), F.col("counts").alias(counts))
        pairs = join_lookup(pairs, lookup, ["decade", word])
    schema = "decade int, w1 string, w2 string, pmi double, lower double, upper double"
    return join_lookup(pairs, totals, ["decade"]).mapInArrow(_ranges(share, redraws), schema)
