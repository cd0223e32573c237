"""Document quality rules judged together with the record of their host.

Two hard rules reject a document by itself: fewer than ``min_words`` words, or
more than half of the words inside repeated three-word windows.  Three softer
rules (symbols, repeated lines, word length) also hit good pages now and then,
so they reject a document only where its host breaks that rule often.  A host
that breaks the hard rules nearly always loses its remaining documents too.

Host rates are shrunk towards the corpus by a beta prior estimated from all
hosts, so a host with two documents is not judged on those two alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.stored import stored
from collocate.llm.word_hashes import HashedWords, byte_codes, hashed_words, mix, \
    range_hashes, short_windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = ["failed_hard", "failed_symbols", "failed_lines", "failed_length"]
_DOCUMENT_STEP = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_document(n: int, at: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(at, weights, minlength=n)[:n].astype(np.int64)


def _count(words: HashedWords) -> np.ndarray:
    """The five counts (rows as in COUNTS) of every document of a slice."""
    n, data, offsets = len(words), words.data, words.offsets
    counts = np.zeros((5, n), np.int64)
    counts[0] = np.diff(words.bounds)
    if not len(data):
        return counts
    document = words.documents()
    # code points are the bytes that do not continue another one
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    counts[1] = _per_document(n, document, points[words.ends] - points[words.starts])
    symbols = np.flatnonzero(_SYMBOL[data])
    counts[2] = _per_document(n, np.searchsorted(offsets, symbols, "right") - 1)

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[owner + 1])
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    lines = range_hashes(byte_codes(False)[data], starts, ends)
    _, first = np.unique(mix(lines + owner.astype(np.uint64) * _DOCUMENT_STEP), return_index=True)
    counts[3] = _per_document(n, owner) - _per_document(n, owner[first])

    windows = short_windows(words.hashes, 3)
    if len(windows):
        inside = document[:-2] == document[2:]
        keys = mix(windows + document[:-2].astype(np.uint64) * _DOCUMENT_STEP)[inside]
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        at = np.flatnonzero(inside)[times[which] > 1]
        repeated = np.zeros(len(document), bool)
        for j in range(3):
            repeated[at + j] = True
        counts[4] = _per_document(n, document[repeated])
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.zeros((5, 0), np.int64)]
        for words in hashed_words(batch.column("text")):
            counts.append(_count(words))
        total = np.concatenate(counts, axis=1)
        names = [c for c in batch.schema.names if c not in COUNTS]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), *map(pa.array, total)], [*names, *COUNTS])


def count_text(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts its rules need, over each whole ``text``:
    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier
    line); ``n_repeat_words`` (words inside three-word windows that occur twice
    or more).  Columns of these names are replaced; a null text counts as
    empty."""
    kept = docs.drop(*COUNTS)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
                       + [f"{c} long" for c in COUNTS])
    return kept.mapInArrow(_count_batches, schema)


def _rules(min_words: int) -> dict[str, Column]:
    return {
        "failed_hard": F.expr(f"n_words < {min_words} or 100 * n_repeat_words > 50 * n_words"),
        "failed_symbols": F.expr("10 * n_symbols > n_words"),
        "failed_lines": F.expr("n_dup_lines > 5 and 20 * n_dup_lines > n_words"),
        "failed_length": F.expr("word_chars > 12 * n_words or word_chars < 2 * n_words"),
    }


def host_rates(counted: DataFrame, host: str = "source", min_words: int = 50) -> DataFrame:
    """Shrunk failure rate of every rule for every host: ``host_key`` and one
    ``<rule>_rate`` per rule.  Rows without a host form one group."""
    failures = (counted.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host_key"),
                               *(rule.cast("int").alias(name) for name, rule in _rules(min_words).items()))
                .groupBy("host_key").agg(F.count("*").alias("n"), *(F.sum(r).alias(r) for r in RULES)))
    failures = stored(failures, "host-failures")
    # method of moments over hosts with enough documents to show a rate
    shown = failures.where("n >= 10")
    moments = shown.agg(*(f(F.col(r) / F.col("n")).alias(f"{r}_{k}") for r in RULES
                          for k, f in (("mean", F.avg), ("var", F.var_pop)))).first()
    rates = []
    for rule in RULES:
        mean, var = moments[f"{rule}_mean"] or 0.0, moments[f"{rule}_var"] or 0.0
        mean = min(max(mean, 1e-4), 1 - 1e-4)
        strength = min(max(mean * (1 - mean) / max(var, 1e-9) - 1, 2.0), 1000.0)
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(f"{rule}_rate"))
    return failures.select("host_key", *rates)


def judge(docs: DataFrame, host: str = "source", min_words: int = 50,
          soft_rate: float = 0.02, host_rate: float = 0.95) -> DataFrame:
    """``docs`` with its text counts, ``base_failed`` (a hard rule is broken)
    and ``kept`` (false if ``base_failed``, if a softer rule is broken on a
    host whose shrunk rate for it is above ``soft_rate``, or if the host's
    shrunk rate of hard failures is above ``host_rate``).

    Columns of those names are replaced.  One row comes back per input row.
    """
    docs = docs.drop("base_failed", "kept")
    # longer than any other column's name, so names of their own
    key, rate = (max(docs.columns, key=len) + end for end in ("_host_key", "_rates"))
    rates = stored(host_rates(count_text(docs.select("text", host)), host, min_words), "host-rates")
    rates = rates.select(F.col("host_key").alias(key), F.struct(*(f"{r}_rate" for r in RULES)).alias(rate))
    rules = _rules(min_words)
    soft = [rules[r] & (F.col(f"{rate}.{r}_rate") > soft_rate) for r in RULES[1:]]
    rejected = rules["failed_hard"] | (F.col(f"{rate}.failed_hard_rate") > host_rate) | soft[0] | soft[1] | soft[2]
    return (count_text(docs).withColumn(key, F.coalesce(F.col(host).cast("string"), F.lit("")))
            .join(rates, key)
            .withColumns({"base_failed": rules["failed_hard"], "kept": ~rejected})
            .drop(key, rate))
