"""Periods in which a word was used much more than usual, by a two-state burst model.

In every year with any text a word is in its normal state or in a burst, in which it is used twice as
often.  Both states give the year's uses a likelihood; entering a burst costs extra.  The
cheapest sequence of states over all years marks the bursts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.session import materialize

# costs closer than this, relative to their size, are equal
SAME = 1e-12


def _burst_steps(gain: np.ndarray, entry: float) -> np.ndarray:
    """Which steps ``(words, steps)`` are bursts, given how much cheaper each is as a burst.
    Of equally cheap choices the one with fewer burst steps holds."""
    words, steps = gain.shape
    normal, burst = np.zeros((2, words)), np.stack([np.full(words, np.inf), np.zeros(words)])  # cost, burst steps
    from_burst = np.zeros((2, steps, words), bool)

    def cheaper(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = np.isclose(a[0], b[0], rtol=SAME, atol=SAME)
        return np.where(same, a[1] < b[1], a[0] < b[0])

    for t in range(steps):
        entered = normal + np.array([[entry], [0]])
        from_burst[0, t], from_burst[1, t] = cheaper(burst, normal), ~cheaper(entered, burst)
        normal, burst = (np.where(from_burst[0, t], burst, normal),
                         np.where(from_burst[1, t], burst, entered) + np.stack([-gain[:, t], np.ones(words)]))
    state, found = cheaper(burst, normal), np.zeros((words, steps), bool)
    for t in range(steps - 1, -1, -1):
        found[:, t] = state
        state = np.where(state, from_burst[1, t], from_burst[0, t])
    return found


def _find_bursts(years: np.ndarray, totals: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = batch.column("series")
            row = np.repeat(np.arange(len(batch)), series.value_lengths().to_numpy())
            year, count = (series.flatten().field(i).to_numpy() for i in range(2))
            uses = np.zeros((len(batch), len(years)), np.int64)
            uses[row, np.searchsorted(years, year)] = count
            usual = uses.sum(axis=1) / totals.sum()
            able = np.flatnonzero((2 * usual < 1) & (usual > 0))
            uses, usual = uses[able], usual[able, None]
            gain = uses * np.log(2) + (totals - uses) * (np.log1p(-2 * usual) - np.log1p(-usual))
            burst = np.pad(_burst_steps(gain, np.log(len(years))), ((0, 0), (1, 1))).astype(np.int8)
            change = np.diff(burst, axis=1)
            (word, first), (_, after) = np.nonzero(change == 1), np.nonzero(change == -1)
            summed = lambda values: (lambda s: s[word, after] - s[word, first])(np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0))))
            yield pa.RecordBatch.from_pydict({
                "word": batch.column("word").take(pa.array(able[word])), "first_year": years[first].astype(np.int32),
                "last_year": years[after - 1].astype(np.int32), "uses": summed(uses), "strength": summed(gain)})
    return rows


def word_bursts(uses: DataFrame) -> DataFrame:
    """``(word, first_year, last_year, uses, strength)`` of every burst in ``(word, year, uses)``.

    A word has one value a year, so its series fits one row.  ``strength`` is how much cheaper the
    years are as a burst, without the cost of entering it."""
    uses = materialize(uses.select("word", "year", "uses"))
    totals = uses.groupBy("year").agg(F.sum("uses").alias("total")).orderBy("year").collect()
    schema = "word string, first_year int, last_year int, uses long, strength double"
    if not totals:
        return uses.sparkSession.createDataFrame([], schema)
    series = uses.groupBy("word").agg(F.collect_list(F.struct("year", "uses")).alias("series"))
    years, total = np.array([r.year for r in totals]), np.array([r.total for r in totals])
    return series.mapInArrow(_find_bursts(years, total), schema)
