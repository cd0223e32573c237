"""Approximate answers whose working state stays small.

* Distinct pairs and words per decade: HyperLogLog++ (``approx_count_distinct``),
  whose per-task registers merge before the shuffle.
* Pair-count lookups: a count-min sketch held as a DataFrame of
  ``(decade, row, col, count)`` cells.  Building it is a sum over a fixed
  number of groups, so map-side aggregation shrinks the shuffle to the
  sketch's own size; estimates never undercount.
* Heavy words: a word holding a share ``phi`` of a decade's weight holds at
  least that share inside some task's input, so each task proposes at most
  ``1/phi`` words per decade, which include all above ``phi`` of its own weight; a
  second pass counts just those candidates exactly.
* PMI quantiles: ``percentile_approx`` per decade.
* Sampling: a per-record hash decides membership, so the same seed gives
  the same sample however the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import bounded_broadcast
from collocate.session import materialize

QUANTILE_LEVELS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_distinct_per_decade(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(decade, est_pairs, est_words)`` from weighted canonical pair rows."""
    keyed = pairs.select(
        "decade",
        F.explode(F.array(
            F.struct(F.lit("pair").alias("kind"), F.concat_ws(" ", "w1", "w2").alias("key")),
            F.struct(F.lit("word").alias("kind"), F.col("w1").alias("key")),
            F.struct(F.lit("word").alias("kind"), F.col("w2").alias("key")))).alias("k"))
    est = (keyed.groupBy("decade", "k.kind")
           .agg(F.approx_count_distinct("k.key", rsd).alias("est")))
    return (est.groupBy("decade")
            .agg(F.max(F.when(F.col("kind") == "pair", F.col("est"))).cast("double").alias("est_pairs"),
                 F.max(F.when(F.col("kind") == "word", F.col("est"))).cast("double").alias("est_words")))


def _cell(row: int, width: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col("w1"), F.col("w2"), F.lit(row)), F.lit(width))


def count_min_dimensions(eps: float, delta: float) -> tuple[int, int]:
    """Width and depth giving error <= eps * n with probability 1 - delta."""
    return int(math.ceil(math.e / eps)), int(math.ceil(math.log(1.0 / delta)))


def count_min_sketch(pairs: DataFrame, width: int, depth: int) -> DataFrame:
    """Per-decade count-min sketch of pair weights: ``(decade, row, col, count)``."""
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("row"), _cell(r, width).alias("col"))
                               for r in range(depth)])).alias("cell")
    return (pairs.select("decade", "occurrences", rows)
            .groupBy("decade", "cell.row", "cell.col")
            .agg(F.sum("occurrences").cast("bigint").alias("count")))


def count_min_lookup(keys: DataFrame, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """Estimate ``est_c12`` for each ``(decade, w1, w2)`` of ``keys``: the
    minimum over the sketch rows of the pair's cell.  The sketch has a fixed
    number of cells per decade, so it is the broadcast side."""
    cells = keys.select("decade", "w1", "w2", F.explode(F.array(
        *[F.struct(F.lit(r).alias("row"), _cell(r, width).alias("col"))
          for r in range(depth)])).alias("cell")).select("decade", "w1", "w2", "cell.row", "cell.col")
    return (cells.join(bounded_broadcast(sketch), ["decade", "row", "col"])
            .groupBy("decade", "w1", "w2").agg(F.min("count").cast("bigint").alias("est_c12")))


def word_weights(pairs: DataFrame) -> DataFrame:
    """``(decade, word, weight)``: each pair row adds its weight to both ends."""
    return pairs.select("decade", F.explode(F.array("w1", "w2")).alias("word"), "occurrences")


def _local_heavy(phi: float):
    """Per task: at most ``1/phi`` words a decade, with every word among them that holds at least
    ``phi`` of the task's own weight there, plus one row per decade (word NULL) carrying the task's
    total weight.

    Batches are added up one after the other.  Where more words are left, all lose the weight of the first
    one too many (Misra and Gries), which never removes a heavy word and bounds the task's memory."""
    kept_words = math.ceil(1 / phi)

    def propose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        add_up = lambda frames, keys: pd.concat(frames).groupby(keys, sort=False)["weight"].sum().reset_index()
        sums = totals = None
        for batch in batches:
            if not len(batch):
                continue
            batch = batch.rename(columns={"occurrences": "weight"})
            totals = add_up([totals, batch[["decade", "weight"]]], ["decade"])
            sums = add_up([sums, batch], ["decade", "word"]).sort_values("weight", ascending=False)
            place = sums.groupby("decade").cumcount()
            excess = sums[place == kept_words].set_index("decade")["weight"]
            sums["weight"] -= excess.reindex(sums["decade"], fill_value=0).to_numpy()
            sums = sums[(place < kept_words) & (sums["weight"] > 0)]
        if totals is not None:
            yield pd.concat([sums, totals.assign(word=None)], ignore_index=True)[["decade", "word", "weight"]]
    return propose


def heavy_words(pairs: DataFrame, phi: float = 0.01) -> DataFrame:
    """Words whose weighted degree is at least ``phi`` of their decade's
    total degree W = 2n, with their counts ``est_c`` (exact for candidates).

    Two passes over the pair rows: the first proposes candidates and sums
    the decade totals, the second counts only the candidates."""
    weights = word_weights(pairs)
    proposed = materialize(weights.mapInPandas(_local_heavy(phi),
                                               "decade int, word string, weight bigint"))
    candidates = proposed.where(F.col("word").isNotNull()).select("decade", "word").distinct()
    totals = (proposed.where(F.col("word").isNull()).groupBy("decade")
              .agg(F.sum("weight").alias("w_total")))
    counted = (weights.join(bounded_broadcast(candidates), ["decade", "word"], "left_semi")
               .groupBy("decade", "word").agg(F.sum("occurrences").cast("bigint").alias("est_c")))
    return (counted.join(bounded_broadcast(totals), "decade")
            .where(F.col("est_c") >= F.lit(phi) * F.col("w_total"))
            .select("decade", "word", "est_c"))


def pmi_quantiles(scores: DataFrame, levels: Sequence[float] = QUANTILE_LEVELS,
                  accuracy: int = 10_000) -> DataFrame:
    """``(decade, q, value)``: approximate PMI quantiles per decade (rank
    error at most 1/accuracy of the decade's score count)."""
    qs = [float(q) for q in levels]
    values = F.percentile_approx("pmi", qs, accuracy)
    return (scores.groupBy("decade").agg(values.alias("values"))
            .select("decade", F.posexplode("values").alias("i", "value"))
            .select("decade", F.get(F.array(*[F.lit(q) for q in qs]), F.col("i")).alias("q"),
                    "value"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row is kept with probability ``fraction``,
    decided by a seeded hash of its key (reproducible, partition-independent)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale)) / F.lit(float(scale))
    return df.where(u < F.lit(fraction))
