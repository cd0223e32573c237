"""How well a PMI threshold separates labelled related pairs from unrelated ones.

Every scored ``(decade, w1, w2)`` whose pair is labelled counts once per
threshold.  A score predicts *related* when its value rounded to 6 decimals
is strictly above the threshold.  Unlabelled scores and labelled pairs that
were never scored are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.operators.cleaning import StopWords
from collocate.operators.joins import join_lookup
from collocate.operators.ranking import rank_score
from collocate.session import materialize

THRESHOLDS = tuple(float(t) for t in range(1, 11))
CONFUSION = ("tp", "fp", "fn", "tn")


def label_scores(scores: DataFrame, gold: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Scores of labelled pairs: ``(decade, w1, w2, pmi, related)`` plus any
    extra score columns in ``keep``.  The labels are the small side."""
    cols = ["decade", "w1", "w2", *keep, "pmi"]
    return (join_lookup(scores.select(*cols), gold.select("w1", "w2", "related"), ["w1", "w2"])
            .select(*cols, "related"))


def _threshold_array(thresholds: Iterable[float]) -> Column:
    return F.array(*[F.lit(float(t)) for t in thresholds])


def sweep_thresholds(labelled: DataFrame, thresholds: Iterable[float] = THRESHOLDS) -> DataFrame:
    """One row per labelled score and threshold with ``predicted``.
    Thresholds come from a small literal array, exploded per row."""
    return labelled.select(
        F.explode(_threshold_array(thresholds)).alias("threshold"),
        "decade", "w1", "w2", "related",
        (rank_score() > F.col("threshold")).alias("predicted"))


def _tallies() -> list[Column]:
    related, predicted = F.col("related"), F.col("predicted")
    return [F.count_if(related & predicted).alias("tp"),
            F.count_if(~related & predicted).alias("fp"),
            F.count_if(related & ~predicted).alias("fn"),
            F.count_if(~related & ~predicted).alias("tn")]


def threshold_table(spark: SparkSession, thresholds: Iterable[float] = THRESHOLDS) -> DataFrame:
    return spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")


def confusion_counts(predictions: DataFrame, thresholds: Iterable[float] = THRESHOLDS) -> DataFrame:
    """``(threshold, tp, fp, fn, tn)``: exactly one row per threshold, zeros
    where nothing is labelled."""
    thresholds = list(thresholds)
    counts = predictions.groupBy("threshold").agg(*_tallies())
    return (threshold_table(predictions.sparkSession, thresholds)
            .join(F.broadcast(counts), "threshold", "left")
            .fillna(0, list(CONFUSION))
            .select("threshold", *[F.col(c).cast("bigint").alias(c) for c in CONFUSION]))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def f_measure(confusion: DataFrame) -> DataFrame:
    """Add precision, recall and F1, each 0 when its denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    with_pr = confusion.withColumns({
        "precision": _ratio(tp.cast("double"), tp + fp),
        "recall": _ratio(tp.cast("double"), tp + fn),
    })
    p, r = F.col("precision"), F.col("recall")
    return with_pr.withColumn("f1", _ratio(2 * p * r, p + r))


def f_curve(scores: DataFrame, gold: DataFrame, thresholds: Iterable[float] = THRESHOLDS) -> DataFrame:
    """Pooled F-curve of ``scores`` against the canonical labels ``gold``."""
    thresholds = list(thresholds)
    return f_measure(confusion_counts(sweep_thresholds(label_scores(scores, gold), thresholds),
                                      thresholds))


def f_curve_per_decade(scores: DataFrame, gold: DataFrame,
                       thresholds: Iterable[float] = THRESHOLDS) -> DataFrame:
    """F-curve per decade, for every decade with a score; decades with no
    labelled score get zero counts and measures."""
    thresholds = list(thresholds)
    counts = (sweep_thresholds(label_scores(scores, gold), thresholds)
              .groupBy("decade", "threshold").agg(*_tallies()))
    grid = (scores.select("decade").distinct()
            .select("decade", F.explode(_threshold_array(thresholds)).alias("threshold")))
    confusion = (grid.join(counts, ["decade", "threshold"], "left")
                 .fillna(0, list(CONFUSION))
                 .select("decade", "threshold",
                         *[F.col(c).cast("bigint").alias(c) for c in CONFUSION]))
    return f_measure(confusion)


def best_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the largest F1; the smallest threshold wins ties.
    The curve has one row per threshold, so this is a small sort."""
    return (curve.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)
            .select("threshold", "f1", "precision", "recall"))


def gold_coverage(scores: DataFrame, gold: DataFrame, stop_words: StopWords) -> DataFrame:
    """For every labelled pair: in how many decades it is scored, its best
    score, and whether a word of it is a stop entry (such pairs can never be
    scored)."""
    if isinstance(stop_words, DataFrame):
        # only entries that are part of a labelled pair matter here
        words = gold.select(F.explode(F.array("w1", "w2")).alias("word")).distinct()
        stop_words = [r.word for r in words.join(stop_words, "word", "left_semi").collect()]
    stop = sorted(set(stop_words))
    labelled = label_scores(scores, gold)
    per_pair = labelled.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("decades"),
                                                F.max("pmi").alias("max_pmi"))
    is_stop = (F.col("w1").isin(stop) | F.col("w2").isin(stop)) if stop else F.lit(False)
    return (gold.join(per_pair, ["w1", "w2"], "left")
            .select("w1", "w2", "related",
                    F.coalesce(F.col("decades"), F.lit(0)).cast("bigint").alias("decades"),
                    "max_pmi", is_stop.alias("has_stop_word")))


def gold_pair_history(scores: DataFrame, gold: DataFrame) -> DataFrame:
    """Each labelled pair's score per decade with its score in the nearest
    earlier scored decade.  A pair has at most one row per decade, so each
    window group is small."""
    labelled = label_scores(scores, gold, keep=["c12"])
    window = Window.partitionBy("w1", "w2").orderBy("decade")
    return labelled.select("w1", "w2", "decade", "related", "c12", "pmi",
                           F.lag("pmi").over(window).alias("previous_pmi"))


def compare_measures(labelled: DataFrame) -> DataFrame:
    """``(measure, related, unrelated, auc)`` for pmi, the pair count, the Dice
    coefficient and the t-score of labelled scores.

    ``auc`` is the share of all combinations of a related and an unrelated row in
    which the related one has the higher value (equal values count one half);
    NULL if a label has no row.  Equal values are merged first, and the rows
    below each value are counted from sums per sorted partition, so neither the
    combinations nor all values of a measure meet in one task."""
    c12, c1, c2, n = (F.col(c).cast("double") for c in ("c12", "c1", "c2", "n"))
    measures = {"pmi": rank_score(), "count": c12, "dice": 2 * c12 / (c1 + c2),
                "t_score": (c12 - c1 * c2 / n) / F.sqrt(c12)}
    named = F.create_map(*(part for name, value in measures.items() for part in (F.lit(name), value)))
    values = (labelled.select("related", F.explode(named).alias("measure", "value"))
              .groupBy("measure", "value")
              .agg(F.count_if("related").alias("yes"), F.count_if(~F.col("related")).alias("no")))
    # the checkpoint fixes which partition holds which values
    ordered = materialize(values.orderBy("measure", "value")).withColumn("part", F.spark_partition_id())
    earlier = Window.partitionBy("measure").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy("measure", "part").agg(F.sum("no").alias("part_no"))
             .select("measure", "part", F.coalesce(F.sum("part_no").over(earlier), F.lit(0)).alias("no_before")))
    lower = Window.partitionBy("measure", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("no_before") + F.coalesce(F.sum("no").over(lower), F.lit(0))
    sums = (ordered.join(parts, ["measure", "part"])
            .withColumn("wins", F.col("yes") * (below + F.col("no") / 2))
            .groupBy("measure").agg(F.sum("yes").alias("related"), F.sum("no").alias("unrelated"),
                                    F.sum("wins").alias("wins")))
    names = labelled.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    combinations = F.col("related").cast("double") * F.col("unrelated")
    return names.join(sums, "measure", "left").select(
        "measure", F.coalesce("related", F.lit(0)).alias("related"),
        F.coalesce("unrelated", F.lit(0)).alias("unrelated"),
        F.when(combinations > 0, F.col("wins") / combinations).alias("auc"))
