"""Text formats of the scores and the two reports.

Score and top-pair lines are ``decade,w1,w2<TAB>pmi``; the F-measure report
has lines ``Threshold: 1.0<TAB>Score<f1>``.  Doubles are printed with Spark's
shortest round-tripping form, so every value parses back to the same double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def score_line(decade="decade", w1="w1", w2="w2", pmi="pmi") -> Column:
    """``decade,w1,w2<TAB>pmi`` for one score."""
    return F.concat(F.concat_ws(",", F.col(decade).cast("string"), F.col(w1), F.col(w2)),
                    F.lit("\t"), F.col(pmi).cast("string"))


def write_scores(scores: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one line per score, sorted by decade, w1, w2 within each file
    (no extra shuffle is spent on a global order)."""
    (scores.select("decade", "w1", "w2", "pmi")
     .sortWithinPartitions("decade", "w1", "w2")
     .select(score_line().alias("value"))
     .write.mode(mode).text(path))


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """``value`` lines to ``(decade, w1, w2, pmi)``.  The decade is the part
    of the key before the first comma."""
    parts = F.split(F.col("value"), "\t", 2)
    key = F.split(F.get(parts, 0), ",")
    return lines.select(F.get(key, 0).cast("int").alias("decade"),
                        F.get(key, 1).alias("w1"),
                        F.get(key, 2).alias("w2"),
                        F.get(parts, 1).cast("double").alias("pmi"))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Load every score line under ``path`` (all part files)."""
    return parse_score_lines(spark.read.text(path))


def write_top_pairs(top_pairs: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write the top-pairs report as one file ordered by exact score,
    descending, then decade, w1, w2.  The report has at most k
    rows per decade, so a single ordered file is cheap.  Returns the lines
    with their 1-based position."""
    from collocate.operators.ranking import with_position

    lines = with_position(top_pairs, F.col("pmi").desc(), "decade", "w1", "w2")
    out = lines.select("position", score_line().alias("line"))
    (out.repartition(1).sortWithinPartitions("position")
     .select(F.col("line").alias("value")).write.mode(mode).text(path))
    return out


def f_curve_line(threshold="threshold", f1="f1") -> Column:
    return F.concat(F.lit("Threshold: "), F.format_string("%.1f", F.col(threshold)),
                    F.lit("\tScore"), F.col(f1).cast("string"))


def write_f_curve(f_curve: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write one report line per threshold, ascending.  Returns
    ``(threshold, line)``."""
    out = f_curve.select("threshold", f_curve_line().alias("line"))
    (out.repartition(1).sortWithinPartitions("threshold")
     .select(F.col("line").alias("value")).write.mode(mode).text(path))
    return out
