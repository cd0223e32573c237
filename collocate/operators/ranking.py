"""Sorting and top-k.

Scores are ranked on ``pmi`` rounded to 6 decimals, so floating-point noise
between equal scores cannot decide a tie; ties then fall back to the words
(and decade) in ascending binary order, which makes every order total.

Top-k per group uses ``row_number() <= k`` over a window; up to k = 1000 Spark
plans this with ``WindowGroupLimit``, which keeps only k rows per group inside
each map task before the shuffle.  For larger k, ranks come from global positions
of the sorted rows.  Either way a large group never reaches one task whole.
Global positions are computed without a single-partition window: the sorted
data is checkpointed, partition sizes are counted, and each row's position
is its partition's offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collocate.operators.joins import join_lookup
from collocate.session import materialize

SCORE_DECIMALS = 6
# Spark's default for spark.sql.optimizer.windowGroupLimitThreshold
WINDOW_LIMIT = 1000


def rank_score(pmi: str = "pmi") -> Column:
    """The score used for ordering: pmi rounded to 6 decimals."""
    return F.round(F.col(pmi), SCORE_DECIMALS)


def score_order(with_decade: bool = False) -> list[Column]:
    """Strongest first; ties by (decade,) w1, w2 ascending."""
    order = [rank_score().desc()]
    if with_decade:
        order.append(F.col("decade").asc())
    return order + [F.col("w1").asc(), F.col("w2").asc()]


def top_k_by(df: DataFrame, partition_by: list[str], order: list[Column], k: int,
             rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each partition group (none when k <= 0)."""
    if k <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("int")).where(F.lit(False))
    if k > WINDOW_LIMIT:
        placed = materialize(with_position(df, *partition_by, *order, name="_position"))
        first = placed.groupBy(*partition_by).agg(F.min("_position").alias("_first"))
        return (join_lookup(placed, first, partition_by)
                .withColumn(rank_col, F.col("_position") - F.col("_first") + 1)
                .where(F.col(rank_col) <= k)
                .select(*df.columns, F.col(rank_col).cast("int").alias(rank_col)))
    window = Window.partitionBy(*partition_by).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(window).cast("int"))
            .where(F.col(rank_col) <= k))


def top_k_per_decade(scores: DataFrame, k: int) -> DataFrame:
    """``(decade, rank, w1, w2, pmi)`` for ranks 1..k of each decade."""
    return (top_k_by(scores, ["decade"], score_order(), k)
            .select("decade", "rank", "w1", "w2", "pmi"))


def with_position(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """Sort ``df`` globally and add a 1-based ``position`` column.

    The sort is a range-partitioned shuffle; the sorted result is
    checkpointed so that partition contents are fixed, then each row's
    position is the number of rows in earlier partitions plus its index
    within its own partition.  Only one row per partition reaches the
    offset computation.
    """
    ordered = materialize(df.orderBy(*order))
    indexed = ordered.select("*", F.spark_partition_id().alias("_part"),
                             F.monotonically_increasing_id().alias("_id"))
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    local_index = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (indexed.join(F.broadcast(offsets), "_part")
            .select(*[F.col(c) for c in df.columns],
                    (F.coalesce(F.col("_offset"), F.lit(0)) + local_index + 1)
                    .cast("bigint").alias(name))
            .select(name, *df.columns))


def sort_by_pair(scores: DataFrame) -> DataFrame:
    """Scores by decade, w1, w2 ascending, with positions."""
    return with_position(scores.select("decade", "w1", "w2", "pmi"), "decade", "w1", "w2")


def sort_by_score(scores: DataFrame) -> DataFrame:
    """Scores strongest first (ties by decade, w1, w2), with positions."""
    return with_position(scores.select("decade", "w1", "w2", "pmi"),
                         *score_order(with_decade=True))


def top_pairs_overall(scores: DataFrame, k: int) -> DataFrame:
    """The k strongest ``(decade, w1, w2)`` over all decades together.

    Each task keeps its own k best rows before the single final ranking, so
    only k rows per task are shuffled."""
    cols = ["decade", "w1", "w2", "pmi"]
    if k <= 0:
        return scores.select(F.lit(None).cast("int").alias("rank"), *cols).where(F.lit(False))
    order = score_order(with_decade=True)
    return (scores.select(*cols).orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *cols))


def top_partners_per_word(scores: DataFrame, k: int) -> DataFrame:
    """For each decade and word, its k strongest partners.

    Each pair makes each word a partner of the other (a self-pair once)."""
    forward = scores.select("decade", F.col("w1").alias("word"),
                            F.col("w2").alias("partner"), "c12", "pmi")
    backward = (scores.where(F.col("w1") != F.col("w2"))
                .select("decade", F.col("w2").alias("word"),
                        F.col("w1").alias("partner"), "c12", "pmi"))
    both = forward.unionByName(backward)
    return (top_k_by(both, ["decade", "word"], [rank_score().desc(), F.col("partner").asc()], k)
            .select("decade", "word", "rank", "partner", "c12", "pmi"))


def top_words_per_decade(word_counts: DataFrame, decade_totals: DataFrame, k: int) -> DataFrame:
    """The k words of largest weighted degree per decade, with their share
    ``c / (2n)`` of the decade's total degree."""
    ranked = top_k_by(word_counts, ["decade"], [F.col("c").desc(), F.col("word").asc()], k)
    return (join_lookup(ranked, decade_totals.select("decade", "n"), ["decade"])
            .select("decade", "rank", "word", "c",
                    (F.col("c") / (2 * F.col("n"))).alias("share")))
