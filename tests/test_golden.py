"""A 13-line corpus covering each centre position and each way a record is
dropped, with hand-checked counts, scores, rankings and F-curve."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from collocate.operators import evaluation, ranking
from collocate.plans import pipeline as pl
from collocate.session import fresh_dir
from collocate.sources.lexicon import load_gold_pairs

STOP = ["a", "and", "in", "is", "of", "the", "to"]

LINES = [
    "red fox hunts grey hare\t1950\t4\t4\t2",
    "The Red fox, of the\t1959\t10\t9\t3",
    "fox and the grey hare\t1955\t3\t3\t1",
    "red fox in grey snow\t1951\t2\t2\t2",
    "snow to snow in a\t1952\t5\t5\t1",
    "ice-cream in the café 42\t1900\t1\t1\t1",
    "the tea is in cup\t1909\t60\t50\t9",
    "a cup of hot tea\t1905\t2\t2\t1",
    "red fox hunts grey hare\t1899\t99\t9\t9",
    "of the fox and a\t1950\t7\t7\t7",
    "12 , 34 . !\t1950\t8\t8\t8",
    "red fox\t1950\t6\t6",
    "red fox\t1950\t6\t\t",
]

# (decade, w1, w2, c12, c1, c2, n, pmi)
EXPECTED = [
    (1900, "caf", "icecream", 1, 1, 1, 65, 4.174387),
    (1900, "cup", "hot", 2, 62, 4, 65, -0.645894),
    (1900, "cup", "tea", 60, 62, 62, 65, 0.014463),
    (1900, "hot", "tea", 2, 4, 62, 65, -0.645894),
    (1950, "fox", "grey", 5, 23, 12, 43, -0.249763),
    (1950, "fox", "hunts", 4, 23, 16, 43, -0.760588),
    (1950, "fox", "red", 12, 23, 16, 43, 0.338024),
    (1950, "fox", "snow", 2, 23, 12, 43, -1.166054),
    (1950, "grey", "hare", 3, 12, 7, 43, 0.428996),
    (1950, "grey", "hunts", 4, 12, 16, 43, -0.110001),
    (1950, "hare", "hunts", 4, 7, 16, 43, 0.428996),
    (1950, "hunts", "red", 4, 16, 16, 43, -0.397683),
    (1950, "snow", "snow", 5, 12, 12, 43, 0.400825),
]


def corpus(spark, lines=LINES):
    return spark.createDataFrame(list(enumerate(lines)), "record_key bigint, value string")


@pytest.fixture(scope="module")
def golden(spark):
    stages = pl.Stages(fresh_dir(spark, "golden"))
    scores = pl.score_corpus(corpus(spark), STOP, stages)
    return scores, stages


def test_scores(golden):
    scores, _ = golden
    rows = sorted((r.decade, r.w1, r.w2, r.c12, r.c1, r.c2, r.n, round(r.pmi, 6))
                  for r in scores.collect())
    assert rows == EXPECTED


def test_outcomes(spark, golden):
    _, stages = golden
    got = {(r.outcome, r.decade): r.records for r in pl.load_outcomes(spark, stages).collect()}
    assert got == {("kept", 1950): 5, ("kept", 1900): 3, ("early", 1890): 1,
                   ("unpairable", 1950): 2, ("short", None): 2}
    assert pl.load_quarantine(spark, stages).count() == 2


def test_top_three(golden):
    scores, _ = golden
    top = ranking.top_k_per_decade(scores, 3).orderBy("decade", "rank").collect()
    assert [(r.decade, r.rank, r.w1, r.w2) for r in top] == [
        (1900, 1, "caf", "icecream"), (1900, 2, "cup", "tea"), (1900, 3, "cup", "hot"),
        (1950, 1, "grey", "hare"), (1950, 2, "hare", "hunts"), (1950, 3, "snow", "snow")]


def test_top_k_edges(golden):
    scores, _ = golden
    assert ranking.top_k_per_decade(scores, 0).count() == 0
    assert ranking.top_k_per_decade(scores, -3).count() == 0
    assert ranking.top_k_per_decade(scores, 100).count() == len(EXPECTED)


def gold_table(spark, related, unrelated):
    rows = [(e, True) for e in related] + [(e, False) for e in unrelated]
    return load_gold_pairs(spark.createDataFrame(rows, "entry string, related boolean"))


def test_f_curve(spark, golden):
    scores, _ = golden
    gold = gold_table(spark, ["Red,fox", "hare,grey", "tea,cup", "cup,tea", "caf,icecream",
                              "moon,spoon"], ["hunts,hare", "fox,snow", "hot,cup"])
    curve = {r.threshold: r for r in evaluation.f_curve(scores, gold).collect()}
    assert sorted(curve) == [float(t) for t in range(1, 11)]
    for t in range(1, 5):
        r = curve[float(t)]
        assert (r.tp, r.fp, r.fn, r.tn) == (1, 0, 3, 3)
        assert (r.precision, r.recall, round(r.f1, 6)) == (1.0, 0.25, 0.4)
    for t in range(5, 11):
        r = curve[float(t)]
        assert (r.tp, r.fp, r.fn, r.tn, r.precision, r.recall, r.f1) == (0, 0, 4, 3, 0.0, 0.0, 0.0)


def test_empty_gold_gives_ten_rows(spark, golden):
    scores, _ = golden
    curve = evaluation.f_curve(scores, gold_table(spark, [], [])).collect()
    assert len(curve) == 10 and all(r.tp + r.fp + r.fn + r.tn == 0 and r.f1 == 0 for r in curve)


def test_score_equal_to_threshold_predicts_unrelated(spark):
    # c12 = c1 = c2 = n gives pmi = ln n; with n = e^1 impossible, use a
    # made-up labelled score of exactly 2.0 instead.
    labelled = spark.createDataFrame([(1950, "a", "b", 2.0, True)],
                                     "decade int, w1 string, w2 string, pmi double, related boolean")
    swept = {r.threshold: r.predicted for r in evaluation.sweep_thresholds(labelled).collect()}
    assert swept[1.0] is True and swept[2.0] is False


def test_seven_words_keep_centre_at_two(spark):
    lines = ["one two three four five six seven\t1990\t1\t1\t1"]
    scores = pl.score_corpus(corpus(spark, lines), [], pl.Stages(fresh_dir(spark, "seven")))
    pairs = sorted((r.w1, r.w2) for r in scores.collect())
    assert pairs == sorted(tuple(sorted(("three", w))) for w in
                           ["one", "two", "four", "five", "six", "seven"])


def test_empty_corpus(spark):
    scores = pl.score_corpus(corpus(spark, []), STOP, pl.Stages(fresh_dir(spark, "empty")))
    assert scores.count() == 0
    assert ranking.top_k_per_decade(scores, 10).count() == 0


def test_zero_count_is_quarantined(spark):
    lines = ["red fox runs\t1950\t0\t1\t1", "red fox runs\t1950\t3\t1\t1"]
    stages = pl.Stages(fresh_dir(spark, "zero"))
    scores = pl.score_corpus(corpus(spark, lines), [], stages)
    assert {r.c12 for r in scores.collect()} == {3}
    reasons = [r.reason for r in pl.load_quarantine(spark, stages).collect()]
    assert reasons == ["bad_count"]


def test_pmi_is_finite(golden):
    scores, _ = golden
    assert scores.where(F.col("pmi").isNull() | F.isnan("pmi")).count() == 0
