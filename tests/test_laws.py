"""Laws of the counts and scores, on generated small corpora."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collocate.operators.cleaning import pair_rows
from collocate.operators.counting import count_pairs, count_words, totals_from_word_counts
from collocate.operators.scoring import score_pairs

VOCAB = ["ab", "cd", "ef", "the", "gh", "ab"]
STOP = ["the"]

rows_strategy = st.lists(
    st.tuples(st.lists(st.sampled_from(VOCAB), min_size=1, max_size=7),
              st.sampled_from([1950, 1960]), st.integers(min_value=1, max_value=50)),
    min_size=1, max_size=12)


def frame(spark, rows):
    data = [(" ".join(words), year - year % 10, occ) for words, year, occ in rows]
    return spark.createDataFrame(data, "ngram string, decade int, occurrences bigint")


def brute_force(rows):
    """Plain-Python counts: the definition, record by record."""
    c12 = Counter()
    for words, year, occ in rows:
        ws = [w for w in words if w not in STOP]
        if len(ws) < 2:
            continue
        m = min((len(ws) - 1) // 2, 2)
        for i, w in enumerate(ws):
            if i != m:
                a, b = sorted((ws[m], w))
                c12[(year - year % 10, a, b)] += occ
    return c12


def collect_counts(spark, rows, repartition=None):
    df = frame(spark, rows)
    if repartition:
        df = df.repartition(repartition)
    pc = count_pairs(pair_rows(df, STOP))
    return {(r.decade, r.w1, r.w2): r.c12 for r in pc.collect()}, pc


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_counts_match_definition_and_laws(spark, rows):
    counts, pc = collect_counts(spark, rows)
    assert counts == dict(brute_force(rows))
    assert all(w1 <= w2 for _, w1, w2 in counts)
    words = count_words(pc)
    totals = {r.decade: r.n for r in totals_from_word_counts(words).collect()}
    by_decade = defaultdict(int)
    for (d, _, _), c in counts.items():
        by_decade[d] += c
    assert totals == dict(by_decade)
    sums = {r.decade: r.s for r in words.groupBy("decade").agg(F.sum("c").alias("s")).collect()}
    assert sums == {d: 2 * n for d, n in by_decade.items()}
    # Splitting one record's weight in two, or repartitioning, changes nothing.
    words0, year0, occ0 = rows[0]
    if occ0 > 1:
        split = [(words0, year0, 1), (words0, year0, occ0 - 1)] + rows[1:]
        assert collect_counts(spark, split)[0] == counts
    assert collect_counts(spark, rows, repartition=3)[0] == counts


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, factor=st.integers(min_value=2, max_value=9))
def test_scaling_leaves_pmi_unchanged(spark, rows, factor):
    def scores(rs):
        pc = count_pairs(pair_rows(frame(spark, rs), STOP))
        wc = count_words(pc)
        return {(r.decade, r.w1, r.w2): round(r.pmi, 9)
                for r in score_pairs(pc, wc, totals_from_word_counts(wc)).collect()}
    scaled = [(w, y, o * factor) for w, y, o in rows]
    assert scores(rows) == scores(scaled)
