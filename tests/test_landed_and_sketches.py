"""Landed-row merges, approximate answers, components and the classifier,
each checked against an exact or brute-force version."""

from __future__ import annotations

import itertools
import datetime as dt
import math
import os
import weakref
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from collocate.operators import counting, evaluation, graph, sketches
from collocate.operators.joins import MAX_BROADCAST_BYTES_CONF
from collocate.operators.landed import current_rows, current_years, valid_rows
from collocate.plans import incremental, jobs, tables
from collocate.session import fresh_dir
from collocate.streaming.sources import LANDED_SCHEMA

T0 = dt.datetime(2026, 3, 10, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)

# Made-up landed deliveries around a cut-off at T0 + 5 days.
LANDED = [
    ("red fox hunts grey hare", 1950, 4, 1, 1, T0),
    ("red fox hunts grey hare", 1950, 6, 1, 1, T0 + 7 * DAY),       # replaces after cut-off
    ("cold snow falls", 1960, 3, 1, 1, T0 + DAY),
    ("cold snow falls", 1960, None, 1, 1, T0 + 8 * DAY),             # invalid, old row stays
    ("grey hare runs", 1970, 2, 1, 1, T0 + 2 * DAY),
    ("grey hare runs", 1970, 2, 1, 1, T0 + 2 * DAY),                 # exact repeat
    ("new words arrive", 1980, 5, 1, 1, T0 + 6 * DAY),               # new key in the batch
    ("late old row", 1950, 9, 1, 1, T0 + 3 * DAY),
    ("late old row", 1950, 1, 1, 1, T0 + 6 * DAY),                   # revised count
]
STOP = ["the"]


def landed(spark):
    return spark.createDataFrame(LANDED, LANDED_SCHEMA)


def exact_pairs(spark, df):
    rows = current_rows(valid_rows(df)).select("ngram", "year", "occurrences")
    return {(r.decade, r.w1, r.w2): r.c12
            for r in counting.count_pairs(incremental.rows_to_pairs(rows, STOP)).collect()}


def test_merge_equals_full_recompute_and_is_idempotent(spark):
    df = landed(spark)
    cutoff = T0 + 5 * DAY
    state = incremental.LandedState(fresh_dir(spark, "merge"))
    incremental.build_state(df.where(F.col("loaded_at") <= cutoff), STOP, state)
    batch = df.where(F.col("loaded_at") > cutoff)
    incremental.merge_batch(batch, STOP, state)
    once = {(r.decade, r.w1, r.w2): r.c12 for r in incremental.load_pair_counts(spark, state).collect()}
    assert once == exact_pairs(spark, df)
    delta = incremental.merge_batch(batch, STOP, state)
    assert delta.count() == 0
    twice = {(r.decade, r.w1, r.w2): r.c12 for r in incremental.load_pair_counts(spark, state).collect()}
    assert twice == once


def test_refresh_touches_only_changed_decades(spark):
    df = landed(spark)
    cutoff = T0 + 5 * DAY
    state = incremental.LandedState(fresh_dir(spark, "refresh"))
    incremental.build_state(df.where(F.col("loaded_at") <= cutoff), STOP, state)
    incremental.refresh_scores(spark, state)
    incremental.merge_batch(df.where(F.col("loaded_at") > cutoff), STOP, state)
    # a repeated merge changes nothing, and the refresh still knows what is stale
    incremental.merge_batch(df.where(F.col("loaded_at") > cutoff), STOP, state)
    assert incremental.refresh_scores(spark, state) == [1950, 1980]
    assert incremental.refresh_scores(spark, state) == []
    got = {(r.decade, r.w1, r.w2): round(r.pmi, 9) for r in incremental.load_scores(spark, state).collect()}
    want = {(r.decade, r.w1, r.w2): round(r.pmi, 9)
            for r in incremental.score_landed(df, STOP).collect()}
    assert got == want


@pytest.fixture(scope="module")
def small_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return jobs._pair_rows(spark, folder), folder


def test_approx_distinct_within_five_percent(spark, small_pairs):
    pairs, _ = small_pairs
    est = {r.decade: r for r in sketches.approx_distinct_per_decade(pairs).collect()}
    exact_pairs = {r.decade: r.n for r in pairs.select("decade", "w1", "w2").distinct()
                   .groupBy("decade").agg(F.count(F.lit(1)).alias("n")).collect()}
    words = pairs.select("decade", F.explode(F.array("w1", "w2")).alias("w")).distinct()
    exact_words = {r.decade: r.n for r in words.groupBy("decade")
                   .agg(F.count(F.lit(1)).alias("n")).collect()}
    for decade, n in exact_pairs.items():
        assert abs(est[decade].est_pairs - n) <= 0.05 * n
        assert abs(est[decade].est_words - exact_words[decade]) <= 0.05 * exact_words[decade]


def test_count_min_never_undercounts(spark, small_pairs):
    pairs, _ = small_pairs
    width, depth = sketches.count_min_dimensions(0.001, 0.001)
    sketch = sketches.count_min_sketch(pairs, width, depth)
    exact = counting.count_pairs(pairs)
    est = sketches.count_min_lookup(exact.select("decade", "w1", "w2"), sketch, width, depth)
    totals = counting.count_decades(exact)
    joined = exact.join(est, ["decade", "w1", "w2"]).join(totals, "decade")
    assert joined.count() == exact.count()
    assert joined.where(F.col("est_c12") < F.col("c12")).count() == 0
    share = (joined.groupBy("decade")
             .agg(F.avg((F.col("est_c12") <= F.col("c12") + 0.001 * F.col("n")).cast("double"))
                  .alias("ok")).collect())
    assert all(r.ok >= 0.99 for r in share)


def test_heavy_words_bounds(spark, small_pairs):
    pairs, _ = small_pairs
    heavy = {(r.decade, r.word): r.est_c for r in sketches.heavy_words(pairs, 0.01).collect()}
    exact = counting.count_words(counting.count_pairs(pairs))
    totals = {r.decade: 2 * r.n for r in counting.count_decades(counting.count_pairs(pairs)).collect()}
    for r in exact.collect():
        w = totals[r.decade]
        if r.c >= 0.01 * w:
            assert (r.decade, r.word) in heavy
        if (r.decade, r.word) in heavy:
            assert r.c >= 0.005 * w
            assert r.c <= heavy[(r.decade, r.word)] <= r.c + 0.005 * w


def test_heavy_word_proposals_keep_no_earlier_batches():
    seen = []

    def batches():
        for i in range(30):
            assert sum(ref() is not None for ref in seen) <= 2
            rare = pd.DataFrame({"decade": 1950, "word": [f"rare{i}x{j}" for j in range(500)], "occurrences": 1})
            rare.loc[:9, "word"] = "often"
            seen.append(weakref.ref(rare))
            yield rare
            del rare

    (found,) = sketches._local_heavy(0.01)(batches())
    assert found[found["word"].isna()]["weight"].tolist() == [15_000]
    assert "often" in set(found["word"]) and len(found) <= 101


def test_pmi_quantiles_rank_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scores = jobs.score_corpus(spark, folder)
    by_decade = defaultdict(list)
    for r in scores.select("decade", "pmi").collect():
        by_decade[r.decade].append(r.pmi)
    quantiles = sketches.pmi_quantiles(scores).collect()
    for r in quantiles:
        values = sorted(by_decade[r.decade])
        m = len(values)
        below = sum(v < r.value for v in values)
        at_most = sum(v <= r.value for v in values)
        assert below - 0.01 * m <= r.q * m <= at_most + 0.01 * m + 1


def test_sample_is_reproducible_and_sized(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lines = tables.lines(spark, folder)
    n = lines.count()
    a = {r.record_key for r in sketches.hash_sample(lines, "record_key", 0.01, 7).collect()}
    b = {r.record_key for r in sketches.hash_sample(lines.repartition(3), "record_key", 0.01, 7)
         .collect()}
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    # A made-up chain that needs several rounds, plus a separate pair.
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("q", "z"), ("z", "y")]
    scores = spark.createDataFrame(
        [(1950, min(a, b), max(a, b), 9.0) for a, b in edges] + [(1950, "m", "m", 9.0),
                                                                  (1950, "m", "n", 1.0)],
        "decade int, w1 string, w2 string, pmi double")
    got = {r.word: (r.component, r.size) for r in graph.word_graph_components(scores, 5.0).collect()}
    assert got == union_find_components(edges)


def test_components_of_a_long_chain(spark):
    links = spark.range(500, 0, -1).selectExpr("id as src", "id - 1 as dst")
    found = graph.connected_components(links.union(spark.createDataFrame([(900, 900)], links.schema))).collect()
    assert len(found) == 502
    assert all(r.component == (900 if r.node == 900 else 0) for r in found)


def test_components_on_corpus_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scores = jobs.score_corpus(spark, folder)
    got = {(r.decade, r.word): (r.component, r.size)
           for r in graph.word_graph_components(scores, 5.0).collect()}
    by_decade = defaultdict(list)
    for r in scores.where((F.col("w1") != F.col("w2")) & (F.round("pmi", 6) > 5.0)).collect():
        by_decade[r.decade].append((r.w1, r.w2))
    want = {(d, w): v for d, es in by_decade.items() for w, v in union_find_components(es).items()}
    assert got == want


def test_classifier_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    predictions = jobs.relatedness_classifier(spark, folder)
    labels = tables.gold(spark, folder)
    labelled = predictions.join(labels, ["w1", "w2"])
    c = labelled.agg(F.count_if(F.col("predicted") & F.col("related")).alias("tp"),
                     F.count_if(F.col("predicted") & ~F.col("related")).alias("fp"),
                     F.count_if(~F.col("predicted") & F.col("related")).alias("fn")).first()
    f1 = 2 * c.tp / (2 * c.tp + c.fp + c.fn) if c.tp else 0.0
    best = evaluation.best_threshold(jobs.f_measure(spark, folder)).first().f1
    assert f1 >= best - 0.05
    assert predictions.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert predictions.count() == jobs.score_corpus(spark, folder).count()


def test_approx_pair_counts_job_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    est = jobs.approx_pair_counts(spark, folder)
    exact = jobs.count_pairs(spark, folder)
    totals = counting.count_decades(exact)
    joined = exact.join(est, ["decade", "w1", "w2"], "left").join(totals, "decade")
    assert joined.where(F.col("est_c12").isNull() | (F.col("est_c12") < F.col("c12"))).count() == 0
    within = (joined.groupBy("decade")
              .agg(F.avg((F.col("est_c12") <= F.col("c12") + 0.001 * F.col("n")).cast("double"))
                   .alias("ok")).collect())
    assert all(r.ok >= 0.99 for r in within)
    assert est.count() == exact.count()


def test_merge_rewrites_only_touched_decades(spark):
    df = landed(spark)
    cutoff = T0 + 5 * DAY
    state = incremental.LandedState(fresh_dir(spark, "touched"))
    incremental.build_state(df.where(F.col("loaded_at") <= cutoff), STOP, state)
    before = {(t, d): v for t, d, v in state.manifest(spark)}
    # A made-up delivery for the 1980s only.
    batch = spark.createDataFrame([("fresh pair words", 1985, 2, 1, 1, T0 + 9 * DAY)], LANDED_SCHEMA)
    incremental.merge_batch(batch, STOP, state)
    after = {(t, d): v for t, d, v in state.manifest(spark)}
    changed = {key for key in after if before.get(key) != after[key]}
    assert changed == {("current", 1980), ("pairs", 1980)}
    merged = {(r.decade, r.w1, r.w2): r.c12 for r in incremental.load_pair_counts(spark, state).collect()}
    assert merged == exact_pairs(spark, df.where(F.col("loaded_at") <= cutoff).unionByName(batch))


def test_sampled_scores_are_a_subset_of_full_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sampled = jobs.sampled_scores(spark, folder, fraction=0.2)
    full = jobs.score_corpus(spark, folder)
    joined = sampled.alias("s").join(full.alias("f"), ["decade", "w1", "w2"], "left")
    assert joined.where(F.col("f.c12").isNull() | (F.col("s.c12") > F.col("f.c12"))).count() == 0
    share = (sampled.agg(F.sum("c12")).first()[0] or 0) / full.agg(F.sum("c12")).first()[0]
    assert 0.05 < share < 0.5


def test_merges_store_only_changed_ngrams_and_many_versions_become_one(spark):
    # Made-up deliveries: a late one, one that replaces a row, repeats, and one n-gram that changes again and again.
    state = incremental.LandedState(fresh_dir(spark, "versions"))
    first = [(f"red fox {a}{b}", 1950 + i % 3, 4, 1, 1, T0) for i, (a, b) in enumerate(itertools.product("abcde", "abcde"))]
    rows = spark.createDataFrame(first, LANDED_SCHEMA)
    incremental.build_state(rows, STOP, state)
    for day in range(1, incremental.MOST_VERSIONS + 3):
        batch = spark.createDataFrame([("red fox aa", 1950, 4 + day, 1, 1, T0 + day * DAY),
                                       ("red fox ab", 1951, 9, 1, 1, T0 - DAY)], LANDED_SCHEMA)
        incremental.merge_batch(batch, STOP, state)
        rows = rows.union(batch)
        if day == 1:
            version = [v for t, d, v in state.manifest(spark) if t == "current"][-1]
            assert spark.read.parquet(f"{state.current_table}/decade=1950/version={version}").count() == 2
    assert sum(t == "current" for t, _, _ in state.manifest(spark)) < incremental.MOST_VERSIONS
    pairs = lambda: {(r.decade, r.w1, r.w2): r.c12 for r in incremental.load_pair_counts(spark, state).collect()}
    assert pairs() == exact_pairs(spark, rows)
    # the late delivery was never current, and counts once the first load is withdrawn
    incremental.withdraw_loads(rows, F.lit(T0), F.lit(T0 + DAY), STOP, state)
    assert pairs() == exact_pairs(spark, rows.where((F.col("loaded_at") < F.lit(T0)) | (F.col("loaded_at") >= F.lit(T0 + DAY))))


def test_merges_compare_only_ngrams_stored_with_other_deliveries(spark):
    # Made-up deliveries: one n-gram is new, one is revised, one comes again as it is stored.
    state = incremental.LandedState(fresh_dir(spark, "split"))
    rows = lambda *some: spark.createDataFrame([(ngram, 1950, n, 1, 1, T0 + day * DAY) for ngram, n, day in some], LANDED_SCHEMA)
    incremental.build_state(rows(("red fox hunts", 4, 0), ("cold snow falls", 2, 0)), STOP, state)
    stored = spark.read.parquet(state.current_table).withColumn("decade", F.col("decade").cast("bigint"))
    incoming = current_years(valid_rows(rows(("red fox hunts", 5, 1), ("cold snow falls", 2, 0), ("grey hare runs", 3, 1))))
    found = incremental._found_keys(incoming, stored)
    assert sorted(r.same for r in found.collect()) == [False, True]
    new, known = incremental._split_incoming(incoming, found)
    assert [r.ngram for r in new.collect()] == ["grey hare runs"]
    assert [r.ngram for r in known.collect()] == ["red fox hunts"]


@pytest.mark.parametrize("most_bytes", [0, 25, 1 << 20])
def test_merges_agree_whatever_fits_a_broadcast(spark, most_bytes):
    # Made-up deliveries; after a withdrawal an old delivery is no longer stored, so it counts when it comes again.
    state = incremental.LandedState(fresh_dir(spark, "limits"))
    batch = landed(spark).where(F.col("loaded_at") > T0 + 5 * DAY)
    pairs = lambda: {(r.decade, r.w1, r.w2): r.c12 for r in incremental.load_pair_counts(spark, state).collect()}
    spark.conf.set(MAX_BROADCAST_BYTES_CONF, str(most_bytes))
    try:
        incremental.build_state(landed(spark).where(F.col("loaded_at") <= T0 + 5 * DAY), STOP, state)
        for _ in range(2):
            incremental.merge_batch(batch, STOP, state)
            assert pairs() == exact_pairs(spark, landed(spark))
        incremental.withdraw_loads(landed(spark), F.lit(T0 + 5 * DAY), F.lit(T0 + 9 * DAY), STOP, state)
        incremental.merge_batch(batch, STOP, state)
        assert pairs() == exact_pairs(spark, landed(spark))
    finally:
        spark.conf.unset(MAX_BROADCAST_BYTES_CONF)


def test_ngrams_are_split_into_words_once(spark, capsys):
    rows = spark.createDataFrame([("red fox hunts grey hare", 1950, 4)], "ngram string, year int, occurrences bigint")
    incremental.rows_to_pairs(rows, STOP).explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1
