"""Ranks beyond a thousand, score versions, and streams whose source gains a file."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from collocate.operators import ranking
from collocate.plans import incremental, jobs, tables
from collocate.session import fresh_dir
from collocate.sources.records import read_record_table, usable_ngrams


def test_top_2000_matches_a_full_ranking(spark):
    # Made-up scores with many ties, in two decades of different size.
    rows = [(1950 if i % 5 else 1960, f"a{i % 97:02d}", f"b{i:05d}", float(i * 7919 % 400)) for i in range(9000)]
    scores = spark.createDataFrame(rows, "decade int, w1 string, w2 string, pmi double").repartition(7)
    top = ranking.top_k_per_decade(scores, 2000)
    got = [tuple(r) for r in top.orderBy("decade", "rank").collect()]
    want = []
    for decade in (1950, 1960):
        ordered = sorted((r for r in rows if r[0] == decade), key=lambda r: (-r[3], r[1], r[2]))
        want += [(decade, i, *r[1:]) for i, r in enumerate(ordered[:2000], 1)]
    assert got == want
    assert "Window" not in top._jdf.queryExecution().executedPlan().toString()


def test_score_versions(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r.decade, r.w1, r.w2): r for r in jobs.compare_score_versions(spark, folder).collect()}
    now = jobs.score_landed_ngrams(spark, folder).collect()
    early = jobs._split_at_cutoff(spark, folder, jobs.MERGE_CUTOFF)[0]
    before = {(r.decade, r.w1, r.w2): r.c12
              for r in incremental.score_landed(early, tables.stop_words(spark, folder)).collect()}
    assert len(got) == len(now) and 0 < len(before) <= len(now)
    for r in now:
        both = got[r.decade, r.w1, r.w2]
        assert both.c12_after == r.c12 and abs(both.pmi_after - r.pmi) < 1e-9
        assert both.c12_before == before.get((r.decade, r.w1, r.w2))
        assert (both.pmi_before is None) == (both.c12_before is None)


def test_stream_counts_a_file_added_while_it_was_down(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r.decade, r.w1, r.w2): r.c12 for r in jobs.streaming_restart_multi_file(spark, folder).collect()}
    both = tables.lines(spark, folder).union(
        read_record_table(spark, tables.table_path(folder, "ngram_lines_next")))
    pairs = incremental.rows_to_pairs(usable_ngrams(both), tables.stop_words(spark, folder))
    want = pairs.groupBy("decade", "w1", "w2").agg(F.sum("occurrences").alias("c12")).collect()
    assert got == {(r.decade, r.w1, r.w2): r.c12 for r in want}


def test_withdrawn_loads_leave_no_trace(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stop, landed = tables.stop_words(spark, folder), tables.landed(spark, folder)
    rows = lambda scores: {(r.decade, r.w1, r.w2): (r.c12, r.c1, r.c2, r.n) for r in scores.collect()}
    inside = "loaded_at >= '2026-03-26' AND loaded_at < '2026-03-28'"
    want = rows(incremental.score_landed(landed.where(f"NOT ({inside})"), stop))
    assert landed.where(inside).count() and want != rows(incremental.score_landed(landed, stop))
    assert rows(jobs.withdraw_loads(spark, folder)) == want

    state = incremental.LandedState(fresh_dir(spark, "withdraw"))
    incremental.build_state(landed, stop, state)
    span = jobs._utc("2026-03-26 00:00:00"), jobs._utc("2026-03-28 00:00:00")
    assert incremental.withdraw_loads(landed, *span, stop, state).count()
    live = state.live_number(spark)
    assert incremental.withdraw_loads(landed, *span, stop, state).count() == 0 and state.live_number(spark) == live


def test_document_scores_per_language(spark):
    texts = [("en", "The red fox hunts a grey hare\nin snow"), ("en", "The red fox hunts a grey hare\nin snow"), (None, "tea\tcup tea pot hot"),
             ("", "tea cup tea pot hot"), ("en", None), ("de", "zu kurz hier nur"), ("en", "")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    pairs, ends = Counter(), Counter()
    for lang, text in texts:
        tokens = re.findall(r"[^ \t\n\r]+", text or "")
        for i in range(len(tokens) - 4):
            words = [w for w in " ".join(tokens[i:i + 5]).lower().split() if w not in ("the", "a")]
            middle = min(2, (len(words) - 1) // 2)
            for at, word in enumerate(words):
                if at != middle:
                    a, b = sorted((word, words[middle]))
                    pairs[lang, a, b] += 1
                    ends[lang, a] += 1
                    ends[lang, b] += 1
    got = incremental.score_documents(docs, ["the", "a"]).collect()
    assert {(r.lang, r.w1, r.w2): r.c12 for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        n = sum(c for (lang, *_), c in pairs.items() if lang == r.lang)
        assert (r.c1, r.c2, r.n) == (ends[r.lang, r.w1], ends[r.lang, r.w2], n)
        assert abs(r.pmi - math.log(r.c12 * n / r.c1 / r.c2)) < 1e-9


def test_document_tokens_are_cleaned_once_and_keep_their_places(spark):
    from collocate.operators.cleaning import document_ngrams, document_tokens

    docs = spark.createDataFrame([("It's 12 Red\n-- fox the den",), ("too short",), (None,)], "text string")
    tokens = document_tokens(docs.text)
    got = docs.select(tokens.alias("tokens"), document_ngrams(tokens, ["the"]).alias("ngrams")).collect()
    assert got[0].tokens == ["its", "", "red", "", "fox", "the", "den"]
    assert got[0].ngrams == [["its", "red", "fox"], ["red", "fox"], ["red", "fox", "den"]]
    assert not got[1].ngrams and not got[2].ngrams
