"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

from collocate.operators import ranking
from collocate.plans import pipeline as pl
from collocate.plans import tables
from collocate.session import fresh_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_scans_corpus_once_without_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = pl.tagged_counts(tables.lines(spark, folder), tables.stop_words(spark, folder))
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # Partial aggregation before the shuffle, hash-based on both sides.
    assert text.count("HashAggregate") == 2 and "SortAggregate" not in text


def test_top_k_limits_each_group_before_the_shuffle(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    st = pl.Stages(fresh_dir(spark, "plan"))
    scores = pl.score_corpus(tables.lines(spark, folder), tables.stop_words(spark, folder), st)
    text = plan_text(ranking.top_k_per_decade(scores, 10))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_word_count_lookup_is_broadcast_after_size_check(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    st = pl.Stages(fresh_dir(spark, "plan"))
    pl.extract_pair_counts(tables.lines(spark, folder), tables.stop_words(spark, folder), st)
    enriched = pl.attach_first_count(pl.load_pair_counts(spark, st), pl.load_word_counts(spark, st))
    assert "BroadcastHashJoin" in plan_text(enriched)


def test_lookup_beyond_bound_is_not_hinted(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    st = pl.Stages(fresh_dir(spark, "plan"))
    pl.extract_pair_counts(tables.lines(spark, folder), tables.stop_words(spark, folder), st)
    settings = {"spark.collocate.broadcast.maxBytes": "10",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    saved = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    broadcast_rows = sorted(map(tuple, pl.attach_first_count(
        pl.load_pair_counts(spark, st), pl.load_word_counts(spark, st)).collect()))
    try:
        enriched = pl.attach_first_count(pl.load_pair_counts(spark, st),
                                         pl.load_word_counts(spark, st))
        assert "SortMergeJoin" in plan_text(enriched)
        assert sorted(map(tuple, enriched.collect())) == broadcast_rows
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_stage_reads_prune_columns_and_decades(spark, data_root):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "sf0.001")
    st = pl.Stages(fresh_dir(spark, "plan"))
    pl.extract_pair_counts(tables.lines(spark, folder), tables.stop_words(spark, folder), st)
    df = pl.load_pair_counts(spark, st).where(F.col("decade") == 1950).select("w1")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(decade" in text and "= 1950" in text
    assert "ReadSchema: struct<w1:string>" in text


def test_positions_follow_the_global_order(spark):
    import random

    from pyspark.sql import functions as F

    from collocate.operators.ranking import with_position

    rng = random.Random(7)
    # Made-up rows with many ties in the first key, spread over many partitions.
    rows = [(rng.randint(0, 20), f"w{rng.randint(0, 999):03d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(13)
    out = with_position(df, F.col("a").desc(), "b", "c").collect()
    assert sorted(r.position for r in out) == list(range(1, len(rows) + 1))
    by_position = [(r.a, r.b, r.c) for r in sorted(out, key=lambda r: r.position)]
    assert by_position == sorted(rows, key=lambda t: (-t[0], t[1], t[2]))
