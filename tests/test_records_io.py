"""Raw record parsing, quarantine, stage storage and text formats."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from collocate.operators import cleaning, ranking
from collocate.plans import jobs
from collocate.plans import pipeline as pl
from collocate.sources import lexicon, records, reports, stages

# Made-up dirty records, one per way a record can go wrong.
ODD = [
    (1, "good words here\t1950\t3\t2\t1"),
    (2, "four fields\t1950\t3\t2"),
    (3, "trailing empties\t1950\t3\t\t"),
    (4, "bad year\t19x0\t3\t2\t1"),
    (5, "padded year\t 1950\t3\t2\t1"),
    (6, "bad count\t1950\t1,204\t2\t1"),
    (7, "zero count\t1950\t0\t2\t1"),
    (8, "early bad count\t1850\tn/a\t2\t1"),
    (9, "carriage return\t1950\t3\t2\t1\r"),
    (10, "empty middle\t1950\t3\t\t1"),
    (11, ""),
    (12, "huge count\t1950\t99999999999999999999\t1\t1"),
    (13, "sixth field\t1990\t4\t1\t1\textra"),
]


@pytest.fixture()
def odd_lines(spark):
    return spark.createDataFrame(ODD, records.RECORD_SCHEMA)


def test_quarantine_reasons(odd_lines):
    got = {r.record_key: r.reason for r in records.quarantine_bad_records(odd_lines).collect()}
    assert got == {2: "short", 3: "short", 4: "bad_year", 5: "bad_year", 6: "bad_count",
                   7: "bad_count", 11: "short", 12: "bad_count"}
    good = {r.record_key for r in records.good_records(odd_lines).collect()}
    assert good == {1, 8, 9, 10, 13}


def test_parse_drop_mode(odd_lines):
    rows = {r.ngram: r for r in records.parse_ngrams(odd_lines, on_error="drop").collect()}
    assert set(rows) == {"good words here", "early bad count", "carriage return",
                         "empty middle", "sixth field"}
    assert rows["early bad count"].occurrences is None
    assert rows["carriage return"].books == "1\r"
    assert rows["empty middle"].pages == ""


def test_parse_fail_mode_names_the_record(odd_lines):
    with pytest.raises(PySparkException, match="malformed corpus record 4"):
        records.parse_ngrams(odd_lines.where(F.col("record_key") <= 4), on_error="fail").collect()
    ok = records.parse_ngrams(odd_lines.where(F.col("record_key").isin(1, 2, 8)), on_error="fail")
    assert ok.count() == 2


def test_drop_short_records(odd_lines):
    kept = {r.record_key for r in records.drop_short_records(odd_lines).collect()}
    assert kept == {1, 4, 5, 6, 7, 8, 9, 10, 12, 13}


def test_sequence_file_roundtrip(spark, odd_lines, tmp_out):
    path = f"{tmp_out}/seq"
    records.write_sequence_lines(odd_lines, path)
    back = records.read_sequence_lines(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(ODD)


def test_stage_save_modes(spark, tmp_out):
    df = spark.createDataFrame([(1950, "a", "b", 3), (1960, "a", "c", 1)],
                               stages.PAIR_COUNTS_SCHEMA)
    path = f"{tmp_out}/pairs"
    stages.save_stage(df, path, mode="error")
    with pytest.raises(PySparkException):
        stages.save_stage(df, path, mode="error")
    stages.save_stage(df.where("decade = 1950"), path, mode="overwrite")
    back = stages.load_stage(spark, path, stages.PAIR_COUNTS_SCHEMA)
    assert back.schema == df.schema
    assert [tuple(r) for r in back.collect()] == [(1950, "a", "b", 3)]


def test_score_lines_roundtrip(spark, tmp_out):
    # Made-up scores with awkward doubles.
    rows = [(1950, "a", "b", 0.1 + 0.2), (1960, "c", "d", -1e-7), (1970, "e", "e", 123456.789012345)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, pmi double")
    reports.write_scores(df, f"{tmp_out}/lines")
    back = reports.read_scores(spark, f"{tmp_out}/lines")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_top_pairs_file_order(spark, tmp_out):
    rows = [(1950, "a", "b", 2.0), (1960, "c", "d", 3.0), (1950, "e", "f", 3.0), (1960, "g", "h", 1.0)]
    df = spark.createDataFrame(rows, "decade int, w1 string, w2 string, pmi double")
    out = reports.write_top_pairs(ranking.top_k_per_decade(df, 2), f"{tmp_out}/top")
    lines = [r.value for r in spark.read.text(f"{tmp_out}/top").collect()]
    assert lines == ["1950,e,f\t3.0", "1960,c,d\t3.0", "1950,a,b\t2.0", "1960,g,h\t1.0"]
    assert [r.line for r in out.orderBy("position").collect()] == lines


def test_f_curve_lines(spark, tmp_out):
    df = spark.createDataFrame([(2.0, 0.4), (1.0, 0.25)], "threshold double, f1 double")
    reports.write_f_curve(df, f"{tmp_out}/f")
    assert [r.value for r in spark.read.text(f"{tmp_out}/f").collect()] == [
        "Threshold: 1.0\tScore0.25", "Threshold: 2.0\tScore0.4"]


def test_parse_k():
    assert jobs.parse_k(10) == 10 and jobs.parse_k("7") == 7
    for bad in ["ten", 1.5, None, True, "1.0"]:
        with pytest.raises(ValueError):
            jobs.parse_k(bad)


def test_analyze_rejects_bad_k_before_reading(spark):
    with pytest.raises(ValueError):
        jobs.analyze_corpus(spark, "/nonexistent/folder", k="ten")


def test_resume_discards_partial_stage(spark, tmp_out, odd_lines):
    st = pl.Stages(tmp_out)
    pl.resume_scoring(odd_lines, [], st, stop_after="attach")
    assert pl.completed_steps(spark, st) == ["count", "attach"]
    # Simulate a step stopped mid-write: its commit marker is missing and a
    # stray file is left behind.
    from collocate import fs
    fs.delete(spark, st.first_counts + "/_SUCCESS")
    fs.write_marker(spark, st.first_counts + "/stray.txt", "partial")
    assert pl.completed_steps(spark, st) == ["count"]
    resumed = pl.resume_scoring(odd_lines, [], st)
    full = pl.score_corpus(odd_lines, [], pl.Stages(tmp_out + "-full"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, full.collect()))
    assert not fs.exists(spark, st.first_counts + "/stray.txt")


def test_command_line_analyze(spark, tmp_out):
    from collocate.__main__ import main

    # Made-up corpus, stop list and labels written as Parquet inputs.
    spark.createDataFrame(ODD, records.RECORD_SCHEMA).write.parquet(f"{tmp_out}/lines")
    spark.createDataFrame([("here",)], "word string").write.parquet(f"{tmp_out}/stop")
    spark.createDataFrame([("good,words", True)], "entry string, related boolean") \
        .write.parquet(f"{tmp_out}/gold")
    assert main(["analyze", "--lines", f"{tmp_out}/lines", "--stop", f"{tmp_out}/stop",
                 "--gold", f"{tmp_out}/gold", "--out", f"{tmp_out}/out", "--k", "3"]) == 0
    top = spark.read.text(f"{tmp_out}/out/top_pairs").collect()
    curve = spark.read.text(f"{tmp_out}/out/f_measure").collect()
    assert len(top) > 0 and len(curve) == 10
    with pytest.raises(ValueError):
        main(["analyze", "--lines", "x", "--stop", "y", "--out", "z", "--k", "many"])


def test_filter_years_has_no_upper_bound(spark):
    rows = [("a b", 1899, 1, "1", "1"), ("a b", 1900, 1, "1", "1"), ("a b", 2150, 1, "1", "1"),
            ("a b", 1900, 1, "1", "1")]
    df = spark.createDataFrame(rows, "ngram string, year int, occurrences bigint, pages string, "
                                     "books string")
    assert sorted(r.year for r in records.filter_years(df).collect()) == [1900, 1900, 2150]
    assert records.filter_years(df, 2000).count() == 1


def test_text_reader_keys_every_line(spark, tmp_out):
    values = [v for _, v in ODD if "\r" not in v]
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(2) \
        .write.text(f"{tmp_out}/text")
    back = records.read_text_lines(spark, f"{tmp_out}/text")
    rows = back.collect()
    assert sorted(r.value for r in rows) == sorted(values)
    assert len({r.record_key for r in rows}) == len(values)


def test_command_line_steps_match_full_run(spark, tmp_out):
    from collocate.__main__ import main

    spark.createDataFrame(ODD, records.RECORD_SCHEMA).write.parquet(f"{tmp_out}/lines")
    spark.createDataFrame([("here",)], "word string").write.parquet(f"{tmp_out}/stop")
    common = ["--lines", f"{tmp_out}/lines", "--stop", f"{tmp_out}/stop"]
    for step in ("count", "attach", "score"):
        assert main(["step", "--step", step, *common, "--out", f"{tmp_out}/steps"]) == 0
    assert main(["resume", *common, "--out", f"{tmp_out}/steps"]) == 0
    assert main(["score", *common, "--out", f"{tmp_out}/full"]) == 0
    by_steps = pl.load_scores(spark, pl.Stages(f"{tmp_out}/steps/stages"))
    full = pl.load_scores(spark, pl.Stages(f"{tmp_out}/full/stages"))
    assert sorted(map(tuple, by_steps.collect())) == sorted(map(tuple, full.collect()))
    assert by_steps.count() > 0


def test_resume_never_takes_over_another_corpus(spark, tmp_out):
    line = "{0} river bank water flow\t1950\t{1}\t1\t1"
    frame = lambda word, n: spark.createDataFrame([(0, line.format(word, n))], "record_key long, value string")
    st = pl.Stages(f"{tmp_out}/run")
    pl.resume_scoring(frame("old", 3), [], st)
    pl.resume_scoring(frame("new", 5), [], st, stop_after="count")
    rows = pl.resume_scoring(frame("new", 5), [], st).collect()
    assert rows and all(r.c12 == 5 and "old" not in (r.w1, r.w2) for r in rows)


def test_a_step_without_its_input_stops(spark, tmp_out):
    with pytest.raises(FileNotFoundError):
        pl.calc_pmi(spark, pl.Stages(f"{tmp_out}/nothing"))


def test_exact_totals_and_years(spark):
    from collocate.functions.text import plain_int
    from collocate.operators.counting import totals_from_word_counts

    n = 2**53 + 1
    counts = spark.createDataFrame([(1950, "a", n), (1950, "b", n)], "decade int, word string, c long")
    assert totals_from_word_counts(counts).first().n == n
    years = spark.createDataFrame([("1950",), ("1950\r",), ("1950\n",)], "y string")
    assert [r[0] for r in years.select(plain_int("y")).collect()] == [1950, None, None]


def test_plain_steps_outdate_a_resumed_run(spark, tmp_out, monkeypatch):
    frame = lambda word, n: spark.createDataFrame(
        [(i, f"{word}{'x' * i} tail\t1950\t{i + 1}\t1\t1") for i in range(n)], "record_key long, value string")
    old, new, st = frame("old", 3), frame("new", 5), pl.Stages(tmp_out)
    rows = lambda scores: sorted(map(tuple, scores.collect()))
    wanted = rows(pl.resume_scoring(old, [], st))
    pl.score_corpus(new, [], st)
    assert rows(pl.resume_scoring(old, [], st)) == wanted

    def crash(*args, **kwargs):
        raise OSError("stopped half-way")

    with monkeypatch.context() as broken:
        broken.setattr(pl, "count_words", crash)  # after the new pair counts were written
        with pytest.raises(OSError):
            pl.extract_pair_counts(new, [], st)
    assert rows(pl.resume_scoring(old, [], st)) == wanted


def test_steps_with_locations_of_their_own(spark, tmp_out, odd_lines):
    counted, attached, scored = (pl.Stages(f"{tmp_out}/{name}") for name in ("counted", "attached", "scored"))
    pl.extract_pair_counts(odd_lines, [], counted)
    pl.attach_word_counts(spark, counted, output=attached)
    got = pl.calc_pmi(spark, counted, attached=attached, output=scored)
    want = pl.score_corpus(odd_lines, [], pl.Stages(f"{tmp_out}/whole"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_long_stop_list_equals_a_short_one(spark, tmp_out, odd_lines):
    entries = ["fox", "the", "a"]
    # made-up entries that match nothing
    table = spark.range(200_000).selectExpr("concat('no', id) AS word").union(spark.createDataFrame([(w,) for w in entries], "word string"))
    long = lexicon.usable_stop_words(table)
    assert not isinstance(long, list)
    rows = [sorted(map(tuple, pl.score_corpus(odd_lines, stop, pl.Stages(f"{tmp_out}/{i}")).collect()))
            for i, stop in enumerate((entries, long))]
    assert rows[0] == rows[1]
    ngrams = spark.createDataFrame([("The fox",), ("a b a c",), ("",), ("b",), ("b",)], "ngram string")
    short, joined = (sorted(map(tuple, cleaning.with_words(ngrams, stop).collect())) for stop in (entries, long))
    assert short == joined


def test_equal_bad_records_each_keep_a_row(spark, tmp_out):
    lines = spark.createDataFrame([(0, "header")] * 3 + [(1, "a b\t1950\t2\t1\t1")], "record_key long, value string")
    st = pl.Stages(tmp_out)
    pl.extract_pair_counts(lines, [], st)
    assert [tuple(r) for r in pl.load_quarantine(spark, st).collect()] == [(0, "header", "short")] * 3
