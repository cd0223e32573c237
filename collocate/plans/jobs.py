"""Runnable jobs over a corpus folder (see :mod:`collocate.plans.tables`).

Each job takes a session and the corpus folder and returns its result as a
DataFrame.  Jobs that store stages or reports write them under a fresh
folder of the session's work directory (``spark.collocate.workDir``, else the
checkpoint directory).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate import session
from collocate.functions.text import decade_of, normalize_text, tokenize
from collocate.operators import (
    bursts,
    classifier,
    cleaning,
    confidence,
    counting,
    evaluation,
    graph,
    history,
    network,
    profiles,
    ranking,
    scoring,
    similarity,
    sketches,
    spelling,
    word_vectors,
)
from collocate.operators import landed as landed_ops
from collocate.plans import incremental, tables
from collocate.plans import pipeline as pl
from collocate.session import fresh_dir
from collocate.sources import records, reports, stages
from collocate.sources.records import MIN_YEAR

DEFAULT_K = 10
MERGE_CUTOFF = "2026-03-16 00:00:00"


def parse_k(k) -> int:
    """Accept an int, or text holding one; anything else is rejected before
    any data is read."""
    if isinstance(k, bool):
        raise ValueError(f"k must be an integer, not {k!r}")
    if isinstance(k, int):
        return k
    if isinstance(k, str) and re.fullmatch(r"\s*[+-]?\d+\s*", k):
        return int(k)
    raise ValueError(f"k must be an integer, not {k!r}")


# --- staged scoring -------------------------------------------------------

def _scored(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, pl.Stages]:
    st = pl.Stages(fresh_dir(spark, name))
    scores = pl.score_corpus(tables.lines(spark, data_dir), tables.stop_words(spark, data_dir), st)
    return scores, st


def _counted(spark: SparkSession, data_dir: str, name: str) -> pl.Stages:
    st = pl.Stages(fresh_dir(spark, name))
    pl.extract_pair_counts(tables.lines(spark, data_dir), tables.stop_words(spark, data_dir), st)
    return st


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair of every decade; stores all stages and the score lines."""
    return _scored(spark, data_dir, "score_corpus")[0]


def extract_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counting step alone; returns the stored pair counts."""
    return pl.load_pair_counts(spark, _counted(spark, data_dir, "extract_pair_counts"))


def attach_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second step over stored counts, into a location of its own; it runs twice
    there, as a rerun replaces its output."""
    counted = _counted(spark, data_dir, "attach_word_counts")
    output = pl.Stages(f"{counted.root}/attached")
    pl.attach_word_counts(spark, counted, output=output)
    return pl.attach_word_counts(spark, counted, output=output)


def calc_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three steps, each as its own stage; returns the scores."""
    counted = _counted(spark, data_dir, "calc_pmi")
    attached, output = pl.Stages(f"{counted.root}/attached"), pl.Stages(f"{counted.root}/scored")
    pl.attach_word_counts(spark, counted, output=attached)
    return pl.calc_pmi(spark, counted, attached=attached, output=output).select("decade", "w1", "w2", "pmi")


def resume_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after its first step, then resumed to the end."""
    st = pl.Stages(fresh_dir(spark, "resume_scoring"))
    lines, stop = tables.lines(spark, data_dir), tables.stop_words(spark, data_dir)
    pl.resume_scoring(lines, stop, st, stop_after="count")
    return pl.resume_scoring(lines, stop, st)


def analyze_corpus(spark: SparkSession, data_dir: str, k=DEFAULT_K) -> DataFrame:
    """Check k, score the corpus, write both reports; returns the top pairs."""
    k = parse_k(k)
    scores, st = _scored(spark, data_dir, "analyze_corpus")
    top = ranking.top_k_per_decade(reports.read_scores(spark, st.score_lines), k)
    reports.write_top_pairs(top, f"{st.root}/reports/top_pairs")
    curve = evaluation.f_curve(reports.read_scores(spark, st.score_lines),
                               tables.gold(spark, data_dir))
    reports.write_f_curve(curve, f"{st.root}/reports/f_measure")
    return top


def report_top_pairs(spark: SparkSession, data_dir: str, k=DEFAULT_K) -> DataFrame:
    """Top-k report from the written score lines (all files)."""
    k = parse_k(k)
    _, st = _scored(spark, data_dir, "report_top_pairs")
    top = ranking.top_k_per_decade(reports.read_scores(spark, st.score_lines), k)
    reports.write_top_pairs(top, f"{st.root}/reports/top_pairs")
    return top


def report_f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """F-measure report from the written score lines against the labels."""
    _, st = _scored(spark, data_dir, "report_f_measure")
    curve = evaluation.f_curve(reports.read_scores(spark, st.score_lines),
                               tables.gold(spark, data_dir))
    reports.write_f_curve(curve, f"{st.root}/reports/f_measure")
    return curve


def corpus_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per outcome and decade, from the counting step's own output."""
    st = _counted(spark, data_dir, "corpus_validation_report")
    return pl.load_outcomes(spark, st).select("outcome", "decade", "records", "occurrences")


# --- raw records ----------------------------------------------------------

def read_sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key/value records of the corpus, values byte for byte."""
    return tables.lines(spark, data_dir)


def parse_ngrams(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed n-gram rows of the raw records; malformed ones are dropped
    (with ``on_error="fail"`` they stop the job)."""
    return records.parse_ngrams(tables.lines(spark, data_dir), on_error=on_error)


def drop_short_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with at least five fields once trailing empty fields are ignored."""
    return records.drop_short_records(tables.lines(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records with reasons, read from the counting step's
    quarantine table (the good records went on to counting)."""
    st = _counted(spark, data_dir, "quarantine_bad_records")
    return pl.load_quarantine(spark, st)


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three count stages stored again under a fresh folder (first with
    ``error``, then replaced with ``overwrite``), read back and compared with what was
    written; returns the pair counts as read."""
    st = _counted(spark, data_dir, "stage_roundtrip")
    root = f"{st.root}/roundtrip"
    copies = [
        (pl.load_pair_counts(spark, st), f"{root}/pair_counts", stages.PAIR_COUNTS_SCHEMA),
        (pl.load_word_counts(spark, st), f"{root}/word_counts", stages.WORD_COUNTS_SCHEMA),
        (pl.load_decade_totals(spark, st), f"{root}/decade_totals", stages.DECADE_TOTALS_SCHEMA),
    ]
    for df, target, _ in copies:
        stages.save_stage(df, target, mode="error")
        stages.save_stage(df, target, mode="overwrite")
    read = [stages.load_stage(spark, target, schema) for _, target, schema in copies]
    for (written, target, _), again in zip(copies, read, strict=True):
        if stages.contents(written) != stages.contents(again):
            raise RuntimeError(f"the stage read back from {target} differs from what was written")
    return read[0]


def write_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score lines written by the scoring job, read back as text."""
    _, st = _scored(spark, data_dir, "write_scores")
    return spark.read.text(st.score_lines).select(F.col("value").alias("line"))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lines written by the scoring job, loaded back as typed rows."""
    _, st = _scored(spark, data_dir, "read_scores")
    return reports.read_scores(spark, st.score_lines)


def write_top_pairs(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k best pairs per decade written as one score-ordered report file."""
    scores, st = _scored(spark, data_dir, "write_top_pairs")
    return reports.write_top_pairs(ranking.top_k_per_decade(scores, k),
                                   f"{st.root}/reports/top_pairs")


def write_f_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F-measure curve written as one report line per threshold."""
    scores, st = _scored(spark, data_dir, "write_f_curve")
    curve = evaluation.f_curve(scores, tables.gold(spark, data_dir))
    return reports.write_f_curve(curve, f"{st.root}/reports/f_measure")


# --- word lists -----------------------------------------------------------

def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list as token matching uses it: lower-cased, trimmed, distinct."""
    return tables.stop_table(spark, data_dir)


def load_gold_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled entries as canonical unordered pairs, one label each."""
    return tables.gold(spark, data_dir)


# --- cleaning, step by step -------------------------------------------------

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_ngrams(tables.lines(spark, data_dir), on_error="drop")


def filter_years(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Parsed rows from a minimum year on, with no upper bound."""
    return records.filter_years(_parsed(spark, data_dir), min_year)


def decade_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and occurrences per decade of the parsed rows from 1900 on."""
    return (filter_years(spark, data_dir)
            .groupBy(decade_of("year").alias("decade"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("occurrences").cast("bigint").alias("occurrences")))


def normalize_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed n-gram with its cleaned text (lower-case a-z and spaces)."""
    return _parsed(spark, data_dir).select("ngram", normalize_text("ngram").alias("cleaned"))


def tokenize_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed n-gram with its cleaned words."""
    return _parsed(spark, data_dir).select("ngram", tokenize(normalize_text("ngram")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed n-gram with its words after stop-word removal."""
    return (cleaning.with_words(_parsed(spark, data_dir), tables.stop_words(spark, data_dir))
            .select("ngram", "words"))


def _pairable(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = records.usable_ngrams(tables.lines(spark, data_dir))
    return cleaning.keep_pairable(cleaning.with_words(usable, tables.stop_words(spark, data_dir)))


def keep_pairable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows that keep at least two words, with decade and weight."""
    return _pairable(spark, data_dir).select("ngram", "decade", "occurrences", "words")


def centre_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairable rows with the centre position and word."""
    return (cleaning.with_centre(_pairable(spark, data_dir))
            .select("ngram", "decade", "words", "centre_pos", "centre"))


def context_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted (centre, context) row per non-centre word."""
    return cleaning.context_pairs(_pairable(spark, data_dir))


def canonical_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context pairs ordered so that w1 <= w2."""
    return cleaning.canonical_pairs(cleaning.context_pairs(_pairable(spark, data_dir)))


def clean_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairable rows merged by decade and word list, with the number of spellings merged."""
    return cleaning.clean_ngrams(_pairable(spark, data_dir))


# --- counting and scoring, operator by operator ------------------------------

def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed pair weights per decade and unordered pair."""
    usable = records.usable_ngrams(tables.lines(spark, data_dir))
    return counting.count_pairs(cleaning.pair_rows(usable, tables.stop_words(spark, data_dir)))


def count_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted pair degree of every word per decade (stored stage)."""
    return pl.load_word_counts(spark, _counted(spark, data_dir, "count_words"))


def count_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pair weight per decade (stored stage)."""
    return pl.load_decade_totals(spark, _counted(spark, data_dir, "count_decades"))


def attach_first_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with the first word's count."""
    st = _counted(spark, data_dir, "attach_first_count")
    return scoring.attach_first_count(pl.load_pair_counts(spark, st), pl.load_word_counts(spark, st))


def attach_second_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with both words' counts."""
    st = _counted(spark, data_dir, "attach_second_count")
    words = pl.load_word_counts(spark, st)
    return scoring.attach_second_count(
        scoring.attach_first_count(pl.load_pair_counts(spark, st), words), words)


def attach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts with both word counts and the decade total."""
    st = _counted(spark, data_dir, "attach_total")
    words = pl.load_word_counts(spark, st)
    return scoring.attach_total(
        scoring.attach_second_count(
            scoring.attach_first_count(pl.load_pair_counts(spark, st), words), words),
        pl.load_decade_totals(spark, st))


def score_pmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMI of every pair from its attached counts."""
    return attach_total(spark, data_dir).transform(scoring.score_pmi).select(
        "decade", "w1", "w2", "pmi")


# --- ranking ----------------------------------------------------------------

def sort_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scores ordered by decade, w1, w2, with positions."""
    return ranking.sort_by_pair(score_corpus(spark, data_dir))


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scores strongest first, with positions."""
    return ranking.sort_by_score(score_corpus(spark, data_dir))


def top_k_per_decade(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The k strongest pairs of each decade."""
    return ranking.top_k_per_decade(score_corpus(spark, data_dir), k)


def top_pairs_overall(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k strongest pairs over all decades together."""
    return ranking.top_pairs_overall(score_corpus(spark, data_dir), k)


def top_partners_per_word(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each word's k strongest partners per decade."""
    return ranking.top_partners_per_word(score_corpus(spark, data_dir), k)


def top_words_per_decade(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k words of largest weighted degree per decade, with their share."""
    st = _counted(spark, data_dir, "top_words_per_decade")
    return ranking.top_words_per_decade(pl.load_word_counts(spark, st),
                                        pl.load_decade_totals(spark, st), k)


def pairs_above_threshold(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Pairs predicted related at a threshold, per decade."""
    return (score_corpus(spark, data_dir)
            .where(ranking.rank_score() > F.lit(float(threshold)))
            .select("decade", "w1", "w2", "c12", "pmi"))


# --- evaluation ---------------------------------------------------------------

def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of labelled pairs with their label."""
    return evaluation.label_scores(score_corpus(spark, data_dir), tables.gold(spark, data_dir))


def sweep_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of every labelled score at thresholds 1 to 10."""
    return evaluation.sweep_thresholds(label_scores(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per threshold, pooled over decades."""
    return evaluation.confusion_counts(sweep_thresholds(spark, data_dir))


def f_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per threshold."""
    return evaluation.f_measure(confusion_counts(spark, data_dir))


def f_curve_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F-measure curve computed separately for each scored decade."""
    return evaluation.f_curve_per_decade(score_corpus(spark, data_dir), tables.gold(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold with the highest pooled F1 (smallest on ties)."""
    return evaluation.best_threshold(f_measure(spark, data_dir))


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled pair: how often and how strongly it was scored."""
    return evaluation.gold_coverage(score_corpus(spark, data_dir), tables.gold(spark, data_dir),
                                    tables.stop_words(spark, data_dir))


def gold_pair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled pair's score per decade with its previous score."""
    return evaluation.gold_pair_history(score_corpus(spark, data_dir), tables.gold(spark, data_dir))


# --- decade histories ---------------------------------------------------------

def pmi_decade_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes of pairs between consecutive decades."""
    return history.pmi_decade_change(score_corpus(spark, data_dir))


def new_pairs_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair at the first decade it is scored in."""
    return history.new_pairs_per_decade(score_corpus(spark, data_dir))


def pair_decade_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last scored decade and total weight of every pair."""
    return history.pair_decade_span(score_corpus(spark, data_dir))


def vocabulary_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct and new words per decade, with the decade's total degree."""
    return history.vocabulary_per_decade(count_words(spark, data_dir))


def decade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per scored decade."""
    scores, st = _scored(spark, data_dir, "decade_summary")
    kept = (pl.load_outcomes(spark, st).where(F.col("outcome") == "kept")
            .select("decade", "records"))
    return history.decade_summary(scores, pl.load_word_counts(spark, st), kept)


def pmi_all_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with every kept record in one bucket instead of its decade."""
    usable = records.usable_ngrams(tables.lines(spark, data_dir)).withColumn("decade", F.lit(0))
    rows = usable.select("ngram", F.col("decade").cast("int").alias("year"), "occurrences")
    scores = incremental.score_rows(rows, tables.stop_words(spark, data_dir), min_year=0)
    return scores.select("w1", "w2", "c12", "c1", "c2", "n", "pmi")


def decade_pmi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each decade's scores, in bins that line up with the thresholds."""
    return profiles.score_histogram(score_corpus(spark, data_dir))


def word_meaning_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How similar each word's partners are to those of the decade before."""
    return profiles.meaning_change(score_corpus(spark, data_dir))


def word_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use of every word per year, as a share of all words and smoothed."""
    return profiles.usage_by_year(records.usable_ngrams(tables.lines(spark, data_dir)))


def _word_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.word_uses(records.usable_ngrams(tables.lines(spark, data_dir)))


def word_use_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a word was used much more than usual."""
    return bursts.word_bursts(_word_uses(spark, data_dir))


def decade_keywords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Words used far more in a decade than in the rest of the corpus."""
    return profiles.decade_keywords(_word_uses(spark, data_dir), k)


def spelling_variants(spark: SparkSession, data_dir: str, ratio: int = 100) -> DataFrame:
    """Rare words one letter away from a word that is used far more often."""
    uses = _word_uses(spark, data_dir).groupBy("word").agg(F.sum("uses").alias("uses"))
    return spelling.spelling_variants(uses, ratio)


def similar_words(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The words of a decade whose partners resemble a word's own most."""
    return similarity.similar_words(score_corpus(spark, data_dir), k)


def train_word_vectors(spark: SparkSession, data_dir: str, dimensions: int = 50) -> DataFrame:
    """One short vector per word, from the scores of the whole corpus."""
    return word_vectors.word_vectors(pmi_all_decades(spark, data_dir), dimensions)


def pmi_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score with the range it keeps when the corpus is redrawn."""
    usable = records.usable_ngrams(tables.lines(spark, data_dir))
    return confidence.pmi_ranges(usable, tables.stop_words(spark, data_dir))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the word pairs of a document collection, language by language."""
    docs = spark.read.parquet(tables.table_path(data_dir, "documents"))
    return incremental.score_documents(docs, tables.stop_words(spark, data_dir))


def word_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's partners in circles that keep company with one another."""
    return network.word_senses(score_corpus(spark, data_dir))


def central_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each word is in its decade's network of associated words."""
    return network.central_words(score_corpus(spark, data_dir))


def word_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decade's words in groups that are associated among themselves."""
    return network.word_communities(score_corpus(spark, data_dir))


def word_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each word's partners are associated with each other."""
    return network.word_triangles(score_corpus(spark, data_dir))


def compare_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of pmi and of simpler association measures."""
    labelled = evaluation.label_scores(score_corpus(spark, data_dir), tables.gold(spark, data_dir),
                                       keep=["c12", "c1", "c2", "n"])
    return evaluation.compare_measures(labelled)


# --- landed rows ----------------------------------------------------------------

def compare_score_versions(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Today's landed scores beside those of the rows loaded up to the cut-off."""
    before = incremental.score_landed(_split_at_cutoff(spark, data_dir, cutoff)[0],
                                      tables.stop_words(spark, data_dir))
    return history.compare_versions(before, score_landed_ngrams(spark, data_dir))


def dedupe_landed_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per (ngram, year), written as a table and read back."""
    target = fresh_dir(spark, "dedupe_landed_ngrams") + "/current"
    landed_ops.current_rows(tables.landed(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


def score_landed_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the landed rows, written as a decade-partitioned table."""
    target = fresh_dir(spark, "score_landed_ngrams") + "/scores"
    scores = incremental.score_landed(tables.landed(spark, data_dir),
                                      tables.stop_words(spark, data_dir))
    stages.save_stage(scores, target)
    return stages.load_stage(spark, target, stages.SCORES_SCHEMA)


def landed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows per UTC load day: nulls, repeats, superseded rows."""
    return landed_ops.landed_rows_audit(tables.landed(spark, data_dir))


def _utc(text: str) -> Column:
    """A UTC instant, whatever the session time zone."""
    return F.to_timestamp(F.lit(text + " UTC"), "yyyy-MM-dd HH:mm:ss z")


def _split_at_cutoff(spark: SparkSession, data_dir: str, cutoff: str):
    landed = tables.landed(spark, data_dir)
    at = _utc(cutoff)
    return landed.where(F.col("loaded_at") <= at), landed.where(F.col("loaded_at") > at)


def merge_new_loads(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """State from rows loaded up to the cut-off, then the later rows merged
    in, twice (the second merge is a no-op)."""
    stop = tables.stop_words(spark, data_dir)
    before, after = _split_at_cutoff(spark, data_dir, cutoff)
    state = incremental.LandedState(fresh_dir(spark, "merge_new_loads"))
    incremental.build_state(before, stop, state)
    incremental.merge_batch(after, stop, state)
    incremental.merge_batch(after, stop, state)
    return incremental.load_pair_counts(spark, state)


def incremental_scores(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Scores stored for the state at the cut-off, then refreshed for the
    decades the merge touched."""
    stop = tables.stop_words(spark, data_dir)
    before, after = _split_at_cutoff(spark, data_dir, cutoff)
    state = incremental.LandedState(fresh_dir(spark, "incremental_scores"))
    incremental.build_state(before, stop, state)
    incremental.refresh_scores(spark, state)
    incremental.merge_batch(after, stop, state)
    incremental.refresh_scores(spark, state)
    return incremental.load_scores(spark, state)


def withdraw_loads(spark: SparkSession, data_dir: str, since: str = "2026-03-26 00:00:00",
                   until: str = "2026-03-28 00:00:00") -> DataFrame:
    """Stored scores of all landed rows, after the rows loaded in a (UTC) span were taken back out."""
    landed, stop = tables.landed(spark, data_dir), tables.stop_words(spark, data_dir)
    state = incremental.LandedState(fresh_dir(spark, "withdraw_loads"))
    incremental.build_state(landed, stop, state)
    incremental.refresh_scores(spark, state)
    incremental.withdraw_loads(landed, _utc(since), _utc(until), stop, state)
    incremental.refresh_scores(spark, state)
    return incremental.load_scores(spark, state)


# --- approximate answers ------------------------------------------------------------

def _pair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = records.usable_ngrams(tables.lines(spark, data_dir))
    return cleaning.pair_rows(usable, tables.stop_words(spark, data_dir))


def approx_distinct_pairs_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct pairs and words per decade."""
    return sketches.approx_distinct_per_decade(_pair_rows(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str, phi: float = 0.01) -> DataFrame:
    """Words holding at least phi of their decade's weighted degree."""
    return sketches.heavy_words(_pair_rows(spark, data_dir), phi)


def approx_pair_counts(spark: SparkSession, data_dir: str, eps: float = 0.001,
                       delta: float = 0.001) -> DataFrame:
    """Count-min estimates for every pair of the pair counts."""
    width, depth = sketches.count_min_dimensions(eps, delta)
    pair_counts = extract_pair_counts(spark, data_dir)
    # The sketch is linear in the weights, so summing stored pair counts
    # gives the same cells as summing every pair row, without a second
    # pass over the corpus.
    weighted = pair_counts.withColumnRenamed("c12", "occurrences")
    sketch = session.materialize(sketches.count_min_sketch(weighted, width, depth))
    return sketches.count_min_lookup(pair_counts.select("decade", "w1", "w2"), sketch,
                                     width, depth)


def pmi_quantiles_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate PMI quantiles per decade."""
    return sketches.pmi_quantiles(score_corpus(spark, data_dir))


SAMPLE_SEED = 20090715


def sample_ngrams(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                  seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of the raw records."""
    return sketches.hash_sample(tables.lines(spark, data_dir), "record_key", fraction, seed)


def sampled_scores(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                   seed: int = SAMPLE_SEED) -> DataFrame:
    """Scores of a record sample: a quick estimate of the full scores (PMI
    does not depend on the overall scale of the counts)."""
    sample = sketches.hash_sample(tables.lines(spark, data_dir), "record_key", fraction, seed)
    st = pl.Stages(fresh_dir(spark, "sampled_scores"))
    return pl.score_corpus(sample, tables.stop_words(spark, data_dir), st)


# --- graph and learned relatedness ---------------------------------------------------

def word_graph_components(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Word clusters per decade joined by pairs scored above a threshold."""
    return graph.word_graph_components(score_corpus(spark, data_dir), threshold)


def relatedness_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned probability that each scored pair is related."""
    scores = score_corpus(spark, data_dir)
    labelled = evaluation.label_scores(scores, tables.gold(spark, data_dir),
                                       keep=["c12", "c1", "c2", "n"])
    model = classifier.train(labelled)
    return classifier.predict(model, scores)


# --- streaming ------------------------------------------------------------------------

def _record_stream(spark: SparkSession, data_dir: str):
    from collocate.streaming.sources import file_glob, record_stream

    return record_stream(spark, file_glob(tables.table_path(data_dir, "ngram_lines")))


def _landed_stream(spark: SparkSession, data_dir: str):
    from collocate.streaming.sources import file_glob, landed_stream

    return landed_stream(spark, file_glob(tables.table_path(data_dir, "ngram_counts")))


def _run_counting_stream(spark: SparkSession, data_dir: str, name: str, keep_scores=False,
                         top_k=None):
    from collocate.streaming import counting as sc

    layout = sc.StreamLayout(fresh_dir(spark, name))
    query = sc.start_counting(_record_stream(spark, data_dir), tables.stop_words(spark, data_dir),
                              layout, keep_scores=keep_scores, top_k=top_k)
    query.awaitTermination()
    return layout


def streaming_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts kept current by the streaming counting job."""
    from collocate.streaming import counting as sc

    return sc.running_pair_counts(spark, _run_counting_stream(spark, data_dir,
                                                              "streaming_pair_counts"))


def streaming_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores kept current by the streaming job, revised per touched decade."""
    from collocate.streaming import counting as sc

    layout = _run_counting_stream(spark, data_dir, "streaming_scores", keep_scores=True)
    return sc.current_scores(spark, layout)


def streaming_top_k(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top-k pairs per decade kept current by the streaming job."""
    from collocate.streaming import counting as sc

    layout = _run_counting_stream(spark, data_dir, "streaming_top_k", top_k=k)
    return sc.current_top(spark, layout)


def streaming_restart(spark: SparkSession, data_dir: str, wait_seconds: float = 60.0) -> DataFrame:
    """The counting stream stopped while its first batch runs (or just
    before or after, depending on timing), then restarted from its
    checkpoint and run to the end of the input."""
    import time

    from collocate.streaming import counting as sc

    layout = sc.StreamLayout(fresh_dir(spark, "streaming_restart"))
    stop = tables.stop_words(spark, data_dir)
    first = sc.start_counting(_record_stream(spark, data_dir), stop, layout,
                              processing_time="1 second")
    deadline = time.time() + wait_seconds
    while time.time() < deadline and not first.status.get("isTriggerActive") \
            and not first.recentProgress:
        time.sleep(0.05)
    first.stop()
    second = sc.start_counting(_record_stream(spark, data_dir), stop, layout)
    second.awaitTermination()
    return sc.running_pair_counts(spark, layout)


def streaming_restart_multi_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counting stream run over the first corpus file, restarted from its
    checkpoint once its source also matches the next file."""
    from collocate.streaming import counting as sc
    from collocate.streaming.sources import record_stream

    layout = _run_counting_stream(spark, data_dir, "streaming_restart_multi_file")
    both = record_stream(spark, tables.table_path(data_dir, "ngram_lines{,_next}"))
    sc.start_counting(both, tables.stop_words(spark, data_dir), layout).awaitTermination()
    return sc.running_pair_counts(spark, layout)


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records that the counting stream set aside, each once, while
    it counted the good ones."""
    from collocate.streaming import counting as sc

    return sc.set_aside_records(spark, _run_counting_stream(spark, data_dir, "streaming_quarantine"))


def streaming_landed_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delivery per (ngram, year) kept in streaming state."""
    from collocate.streaming import counting as sc
    from collocate.streaming.sinks import BatchTable

    root = fresh_dir(spark, "streaming_landed_latest")
    table = BatchTable(f"{root}/latest")
    query = sc.start_landed_latest(_landed_stream(spark, data_dir), table, f"{root}/checkpoint")
    query.awaitTermination()
    return sc.read_landed_latest(spark, table)


def streaming_load_volume(spark: SparkSession, data_dir: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly landed-row counts by load time, with a lateness limit."""
    from collocate.streaming import counting as sc
    from collocate.streaming.sinks import BatchTable

    root = fresh_dir(spark, "streaming_load_volume")
    table = BatchTable(f"{root}/volume")
    query = sc.start_load_volume(_landed_stream(spark, data_dir), table, f"{root}/checkpoint",
                                 lateness)
    query.awaitTermination()
    return sc.read_load_volume(spark, table)
