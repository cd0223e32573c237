"""Jobs against their SQL specifications (DuckDB) on the small and odd tables."""

from __future__ import annotations

import os

import pytest

from collocate.plans import jobs, sql
from oracle import assert_same

CASES = [
    (jobs.score_corpus, sql.PMI_SCORES_SQL),
    (jobs.analyze_corpus, sql.TOP_PAIRS_PER_DECADE_SQL),
    (jobs.corpus_validation_report, sql.RECORD_OUTCOMES_SQL),
    (jobs.parse_ngrams, sql.PARSED_NGRAMS_SQL),
    (jobs.quarantine_bad_records, sql.QUARANTINED_RECORDS_SQL),
    (jobs.load_gold_pairs, sql.GOLD_LABELS_SQL),
    (jobs.centre_word, sql.CENTRE_WORDS_SQL),
    (jobs.clean_ngrams, sql.MERGED_NGRAMS_SQL),
    (jobs.count_pairs, sql.PAIR_COUNTS_SQL),
    (jobs.read_scores, sql.PMI_ONLY_SQL),
    (jobs.sort_by_score, sql.PAIRS_BY_SCORE_SQL),
    (jobs.report_f_measure, sql.F_CURVE_SQL),
    (jobs.f_curve_per_decade, sql.F_CURVE_PER_DECADE_SQL),
    (jobs.gold_coverage, sql.GOLD_COVERAGE_SQL),
    (jobs.top_partners_per_word, sql.TOP_PARTNERS_SQL),
    (jobs.top_words_per_decade, sql.TOP_WORDS_SQL),
    (jobs.pmi_decade_change, sql.PMI_CHANGE_SQL),
    (jobs.decade_summary, sql.DECADE_SUMMARY_SQL),
    (jobs.pmi_all_decades, sql.POOLED_SCORES_SQL),
    (jobs.dedupe_landed_ngrams, sql.CURRENT_LANDED_ROWS_SQL),
    (jobs.score_landed_ngrams, sql.LANDED_SCORES_SQL),
    (jobs.landed_rows_audit, sql.LANDED_AUDIT_SQL),
    (jobs.incremental_scores, sql.LANDED_SCORES_SQL),
    (jobs.decade_pmi_distribution, sql.SCORE_HISTOGRAM_SQL),
    (jobs.word_meaning_change, sql.MEANING_CHANGE_SQL),
    (jobs.word_usage_by_year, sql.WORD_USAGE_SQL),
    (jobs.compare_measures, sql.MEASURE_COMPARISON_SQL),
    (jobs.streaming_quarantine, sql.QUARANTINED_RECORDS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_scale(spark, data_root, job, query):
    folder = os.path.join(data_root, "sf0.001")
    assert_same(job(spark, folder), folder, query)


ODD_CASES = [
    (jobs.score_corpus, sql.PMI_SCORES_SQL),
    (jobs.corpus_validation_report, sql.RECORD_OUTCOMES_SQL),
    (jobs.load_stop_words, sql.STOP_ENTRIES_SQL),
    (jobs.report_f_measure, sql.F_CURVE_SQL),
    (jobs.dedupe_landed_ngrams, sql.CURRENT_LANDED_ROWS_SQL),
    (jobs.merge_new_loads, sql.LANDED_PAIR_COUNTS_SQL),
    (jobs.landed_rows_audit, sql.LANDED_AUDIT_SQL),
    (jobs.word_usage_by_year, sql.WORD_USAGE_SQL),
    (jobs.compare_measures, sql.MEASURE_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,query", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, data_root, job, query):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    assert_same(job(spark, folder), folder, query)
