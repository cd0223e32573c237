"""SQL specifications of the batch jobs, written for DuckDB over the input tables
registered as views (``ngram_lines``, ``ngram_counts``, ``stop_words``,
``gold_pairs``).

These state what each job returns in plain relational terms; the test suite
runs them next to the Spark jobs and compares the results.  They are a
specification, not an execution path.
"""

from __future__ import annotations

# Parsing, cleaning and pairing of the raw records, then the three counts and
# the scores.  Word counts sum pair weights over both pair ends.
CORPUS_CTES = r"""
WITH stop AS (
  SELECT DISTINCT trim(lower(word), ' ' || chr(9)) AS word FROM stop_words
  WHERE trim(lower(word), ' ' || chr(9)) <> ''),
stop_list AS (SELECT coalesce(list(word), []) AS sw FROM stop),
recs AS (
  SELECT record_key, value, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
  FROM ngram_lines),
parsed AS (
  SELECT record_key, value, len(f) AS nf, f[1] AS ngram,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS occ,
         f[4] AS pages, f[5] AS books
  FROM recs),
classified AS (
  SELECT *, CASE WHEN nf < 5 THEN 'short'
                 WHEN year IS NULL THEN 'bad_year'
                 WHEN year < 1900 THEN 'early'
                 WHEN occ IS NULL OR occ < 1 THEN 'bad_count' END AS outcome
  FROM parsed),
usable AS (
  SELECT record_key, ngram, year, CAST(year - year % 10 AS INTEGER) AS decade, occ AS occurrences,
         list_filter(string_split(regexp_replace(lower(ngram), '[^a-z ]', '', 'g'), ' '),
                     lambda w: w <> '' AND NOT list_contains(stop_list.sw, w)) AS words
  FROM classified, stop_list WHERE outcome IS NULL),
pairable AS (
  SELECT *, CAST(least((len(words) - 1) // 2, 2) AS INTEGER) AS centre_pos
  FROM usable WHERE len(words) >= 2),
ctx AS (
  SELECT decade, words[centre_pos + 1] AS centre, words[i] AS context, occurrences
  FROM (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM pairable)
  WHERE i <> centre_pos + 1),
pairs AS (
  SELECT decade, least(centre, context) AS w1, greatest(centre, context) AS w2, occurrences
  FROM ctx),
pair_counts AS (
  SELECT decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM pairs GROUP BY ALL),
word_counts AS (
  SELECT decade, word, CAST(sum(c12) AS BIGINT) AS c
  FROM (SELECT decade, unnest([w1, w2]) AS word, c12 FROM pair_counts) GROUP BY ALL),
decade_totals AS (
  SELECT decade, CAST(sum(c12) AS BIGINT) AS n FROM pair_counts GROUP BY ALL),
scores AS (
  SELECT p.decade, p.w1, p.w2, p.c12, a.c AS c1, b.c AS c2, t.n,
         ln(p.c12) + ln(t.n) - ln(a.c) - ln(b.c) AS pmi
  FROM pair_counts p
  LEFT JOIN word_counts a ON a.decade = p.decade AND a.word = p.w1
  LEFT JOIN word_counts b ON b.decade = p.decade AND b.word = p.w2
  LEFT JOIN decade_totals t ON t.decade = p.decade),
gold AS (
  SELECT least(a, b) AS w1, greatest(a, b) AS w2, bool_or(related) AS related
  FROM (SELECT trim(lower(parts[1]), ' ') AS a, trim(lower(parts[2]), ' ') AS b,
               len(parts) AS np, related
        FROM (SELECT string_split(entry, ',') AS parts, related FROM gold_pairs))
  WHERE np = 2 AND a <> '' AND b <> '' GROUP BY ALL),
labelled AS (
  SELECT s.decade, s.w1, s.w2, s.c12, s.pmi, g.related
  FROM scores s JOIN gold g ON g.w1 = s.w1 AND g.w2 = s.w2),
thresholds AS (SELECT CAST(t AS DOUBLE) AS threshold FROM range(1, 11) r(t)),
sweep AS (
  SELECT t.threshold, l.decade, l.w1, l.w2, l.related, round(l.pmi, 6) > t.threshold AS predicted
  FROM labelled l, thresholds t),
confusion AS (
  SELECT t.threshold,
         CAST(count(*) FILTER (WHERE s.related AND s.predicted) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE NOT s.related AND s.predicted) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.related AND NOT s.predicted) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE NOT s.related AND NOT s.predicted) AS BIGINT) AS tn
  FROM thresholds t LEFT JOIN sweep s ON s.threshold = t.threshold GROUP BY t.threshold),
curve AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                 ELSE 0.0 END AS f1
  FROM (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
        FROM confusion))
"""

# Landed rows: current row per (ngram, year) among valid rows, then the same
# cleaning, pairing and scoring as the raw-record corpus.
LANDED_CTES = r"""
WITH stop AS (
  SELECT DISTINCT trim(lower(word), ' ' || chr(9)) AS word FROM stop_words
  WHERE trim(lower(word), ' ' || chr(9)) <> ''),
stop_list AS (SELECT coalesce(list(word), []) AS sw FROM stop),
valid AS (
  SELECT * FROM ngram_counts WHERE year IS NOT NULL AND occurrences IS NOT NULL AND occurrences >= 1),
current_rows AS (
  SELECT ngram, year, occurrences FROM (
    SELECT *, row_number() OVER (PARTITION BY ngram, year
                                 ORDER BY loaded_at DESC, occurrences DESC) AS rn
    FROM valid) WHERE rn = 1),
usable AS (
  SELECT ngram, CAST(year - year % 10 AS INTEGER) AS decade, occurrences,
         list_filter(string_split(regexp_replace(lower(ngram), '[^a-z ]', '', 'g'), ' '),
                     lambda w: w <> '' AND NOT list_contains(stop_list.sw, w)) AS words
  FROM current_rows, stop_list WHERE year >= 1900),
pairable AS (
  SELECT *, CAST(least((len(words) - 1) // 2, 2) AS INTEGER) AS centre_pos
  FROM usable WHERE len(words) >= 2),
pairs AS (
  SELECT decade, least(words[centre_pos + 1], words[i]) AS w1,
         greatest(words[centre_pos + 1], words[i]) AS w2, occurrences
  FROM (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM pairable)
  WHERE i <> centre_pos + 1),
pair_counts AS (
  SELECT decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM pairs GROUP BY ALL),
word_counts AS (
  SELECT decade, word, CAST(sum(c12) AS BIGINT) AS c
  FROM (SELECT decade, unnest([w1, w2]) AS word, c12 FROM pair_counts) GROUP BY ALL),
decade_totals AS (
  SELECT decade, CAST(sum(c12) AS BIGINT) AS n FROM pair_counts GROUP BY ALL),
scores AS (
  SELECT p.decade, p.w1, p.w2, p.c12, a.c AS c1, b.c AS c2, t.n,
         ln(p.c12) + ln(t.n) - ln(a.c) - ln(b.c) AS pmi
  FROM pair_counts p
  LEFT JOIN word_counts a ON a.decade = p.decade AND a.word = p.w1
  LEFT JOIN word_counts b ON b.decade = p.decade AND b.word = p.w2
  LEFT JOIN decade_totals t ON t.decade = p.decade)
"""

PMI_SCORES_SQL = CORPUS_CTES + "SELECT decade, w1, w2, c12, c1, c2, n, pmi FROM scores"
PAIR_COUNTS_SQL = CORPUS_CTES + "SELECT decade, w1, w2, c12 FROM pair_counts"
WORD_COUNTS_SQL = CORPUS_CTES + "SELECT decade, word, c FROM word_counts"
DECADE_TOTALS_SQL = CORPUS_CTES + "SELECT decade, n FROM decade_totals"
FIRST_COUNTS_SQL = CORPUS_CTES + "SELECT decade, w1, w2, c12, c1 FROM scores"
SECOND_COUNTS_SQL = CORPUS_CTES + "SELECT decade, w1, w2, c12, c1, c2 FROM scores"
PAIR_STATS_SQL = CORPUS_CTES + "SELECT decade, w1, w2, c12, c1, c2, n FROM scores"
PMI_ONLY_SQL = CORPUS_CTES + "SELECT decade, w1, w2, pmi FROM scores"

RECORD_LINES_SQL = "SELECT record_key, value FROM ngram_lines"
LONG_RECORDS_SQL = CORPUS_CTES + "SELECT record_key, value FROM parsed WHERE nf >= 5"
PARSED_NGRAMS_SQL = CORPUS_CTES + """
SELECT ngram, year, CASE WHEN outcome = 'bad_count' THEN NULL ELSE occ END AS occurrences,
       pages, books
FROM classified WHERE outcome IS NULL OR outcome = 'early'"""
QUARANTINED_RECORDS_SQL = CORPUS_CTES + """
SELECT record_key, value, outcome AS reason FROM classified
WHERE outcome IN ('short', 'bad_year', 'bad_count')"""
RECORD_OUTCOMES_SQL = CORPUS_CTES + """
SELECT outcome, decade, count(*) AS records, CAST(sum(w) AS BIGINT) AS occurrences FROM (
  SELECT CASE WHEN c.outcome IS NOT NULL THEN c.outcome
              WHEN len(u.words) >= 2 THEN 'kept' ELSE 'unpairable' END AS outcome,
         CASE WHEN c.outcome IN ('short', 'bad_year') THEN NULL
              ELSE CAST(c.year - c.year % 10 AS INTEGER) END AS decade,
         CASE WHEN c.outcome IN ('short', 'bad_year') THEN NULL ELSE c.occ END AS w
  FROM classified c LEFT JOIN usable u USING (record_key))
GROUP BY ALL"""
KEPT_YEARS_SQL = CORPUS_CTES + """
SELECT ngram, year, occ AS occurrences, pages, books FROM classified
WHERE outcome IS NULL"""
ROWS_PER_DECADE_SQL = CORPUS_CTES + """
SELECT CAST(year - year % 10 AS INTEGER) AS decade, count(*) AS rows,
       CAST(sum(occ) AS BIGINT) AS occurrences
FROM classified WHERE outcome IS NULL GROUP BY ALL"""
CLEANED_NGRAMS_SQL = CORPUS_CTES + """
SELECT ngram, regexp_replace(lower(ngram), '[^a-z ]', '', 'g') AS cleaned
FROM classified WHERE outcome IS NULL OR outcome = 'early'"""
TOKENS_SQL = CORPUS_CTES + """
SELECT ngram, list_filter(string_split(regexp_replace(lower(ngram), '[^a-z ]', '', 'g'), ' '),
                          lambda w: w <> '') AS tokens
FROM classified WHERE outcome IS NULL OR outcome = 'early'"""
STOP_FREE_TOKENS_SQL = CORPUS_CTES + """
SELECT ngram, list_filter(string_split(regexp_replace(lower(ngram), '[^a-z ]', '', 'g'), ' '),
                          lambda w: w <> '' AND NOT list_contains(stop_list.sw, w)) AS words
FROM classified, stop_list WHERE outcome IS NULL OR outcome = 'early'"""
PAIRABLE_NGRAMS_SQL = CORPUS_CTES + "SELECT ngram, decade, occurrences, words FROM pairable"
CENTRE_WORDS_SQL = CORPUS_CTES + """
SELECT ngram, decade, words, centre_pos, words[centre_pos + 1] AS centre FROM pairable"""
CONTEXT_PAIRS_SQL = CORPUS_CTES + "SELECT decade, centre, context, occurrences FROM ctx"
CANONICAL_PAIRS_SQL = CORPUS_CTES + "SELECT decade, w1, w2, occurrences FROM pairs"
MERGED_NGRAMS_SQL = CORPUS_CTES + """
SELECT decade, words, CAST(sum(occurrences) AS BIGINT) AS occurrences,
       count(DISTINCT ngram) AS variants
FROM pairable GROUP BY decade, words"""
STOP_ENTRIES_SQL = CORPUS_CTES + "SELECT word FROM stop"
GOLD_LABELS_SQL = CORPUS_CTES + "SELECT w1, w2, related FROM gold"

TOP_PAIRS_PER_DECADE_SQL = CORPUS_CTES + """
SELECT decade, CAST(rank AS INTEGER) AS rank, w1, w2, pmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(pmi, 6) DESC, w1, w2) AS rank
  FROM scores) WHERE rank <= 10"""
PAIRS_BY_KEY_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY decade, w1, w2) AS position, decade, w1, w2, pmi
FROM scores"""
PAIRS_BY_SCORE_SQL = CORPUS_CTES + """
SELECT row_number() OVER (ORDER BY round(pmi, 6) DESC, decade, w1, w2) AS position,
       decade, w1, w2, pmi
FROM scores"""
TOP_PAIRS_OVERALL_SQL = CORPUS_CTES + """
SELECT CAST(rank AS INTEGER) AS rank, decade, w1, w2, pmi FROM (
  SELECT *, row_number() OVER (ORDER BY round(pmi, 6) DESC, decade, w1, w2) AS rank
  FROM scores) WHERE rank <= 100"""
PAIRS_ABOVE_FIVE_SQL = CORPUS_CTES + """
SELECT decade, w1, w2, c12, pmi FROM scores WHERE round(pmi, 6) > 5.0"""
TOP_PARTNERS_SQL = CORPUS_CTES + """
SELECT decade, word, CAST(rank AS INTEGER) AS rank, partner, c12, pmi FROM (
  SELECT *, row_number() OVER (PARTITION BY decade, word ORDER BY round(pmi, 6) DESC, partner)
         AS rank
  FROM (SELECT decade, w1 AS word, w2 AS partner, c12, pmi FROM scores
        UNION ALL
        SELECT decade, w2, w1, c12, pmi FROM scores WHERE w1 <> w2))
WHERE rank <= 5"""
TOP_WORDS_SQL = CORPUS_CTES + """
SELECT w.decade, CAST(rank AS INTEGER) AS rank, word, c, c / (2 * t.n) AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY c DESC, word) AS rank
  FROM word_counts) w JOIN decade_totals t USING (decade) WHERE rank <= 20"""

LABELLED_SCORES_SQL = CORPUS_CTES + "SELECT decade, w1, w2, pmi, related FROM labelled"
THRESHOLD_SWEEP_SQL = CORPUS_CTES + """
SELECT threshold, decade, w1, w2, related, predicted FROM sweep"""
CONFUSION_SQL = CORPUS_CTES + "SELECT threshold, tp, fp, fn, tn FROM confusion"
F_CURVE_SQL = CORPUS_CTES + """
SELECT threshold, tp, fp, fn, tn, precision, recall, f1 FROM curve"""
BEST_THRESHOLD_SQL = CORPUS_CTES + """
SELECT threshold, f1, precision, recall FROM curve
ORDER BY f1 DESC, threshold LIMIT 1"""
F_CURVE_PER_DECADE_SQL = CORPUS_CTES + """,
decades AS (SELECT DISTINCT decade FROM scores),
per_decade AS (
  SELECT d.decade, t.threshold,
         CAST(count(s.w1) FILTER (WHERE s.related AND s.predicted) AS BIGINT) AS tp,
         CAST(count(s.w1) FILTER (WHERE NOT s.related AND s.predicted) AS BIGINT) AS fp,
         CAST(count(s.w1) FILTER (WHERE s.related AND NOT s.predicted) AS BIGINT) AS fn,
         CAST(count(s.w1) FILTER (WHERE NOT s.related AND NOT s.predicted) AS BIGINT) AS tn
  FROM decades d CROSS JOIN thresholds t
  LEFT JOIN sweep s ON s.decade = d.decade AND s.threshold = t.threshold
  GROUP BY d.decade, t.threshold)
SELECT decade, threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
            ELSE 0.0 END AS f1
FROM (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
                CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
      FROM per_decade)"""
GOLD_COVERAGE_SQL = CORPUS_CTES + """
SELECT g.w1, g.w2, g.related, count(l.decade) AS decades, max(l.pmi) AS max_pmi,
       (g.w1 IN (SELECT word FROM stop) OR g.w2 IN (SELECT word FROM stop)) AS has_stop_word
FROM gold g LEFT JOIN labelled l ON l.w1 = g.w1 AND l.w2 = g.w2
GROUP BY g.w1, g.w2, g.related"""
GOLD_HISTORY_SQL = CORPUS_CTES + """
SELECT w1, w2, decade, related, c12, pmi,
       lag(pmi) OVER (PARTITION BY w1, w2 ORDER BY decade) AS previous_pmi
FROM labelled"""

PMI_CHANGE_SQL = CORPUS_CTES + """
SELECT a.w1, a.w2, a.decade, b.pmi AS pmi_before, a.pmi AS pmi_after, a.pmi - b.pmi AS change
FROM scores a JOIN scores b ON b.w1 = a.w1 AND b.w2 = a.w2 AND b.decade = a.decade - 10"""
NEW_PAIRS_SQL = CORPUS_CTES + """
SELECT decade, w1, w2, c12, pmi FROM (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY decade) AS rn FROM scores)
WHERE rn = 1"""
PAIR_SPAN_SQL = CORPUS_CTES + """
SELECT w1, w2, min(decade) AS first_decade, max(decade) AS last_decade,
       count(*) AS decades, CAST(sum(c12) AS BIGINT) AS total_c12
FROM scores GROUP BY w1, w2"""
VOCABULARY_SQL = CORPUS_CTES + """
SELECT decade, count(*) AS words, count(*) FILTER (WHERE decade = first) AS new_words,
       CAST(sum(c) AS BIGINT) AS weight
FROM (SELECT *, min(decade) OVER (PARTITION BY word) AS first FROM word_counts)
GROUP BY decade"""
DECADE_SUMMARY_SQL = CORPUS_CTES + """,
kept AS (SELECT decade, count(*) AS records FROM pairable GROUP BY decade),
vocab AS (SELECT decade, count(*) AS words FROM word_counts GROUP BY decade)
SELECT s.decade, max(s.n) AS n, count(*) AS pairs, max(v.words) AS words,
       count(*) FILTER (WHERE s.w1 = s.w2) AS self_pairs, max(k.records) AS records,
       min(s.pmi) AS min_pmi, max(s.pmi) AS max_pmi
FROM scores s JOIN vocab v USING (decade) JOIN kept k USING (decade)
GROUP BY s.decade"""
POOLED_SCORES_SQL = CORPUS_CTES + """,
pooled_pairs AS (SELECT w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM pairs GROUP BY ALL),
pooled_words AS (
  SELECT word, CAST(sum(c12) AS BIGINT) AS c
  FROM (SELECT unnest([w1, w2]) AS word, c12 FROM pooled_pairs) GROUP BY ALL),
pooled_total AS (SELECT CAST(sum(c12) AS BIGINT) AS n FROM pooled_pairs)
SELECT p.w1, p.w2, p.c12, a.c AS c1, b.c AS c2, t.n,
       ln(p.c12) + ln(t.n) - ln(a.c) - ln(b.c) AS pmi
FROM pooled_pairs p
LEFT JOIN pooled_words a ON a.word = p.w1
LEFT JOIN pooled_words b ON b.word = p.w2
CROSS JOIN pooled_total t"""

LANDED_SCORES_SQL = LANDED_CTES + "SELECT decade, w1, w2, c12, c1, c2, n, pmi FROM scores"
LANDED_PAIR_COUNTS_SQL = LANDED_CTES + "SELECT decade, w1, w2, c12 FROM pair_counts"
CURRENT_LANDED_ROWS_SQL = """
SELECT ngram, year, occurrences, pages, books, loaded_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY ngram, year
                               ORDER BY loaded_at DESC, occurrences DESC NULLS LAST,
                                        pages DESC NULLS LAST, books DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY ngram, year) AS versions
  FROM ngram_counts WHERE year IS NOT NULL) WHERE rn = 1"""
LANDED_AUDIT_SQL = """
WITH days AS (
  SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day,
         max(loaded_at) OVER (PARTITION BY ngram, year) AS latest
  FROM ngram_counts),
distinct_rows AS (
  SELECT load_day, count(*) AS n FROM (
    SELECT DISTINCT load_day, ngram, year, occurrences, pages, books, loaded_at FROM days)
  GROUP BY load_day)
SELECT d.load_day, count(*) AS rows,
       count(*) FILTER (WHERE year IS NULL) AS null_year,
       count(*) FILTER (WHERE occurrences IS NULL) AS null_occurrences,
       count(*) - max(x.n) AS repeats,
       count(*) FILTER (WHERE year IS NOT NULL AND loaded_at < latest) AS superseded
FROM days d JOIN distinct_rows x USING (load_day)
GROUP BY d.load_day"""

SCORE_HISTOGRAM_SQL = CORPUS_CTES + """,
binned AS (
  SELECT decade, CAST(ceil(round(pmi, 6)) - 1 AS INTEGER) AS bin, count(*) AS pairs FROM scores GROUP BY ALL),
bins AS (SELECT CAST(unnest(range(min(bin), max(bin) + 1)) AS INTEGER) AS bin FROM binned),
totals AS (SELECT decade, sum(pairs) AS total FROM binned GROUP BY ALL)
SELECT decade, bin, coalesce(pairs, 0) AS pairs, coalesce(pairs, 0) / total AS share
FROM totals CROSS JOIN bins LEFT JOIN binned USING (decade, bin)
"""

MEANING_CHANGE_SQL = CORPUS_CTES + """,
partners AS (
  SELECT decade, w1 AS word, w2 AS partner, pmi FROM scores WHERE round(pmi, 6) > 0
  UNION SELECT decade, w2, w1, pmi FROM scores WHERE round(pmi, 6) > 0),
profiles AS (
  SELECT decade, word, count(*) AS partners, sqrt(sum(pmi * pmi)) AS length FROM partners GROUP BY ALL),
common AS (
  SELECT b.decade, b.word, count(*) AS shared, sum(a.pmi * b.pmi) AS product
  FROM partners a JOIN partners b ON a.word = b.word AND a.partner = b.partner AND a.decade = b.decade - 10
  GROUP BY ALL)
SELECT b.word, b.decade, a.partners AS partners_before, b.partners AS partners_after,
       coalesce(c.shared, 0) AS shared, coalesce(c.product, 0) / (a.length * b.length) AS similarity
FROM profiles a JOIN profiles b ON a.word = b.word AND a.decade = b.decade - 10
LEFT JOIN common c ON c.word = b.word AND c.decade = b.decade
"""

WORD_USAGE_SQL = CORPUS_CTES + """,
tokens AS (
  SELECT unnest(string_split(regexp_replace(lower(ngram), '[^a-z ]', '', 'g'), ' ')) AS word, year, occurrences
  FROM usable),
uses AS (
  SELECT word, year, CAST(sum(occurrences) AS BIGINT) AS uses FROM tokens WHERE word <> '' GROUP BY ALL),
years AS (SELECT year, CAST(sum(uses) AS DOUBLE) AS total FROM uses GROUP BY ALL),
spans AS (
  SELECT a.year, count(*) AS years FROM years a JOIN years b ON abs(a.year - b.year) <= 3 GROUP BY ALL),
shares AS (SELECT word, year, uses, uses / total AS share FROM uses JOIN years USING (year))
SELECT word, year, uses, share,
       sum(share) OVER (PARTITION BY word ORDER BY year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) / years AS smoothed
FROM shares JOIN spans USING (year)
"""

MEASURE_COMPARISON_SQL = CORPUS_CTES + """,
measured AS (
  SELECT related, unnest(['pmi', 'count', 'dice', 't_score']) AS measure,
         unnest([round(pmi, 6), c12, 2.0::DOUBLE * c12 / (c1 + c2),
                 (c12 - c1::DOUBLE * c2 / n) / sqrt(c12)]) AS value
  FROM scores JOIN gold USING (w1, w2))
SELECT measure, count(*) FILTER (related) AS related, count(*) FILTER (NOT related) AS unrelated,
       (SELECT avg(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END)
        FROM measured a JOIN measured b ON a.measure = b.measure AND a.related AND NOT b.related
        WHERE a.measure = m.measure) AS auc
FROM measured m GROUP BY measure
"""
