"""The scoring job as three restartable steps over stored stages.

1. **count**: one scan of the raw records.  Every record yields one outcome
   row, malformed records also yield a quarantine row, and pairable records
   yield one row per context word.  The tagged rows go through a single
   aggregation (partial sums before the shuffle) and one write, partitioned
   by kind and decade.  Word counts and decade totals are then derived from
   the stored pair counts, never from the corpus again.
2. **attach**: pair counts joined with the first word's count.
3. **score**: the second word's count and the decade total attached, PMI
   computed, the score table and the score text lines written.

Each step reads only stored stages, so any step can run alone, and a
stopped run resumes from the last complete step (:func:`resume_scoring`).
Writes cut the lineage, so a lost executor never forces recomputation from
the corpus.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate import fs
from collocate.functions.text import (
    centre_position,
    decade_of,
    normalize_text,
    tokenize,
)
from collocate.operators.cleaning import StopWords, without_stop_words
from collocate.operators.counting import count_words, totals_from_word_counts
from collocate.operators.scoring import (
    SCORE_COLUMNS,
    attach_first_count,
    attach_second_count,
    attach_total,
    score_pmi,
)
from collocate.sources.records import MALFORMED_REASONS, MIN_YEAR, with_outcome
from collocate.sources.reports import write_scores
from collocate.sources.stages import (
    DECADE_TOTALS_SCHEMA,
    FIRST_COUNTS_SCHEMA,
    PAIR_COUNTS_SCHEMA,
    QUARANTINE_SCHEMA,
    SCORES_SCHEMA,
    WORD_COUNTS_SCHEMA,
    load_stage,
    save_stage,
)

OUTCOME_SCHEMA = "outcome string, decade int, records bigint, occurrences bigint"


@dataclass(frozen=True)
class Stages:
    """Locations of the stored stages of one scoring run."""

    root: str

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def pair_counts(self) -> str:
        return f"{self.counts}/kind=pairs"

    @property
    def quarantine(self) -> str:
        return f"{self.counts}/kind=quarantine"

    @property
    def outcomes(self) -> str:
        return f"{self.counts}/kind=outcome"

    @property
    def word_counts(self) -> str:
        return f"{self.root}/word_counts"

    @property
    def decade_totals(self) -> str:
        return f"{self.root}/decade_totals"

    @property
    def first_counts(self) -> str:
        return f"{self.root}/first_counts"

    @property
    def scores(self) -> str:
        return f"{self.root}/scores"

    @property
    def score_lines(self) -> str:
        return f"{self.root}/score_lines"


def tagged_counts(lines: DataFrame, stop_words: StopWords,
                  min_year: int = MIN_YEAR) -> DataFrame:
    """The counting step's single aggregate over the raw records.

    Columns: ``kind`` (``pairs``, ``outcome`` or ``quarantine``), ``decade``,
    ``w1``, ``w2``, ``outcome``, ``record_key``, ``value``, ``c12`` (summed
    occurrences) and ``records`` (number of records).
    """
    rec = with_outcome(lines, min_year)
    tokens = F.when(F.col("outcome").isNull(), tokenize(normalize_text("ngram")))
    rec = without_stop_words(rec, tokens, stop_words).select(
        "record_key", "value", "outcome", "year", "occurrences", "words")
    pairable = F.coalesce(F.col("outcome").isNull() & (F.size("words") >= 2), F.lit(False))
    malformed = F.coalesce(F.col("outcome").isin(*MALFORMED_REASONS), F.lit(False))
    rec = rec.select(
        "*",
        pairable.alias("pairable"),
        malformed.alias("malformed"),
        F.when(pairable, centre_position("words")).otherwise(F.lit(0)).alias("m"),
    )
    # Slots to explode: a pairable record's words (the centre's slot carries
    # the outcome row, the others the pairs); a malformed record gets an
    # outcome slot and a quarantine slot; any other record an outcome slot.
    slots = (F.when(F.col("pairable"), F.col("words"))
             .when(F.col("malformed"), F.array(F.lit(""), F.lit("")))
             .otherwise(F.array(F.lit(""))))
    exploded = rec.select(
        "*", F.get(F.col("words"), F.col("m")).alias("centre"),
        F.posexplode(slots).alias("pos", "context"))
    is_outcome = F.col("pos") == F.col("m")
    kind = (F.when(is_outcome, F.lit("outcome"))
            .when(F.col("malformed"), F.lit("quarantine"))
            .otherwise(F.lit("pairs")))
    is_pair = ~is_outcome & F.col("pairable")
    is_quarantine = ~is_outcome & F.col("malformed")
    outcome = F.coalesce(F.col("outcome"),
                         F.when(F.col("pairable"), F.lit("kept")).otherwise(F.lit("unpairable")))
    has_decade = is_pair | (is_outcome & outcome.isin("early", "bad_count", "unpairable", "kept"))
    tagged = exploded.select(
        kind.alias("kind"),
        F.when(has_decade, decade_of("year")).alias("decade"),
        F.when(is_pair, F.least("centre", "context")).alias("w1"),
        F.when(is_pair, F.greatest("centre", "context")).alias("w2"),
        F.when(is_outcome, outcome).when(is_quarantine, F.col("outcome")).alias("outcome"),
        F.when(is_quarantine, F.col("record_key")).alias("record_key"),
        F.when(is_quarantine, F.col("value")).alias("value"),
        F.when(is_pair | (is_outcome & ~outcome.isin("short", "bad_year")),
               F.col("occurrences")).alias("weight"),
    )
    # ``value`` is a grouping key rather than a ``first()`` aggregate: it is
    # NULL on every pair and outcome row, and fixed-width buffers keep the
    # aggregation hash-based (a string buffer would force a sort).
    return (tagged.groupBy("kind", "decade", "w1", "w2", "outcome", "record_key", "value")
            .agg(F.sum("weight").cast("bigint").alias("c12"),
                 F.count(F.lit(1)).alias("records")))


def extract_pair_counts(lines: DataFrame, stop_words: StopWords, stages: Stages,
                        min_year: int = MIN_YEAR, mode: str = "overwrite") -> DataFrame:
    """Counting step: store pair counts, quarantined records, per-record
    outcomes, word counts and decade totals.  Returns the stored pair counts."""
    spark = lines.sparkSession
    _outdate_steps(spark, stages, "count")
    (tagged_counts(lines, stop_words, min_year)
     .write.mode(mode).partitionBy("kind", "decade").parquet(stages.counts))
    pair_counts = load_pair_counts(spark, stages)
    save_stage(count_words(pair_counts), stages.word_counts, mode)
    word_counts = load_stage(spark, stages.word_counts, WORD_COUNTS_SCHEMA)
    save_stage(totals_from_word_counts(word_counts), stages.decade_totals, mode,
               partition_by=None)
    return pair_counts


def load_pair_counts(spark: SparkSession, stages: Stages) -> DataFrame:
    return load_stage(spark, stages.pair_counts, PAIR_COUNTS_SCHEMA)


def load_word_counts(spark: SparkSession, stages: Stages) -> DataFrame:
    return load_stage(spark, stages.word_counts, WORD_COUNTS_SCHEMA)


def load_decade_totals(spark: SparkSession, stages: Stages) -> DataFrame:
    return load_stage(spark, stages.decade_totals, DECADE_TOTALS_SCHEMA)


def load_quarantine(spark: SparkSession, stages: Stages) -> DataFrame:
    schema = QUARANTINE_SCHEMA.replace("reason string", "outcome string, records bigint")
    if not fs.exists(spark, stages.quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return (spark.read.schema(schema).parquet(stages.quarantine)
            .select("record_key", "value", F.col("outcome").alias("reason"), repeated("records")).drop("copy"))


def repeated(times: str) -> Column:
    """Repeats a row as often as the column says: counting merged equal records."""
    return F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times))).alias("copy")


def load_outcomes(spark: SparkSession, stages: Stages) -> DataFrame:
    """Per ``(outcome, decade)``: number of records and summed occurrences."""
    return (spark.read.schema("decade int, outcome string, c12 bigint, records bigint")
            .parquet(stages.outcomes)
            .groupBy("outcome", "decade")
            .agg(F.sum("records").alias("records"), F.sum("c12").alias("occurrences")))


def attach_word_counts(spark: SparkSession, stages: Stages, mode: str = "overwrite",
                       output: Stages | None = None) -> DataFrame:
    """Second step: store the counted pairs of ``stages`` with the first word's count, under
    ``output`` (default: beside them)."""
    output = output or stages
    _outdate_steps(spark, output, "attach")
    enriched = attach_first_count(load_pair_counts(spark, stages), load_word_counts(spark, stages))
    save_stage(enriched, output.first_counts, mode)
    return load_stage(spark, output.first_counts, FIRST_COUNTS_SCHEMA)


def calc_pmi(spark: SparkSession, stages: Stages, mode: str = "overwrite", attached: Stages | None = None,
             output: Stages | None = None) -> DataFrame:
    """Third step: attach the second word's count and the decade total,
    score, store the score table and write the score lines.

    The counts come from ``stages``, the second step's pairs from ``attached`` and the scores go
    to ``output``; both default to ``stages``."""
    counts, stages = stages, output or stages
    _outdate_steps(spark, stages, "score")
    first = load_stage(spark, (attached or counts).first_counts, FIRST_COUNTS_SCHEMA)
    word_counts = load_word_counts(spark, counts)
    scored = score_pmi(attach_total(attach_second_count(first, word_counts),
                                    load_decade_totals(spark, counts)))
    save_stage(scored.select(*SCORE_COLUMNS), stages.scores, mode)
    scores = load_scores(spark, stages)
    write_scores(scores, stages.score_lines, mode)
    return scores


def load_scores(spark: SparkSession, stages: Stages) -> DataFrame:
    return load_stage(spark, stages.scores, SCORES_SCHEMA)


def score_corpus(lines: DataFrame, stop_words: StopWords, stages: Stages,
                 min_year: int = MIN_YEAR) -> DataFrame:
    """All three steps; returns the stored scores
    ``(decade, w1, w2, c12, c1, c2, n, pmi)``."""
    spark = lines.sparkSession
    extract_pair_counts(lines, stop_words, stages, min_year)
    attach_word_counts(spark, stages)
    return calc_pmi(spark, stages)


STEP_OUTPUTS = {
    "count": lambda s: [s.counts, s.word_counts, s.decade_totals],
    "attach": lambda s: [s.first_counts],
    "score": lambda s: [s.scores, s.score_lines],
}


def input_fingerprint(lines: DataFrame, stop_words: StopWords, min_year: int) -> str:
    """Names a run by what it scores: the records' values, the stop list and the
    first year.  One scan of the values; their order does not matter."""
    rows, digest = lines.agg(F.count("*"), F.sum(F.xxhash64("value").cast("decimal(38,0)"))).first()
    if isinstance(stop_words, DataFrame):
        words = "{}-{}".format(*stop_words.agg(F.count("*"), F.sum(F.xxhash64("word").cast("decimal(38,0)"))).first())
    else:
        words = hashlib.sha256("\n".join(sorted(set(stop_words))).encode()).hexdigest()
    return f"{rows}:{digest}:{words}:{min_year}"


def _step_marker(stages: Stages, step: str) -> str:
    return f"{stages.root}/_step_{step}"


def _outdate_steps(spark: SparkSession, stages: Stages, first: str) -> None:
    """Before a step writes, declare its earlier result and those of all later steps outdated, so
    that a resumed run never takes them for its own, also if this step stops half-way."""
    steps = list(STEP_OUTPUTS)
    for step in steps[steps.index(first):]:
        if fs.exists(spark, _step_marker(stages, step)):
            fs.write_marker(spark, _step_marker(stages, step), "outdated")


def completed_steps(spark: SparkSession, stages: Stages, fingerprint: str | None = None) -> list[str]:
    """Steps whose every output was committed, in order; a step only counts
    when all steps before it are complete too.  With a ``fingerprint``, only
    steps that ran on that input count."""
    done = []
    for step, outputs in STEP_OUTPUTS.items():
        if not all(fs.is_complete(spark, path) for path in outputs(stages)):
            break
        if fingerprint and fs.read_marker(spark, _step_marker(stages, step)) != fingerprint:
            break
        done.append(step)
    return done


def resume_scoring(lines: DataFrame, stop_words: StopWords, stages: Stages,
                   min_year: int = MIN_YEAR, stop_after: str | None = None) -> DataFrame | None:
    """Run the steps that are not complete yet, in order.

    A step is complete when all its outputs carry a commit marker and it ran on
    this very input, so another corpus's stages are never taken over.  An
    incomplete step is rerun with ``overwrite``, which discards its partial
    output, and every later step is rerun after it.  ``stop_after`` ends the
    run after the named step (as a stopped run would).
    """
    spark = lines.sparkSession
    stop_words = stop_words if isinstance(stop_words, DataFrame) else list(stop_words)
    fingerprint = input_fingerprint(lines, stop_words, min_year)
    done = completed_steps(spark, stages, fingerprint)
    steps = {
        "count": lambda: extract_pair_counts(lines, stop_words, stages, min_year),
        "attach": lambda: attach_word_counts(spark, stages),
        "score": lambda: calc_pmi(spark, stages),
    }
    for step, run in steps.items():
        if step not in done:
            run()
            fs.write_marker(spark, _step_marker(stages, step), fingerprint)
        if step == stop_after:
            return None
    return load_scores(spark, stages)
