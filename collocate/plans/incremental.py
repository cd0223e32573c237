"""Scoring landed rows, and keeping stored counts and scores current as new
deliveries arrive.

State holds the current row of every ``(ngram, year)``, together for the years of a
decade, and the pair counts those rows produce, both partitioned by ``(decade, version)``.
A small manifest names each decade's live versions, and a marker file names the live
manifest, so a merge that fails half-way leaves the previous state intact.
A merge reads only the decades the batch reaches, withdraws the
contribution of every replaced row, adds the replacement's, and switches the manifest last.
Of the current rows it writes only those of n-grams that changed, as one more version, and the latest
version of an n-gram counts; a decade with many versions is written anew.  Pair counts have one live version.
Re-applying a batch changes nothing, because a
row only replaces a strictly older (or smaller, at equal load time) one.
The manifest also names the pair-count version that each decade's scores were
computed from.  A refresh rescores exactly the decades where the two differ, so
one that was stopped, or never started after a merge, is made up for by the next.
"""

from __future__ import annotations

import functools
import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from collocate import fs
from collocate.functions.text import decade_of
from collocate.operators.cleaning import (
    StopWords,
    canonical_pairs,
    context_pairs,
    document_ngrams,
    document_tokens,
    keep_pairable,
    pair_rows,
    without_stop_words,
)
from collocate.operators.counting import count_pairs, count_words, totals_from_word_counts
from collocate.operators.joins import is_small
from collocate.operators.landed import YEARS, current_years, latest_of_each_year, ten_years, valid_rows
from collocate.operators.scoring import SCORE_COLUMNS, score_pairs
from collocate.session import write_out
from collocate.sources.records import MIN_YEAR
from collocate.sources.stages import PAIR_COUNTS_SCHEMA, SCORES_SCHEMA


def rows_to_pairs(rows: DataFrame, stop_words: StopWords, min_year: int = MIN_YEAR) -> DataFrame:
    """Typed rows ``(ngram, year, occurrences)`` to weighted canonical pairs."""
    usable = (rows.where(F.col("year") >= min_year)
              .select("ngram", decade_of("year").alias("decade"), "occurrences"))
    return pair_rows(usable, stop_words)


def score_rows(rows: DataFrame, stop_words: StopWords, min_year: int = MIN_YEAR) -> DataFrame:
    """Score typed rows: pair counts are stored once, then word counts
    and totals are derived from them and attached."""
    return score_pair_counts(write_out(count_pairs(rows_to_pairs(rows, stop_words, min_year)), "pair_counts"))


def score_pair_counts(pair_counts: DataFrame) -> DataFrame:
    """Score stored pair counts; word counts are computed
    once and reused by both lookups and the totals."""
    word_counts = write_out(count_words(pair_counts), "word_counts")
    return score_pairs(pair_counts, word_counts, totals_from_word_counts(word_counts))


def score_landed(landed: DataFrame, stop_words: StopWords, min_year: int = MIN_YEAR) -> DataFrame:
    """Scores of the landed corpus: invalid rows dropped, the current
    delivery kept per ``(ngram, year)``, then scored like raw records."""
    pairs = _pairs_of_decades(current_years(valid_rows(landed)), _counted("years", min_year), stop_words)
    return score_pair_counts(write_out(count_pairs(pairs), "pair_counts"))


def _counted(years: str, min_year: int = MIN_YEAR) -> Column:
    """The occurrences in ``years`` from ``min_year`` on."""
    return F.aggregate(F.filter(years, lambda y: y["year"] >= min_year), F.lit(0).cast("bigint"), lambda total, y: total + y["occurrences"])


def _pairs_of_decades(rows: DataFrame, occurrences: Column, stop_words: StopWords) -> DataFrame:
    """Weighted canonical pairs of ``(ngram, decade)`` rows, each split into words once for all its years."""
    usable = rows.select("ngram", F.col("decade").cast("int").alias("decade"), occurrences.alias("occurrences"))
    return pair_rows(usable.where("occurrences != 0"), stop_words)


def score_documents(docs: DataFrame, stop_words: StopWords) -> DataFrame:
    """Scores per language of ``(text, lang)``, from every run of five tokens: ``(lang, w1, w2, c12, c1, c2, n, pmi)``.

    Languages take the place of decades; a NULL language is one of its own."""
    # joins drop NULL keys, so languages are marked and a missing one is empty text
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("decade")
    # a short stop list is looked up once a token, not once for each n-gram that holds it
    blank, table = ((), stop_words) if isinstance(stop_words, DataFrame) else (stop_words, ())
    ngrams = docs.select(lang, F.explode(document_ngrams(document_tokens(F.col("text")), blank)).alias("tokens"),
                         F.lit(1).cast("bigint").alias("occurrences"))
    words = keep_pairable(without_stop_words(ngrams, F.col("tokens"), table))
    scores = score_pair_counts(write_out(count_pairs(canonical_pairs(context_pairs(words))), "pair_counts"))
    return scores.select(F.when(F.col("decade") != "", F.substr("decade", F.lit(2))).alias("lang"),
                         "w1", "w2", "c12", "c1", "c2", "n", "pmi")


@dataclass(frozen=True)
class LandedState:
    """Current rows and pair counts, partitioned by ``(decade, version)``.

    A small manifest names, for each table and decade, the version that is
    live.  A merge appends new versions only for the decades it touches and
    then switches to a new manifest; untouched decades keep their files.
    """

    root: str

    @property
    def current_table(self) -> str:
        return f"{self.root}/current"

    @property
    def pairs_table(self) -> str:
        return f"{self.root}/pair_counts"

    @property
    def marker(self) -> str:
        return f"{self.root}/_CURRENT"

    @property
    def scores(self) -> str:
        return f"{self.root}/scores"

    def manifest_path(self, number: int) -> str:
        return f"{self.root}/manifest/{number:09d}.csv"

    def live_number(self, spark: SparkSession) -> int:
        text = fs.read_marker(spark, self.marker)
        if text is None:
            raise FileNotFoundError(f"no landed state under {self.root}")
        return int(text.strip())

    def manifest(self, spark: SparkSession) -> list[tuple[str, int, str]]:
        """``(table, decade, version)`` rows of the live manifest.  It has one
        line per table and decade, so it is a small text file read directly
        rather than through a Spark job."""
        text = fs.read_marker(spark, self.manifest_path(self.live_number(spark))) or ""
        rows = []
        for line in text.splitlines():
            if line:
                table, decade, version = line.split(",")
                rows.append((table, int(decade), version))
        return rows


def _read_live(spark: SparkSession, path: str, schema: str,
               live: list[tuple[int, str]], apart: bool = False) -> DataFrame:
    """The live ``(decade, version)`` partitions of a table; the predicate is
    on partition columns only, so other partitions are never read.

    With ``apart``, the large partitions are a scan of their own.  One scan of all packs their files into few
    tasks and the many small files into the others, which is slow where rows take long."""
    names = StructType.fromDDL(schema).names
    if not live or not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema if "version" in names else schema + ", version string").parquet(path)
    groups = [live]
    if apart:
        size = {(d, v): fs.byte_size(spark, f"{path}/decade={d}/version={v}") for d, v in live}
        is_large = lambda part: size[part] * len(live) > sum(size.values())
        groups = [group for group in ([*filter(is_large, live)], [p for p in live if not is_large(p)]) if group]
    one_of = lambda group: functools.reduce(lambda a, b: a | b, [(F.col("decade") == d) & (F.col("version") == v) for d, v in group])
    return functools.reduce(DataFrame.union, [table.where(one_of(group)).select(*names) for group in groups])


def _append_version(df: DataFrame, path: str, version: str) -> None:
    (df.withColumn("version", F.lit(version)).write.mode("append").option("compression", "zstd")
     .partitionBy("decade", "version").parquet(path))


def _write_manifest(spark: SparkSession, state: LandedState, number: int,
                    rows: list[tuple[str, int, str]]) -> None:
    """Write manifest ``number``, then point the marker at it."""
    text = "".join(f"{table},{decade},{version}\n" for table, decade, version in rows)
    fs.write_marker(spark, state.manifest_path(number), text)
    fs.write_marker(spark, state.marker, str(number))


def _written_decades(df: DataFrame) -> list[int]:
    return sorted(r.decade for r in df.select("decade").distinct().collect())


# ``counted``: what the n-gram's row of the version before contributed to the pair counts
CURRENT_COLUMNS = f"ngram string, years {YEARS}, again boolean, counted bigint, decade bigint"
# live versions of a decade's current rows beyond which they are written anew as one
MOST_VERSIONS = 8


def _version_number() -> Column:
    return F.substring_index("version", "-", 1).cast("bigint")


def _key() -> Column:
    """A hash of an n-gram and its decade, to exchange instead of the text."""
    return F.xxhash64("ngram", "decade")


def _live_current(spark: SparkSession, state: LandedState, manifest, decades=None, near: DataFrame | None = None) -> DataFrame:
    """``(ngram, decade, years, again)``: the latest version of every n-gram's current rows.

    With ``near``, n-grams that are not in it may be left out."""
    live = [(d, v) for t, d, v in manifest if t == "current" and (decades is None or d in decades)]
    rows = _read_live(spark, state.current_table, CURRENT_COLUMNS + ", version string", live)
    rows = rows if near is None else _near_keys(rows, near)
    if len(live) == len({d for d, _ in live}):
        return rows.drop("counted", "version")
    return rows.groupBy("ngram", "decade").agg(F.max_by("years", _version_number()).alias("years"), F.max("again").alias("again"))


def _live_pairs(spark: SparkSession, state: LandedState, manifest, decades=None) -> DataFrame:
    live = [(d, v) for t, d, v in manifest if t == "pairs" and (decades is None or d in decades)]
    return _read_live(spark, state.pairs_table, PAIR_COUNTS_SCHEMA, live)


def build_state(landed: DataFrame, stop_words: StopWords, state: LandedState) -> None:
    """First state: current valid rows of ``landed`` and their pair counts."""
    spark = landed.sparkSession
    version = f"0-{uuid.uuid4().hex[:8]}"
    _append_version(current_years(valid_rows(landed)).withColumn("counted", F.lit(0).cast("bigint")), state.current_table, version)
    cur = _read_live(spark, state.current_table, CURRENT_COLUMNS,
                     [(d, version) for d in _all_decades(spark, state.current_table, version)], apart=True)
    _append_version(count_pairs(_pairs_of_decades(cur, _counted("years"), stop_words)), state.pairs_table, version)
    manifest = ([("current", d, version) for d in _all_decades(spark, state.current_table, version)]
                + [("pairs", d, version) for d in _all_decades(spark, state.pairs_table, version)])
    _write_manifest(spark, state, 0, manifest)


def _all_decades(spark: SparkSession, path: str, version: str) -> list[int]:
    """Decades holding a folder of ``version``, read from the folder listing
    (one small listing per decade, no Spark job)."""
    decades = []
    for name in fs.list_dirs(spark, path):
        if name.startswith("decade=") and fs.is_dir(spark, f"{path}/{name}/version={version}"):
            decades.append(int(name.split("=", 1)[1]))
    return sorted(decades)


def load_pair_counts(spark: SparkSession, state: LandedState) -> DataFrame:
    return _live_pairs(spark, state, state.manifest(spark))


def _near_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose n-gram and decade are not in ``keys``, so that the exact join
    that follows exchanges little.  Hashes are compared, as they fit a broadcast where the texts would not."""
    keys = keys.select(_key().alias("key"))
    return rows.withColumn("key", _key()).join(F.broadcast(keys), "key", "left_semi").drop("key") if is_small(keys) else rows


def _found_keys(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """``(key, same)``: the keys of ``incoming`` that ``stored`` (all live versions) has too, and whether it holds
    the very same row.  Two hashes a row are exchanged, not texts; for the same row both must agree."""
    row = F.xxhash64(F.lit("row"), "again", "years", "decade", "ngram")
    latest = stored.groupBy(_key().alias("key")).agg(F.max_by(row, _version_number()).alias("stored"))
    return (incoming.select(_key().alias("key"), row.alias("row")).join(latest, "key")
            .groupBy("key").agg(F.bool_and(F.col("row") == F.col("stored")).alias("same")))


def _split_incoming(incoming: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``incoming`` without rows that are stored already: n-grams that are new for sure, and those to compare
    with stored ones.  Where too many keys are found to send them to all tasks, all rows are to be compared."""
    rows, differing = incoming.withColumn("key", _key()), found.where("not same")
    if is_small(found):
        marked = rows.join(F.broadcast(found), "key", "left").drop("key")
        return marked.where("same is null").drop("same"), marked.where("not same").drop("same")
    if is_small(differing) and found.count() == incoming.count():
        return incoming.limit(0), rows.join(F.broadcast(differing), "key", "left_semi").drop("key")
    return incoming.limit(0), incoming


def merge_batch(batch: DataFrame, stop_words: StopWords, state: LandedState) -> DataFrame:
    """Apply a batch of landed rows; returns the pair-count changes
    ``(decade, w1, w2, c12)`` (non-zero only).  Only the decades the batch
    reaches are read, and only n-grams that are stored with other deliveries are compared year by year."""
    spark = batch.sparkSession
    manifest = state.manifest(spark)
    incoming = write_out(current_years(valid_rows(batch)), "incoming")
    decades = set(_written_decades(incoming))
    live = [(d, v) for t, d, v in manifest if t == "current" and d in decades]
    found = write_out(_found_keys(incoming, _read_live(spark, state.current_table, CURRENT_COLUMNS + ", version string", live)), "found")
    new, known = _split_incoming(incoming, found)
    stored = (_live_current(spark, state, manifest, decades, near=known)
              .select("ngram", "decade", F.col("years").alias("old"), F.col("again").alias("old_again")))
    both = known.join(stored, ["ngram", "decade"], "left").withColumn("all", F.concat("years", F.coalesce("old", F.array().cast(YEARS))))
    replaced = F.exists("all", lambda a: F.exists("all", lambda b: (a["year"] == b["year"]) & (a < b)))
    first = F.col("old").isNull()
    changed = (both.select("ngram", "decade", "old", "old_again", F.when(first, F.col("years")).otherwise(latest_of_each_year(F.col("all"))).alias("years"),
                           F.when(first, F.col("again")).otherwise(F.col("again") | F.col("old_again") | replaced).alias("again"))
               .where(~(F.col("years").eqNullSafe(F.col("old")) & F.col("again").eqNullSafe(F.col("old_again")))).drop("old_again"))
    return _apply_changes(changed.unionByName(new.withColumn("old", F.lit(None).cast(YEARS))), stop_words, state, manifest)


def withdraw_loads(landed: DataFrame, since: Column, until: Column, stop_words: StopWords, state: LandedState) -> DataFrame:
    """Take all rows of ``landed`` with ``since <= loaded_at < until`` back out of the state; returns
    the pair-count changes.

    Only keys whose current row was loaded in that span change.  Their best delivery outside it, if there is
    one, counts again.  A second call finds no such key and changes nothing."""
    spark = landed.sparkSession
    manifest = state.manifest(spark)
    inside = lambda loaded_at: (loaded_at >= since) & (loaded_at < until)
    faulty = write_out(_live_current(spark, state, manifest).where(F.exists("years", lambda y: inside(y["loaded_at"])))
                       .withColumnRenamed("years", "old"), "faulty")
    # only what was delivered more than once can have an earlier delivery
    others = _near_keys(valid_rows(landed).where(~inside(F.col("loaded_at"))).withColumn("decade", ten_years()), faulty.where("again"))
    gone = F.transform(F.filter("old", lambda y: inside(y["loaded_at"])), lambda y: y["year"])
    back = F.filter(F.coalesce("before", F.array().cast(YEARS)), lambda y: F.array_contains("gone", y["year"]))
    changed = (faulty.withColumn("gone", gone)
               .join(current_years(others).select("ngram", "decade", F.col("years").alias("before")), ["ngram", "decade"], "left")
               .select("ngram", "decade", "old", "again", F.array_sort(F.concat(F.filter("old", lambda y: ~inside(y["loaded_at"])), back)).alias("years")))
    return _apply_changes(changed, stop_words, state, manifest)


def _apply_changes(changed: DataFrame, stop_words: StopWords, state: LandedState, manifest: list) -> DataFrame:
    """Store the ``years`` of the n-grams in ``changed`` ``(ngram, decade, old, years, again)`` and adjust the pair counts.

    ``old`` is NULL for a new n-gram; ``years`` is empty for one that disappears."""
    spark = changed.sparkSession
    number = state.live_number(spark)
    version = f"{number + 1}-{uuid.uuid4().hex[:8]}"
    counted = F.coalesce(_counted("old"), F.lit(0).cast("bigint")).alias("counted")
    _append_version(changed.select("ngram", "decade", "years", "again", counted), state.current_table, version)
    cur_decades = _all_decades(spark, state.current_table, version)
    stored = _read_live(spark, state.current_table, CURRENT_COLUMNS, [(d, version) for d in cur_decades], apart=True)
    delta = write_out(count_pairs(_pairs_of_decades(stored, _counted("years") - F.col("counted"), stop_words))
                      .where(F.col("c12") != 0), "delta")
    if not cur_decades:
        return delta
    pair_decades = set(_written_decades(delta))
    if pair_decades:
        new_pairs = (_live_pairs(spark, state, manifest, pair_decades).unionByName(delta)
                     .groupBy("decade", "w1", "w2").agg(F.sum("c12").cast("bigint").alias("c12"))
                     .where(F.col("c12") != 0))
        _append_version(new_pairs, state.pairs_table, version)
    written_pairs = _all_decades(spark, state.pairs_table, version) if pair_decades else []
    kept = [(t, d, v) for t, d, v in manifest if not (t == "pairs" and d in pair_decades)]
    kept += [("current", d, version) for d in cur_decades] + [("pairs", d, version) for d in written_pairs]
    _write_manifest(spark, state, number + 1, _fewer_versions(spark, state, kept, f"{version}-whole"))
    return delta


def _fewer_versions(spark: SparkSession, state: LandedState, manifest: list, version: str) -> list:
    """``manifest`` after decades with too many versions of their current rows were written anew as ``version``."""
    versions = Counter(d for t, d, _ in manifest if t == "current")
    crowded = {d for d, n in versions.items() if n > MOST_VERSIONS}
    if not crowded:
        return manifest
    whole = _live_current(spark, state, manifest, crowded).where(F.size("years") > 0)
    _append_version(whole.withColumn("counted", F.lit(0).cast("bigint")), state.current_table, version)
    written = set(_all_decades(spark, state.current_table, version))
    return [row for row in manifest if row[0] != "current" or row[1] not in crowded] + [("current", d, version) for d in sorted(crowded & written)]


def _versions(manifest: list[tuple[str, int, str]], table: str) -> dict[int, str]:
    return {decade: version for name, decade, version in manifest if name == table}


def load_scores(spark: SparkSession, state: LandedState) -> DataFrame:
    """Stored scores of the decades that still have pair counts."""
    manifest = state.manifest(spark)
    pairs = _versions(manifest, "pairs")
    live = [(d, v) for d, v in _versions(manifest, "scores").items() if d in pairs]
    return _read_live(spark, state.scores, SCORES_SCHEMA, live)


def refresh_scores(spark: SparkSession, state: LandedState) -> list[int]:
    """Rescore, in full, every decade whose scores were not computed from its
    current pair counts; returns those decades.  The first refresh scores all."""
    manifest = state.manifest(spark)
    scored = {d: v.split("_")[0] for d, v in _versions(manifest, "scores").items()}
    stale = {d: v for d, v in _versions(manifest, "pairs").items() if scored.get(d) != v}
    if stale:
        # a name of its own, so that what a stopped refresh left is never read
        attempt = uuid.uuid4().hex[:8]
        scores = score_pair_counts(_live_pairs(spark, state, manifest, stale)).select(*SCORE_COLUMNS)
        version = F.create_map(*(F.lit(x) for d, v in stale.items() for x in (d, f"{v}_{attempt}")))
        (scores.withColumn("version", version[F.col("decade")]).write.mode("append").option("compression", "zstd")
         .partitionBy("decade", "version").parquet(state.scores))
        kept = [row for row in manifest if not (row[0] == "scores" and row[1] in stale)]
        _write_manifest(spark, state, state.live_number(spark) + 1,
                        kept + [("scores", d, f"{v}_{attempt}") for d, v in stale.items()])
    return sorted(stale)
