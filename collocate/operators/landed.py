"""Typed landed corpus rows: current deliveries, audits and incremental merges.

Landed rows ``(ngram, year, occurrences, pages, books, loaded_at)`` arrive in
shards; an ``(ngram, year)`` can be delivered again with a later
``loaded_at`` and a revised count, and some rows repeat exactly.  The
current row of a key is the one with the latest ``loaded_at``, ties going to
the largest ``occurrences`` (NULL last).  Picking it is a maximum over a
struct, so Spark aggregates partially before the shuffle and a heavily
re-delivered key never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDED_COLUMNS = ["ngram", "year", "occurrences", "pages", "books", "loaded_at"]


def valid_rows(landed: DataFrame) -> DataFrame:
    """Rows that can be scored: year and occurrences present, occurrences >= 1."""
    return landed.where(F.col("year").isNotNull() & F.col("occurrences").isNotNull()
                        & (F.col("occurrences") >= 1))


def current_rows(landed: DataFrame) -> DataFrame:
    """One current row per ``(ngram, year)`` (year not NULL), with
    ``versions`` = number of rows delivered for the key."""
    latest = F.max(F.struct("loaded_at", "occurrences", "pages", "books")).alias("cur")
    return (landed.where(F.col("year").isNotNull())
            .groupBy("ngram", "year")
            .agg(latest, F.count(F.lit(1)).alias("versions"))
            .select("ngram", "year", "cur.occurrences", "cur.pages", "cur.books",
                    "cur.loaded_at", "versions"))


YEARS = "array<struct<year: int, loaded_at: timestamp, occurrences: bigint>>"


def ten_years(year: Column | str = "year") -> Column:
    """The first of the ten years that share a row of :func:`current_years`."""
    return F.floor((F.col(year) if isinstance(year, str) else year) / 10) * 10


def current_years(landed: DataFrame) -> DataFrame:
    """The current rows, one row per n-gram and ten years: ``(ngram, decade, years, again)``.

    An n-gram's text is exchanged and stored once for all its years of a decade.  Each year has a maximum of
    its own, so partial aggregation leaves ten deliveries a row at most, however often a key is delivered.
    ``again`` is false if no year was delivered more than once."""
    place, delivery = F.pmod("year", F.lit(10)), F.struct("loaded_at", "occurrences")
    latest = [F.max(F.when(place == i, delivery)).alias(f"year_{i}") for i in range(10)]
    year = lambda i: F.when(F.col(f"year_{i}").isNotNull(), F.struct(
        (F.col("decade") + i).cast("int").alias("year"), f"year_{i}.loaded_at", f"year_{i}.occurrences"))
    return (landed.where(F.col("year").isNotNull()).groupBy("ngram", ten_years().alias("decade"))
            .agg(*latest, F.count("*").alias("deliveries"))
            .select("ngram", "decade", F.array_compact(F.array(*map(year, range(10)))).cast(YEARS).alias("years"), "deliveries")
            .select("ngram", "decade", "years", (F.col("deliveries") > F.size("years")).alias("again")))


def latest_of_each_year(years: Column) -> Column:
    """Of deliveries ``(year, loaded_at, occurrences)`` the current one of every year, in order."""
    return F.array_sort(F.array_distinct(F.filter(years, lambda a: ~F.exists(years, lambda b: (a["year"] == b["year"]) & (a < b)))))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def landed_rows_audit(landed: DataFrame) -> DataFrame:
    """Per UTC load day: rows, NULL years and counts, exact repeats, and rows
    superseded by a later delivery of the same ``(ngram, year)``.

    Exact repeats collapse first (a partial aggregate), then each distinct
    row is compared with its key's latest ``loaded_at``.
    """
    distinct = landed.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    latest = (landed.where(F.col("year").isNotNull())
              .groupBy("ngram", "year").agg(F.max("loaded_at").alias("latest")))
    joined = distinct.join(latest, ["ngram", "year"], "left")
    cnt = F.col("cnt")
    return (joined.groupBy(utc_day("loaded_at").alias("load_day"))
            .agg(F.sum(cnt).cast("bigint").alias("rows"),
                 F.sum(F.when(F.col("year").isNull(), cnt).otherwise(0)).cast("bigint")
                 .alias("null_year"),
                 F.sum(F.when(F.col("occurrences").isNull(), cnt).otherwise(0)).cast("bigint")
                 .alias("null_occurrences"),
                 F.sum(cnt - 1).cast("bigint").alias("repeats"),
                 F.sum(F.when(F.col("loaded_at") < F.col("latest"), cnt).otherwise(0))
                 .cast("bigint").alias("superseded")))
