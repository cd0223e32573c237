"""Raw corpus records: reading, field checks, parsing and quarantine.

A raw record is one line ``ngram<TAB>year<TAB>occurrences<TAB>pages<TAB>books``
keyed by its byte offset in the corpus file.  Every record gets exactly one
outcome, tested in this order:

``short``       fewer than five fields once trailing empty fields are dropped
``bad_year``    the year is not a plain integer within int range
``early``       the year is before the minimum year (1900 by default)
``bad_count``   the occurrences are not a plain integer within bigint range,
                or are below 1
``unpairable``  fewer than two words survive cleaning and stop-word removal
``kept``        the record contributes pairs

``short``, ``bad_year`` and ``bad_count`` are malformed: the scoring job sets
them aside in a quarantine table.  ``early`` and ``unpairable`` records are
valid input that simply contributes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.functions.text import decade_of, field_count, plain_int, record_fields

RECORD_SCHEMA = "record_key bigint, value string"
MIN_YEAR = 1900
MALFORMED_REASONS = ("short", "bad_year", "bad_count")


def read_record_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus stored as a Parquet table of ``(record_key, value)``."""
    return spark.read.parquet(path).select("record_key", "value")


def with_min_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that runs as a single task.

    A corpus that scans in parallel is returned untouched, however many cores
    the cluster has.  A small input held in one file would otherwise run every
    map-side step in one task, so it is spread round-robin over
    ``min_partitions`` (default: the default parallelism).
    """
    try:
        wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        scanned = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (remote clients) cannot report the
        # scan's partitions; their input is left as it is.
        return df
    return df.repartition(wanted) if scanned == 1 < wanted else df


def read_sequence_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Hadoop SequenceFile of ``(LongWritable, Text)`` records.

    SequenceFiles have no DataFrame reader, so the records pass through the
    RDD API once; convert a large corpus to Parquet with
    :func:`convert_sequence_lines` and read that instead.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, RECORD_SCHEMA)


def write_sequence_lines(lines: DataFrame, path: str) -> None:
    """Write ``(record_key, value)`` rows as a SequenceFile.  Key and value
    Writable types are inferred from the values (small keys become
    ``IntWritable``); :func:`read_sequence_lines` reads either key type."""
    lines.select("record_key", "value").rdd.map(tuple).saveAsSequenceFile(path)


def convert_sequence_lines(spark: SparkSession, source: str, target: str,
                           mode: str = "errorifexists") -> None:
    """One-off conversion of a SequenceFile corpus to a Parquet record table."""
    read_sequence_lines(spark, source).write.mode(mode).parquet(target)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain text corpus, one record per line.

    Text files carry no record key, so the key is derived from the file name
    and line position.  It tells records apart, but depends on how Spark splits the files."""
    return (spark.read.text(path)
            .select(F.xxhash64(F.input_file_name(), F.monotonically_increasing_id())
                    .alias("record_key"), F.col("value")))


def drop_short_records(lines: DataFrame) -> DataFrame:
    """Keep records with at least five fields after trailing empty fields
    are dropped; empty fields in the middle count."""
    return lines.where(field_count("value") >= 5)


PARSED_COLUMNS = ("n_fields", "ngram", "year", "occurrences", "pages", "books")


def _parsed_columns(fields: Column) -> list[Column]:
    values = (F.size(fields), F.get(fields, 0), plain_int(F.get(fields, 1), "int"),
              plain_int(F.get(fields, 2), "bigint"), F.get(fields, 3), F.get(fields, 4))
    return [value.alias(name) for value, name in zip(values, PARSED_COLUMNS, strict=True)]


def _computed_once(*columns: Column) -> Column:
    return F.inline(F.array(F.struct(*columns)))


def with_outcome(lines: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Add the parsed fields and the record's outcome (``short``, ``bad_year``,
    ``early``, ``bad_count`` or NULL for a record that reaches cleaning)."""
    columns = [c for c in lines.columns if c not in PARSED_COLUMNS]
    # A generator of one row keeps later filters from repeating the parsing.
    split = lines.select(*columns, _computed_once(record_fields("value").alias("_fields")))
    parsed = split.select(*columns, _computed_once(*_parsed_columns(F.col("_fields"))))
    outcome = (F.when(F.col("n_fields") < 5, F.lit("short"))
               .when(F.col("year").isNull(), F.lit("bad_year"))
               .when(F.col("year") < min_year, F.lit("early"))
               .when(F.col("occurrences").isNull() | (F.col("occurrences") < 1),
                     F.lit("bad_count")))
    return parsed.withColumn("outcome", outcome)


def parse_ngrams(lines: DataFrame, on_error: str = "fail",
                 min_year: int = MIN_YEAR) -> DataFrame:
    """Typed n-gram rows ``(ngram, year, occurrences, pages, books)``.

    Short records are skipped in both modes.  A malformed year, or for years
    from ``min_year`` on a malformed or non-positive count, fails the job
    (``on_error="fail"``, naming the record) or drops the record
    (``on_error="drop"``).  Earlier years are not checked further; their
    unparsable counts become NULL.  ``pages`` and ``books`` stay text.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    outcome = F.coalesce(F.col("outcome"), F.lit("ok"))
    rows = with_outcome(lines, min_year).where(outcome != "short")
    if on_error == "drop":
        rows = rows.where(~outcome.isin("bad_year", "bad_count"))
    else:
        malformed = outcome.isin("bad_year", "bad_count")
        message = F.concat(F.lit("malformed corpus record "),
                           F.col("record_key").cast("string"), F.lit(" ("),
                           F.col("outcome"), F.lit("): "), F.col("value"))
        rows = rows.where(F.when(malformed, F.raise_error(message).cast("boolean"))
                          .otherwise(F.lit(True)))
    return rows.select("ngram", "year", "occurrences", "pages", "books")


def filter_years(ngrams: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Parsed rows from ``min_year`` on, with no upper bound; rows pass
    unchanged, repeats included."""
    return ngrams.where(F.col("year") >= min_year)


def quarantine_bad_records(lines: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Malformed records with the first reason that applies:
    ``(record_key, value, reason)``."""
    return (with_outcome(lines, min_year)
            .where(F.col("outcome").isin(*MALFORMED_REASONS))
            .select("record_key", "value", F.col("outcome").alias("reason")))


def good_records(lines: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Records that are not quarantined, passed on unchanged."""
    return (with_outcome(lines, min_year)
            .where(~F.coalesce(F.col("outcome"), F.lit("ok")).isin(*MALFORMED_REASONS))
            .select("record_key", "value"))


def usable_ngrams(lines: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Well-formed records from ``min_year`` on: ``(ngram, year, decade,
    occurrences)``, ready for cleaning."""
    return (with_outcome(lines, min_year)
            .where(F.col("outcome").isNull())
            .select("ngram", "year", decade_of("year").alias("decade"), "occurrences"))
