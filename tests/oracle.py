"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("ngram_lines", "ngram_counts", "stop_words", "gold_pairs")


def duckdb_rows(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(query)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, list):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(spark_df, data_dir: str, query: str, digits: int = 6) -> int:
    """Assert that ``spark_df`` and ``query`` return the same multiset of
    rows (columns by name, doubles rounded).  Returns the row count."""
    names, expected = duckdb_rows(data_dir, query)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    actual = [tuple(r) for r in spark_df.collect()]
    want, got = normalized(expected, digits), normalized(actual, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return len(actual)
