"""Column functions on small rows, odd ones included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collocate.functions import text
from collocate.sources.lexicon import load_gold_pairs, load_stop_words


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_field_count_ignores_trailing_empty_fields_only(spark):
    values = ["a\tb\tc\td\te", "a\tb\tc\td\t", "a\tb\tc\td\t\t\t", "a\t\tc\td\te",
              "a\tb\tc\td\t\r", "", "\t\t\t\t\t", "a\tb\tc\td\te\tf"]
    got = [r[0] for r in one_column(spark, values).select(text.field_count("v")).collect()]
    assert got == [5, 4, 4, 5, 5, 1, 1, 6]


def test_plain_int(spark):
    values = ["1950", "+1952", "-7", "0001950", " 1950", "1950.0", "19x0", "", "1,204", "3e2",
              "2147483648", None]
    got = [r[0] for r in one_column(spark, values).select(text.plain_int("v", "int")).collect()]
    assert got == [1950, 1952, -7, 1950, None, None, None, None, None, None, None, None]
    big = one_column(spark, ["9223372036854775807", "99999999999999999999"])
    assert [r[0] for r in big.select(text.plain_int("v", "bigint")).collect()] == [
        9223372036854775807, None]


def test_normalize_and_tokenize(spark):
    values = ["Ice-cream  in the Café", "l'été ΑΒΓ 42 x", "  lead and trail  ",
              "no break", "ÉCOLE"]
    df = one_column(spark, values).select(text.normalize_text("v").alias("c"))
    cleaned = [r.c for r in df.collect()]
    assert cleaned == ["icecream  in the caf", "lt   x", "  lead and trail  ", "nobreak", "cole"]
    tokens = [r[0] for r in df.select(text.tokenize("c")).collect()]
    assert tokens == [["icecream", "in", "the", "caf"], ["lt", "x"], ["lead", "and", "trail"],
                      ["nobreak"], ["cole"]]


def test_remove_stop_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "fox", "the", "fox", "a"],)], "t array<string>")
    got = df.select(text.remove_stop_words("t", ["the", "a"])).first()[0]
    assert got == ["fox", "fox"]


def test_centre_positions(spark):
    rows = [(["w"] * n,) for n in range(2, 9)]
    df = spark.createDataFrame(rows, "w array<string>")
    assert [r[0] for r in df.select(text.centre_position("w")).collect()] == [0, 1, 1, 2, 2, 2, 2]


def test_context_removes_one_centre_copy(spark):
    df = spark.createDataFrame([(["b", "a", "a", "c"],)], "w array<string>")
    assert df.select(text.centre_word("w"), text.context_words("w")).first()[:] == (
        "a", ["b", "a", "c"])


def test_decade_of(spark):
    df = one_column(spark, [1959, 1900, 2008, 0], "int")
    assert [r[0] for r in df.select(text.decade_of("v")).collect()] == [1950, 1900, 2000, 0]


def test_load_stop_words(spark):
    # A made-up dirty stop list: repeats, case, padding, tabs, empties.
    raw = one_column(spark, ["the", "The", " the ", "to\t", "\tof", "", "  ", "don't",
                             "self-same", "déjà"]).withColumnRenamed("v", "word")
    got = sorted(r.word for r in load_stop_words(raw).collect())
    assert got == sorted(["déjà", "don't", "of", "self-same", "the", "to"])


def test_load_gold_pairs(spark):
    rows = [("Red,fox", True), ("fox , red", False), ("grey,hare", False), ("hare,grey", False),
            ("nocomma", True), ("a,", True), (",b", True), ("x,y,z", True), (" Moon , spoon", True)]
    gold = load_gold_pairs(spark.createDataFrame(rows, "entry string, related boolean"))
    got = sorted(tuple(r) for r in gold.collect())
    assert got == [("fox", "red", True), ("grey", "hare", False), ("moon", "spoon", True)]


def test_first_second_of_pair(spark):
    df = spark.createDataFrame([("b", "a"), ("a", "a")], "x string, y string")
    got = [tuple(r) for r in df.select(text.first_of_pair("x", "y"),
                                       text.second_of_pair("x", "y")).collect()]
    assert got == [("a", "b"), ("a", "a")]
    assert df.select(F.lit(1)).count() == 2


def java_style_field_count(value: str) -> int:
    """Split at tabs, then drop trailing empty fields (an all-empty result
    still counts as one field, like an empty line)."""
    fields = value.split("\t")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return len(fields)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(alphabet="ab \t\r1", max_size=12), min_size=1, max_size=20))
def test_field_count_matches_model(spark, values):
    got = [r[0] for r in one_column(spark, values).select(text.field_count("v")).collect()]
    assert got == [java_style_field_count(v) for v in values]


def test_default_stop_words_are_clean():
    from collocate.sources.lexicon import default_stop_words

    words = default_stop_words()
    assert "the" in words and "and" in words
    assert all(w == w.strip(" \t").lower() and w for w in words)
    assert words == sorted(set(words))
