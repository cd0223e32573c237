"""Column expressions for parsing and cleaning corpus records.

All functions return built-in Spark expressions, so they run inside
whole-stage code generation (the array lambdas excepted) and never leave
the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: an optional sign followed by ASCII digits only.  Padding,
# decimals, exponents, thousands separators and line ends make a value malformed.
PLAIN_INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_fields(value: Column | str) -> Column:
    """Tab-separated fields of a raw record, ignoring trailing empty fields.

    ``\\z`` anchors at the very end, so a trailing carriage return stays an
    ordinary character of the last field.
    """
    return F.split(F.regexp_replace(_col(value), r"\t+\z", ""), "\t")


def field_count(value: Column | str) -> Column:
    return F.size(record_fields(value))


def plain_int(text: Column | str, type_name: str = "int") -> Column:
    """Parse a plain integer; NULL when the text is not one or overflows."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_INT_PATTERN), text.try_cast(type_name))


def decade_of(year: Column | str) -> Column:
    """Floor a year to its decade: 1959 -> 1950."""
    year = _col(year)
    return (year - year % 10).cast("int")


def normalize_text(ngram: Column | str) -> Column:
    """Lower-case, then delete every character other than a-z and space."""
    return F.regexp_replace(F.lower(_col(ngram)), "[^a-z ]", "")


def tokenize(cleaned: Column | str) -> Column:
    """Split cleaned text at runs of spaces, dropping empty tokens."""
    return F.array_remove(F.split(_col(cleaned), " +"), "")


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop every token equal to a stop entry, keeping order and repeats.

    The stop list is a bounded parameter; a long literal list becomes a hash
    set lookup (``InSet``) in the optimized plan.
    """
    stop = sorted(set(stop_words))
    if not stop:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~w.isin(stop))


def centre_position(words: Column | str) -> Column:
    """0-based centre index: 0 for 2 words, 1 for 3 or 4, 2 for 5 or more."""
    n = F.size(_col(words))
    return F.least(F.floor((n - 1) / 2), F.lit(2)).cast("int")


def centre_word(words: Column | str) -> Column:
    words = _col(words)
    return F.get(words, centre_position(words))


def context_words(words: Column | str) -> Column:
    """The words with exactly one copy of the centre removed (by position),
    so repeats of the centre word stay and can form self-pairs."""
    words = _col(words)
    m = centre_position(words)
    return F.filter(words, lambda w, i: i != m)


def first_of_pair(a: Column | str, b: Column | str) -> Column:
    """Smaller word of an unordered pair (binary string order)."""
    return F.least(_col(a), _col(b))


def second_of_pair(a: Column | str, b: Column | str) -> Column:
    return F.greatest(_col(a), _col(b))
