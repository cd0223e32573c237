"""Column-level building blocks (parsing, cleaning, pairing)."""

from collocate.functions.text import (
    PLAIN_INT_PATTERN,
    centre_position,
    centre_word,
    context_words,
    decade_of,
    field_count,
    first_of_pair,
    normalize_text,
    plain_int,
    record_fields,
    remove_stop_words,
    second_of_pair,
    tokenize,
)

__all__ = [
    "PLAIN_INT_PATTERN",
    "centre_position",
    "centre_word",
    "context_words",
    "decade_of",
    "field_count",
    "first_of_pair",
    "normalize_text",
    "plain_int",
    "record_fields",
    "remove_stop_words",
    "second_of_pair",
    "tokenize",
]
