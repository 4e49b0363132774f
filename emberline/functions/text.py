"""Column functions for splitting, trimming, decoding and comparing strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    lit,
    make_valid_utf8,
    rtrim,
    split,
    trim,
    when,
)

# Characters to trim: the space and all control characters below it.
PADDING = "".join(map(chr, range(0x21)))


def split_fields(text: Column, separator: str) -> Column:
    """Split on a single-character separator, dropping trailing empty fields but keeping leading and inner ones.

    A string containing only separators yields no fields, while an empty string yields one.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be a single character")
    trimmed = rtrim(text, lit(separator))
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array().cast("array<string>")).otherwise(
        split(trimmed, re.escape(separator))
    )


def trim_padding(text: Column) -> Column:
    """Remove leading and trailing spaces and control characters."""
    return trim(text, lit(PADDING))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def append_suffix(text: Column, suffix: str) -> Column:
    """Append ``suffix`` to a string, preserving nulls."""
    return concat(text, lit(suffix))


def code_points(text: Column) -> Column:
    """Split a string into an array with one string per code point."""
    return array_remove(split(text, ""), "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches the entire string, including line terminators."""
    return text.rlike(rf"\A(?:{pattern})\z")


def equals_ignoring_ascii_case(text: Column, other: str) -> Column:
    """Compare strings ignoring ASCII case only, so Unicode variants such as the long s do not match."""
    return is_full_match(text, f"(?i){re.escape(other)}")
