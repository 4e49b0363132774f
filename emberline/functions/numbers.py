"""Column functions for parsing, validating and formatting numbers."""

from __future__ import annotations

import math
import sys
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pandas_udf, pmod, when

from emberline.functions.text import is_full_match

# Digits with an optional sign, decimal point and exponent. Possessive quantifiers reject invalid input in linear time.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Magnitudes that are formatted without scientific notation.
PLAIN_NOTATION_RANGE = (1e-3, 1e7)
# Decimals with up to this many digits round-trip through a normal double.
ROUND_TRIP_DIGITS = 15
PART_BITS = 18


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so a range works and can be pushed down."""
    return (number > -math.inf) & (number < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Returns null for other text, such as ``NaN``, ``0x1p3`` or ``21.5C``."""
    return when(is_full_match(text, DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Returns null for other text or on 64-bit overflow."""
    return when(is_full_match(text, "[+-]?[0-9]++"), text.try_cast("bigint"))


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return number - pmod(number, lit(step))


def split_fixed_point(number: Column) -> list[Column]:
    """Split a finite number into four doubles that sum to it: the integer part, two 18-bit chunks and the remainder.

    Each part has few enough bits that 2^35 of them can be summed exactly, and therefore in any order. This holds for
    sums below 2^53 and for bits down to 2^-54.
    """
    remainders = [
        number,
        *(number % 2.0 ** -(PART_BITS * index) for index in range(3)),
        lit(0.0),
    ]
    return [coarse - fine for coarse, fine in pairwise(remainders)]


def is_cast_shortest(number: Column) -> Column:
    """Check whether a string cast is guaranteed to give the shortest form. Before Java 19, it can add extra digits."""
    has_few_digits = length(number.cast("string")) <= ROUND_TRIP_DIGITS + 1
    return has_few_digits & ((number == 0) | (F.abs(number) >= sys.float_info.min))


def shortest_text(number: Column) -> Column:
    """Format a finite double as the shortest string that round-trips, such as ``6.0`` or ``1.0E7``.

    Only values that a native cast might format incorrectly are formatted by the pandas UDF.
    """

    def format_value(value: float) -> str:
        if (
            value == 0
            or PLAIN_NOTATION_RANGE[0] <= abs(value) < PLAIN_NOTATION_RANGE[1]
        ):
            return repr(value)
        mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
        return f"{mantissa}E{int(exponent)}"

    @pandas_udf("string")
    def format_udf(values: pd.Series) -> pd.Series:
        return (
            values.astype(object).map(format_value, na_action="ignore").astype("string")
        )

    can_cast = is_cast_shortest(number)
    return when(can_cast, number.cast("string")).otherwise(
        format_udf(when(~can_cast, number))
    )
