"""Numeric parsing and arithmetic expressions that return null instead of raising."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    try_divide,
    when,
)

# Spark's own cast would also accept NaN, Infinity, hexadecimal and a trailing "d" or "f".
DECIMAL_NUMBER = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"

# The supported range is -2147483647 to 2147483647, which excludes Spark's minimum integer.
_BELOW_RANGE = -(2**31)
_TWELFTH_DIGIT = r"^(?<before>[^1-9eE]*+(?:\d\.?){11})\d"


def to_double(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent, returning null if invalid."""
    return when(_is_number(text), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a decimal number and truncate toward zero: ``-2.7`` becomes -2 and ``1e3`` becomes 1000.

    Invalid or out-of-range values return null.
    """
    # Fast path: nearly all flags and head counts are a single digit, which needs no regex.
    is_single_digit = (octet_length(text) == 1) & lit(string.digits).contains(text)
    # Zero the twelfth significant digit so the cast to double cannot round up a long run of nines.
    # This is safe because an integer has at most ten digits.
    unrounded = regexp_replace(text, _TWELFTH_DIGIT, "${before}0").try_cast("double")
    parsed = when(is_single_digit, F.ascii(text) - ord("0")).when(
        _is_number(text), unrounded.try_cast("int")
    )
    return nullif(parsed, lit(_BELOW_RANGE))


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is null or 0."""
    return try_divide(part.cast("double"), total.cast("double")) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percentage change, or null if ``previous`` is null or 0."""
    return percent_of(current - previous, previous)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def _is_number(text: Column) -> Column:
    return text.rlike(rf"^[ \t]*{DECIMAL_NUMBER}[ \t]*\z")
