"""Numeric expressions. Missing values are always null because NaN propagates through aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, octet_length, rtrim, try_divide, when

from reelmarket.functions.columns import ColumnOrName, as_column

_LONG_LIMIT = 2.0**63
_DIGITS_EXACT_IN_DOUBLE = 15


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above positive infinity)."""
    number = as_column(number)
    return when((number > -math.inf) & (number < math.inf), number)


def is_positive(number: ColumnOrName) -> Column:
    """Check whether the number is finite and positive, in a form that allows predicate pushdown."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def is_non_negative(number: ColumnOrName) -> Column:
    """Check whether the number is finite and non-negative."""
    number = as_column(number)
    return (number >= 0) & (number < math.inf)


def positive(number: ColumnOrName) -> Column:
    """Return the number if it is finite and positive, otherwise null."""
    return when(is_positive(number), as_column(number))


def whole(number: ColumnOrName) -> Column:
    """Truncate the number to a 64-bit integer, returning null on overflow."""
    number = as_column(number)
    return when((number >= -_LONG_LIMIT) & (number < _LONG_LIMIT), number.cast("long"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null for any other input."""
    return finite(_cast_decimal_text(as_column(text)))


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a count such as ``100`` or ``100.0`` without losing precision on large integers."""
    text = as_column(text)
    exact_long = when(
        octet_length(text) > _DIGITS_EXACT_IN_DOUBLE, text.try_cast("long")
    )
    return coalesce(exact_long, whole(_cast_decimal_text(text)))


def _cast_decimal_text(text: Column) -> Column:
    """Cast to double, rejecting Java literals like ``12d`` or ``0x1p3`` that a cast accepts."""
    has_no_suffix = rtrim(text).cast("binary").substr(-1, 1).between(b".", b"9")
    is_hexadecimal = text.contains("x") | text.contains("X")
    return when(has_no_suffix & ~is_hexadecimal, text.try_cast("double"))


def percent_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is zero."""
    return try_divide(as_column(value) - as_column(previous), previous) * 100
