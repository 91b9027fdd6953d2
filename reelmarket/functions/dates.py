"""Date parsing and calendar expressions. All sources provide dates as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    lit,
    octet_length,
    pmod,
    sequence,
    unix_micros,
    when,
)

from reelmarket.functions.columns import ColumnOrName, as_column

_MICROS_PER_DAY = 86_400_000_000


def has_date_shape(text: ColumnOrName) -> Column:
    """Check whether the entire string matches YYYY-MM-DD, even if it is not a valid date."""
    return as_column(text).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def has_iso_date_shape(text: ColumnOrName) -> Column:
    """Check whether the string is formatted exactly as YYYY-MM-DD, assuming it casts to a date.

    The cast validates the remaining digits. This runs on every price row, and checking three
    bytes is much faster than a regular expression.
    """
    text = as_column(text)
    text_bytes = text.cast("binary")
    return (
        (octet_length(text) == 10)
        & (text >= "0001")
        & (text_bytes.substr(5, 1) == b"-")
        & (text_bytes.substr(8, 1) == b"-")
        & text_bytes.substr(10, 1).between(b"0", b"9")
    )


def real_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if it is invalid.

    A cast alone would also accept ``2021-3-4``, padded strings and dates followed by a time.
    """
    return when(has_iso_date_shape(text), as_column(text).try_cast("date"))


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return date_format(date, "EEEE")


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if ``start`` is later."""
    return when(as_column(start) <= as_column(end), sequence(start, end))


def utc_day(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(moment)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
