"""Declared schemas for the delivered CSV files, matched to each file's header by column name."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from reelmarket.functions.columns import as_column, with_pushdown_barrier
from reelmarket.functions.csv_text import unquote
from reelmarket.functions.dates import real_date
from reelmarket.functions.numbers import parse_number, parse_whole

# The file that holds the exchange's directory of securities.
DIRECTORY_FILE = "symbols_valid_meta.csv"

_PARSERS = {
    "string": lambda text: when(as_column(text) != "", as_column(text)),
    "date": real_date,
    "double": parse_number,
    "bigint": parse_whole,
}


def is_header() -> Column:
    """Return whether a record is its file's header."""
    return col("record_no") == 0


def is_long() -> Column:
    """Return whether a record has more fields than its header."""
    return size("fields") > size("header")


def is_short() -> Column:
    """Return whether a record has fewer fields than its header."""
    return size("fields") < size("header")


def is_data() -> Column:
    """Return whether a record is a data row. Rows with extra fields are excluded as ambiguous."""
    return ~is_header() & ~is_long()


def _get_raw_field(heading: str | Column) -> Column:
    """Return a record's raw value for ``heading``, or null if it is missing."""
    return get("fields", array_position("header", heading).cast("int") - 1)


def to_column_name(heading: str) -> str:
    """Convert a CSV heading to a snake_case column name, such as ``Adj Close`` to ``adj_close``."""
    return heading.lower().replace(" ", "_")


@dataclass(frozen=True)
class Layout:
    """The schema of a CSV file type: its source columns, their types, and which are required."""

    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The names of the typed output columns."""
        return [to_column_name(heading) for heading in self.types]

    @property
    def date_heading(self) -> str:
        """The name of the source column that holds the record date."""
        return next(
            heading for heading, data_type in self.types.items() if data_type == "date"
        )

    def accepts_header(self) -> Column:
        """Return whether a record's header contains all required columns."""
        return reduce(
            and_, (array_contains("header", heading) for heading in self.required)
        )

    def declaring(self, headings: Iterable[str]) -> "Layout":
        """Return a copy of the layout that declares only ``headings``."""
        return Layout(
            {heading: self.types[heading] for heading in headings}, self.required
        )

    def undeclared_headings(self) -> Column:
        """Return the columns in a record's header that the layout does not declare."""
        return array_except("header", lit(list(self.types)))

    def undeclared_fields(self) -> Column:
        """Return a map of undeclared columns to string values; empty or missing values are null."""
        headings = self.undeclared_headings()
        values = transform(
            headings,
            lambda heading: _PARSERS["string"](unquote(_get_raw_field(heading))),
        )
        return map_from_arrays(headings, values)

    def parse(self, records: DataFrame, *subset: str) -> DataFrame:
        """Add typed columns for ``subset`` or all headings; empty or unparsable values are null."""
        headings = {
            to_column_name(heading): heading for heading in subset or self.types
        }
        raw_df = records.withColumns(
            {name: _get_raw_field(heading) for name, heading in headings.items()}
        )
        unquoted = with_pushdown_barrier(
            **{name: unquote(col(name)) for name in headings}
        )
        return raw_df.select(*records.columns, unquoted).withColumns(
            {
                name: _PARSERS[self.types[heading]](name)
                for name, heading in headings.items()
            }
        )


MOVIES_LAYOUT = Layout(
    {
        "Release_Date": "date",
        "Title": "string",
        "Overview": "string",
        "Popularity": "double",
        "Vote_Count": "bigint",
        "Vote_Average": "double",
        "Original_Language": "string",
        "Genre": "string",
        "Poster_Url": "string",
    },
    required=("Release_Date", "Genre"),
)

PRICES_LAYOUT = Layout(
    {
        "Date": "date",
        "Open": "double",
        "High": "double",
        "Low": "double",
        "Close": "double",
        "Adj Close": "double",
        "Volume": "bigint",
    },
    required=("Date", "Close", "Volume"),
)

DIRECTORY_LAYOUT = Layout(
    {
        "Symbol": "string",
        "Traded": "string",
        "Security Name": "string",
        "Listing Exchange": "string",
        "Market Category": "string",
        "ETF": "string",
        "Round Lot Size": "double",
        "Test Issue": "string",
        "Financial Status": "string",
        "Tape Symbol": "string",
        "Exchange Symbol": "string",
        "Managed Fund": "string",
    },
    required=("Symbol",),
)
