"""Parse delivered CSV records into typed movie, price and security directory records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from reelmarket.functions.columns import array_literal
from reelmarket.functions.genres import split_genres
from reelmarket.functions.paths import CSV_EXTENSION, base_name, has_parent_folder, stem
from reelmarket.operators.joins import MAX_INLINE_ITEMS
from reelmarket.operators.numbering import number_rows
from reelmarket.plans.genre_flags import find_genres, encode_genre_flags
from reelmarket.plans.staging import STOCK_COLUMNS
from reelmarket.scratch import materialize_and_measure
from reelmarket.sources import layouts
from reelmarket.sources.csv_records import FILE_KEYS, FileFilter

LISTING_COLUMNS = (
    "symbol",
    "security_name",
    "market_category",
    "etf",
    "round_lot_size",
)


class StagedCatalogue(NamedTuple):
    """A delivery's staged movies and the files rejected for missing required columns."""

    movies: DataFrame
    rejected_files: DataFrame


def select_all_files() -> FileFilter:
    """Return a filter matching every CSV file."""
    return FileFilter(lit(True))


def select_movie_files() -> FileFilter:
    """Return a filter matching files directly under a ``movies`` folder."""
    return FileFilter(has_parent_folder("file_path", "movies"))


def select_directory_files() -> FileFilter:
    """Return a filter matching security directory files in any folder."""
    return FileFilter(base_name("file_path") == layouts.DIRECTORY_FILE)


def select_data_files() -> FileFilter:
    """Return a filter matching everything except security directory files."""
    return FileFilter(~select_directory_files().condition)


def select_all_ticker_files() -> FileFilter:
    """Return a filter matching ``stocks/<symbol>.csv`` for all symbols."""
    return FileFilter(
        select_data_files().condition & has_parent_folder("file_path", "stocks")
    )


def select_ticker_files(
    sector_map: DataFrame, max_inline: int = MAX_INLINE_ITEMS
) -> FileFilter:
    """Return a filter matching ``stocks/<symbol>.csv`` for the symbols in ``sector_map``.

    Up to ``max_inline`` file names are inlined into the predicate; a longer list stays a DataFrame.
    """
    is_ticker = select_all_ticker_files().condition
    file_names_df = sector_map.select(
        concat("symbol", lit(CSV_EXTENSION)).alias("name")
    ).distinct()
    file_names = [row.name for row in file_names_df.limit(max_inline + 1).collect()]
    if len(file_names) > max_inline:
        return FileFilter(is_ticker, file_names_df)
    is_allowed = array_contains(
        array_literal(file_names, StringType()), base_name("file_path")
    )
    return FileFilter(is_ticker & is_allowed)


def price_lines(records: DataFrame) -> DataFrame:
    """Parse ticker files into typed price records, using the file name's stem as ``stock_id``."""
    parsed_df = layouts.PRICES_LAYOUT.parse(records.filter(layouts.is_data()))
    prices_df = parsed_df.withColumn("stock_id", stem("file_path")).withColumnRenamed(
        "date", "trade_date"
    )
    return prices_df.select(*STOCK_COLUMNS)


def parse_directory_entries(records: DataFrame) -> DataFrame:
    """Parse security directory files into typed entries with all their fields.

    Directory snapshots overlap, so records are deduplicated on ``LISTING_COLUMNS``, keeping the
    record whose remaining fields sort first.
    """
    entries = layouts.DIRECTORY_LAYOUT.parse(records.filter(layouts.is_data()))
    non_key_fields = struct(
        *(
            name
            for name in layouts.DIRECTORY_LAYOUT.columns
            if name not in LISTING_COLUMNS
        )
    )
    deduplicated_df = entries.groupBy(*LISTING_COLUMNS).agg(
        F.min(non_key_fields).alias("others")
    )
    return deduplicated_df.select("*", "others.*").select(
        *layouts.DIRECTORY_LAYOUT.columns
    )


def extract_directory_symbols(records: DataFrame) -> DataFrame:
    """Return only the ``symbol`` of each security directory record."""
    return layouts.DIRECTORY_LAYOUT.parse(
        records.filter(layouts.is_data()), "Symbol"
    ).select("symbol")


def movies(records: DataFrame) -> DataFrame:
    """Return catalogue movies that have a valid release date, with ``genres`` as an array."""
    return _filter_valid_movies(_validate_catalogue(records))


def catalogue(records: DataFrame) -> StagedCatalogue:
    """Stage catalogue files, parsing them once.

    ``movie_id`` is assigned in order of origin, path and record number. Every genre found gets a
    flag column.
    """
    flagged_df, valid_count = materialize_and_measure(
        _validate_catalogue(records), count_if("is_kept")
    )
    valid_df = _filter_valid_movies(flagged_df)
    numbered_df = number_rows(
        valid_df, [*FILE_KEYS, "record_no"], "movie_id", valid_count
    )
    staged_df = numbered_df.select(
        "movie_id", "file_path", *layouts.MOVIES_LAYOUT.columns, "genres"
    )
    missing_headings = array_except(
        lit(list(layouts.MOVIES_LAYOUT.required)), "bad_header"
    )
    rejected_files = flagged_df.dropna(subset="bad_header").select(
        *FILE_KEYS, missing_headings.alias("missing_headings")
    )
    return StagedCatalogue(
        encode_genre_flags(staged_df, find_genres(valid_df)), rejected_files
    )


def parse_with_undeclared_fields(
    records: DataFrame, layout: layouts.Layout
) -> DataFrame:
    """Parse data records, collecting fields not declared in the layout in the ``undeclared`` map."""
    parsed_df = layout.parse(records.filter(layouts.is_data()))
    return parsed_df.select(
        "file_path", *layout.columns, layout.undeclared_fields().alias("undeclared")
    )


def profile_undeclared_fields(staged_df: DataFrame) -> DataFrame:
    """Count the files, values, nulls and characters for each undeclared column."""
    fields_df = staged_df.select(
        "file_path", explode("undeclared").alias("heading", "value")
    )
    return fields_df.groupBy("heading").agg(
        count_distinct("file_path").alias("file_count"),
        count("value").alias("value_count"),
        (staged_df.count() - count("value")).alias("null_count"),
        coalesce(F.sum(length("value")), lit(0)).alias("text_characters"),
    )


def _validate_catalogue(records: DataFrame) -> DataFrame:
    layout = layouts.MOVIES_LAYOUT
    is_valid = layouts.is_data() & layout.accepts_header() & isnotnull("release_date")
    bad_header = when(layouts.is_header() & ~layout.accepts_header(), col("header"))
    return layout.parse(records).select(
        *FILE_KEYS,
        "record_no",
        *layout.columns,
        is_valid.alias("is_kept"),
        bad_header.alias("bad_header"),
    )


def _filter_valid_movies(flagged_df: DataFrame) -> DataFrame:
    valid_df = flagged_df.filter("is_kept").drop("is_kept", "bad_header")
    return valid_df.withColumn("genres", split_genres("genre"))
