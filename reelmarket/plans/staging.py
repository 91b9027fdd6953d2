"""Transform raw records into the staging tables ``movies``, ``stocks`` and ``symbols``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from reelmarket.functions.dates import has_date_shape, real_date
from reelmarket.functions.genres import STANDARD_GENRES, split_genres
from reelmarket.functions.numbers import whole
from reelmarket.operators.cleaning import (
    add_column_if_absent,
    filter_valid_dates,
    nullify_non_finite,
)
from reelmarket.operators.joins import lookup_join
from reelmarket.operators.numbering import number_rows
from reelmarket.plans.genre_flags import encode_genre_flags
from reelmarket.scratch import materialize_and_measure
from reelmarket.sources.tables import require_columns

STOCK_COLUMNS = (
    "stock_id",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
)

_MAX_REPORTED_CONFLICTS = 10


class ConflictingSectorsError(ValueError):
    """Raised when the sector map assigns a symbol to more than one sector."""


def filter_by_date_format(catalogue_df: DataFrame) -> DataFrame:
    """Keep records whose release date matches YYYY-MM-DD, leaving it as a string."""
    require_columns(catalogue_df, ["release_date"])
    return nullify_non_finite(catalogue_df.filter(has_date_shape("release_date")))


def clean_movies(catalogue_df: DataFrame) -> DataFrame:
    """Parse release dates, drop records without a valid one and add a ``genres`` array."""
    require_columns(catalogue_df, ["release_date", "genre"])
    valid_df = nullify_non_finite(filter_valid_dates(catalogue_df, "release_date"))
    return valid_df.withColumn("genres", split_genres("genre"))


def with_movie_id(movies_df: DataFrame) -> DataFrame:
    """Prepend a consecutive ``movie_id`` column, starting at 1 and following source order."""
    return number_rows(movies_df, ["row_id"], "movie_id").select(
        "movie_id", *movies_df.columns
    )


def movies_table(catalogue_df: DataFrame) -> DataFrame:
    """Return the staged movies with valid release dates, IDs and a flag per standard genre."""
    return encode_genre_flags(
        with_movie_id(clean_movies(catalogue_df).drop("genre")), STANDARD_GENRES
    )


def append_catalogue_updates(
    catalogue_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Append all updates to the catalogue in ``update_id`` order, without merging records."""
    # Materialize a unique tiebreaker so that even heavily duplicated updates sort in parallel.
    keyed_df = updates_df.withColumn("copy", monotonically_increasing_id())
    keyed_df, update_count = materialize_and_measure(keyed_df, count("*"))
    max_row_id = catalogue_df.agg(coalesce(F.max("row_id"), lit(0))).first()[0]
    numbered_df = number_rows(keyed_df, ["update_id", "copy"], "place", update_count)
    new_rows_df = numbered_df.withColumn("row_id", col("place") + max_row_id)
    return catalogue_df.unionByName(new_rows_df.select(*catalogue_df.columns))


def cast_prices(raw_prices_df: DataFrame) -> DataFrame:
    """Cast raw price columns, replacing invalid values with null and keeping all rows."""
    typed_df = raw_prices_df.withColumns(
        {"trade_date": real_date("trade_date"), "volume": whole("volume")}
    )
    return nullify_non_finite(typed_df)


def clean_prices(raw_prices_df: DataFrame) -> DataFrame:
    """Cast raw price columns and drop rows without a valid trade date."""
    return nullify_non_finite(
        filter_valid_dates(raw_prices_df, "trade_date").withColumn(
            "volume", whole("volume")
        )
    )


def filter_by_symbol_list(df: DataFrame, symbol_list_df: DataFrame) -> DataFrame:
    """Keep rows whose ``symbol`` has an exact match in ``symbol_list_df``."""
    return lookup_join(df, symbol_list_df.select("symbol"), "symbol", "left_semi")


def stage_stocks(
    raw_prices_df: DataFrame, sector_map_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the staged stocks: typed price records for all allow-listed symbols."""
    raw_prices_df = add_column_if_absent(raw_prices_df, "line_id", "bigint")
    raw_prices_df = add_column_if_absent(raw_prices_df, "adj_close", "double")
    allowed_df = filter_by_symbol_list(raw_prices_df, sector_map_df).withColumnRenamed(
        "symbol", "stock_id"
    )
    return cast_prices(allowed_df.select("line_id", *STOCK_COLUMNS, *extra_cols))


def validate_sector_map(sector_map_df: DataFrame) -> DataFrame:
    """Return the sector map unchanged, or raise if any symbol maps to multiple sectors."""
    is_ambiguous = (F.min("sector_name") != F.max("sector_name")).alias("ambiguous")
    conflicts_df = sector_map_df.groupBy("symbol").agg(is_ambiguous).filter("ambiguous")
    examples = [
        row.symbol for row in conflicts_df.limit(_MAX_REPORTED_CONFLICTS).collect()
    ]
    if examples:
        raise ConflictingSectorsError(
            f"Symbols with several sectors include {sorted(examples)}."
        )
    return sector_map_df


def deduplicate_sector_map(sector_map_df: DataFrame) -> DataFrame:
    """Return the distinct symbol-sector pairs, which is one row per symbol for a valid map."""
    return sector_map_df.select("symbol", "sector_name").distinct()


def symbols_table(directory_df: DataFrame, sector_map_df: DataFrame) -> DataFrame:
    """Return the staged symbols: deduplicated, allow-listed directory entries with their sector.

    Any existing ``sector_name`` column is overwritten, so the output is also a valid input.
    """
    output_cols = add_column_if_absent(directory_df, "sector_name", "string").columns
    entries_df = directory_df.drop("sector_name").distinct()
    return entries_df.join(deduplicate_sector_map(sector_map_df), "symbol").select(
        *output_cols
    )


def listed_sectors(directory_df: DataFrame, sector_map_df: DataFrame) -> DataFrame:
    """Return only the ``symbol`` and ``sector_name`` of the staged symbols."""
    listed_symbols_df = directory_df.select("symbol").distinct()
    return deduplicate_sector_map(sector_map_df).join(
        listed_symbols_df, "symbol", "left_semi"
    )


def join_prices_to_directory(
    raw_prices_df: DataFrame, directory_df: DataFrame
) -> DataFrame:
    """Join each price record to all directory entries with a matching ``exchange_symbol``."""
    prices_df = raw_prices_df.select(
        "line_id", col("symbol").alias("stock_id"), "trade_date", "close"
    )
    entries_df = directory_df.select(
        col("exchange_symbol").alias("stock_id"),
        col("symbol").alias("listed_symbol"),
        "security_name",
        "listing_exchange",
    )
    joined_df = lookup_join(
        nullify_non_finite(prices_df), entries_df.dropna(subset="stock_id"), "stock_id"
    )
    return joined_df.select(*prices_df.columns, *entries_df.columns[1:])
