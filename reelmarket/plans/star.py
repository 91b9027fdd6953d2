"""Build the star schema: three dimension tables and the fact tables that reference them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    explode,
    month,
    quarter,
    size,
    struct,
    try_divide,
    year,
)

from reelmarket.functions.dates import date_range, weekday_name
from reelmarket.functions.genres import MAIN_GENRES, filter_genres
from reelmarket.operators.cleaning import stack
from reelmarket.operators.joins import lookup_join, cross_join_items
from reelmarket.operators.numbering import with_dense_id
from reelmarket.operators.timeseries import with_lag_and_volatility
from reelmarket.plans.staging import filter_by_symbol_list
from reelmarket.scratch import materialize

SECTOR_MEASURES = (
    "average_close_price",
    "volatility",
    "volume",
    "previous_close_price",
)


def explode_genres(
    movies_df: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Return one row per movie and genre, restricted to ``genres``."""
    return movies_df.withColumn("genre", explode(filter_genres("genres", genres)))


def dim_movie(movies_df: DataFrame, genres: Sequence[str] = MAIN_GENRES) -> DataFrame:
    """Build the movie dimension, excluding movies that match none of ``genres``."""
    return explode_genres(movies_df, genres).select(*_movie_attributes(), "genre")


def build_dim_movie_all_genres(movies_df: DataFrame) -> DataFrame:
    """Build the movie dimension for all genres. ``genre_count`` is each movie's row count."""
    return movies_df.select(
        *_movie_attributes(),
        explode("genres").alias("genre"),
        size("genres").alias("genre_count"),
    )


def _movie_attributes() -> list[Column | str]:
    return [
        "movie_id",
        "title",
        "release_date",
        col("original_language").alias("language"),
    ]


def with_sector_id(symbols_df: DataFrame) -> DataFrame:
    """Add a ``sector_id`` surrogate key, starting at 1 and ordered by sector name."""
    return with_dense_id(symbols_df, "sector_name", "sector_id")


def build_dim_company_sector(symbols_df: DataFrame) -> DataFrame:
    """Build the company-sector dimension: one row per symbol with its surrogate keys.

    Share classes have the same security name and therefore the same ``company_id``. If directory
    versions conflict for a symbol, the maximum entry is kept, so non-null names take precedence.
    """
    max_entry = F.max(struct("security_name", "market_category", "sector_name")).alias(
        "entry"
    )
    entries_df = materialize(
        symbols_df.groupBy("symbol").agg(max_entry).select("symbol", "entry.*")
    )
    keyed_df = with_dense_id(with_sector_id(entries_df), "security_name", "company_id")
    return keyed_df.select(
        "company_id",
        "symbol",
        "security_name",
        "sector_id",
        "sector_name",
        "market_category",
    )


def dim_time(movies_df: DataFrame, stocks_df: DataFrame) -> DataFrame:
    """Build the time dimension: one row per day from the first release to the last trade date."""
    bounds_df = stack(
        [movies_df.select("release_date"), stocks_df.select("trade_date")]
    ).agg(
        F.min("release_date").alias("first_day"), F.max("trade_date").alias("last_day")
    )
    dates_df = bounds_df.select(
        explode(date_range("first_day", "last_day")).alias("date")
    )
    return dates_df.select(
        "date",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        quarter("date").alias("quarter"),
        weekday_name("date").alias("weekday"),
    )


def sector_days(
    prices_df: DataFrame, symbols_df: DataFrame, sector_col: str = "sector_name"
) -> DataFrame:
    """Aggregate typed price records, including duplicates, to one row per sector and day.

    ``symbols_df`` must have one row per symbol and contain ``sector_col``. The sector's price
    level, ``average_close_price``, is returned with its sum and count to support incremental
    updates. Records are aggregated map-side, so only partial totals are shuffled.
    """
    valid_df = prices_df.withColumnRenamed("stock_id", "symbol").filter(
        col("trade_date").isNotNull()
    )
    valid_df = valid_df.select("symbol", "trade_date", "close", "volume")
    totals_df = (
        lookup_join(valid_df, symbols_df.select("symbol", sector_col), "symbol")
        .groupBy(sector_col, "trade_date")
        .agg(
            F.sum("close").alias("close_sum"),
            count("close").alias("close_count"),
            F.sum(col("volume").cast("decimal(38, 0)")).alias("volume_sum"),
        )
    )
    return _with_sector_measures(totals_df)


def _with_sector_measures(totals_df: DataFrame) -> DataFrame:
    """Derive average close and volume. Volume is nulled only if its exact sum overflows bigint."""
    avg_close = try_divide("close_sum", "close_count")
    volume = col("volume_sum").try_cast("bigint")
    return totals_df.withColumns({"volume": volume, "average_close_price": avg_close})


def with_sector_history(
    sector_days_df: DataFrame, sector_col: str = "sector_name"
) -> DataFrame:
    """Add each sector's previous average close and its volatility to date."""
    return with_lag_and_volatility(
        sector_days_df, sector_col, "average_close_price", "previous_close_price"
    )


def refresh_sector_history(history_df: DataFrame, new_days_df: DataFrame) -> DataFrame:
    """Merge new ``sector_days`` aggregates into the output of ``with_sector_history``.

    Totals are updated for the affected days, and the changes propagate to those sectors' later rows.
    """
    totals_df = (
        stack([history_df, new_days_df])
        .groupBy("sector_name", "trade_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("close_sum", "close_count", "volume_sum")
            )
        )
    )
    return with_sector_history(_with_sector_measures(totals_df))


def build_fact_sector_performance(
    stocks_df: DataFrame, companies_df: DataFrame
) -> DataFrame:
    """Build the daily sector fact: average and previous close, volatility to date and volume."""
    history_df = with_sector_history(
        sector_days(stocks_df, companies_df, "sector_id"), "sector_id"
    )
    return history_df.select("trade_date", "sector_id", *SECTOR_MEASURES)


def with_sector_name(fact_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Add ``sector_name`` to a fact, deduplicating the per-symbol dimension to avoid fan-out."""
    return fact_df.join(
        companies_df.select("sector_id", "sector_name").distinct(), "sector_id"
    )


def build_fact_movie_impact(
    movies_df: DataFrame, companies_df: DataFrame, watch_list_df: DataFrame
) -> DataFrame:
    """Return one row per movie and watch list symbol, with that symbol's ``sector_id``."""
    return _build_movie_fact(
        movies_df,
        filter_by_symbol_list(companies_df, watch_list_df).select("sector_id"),
    )


def build_fact_movie_sector(movies_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Return one row per movie and sector, with the sector's symbol count."""
    sectors_df = companies_df.groupBy("sector_id").agg(count("*").alias("symbol_count"))
    return _build_movie_fact(movies_df, sectors_df)


def _build_movie_fact(movies_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    return cross_join_items(movies_df, sectors_df).select(
        "movie_id",
        "release_date",
        "sector_id",
        col("popularity").alias("popularity_score"),
        "vote_average",
        *sectors_df.columns[1:],
    )
