"""Load daily price and movie deliveries into the warehouse exactly once.

A delivery consists of all updates received on one UTC day. Each run loads every delivery not yet
in the ledger. The staged rows, star schema tables and ledger are published in one atomic commit,
so an interrupted run leaves the warehouse unchanged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from reelmarket.functions.dates import utc_day
from reelmarket.operators.cleaning import stack
from reelmarket.operators.joins import lookup_join
from reelmarket.operators.numbering import number_rows
from reelmarket.plans import staging
from reelmarket.plans.genre_flags import get_flag_columns, encode_genre_flags
from reelmarket.scratch import materialize, materialize_and_measure
from reelmarket.warehouse.build import star_builders
from reelmarket.warehouse.store import Warehouse

LEDGER_TABLE = "delivery_ledger"

_DELIVERY_DATE_COLUMN = "delivery_date"
_COUNT_COLUMNS = ("prices_added", "movies_added", "new_fact_rows", "revised_fact_rows")
_LEDGER_SCHEMA = (
    "delivery_date date, prices_added bigint, movies_added bigint, new_fact_rows bigint, "
    "revised_fact_rows bigint, last_movie_id bigint, calendar_end date"
)


def run(
    warehouse: Warehouse,
    price_updates_df: DataFrame,
    movie_updates_df: DataFrame,
    sector_map_df: DataFrame,
    watch_list_df: DataFrame,
) -> DataFrame:
    """Load the pending deliveries and return the ledger. Each day's updates must be complete."""
    warehouse.create_empty(LEDGER_TABLE, StructType.fromDDL(_LEDGER_SCHEMA))
    loaded_dates_df = materialize(
        warehouse.read(LEDGER_TABLE).select(_DELIVERY_DATE_COLUMN)
    )
    pending_prices_df, pending_movies_df = (
        lookup_join(
            df.withColumn(_DELIVERY_DATE_COLUMN, utc_day("received_at")),
            loaded_dates_df,
            _DELIVERY_DATE_COLUMN,
            "left_anti",
        )
        for df in (price_updates_df, movie_updates_df)
    )
    pending_dates_df = materialize(
        pending_prices_df.select(_DELIVERY_DATE_COLUMN)
        .union(pending_movies_df.select(_DELIVERY_DATE_COLUMN))
        .distinct()
    )
    if pending_dates_df.isEmpty():
        return warehouse.read(LEDGER_TABLE)

    new_rows_by_table = {
        "stocks": materialize(
            staging.stage_stocks(
                pending_prices_df, sector_map_df, _DELIVERY_DATE_COLUMN
            )
        ),
        "movies": materialize(
            _stage_new_movies(warehouse.read("movies"), pending_movies_df)
        ),
    }

    def get_rows_to_append(name: str) -> DataFrame:
        existing_df = warehouse.read(name)
        return stack([existing_df.limit(0), new_rows_by_table[name]]).select(
            *existing_df.columns
        )

    def read_with_new_rows(name: str) -> DataFrame:
        existing_df = warehouse.read(name)
        return (
            existing_df.union(get_rows_to_append(name))
            if name in new_rows_by_table
            else existing_df
        )

    builders = star_builders(read_with_new_rows, watch_list_df) | {
        "stocks": lambda: get_rows_to_append("stocks"),
        "movies": lambda: get_rows_to_append("movies"),
        LEDGER_TABLE: lambda: _build_ledger_entries(
            warehouse,
            pending_dates_df,
            new_rows_by_table["stocks"],
            new_rows_by_table["movies"],
        ),
    }
    warehouse.replace_together(builders, appended={*new_rows_by_table, LEDGER_TABLE})
    return warehouse.read(LEDGER_TABLE)


def _stage_new_movies(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Stage dated movie records, using the existing table's genre flags and ID sequence."""
    cleaned_df = staging.clean_movies(updates_df).withColumn(
        "copy", monotonically_increasing_id()
    )
    cleaned_df, row_count = materialize_and_measure(cleaned_df, count("*"))
    numbered_df = number_rows(
        cleaned_df, [_DELIVERY_DATE_COLUMN, "update_id", "copy"], "place", row_count
    )
    max_movie_id = existing_df.agg(coalesce(F.max("movie_id"), lit(0))).first()[0]
    new_movies_df = numbered_df.withColumn("movie_id", col("place") + max_movie_id)
    return encode_genre_flags(new_movies_df, list(get_flag_columns(existing_df)))


def _build_ledger_entries(
    warehouse: Warehouse,
    pending_dates_df: DataFrame,
    new_stocks_df: DataFrame,
    new_movies_df: DataFrame,
) -> DataFrame:
    """Build one ledger entry per delivery, as if the deliveries were loaded sequentially."""
    movie_bounds = F.max("movie_id").alias("movie_id"), F.min("release_date").alias(
        "release_date"
    )
    max_trade_date = F.max("trade_date").alias("trade_date")
    # Existing data has a null delivery date, so it sorts first and seeds the running aggregates.
    metric_dfs = [
        pending_dates_df,
        warehouse.read("movies").agg(*movie_bounds),
        warehouse.read("stocks").agg(max_trade_date),
        new_movies_df.groupBy(_DELIVERY_DATE_COLUMN).agg(
            count("*").alias("movies_added"), *movie_bounds
        ),
        new_stocks_df.groupBy(_DELIVERY_DATE_COLUMN).agg(
            count("*").alias("prices_added"), max_trade_date
        ),
        _count_fact_changes(warehouse, new_stocks_df),
    ]
    count_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    daily_metrics_df = (
        stack(metric_dfs)
        .groupBy(_DELIVERY_DATE_COLUMN)
        .agg(*count_exprs, *movie_bounds, max_trade_date)
    )

    cumulative_window = Window.orderBy(_DELIVERY_DATE_COLUMN)
    first_release_date = F.min("release_date").over(cumulative_window)
    last_trade_date = F.max("trade_date").over(cumulative_window)
    return daily_metrics_df.select(
        _DELIVERY_DATE_COLUMN,
        *_COUNT_COLUMNS,
        F.max("movie_id").over(cumulative_window).alias("last_movie_id"),
        when(first_release_date <= last_trade_date, last_trade_date).alias(
            "calendar_end"
        ),
    ).dropna(subset=_DELIVERY_DATE_COLUMN)


def _count_fact_changes(warehouse: Warehouse, new_stocks_df: DataFrame) -> DataFrame:
    """Count the fact rows, keyed by sector and trade date, that each delivery inserts or updates."""
    key_columns = ["sector_id", "trade_date"]
    sectors_df = warehouse.read("dim_company_sector").select("symbol", "sector_id")
    prices_df = new_stocks_df.select(
        col("stock_id").alias("symbol"), "trade_date", _DELIVERY_DATE_COLUMN
    ).dropna()
    affected_keys_df = (
        lookup_join(prices_df, sectors_df, "symbol")
        .select(*key_columns, _DELIVERY_DATE_COLUMN)
        .distinct()
    )
    existing_keys_df = warehouse.read("fact_sector_performance").select(
        *key_columns, lit(True).alias("known")
    )
    is_new = isnull("known") & (
        col(_DELIVERY_DATE_COLUMN)
        == F.min(_DELIVERY_DATE_COLUMN).over(Window.partitionBy(key_columns))
    )
    return (
        affected_keys_df.join(existing_keys_df, key_columns, "left")
        .withColumn("is_new", is_new)
        .groupBy(_DELIVERY_DATE_COLUMN)
        .agg(
            count_if("is_new").alias("new_fact_rows"),
            count_if(~col("is_new")).alias("revised_fact_rows"),
        )
    )
