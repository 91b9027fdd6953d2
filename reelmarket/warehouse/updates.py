"""Initial and incremental loads for warehouse tables. All operations are idempotent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelmarket.concurrency import run_concurrently
from reelmarket.operators.cleaning import stack
from reelmarket.operators.joins import lookup_join
from reelmarket.operators.numbering import number_rows
from reelmarket.operators.ranking import get_latest_per_key
from reelmarket.plans import history, staging, star
from reelmarket.plans.returns import SYMBOL_DAY_KEYS
from reelmarket.scratch import materialize, materialize_and_measure
from reelmarket.warehouse.month_layout import MonthLayout
from reelmarket.warehouse.store import WRITER_COLUMN, Warehouse

MOVIE_LOADS = "movie_loads"
PRICE_LOADS = "price_loads"
CURRENT_MOVIES = "current_movies"
MOVIE_HISTORY = "movie_history"
CURRENT_PRICES = "current_prices"
PRICES_BY_SYMBOL = "prices_by_symbol"
SECTOR_PERFORMANCE = "sector_performance"

MOVIE_LOAD_SCHEMA = (
    "load_no int, source_id bigint, release_date date, title string, popularity double, "
    "vote_average double, original_language string, genre string"
)
SECTOR_PERFORMANCE_SCHEMA = (
    "sector_name string, trade_date date, close_sum double, close_count bigint, "
    "volume_sum decimal(38, 0), volume bigint, "
    "average_close_price double, previous_close_price double, volatility double"
)

_RELEASE_KEY = ("title", "release_date")
_MOVIE_VALUE_COLUMNS = (
    "popularity",
    "vote_count",
    "vote_average",
    "original_language",
    "genre",
)
_PRICE_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
_WRITER_PRICE_KEY = (WRITER_COLUMN, *SYMBOL_DAY_KEYS)


def derive_delivery_name(source: str, df: DataFrame) -> str:
    """Derive a name for a delivery without an ID from a checksum that ignores row and file order."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(38, 0)")
    row_count, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{source}:{row_count}:{checksum}"


def append_movie_load(
    warehouse: Warehouse, catalogue_df: DataFrame, load: str, id_column: str
) -> DataFrame:
    """Append a load's records with valid dates under the next ``load_no``, unless already applied."""
    schema = StructType.fromDDL(MOVIE_LOAD_SCHEMA)
    warehouse.create_empty(MOVIE_LOADS, schema)
    movies_df = staging.clean_movies(catalogue_df).withColumns(
        {
            "load_no": lit(len(warehouse.loads(MOVIE_LOADS)) + 1),
            "source_id": col(id_column),
        }
    )
    warehouse.append(MOVIE_LOADS, movies_df.select(*schema.names), load)
    return warehouse.read(MOVIE_LOADS)


def overwrite_symbol_partitions(
    warehouse: Warehouse, prices_df: DataFrame, watchlist_df: DataFrame
) -> DataFrame:
    """Overwrite the partition of each watchlist symbol present in ``prices_df``."""
    filtered_df = staging.filter_by_symbol_list(prices_df, watchlist_df).select(
        *prices_df.columns
    )
    return warehouse.replace_partitions(PRICES_BY_SYMBOL, filtered_df, col("symbol"))


def init_current_prices(warehouse: Warehouse, prices_df: DataFrame) -> DataFrame:
    """Initialize the current prices table with the latest record per symbol and day.

    Rows are shuffled directly to their writer tasks. Only months skewed by a single symbol are
    deduplicated first, so that its duplicates do not all land in one task.
    """
    cleaned_df = staging.clean_prices(prices_df)
    layout = MonthLayout(cleaned_df)
    is_skewed = layout.is_crowded()
    value_columns = ["line_id", *_PRICE_VALUE_COLUMNS]
    deduplicated_df = get_latest_per_key(
        cleaned_df.filter(is_skewed), SYMBOL_DAY_KEYS, "line_id", value_columns
    )
    repartitioned_df = layout.deal(
        stack([cleaned_df.filter(~is_skewed), deduplicated_df])
    )
    latest_df = get_latest_per_key(
        repartitioned_df, _WRITER_PRICE_KEY, "line_id", _PRICE_VALUE_COLUMNS
    )
    return warehouse.replace(
        CURRENT_PRICES, latest_df.withColumn("origin", lit("base")), _month_partition()
    )


def merge_prices(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest update per symbol and day into the current prices table.

    Columns missing from the updates keep their stored values. Only the affected month partitions
    are read and rewritten, and the join and write run in the same tasks.
    """
    cleaned_df = staging.clean_prices(updates_df)
    value_columns = [
        name for name in _PRICE_VALUE_COLUMNS if name in updates_df.columns
    ]
    months = [
        month for (month,) in cleaned_df.select(_month_partition()).distinct().collect()
    ]
    target_df = warehouse.read(CURRENT_PRICES, months)
    latest_df = get_latest_per_key(
        cleaned_df, SYMBOL_DAY_KEYS, "update_id", value_columns
    )
    layout = MonthLayout(
        stack(df.select(*SYMBOL_DAY_KEYS) for df in (target_df, cleaned_df))
    )
    merged_df = _upsert_rows(
        layout.deal(target_df), layout.deal(latest_df), _WRITER_PRICE_KEY
    )
    return warehouse.replace_partitions(CURRENT_PRICES, merged_df, _month_partition())


def _month_partition() -> Column:
    return trunc("trade_date", "month").cast("string")


def init_current_movies(warehouse: Warehouse, catalogue_df: DataFrame) -> DataFrame:
    """Initialize the current movies table with the latest values per title and release date."""
    movies_df = _assign_movie_ids(
        _deduplicate_releases(catalogue_df, "row_id"), after=0
    )
    return warehouse.replace(
        CURRENT_MOVIES, movies_df.withColumn("origin", lit("base"))
    )


def merge_movies(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert into the current movies table. Existing IDs are preserved; new movies get the next IDs."""
    target_df = warehouse.read(CURRENT_MOVIES)
    max_id = target_df.agg(coalesce(F.max("movie_id"), lit(0))).first()[0]
    id_lookup_df = target_df.select(struct(*_RELEASE_KEY).alias("release"), "movie_id")
    releases_df = _deduplicate_releases(updates_df, "update_id").withColumn(
        "release", struct(*_RELEASE_KEY)
    )
    joined_df = materialize(
        releases_df.join(id_lookup_df, "release", "left").drop("release")
    )

    matched_df = joined_df.filter(isnotnull("movie_id")).drop("first_seen")
    new_df = _assign_movie_ids(
        joined_df.filter(isnull("movie_id")).drop("movie_id"), after=max_id
    )
    return warehouse.replace(
        CURRENT_MOVIES,
        _upsert_rows(target_df, matched_df.unionByName(new_df), ["movie_id"]),
    )


def init_movie_history(warehouse: Warehouse, catalogue_df: DataFrame) -> DataFrame:
    """Initialize the SCD Type 2 history table with each movie's latest catalogue values."""
    movies_df = _assign_movie_ids(
        _deduplicate_releases(catalogue_df, "row_id"), after=0
    )
    initial_versions_df = movies_df.select(
        "movie_id",
        lit(1).alias("version"),
        *_RELEASE_KEY,
        *_MOVIE_VALUE_COLUMNS,
        *(
            lit(None).cast("bigint").alias(name)
            for name in ("from_update_id", "to_update_id")
        ),
        *(
            lit(None).cast("timestamp").alias(name)
            for name in ("valid_from", "valid_to")
        ),
        lit(True).alias("is_current"),
    )
    return warehouse.replace(MOVIE_HISTORY, initial_versions_df)


def update_movie_history(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Add an SCD Type 2 version for each update that changes a movie, and expire the previous one.

    Updates no newer than the movie's current version are treated as already applied and skipped.
    """
    target_df = warehouse.read(MOVIE_HISTORY)
    release_key = struct(*_RELEASE_KEY).alias("release")
    current_df = target_df.filter("is_current").select(
        release_key, "movie_id", "from_update_id"
    )
    max_id = target_df.agg(coalesce(F.max("movie_id"), lit(0))).first()[0]
    unmatched_df = (
        _deduplicate_releases(updates_df, "update_id")
        .select("*", release_key)
        .join(current_df, "release", "anti")
    )
    new_df = _assign_movie_ids(unmatched_df, after=max_id).select(
        release_key, "movie_id"
    )
    id_lookup_df = materialize(current_df.unionByName(new_df, allowMissingColumns=True))

    pending_df = (
        lookup_join(
            staging.clean_movies(updates_df).select("*", release_key),
            id_lookup_df,
            "release",
        )
        .filter(isnull("from_update_id") | (col("update_id") > col("from_update_id")))
        .withColumns(
            {"from_update_id": col("update_id"), "valid_from": col("received_at")}
        )
    )
    columns = [
        "movie_id",
        *_RELEASE_KEY,
        *_MOVIE_VALUE_COLUMNS,
        "from_update_id",
        "valid_from",
    ]
    states_df = target_df.select(columns).union(pending_df.select(columns).distinct())
    history_df = history.build_scd2_history(states_df, "movie_id", _MOVIE_VALUE_COLUMNS)
    return warehouse.replace(MOVIE_HISTORY, history_df.select(*target_df.columns))


def _deduplicate_releases(catalogue_df: DataFrame, version_column: str) -> DataFrame:
    latest_values = (
        max_by(name, version_column).alias(name) for name in _MOVIE_VALUE_COLUMNS
    )
    grouped = staging.clean_movies(catalogue_df).groupBy(*_RELEASE_KEY)
    return grouped.agg(F.min(version_column).alias("first_seen"), *latest_values)


def _assign_movie_ids(releases_df: DataFrame, after: int) -> DataFrame:
    releases_df, row_count = materialize_and_measure(releases_df, count("*"))
    numbered_df = number_rows(releases_df, ["first_seen"], "place", row_count)
    return numbered_df.select(
        (col("place") + after).alias("movie_id"), *_RELEASE_KEY, *_MOVIE_VALUE_COLUMNS
    )


def _upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Upsert by ``join_keys`` and track each row's ``origin``. Nulls also overwrite stored values."""
    value_columns = [name for name in updates_df.columns if name not in join_keys]
    source_df = updates_df.select(*join_keys, struct(*value_columns).alias("update"))
    is_updated = isnotnull("update")
    origin = col("origin")
    merge_exprs = {
        name: when(is_updated, col(f"update.{name}")).otherwise(col(name))
        for name in value_columns
    }
    merge_exprs["origin"] = (
        when(origin.isNull(), "inserted")
        .when(is_updated & (origin == "base"), "updated")
        .otherwise(origin)
    )
    return (
        target_df.join(source_df, list(join_keys), "full")
        .withColumns(merge_exprs)
        .select(*target_df.columns)
    )


def load_price_lines(
    warehouse: Warehouse,
    prices_df: DataFrame,
    sector_map_df: DataFrame,
    listings_df: DataFrame,
    load: str,
) -> None:
    """Stage and append a named load of raw prices, and refresh the sector performance table.

    Each table tracks its applied loads separately, so a retry completes whichever step failed.
    """
    stocks_df = staging.stage_stocks(prices_df, sector_map_df)
    symbols_df = staging.listed_sectors(listings_df, sector_map_df)
    warehouse.create_empty(PRICE_LOADS, stocks_df.schema)
    create_sector_performance(warehouse)
    steps = [
        lambda: warehouse.append(PRICE_LOADS, stocks_df, load),
        lambda: add_to_sector_performance(warehouse, prices_df, symbols_df, load),
    ]
    run_concurrently(warehouse.spark, lambda step: step(), steps)


def create_sector_performance(warehouse: Warehouse) -> None:
    """Create an empty sector performance table for incremental loads if it does not exist."""
    warehouse.create_empty(
        SECTOR_PERFORMANCE, StructType.fromDDL(SECTOR_PERFORMANCE_SCHEMA)
    )


def add_to_sector_performance(
    warehouse: Warehouse,
    prices_df: DataFrame,
    symbols_df: DataFrame,
    load: str,
    batch_id: int = 0,
) -> None:
    """Incrementally update sector performance from a load of raw prices, including late data.

    The table stores each day's sum and count of closing prices, so an update processes only the
    new records plus one row per sector and day. Earlier loads are never rescanned.
    """
    daily_totals_df = star.sector_days(staging.clean_prices(prices_df), symbols_df)
    refreshed_df = star.refresh_sector_history(
        warehouse.read(SECTOR_PERFORMANCE), daily_totals_df
    )
    warehouse.revise(SECTOR_PERFORMANCE, refreshed_df, load, batch_id)


def read_sector_performance(warehouse: Warehouse) -> DataFrame:
    """Read sector performance without the intermediate aggregates used for incremental loads."""
    fact_df = warehouse.read(SECTOR_PERFORMANCE)
    return fact_df.select("trade_date", "sector_name", *star.SECTOR_MEASURES)
