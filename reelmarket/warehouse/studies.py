"""Movie release event studies that need only a loaded warehouse and do not modify its source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelmarket.plans import releases, returns
from reelmarket.warehouse.store import Warehouse

STUDIES_AREA = "studies"
DAILY_RETURNS = "daily_returns"


def daily_returns(warehouse: Warehouse) -> DataFrame:
    """Return the materialized daily returns, recomputing them only if the staged stocks changed."""
    studies_area = warehouse.area(STUDIES_AREA)
    returns_df = returns.daily_returns(
        returns.compute_mean_closes(warehouse.read("stocks"))
    )
    studies_area.create_empty(DAILY_RETURNS, returns_df.schema)
    studies_area.revise(
        DAILY_RETURNS, returns_df, "stocks", warehouse.version("stocks")
    )
    return studies_area.read(DAILY_RETURNS)


def release_window_returns(warehouse: Warehouse) -> DataFrame:
    """Compute each sector's return on every release day and in the five days before and after."""
    returns_df = releases.compute_window_returns(
        _read_movies(warehouse), _compute_sector_returns(warehouse)
    )
    return returns_df.withColumnRenamed("row_id", "movie_id")


def release_study(warehouse: Warehouse) -> DataFrame:
    """Run and store the event study of sector return and volatility by major release, genre and timing."""
    groups = releases.count_release_groups(
        _read_movies(warehouse), warehouse.read("dim_movie")
    )
    study_df = releases.run_grouped_event_study(
        groups, _compute_sector_returns(warehouse)
    )
    return warehouse.area(STUDIES_AREA).replace("release_study", study_df)


def _read_movies(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("movies").withColumn("row_id", col("movie_id"))


def _compute_sector_returns(warehouse: Warehouse) -> DataFrame:
    return returns.sector_returns(
        daily_returns(warehouse), warehouse.read("dim_company_sector")
    )
