"""Jobs that build a single dimension or fact table directly from the raw tables.

The five star schema tables are created only if absent; ``warehouse_rebuild`` replaces them together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import star
from reelmarket.warehouse.store import Warehouse


def dim_movie(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the movie dimension, with one row per movie and main genre."""
    return _create_if_absent("dim_movie", spark, data_dir, warehouse_dir)


def dim_movie_all_genres(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a movie dimension over all genres in the data, so every tagged movie is included."""
    dimension = star.build_dim_movie_all_genres(Inputs(spark, data_dir).numbered_movies)
    return Warehouse(spark, warehouse_dir).replace("dim_movie_all_genres", dimension)


def dim_company_sector(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the symbol dimension, with consecutive surrogate keys for companies and sectors."""
    dimension = _create_if_absent("dim_company_sector", spark, data_dir, warehouse_dir)
    return dimension.orderBy(asc_nulls_last("security_name"), "symbol")


def dim_time(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the first release date to the last allow-listed price date."""
    return _create_if_absent("dim_time", spark, data_dir, warehouse_dir)


def fact_sector_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily sector fact table: mean close, volatility to date, volume, previous close."""
    return _create_if_absent("fact_sector_performance", spark, data_dir, warehouse_dir)


def fact_movie_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the movie fact table, pairing every movie with each watchlist symbol's sector."""
    return _create_if_absent("fact_movie_impact", spark, data_dir, warehouse_dir)


def fact_movie_sector(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the movie fact table for the full sector map, with one row per movie and sector."""
    inputs = Inputs(spark, data_dir)
    sectors = star.with_sector_id(inputs.listed_sectors)
    fact = star.build_fact_movie_sector(inputs.numbered_movies, sectors)
    return Warehouse(spark, warehouse_dir).replace("fact_movie_sector", fact)


def _create_if_absent(
    name: str, spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    builder = Inputs(spark, data_dir).star_builders()[name]
    return Warehouse(spark, warehouse_dir).create_if_absent(name, builder)
