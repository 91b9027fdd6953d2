"""Jobs that build the dashboard reports and other movie catalogue reports."""

from pyspark.sql import DataFrame, SparkSession

from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import movies, reports, staging, star
from reelmarket.warehouse import dashboard
from reelmarket.warehouse.store import Warehouse


def sector_impact_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: mean close per sector on each movie's release day, highest first."""
    inputs = Inputs(spark, data_dir)
    return reports.sector_impact_by_movie(
        star.explode_genres(inputs.movies), inputs.sector_days
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by their sector's highest daily mean close."""
    inputs = Inputs(spark, data_dir)
    return reports.top_companies(inputs.sector_days, inputs.symbols)


def companies_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all companies by sector, with the sector's highest daily mean close."""
    inputs = Inputs(spark, data_dir)
    return reports.companies_by_sector(inputs.sector_days, inputs.symbols)


def latest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the movie dimension."""
    return reports.latest_movies(star.explode_genres(Inputs(spark, data_dir).movies))


def movies_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie and main genre tag, newest first."""
    return reports.movies_newest_first(
        star.explode_genres(Inputs(spark, data_dir).movies)
    )


def latest_movies_with_flags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the ten most recent movies with all genre flags from the staged table."""
    catalogue = Inputs(spark, data_dir).table("movie_rows")
    staged_movies = Warehouse(spark, warehouse_dir).create_if_absent(
        "movies", lambda: staging.movies_table(catalogue)
    )
    return reports.latest_movies_with_flags(staged_movies)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the five reports, first rebuilding their star schema tables if any is missing."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(map(warehouse.exists, dashboard.TABLES)):
        builders = inputs.star_builders()
        warehouse.replace_together({name: builders[name] for name in dashboard.TABLES})
    return dashboard.refresh(warehouse)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most popular releases of each genre."""
    return movies.get_top_movies_per_genre(Inputs(spark, data_dir).movies)


def genre_language_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie counts and ratings by genre, language and year, with all subtotals."""
    return movies.build_genre_language_year_cube(Inputs(spark, data_dir).movies)
