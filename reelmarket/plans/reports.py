"""Dashboard report queries.

``levels`` has one row per ``sector_name`` and ``trade_date``, ``companies`` one per symbol, and
``entries`` one per movie and main genre. Each side is reduced to the grain of the report before
it is joined, to avoid unnecessary join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from reelmarket.functions.genres import FLAG_PREFIX
from reelmarket.operators.cleaning import select_with_prefix
from reelmarket.operators.joins import lookup_join
from reelmarket.scratch import materialize

REPORT_ROW_LIMIT = 10


def top_companies(
    levels: DataFrame, companies: DataFrame, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the top companies by their sector's peak price level.

    Companies in the same sector tie and are ordered by symbol.
    """
    return (
        _with_sector_peak(companies, levels)
        .select("symbol", "security_name", "sector_name", "max_close_price")
        .orderBy(desc_nulls_last("max_close_price"), "symbol")
        .limit(limit)
    )


def companies_by_sector(levels: DataFrame, companies: DataFrame) -> DataFrame:
    """Return companies ordered by sector, with each sector's peak price level."""
    return (
        _with_sector_peak(companies, levels)
        .select("sector_name", "symbol", "security_name", "max_close_price")
        .orderBy("sector_name", "symbol")
    )


def _with_sector_peak(companies: DataFrame, levels: DataFrame) -> DataFrame:
    peaks = levels.groupBy("sector_name").agg(
        F.max("average_close_price").alias("max_close_price")
    )
    company_sectors = companies.select("symbol", "security_name", "sector_name")
    return lookup_join(company_sectors, materialize(peaks), "sector_name")


def movies_newest_first(entries: DataFrame) -> DataFrame:
    """Return titles and release dates, newest first, with one row per movie and genre."""
    return entries.select("title", "release_date").orderBy(*_latest_release_order())


def latest_movies(entries: DataFrame, limit: int = REPORT_ROW_LIMIT) -> DataFrame:
    """Return the ``limit`` most recently released movie-genre rows."""
    return movies_newest_first(entries).limit(limit)


def latest_movies_with_flags(
    staged: DataFrame, limit: int = REPORT_ROW_LIMIT
) -> DataFrame:
    """Return the latest staged movies with all available genre flag columns."""
    id_column = "row_id" if "row_id" in staged.columns else "movie_id"
    report = select_with_prefix(
        staged, [id_column, "title", "release_date"], FLAG_PREFIX
    )
    return report.orderBy(*_latest_release_order(), id_column).limit(limit)


def _latest_release_order() -> list[Column]:
    return [desc("release_date"), asc_nulls_last("title")]


def get_release_day_levels(levels: DataFrame) -> DataFrame:
    """Return the sector price levels as ``average_impact``, keyed by ``release_date``."""
    return levels.select(
        col("trade_date").alias("release_date"),
        "sector_name",
        col("average_close_price").alias("average_impact"),
    )


def sector_impact_by_movie(entries: DataFrame, levels: DataFrame) -> DataFrame:
    """Return each sector's price level on each movie's release date, highest first."""
    return sort_by_impact_desc(compute_sector_impacts(entries, levels))


def compute_sector_impacts(entries: DataFrame, levels: DataFrame) -> DataFrame:
    """Return the unsorted rows of the release-day report.

    Impact is a price level, not a price change. A sector has one level per day, so the average,
    maximum and minimum impact are equal. Releases on dates without prices are excluded.
    """
    releases = entries.select(
        col("title").alias("movie_title"), "release_date"
    ).distinct()
    level = col("average_impact")
    daily_levels = materialize(get_release_day_levels(levels))
    return lookup_join(releases, daily_levels, "release_date").select(
        "movie_title",
        "release_date",
        "sector_name",
        level,
        level.alias("max_impact"),
        level.alias("min_impact"),
    )


def sort_by_impact_desc(report: DataFrame) -> DataFrame:
    """Sort the release-day report by descending impact, with deterministic tie-breakers.

    The tie-breakers also reduce partition skew on dates with many releases.
    """
    return report.orderBy(
        desc_nulls_last("average_impact"), "release_date", "sector_name", "movie_title"
    )
