"""Jobs that measure the market impact of movies. A major release is its month's most popular."""

from pyspark.sql import DataFrame, SparkSession

from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import releases, returns, sectors


def release_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each release to every sector's next trading day, so weekend releases are included."""
    inputs = Inputs(spark, data_dir)
    return releases.match_next_trading_day(inputs.movies, inputs.sector_days)


def release_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector returns on each release day and over the five days before and after it."""
    inputs = Inputs(spark, data_dir)
    return releases.compute_window_returns(inputs.movies, inputs.sector_returns)


def split_adjusted_release_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted returns around each release, so splits are not attributed to it."""
    inputs = Inputs(spark, data_dir)
    adjusted_returns = returns.compute_split_adjusted_returns(inputs.price_lines)
    return releases.compute_window_returns(
        inputs.movies, returns.sector_returns(adjusted_returns, inputs.sector_map)
    )


def major_release_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean abnormal return over the event window around major releases."""
    inputs = Inputs(spark, data_dir)
    return releases.run_event_study(inputs.major_releases, inputs.sector_returns)


def genre_sector_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of movie releases on each sector's returns, by genre."""
    inputs = Inputs(spark, data_dir)
    return releases.compute_genre_effect(inputs.movies, inputs.sector_returns)


def release_timing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sector volatility before and after releases, by release quarter and weekday."""
    inputs = Inputs(spark, data_dir)
    return releases.compare_volatility_by_release_timing(
        inputs.movies, inputs.sector_returns
    )


def release_day_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test per sector comparing returns on major release days with other days."""
    inputs = Inputs(spark, data_dir)
    return releases.run_release_day_t_test(inputs.major_releases, inputs.sector_returns)


def release_placebo_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sector's release-day return against placebo schedules shifted by whole weeks."""
    inputs = Inputs(spark, data_dir)
    return releases.run_placebo_test(inputs.major_releases, inputs.sector_returns)


def popularity_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily release popularity with each sector's subsequent returns."""
    inputs = Inputs(spark, data_dir)
    return releases.compute_lag_correlation(inputs.movies, inputs.sector_returns)


def release_volume_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's trading volume at a major release with its baseline volume."""
    inputs = Inputs(spark, data_dir)
    volumes = returns.compute_sector_volumes(inputs.price_lines, inputs.sector_map)
    return releases.compute_abnormal_volume(inputs.major_releases, volumes)


def symbol_release_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns over the market on major release days per ticker, mapped or not."""
    inputs = Inputs(spark, data_dir)
    return releases.summarize_symbol_excess_returns(
        inputs.major_releases, inputs.daily_returns
    )


def monthly_movies_and_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly releases to each sector's monthly price and volume."""
    inputs = Inputs(spark, data_dir)
    return sectors.join_monthly_releases(inputs.sector_days, inputs.movies)
