"""Jobs that compute sector and ticker performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import returns, sectors, symbols


def sector_percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change in each sector's mean close between consecutive trading days."""
    return sectors.compute_percent_change(Inputs(spark, data_dir).sector_days)


def sector_close_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily dispersion of closing prices within each sector."""
    inputs = Inputs(spark, data_dir)
    return sectors.compute_close_dispersion(inputs.prices, inputs.listed_sectors)


def sector_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's mean close per calendar day, forward-filling non-trading days."""
    return sectors.forward_fill_levels(Inputs(spark, data_dir).sector_days)


def sector_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily sector metrics by month, quarter, year and all time."""
    return sectors.roll_up_by_period(Inputs(spark, data_dir).sector_days)


def sector_rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's rolling volatility from its tickers' 20-day volatilities."""
    inputs = Inputs(spark, data_dir)
    return sectors.compute_rolling_volatility(inputs.daily_returns, inputs.sector_map)


def sector_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weight return index per sector. New listings do not count as price changes."""
    return sectors.compute_return_index(Inputs(spark, data_dir).sector_returns)


def split_adjusted_sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a split-adjusted equal-weight sector index, so splits do not appear as price drops."""
    inputs = Inputs(spark, data_dir)
    adjusted_returns = returns.compute_split_adjusted_returns(inputs.price_lines)
    adjusted_count = count_if("is_adjusted").alias("adjusted_count")
    return sectors.compute_return_index(
        returns.sector_returns(adjusted_returns, inputs.sector_map, adjusted_count)
    )


def sector_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily sector returns."""
    return sectors.compute_return_correlations(Inputs(spark, data_dir).sector_returns)


def sector_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily ticker returns by sector and year."""
    inputs = Inputs(spark, data_dir)
    return sectors.estimate_return_quantiles(inputs.daily_returns, inputs.sector_map)


def top_symbols_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten companies in each sector by their own maximum close."""
    inputs = Inputs(spark, data_dir)
    return symbols.get_top_companies_per_sector(inputs.closes, inputs.symbols)


def symbol_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's daily close, price change and volatility to date."""
    return symbols.compute_daily_performance(Inputs(spark, data_dir).closes)


def symbol_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's price rows into monthly OHLCV bars."""
    return symbols.build_monthly_bars(Inputs(spark, data_dir).price_lines)


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of trading days where a ticker has no close. These gaps distort the sector mean."""
    return symbols.trading_gaps(Inputs(spark, data_dir).price_lines)


def symbol_weighted_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's exponentially weighted (EWMA) volatility."""
    return symbols.with_ewma_volatility(Inputs(spark, data_dir).daily_returns)


def clipped_symbol_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticker's volatility, using sigma clipping to exclude splits and bad ticks."""
    return symbols.compute_sigma_clipped_volatility(
        Inputs(spark, data_dir).daily_returns
    )


def symbol_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's returns on market returns as a baseline for abnormal returns."""
    return symbols.fit_market_model(Inputs(spark, data_dir).daily_returns)


def sector_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sector's daily change into price changes and constituent changes."""
    inputs = Inputs(spark, data_dir)
    return sectors.compute_change_attribution(inputs.closes, inputs.sector_map)


def detect_stock_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits, which appear as sharp drops in unadjusted closing prices."""
    return symbols.stock_splits(Inputs(spark, data_dir).price_lines)
