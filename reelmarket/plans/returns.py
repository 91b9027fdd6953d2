"""Daily closing prices and returns, the inputs to all price movement analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    try_divide,
    when,
)

from reelmarket.functions.numbers import is_non_negative, is_positive
from reelmarket.operators.cleaning import filter_valid_dates
from reelmarket.operators.ranking import get_latest_per_key
from reelmarket.operators.timeseries import date_ordered_window
from reelmarket.plans.staging import deduplicate_sector_map

SYMBOL_DAY_KEYS = ("symbol", "trade_date")
MIN_ADJUSTMENT_RATIO = 1.15


def filter_valid_closes(prices: DataFrame) -> DataFrame:
    """Keep the raw price rows that have a symbol, a valid date and a positive, finite close."""
    return filter_valid_dates(
        prices.filter(isnotnull("symbol") & is_positive("close")), "trade_date"
    )


def daily_closes(prices: DataFrame, columns: Sequence[str] = ("close",)) -> DataFrame:
    """Return ``columns`` from the most recently loaded valid row for each symbol and date.

    The result has at most one row per symbol per day, however many duplicates were delivered, so
    hot symbols cannot skew downstream steps.
    """
    return get_latest_per_key(
        filter_valid_closes(prices), SYMBOL_DAY_KEYS, "line_id", columns
    )


def compute_mean_closes(stocks: DataFrame) -> DataFrame:
    """Average the close per symbol and date, since staged rows may have no load order."""
    valid_prices = stocks.filter(isnotnull("trade_date") & is_positive("close"))
    grouped = valid_prices.groupBy(col("stock_id").alias("symbol"), "trade_date")
    return grouped.agg(avg("close").alias("close"))


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add the ``daily_return`` since the symbol's previous close; null on its first day."""
    previous_close = lag("close").over(date_ordered_window("symbol"))
    return closes.withColumn("daily_return", col("close") / previous_close - 1)


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's ``daily_return``, excluding its first day."""
    returns = with_daily_return(closes).select(*SYMBOL_DAY_KEYS, "daily_return")
    return returns.filter(col("daily_return").isNotNull())


def compute_split_adjusted_returns(
    prices: DataFrame, min_ratio: float = MIN_ADJUSTMENT_RATIO
) -> DataFrame:
    """Compute daily returns, using the adjusted close on split days (flagged ``is_adjusted``).

    A split is detected when the day-over-day ratios of close and adjusted close diverge by a
    factor greater than ``min_ratio``. Dividend adjustments stay below that threshold.
    """
    closes = daily_closes(
        prices.filter(is_positive("adj_close")), ["close", "adj_close"]
    )
    raw_ratio, adj_ratio = (
        col(c) / lag(c).over(date_ordered_window("symbol"))
        for c in ("close", "adj_close")
    )
    is_split = (
        greatest(try_divide(raw_ratio, adj_ratio), try_divide(adj_ratio, raw_ratio))
        > min_ratio
    )
    daily_return = when(is_split, adj_ratio).otherwise(raw_ratio) - 1
    returns = closes.withColumns(
        {"daily_return": daily_return, "is_adjusted": is_split}
    )
    return returns.filter(isnotnull("daily_return")).drop("close", "adj_close")


def sector_returns(
    returns: DataFrame, sector_map: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the daily ``sector_return``, averaged over ``symbol_count`` symbols with a return."""
    return (
        returns.join(deduplicate_sector_map(sector_map), "symbol")
        .groupBy("sector_name", "trade_date")
        .agg(
            count("*").alias("symbol_count"),
            *extra_aggs,
            avg("daily_return").alias("sector_return"),
        )
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute the daily ``market_return``, averaged over all symbols."""
    return returns.groupBy("trade_date").agg(avg("daily_return").alias("market_return"))


def compute_sector_volumes(prices: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Sum each sector's daily ``volume``, using the latest valid volume per symbol and date."""
    valid_prices = filter_valid_dates(
        prices.filter(is_non_negative("volume")), "trade_date"
    )
    return (
        get_latest_per_key(valid_prices, SYMBOL_DAY_KEYS, "line_id", ["volume"])
        .join(deduplicate_sector_map(sector_map), "symbol")
        .groupBy("sector_name", "trade_date")
        .agg(F.sum("volume").alias("volume"))
    )
