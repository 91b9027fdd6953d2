"""Per-symbol performance metrics. ``closes_df`` and ``returns`` come from the ``returns`` module."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    max_by,
    min_by,
    pandas_udf,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    try_sum,
    when,
)

from reelmarket.functions.numbers import (
    is_non_negative,
    is_positive,
    percent_change,
    positive,
    whole,
)
from reelmarket.functions.statistics import correlation, is_non_constant
from reelmarket.operators.joins import join_calendar
from reelmarket.operators.ranking import get_top_n_per_group
from reelmarket.operators.timeseries import (
    date_ordered_window,
    aggregate_over_full_window,
    pack_series,
    with_ewma,
    with_lag_and_volatility,
)
from reelmarket.plans.returns import (
    SYMBOL_DAY_KEYS,
    daily_closes,
    compute_market_returns,
    filter_valid_closes,
)

# Daily decay factor of the RiskMetrics volatility estimate.
VARIANCE_DECAY = 0.94

CLIP_DEVIATIONS = 3
CLIP_TOLERANCE = 1e-12

MIN_RETURNS_TO_FIT = 30

# Just under a five-for-four split. Dividends move the adjusted close far less.
MIN_SPLIT_RATIO = 1.2


def compute_daily_performance(closes_df: DataFrame) -> DataFrame:
    """Return each close with the previous close, percent change and volatility to date."""
    return with_lag_and_volatility(
        closes_df, "symbol", "close", "previous_close"
    ).select(
        *SYMBOL_DAY_KEYS,
        "close",
        "previous_close",
        percent_change("close", "previous_close").alias("price_change_percent"),
        "volatility",
    )


def build_monthly_bars(raw_prices_df: DataFrame) -> DataFrame:
    """Aggregate raw price records into monthly OHLCV bars per symbol."""
    daily_df = daily_closes(raw_prices_df, ["open", "high", "low", "close", "volume"])
    daily_df = daily_df.withColumns(
        {name: positive(name) for name in ("open", "high", "low")}
    )
    valid_open_date = when(isnotnull("open"), col("trade_date"))
    return daily_df.groupBy(
        "symbol", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("trading_days"),
        min_by("open", valid_open_date).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "trade_date").alias("close"),
        try_sum(when(is_non_negative("volume"), whole("volume"))).alias("volume"),
    )


def get_top_companies_per_sector(
    closes_df: DataFrame, companies_df: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each sector's top companies by peak close, with the date it was first reached."""
    peaks_df = closes_df.groupBy("symbol").agg(
        F.max("close").alias("peak_close"),
        min_by("trade_date", struct(-col("close"), "trade_date")).alias("peak_date"),
    )
    candidates_df = peaks_df.join(
        companies_df.select("symbol", "security_name", "sector_name"), "symbol"
    )
    top_df = get_top_n_per_group(
        candidates_df, "sector_name", [desc("peak_close"), "symbol"], limit
    )
    return top_df.select(
        "sector_name", "position", "symbol", "security_name", "peak_close", "peak_date"
    )


def trading_gaps(raw_prices_df: DataFrame) -> DataFrame:
    """Return the ranges of market days missing between each symbol's consecutive trade dates."""
    symbol_dates_df = (
        filter_valid_closes(raw_prices_df).select(*SYMBOL_DAY_KEYS).distinct()
    )
    calendar_df = symbol_dates_df.select("trade_date").distinct()
    calendar_df = calendar_df.agg(sort_array(collect_list("trade_date")).alias("days"))
    calendar_entries = transform(
        "days",
        lambda day, index: struct(
            day.alias("trade_date"),
            index.cast("long").alias("day_no"),
            get("days", index - 1).alias("day_before"),
            get("days", index + 1).alias("day_after"),
        ),
    )
    indexed_df = join_calendar(
        symbol_dates_df, calendar_df.select(inline(calendar_entries))
    )
    symbol_window = date_ordered_window("symbol")
    gaps_df = indexed_df.select(
        "symbol",
        lag("day_after").over(symbol_window).alias("gap_start"),
        col("day_before").alias("gap_end"),
        (col("day_no") - lag("day_no").over(symbol_window) - 1).alias("missing_days"),
    )
    return gaps_df.where(col("missing_days") > 0)


def stock_splits(
    raw_prices_df: DataFrame, min_ratio: float = MIN_SPLIT_RATIO
) -> DataFrame:
    """Detect stock splits from jumps in the adjustment factor (close / adjusted close).

    A bad tick also changes the factor, but only for one day, so the jump must hold between each of
    the two days before it and each of the two days after it. ``split_ratio`` is 2 for a two-for-one
    split, and ``adjusted_return`` is the actual shareholder return on that day.
    """
    closes_df = daily_closes(raw_prices_df, ["close", "adj_close"]).where(
        is_positive("adj_close")
    )
    symbol_window = date_ordered_window("symbol")
    adj_factor = col("close") / col("adj_close")
    frame_before = ("symbol", -2, -1)
    frame_after = ("symbol", 0, 1)
    min_decrease = aggregate_over_full_window(
        F.min(adj_factor), *frame_before
    ) / aggregate_over_full_window(F.max(adj_factor), *frame_after)
    min_increase = aggregate_over_full_window(
        F.min(adj_factor), *frame_after
    ) / aggregate_over_full_window(F.max(adj_factor), *frame_before)
    candidates_df = closes_df.select(
        *SYMBOL_DAY_KEYS,
        lag("close").over(symbol_window).alias("previous_close"),
        "close",
        (lag(adj_factor).over(symbol_window) / adj_factor).alias("split_ratio"),
        (col("adj_close") / lag("adj_close").over(symbol_window) - 1).alias(
            "adjusted_return"
        ),
        greatest(min_decrease, min_increase).alias("lasting_jump"),
    )
    return candidates_df.where(col("lasting_jump") >= min_ratio).drop("lasting_jump")


def with_ewma_volatility(
    returns: DataFrame, decay: float = VARIANCE_DECAY
) -> DataFrame:
    """Add volatility, computed as the square root of the EWMA of squared returns."""
    squared_return = col("daily_return") * col("daily_return")
    variance_df = with_ewma(returns, "symbol", squared_return, decay, "variance")
    return variance_df.select(
        *SYMBOL_DAY_KEYS, "daily_return", sqrt("variance").alias("volatility")
    )


def compute_sigma_clipped_volatility(returns: DataFrame) -> DataFrame:
    """Estimate each symbol's volatility after sigma-clipping its returns until no outliers remain.

    A symbol's returns fit in one row, so each symbol iterates to convergence within that row. This
    requires a single shuffle rather than one per iteration.
    """
    series_df = pack_series(returns, "symbol", "daily_return").where(
        size("daily_return") >= 2
    )
    sigma_clip_udf = pandas_udf(
        _sigma_clip_batch,
        "removed_count bigint, rounds int, mean_return double, volatility double",
    )
    return series_df.select(
        "symbol",
        size("daily_return").cast("long").alias("return_count"),
        sigma_clip_udf("daily_return").alias("clipped"),
    ).select("symbol", "return_count", "clipped.*")


def _sigma_clip_batch(series: pd.Series) -> pd.DataFrame:
    columns = ["removed_count", "rounds", "mean_return", "volatility"]
    return pd.DataFrame(map(_sigma_clip, series), columns=columns)


def _sigma_clip(returns: np.ndarray) -> tuple[int, int, float, float]:
    inliers, iterations = returns, 0
    while True:
        mean, stddev = inliers.mean(), inliers.std(ddof=1)
        is_outlier = np.abs(inliers - mean) > CLIP_DEVIATIONS * stddev + CLIP_TOLERANCE
        if not is_outlier.any():
            return len(returns) - len(inliers), iterations, mean, stddev
        inliers = inliers[~is_outlier]
        iterations = iterations + 1


def fit_market_model(
    returns: DataFrame, min_returns: int = MIN_RETURNS_TO_FIT
) -> DataFrame:
    """Regress each symbol's returns on market returns using ordinary least squares."""
    return_col = "daily_return"
    market_col = "market_return"
    regression_df = (
        returns.join(compute_market_returns(returns), "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            when(
                is_non_constant(market_col), regr_intercept(return_col, market_col)
            ).alias("alpha"),
            when(is_non_constant(market_col), regr_slope(return_col, market_col)).alias(
                "beta"
            ),
            (correlation(return_col, market_col) ** 2).alias("r_squared"),
        )
    )
    return regression_df.where(col("return_count") >= min_returns)
