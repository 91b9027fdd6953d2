"""Sector-level performance metrics.

``sector_days_df`` is the output of ``star.sector_days``. Return DataFrames come from the
``returns`` module.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    month,
    percentile_approx,
    product,
    quarter,
    stddev_samp,
    trunc,
    try_sum,
    when,
    year,
)

from reelmarket.functions import numbers
from reelmarket.functions.dates import date_range, utc_day
from reelmarket.operators.correlation import correlate_series
from reelmarket.operators.joins import lookup_join
from reelmarket.operators.timeseries import (
    date_ordered_window,
    aggregate_over_full_window,
    cumulative_window,
)
from reelmarket.plans.staging import deduplicate_sector_map
from reelmarket.scratch import materialize

SECTOR = "sector_name"
INDEX_BASE = 100.0
ROLLING_DAYS = 20

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def compute_percent_change(sector_days_df: DataFrame) -> DataFrame:
    """Return the percent change in each sector's average close from its previous trading day."""
    price_col = "average_close_price"
    pct_change = numbers.percent_change(
        price_col, lag(price_col).over(date_ordered_window(SECTOR))
    )
    return sector_days_df.select(
        SECTOR, "trade_date", price_col, pct_change.alias("price_change_percent")
    )


def compute_close_dispersion(prices_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Return the dispersion of close prices per sector and day, given typed price records."""
    sector_prices_df = lookup_join(
        prices_df.select("symbol", "trade_date", "close"), symbols_df, "symbol"
    )
    all_equal = (count("close") > 1) & (F.min("close") == F.max("close"))
    return sector_prices_df.groupBy(SECTOR, "trade_date").agg(
        count("close").alias("close_count"),
        count_distinct(when(isnotnull("close"), col("symbol"))).alias("symbol_count"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        when(all_equal, 0.0).otherwise(stddev_samp("close")).alias("close_spread"),
    )


def compute_change_attribution(
    closes_df: DataFrame, sector_map_df: DataFrame
) -> DataFrame:
    """Decompose the daily change in a sector's mean close into price and membership effects.

    ``price_effect`` is the mean change of the symbols that also traded on the sector's previous
    trading day. The residual, ``membership_effect``, is due to symbols entering or leaving the mean.
    """
    symbol_window = date_ordered_window("symbol")
    price_changes_df = closes_df.join(
        deduplicate_sector_map(sector_map_df), "symbol"
    ).withColumns(
        {
            "since": lag("trade_date").over(symbol_window),
            "move": col("close") - lag("close").over(symbol_window),
        }
    )
    cohorts_df = price_changes_df.groupBy(SECTOR, "trade_date", "since").agg(
        count("*").alias("symbols"),
        F.sum("close").alias("total"),
        avg("move").alias("move"),
    )
    daily_df = cohorts_df.groupBy(SECTOR, "trade_date").agg(
        F.sum("symbols").alias("symbol_count"),
        (F.sum("total") / F.sum("symbols")).alias("mean_close"),
        *(max_by(name, "since").alias(name) for name in ("since", "symbols", "move")),
    )
    is_continuing = col("since") == lag("trade_date").over(date_ordered_window(SECTOR))
    changes_df = daily_df.select(
        SECTOR,
        "trade_date",
        "symbol_count",
        when(is_continuing, col("symbols")).otherwise(0).alias("continuing_symbols"),
        (col("mean_close") - lag("mean_close").over(date_ordered_window(SECTOR))).alias(
            "level_change"
        ),
        when(is_continuing, col("move")).otherwise(0.0).alias("price_effect"),
    )
    membership_effect = col("level_change") - col("price_effect")
    return changes_df.dropna(subset="level_change").withColumn(
        "membership_effect", membership_effect
    )


def find_level_restatements(prices_df: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Compare each sector's average close as of the end of the UTC day with its final value.

    Only days with late-arriving records are returned.
    """
    delay_days = datediff(utc_day("received_at"), "trade_date")
    delays_df = prices_df.select(
        "symbol", "trade_date", "close", delay_days.alias("delay")
    )
    is_late = col("delay") > 0
    daily_df = (
        lookup_join(delays_df.dropna(subset="close"), symbols_df, "symbol")
        .groupBy(SECTOR, "trade_date")
        .agg(
            count_if(is_late).alias("late_lines"),
            F.max("delay").alias("settled_after_days"),
            avg(when(~is_late, col("close"))).alias("first_level"),
            avg("close").alias("final_level"),
        )
    )
    restated_percent = numbers.percent_change("final_level", "first_level")
    return daily_df.filter(col("late_lines") > 0).withColumn(
        "restated_percent", restated_percent
    )


def forward_fill_levels(sector_days_df: DataFrame) -> DataFrame:
    """Forward-fill each sector's average close daily through the latest date across all sectors.

    Each value is exploded over the dates before the next one, which avoids a calendar join.
    """
    levels_df = materialize(
        sector_days_df.select(SECTOR, "trade_date", "average_close_price")
    )
    max_date = levels_df.agg(F.max("trade_date")).scalar()
    non_null_df = levels_df.dropna(subset="average_close_price")
    intervals_df = non_null_df.withColumn(
        "until", date_sub(lead("trade_date").over(date_ordered_window(SECTOR)), 1)
    )
    intervals_df = intervals_df.withColumn("until", coalesce("until", max_date))
    filled_df = intervals_df.withColumn(
        "date", explode(date_range("trade_date", "until"))
    )
    days_stale = datediff("date", "trade_date").alias("days_stale")
    return filled_df.select(SECTOR, "date", "average_close_price", days_stale)


def roll_up_by_period(sector_days_df: DataFrame) -> DataFrame:
    """Aggregate each sector by month, quarter, year and all time, weighting days equally."""
    date_str = col("trade_date").cast("string")
    periods_df = sector_days_df.withColumns(
        {
            "year": date_str.substr(1, 4),
            "quarter": concat(date_str.substr(1, 4), lit("-Q"), quarter("trade_date")),
            "month": date_str.substr(1, 7),
        }
    )
    grouping_sets = [[SECTOR, "month"], [SECTOR, "quarter"], [SECTOR, "year"], [SECTOR]]
    totals_df = periods_df.groupingSets(
        grouping_sets, SECTOR, "year", "quarter", "month"
    ).agg(
        count("*").alias("trading_days"),
        avg("average_close_price").alias("mean_level"),
        F.min("average_close_price").alias("min_level"),
        F.max("average_close_price").alias("max_level"),
        try_sum("volume").alias("volume"),
    )
    period_cols = ("month", "quarter", "year")
    grain = coalesce(*(when(isnotnull(name), name) for name in period_cols), lit("all"))
    period = coalesce(*period_cols, lit("all"))
    measures = ("trading_days", "mean_level", "min_level", "max_level", "volume")
    return totals_df.select(
        SECTOR, grain.alias("grain"), period.alias("period"), *measures
    )


def join_monthly_releases(sector_days_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Left-join monthly sector metrics to monthly movie releases, pre-aggregating both sides."""
    sector_months_df = sector_days_df.groupBy(
        SECTOR, trunc("trade_date", "month").alias("start")
    ).agg(
        count("*").alias("trading_days"),
        avg("average_close_price").alias("mean_level"),
        try_sum("volume").alias("volume"),
    )
    movie_months_df = movies_df.groupBy(
        trunc("release_date", "month").alias("start")
    ).agg(
        count("*").alias("movie_count"),
        F.sum("popularity").alias("total_popularity"),
        avg("vote_average").alias("mean_vote"),
    )
    return sector_months_df.join(movie_months_df, "start", "left").select(
        SECTOR,
        year("start").alias("year"),
        month("start").alias("month"),
        "trading_days",
        "mean_level",
        "volume",
        coalesce("movie_count", lit(0)).alias("movie_count"),
        "total_popularity",
        "mean_vote",
    )


def compute_rolling_volatility(
    returns_df: DataFrame, sector_map_df: DataFrame, window_size: int = ROLLING_DAYS
) -> DataFrame:
    """Return the mean and maximum of per-symbol rolling volatility for each sector and day."""
    volatility = aggregate_over_full_window(
        stddev_samp("daily_return"), "symbol", 1 - window_size, 0
    )
    return (
        returns_df.join(deduplicate_sector_map(sector_map_df), "symbol")
        .withColumn("volatility", volatility)
        .filter(isnotnull("volatility"))
        .groupBy(SECTOR, "trade_date")
        .agg(
            count("*").alias("symbol_count"),
            avg("volatility").alias("mean_volatility"),
            F.max("volatility").alias("max_volatility"),
        )
    )


def compute_return_index(sector_returns_df: DataFrame) -> DataFrame:
    """Compound each sector's returns into an index and add its drawdown from the running peak."""
    growth = product(1 + col("sector_return")).over(cumulative_window(SECTOR))
    index_df = sector_returns_df.withColumn("index_level", INDEX_BASE * growth)
    running_peak = greatest(
        F.max("index_level").over(cumulative_window(SECTOR)), lit(INDEX_BASE)
    )
    return index_df.withColumn("drawdown", col("index_level") / running_peak - 1)


def compute_return_correlations(sector_returns_df: DataFrame) -> DataFrame:
    """Return pairwise correlations of sector returns over each pair's overlapping dates."""
    correlations_df = correlate_series(
        sector_returns_df.select(SECTOR, "trade_date", "sector_return")
    )
    return correlations_df.withColumnsRenamed(
        {"left_name": "sector_a", "right_name": "sector_b"}
    )


def estimate_return_quantiles(
    returns_df: DataFrame, sector_map_df: DataFrame
) -> DataFrame:
    """Estimate quantiles of symbol returns per sector and year using mergeable sketches."""
    approx_quantiles = percentile_approx(
        "daily_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        returns_df.join(deduplicate_sector_map(sector_map_df), "symbol")
        .groupBy(SECTOR, year("trade_date").alias("year"))
        .agg(count("*").alias("return_count"), *quantile_cols)
    )
