"""Estimate each sector's counterfactual return in the absence of a major release.

A sector's control is the mean return of the tickers outside it, including unmapped ones, that do
not react to releases. Sector returns are regressed on the control over a pre-release estimation
window. Applying that fit to the control returns from day 0 onward gives the counterfactual.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    product,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    row_number,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from reelmarket.operators.joins import join_calendar
from reelmarket.operators.timeseries import date_ordered_window
from reelmarket.plans.releases import (
    EVENT_WINDOW,
    SECTOR,
    expand_by_release_date,
    summarize_symbol_excess_returns,
)
from reelmarket.plans.staging import deduplicate_sector_map
from reelmarket.scratch import materialize

ESTIMATION_DAYS = 120
MIN_ESTIMATION_DAYS = 30

# A ticker reacts to releases if its mean excess return is over this many standard errors from zero.
REACTION_THRESHOLD = 2.5

STATUS_ESTIMATED = "estimated"

_EVENT_COLUMNS = ("row_id", "title", SECTOR, "trade_date", "control_symbols")


def estimate_release_effects(
    major_releases: DataFrame,
    returns: DataFrame,
    sector_map: DataFrame,
    window_days: int = EVENT_WINDOW,
) -> DataFrame:
    """Return the actual and counterfactual returns for each major release and sector.

    Both are compounded over ``window_days`` days from day 0, and ``effect`` is their difference.
    Its standard error is based on the pre-release residuals. Every pair with a day 0 gets a row;
    if its metrics are null, ``status`` gives the reason.
    """
    sector_days = _compute_sector_and_control_returns(
        returns, _find_reacting_symbols(major_releases, returns), sector_map
    )
    sector_days = sector_days.withColumn(
        "day_no", row_number().over(date_ordered_window(SECTOR))
    )
    offsets = sequence(lit(-ESTIMATION_DAYS), lit(window_days - 1))
    event_days = (
        expand_by_release_date(sector_days)
        .join(major_releases, "release_date")
        .select(*_EVENT_COLUMNS, "day_no", explode(offsets).alias("offset"))
        .withColumn("day_no", col("day_no") + col("offset"))
    )
    paired_returns = sector_days.select(
        SECTOR, "day_no", "sector_return", "control_return"
    )
    is_pre_release = col("offset") < 0
    pre_release_return = when(is_pre_release, col("sector_return"))
    control_return = col("control_return")
    events = (
        event_days.join(paired_returns, [SECTOR, "day_no"])
        .groupBy(*_EVENT_COLUMNS)
        .agg(
            regr_count(pre_release_return, control_return).alias("estimation_days"),
            regr_intercept(pre_release_return, control_return).alias("alpha"),
            regr_slope(pre_release_return, control_return).alias("beta"),
            regr_syy(pre_release_return, control_return).alias("variation"),
            regr_sxy(pre_release_return, control_return).alias("covariation"),
            product(when(~is_pre_release, 1 + col("sector_return"))).alias("growth"),
            collect_list(when(~is_pre_release, control_return)).alias("controls"),
        )
    )

    alpha, beta = col("alpha"), col("beta")
    status = (
        when(col("estimation_days") < MIN_ESTIMATION_DAYS, "too little history")
        .when(size("controls") < window_days, "unfinished span")
        .when(beta.isNull(), "constant control")
        .otherwise(STATUS_ESTIMATED)
    )
    expected_growth = aggregate(
        "controls", lit(1.0), lambda acc, x: acc * (1 + alpha + beta * x)
    )
    residual_sum_squares = greatest(
        col("variation") - beta * col("covariation"), lit(0.0)
    )
    metrics = {
        "beta": beta,
        "actual_return": col("growth") - 1,
        "counterfactual_return": expected_growth - 1,
        "effect": col("growth") - expected_growth,
        "standard_error": sqrt(
            try_divide(window_days * residual_sum_squares, col("estimation_days") - 2)
        ),
    }
    estimates = [
        when(status == STATUS_ESTIMATED, value).alias(name)
        for name, value in metrics.items()
    ]
    return events.select(*_EVENT_COLUMNS, status.alias("status"), *estimates)


def _find_reacting_symbols(major_releases: DataFrame, returns: DataFrame) -> DataFrame:
    standard_error = col("excess_stddev") / sqrt("event_days")
    excess_return_stats = summarize_symbol_excess_returns(major_releases, returns)
    reacting_symbols = excess_return_stats.filter(
        F.abs("mean_excess") > REACTION_THRESHOLD * standard_error
    )
    return reacting_symbols.select("symbol", lit(True).alias("reacts"))


def _compute_sector_and_control_returns(
    returns: DataFrame, reacting_symbols: DataFrame, sector_map: DataFrame
) -> DataFrame:
    """Compute the sector return and control return for each sector and trading day.

    Controls are derived by subtracting the sector's contribution from the daily totals, which
    avoids joining each ticker to every sector it serves as a control for.
    """
    daily_return = col("daily_return")
    control_return = when(isnull("reacts"), daily_return)
    sector_stats = materialize(
        returns.join(reacting_symbols, "symbol", "left")
        .join(deduplicate_sector_map(sector_map), "symbol", "left")
        .groupBy(SECTOR, "trade_date")
        .agg(
            avg(daily_return).alias("sector_return"),
            coalesce(F.sum(control_return), lit(0.0)).alias("own_sum"),
            count(control_return).alias("own_count"),
        )
    )
    daily_totals = sector_stats.groupBy("trade_date").agg(
        F.sum("own_sum").alias("day_sum"), F.sum("own_count").alias("day_count")
    )
    control_count = col("day_count") - col("own_count")
    return join_calendar(sector_stats.dropna(subset=SECTOR), daily_totals).select(
        SECTOR,
        "trade_date",
        "sector_return",
        control_count.alias("control_symbols"),
        try_divide(col("day_sum") - col("own_sum"), control_count).alias(
            "control_return"
        ),
    )
