"""Models of how movie releases affect sector returns."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if, lag, lit

from reelmarket.functions.genres import MAIN_GENRES, slugify
from reelmarket.functions.statistics import logistic
from reelmarket.models.logistic import fit_logistic, log_odds
from reelmarket.operators.timeseries import date_ordered_window
from reelmarket.plans.releases import (
    SECTOR,
    log_total_popularity,
    with_popularity_measures,
    with_release_count,
)
from reelmarket.scratch import materialize_and_measure

MIN_RELEASES_TO_RESAMPLE = 10
RESAMPLES = 40_000
_RESAMPLE_BATCH_SIZE = 2_000

# A return must exceed floating-point error to count as positive.
MIN_POSITIVE_RETURN = 1e-9

_SLOPE_COLUMNS = {f"slope_{slugify(genre)}": genre for genre in MAIN_GENRES}


def fit_genre_regression(movies: DataFrame, sector_returns: DataFrame) -> DataFrame:
    """Regress each sector's percent return on the daily log total popularity of each main genre.

    Uses ridge regression with an L2 penalty of 1 on the slopes and none on the intercept. Movies
    and prices are aggregated to one row per sector and day, and sectors are fitted in parallel.
    """
    features = {
        name: log_total_popularity(array_contains("genres", genre))
        for name, genre in _SLOPE_COLUMNS.items()
    }
    model_fields_ddl = ", ".join(
        f"{name} double" for name in ("intercept", *_SLOPE_COLUMNS, "rmse")
    )
    training_df = with_popularity_measures(sector_returns, movies, **features).select(
        SECTOR, "sector_return", *_SLOPE_COLUMNS
    )
    return training_df.groupBy(SECTOR).applyInPandas(
        _fit_ridge, f"{SECTOR} string, day_count bigint, {model_fields_ddl}"
    )


def _fit_ridge(sector: tuple[str], days: pd.DataFrame) -> pd.DataFrame:
    features = days[list(_SLOPE_COLUMNS)].to_numpy()
    target = 100 * days["sector_return"].to_numpy()
    centred = features - features.mean(axis=0)
    regularized_gram = centred.T @ centred + np.eye(len(_SLOPE_COLUMNS))
    slopes = np.linalg.solve(regularized_gram, centred.T @ (target - target.mean()))
    intercept = target.mean() - features.mean(axis=0) @ slopes
    rmse = np.sqrt(np.mean((target - intercept - features @ slopes) ** 2))
    return pd.DataFrame([(*sector, len(days), intercept, *slopes, rmse)])


def bootstrap_release_effect(
    major_releases: DataFrame, sector_returns: DataFrame, num_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute a 95% percentile-bootstrap confidence interval for each sector's mean day 0 return.

    A sector has at most one major release a month, so it is resampled in a single task, with a
    seed derived only from its name. One bad tick makes the bootstrap distribution multimodal, so
    many resamples are needed for the bounds to converge on the correct mode.
    """
    release_days = with_release_count(sector_returns, major_releases).where(
        col("releases") > 0
    )

    def bootstrap_group(sector: tuple[str], days: pd.DataFrame) -> pd.DataFrame:
        return _bootstrap_sector(sector, days, num_resamples)

    return release_days.groupBy(SECTOR).applyInPandas(
        bootstrap_group,
        f"{SECTOR} string, release_count bigint, mean_return double, "
        "lower_bound double, upper_bound double",
    )


def _bootstrap_sector(
    sector: tuple[str], days: pd.DataFrame, num_resamples: int
) -> pd.DataFrame:
    days = days.sort_values("trade_date")
    returns = np.repeat(days["sector_return"].to_numpy(), days["releases"])
    if len(returns) < MIN_RELEASES_TO_RESAMPLE:
        return pd.DataFrame()
    rng = np.random.default_rng(zlib.crc32(sector[0].encode()))
    means = [
        rng.choice(returns, (_RESAMPLE_BATCH_SIZE, len(returns))).mean(axis=1)
        for _ in range(0, num_resamples, _RESAMPLE_BATCH_SIZE)
    ]
    bounds = np.percentile(np.concatenate(means), [2.5, 97.5])
    return pd.DataFrame([(*sector, len(returns), returns.mean(), *bounds)])


def predict_sector_direction(movies: DataFrame, sector_returns: DataFrame) -> DataFrame:
    """Predict whether sector returns are positive in the latest year, training on earlier years.

    A single logistic regression is fitted across all sectors. Its features are the sector's
    previous percent return and the day's ``buzz``, and it minimizes the total log loss plus an L2
    penalty of half the sum of squared slopes. The probability is null unless the training data
    contains both classes.
    """
    previous_return_pct = 100 * lag("sector_return").over(date_ordered_window(SECTOR))
    features_df = with_popularity_measures(sector_returns, movies).select(
        SECTOR,
        "trade_date",
        (col("sector_return") > MIN_POSITIVE_RETURN).alias("went_up"),
        previous_return_pct.alias("previous"),
        "buzz",
    )
    year = F.year("trade_date")
    examples_df, latest_year = materialize_and_measure(
        features_df.dropna(subset="previous"), F.max(year)
    )

    training_df = examples_df.where(year < latest_year)
    row_count, positive_count = training_df.agg(count("*"), count_if("went_up")).first()
    probability = lit(None).cast("double")
    if 0 < positive_count < row_count:
        feature_cols = ["previous", "buzz"]
        probability = logistic(
            log_odds(fit_logistic(training_df, feature_cols, "went_up"), feature_cols)
        )
    holdout_df = examples_df.where(year == latest_year)
    return holdout_df.select(
        SECTOR, "trade_date", "went_up", probability.alias("up_probability")
    )
