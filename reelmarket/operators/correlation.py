"""Correlate two sets of daily time series using block matrix multiplication.

Joining the sets on the date would produce a row per pair of series per day, so the series are
hash-partitioned into tiles instead. Each task multiplies one left tile by one right tile and emits
only the final result for each pair, so its memory is bounded by tile size times number of dates.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    unix_date,
)

from reelmarket.functions.statistics import MIN_CORRELATION_PAIRS, NOISE_TOLERANCE
from reelmarket.operators.cleaning import stack
from reelmarket.operators.timeseries import pack_series
from reelmarket.scratch import materialize_and_measure

SERIES_PER_TILE = 64

_RESULT_SCHEMA = (
    "left_name string, right_name string, shared_days bigint, correlation double"
)
_TILE_KEYS = ("left_tile", "right_tile")


def correlate_series(
    left: DataFrame,
    right: DataFrame | None = None,
    series_per_tile: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return the Pearson correlation of each left and right series over their overlapping dates.

    Each input has three columns: series name, ``trade_date`` and value. If ``right`` is omitted,
    the left series are correlated with each other and each pair appears once, with
    ``left_name < right_name``. Pairs with no overlap are omitted. The correlation is null if fewer
    than three dates overlap or if either series is constant over them.
    """
    inputs = [left] if right is None else [left, right]
    is_left = col("side") == 0
    is_right = col("side") == len(inputs) - 1
    series_df, series_counts = materialize_and_measure(
        stack(_pack_side(df, side) for side, df in enumerate(inputs)),
        array(count_if(is_left), count_if(is_right)),
    )
    num_left_tiles, num_right_tiles = (
        max(1, math.ceil(count / series_per_tile)) for count in series_counts
    )

    left_tiles = _assign_tiles(
        series_df.where(is_left),
        _hash_to_tile(num_left_tiles),
        _explode_tile_ids(num_right_tiles),
    )
    right_tiles = _assign_tiles(
        series_df.where(is_right),
        _explode_tile_ids(num_left_tiles),
        _hash_to_tile(num_right_tiles),
    )
    tile_pairs = left_tiles.groupBy(*_TILE_KEYS).cogroup(
        right_tiles.groupBy(*_TILE_KEYS)
    )
    correlations = tile_pairs.applyInPandas(_correlate_tiles, _RESULT_SCHEMA)
    return (
        correlations.where(col("left_name") < col("right_name"))
        if right is None
        else correlations
    )


def _pack_side(df: DataFrame, side: int) -> DataFrame:
    daily_df = df.toDF("name", "trade_date", "value").withColumn(
        "day", unix_date("trade_date")
    )
    series_df = pack_series(daily_df, "name", "day", "value")
    return series_df.withColumn("side", lit(side))


def _hash_to_tile(num_tiles: int) -> Column:
    return pmod(F.hash("name"), lit(num_tiles))


def _explode_tile_ids(num_tiles: int) -> Column:
    return explode(sequence(lit(0), lit(num_tiles - 1)))


def _assign_tiles(
    series_df: DataFrame, left_tile: Column, right_tile: Column
) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both sides come from one DataFrame.
    columns = [col(name).alias(name) for name in series_df.columns]
    return series_df.select(
        *columns, left_tile.alias("left_tile"), right_tile.alias("right_tile")
    )


def _correlate_tiles(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    if left.empty or right.empty:
        return pd.DataFrame()
    calendar = np.unique(np.concatenate([*left["day"], *right["day"]]))
    x, mask_x = _build_series_matrix(left, calendar)
    y, mask_y = _build_series_matrix(right, calendar)

    overlap_counts = mask_x @ mask_y.T
    left_idx, right_idx = np.nonzero(overlap_counts)
    shared_days = overlap_counts[left_idx, right_idx]

    def mean_over_overlap(
        left_matrix: np.ndarray, right_matrix: np.ndarray
    ) -> np.ndarray:
        return (left_matrix @ right_matrix.T)[left_idx, right_idx] / shared_days

    mean_x = mean_over_overlap(x, mask_y)
    mean_y = mean_over_overlap(mask_x, y)
    stddev_x = _stddev_from_moments(mean_x, mean_over_overlap(x * x, mask_y))
    stddev_y = _stddev_from_moments(mean_y, mean_over_overlap(mask_x, y * y))
    correlation = (mean_over_overlap(x, y) - mean_x * mean_y) / (stddev_x * stddev_y)
    return pd.DataFrame(
        {
            "left_name": left["name"].to_numpy()[left_idx],
            "right_name": right["name"].to_numpy()[right_idx],
            "shared_days": shared_days.astype("int64"),
            "correlation": np.where(
                shared_days >= MIN_CORRELATION_PAIRS, correlation.clip(-1, 1), np.nan
            ),
        }
    )


def _build_series_matrix(
    tile: pd.DataFrame, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-day value matrix and a mask of the observed entries.

    Each series is centred on its median, which keeps sums of squares numerically stable even
    when a bad tick falls on a day that is missing from the other series.
    """
    values = np.zeros((len(tile), len(calendar)))
    mask = np.zeros_like(values)
    for row_idx, (days, series) in enumerate(zip(tile["day"], tile["value"])):
        col_idx = np.searchsorted(calendar, days)
        values[row_idx, col_idx] = series - np.median(series)
        mask[row_idx, col_idx] = 1
    return values, mask


def _stddev_from_moments(mean: np.ndarray, mean_square: np.ndarray) -> np.ndarray:
    """Return the standard deviation, or NaN where the variance is within rounding error of zero."""
    variance = mean_square - mean * mean
    return np.sqrt(
        np.where(
            variance > NOISE_TOLERANCE * mean_square + NOISE_TOLERANCE**2,
            variance,
            np.nan,
        )
    )
