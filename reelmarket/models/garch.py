"""A per-ticker GARCH(1,1) model with a variance multiplier for major release days.

With ``e`` as the median-centred return, the daily variance is

    variance = h * (release_variance_ratio if the day is a day 0 else 1)
    h = omega + alpha * previous e**2 + beta * previous h

Volatility clustering is captured by ``h``, so the ratio measures only the additional effect of
releases. The fit maximizes the Gaussian quasi-likelihood (Bollerslev, 1986). The scale of ``h``
and the ratio have closed-form solutions, which leaves a two-dimensional grid search.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    col,
    pandas_udf,
    size,
    when,
)

from reelmarket.functions.statistics import NOISE_TOLERANCE
from reelmarket.operators.timeseries import pack_series
from reelmarket.plans.releases import with_release_count

MIN_RETURNS = 100
MIN_RELEASE_DAYS = 3
STATUS_FITTED = "fitted"

_RESULT_COLUMNS = ("omega", "alpha", "beta", "release_variance_ratio", "release_z")
_TICKER_BATCH_SIZE = 256
_MAX_PERSISTENCE = 0.999
_SEARCH_STEPS = 8
_STENCIL = np.array([(row, column) for row in range(-2, 3) for column in range(-2, 3)])


class _Panel(NamedTuple):
    """Day-by-ticker matrices. Padding is zero in both the ``ordinary`` and ``release`` masks."""

    squares: np.ndarray
    ordinary: np.ndarray
    release: np.ndarray


def fit_release_volatility(
    major_releases: DataFrame, returns: DataFrame, max_move: float = math.inf
) -> DataFrame:
    """Return one row per ticker with returns, holding its fit or a skip reason in ``status``.

    Returns are not clipped by default. To limit the impact of splits and bad ticks, ``max_move``
    clips them to that multiple of the ticker's mean absolute deviation, at the cost of also
    shrinking large release effects.

    ``release_z`` tests the ratio against 1, allowing for heavy tails. The recursion cannot be
    expressed with built-in functions, so each ticker's series, bounded by the trading calendar,
    is packed into one row and a pandas UDF fits the rows in batches.
    """
    daily_returns = with_release_count(returns, major_releases, "symbol")
    series = pack_series(
        daily_returns, "symbol", "daily_return", "releases"
    ).withColumns(
        {
            "return_count": size("daily_return").cast("long"),
            "release_days": size(array_remove("releases", 0)).cast("long"),
        }
    )
    status = (
        when(col("return_count") - col("release_days") < MIN_RETURNS, "too few returns")
        .when(col("release_days") < MIN_RELEASE_DAYS, "too few release days")
        .when(
            array_max("daily_return") - array_min("daily_return") <= NOISE_TOLERANCE,
            "constant",
        )
        .otherwise(STATUS_FITTED)
    )

    @pandas_udf(", ".join(f"{name} double" for name in _RESULT_COLUMNS))
    def fit_garch(
        return_series: pd.Series, release_counts: pd.Series, statuses: pd.Series
    ) -> pd.DataFrame:
        return _fit_tickers(
            return_series,
            release_counts,
            np.flatnonzero(statuses == STATUS_FITTED),
            max_move,
        )

    fitted = series.withColumns(
        {"status": status, "fit": fit_garch("daily_return", "releases", status)}
    )
    return fitted.select("symbol", "status", "return_count", "release_days", "fit.*")


def _fit_tickers(
    returns: pd.Series,
    release_counts: pd.Series,
    eligible_indices: np.ndarray,
    max_move: float,
) -> pd.DataFrame:
    """Fit the eligible tickers, batching series of similar length to minimize padding."""
    results = np.full((len(returns), len(_RESULT_COLUMNS)), np.nan)
    sorted_indices = eligible_indices[
        np.argsort([len(series) for series in returns.iloc[eligible_indices]])
    ]
    for start in range(0, len(sorted_indices), _TICKER_BATCH_SIZE):
        batch_indices = sorted_indices[start : start + _TICKER_BATCH_SIZE]
        results[batch_indices] = _fit_batch(
            returns.iloc[batch_indices], release_counts.iloc[batch_indices], max_move
        )
    return pd.DataFrame(results, columns=_RESULT_COLUMNS)


def _fit_batch(
    returns: pd.Series, release_counts: pd.Series, max_move: float
) -> np.ndarray:
    panel, variance = _build_panel(returns, release_counts, max_move)
    ticker_indices = np.arange(len(returns))

    best_points = np.full((len(returns), 2), 0.5)
    step_size = 0.2
    for _ in range(_SEARCH_STEPS):
        candidates = np.clip(best_points[:, None] + step_size * _STENCIL, 0, 1)
        losses = _loss(panel, *_to_garch_coefficients(candidates))
        best_points = candidates[ticker_indices, losses.argmin(axis=1)]
        step_size = step_size / 2

    alpha, beta = _to_garch_coefficients(best_points)
    standardized_squares = panel.squares / np.array(
        list(_iter_conditional_variances(panel.squares, alpha, beta))
    )
    baseline_scale = np.maximum(
        np.average(standardized_squares, axis=0, weights=panel.ordinary),
        NOISE_TOLERANCE,
    )
    variance_ratio = (
        np.average(standardized_squares, axis=0, weights=panel.release) / baseline_scale
    )
    dispersion = np.average(
        (standardized_squares / baseline_scale - 1) ** 2, axis=0, weights=panel.ordinary
    )
    standard_error = np.sqrt(
        dispersion * (1 / panel.release.sum(axis=0) + 1 / panel.ordinary.sum(axis=0))
    )
    # The cube root makes a small-sample mean of squares near-normal (Wilson and Hilferty, 1931).
    z = (
        3 * (np.cbrt(variance_ratio) - 1) / np.maximum(standard_error, NOISE_TOLERANCE)
        + standard_error / 3
    )
    return np.column_stack(
        [
            baseline_scale * variance * (1 - alpha - beta),
            baseline_scale * alpha,
            beta,
            variance_ratio,
            z,
        ]
    )


def _build_panel(
    returns: pd.Series, release_counts: pd.Series, max_move: float
) -> tuple[_Panel, np.ndarray]:
    """Return a panel of squared deviations scaled to unit mean per ticker, and the original means."""
    panel = _Panel(*np.zeros((3, max(map(len, returns)), len(returns))))
    variance = np.empty(len(returns))
    for ticker_index, (series, counts) in enumerate(zip(returns, release_counts)):
        abs_deviations = np.abs(series - np.median(series))
        squares = np.minimum(abs_deviations, max_move * abs_deviations.mean()) ** 2
        variance[ticker_index] = squares.mean()
        panel.squares[: len(series), ticker_index] = squares / variance[ticker_index]
        panel.ordinary[: len(series), ticker_index] = counts == 0
        panel.release[: len(series), ticker_index] = counts > 0
    return panel, variance


def _to_garch_coefficients(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map the unit square to stationary ``(alpha, beta)``, most densely near typical daily values."""
    persistence = _MAX_PERSISTENCE * (1 - (1 - point[..., 0]) ** 2)
    alpha = persistence * point[..., 1] ** 2
    return alpha, persistence - alpha


def _iter_conditional_variances(
    squares: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each day's conditional variance ``h``, relative to its long-run mean."""
    h, omega = np.ones_like(alpha), 1 - alpha - beta
    for square in squares:
        yield h
        h = omega + alpha * square + beta * h


def _loss(panel: _Panel, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Return -2 times the log-likelihood per ticker and candidate, with the scales profiled out."""
    squares, ordinary_mask, release_mask = (matrix[..., None] for matrix in panel)
    loss, ordinary_sum, release_sum = np.zeros((3, *alpha.shape))
    variances = _iter_conditional_variances(squares, alpha, beta)
    daily_terms = zip(
        variances,
        ordinary_mask + release_mask,
        squares * ordinary_mask,
        squares * release_mask,
    )
    for h, is_traded, ordinary_square, release_square in daily_terms:
        loss += is_traded * np.log(h)
        ordinary_sum += ordinary_square / h
        release_sum += release_square / h
    for total, count in (
        (ordinary_sum, ordinary_mask.sum(axis=0)),
        (release_sum, release_mask.sum(axis=0)),
    ):
        loss += count * np.log(np.maximum(total / count, NOISE_TOLERANCE))
    return loss
