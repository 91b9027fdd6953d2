"""Aggregates that return null for undefined statistics instead of errors or numerical noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    exp,
    sqrt,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from reelmarket.functions.columns import ColumnOrName

# A series whose range is within this floating-point tolerance is treated as constant.
NOISE_TOLERANCE = 1e-13

MIN_CORRELATION_PAIRS = 3


def is_non_constant(value: ColumnOrName) -> Column:
    """Check whether the group's values vary by more than ``NOISE_TOLERANCE``."""
    return F.max(value) - F.min(value) > NOISE_TOLERANCE


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of non-null pairs; null if too few or a column is constant."""
    is_defined = (
        (count(x) >= MIN_CORRELATION_PAIRS) & is_non_constant(x) & is_non_constant(y)
    )
    return when(is_defined, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def welch_t(sample_a: ColumnOrName, sample_b: ColumnOrName) -> Column:
    """Return Welch's t statistic for the non-null values of two columns.

    The result is null if either sample has fewer than two values or both samples are constant.
    """
    squared_std_error = try_divide(var_samp(sample_a), count(sample_a)) + try_divide(
        var_samp(sample_b), count(sample_b)
    )
    t_statistic = try_divide(avg(sample_a) - avg(sample_b), sqrt(squared_std_error))
    return when(is_non_constant(sample_a) | is_non_constant(sample_b), t_statistic)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
