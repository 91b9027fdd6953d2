"""Window operations for daily time series.

Every input has at most one row per key and ``trade_date``. Window partition size is therefore
bounded by the number of dates, regardless of how many raw records a key had.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    lag,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from reelmarket.functions.columns import ColumnOrName, as_column

# Number of partial sums from the previous pass that each EWMA window pass combines.
_SUMS_PER_WINDOW = 11

_CALENDAR_DAYS = date.max.toordinal()


def date_ordered_window(key_col: str) -> WindowSpec:
    """Return a window partitioned by ``key_col`` and ordered by ``trade_date``."""
    return Window.partitionBy(key_col).orderBy("trade_date")


def cumulative_window(key_col: str) -> WindowSpec:
    """Return a date-ordered window from the start of the partition through the current row."""
    return date_ordered_window(key_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def aggregate_over_full_window(
    agg_expr: Column, key_col: str, start: int, end: int
) -> Column:
    """Aggregate over row offsets ``start`` to ``end``, or return null if the frame is incomplete."""
    window = date_ordered_window(key_col).rowsBetween(start, end)
    return when(count("*").over(window) == end - start + 1, agg_expr.over(window))


def with_lag_and_volatility(
    df: DataFrame, key_col: str, value_col: str, lag_col: str
) -> DataFrame:
    """Add the previous row's value and the cumulative ``volatility`` for each key.

    Volatility is the sample standard deviation of the first differences up to the current row.
    Both windows share one shuffle and sort.
    """
    lagged_df = df.withColumn(
        lag_col, lag(value_col).over(date_ordered_window(key_col))
    )
    difference = col(value_col) - col(lag_col)
    return lagged_df.withColumn(
        "volatility", stddev_samp(difference).over(cumulative_window(key_col))
    )


def with_ewma(
    df: DataFrame, key_col: str, value_col: ColumnOrName, decay: float, name: str
) -> DataFrame:
    """Add an exponentially weighted moving average (EWMA), initialized to the first value.

    The recurrence ``mean = decay * previous mean + (1 - decay) * value`` unrolls to a weighted sum
    of all rows so far, with weights shrinking by a factor of ``decay`` per row. Each window pass
    combines partial sums over adjacent spans into one over a longer span, until the span covers
    all possible dates or earlier weights underflow to zero in double precision.

    All windows use the ordering of ``date_ordered_window``, so they share one sort and buffer one
    key at a time. Any other ordering would need another sort, with its own copy of the task's rows.

    The result is null until the key's first non-null value. Later nulls are treated as zero.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    window = date_ordered_window(key_col)
    weight = when(row_number().over(window) == 1, 1.0).otherwise(1 - decay)
    has_seen_value = count(value_col).over(cumulative_window(key_col)) > 0
    partial_sums_df = df.withColumn(
        "_sum", when(has_seen_value, zeroifnull(as_column(value_col) * weight))
    )
    span = 1
    while span < _CALENDAR_DAYS and decay**span > 0:
        lagged_terms = (
            zeroifnull(lag("_sum", offset).over(window)) * decay**offset
            for offset in range(span, span * _SUMS_PER_WINDOW, span)
            if decay**offset > 0
        )
        partial_sums_df = partial_sums_df.withColumn(
            "_sum", sum(lagged_terms, col("_sum"))
        )
        span *= _SUMS_PER_WINDOW
    return partial_sums_df.select(*df.columns, col("_sum").alias(name))


def expand_for_asof_join(
    df: DataFrame, key_col: str, name: str, max_wait: int
) -> DataFrame:
    """Explode each row to every date for which it is the key's next row within ``max_wait`` days.

    This turns a forward as-of join into an equi-join on the new column ``name``, with at most
    one row per key and calendar day.
    """
    day_after_previous = date_add(
        lag("trade_date").over(date_ordered_window(key_col)), 1
    )
    start_date = greatest(day_after_previous, date_sub("trade_date", max_wait))
    return df.withColumn(name, start_date).withColumn(
        name, explode(sequence(name, "trade_date"))
    )


def pack_series(df: DataFrame, key_col: str, *value_cols: str) -> DataFrame:
    """Return one row per key, with each of ``value_cols`` collected into a date-ordered array."""
    series = sort_array(collect_list(struct("trade_date", *value_cols))).alias("series")
    return (
        df.groupBy(key_col)
        .agg(series)
        .select(key_col, *(f"series.{name}" for name in value_cols))
    )
