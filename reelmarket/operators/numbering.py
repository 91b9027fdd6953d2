"""Assign consecutive IDs in sort order without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    get,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StructType

from reelmarket.functions.columns import array_literal
from reelmarket.operators.joins import MAX_INLINE_ITEMS, lookup_join
from reelmarket.scratch import materialize_and_measure
from reelmarket.session import get_shuffle_partitions

# Sampling this many keys per range keeps range sizes within about 10% of each other.
SAMPLES_PER_RANGE = 200
MAX_SAMPLES = 1_000_000
MIN_RANGE_ROWS = 1_000

_RANGE_COLUMN = "_range"


def number_rows(
    df: DataFrame, order_cols: Sequence[str], name: str, row_count: int | None = None
) -> DataFrame:
    """Add a 1-based row number, ascending by ``order_cols``, which must form a unique key.

    Rows are range-partitioned on sampled keys, with one similarly sized range per task. Each range
    is numbered with a window and offset by the row count of the preceding ranges. Computing the
    bounds and sizes scans only the key columns, and the full rows are shuffled once. Passing
    ``row_count`` saves one scan. Materialize ``df`` first if it is expensive to compute.
    """
    keys_df = df.select(*order_cols)
    bounds = _sample_range_bounds(
        keys_df, keys_df.count() if row_count is None else row_count
    )
    ranged_df = df.withColumn(
        _RANGE_COLUMN, _search_sorted(struct(*order_cols), bounds, keys_df.schema)
    )

    range_sizes = (
        dict(ranged_df.groupBy(_RANGE_COLUMN).count().collect()) if bounds else {}
    )
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(len(bounds))), initial=0
        )
    )
    range_offset = get(array_literal(offsets, LongType()), _RANGE_COLUMN)
    local_row_number = row_number().over(
        Window.partitionBy(_RANGE_COLUMN).orderBy(*order_cols)
    )
    partitioned_df = ranged_df.repartitionById(len(offsets), _RANGE_COLUMN)
    return partitioned_df.withColumn(name, range_offset + local_row_number).drop(
        _RANGE_COLUMN
    )


def with_dense_id(
    df: DataFrame, value_col: str, name: str, max_inline: int = MAX_INLINE_ITEMS
) -> DataFrame:
    """Add a 1-based dense rank of ``value_col``, ascending with nulls last.

    Up to ``max_inline`` distinct values are looked up in an array literal. Above that, they are
    numbered in a separate lookup table and joined back.
    """
    distinct_df = df.select(value_col).dropna().distinct()
    head_rows = distinct_df.orderBy(value_col).limit(max_inline + 1).collect()
    if len(head_rows) <= max_inline:
        distinct_count = len(head_rows)
        numbered_df = df.withColumn(
            name, _search_sorted(struct(value_col), head_rows, distinct_df.schema)
        )
    else:
        distinct_df, distinct_count = materialize_and_measure(distinct_df, count("*"))
        lookup_df = number_rows(distinct_df, [value_col], name, distinct_count)
        numbered_df = lookup_join(df, lookup_df, value_col, "left")
    dense_id = when(col(value_col).isNull(), distinct_count + 1).otherwise(col(name))
    return numbered_df.select(*df.columns, dense_id.cast("long").alias(name))


def _sample_range_bounds(keys_df: DataFrame, row_count: int) -> list[Row]:
    """Return evenly spaced keys from a sample. They affect partition balance, never the result."""
    num_ranges = min(
        get_shuffle_partitions(keys_df.sparkSession), row_count // MIN_RANGE_ROWS
    )
    if num_ranges <= 1:
        return []
    target_sample_size = min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLES // 2)
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    sampled_df = keys_df.sample(fraction=target_sample_size / row_count, seed=0)
    sorted_keys = (
        sampled_df.orderBy(*keys_df.columns).limit(2 * target_sample_size).collect()
    )
    return [
        sorted_keys[len(sorted_keys) * index // num_ranges]
        for index in range(1, num_ranges)
    ]


def _search_sorted(key: Column, sorted_keys: list[Row], schema: StructType) -> Column:
    """Count the ``sorted_keys`` less than or equal to ``key``, using binary search."""
    keys_array = array_literal(sorted_keys, schema)
    strides = [1 << bit for bit in reversed(range(len(sorted_keys).bit_length()))]

    def advance(position: Column, stride: Column) -> Column:
        next_position = position + stride
        return when(
            try_element_at(keys_array, next_position) <= key, next_position
        ).otherwise(position)

    return aggregate(array_literal(strides, IntegerType()), lit(0), advance)
