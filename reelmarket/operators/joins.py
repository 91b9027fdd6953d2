"""Joins that broadcast after a size check and otherwise salt hot keys."""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from reelmarket.functions.columns import array_literal
from reelmarket.scratch import materialize, materialize_and_measure
from reelmarket.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys.
KEY_SAMPLE_FRACTION = 0.01

# Salts are hash-partitioned, so many are needed per task to balance the load.
SALTS_PER_TASK = 16

# Maximum number of items inlined into a query plan as an array literal.
MAX_INLINE_ITEMS = 2_000

_FILTERING_JOINS = ("left_semi", "left_anti")
_SALT_COLUMN = "_salt"
_BLOCK_COLUMN = "_block"
_BYTE_UNITS = "bkmgtp"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, else a conservative estimate."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.match(r"\s*(-?\d+)(\w?)", setting.lower()).groups()
    threshold_bytes = int(amount) * 1024 ** _BYTE_UNITS.index(unit)
    return estimate_size_bytes(df) <= threshold_bytes


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    A lookup within the broadcast threshold is broadcast to avoid shuffling ``df``; otherwise
    the join is salted. Spark estimates an aggregate to be as large as its input, so materialize a
    small aggregate of a large table first. ``how`` is ``inner``, ``left``, ``left_semi`` or
    ``left_anti``.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"A lookup cannot be the preserved side of a join: {how}")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    if how in _FILTERING_JOINS:
        lookup_df = lookup_df.select(join_key).distinct()
    return salted_join(df, lookup_df, join_key, how)


def join_calendar(df: DataFrame, daily_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join a summary with one row per ``trade_date``, materializing it to get an accurate size.

    If ``daily_df`` is an aggregate of ``df`` itself, prefer a plain join: both sides then reuse
    the same shuffles, and adaptive query execution measures the size at runtime.
    """
    return lookup_join(df, materialize(daily_df), "trade_date", how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    Only lookup rows for hot keys are replicated. The salt is derived from a row's values and input
    partition, so exact duplicates are spread out too. It does not depend on row order, so a
    retried task assigns the same salts as the failed attempt.
    """
    hot_keys = broadcast(_find_hot_keys(df, join_key))
    num_salts = coalesce("_salts", lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            hot_keys, col(join_key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined_df.select(*input_df.columns, salt.alias(_SALT_COLUMN))

    hashable_cols = [field.name for field in df.schema if _is_hashable(field.dataType)]
    # Add the partition ID instead of hashing it to salt duplicates round-robin across partitions.
    raw_salt = pmod(xxhash64(*hashable_cols), num_salts) + spark_partition_id()
    salted_df = with_salt(df, pmod(raw_salt, num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [join_key, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash the type. Maps and variants are unhashable at any depth."""
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _find_hot_keys(df: DataFrame, join_key: str) -> DataFrame:
    """Allocate a fixed salt budget by sampled key frequency and return keys with multiple salts.

    The allocations cannot exceed the budget, so it also bounds the number of rows returned.
    """
    salt_budget = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    sampled_keys = df.select(col(join_key).alias("_hot_key")).sample(
        fraction=KEY_SAMPLE_FRACTION, seed=0
    )
    key_counts = sampled_keys.groupBy("_hot_key").count()
    key_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts = key_counts.select(
        "_hot_key", floor(key_fraction * salt_budget).alias("_salts")
    )
    return materialize(salt_counts.filter(col("_salts") > 1))


def cross_join_items(
    df: DataFrame, items: DataFrame, max_inline: int = MAX_INLINE_ITEMS
) -> DataFrame:
    """Cross join ``df`` with ``items``.

    Up to ``max_inline`` items are exploded from an array literal, with no join or shuffle. Larger
    inputs are hashed into blocks of about that size; each row is then replicated once per block
    and matched to its items with a salted join.
    """
    head_rows = items.limit(max_inline + 1).collect()
    if len(head_rows) <= max_inline:
        return df.select("*", inline(array_literal(head_rows, items.schema)))

    items, item_count = materialize_and_measure(items, count("*"))
    num_blocks = math.ceil(item_count / max_inline)
    item_blocks = items.withColumn(
        _BLOCK_COLUMN, pmod(F.hash(*items.columns), lit(num_blocks))
    )
    replicated_df = df.withColumn(
        _BLOCK_COLUMN, explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return salted_join(replicated_df, item_blocks, _BLOCK_COLUMN).drop(_BLOCK_COLUMN)
