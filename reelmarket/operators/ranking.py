"""Deduplication and top-N selection per group. Both reduce each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from reelmarket.functions.columns import ColumnOrName


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols``, including nulls, from each key's row with the highest ``version_col``.

    Rows with the same key and version must be exact duplicates. Using an aggregate instead of a
    window means each task shuffles one row per key, regardless of the number of duplicates.
    """
    return df.groupBy(*key_cols).agg(
        *(max_by(name, version_col).alias(name) for name in value_cols)
    )


def get_top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[ColumnOrName],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return each group's first ``limit`` rows, with their 1-based row number in column ``name``.

    Spark applies the per-group limit within each partition before the shuffle, for limits up
    to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn(name, row_number).filter(col(name) <= limit)
