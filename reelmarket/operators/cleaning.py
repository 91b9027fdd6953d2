"""Row filters and column transformations shared by all raw tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmarket.functions.dates import has_iso_date_shape
from reelmarket.functions.numbers import finite


def filter_valid_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Keep rows where ``date_col`` is a valid YYYY-MM-DD string, and cast it to a date."""
    return (
        df.filter(has_iso_date_shape(date_col))
        .withColumn(date_col, col(date_col).try_cast("date"))
        .filter(col(date_col).isNotNull())
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, data_type in df.dtypes if data_type == "double"}
    )


def add_column_if_absent(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a null column of the given type unless the column already exists."""
    if name in df.columns:
        return df
    return df.withColumn(name, lit(None).cast(data_type))


def select_with_prefix(
    df: DataFrame, fixed_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Select ``fixed_cols`` followed by all columns whose names start with ``prefix``."""
    return df.select(
        *fixed_cols, *(name for name in df.columns if name.startswith(prefix))
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
