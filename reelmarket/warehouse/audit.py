"""Profiling and data quality checks for warehouse tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from reelmarket.functions.columns import array_literal
from reelmarket.operators.cleaning import stack
from reelmarket.warehouse.store import Measures, Warehouse

PREVIEW_ROWS = 10

# In a pre-aggregated table, this column holds the number of source rows each row represents.
COPIES = "copies"

_DATE_COLUMNS = ("release_date", "trade_date", "date")
_COLUMN_METADATA_SCHEMA = "table_name string, column_name string, present boolean, position int, data_type string"


class ForeignKey(NamedTuple):
    """A column whose values should all exist in the referenced column of another table."""

    table: str
    column: str
    partner_table: str
    partner_column: str


STAR_FOREIGN_KEYS = {
    "movie_in_dimension": ForeignKey("movies", "movie_id", "dim_movie", "movie_id"),
    "release_in_calendar": ForeignKey("dim_movie", "release_date", "dim_time", "date"),
    "release_has_prices": ForeignKey(
        "dim_movie", "release_date", "fact_sector_performance", "trade_date"
    ),
    "price_in_calendar": ForeignKey("stocks", "trade_date", "dim_time", "date"),
    "price_has_company": ForeignKey(
        "stocks", "stock_id", "dim_company_sector", "symbol"
    ),
    "company_has_prices": ForeignKey(
        "dim_company_sector", "symbol", "stocks", "stock_id"
    ),
}


def summarize_tables(
    warehouse: Warehouse,
    table_names: Iterable[str],
    build_metrics: Measures = lambda name, df: (),
) -> DataFrame:
    """Return one row per table with its name, ``total_rows`` and the requested metrics."""

    def summarize_table(name: str) -> DataFrame:
        return warehouse.measure(name, build_metrics).select(
            lit(name).alias("table_name"), "*"
        )

    return stack(map(summarize_table, table_names))


def first_existing_column(
    df: DataFrame, candidates: Iterable[str | None], data_type: str
) -> Column:
    """Return the first candidate column found in ``df``, or null, cast to ``data_type``."""
    existing_columns = (col(name) for name in candidates if name in df.columns)
    return next(existing_columns, lit(None)).cast(data_type)


def profile_tables(
    warehouse: Warehouse, checksum_columns: Mapping[str, str | None]
) -> DataFrame:
    """Return the row count, date range and checksum column total of each given table."""

    def build_metrics(name: str, df: DataFrame) -> list[Column]:
        date_col = first_existing_column(df, _DATE_COLUMNS, "date")
        checksum_col = first_existing_column(df, [checksum_columns[name]], "double")
        return [
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.sum(checksum_col).alias("check_sum"),
        ]

    return summarize_tables(warehouse, checksum_columns, build_metrics)


def audit_tables(
    warehouse: Warehouse, table_names: Sequence[str], preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Report whether each table exists, along with its row and column counts.

    Also writes sample rows from each table, as JSON, to ``previews`` in the ``audit`` area.
    """
    existing_tables = [name for name in table_names if warehouse.exists(name)]
    empty_df = warehouse.spark.range(0)
    sample_dfs = [empty_df.select(lit("").alias("table_name"), lit("").alias("row"))]
    for name in existing_tables:
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("row")
        sample_df = warehouse.read(name).limit(preview_rows)
        sample_dfs.append(sample_df.select(lit(name).alias("table_name"), row_json))
    previews_df = warehouse.area("audit").replace("previews", stack(sample_dfs))

    def count_columns(name: str, df: DataFrame) -> list[Column]:
        return [lit(len(df.columns)).alias("column_count")]

    requested_df = warehouse.spark.range(1).select(
        explode(lit(list(table_names))).alias("table_name"),
        lit(None).cast("long").alias("total_rows"),
        lit(None).cast("int").alias("column_count"),
    )
    summary_dfs = (
        [summarize_tables(warehouse, existing_tables, count_columns)]
        if existing_tables
        else []
    )
    table_exists = count("total_rows") > 0
    return (
        stack([requested_df, previews_df, *summary_dfs])
        .groupBy("table_name")
        .agg(
            table_exists.alias("table_exists"),
            F.max("total_rows").alias("total_rows"),
            F.max("column_count").alias("column_count"),
            when(table_exists, count("row").cast("int")).alias("preview_rows"),
        )
    )


def audit_columns(
    warehouse: Warehouse, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report every column's position, type and null count, and flag missing required columns."""
    schema = StructType.fromDDL(_COLUMN_METADATA_SCHEMA)
    make_row = Row(*schema.names)

    def profile_columns(name: str) -> DataFrame:
        df = warehouse.read(name)
        metadata_rows = [
            make_row(name, column, True, position, data_type)
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        missing_columns = (
            column
            for column in required_columns.get(name, ())
            if column not in df.columns
        )
        metadata_rows += [
            make_row(name, column, False, None, None) for column in missing_columns
        ]
        counts_df = df.agg(
            count("*").alias("rows"), array(*map(count, df.columns)).alias("filled")
        )
        null_count = col("rows") - try_element_at("filled", "position")
        profile_df = counts_df.select("*", inline(array_literal(metadata_rows, schema)))
        return profile_df.select(*schema.names, null_count.alias("null_count"))

    return stack(map(profile_columns, warehouse.tables()))


def check_foreign_keys(
    read_table: Callable[[str], DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Count the rows that violate each foreign key. Null keys count as violations.

    ``read_table`` returns a table by name, like ``Warehouse.read``. Rows are pre-aggregated by
    key, so hot keys cannot skew the join.
    """

    def count_violations(check_name: str, foreign_key: ForeignKey) -> DataFrame:
        df = read_table(foreign_key.table)
        row_count = F.sum(COPIES) if COPIES in df.columns else count("*")
        key_counts_df = df.groupBy(col(foreign_key.column).alias("value")).agg(
            row_count.alias("count")
        )
        parent_keys_df = (
            read_table(foreign_key.partner_table)
            .select(foreign_key.partner_column)
            .toDF("partner")
        )
        joined_df = key_counts_df.join(
            parent_keys_df.distinct(), col("value") == col("partner"), "left"
        )
        unmatched_count = when(isnull("partner"), col("count"))
        return joined_df.agg(
            lit(check_name).alias("check_name"),
            coalesce(F.sum("count"), lit(0)).alias("rows_checked"),
            coalesce(F.sum(unmatched_count), lit(0)).alias("rows_failed"),
        )

    return stack(
        count_violations(check_name, foreign_key)
        for check_name, foreign_key in foreign_keys.items()
    )
