"""Data quality and audit jobs for the raw tables and the warehouse."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from reelmarket.jobs.inputs import Inputs
from reelmarket.plans import movies, quality, sectors, staging, star
from reelmarket.scratch import materialize
from reelmarket.warehouse import audit, build, dashboard
from reelmarket.warehouse.store import Warehouse

# Tables the audit expects. No job builds ``fact_table``, so it is reported as missing.
AUDITED_TABLES = (*build.ALL_TABLES, "fact_table")

DATE_COLUMNS = {
    "movie_rows": "release_date",
    "movie_updates": "release_date",
    "price_rows": "trade_date",
    "price_updates": "trade_date",
}
PROFILED_TABLES = ("price_rows", "movie_rows", "symbol_meta")


def table_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the existence and size of each warehouse table, and write a preview of each."""
    return audit.audit_tables(
        _build_warehouse(spark, data_dir, warehouse_dir), AUDITED_TABLES
    )


def column_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Describe every warehouse column and report missing columns that the dashboard requires."""
    return audit.audit_columns(
        _build_warehouse(spark, data_dir, warehouse_dir), dashboard.REQUIRED_COLUMNS
    )


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with orphaned foreign keys, which report joins would silently drop.

    Does not build a warehouse. Prices are scanned once and aggregated to counts by symbol and date.
    """
    inputs = Inputs(spark, data_dir)
    stocks = staging.stage_stocks(inputs.price_lines, inputs.sector_map)
    daily_counts = materialize(
        stocks.groupBy("stock_id", "trade_date").agg(count("*").alias(audit.COPIES))
    )
    listed_sectors = inputs.listed_sectors.withColumnRenamed("symbol", "stock_id")
    builders = inputs.star_builders() | {
        "movies": lambda: inputs.numbered_movies,
        "stocks": lambda: daily_counts,
        "fact_sector_performance": lambda: daily_counts.join(
            listed_sectors, "stock_id"
        ),
        "dim_time": lambda: star.dim_time(inputs.movies, daily_counts),
    }
    return audit.check_foreign_keys(
        cache(lambda name: builders[name]()), audit.STAR_FOREIGN_KEYS
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_if_empty(warehouse, Inputs(spark, data_dir).raw_data)
    return warehouse


def quarantine_price_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid price rows separately; return the invalid rows with reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    validated = quality.validate_prices(inputs.price_lines, inputs.directory)
    status = when(col("reasons") == "", "accepted").otherwise("quarantined")
    warehouse.replace("validated_prices", validated, status)
    quarantined = warehouse.read("validated_prices", ["quarantined"])
    warehouse.replace("broken_price_rules", quality.count_rule_violations(quarantined))
    return quarantined.select("line_id", "symbol", "trade_date", "reasons")


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (symbol, date) keys loaded more than once and report whether the close changed."""
    return quality.find_price_revisions(Inputs(spark, data_dir).price_lines)


def duplicate_movie_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalogue records that would double-count a release."""
    return movies.find_duplicate_releases(Inputs(spark, data_dir).movies)


def allow_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's coverage in the sector map, watch list, directory and prices."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_symbol_coverage(
        inputs.sector_map, inputs.watch_list, inputs.directory, inputs.price_lines
    )


def source_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and the missing and malformed values of each source's date column."""
    inputs = Inputs(spark, data_dir)
    return quality.profile_date_ranges(
        {
            name: inputs.table(name).select(column)
            for name, column in DATE_COLUMNS.items()
        }
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value count and approximate distinct count of every raw column."""
    inputs = Inputs(spark, data_dir)
    return quality.profile_columns(
        {name: inputs.table(name) for name in PROFILED_TABLES}
    )


def sample_prices_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 100 price rows per sector."""
    inputs = Inputs(spark, data_dir)
    return quality.sample_per_sector(inputs.price_lines, inputs.sector_map)


def sector_level_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much late-arriving prices changed each sector's mean close after end of day."""
    inputs = Inputs(spark, data_dir)
    return sectors.find_level_restatements(inputs.prices, inputs.listed_sectors)
