"""Jobs that build, update and export a persisted warehouse."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelmarket.functions.dates import utc_day
from reelmarket.jobs.inputs import Inputs
from reelmarket.operators.cleaning import stack
from reelmarket.plans import staging
from reelmarket.warehouse import audit, build, daily_load, export, updates
from reelmarket.warehouse.formats import CSV
from reelmarket.warehouse.store import Warehouse


def warehouse_resume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse or resume an interrupted build; report the action taken per table."""
    warehouse = Warehouse(spark, warehouse_dir)
    actions = build.resume_build(warehouse, Inputs(spark, data_dir).raw_data)
    summary = audit.summarize_tables(
        warehouse, actions, lambda name, table: [lit(actions[name]).alias("action")]
    )
    return summary.select("table_name", "action", "total_rows")


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse, rebuild it with updates appended, and compare the star schema tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    checksum_columns = {
        "dim_movie": "movie_id",
        "dim_company_sector": "company_id",
        "fact_sector_performance": "average_close_price",
        "fact_movie_impact": "movie_id",
        "dim_time": "day",
    }
    raw_data = inputs.raw_data
    build.rebuild(warehouse, raw_data)
    profile_before = audit.profile_tables(warehouse, checksum_columns)

    updated_raw_data = replace(
        raw_data,
        catalogue=staging.append_catalogue_updates(
            raw_data.catalogue, inputs.table("movie_updates")
        ),
        price_lines=stack([raw_data.price_lines, inputs.table("price_updates")]),
    )
    build.rebuild(warehouse, updated_raw_data)
    profile_after = audit.profile_tables(warehouse, checksum_columns)
    return profile_before.select(
        "table_name", col("total_rows").alias("rows_before")
    ).join(
        profile_after.select(
            "table_name", col("total_rows").alias("rows_after"), "check_sum"
        ),
        "table_name",
    )


def warehouse_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export every warehouse table to CSV and return counts from reading the export back."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.build_if_empty(warehouse, Inputs(spark, data_dir).raw_data)
    target = warehouse.area("csv", CSV)
    exported = export.export_tables(warehouse, target, export.content_measures)
    return export.count_contents(target, exported)


def append_movie_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Idempotently append the catalogue and then its updates to the movie loads table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for source, id_column in (("movie_rows", "row_id"), ("movie_updates", "update_id")):
        batch = inputs.table(source)
        updates.append_movie_load(
            warehouse, batch, updates.derive_delivery_name(source, batch), id_column
        )
    return warehouse.read(updates.MOVIE_LOADS)


def store_prices_per_symbol(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write watch-list price rows partitioned by symbol and summarize each partition."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    stored_prices = updates.overwrite_symbol_partitions(
        warehouse, inputs.price_lines, inputs.watch_list
    )
    return (
        staging.cast_prices(stored_prices)
        .groupBy("symbol")
        .agg(
            count("*").alias("total_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum("close").alias("close_sum"),
        )
    )


def upsert_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one price per symbol and date, then upsert new dates and corrections."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(updates.CURRENT_PRICES):
        updates.init_current_prices(warehouse, inputs.price_lines)
    return updates.merge_prices(warehouse, inputs.table("price_updates"))


def upsert_movies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one row per movie, then upsert later records while preserving existing ids."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(updates.CURRENT_MOVIES):
        updates.init_current_movies(warehouse, inputs.table("movie_rows"))
    return updates.merge_movies(warehouse, inputs.table("movie_updates"))


def movie_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history of movie metrics, with each version's validity range."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(updates.MOVIE_HISTORY):
        updates.init_movie_history(warehouse, inputs.table("movie_rows"))
    return updates.update_movie_history(warehouse, inputs.table("movie_updates"))


def warehouse_daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    through: date = date.max,
) -> DataFrame:
    """Apply each daily batch to the whole warehouse exactly once and report the changes per batch.

    ``through`` is the last UTC date with a complete batch; later rows are deferred to a future run.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(map(warehouse.exists, build.ALL_TABLES)):
        build.rebuild(warehouse, inputs.raw_data)
    received_updates = (
        inputs.table(name).filter(utc_day("received_at") <= through)
        for name in ("price_updates", "movie_updates")
    )
    return daily_load.run(
        warehouse, *received_updates, inputs.sector_map, inputs.watch_list
    )


def refresh_sector_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the price rows and then their updates, refreshing the daily sector fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for source in ("price_rows", "price_updates"):
        batch = inputs.table(source)
        batch_id = updates.derive_delivery_name(source, batch)
        updates.load_price_lines(
            warehouse, batch, inputs.sector_map, inputs.directory, batch_id
        )
    return updates.read_sector_performance(warehouse)
