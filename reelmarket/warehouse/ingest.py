"""Ingest folders of CSV files and ZIP archives into a warehouse. Inputs are never modified.

Rejected or dropped data is reported in tables in the warehouse's ``intake`` area.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from reelmarket.concurrency import run_concurrently
from reelmarket.functions.paths import stem
from reelmarket.operators.cleaning import stack
from reelmarket.plans import deliveries, file_audit, reports, staging, star
from reelmarket.scratch import materialize
from reelmarket.sources import archives, layouts
from reelmarket.sources.csv_records import FileFilter, read_headers, read_records
from reelmarket.sources.layouts import Layout
from reelmarket.warehouse.build import rebuild_star_schema
from reelmarket.warehouse.formats import BINARY_FILE_PARQUET
from reelmarket.warehouse.store import Warehouse

INTAKE_AREA = "intake"
LAYOUTS = {
    "movies": layouts.MOVIES_LAYOUT,
    "stocks": layouts.PRICES_LAYOUT,
    "symbols": layouts.DIRECTORY_LAYOUT,
}

_MEMBERS, _DAMAGE = "archive_members", "damage"


def extract_archives(
    warehouse: Warehouse, downloads_dir: str, file_filters: Mapping[str, FileFilter]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Validate all archive members and store those matching ``file_filters``, partitioned by kind.

    Returns the members of valid archives, keyed by kind, and a DataFrame of corrupt archives.
    """
    intake_area = warehouse.area(INTAKE_AREA, BINARY_FILE_PARQUET)
    conditions = {
        kind: file_filter.condition for kind, file_filter in file_filters.items()
    }
    conditions[_DAMAGE] = isnotnull("damage")
    matching_kinds = array_compact(
        array(*(when(condition, kind) for kind, condition in conditions.items()))
    )
    blocks_df = archives.extract_blocks(warehouse.spark, downloads_dir)
    with_path_df = blocks_df.withColumn("file_path", col("member_path"))
    matched_df = with_path_df.select(
        *blocks_df.columns, explode(matching_kinds).alias("kind")
    )
    intake_area.replace(_MEMBERS, matched_df, col("kind"))

    corrupt_blocks_df = intake_area.read(_MEMBERS, [_DAMAGE])
    corrupt_archives_df = intake_area.replace(
        "broken_archives", archives.find_corrupt_archives(corrupt_blocks_df)
    )
    valid_members = {
        kind: archives.drop_corrupt_archive_blocks(
            intake_area.read(_MEMBERS, [kind]), corrupt_archives_df
        )
        for kind in file_filters
    }
    return valid_members, corrupt_archives_df


def load_downloads(
    warehouse: Warehouse,
    downloads_dir: str,
    sector_map_df: DataFrame,
    watch_list_df: DataFrame,
) -> None:
    """Build or replace the whole warehouse from a folder of downloaded archives."""
    file_filters = _market_file_filters(sector_map_df) | {
        "movies": deliveries.select_movie_files()
    }
    members, _ = extract_archives(warehouse, downloads_dir, file_filters)
    _build_from_records(
        warehouse,
        lambda table: archives.parse_member_records(
            members[table], file_filters[table]
        ),
        lambda table: archives.parse_member_headers(
            members[table], file_filters[table]
        ),
        sector_map_df,
        watch_list_df,
    )


def load_folders(
    warehouse: Warehouse,
    movies_dir: str,
    prices_dir: str,
    sector_map_df: DataFrame,
    watch_list_df: DataFrame,
) -> None:
    """Build or replace the warehouse from CSVs. The security directory is in ``prices_dir``."""
    sources = _folder_sources(movies_dir, prices_dir, sector_map_df)
    _build_from_records(
        warehouse,
        lambda table: read_records(warehouse.spark, *sources[table]),
        lambda table: read_headers(warehouse.spark, *sources[table]),
        sector_map_df,
        watch_list_df,
    )


def stage_with_extra_columns(
    warehouse: Warehouse,
    movies_dir: str,
    prices_dir: str,
    sector_map_df: DataFrame,
    declared_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Stage CSV files, casting each table's ``declared_columns`` and preserving undeclared ones.

    Returns a profile of the undeclared columns.
    """
    sources = _folder_sources(movies_dir, prices_dir, sector_map_df)

    def read_and_parse(table: str) -> DataFrame:
        records_df = read_records(warehouse.spark, *sources[table])
        if table == "movies":
            records_df = records_df.filter(layouts.MOVIES_LAYOUT.accepts_header())
        return deliveries.parse_with_undeclared_fields(
            records_df, LAYOUTS[table].declaring(declared_columns[table])
        )

    warehouse.replace_together(
        {
            "movies": lambda: read_and_parse("movies").dropna(subset="release_date"),
            "stocks": lambda: read_and_parse("stocks").withColumn(
                "stock_id", stem("file_path")
            ),
            "symbols": lambda: staging.filter_by_symbol_list(
                read_and_parse("symbols"), sector_map_df
            ),
        }
    )
    return _union_per_table(
        lambda table: deliveries.profile_undeclared_fields(warehouse.read(table))
    )


def load_security_directory(
    warehouse: Warehouse, downloads_dir: str, sector_map_df: DataFrame
) -> DataFrame:
    """Replace ``symbols`` from the security directory files in the archives."""
    directory_filter = deliveries.select_directory_files()
    members, _ = extract_archives(
        warehouse, downloads_dir, {"symbols": directory_filter}
    )
    records_df = archives.parse_member_records(members["symbols"], directory_filter)
    return warehouse.replace("symbols", _stage_symbols(records_df, sector_map_df))


def load_movie_folder(warehouse: Warehouse, movies_dir: str) -> DataFrame:
    """Replace ``movies`` from a folder of catalogue files."""
    records_df = read_records(warehouse.spark, movies_dir)
    return warehouse.replace("movies", _stage_movies(warehouse, records_df))


def load_price_folder(
    warehouse: Warehouse, prices_dir: str, sector_map_df: DataFrame
) -> DataFrame:
    """Replace ``stocks`` from the allow-listed ticker files under ``prices_dir``."""
    records_df = read_records(
        warehouse.spark, prices_dir, deliveries.select_ticker_files(sector_map_df)
    )
    return warehouse.replace("stocks", deliveries.price_lines(records_df))


def report_from_folders(
    warehouse: Warehouse, movies_dir: str, prices_dir: str, sector_map_df: DataFrame
) -> DataFrame:
    """Write the release-day report directly from movie and price files, without staging tables."""
    spark = warehouse.spark
    catalogue_df = deliveries.movies(read_records(spark, movies_dir))
    movies_df = materialize(catalogue_df.select("title", "release_date", "genres"))
    ticker_records_df = read_records(
        spark, prices_dir, deliveries.select_ticker_files(sector_map_df)
    )
    directory_records_df = read_records(
        spark, prices_dir, deliveries.select_directory_files()
    )
    symbols_df = staging.listed_sectors(
        deliveries.extract_directory_symbols(directory_records_df), sector_map_df
    )
    prices_df = deliveries.price_lines(ticker_records_df).select(
        "stock_id", "trade_date", "close", "volume"
    )
    sector_daily_df = star.sector_days(materialize(prices_df), materialize(symbols_df))
    report_df = reports.compute_sector_impacts(
        star.explode_genres(movies_df), sector_daily_df
    )
    return warehouse.area("reports").replace("sector_impact_by_movie", report_df)


def audit_folders(
    warehouse: Warehouse, sources: dict[str, tuple[str, Layout]]
) -> DataFrame:
    """Audit each source against its layout, quarantine malformed records and return a summary."""

    def audit_source(source: str, source_dir: str, layout: Layout) -> DataFrame:
        file_filter = deliveries.select_data_files()
        records_df = read_records(warehouse.spark, source_dir, file_filter, source)
        return file_audit.audit_records(records_df, layout)

    audit_df = materialize(
        stack(audit_source(source, *sources[source]) for source in sources)
    )
    warehouse.area(INTAKE_AREA).replace(
        "faulty_records", file_audit.faulty_records(audit_df)
    )
    return file_audit.summarize_file_audit(audit_df)


def _market_file_filters(sector_map_df: DataFrame) -> dict[str, FileFilter]:
    return {
        "stocks": deliveries.select_ticker_files(sector_map_df),
        "symbols": deliveries.select_directory_files(),
    }


def _folder_sources(
    movies_dir: str, prices_dir: str, sector_map_df: DataFrame
) -> dict[str, tuple[str, FileFilter]]:
    market_sources = {
        table: (prices_dir, file_filter)
        for table, file_filter in _market_file_filters(sector_map_df).items()
    }
    return market_sources | {"movies": (movies_dir, deliveries.select_all_files())}


def _build_from_records(
    warehouse: Warehouse,
    get_records: Callable[[str], DataFrame],
    get_headers: Callable[[str], DataFrame],
    sector_map_df: DataFrame,
    watch_list_df: DataFrame,
) -> None:
    """Build all tables from the source records and report the undeclared columns that are dropped."""

    def build_tables() -> None:
        staging_builders = {
            "movies": lambda: _stage_movies(warehouse, get_records("movies")),
            "stocks": lambda: deliveries.price_lines(get_records("stocks")),
            "symbols": lambda: _stage_symbols(get_records("symbols"), sector_map_df),
        }
        warehouse.replace_together(staging_builders)
        rebuild_star_schema(warehouse, watch_list_df)

    def count_undeclared_columns(table: str) -> DataFrame:
        undeclared_df = get_headers(table).withColumn(
            "heading", explode(LAYOUTS[table].undeclared_headings())
        )
        return undeclared_df.groupBy("heading").agg(count("*").alias("file_count"))

    def report_undeclared_columns() -> None:
        warehouse.area(INTAKE_AREA).replace(
            "undeclared_headings", _union_per_table(count_undeclared_columns)
        )

    run_concurrently(
        warehouse.spark, lambda step: step(), [build_tables, report_undeclared_columns]
    )


def _union_per_table(describe_table: Callable[[str], DataFrame]) -> DataFrame:
    return stack(
        describe_table(table).select(lit(table).alias("table_name"), "*")
        for table in LAYOUTS
    )


def _stage_movies(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    catalogue = deliveries.catalogue(records_df)
    warehouse.area(INTAKE_AREA).replace("rejected_files", catalogue.rejected_files)
    return catalogue.movies


def _stage_symbols(records_df: DataFrame, sector_map_df: DataFrame) -> DataFrame:
    entries_df = deliveries.parse_directory_entries(records_df)
    return staging.symbols_table(entries_df, staging.validate_sector_map(sector_map_df))
