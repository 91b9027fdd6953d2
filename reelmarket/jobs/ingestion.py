"""Jobs that ingest source CSV files and ZIP archives.

The data directory stores each delivery as a table of files. These jobs write the files to a landing
directory and pass it to ``warehouse.ingest``, which also works on any other directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmarket.jobs.inputs import Inputs
from reelmarket.operators.cleaning import stack
from reelmarket.plans import deliveries, file_audit, quality, reports
from reelmarket.sources import archives, layouts
from reelmarket.sources.csv_records import read_records
from reelmarket.warehouse import audit, dashboard, ingest, studies
from reelmarket.warehouse.store import Warehouse

SOURCE_LAYOUTS = {
    "movie_files": layouts.MOVIES_LAYOUT,
    "price_files": layouts.PRICES_LAYOUT,
}

# Column summed to compute each table's checksum.
CHECKSUM_COLUMNS = {
    "movies": "movie_id",
    "stocks": "close",
    "symbols": None,
    "dim_movie": "movie_id",
    "dim_company_sector": "company_id",
    "fact_sector_performance": "average_close_price",
    "fact_movie_impact": "movie_id",
    "dim_time": None,
}

# CSV headers of the columns used to build the star schema.
STAR_HEADERS = {
    "movies": (
        "Release_Date",
        "Title",
        "Popularity",
        "Vote_Average",
        "Original_Language",
        "Genre",
    ),
    "stocks": ("Date", "Close", "Volume"),
    "symbols": ("Symbol", "Security Name", "Market Category"),
}


def warehouse_from_zips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the full warehouse from downloaded archives; return row counts and checksums."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    downloads_dir = inputs.folder("download_zips")
    ingest.load_downloads(
        warehouse, downloads_dir, inputs.sector_map, inputs.watch_list
    )
    return audit.profile_tables(warehouse, CHECKSUM_COLUMNS)


def warehouse_from_folders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the full warehouse from directories of CSV files; return row counts and checksums."""
    warehouse = _load_folders(Inputs(spark, data_dir), Warehouse(spark, warehouse_dir))
    return audit.profile_tables(warehouse, CHECKSUM_COLUMNS)


def report_from_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into the warehouse and return the union of all five reports."""
    warehouse = _load_folders(Inputs(spark, data_dir), Warehouse(spark, warehouse_dir))
    return stack(
        dashboard.report(warehouse, name)
        .withColumnRenamed("movie_title", "title")
        .select(lit(name).alias("report_name"), "*")
        for name in dashboard.REPORTS
    )


def release_study_from_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the archives, then analyze releases, genres and timing against the stored prices."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    downloads_dir = inputs.folder("download_zips")
    ingest.load_downloads(
        warehouse, downloads_dir, inputs.sector_map, inputs.watch_list
    )
    return studies.release_study(warehouse)


def keep_undeclared_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the files, preserving columns not declared in a schema, and describe those columns."""
    inputs = Inputs(spark, data_dir)
    staging_area = Warehouse(spark, warehouse_dir).area("lossless")
    source_dirs = inputs.folder("movie_files"), inputs.folder("price_files")
    return ingest.stage_with_extra_columns(
        staging_area, *source_dirs, inputs.sector_map, STAR_HEADERS
    )


def _load_folders(inputs: Inputs, warehouse: Warehouse) -> Warehouse:
    source_dirs = inputs.folder("movie_files"), inputs.folder("price_files")
    ingest.load_folders(warehouse, *source_dirs, inputs.sector_map, inputs.watch_list)
    return warehouse


def unpack_archives(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract and store the archives' CSV files; list them with digests, plus corrupt archives."""
    downloads_dir = Inputs(spark, data_dir).folder("download_zips")
    file_selectors = {"all": deliveries.select_all_files()}
    members, corrupt_archives = ingest.extract_archives(
        Warehouse(spark, warehouse_dir), downloads_dir, file_selectors
    )
    return archives.build_inventory(members["all"], corrupt_archives)


def ingest_movie_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the catalogue files with movie ids, skipping malformed records and invalid dates."""
    movies_dir = Inputs(spark, data_dir).folder("movie_files")
    movies = ingest.load_movie_folder(Warehouse(spark, warehouse_dir), movies_dir)
    return movies.select("movie_id", "file_path", *layouts.MOVIES_LAYOUT.columns)


def ingest_price_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the allow-listed ticker files as one table, keyed by file name."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return ingest.load_price_folder(
        warehouse, inputs.folder("price_files"), inputs.sector_map
    )


def ingest_symbol_listing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the security directory from the archives, filtered to allow-listed symbols."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    symbols = ingest.load_security_directory(
        warehouse, inputs.folder("download_zips"), inputs.sector_map
    )
    return symbols.select(*deliveries.LISTING_COLUMNS, "sector_name")


def release_impact_from_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each sector's price level on each release date directly from the source files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    report = ingest.report_from_folders(
        warehouse,
        inputs.folder("movie_files"),
        inputs.folder("price_files"),
        inputs.sector_map,
    )
    return reports.sort_by_impact_desc(report)


def csv_file_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit every record in every source file and quarantine the invalid records."""
    inputs = Inputs(spark, data_dir)
    sources = {
        name: (inputs.folder(name), layout) for name, layout in SOURCE_LAYOUTS.items()
    }
    return ingest.audit_folders(Warehouse(spark, warehouse_dir), sources)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file to detect schema drift."""
    inputs = Inputs(spark, data_dir)
    records = stack(
        read_records(spark, inputs.folder(name), origin=name) for name in SOURCE_LAYOUTS
    )
    return file_audit.infer_types(records)


def reconcile_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new dates and conflicting closes in incoming ticker files before they are loaded."""
    inputs = Inputs(spark, data_dir)
    ticker_selector = deliveries.select_all_ticker_files()
    incoming_prices = deliveries.price_lines(
        read_records(spark, inputs.folder("price_files"), ticker_selector)
    )
    return quality.reconcile_closes(incoming_prices, inputs.closes)
