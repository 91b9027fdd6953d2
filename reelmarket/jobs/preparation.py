"""Jobs that clean, stage and reshape the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from reelmarket.jobs.inputs import Inputs
from reelmarket.operators.cleaning import nullify_non_finite, stack
from reelmarket.plans import genre_flags, renames, staging
from reelmarket.warehouse.formats import CSV
from reelmarket.warehouse.store import Warehouse


def stage_movies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``movies`` with dated records, adding IDs and a 0/1 flag per standard genre."""
    catalogue = Inputs(spark, data_dir).table("movie_rows", "release_date", "genre")
    return Warehouse(spark, warehouse_dir).replace(
        "movies", staging.movies_table(catalogue)
    )


def stage_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite ``stocks`` with typed price rows for the allow-listed symbols."""
    inputs = Inputs(spark, data_dir)
    stocks = staging.stage_stocks(inputs.price_lines, inputs.sector_map)
    return Warehouse(spark, warehouse_dir).replace("stocks", stocks)


def stage_symbols(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the symbol directory to ``symbols``, then apply the allow-list and assign sectors."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sector_map = staging.validate_sector_map(inputs.sector_map)
    staged_directory = warehouse.replace("symbols", inputs.directory)
    return warehouse.replace(
        "symbols", staging.symbols_table(staged_directory, sector_map)
    )


def clean_release_dates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write records with a well-formed release date to CSV and return the rows read back."""
    catalogue = Inputs(spark, data_dir).table("movie_rows", "release_date")
    records = staging.filter_by_date_format(catalogue)
    return (
        Warehouse(spark, warehouse_dir)
        .area("csv", CSV)
        .replace("dated_records", records)
    )


def discover_genre_flags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write movies with a 0/1 flag for every genre in the data and return the count per flag."""
    catalogue = Inputs(spark, data_dir).table("movie_rows", "release_date", "genre")
    movies = staging.clean_movies(catalogue).drop("genre")
    movie_flags = genre_flags.encode_genre_flags(
        movies, genre_flags.find_genres(movies)
    )
    return genre_flags.count_flags(
        Warehouse(spark, warehouse_dir).replace("movie_flags", movie_flags)
    )


def union_price_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union price rows and price updates by column name, since their schemas differ."""
    inputs = Inputs(spark, data_dir)
    return nullify_non_finite(
        stack([inputs.price_lines, inputs.table("price_updates")])
    )


def merge_prices_with_listing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join price rows to the symbol directory and write the denormalized result."""
    inputs = Inputs(spark, data_dir)
    listed_prices = staging.join_prices_to_directory(
        inputs.price_lines, inputs.directory
    )
    return Warehouse(spark, warehouse_dir).replace("listed_prices", listed_prices)


def rename_symbols(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write prices and the directory with the same renames applied, and count rows per symbol."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    aliases = inputs.table("symbol_aliases")
    builders = {
        "renamed_prices": lambda: renames.apply_renames(inputs.price_lines, aliases),
        "renamed_directory": lambda: renames.apply_renames(inputs.directory, aliases),
    }
    warehouse.replace_together(builders)
    return renames.summarize_renames(*map(warehouse.read, builders))


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve rename chains of any length to each ticker's current symbol."""
    inputs = Inputs(spark, data_dir)
    return renames.resolve_renames(inputs.table("symbol_aliases"), inputs.price_lines)


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into companies using shared security names and renames."""
    inputs = Inputs(spark, data_dir)
    return renames.group_symbols_by_company(
        inputs.directory, inputs.table("symbol_aliases")
    )
