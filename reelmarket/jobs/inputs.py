"""Access to the raw tables in a data directory and the derived tables shared across jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmarket import scratch
from reelmarket.plans import releases, returns, staging, star
from reelmarket.sources.files import land_files
from reelmarket.sources.tables import read_table
from reelmarket.warehouse.build import Builders, RawData


@dataclass
class Inputs:
    """The tables in ``data_dir`` as lazily evaluated DataFrames."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str, *required_columns: str) -> DataFrame:
        """Read a raw table, raising an error if its files are missing a required column."""
        return read_table(self.spark, self.data_dir, name, required_columns)

    def folder(self, name: str) -> str:
        """Write the files or archives in a table to a shared directory and return its path."""
        files = self.table(name).withColumnRenamed("zip_name", "file_path")
        return land_files(files, scratch.create_scratch_dir(self.spark, name))

    def star_builders(self) -> Builders:
        """Map each star schema table name to a function that builds it from the raw tables."""

        def build_sectors() -> DataFrame:
            return star.with_sector_id(self.listed_sectors)

        def get_allow_listed_trade_dates() -> DataFrame:
            return staging.filter_by_symbol_list(
                self.prices.select("symbol", "trade_date"), self.sector_map
            )

        return {
            "dim_movie": lambda: star.dim_movie(self.numbered_movies),
            "dim_company_sector": lambda: star.build_dim_company_sector(self.symbols),
            "fact_sector_performance": lambda: star.build_fact_sector_performance(
                self.prices, build_sectors()
            ),
            "fact_movie_impact": lambda: star.build_fact_movie_impact(
                self.numbered_movies, build_sectors(), self.watch_list
            ),
            "dim_time": lambda: star.dim_time(
                self.movies, get_allow_listed_trade_dates()
            ),
        }

    @cached_property
    def price_lines(self) -> DataFrame:
        """The raw daily price rows."""
        return self.table("price_rows")

    @cached_property
    def directory(self) -> DataFrame:
        """The raw security directory (symbol metadata)."""
        return self.table("symbol_meta")

    @cached_property
    def sector_map(self) -> DataFrame:
        """The allow-list of symbols, with their sectors."""
        return self.table("sector_map")

    @cached_property
    def watch_list(self) -> DataFrame:
        """The short, manually maintained list of symbols."""
        return self.table("watch_list")

    @cached_property
    def raw_data(self) -> RawData:
        """The raw inputs required to build a warehouse."""
        catalogue = self.table("movie_rows", "release_date", "genre")
        return RawData(
            catalogue,
            self.price_lines,
            self.directory,
            self.sector_map,
            self.watch_list,
        )

    @cached_property
    def movies(self) -> DataFrame:
        """The catalogue records with a valid release date."""
        return staging.clean_movies(self.table("movie_rows"))

    @cached_property
    def numbered_movies(self) -> DataFrame:
        """The cleaned movies with their ``movie_id`` surrogate key."""
        return staging.with_movie_id(self.movies)

    @cached_property
    def major_releases(self) -> DataFrame:
        """Each month's most popular movie."""
        return releases.major_releases(self.movies)

    @cached_property
    def symbols(self) -> DataFrame:
        """The security directory entries for allow-listed symbols."""
        return staging.symbols_table(self.directory, self.sector_map)

    @cached_property
    def listed_sectors(self) -> DataFrame:
        """The sector of each allow-listed symbol present in the security directory."""
        return staging.listed_sectors(self.directory, self.sector_map)

    @cached_property
    def prices(self) -> DataFrame:
        """The typed price rows with a valid trade date."""
        return staging.clean_prices(self.price_lines)

    @cached_property
    def sector_days(self) -> DataFrame:
        """Each sector's daily price level and volume."""
        return star.sector_days(self.prices, self.listed_sectors)

    @cached_property
    def closes(self) -> DataFrame:
        """Each symbol's deduplicated daily close."""
        return returns.daily_closes(self.price_lines)

    @cached_property
    def daily_returns(self) -> DataFrame:
        """Each symbol's daily return."""
        return returns.daily_returns(self.closes)

    @cached_property
    def sector_returns(self) -> DataFrame:
        """Each sector's daily return."""
        return returns.sector_returns(self.daily_returns, self.sector_map)
