"""Schemas and readers for the raw input tables, stored as ``<name>.parquet`` in one data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

_MOVIE_FIELDS = (
    "release_date string, title string, overview string, popularity double, vote_count bigint, "
    "vote_average double, original_language string, genre string, poster_url string"
)
_TEXT_FILE_SCHEMA = "file_path string, content string, received_at timestamp"

SCHEMAS = {
    "price_rows": (
        "line_id bigint, symbol string, trade_date string, open double, high double, low double, "
        "close double, adj_close double, volume double, received_at timestamp"
    ),
    "price_updates": (
        "update_id bigint, received_at timestamp, trade_date string, symbol string, "
        "close double, volume double, open double, high double, low double"
    ),
    "movie_rows": f"row_id bigint, {_MOVIE_FIELDS}",
    "movie_updates": f"update_id bigint, {_MOVIE_FIELDS}, received_at timestamp",
    "symbol_meta": (
        "symbol string, traded string, security_name string, listing_exchange string, "
        "market_category string, etf string, round_lot_size double, test_issue string, "
        "financial_status string, tape_symbol string, exchange_symbol string, managed_fund string"
    ),
    "sector_map": "symbol string, sector_name string",
    "watch_list": "symbol string",
    "symbol_aliases": "old_symbol string, new_symbol string",
    "price_files": _TEXT_FILE_SCHEMA,
    "movie_files": _TEXT_FILE_SCHEMA,
    "download_zips": "zip_name string, content binary, received_at timestamp",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``MissingColumnsError`` if any required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Missing columns {missing}; the input has {df.columns}."
        )
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a raw table with its declared schema.

    Declared columns missing from the files are read as null, so older schemas remain readable.
    The ``required`` columns are validated against the files' actual schema.
    """
    path = f"{data_dir}/{name}.parquet"
    if required:
        require_columns(spark.read.parquet(path), required)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_symbol_list(spark: SparkSession, path: str, *other_columns: str) -> DataFrame:
    """Read a manually maintained symbol list from a ``.csv`` file with a header or from Parquet."""
    is_csv = path.endswith(".csv")
    df = (
        spark.read.csv(path, header=True, escape='"')
        if is_csv
        else spark.read.parquet(path)
    )
    return require_columns(df, ["symbol", *other_columns])
