"""Streaming sources that watch a directory for new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from reelmarket.sources.csv_records import listing_columns
from reelmarket.sources.files import BINARY_FILE_SCHEMA

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files that arrive under ``source_dir``."""
    return _create_stream_reader(spark, files_per_batch).load(
        source_dir, "parquet", schema
    )


def read_file_metadata_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the names and sizes of files that arrive under ``source_dir``."""
    files_df = _create_stream_reader(spark, files_per_batch).load(
        source_dir, "binaryFile", BINARY_FILE_SCHEMA
    )
    return files_df.select(*listing_columns(spark, source_dir))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
