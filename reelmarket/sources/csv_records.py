"""Read delivered CSV files of any layout and size into a single DataFrame of records.

Each record has its file's ``origin`` and ``file_path``, a ``record_no`` that increases within the
file, its raw ``fields``, and the column names from the file's ``header``. Record 0 is the header
itself; an empty file has a header record with no fields. Blank lines are skipped. ``layouts``
parses the fields into typed columns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    to_json,
    transform,
    when,
)

from reelmarket.functions.columns import with_pushdown_barrier
from reelmarket.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from reelmarket.functions.paths import base_name, is_csv
from reelmarket.operators.joins import lookup_join
from reelmarket.scratch import materialize, materialize_and_measure
from reelmarket.sources.byte_ranges import read_blocks, read_whole_files
from reelmarket.sources.files import list_files, relative_path

# Files up to this size are read whole; larger files are split into blocks of roughly this size.
BLOCK_BYTES = 8 * 1024 * 1024
_RECORD_NUMBER_STRIDE = 10**10

FILE_KEYS = ("origin", "file_path")


@dataclass(frozen=True)
class FileFilter:
    """Filter files by a ``file_path`` condition and an optional allowlist of file names."""

    condition: Column
    names: DataFrame | None = None

    def __call__(self, files: DataFrame) -> DataFrame:
        """Return the ``.csv`` files that match the filter."""
        filtered = files.filter(is_csv("file_path") & self.condition)
        if self.names is None:
            return filtered
        return filtered.join(
            self.names, base_name("file_path") == self.names[0], "left_semi"
        )


def read_records(
    spark: SparkSession,
    folder: str,
    file_filter: FileFilter | None = None,
    origin: str = "",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read records from the ``.csv`` files under ``folder``, regardless of file name or size.

    Only files that match ``file_filter`` are opened.
    """
    file_filter = file_filter or FileFilter(lit(True))
    listing = file_filter(list_files(spark, folder)).withColumn("origin", lit(origin))
    listing, sizes = materialize_and_measure(
        listing, _small_and_large_bytes(block_bytes)
    )
    return _read_records_by_size(listing, block_bytes, *sizes)


def read_headers(
    spark: SparkSession, folder: str, file_filter: FileFilter
) -> DataFrame:
    """Return the ``header`` of each matching file, reading only its first block."""
    listing = file_filter(list_files(spark, folder)).withColumn(
        "size", least("size", lit(BLOCK_BYTES))
    )
    listing, total_bytes = materialize_and_measure(
        listing, coalesce(F.sum("size"), lit(0))
    )
    return parse_headers(read_whole_files(listing, total_bytes))


def parse_headers(first_blocks: DataFrame) -> DataFrame:
    """Parse the ``header`` from the first record of each row's ``content``."""
    text_df = first_blocks.withColumn("content", col("content").cast("string"))
    return text_df.select(with_pushdown_barrier(header=_parse_header()))


def listing_columns(spark: SparkSession, folder: str, origin: str = "") -> list[Column]:
    """Return the file metadata columns of a scan, which do not require opening the files."""
    return [
        lit(origin).alias("origin"),
        relative_path(spark, folder).alias("file_path"),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_size").alias("size"),
    ]


def read_listed_records(
    listing: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read records from the files in ``listing``, a DataFrame of ``listing_columns``."""
    (sizes,) = listing.agg(_small_and_large_bytes(block_bytes)).first()
    return _read_records_by_size(listing, block_bytes, *sizes)


def _small_and_large_bytes(block_bytes: int) -> Column:
    size = col("size")
    totals = [
        F.sum(when(condition, size))
        for condition in (size <= block_bytes, size > block_bytes)
    ]
    return array(*(coalesce(total, lit(0)) for total in totals))


def _read_records_by_size(
    listing: DataFrame, block_bytes: int, small_bytes: int, large_bytes: int
) -> DataFrame:
    is_small = col("size") <= block_bytes
    records = parse_file_records(
        read_whole_files(listing.filter(is_small), small_bytes)
    )
    if not large_bytes:
        return records
    blocks = read_blocks(listing.filter(~is_small), block_bytes, large_bytes)
    return records.union(parse_block_records(blocks))


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse whole-file ``content`` into records without a shuffle."""
    text_df = files.withColumns(
        {"block": lit(0), "content": col("content").cast("string")}
    )
    return _split_into_records(
        text_df.select("*", with_pushdown_barrier(header=_parse_header()))
    )


def parse_block_records(blocks: DataFrame) -> DataFrame:
    """Parse records from files split into one row of record-aligned ``content`` per ``block``."""
    keyed = blocks.withColumns(
        {"file": to_json(array(*FILE_KEYS)), "content": col("content").cast("string")}
    )
    headers = keyed.filter(col("block") == 0).select(
        "file", _parse_header().alias("header")
    )
    # Prepend a newline to later blocks so their first bytes are not treated as a byte order mark.
    text = concat(when(col("block") == 0, "").otherwise("\n"), "content")
    return _split_into_records(
        lookup_join(keyed, materialize(headers), "file").withColumn("content", text)
    )


def _parse_header() -> Column:
    return transform(_parse_fields(first_record("content")), unquote)


def _split_into_records(text_df: DataFrame) -> DataFrame:
    first_record_no = col("block") * _RECORD_NUMBER_STRIDE
    exploded = posexplode_outer(split_records("content")).alias("place", "record")
    # Content with no records yields one null row. Keep it only as the header of an empty file.
    records = text_df.select("*", exploded).filter(
        isnotnull("record") | (first_record_no == 0)
    )
    return records.select(
        *FILE_KEYS,
        "header",
        (first_record_no + coalesce("place", lit(0))).alias("record_no"),
        with_pushdown_barrier(fields=_parse_fields(col("record"))),
    )


def _parse_fields(record: Column) -> Column:
    return coalesce(split_fields(record), array())
