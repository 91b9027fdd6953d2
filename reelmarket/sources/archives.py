"""Extract CSV members from a directory of ZIP archives.

A download can be a single very large archive, so extraction is distributed across tasks. The first
stage reads only each archive's central directory and groups its members into splits. The second
decompresses the splits in parallel, streaming each member in blocks.
"""

import codecs
import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from reelmarket.operators.joins import lookup_join
from reelmarket.scratch import materialize_and_measure
from reelmarket.sources import csv_records
from reelmarket.sources.files import batch_rows, list_files
from reelmarket.sources.quoting import MAY_OPEN, QUOTED, advance_state
from reelmarket.sources.storage import Storage

# Target uncompressed size of a split, the part of an archive that one task decompresses.
SPLIT_BYTES = 128 * 1024 * 1024
_TYPICAL_COMPRESSION_RATIO = 4

_SPLIT_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "zip_name": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "zip_name": pa.string(),
        "member_path": pa.string(),
        "block": pa.int64(),
        "content": pa.binary(),
        "byte_count": pa.int64(),
        "sha256": pa.string(),
        "damage": pa.string(),
    }
)
_SMALL_ARCHIVE_BYTES = 1024 * 1024

# Errors raised by corrupt, encrypted or unsupported archives. Storage failures raise OSError,
# which propagates so that Spark retries the task.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)
_BZIP2_ERROR_MESSAGE = "Invalid data stream"


def extract_blocks(
    spark: SparkSession,
    input_dir: str,
    share_bytes: int = SPLIT_BYTES,
    block_bytes: int = csv_records.BLOCK_BYTES,
) -> DataFrame:
    """Decompress the archives under ``input_dir``. Materialize the result before reusing it.

    Each ``.csv`` member's ``content`` is returned as numbered blocks of complete records, usually
    a single block. The last block includes the member's ``byte_count`` and ``sha256``. An
    unreadable split produces a row with the error in ``damage``.
    """
    # Skip marker and metadata files such as _SUCCESS and .DS_Store.
    is_marker = col("uri").rlike(r"/[._][^/]*\z") & ~col("uri").endswith(".zip")
    files_df = list_files(spark, input_dir).where(~is_marker)
    archives_df, total_bytes = materialize_and_measure(
        files_df, coalesce(F.sum("size"), lit(0))
    )
    estimated_splits = total_bytes * _TYPICAL_COMPRESSION_RATIO // SPLIT_BYTES
    num_partitions = max(spark.sparkContext.defaultParallelism, estimated_splits)
    storage = Storage.of(spark)
    splits_df = archives_df.mapInArrow(
        partial(_plan_splits, storage, share_bytes), from_arrow_schema(_SPLIT_SCHEMA)
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        partial(_decompress_splits, storage, block_bytes),
        from_arrow_schema(_BLOCK_SCHEMA),
    )


def find_corrupt_archives(blocks_df: DataFrame) -> DataFrame:
    """Return the archives that cannot be fully read, with one error for each."""
    errors_df = blocks_df.where(col("damage").isNotNull())
    return errors_df.groupBy("zip_name").agg(F.min("damage").alias("damage"))


def drop_corrupt_archive_blocks(
    blocks_df: DataFrame, corrupt_archives_df: DataFrame
) -> DataFrame:
    """Drop all blocks from corrupt archives, including those of readable members."""
    return lookup_join(
        blocks_df, corrupt_archives_df.select("zip_name"), "zip_name", "left_anti"
    )


def build_inventory(
    valid_blocks_df: DataFrame, corrupt_archives_df: DataFrame
) -> DataFrame:
    """List each extracted member with its size and checksum, plus one row per corrupt archive."""
    members_df = valid_blocks_df.where(col("sha256").isNotNull()).select(
        "zip_name", "member_path", lit("ok").alias("status"), "byte_count", "sha256"
    )
    failures_df = corrupt_archives_df.select(
        "zip_name", lit("").alias("member_path"), lit("broken").alias("status")
    )
    return members_df.unionByName(failures_df, allowMissingColumns=True)


def parse_member_records(
    valid_blocks_df: DataFrame, file_filter: csv_records.FileFilter
) -> DataFrame:
    """Parse CSV records from members matching ``file_filter``, with the archive as ``origin``."""
    blocks_df = valid_blocks_df.select(
        col("zip_name").alias("origin"),
        col("member_path").alias("file_path"),
        "block",
        "content",
        ((col("block") == 0) & col("sha256").isNotNull()).alias("is_whole"),
    )
    records_df = csv_records.parse_file_records(
        file_filter(blocks_df.where("is_whole"))
    )
    multi_block_df = blocks_df.where(~col("is_whole"))
    return (
        records_df
        if multi_block_df.isEmpty()
        else records_df.union(
            csv_records.parse_block_records(file_filter(multi_block_df))
        )
    )


def parse_member_headers(
    valid_blocks_df: DataFrame, file_filter: csv_records.FileFilter
) -> DataFrame:
    """Return the ``header`` of each member matching ``file_filter``."""
    first_blocks_df = valid_blocks_df.where(col("block") == 0).withColumnRenamed(
        "member_path", "file_path"
    )
    return csv_records.parse_headers(file_filter(first_blocks_df))


@contextmanager
def _open_archive(storage: Storage, uri: str) -> Iterator[zipfile.ZipFile]:
    fs, path = storage.locate(uri)
    with fs.open_input_file(path) as file:
        # Fetch small archives in a single request instead of one per member.
        source = (
            io.BytesIO(file.read()) if file.size() <= _SMALL_ARCHIVE_BYTES else file
        )
        with zipfile.ZipFile(source) as archive:
            yield archive


def _plan_splits(
    storage: Storage, share_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = [
            {
                "uri": file["uri"],
                "zip_name": file["file_path"],
                "start": start,
                "stop": stop,
            }
            for file in batch.to_pylist()
            for start, stop in _iter_member_ranges(storage, file["uri"], share_bytes)
        ]
        yield pa.RecordBatch.from_pylist(splits, _SPLIT_SCHEMA)


def _iter_member_ranges(
    storage: Storage, uri: str, share_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` member index range of each split.

    An unreadable archive yields a single empty range, and its error is reported during extraction.
    """
    try:
        with _open_archive(storage, uri) as archive:
            sizes = [member.file_size for member in archive.infolist()]
    except _CORRUPT_ARCHIVE_ERRORS:
        sizes = []
    start = accumulated_bytes = 0
    for index, size in enumerate(sizes):
        if accumulated_bytes >= share_bytes:
            yield start, index
            start, accumulated_bytes = index, 0
        accumulated_bytes += size
    yield start, len(sizes)


def _decompress_splits(
    storage: Storage, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = (
            {"zip_name": split["zip_name"], **block}
            for split in batch.to_pylist()
            for block in _read_split_blocks(storage, split, block_bytes)
        )
        yield from batch_rows(blocks, _BLOCK_SCHEMA)


def _read_split_blocks(
    storage: Storage, split: dict, block_bytes: int
) -> Iterator[dict]:
    """Read every member of a split to verify its integrity, yielding blocks for CSV members."""
    try:
        with _open_archive(storage, split["uri"]) as archive:
            for member in archive.infolist()[split["start"] : split["stop"]]:
                # For duplicate paths, keep the last entry, as extracting to a directory would.
                is_last_entry = archive.getinfo(member.filename) is member
                with archive.open(member) as stream:
                    if is_last_entry and member.filename.endswith(".csv"):
                        get_last_quote_end = cache(
                            partial(_find_last_quote_end, archive, member, block_bytes)
                        )
                        yield from _read_member_blocks(
                            stream, block_bytes, get_last_quote_end
                        )
                    while stream.read(block_bytes):
                        continue
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"damage": repr(error)}
    except OSError as error:
        if str(error) != _BZIP2_ERROR_MESSAGE:
            raise
        yield {"damage": repr(error)}


def _read_member_blocks(
    stream: zipfile.ZipExtFile, block_bytes: int, get_last_quote_end: Callable[[], int]
) -> Iterator[dict]:
    digest = hashlib.sha256()
    byte_count = 0
    for block_index in count():
        content = _read_records(
            stream, block_bytes, block_index == 0, get_last_quote_end
        )
        digest.update(content)
        byte_count += len(content)
        block = {"member_path": stream.name, "block": block_index, "content": content}
        if not stream.peek(1):
            yield {**block, "byte_count": byte_count, "sha256": digest.hexdigest()}
            return
        yield block


def _read_records(
    stream: zipfile.ZipExtFile,
    min_bytes: int,
    is_first_block: bool,
    get_last_quote_end: Callable[[], int],
) -> bytes:
    """Read ``min_bytes`` bytes, then continue to the next line ending outside a quoted field.

    ``get_last_quote_end`` is used to detect an unterminated quote. It requires a separate pass over
    the member, so it is only called once the block has doubled in size.
    """
    chunks = [stream.read(min_bytes) + stream.readline()]
    if stream.peek(1):
        state = advance_state(
            MAY_OPEN, chunks[0].removeprefix(codecs.BOM_UTF8 if is_first_block else b"")
        )
        quote_check_offset = stream.tell() + min_bytes
        while state == QUOTED and (line := stream.readline()):
            chunks.append(line)
            state = advance_state(state, line)
            if (
                stream.tell() >= quote_check_offset
                and stream.tell() >= get_last_quote_end()
            ):
                break
    return b"".join(chunks)


def _find_last_quote_end(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, piece_bytes: int
) -> int:
    """Return the byte offset just past the member's last quote, or 0 if it has none."""
    end_offset = 0
    with archive.open(member) as stream:
        while chunk := stream.read(piece_bytes):
            if b'"' in chunk:
                end_offset = stream.tell() - len(chunk) + chunk.rindex(b'"') + 1
    return end_offset
