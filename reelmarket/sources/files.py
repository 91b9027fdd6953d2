"""List and write files using DataFrames keyed by ``file_path``, the path relative to a folder."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from reelmarket.sources import filesystem
from reelmarket.sources.storage import SCHEME_AND_HOST, Storage

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark skips names that start with a dot or an underscore, Hadoop rejects colons, and empty or
# ``..`` segments allow path traversal. These are percent-encoded on write and decoded on read.
_UNSAFE_IN_PATH = re.compile(r"(?:\A|(?<=/))[._/]|/\Z|[:%]")
_ESCAPES = {"%2E": ".", "%5F": "_", "%2F": "/", "%3A": ":", "%25": "%"}

_ENTRY_SCHEMA = "uri string, size bigint"
_BATCH_BYTES = 16 * 1024 * 1024


def relative_path(
    spark: SparkSession, folder: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return a scanned file's path relative to ``folder``.

    Filters on this column are pushed down to the file listing, so excluded files are never opened.
    """
    root = re.sub(SCHEME_AND_HOST, "", filesystem.qualify(spark, folder)).rstrip("/")
    encoded_path = regexp_replace(
        uri_col, rf"{SCHEME_AND_HOST}(?:/[^/]+){{{root.count('/')}}}/", ""
    )
    path = url_decode(regexp_replace(encoded_path, r"\+", "%2B"))
    for escape, character in _ESCAPES.items():
        path = replace(path, lit(escape), lit(character))
    return path


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path``, ``uri`` and ``size`` of every file under ``folder``.

    Subfolders are listed in parallel. Unlike Spark's built-in listing, this includes empty files
    and files whose names start with a dot or an underscore.
    """
    root_uri = lit(_escaped_uri(spark, folder)).alias("uri")
    root_df = spark.range(0, 1, 1, 1).select(
        root_uri, lit(None).cast("long").alias("size")
    )
    storage = Storage.of(spark)
    top_level = root_df.mapInArrow(
        partial(_expand_folders, storage, False), _ENTRY_SCHEMA
    )
    repartitioned = top_level.repartition(spark.sparkContext.defaultParallelism, "uri")
    files = repartitioned.mapInArrow(
        partial(_expand_folders, storage, True), _ENTRY_SCHEMA
    ).dropna()
    return files.select(
        relative_path(spark, folder, "uri").alias("file_path"), "uri", "size"
    )


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing once their ``content`` reaches ``_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def land_files(files: DataFrame, folder: str) -> str:
    """Write each row's ``content`` to its ``file_path`` under ``folder``, and return ``folder``.

    This restores an archived delivery for the folder readers. ``folder`` must be new or empty.
    Each task writes its own partition. Files are written to a temporary path and renamed when
    complete, so failed, retried or duplicate tasks are safe.
    """
    spark = files.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    storage = Storage.of(spark)
    root_uri = _escaped_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = storage.locate(root_uri)
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        for batch in batches:
            paths = [
                f"{root}/{_escape(path)}" for path in batch["file_path"].to_pylist()
            ]
            for parent in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent)
            for path, content in zip(paths, batch["content"]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_py())
                fs.move(temp_path, path)
            yield batch.select(["file_path"])

    contents = files.select("file_path", col("content").cast("binary"))
    contents.mapInArrow(write_partition, "file_path string").write.save(
        format="noop", mode="append"
    )
    return folder


def _escaped_uri(spark: SparkSession, folder: str) -> str:
    return quote(filesystem.qualify(spark, folder), safe="/:@").rstrip("/")


def _expand_folders(
    storage: Storage, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder (an entry with a null size) with the entries it contains."""
    for batch in batches:
        yield batch.drop_null()
        for uri in batch["uri"].filter(batch["size"].is_null()).to_pylist():
            fs, path = storage.locate(uri)
            entries = [
                {"uri": uri + quote(entry.path[len(path) :]), "size": entry.size}
                for entry in fs.get_file_info(FileSelector(path, recursive=recursive))
                if entry.type in (FileType.File, FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _escape(path: str) -> str:
    return _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match.group()):02X}", path)
