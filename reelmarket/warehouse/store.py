"""Versioned table storage using the write-audit-publish pattern.

Each write goes to a new directory under its table and is read back for verification. It is then
published through a small version file that lists the table's current directories. Updates are
therefore atomic for readers, a table can be rebuilt from itself, and no data is deleted.
Only one writer per table is supported at a time.
"""

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count, spark_partition_id, url_encode
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmarket import scratch
from reelmarket.concurrency import run_concurrently
from reelmarket.sources import filesystem
from reelmarket.warehouse.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

# Number of appended directories that are compacted into one.
MERGED_AT_ONCE = 32

# A DataFrame with this column has already been repartitioned for the partitioned write.
WRITER_COLUMN = "_writer"

_MERGE_MARKER = "+"
_PARTITION_COLUMN = "partition"
_PARTITION_DIR_PATTERN = re.compile(
    rf"{_PARTITION_COLUMN}=(?:__HIVE_DEFAULT_PARTITION__|(?P<value>.*))"
)
_WRITERS_PER_PARTITION = 4

_PLAIN = "plain"
_PARTITIONED = "partitioned"
_STREAMED = "streamed"

Measures = Callable[[str, DataFrame], Iterable[Column]]


class MissingTableError(LookupError):
    """Raised when a table has no published version."""


class VerificationError(RuntimeError):
    """Raised when a write fails its schema or row count check. Nothing is published."""


@dataclass(frozen=True)
class _TableVersion:
    """Table manifest: data directories by partition or write, and the last applied batch per load."""

    schema: dict
    kind: str = _PLAIN
    folders: dict[str, str] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    commit: str | None = None


class Warehouse:
    """Manage the tables under ``root``, which defaults to a session-scoped temporary directory."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.spark = spark
        self.root = (
            filesystem.qualify(spark, root)
            if root
            else scratch.create_scratch_dir(spark, "tables")
        )
        self.file_format = file_format
        self._last_seen: dict[str, int] = {}
        self._measured: dict[tuple[str, Measures], tuple[list[str], DataFrame]] = {}

    def area(self, name: str, file_format: FileFormat = PARQUET) -> "Warehouse":
        """Return a nested warehouse with its own table namespace, e.g. for reports."""
        return Warehouse(self.spark, self._folder(name), file_format)

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        names = filesystem.list_names(self.spark, self.root)
        return [name for name in names if name.isidentifier() and self.exists(name)]

    def exists(self, name: str) -> bool:
        """Return whether the table has a published version. Partial writes do not count."""
        return self._current(name) is not None

    def version(self, name: str) -> int:
        """Return a version number that increases whenever the table may have changed."""
        return self._last_number(name)

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally limited to the given partitions."""
        version = self._require(name, None if partitions is None else _PARTITIONED)
        selected_keys = (
            version.folders.keys() if partitions is None else set(partitions)
        )
        return self._read_folders(name, version, selected_keys)

    def measure(self, name: str, measures: Measures) -> DataFrame:
        """Return a single row with the table's ``total_rows`` and the given aggregates.

        Reuses metrics cached by ``replace`` if the table's files are unchanged, avoiding a rescan.
        """
        if (name, measures) in self._measured:
            folders, metrics_df = self._measured[name, measures]
            if folders == self.folders(name):
                return metrics_df
        return _aggregate(name, self.read(name), measures)

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, for readers other than Spark."""
        return [
            self._folder(name, path) for path in self._require(name).folders.values()
        ]

    def superseded_folders(self, name: str) -> list[str]:
        """Return the table's unreferenced data directories, for a retention policy to remove.

        Do not call this during a write: its unpublished directory would be included too.
        """
        referenced = {
            path.split("/")[0] for path in self._require(name).folders.values()
        }
        unreferenced = (
            set(filesystem.list_names(self.spark, self._folder(name))) - referenced
        )
        return [
            self._folder(name, entry)
            for entry in sorted(unreferenced)
            if entry.startswith("data-")
        ]

    def register_tables(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the warehouse tables."""
        self.register_tables()
        return self.spark.sql(query)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        measures: Measures | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, partitioned by ``partition_expr`` if given.

        Any ``measures`` are computed during the verification read and cached for ``measure``.
        """
        self._publish(name, self._write(name, df, partition_expr, measures))
        return self.read(name)

    def replace_together(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        appended: Container[str] = (),
    ) -> None:
        """Build and write several tables concurrently, then publish them atomically.

        The new versions share one commit record, which is written last and makes them visible.
        Tables listed in ``appended`` are appended to instead of overwritten.
        """
        staged = run_concurrently(
            self.spark, lambda name: self._write(name, builders[name]()), builders
        )
        commit = uuid.uuid4().hex
        for name, version in staged.items():
            schema = StructType.fromJson(version.schema)
            current = (
                self._require(name, _PLAIN, schema)
                if name in appended
                else _TableVersion({})
            )
            self._publish(
                name, replace(version, commit=commit), current.folders, current.loads
            )
        filesystem.write_text(self.spark, self._commit_file(commit), "")

    def create_if_absent(
        self, name: str, builder: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the table, first building it if it does not exist."""
        return self.read(name) if self.exists(name) else self.replace(name, builder())

    def create_empty(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self._publish(name, _TableVersion(schema.jsonValue()))

    def append(self, name: str, df: DataFrame, load: str, batch_id: int = 0) -> None:
        """Append ``df`` to the table, unless this batch of ``load`` was already applied."""
        current = self._require(name, _PLAIN, df.schema)
        if _is_pending(name, current, load, batch_id):
            self._publish(
                name,
                self._write(name, df),
                current.folders,
                current.loads | {load: batch_id},
            )
            if len(current.folders) + 1 >= MERGED_AT_ONCE:
                self._merge_recent(name)

    def revise(self, name: str, df: DataFrame, load: str, batch_id: int = 0) -> None:
        """Overwrite the table with ``df``, unless this batch of ``load`` was already applied."""
        current = self._require(name, _PLAIN, df.schema)
        if _is_pending(name, current, load, batch_id):
            self._publish(
                name, self._write(name, df), loads=current.loads | {load: batch_id}
            )

    def loads(self, name: str) -> list[str]:
        """Return the names of the table's loads, in the order they were first applied."""
        return list(self._require(name).loads)

    def compact(self, name: str) -> None:
        """Compact the table into a single directory, preserving its load history."""
        current = self._require(name, _PLAIN)
        self._publish(name, self._write(name, self.read(name)), loads=current.loads)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> DataFrame:
        """Atomically overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        schema = df.drop(WRITER_COLUMN).schema
        existing_folders = (
            self._require(name, _PARTITIONED, schema).folders
            if self.exists(name)
            else {}
        )
        self._publish(name, self._write(name, df, partition_expr), existing_folders)
        return self.read(name)

    def stream_into(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to the table with exactly-once semantics."""
        path = self._folder(name, _STREAMED)
        if not self.exists(name):
            filesystem.make_folder(self.spark, path)
            schema = stream_df.schema.jsonValue()
            self._publish(
                name, _TableVersion(schema, _STREAMED, folders={_STREAMED: _STREAMED})
            )
        self._require(name, _STREAMED, stream_df.schema)
        return stream_df.writeStream.format(self.file_format.name).options(
            path=path,
            checkpointLocation=self.checkpoint_folder(name),
            **self.file_format.options,
        )

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return self._folder(name, "checkpoint")

    def fixed_setting(self, name: str, setting: str, initial_value: int) -> int:
        """Return a setting that is pinned on first use because the streaming state depends on it."""
        path = self._folder(name, f"{setting}.txt")
        if not filesystem.exists(self.spark, path):
            self._write_whole(name, path, str(initial_value))
        return int(filesystem.read_text(self.spark, path))

    def _folder(self, name: str, *path_parts: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"Not a table name: {name!r}")
        return "/".join((self.root, name, *path_parts))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )

    def _version_file(self, name: str, number: int) -> str:
        return self._folder(name, f"version-{number}.json")

    def _commit_file(self, commit: str) -> str:
        return f"{self.root}/commit-records/{commit}"

    def _last_number(self, name: str) -> int:
        """Find the latest version by binary search; numbers are contiguous, so no listing is needed.

        The search resumes from the last version seen, so its cost does not grow as a stream runs.
        """

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._version_file(name, number))

        last_seen, step = self._last_seen.get(name, 0), 1
        if last_seen and is_missing(last_seen):
            last_seen = 0
        while not is_missing(last_seen + step):
            step *= 2
        latest = (
            bisect_left(
                range(last_seen + step),
                True,
                lo=last_seen + step // 2 + 1,
                key=is_missing,
            )
            - 1
        )
        self._last_seen[name] = latest
        return latest

    def _current(self, name: str) -> _TableVersion | None:
        for number in range(self._last_number(name), 0, -1):
            text = filesystem.read_text(self.spark, self._version_file(name, number))
            version = _TableVersion(**json.loads(text))
            commit = version.commit
            if commit is None or filesystem.exists(
                self.spark, self._commit_file(commit)
            ):
                return version
        return None

    def _merge_recent(self, name: str) -> None:
        """Run tiered compaction: merge the newest directories while enough of them share a tier.

        This keeps both the directory count and write amplification logarithmic.
        """
        while True:
            current = self._require(name)
            recent_keys = list(current.folders)[-MERGED_AT_ONCE:]
            tiers = {key.count(_MERGE_MARKER) for key in recent_keys}
            if len(recent_keys) < MERGED_AT_ONCE or len(tiers) > 1:
                return
            compacted = self._write(
                name, self._read_folders(name, current, recent_keys).hint("rebalance")
            )
            tier_prefix = _MERGE_MARKER * (tiers.pop() + 1)
            compacted_folders = {
                tier_prefix + key: path for key, path in compacted.folders.items()
            }
            retained_folders = {
                key: path
                for key, path in current.folders.items()
                if key not in recent_keys
            }
            self._publish(
                name,
                replace(compacted, folders=compacted_folders),
                retained_folders,
                current.loads,
            )

    def _read_folders(
        self, name: str, version: _TableVersion, keys: Container[str]
    ) -> DataFrame:
        paths = [
            self._folder(name, path)
            for key, path in version.folders.items()
            if key in keys
        ]
        return self._reader().schema(StructType.fromJson(version.schema)).load(paths)

    def _require(
        self, name: str, kind: str | None = None, schema: StructType | None = None
    ) -> _TableVersion:
        version = self._current(name)
        if version is None:
            raise MissingTableError(f"No table {name} in {self.root}")
        if kind not in (None, version.kind):
            raise ValueError(
                f"This needs a {kind} table, but {name} is {version.kind}."
            )
        if schema is not None:
            _validate_schema(name, schema, StructType.fromJson(version.schema))
        return version

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column | None = None,
        measures: Measures | None = None,
    ) -> _TableVersion:
        """Write ``df`` to a new directory, verify it and return an unpublished table version."""
        dir_name = f"data-{uuid.uuid4().hex}"
        path = self._folder(name, dir_name)
        output_df = df
        if partition_expr is not None:
            output_df = df.withColumn(
                _PARTITION_COLUMN, url_encode(partition_expr.cast("string"))
            )
            output_df = (
                _repartition_for_write(output_df)
                if self.file_format.gathers_partitions
                else output_df
            )
            df = df.drop(WRITER_COLUMN)
            output_df = output_df.drop(WRITER_COLUMN)
        observation = Observation()
        writer = output_df.observe(observation, count("*").alias("rows")).write
        writer = writer.format(self.file_format.name).options(
            **self.file_format.options
        )
        if partition_expr is None:
            writer.save(path)
            kind, folders = _PLAIN, {dir_name: dir_name}
        else:
            writer.partitionBy(_PARTITION_COLUMN).save(path)
            kind = _PARTITIONED
            folders = self._partitions(path, dir_name)
        self._verify(
            name, folders.values(), df.schema, observation.get["rows"], measures
        )
        return _TableVersion(df.schema.jsonValue(), kind, folders)

    def _partitions(self, path: str, dir_name: str) -> dict[str, str]:
        folders = filesystem.list_names(self.spark, path)
        return {
            unquote_plus(unquote(match["value"] or "")): f"{dir_name}/{match.string}"
            for match in filter(None, map(_PARTITION_DIR_PATTERN.fullmatch, folders))
        }

    def _verify(
        self,
        name: str,
        folders: Iterable[str],
        schema: StructType,
        expected_count: int,
        measures: Measures | None,
    ) -> None:
        paths = [self._folder(name, folder) for folder in folders]
        read_schema = None if paths and self.file_format.stores_types else schema
        stored_df = self._reader().load(paths, schema=read_schema)
        _validate_schema(name, stored_df.schema, schema)
        if measures is None:
            actual_count = stored_df.count()
        else:
            summary_df = _aggregate(name, stored_df, measures)
            metrics = summary_df.toArrow()
            actual_count = metrics["total_rows"][0].as_py()
            metrics_df = self.spark.createDataFrame(metrics, summary_df.schema)
            self._measured[name, measures] = paths, metrics_df
        if actual_count != expected_count:
            raise VerificationError(
                f"Wrote {expected_count} rows to {name} but read back {actual_count}."
            )
        log.info(
            "Verified %s: %d rows of %s", name, actual_count, schema.simpleString()
        )

    def _publish(
        self,
        name: str,
        staged_version: _TableVersion,
        retained_folders: dict[str, str] | None = None,
        loads: dict[str, int] | None = None,
    ) -> None:
        folders = (retained_folders or {}) | staged_version.folders
        version = replace(staged_version, folders=folders, loads=loads or {})
        version_path = self._version_file(name, self._last_number(name) + 1)
        self._write_whole(name, version_path, json.dumps(asdict(version)))

    def _write_whole(self, name: str, path: str, text: str) -> None:
        temp_path = self._folder(name, f"draft-{uuid.uuid4().hex}")
        filesystem.write_text(self.spark, temp_path, text)
        filesystem.rename(self.spark, temp_path, path)


def _aggregate(name: str, df: DataFrame, measures: Measures) -> DataFrame:
    return df.agg(count("*").alias("total_rows"), *measures(name, df))


def _is_pending(name: str, version: _TableVersion, load: str, batch_id: int) -> bool:
    if version.loads.get(load, -1) < batch_id:
        return True
    log.info(
        "Skipped batch %d of load %s: table %s already has it", batch_id, load, name
    )
    return False


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Spread each partition over a few tasks to avoid both small files and a single-task write.

    Adaptive query execution then coalesces small shuffle partitions and splits skewed ones.
    A DataFrame that is already repartitioned for writing is not shuffled again.
    """
    if WRITER_COLUMN in df.columns:
        return df
    salted_df = df.withColumn(
        WRITER_COLUMN, spark_partition_id() % _WRITERS_PER_PARTITION
    )
    return salted_df.hint("rebalance", _PARTITION_COLUMN, WRITER_COLUMN)


def _validate_schema(name: str, found: StructType, expected: StructType) -> None:
    if found.simpleString() != expected.simpleString():
        raise VerificationError(
            f"Table {name} needs {expected.simpleString()}, not {found.simpleString()}."
        )
