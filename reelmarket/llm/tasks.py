"""Helpers for passing bounded Arrow batches to Python tasks and materializing their results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmarket.functions.columns import ColumnOrName
from reelmarket.llm.arrays import slices_by_weight
from reelmarket.scratch import materialize
from reelmarket.session import temporary_settings

# Text is transferred to Python in batches, and processed in chunks whose arrays fit in CPU cache.
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 512 << 10

# Per-row overhead added to the text size, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 64

_STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    # Once a step's result is materialized, its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Columns = dict[str, np.ndarray | pa.Array | list]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with _with_step_settings(df.sparkSession):
        return materialize(df)


def collect_as_arrow(df: DataFrame) -> pa.Table:
    """Collect ``df`` to the driver as an Arrow table. The caller must bound its size."""
    with _with_step_settings(df.sparkSession):
        return df.toArrow()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows that hold about ``chunk_bytes`` of ``text``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches, chunk_bytes):
            yield from func(chunk)

    return map_partitions(df, process_chunks, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to every record batch. Intended for narrow rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to tables of one or more complete groups, sorted by the integer ``key``.

    ``df`` must be partitioned by the key, and the caller must bound the group size. Unlike
    ``applyInArrow``, this batches small groups to avoid the overhead of one call per group.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in _iter_complete_groups(batches, key):
            yield from func(table)

    return map_partitions(df.sortWithinPartitions(key), process_groups, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, for a function that yields dicts of columns keyed by name."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, spark_schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that exceed ``chunk_bytes`` of text by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for chunk_slice in slices_by_weight(sizes + _ROW_BYTES, chunk_bytes):
            yield batch[chunk_slice]


def uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*keys), 12).cast("double") + 0.5) / 2.0**52


def bounded_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of up to ``size`` rows, selected by hashing ``keys``."""
    sample_key = uniform(*keys)
    fraction = 2 * size / max(df.count(), 1)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(size)


def _with_step_settings(spark: SparkSession) -> AbstractContextManager:
    return temporary_settings(spark, _STEP_SETTINGS)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield tables of whole groups, buffering the last group of each batch until it is complete."""
    pending, pending_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending_key != keys[0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        pending_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)
