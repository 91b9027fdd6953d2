"""Read the files listed in a DataFrame, splitting large CSV files into record-aligned blocks.

Whether a newline ends a record depends on the preceding quotes, which a task that starts mid-file
cannot see. The first pass therefore probes each byte range, recording its first record offset and
final parser state for every possible initial state. Chaining these transitions resolves the actual
record boundaries, and the second pass reads the blocks between them in parallel. Only offsets are
shuffled. This is the two-pass approach described by Ge et al. in "Speculative Distributed CSV Data
Parsing for Big Data Analytics" (2019).
"""

import codecs
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from reelmarket.sources.files import batch_rows
from reelmarket.sources.quoting import (
    MAY_OPEN,
    QUOTED,
    STATES,
    UNQUOTED,
    find_first_record_end,
    advance_state,
)
from reelmarket.sources.storage import Storage

TASK_BYTES = 128 * 1024 * 1024

_PER_STATE_TYPE = pa.list_(pa.int64())
_PROBE_FIELDS = {
    "record_starts": _PER_STATE_TYPE,
    "end_states": _PER_STATE_TYPE,
    "has_quote": pa.bool_(),
}


def read_whole_files(files: DataFrame, total_bytes: int) -> DataFrame:
    """Read each file into ``content``, dropping ``uri`` and ``size`` and keeping other columns.

    ``total_bytes`` is the estimated total file size and determines the number of partitions.
    """
    return _read_ranges(
        files.withColumns({"start": lit(0), "stop": col("size")}), total_bytes
    )


def read_blocks(files: DataFrame, block_bytes: int, total_bytes: int) -> DataFrame:
    """Read files like ``read_whole_files``, but return one row per numbered ``block``."""
    step = max(block_bytes, len(codecs.BOM_UTF8))
    offset = explode(sequence(lit(0), col("size") - 1, lit(step)))
    ranges = files.withColumn("start", offset).withColumn("stop", col("start") + step)
    probed = _map_ranges(ranges, total_bytes, _probe_range, _PROBE_FIELDS)
    boundaries = probed.groupBy("uri").applyInArrow(
        _resolve_record_boundaries, ranges.drop("stop").schema
    )

    file_window = Window.partitionBy("uri").orderBy("start")
    blocks = boundaries.select(
        *files.columns,
        (row_number().over(file_window) - 1).cast("long").alias("block"),
        "start",
        coalesce(lead("start").over(file_window), "size").alias("stop"),
    )
    return _read_ranges(blocks, total_bytes)


def _read_ranges(ranges: DataFrame, total_bytes: int) -> DataFrame:
    contents = _map_ranges(
        ranges, total_bytes, lambda _, data: [data], {"content": pa.binary()}
    )
    return contents.drop("uri", "size", "start", "stop")


def _probe_range(start: int, data: bytes) -> list:
    """Return the range's ``_PROBE_FIELDS``, with a record start and end state per initial state."""
    has_quote = b'"' in data
    if start == 0:
        return [
            [0],
            [advance_state(MAY_OPEN, data.removeprefix(codecs.BOM_UTF8))],
            has_quote,
        ]
    record_ends = [find_first_record_end(state, data) for state in STATES]
    end_states = [advance_state(state, data) for state in STATES]
    return [[end and start + end for end in record_ends], end_states, has_quote]


def _resolve_record_boundaries(ranges: pa.Table) -> pa.Table:
    """Propagate the parser state through one file's ranges and return the actual record starts."""
    ranges = ranges.sort_by("start")
    probes = ranges.select(list(_PROBE_FIELDS)).to_pylist()
    ranges_with_quotes = sum(probe["has_quote"] for probe in probes)
    state, starts = MAY_OPEN, []
    for probe in probes:
        if state == QUOTED and not ranges_with_quotes:
            state = UNQUOTED
        ranges_with_quotes -= probe["has_quote"]
        starts.append(probe["record_starts"][state])
        state = probe["end_states"][state]
    files = ranges.drop_columns(["start", "stop", *_PROBE_FIELDS])
    return files.append_column("start", pa.array(starts, pa.int64())).drop_null()


def _map_ranges(
    ranges: DataFrame,
    total_bytes: int,
    map_func: Callable[[int, bytes], list],
    new_fields: dict[str, pa.DataType],
) -> DataFrame:
    """Apply ``map_func`` to each row's bytes from ``start`` to ``stop`` to add ``new_fields``."""
    schema = pa.schema([*to_arrow_schema(ranges.schema), *new_fields.items()])
    storage = Storage.of(ranges.sparkSession)

    def read_range(row: dict) -> dict:
        fs, path = storage.locate(row["uri"])
        with fs.open_input_file(path) as file:
            data = file.read_at(row["stop"] - row["start"], row["start"])
        return row | dict(zip(new_fields, map_func(row["start"], data)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from batch_rows(map(read_range, batch.to_pylist()), schema)

    parallelism = ranges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_bytes / TASK_BYTES))
    return ranges.repartition(num_partitions).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
