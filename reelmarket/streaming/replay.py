"""Backfill by replaying a stored table through a streaming pipeline as a series of deliveries."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from reelmarket import scratch
from reelmarket.operators.joins import estimate_size_bytes
from reelmarket.session import get_shuffle_partitions, temporary_settings
from reelmarket.sources import filesystem
from reelmarket.sources.files import land_files
from reelmarket.streaming.sources import read_file_metadata_stream, read_parquet_stream

# Delivery IDs to land before each run of the streaming query. The query stops between runs.
REPLAY_SCHEDULE = ((0, 1), (2,))
_NUM_DELIVERIES = sum(map(len, REPLAY_SCHEDULE))

_MIN_PARTITIONS = 4
_PARTITION_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class ReplayFeed:
    """A directory of pending deliveries, the inbox they move to, and a stream over that inbox."""

    waiting: str
    inbox: str
    stream: DataFrame
    size: int

    def deliver(self, delivery_ids: Sequence[int]) -> None:
        """Move the given deliveries into the inbox, each with a single rename."""
        spark = self.stream.sparkSession
        delivery_dirs = {f"delivery={delivery_id}" for delivery_id in delivery_ids}
        for name in delivery_dirs.intersection(
            filesystem.list_names(spark, self.waiting)
        ):
            filesystem.rename(spark, f"{self.waiting}/{name}", f"{self.inbox}/{name}")


def create_row_feed(df: DataFrame) -> ReplayFeed:
    """Split a stored table into Parquet deliveries of roughly one micro-batch each."""
    spark = df.sparkSession
    pending_dir = f"{scratch.create_scratch_dir(spark, 'waiting')}/rows"
    df.withColumn("delivery", _round_robin_delivery_id()).write.parquet(
        pending_dir, partitionBy="delivery"
    )
    first_delivery_files = filesystem.list_names(spark, f"{pending_dir}/delivery=0")
    files_per_batch = max(
        1, sum(name.endswith(".parquet") for name in first_delivery_files)
    )
    inbox_dir = scratch.create_scratch_dir(spark, "inbox")
    stream_df = read_parquet_stream(spark, inbox_dir, df.schema, files_per_batch)
    return ReplayFeed(pending_dir, inbox_dir, stream_df, estimate_size_bytes(df))


def create_file_feed(files_df: DataFrame) -> ReplayFeed:
    """Write a stored table of ``file_path`` and ``content`` as files, split into deliveries."""
    spark = files_df.sparkSession
    path = concat(lit("delivery="), _round_robin_delivery_id(), lit("/"), "file_path")
    pending_dir = land_files(
        files_df.withColumn("file_path", path),
        scratch.create_scratch_dir(spark, "waiting"),
    )
    files_per_batch = max(1, math.ceil(files_df.count() / _NUM_DELIVERIES))
    inbox_dir = scratch.create_scratch_dir(spark, "inbox")
    return ReplayFeed(
        pending_dir,
        inbox_dir,
        read_file_metadata_stream(spark, inbox_dir, files_per_batch),
        estimate_size_bytes(files_df),
    )


def _round_robin_delivery_id() -> Column:
    """Assign delivery IDs round-robin. Retries are safe because a scan's row order is stable."""
    return monotonically_increasing_id() % _NUM_DELIVERIES


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(writer: DataStreamWriter, *feeds: ReplayFeed) -> None:
    """Run a pipeline over all deliveries of its feeds, restarting it to simulate scheduled runs."""
    spark = feeds[0].stream.sparkSession
    target_partitions = max(
        _MIN_PARTITIONS, sum(feed.size for feed in feeds) // _PARTITION_BYTES
    )
    settings = {
        # State store partitions are never coalesced, and each writes files in every micro-batch.
        "spark.sql.shuffle.partitions": min(
            get_shuffle_partitions(spark), target_partitions
        ),
        # By default, file listing launches one task per file in the micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }
    with temporary_settings(spark, settings):
        for delivery_ids in REPLAY_SCHEDULE:
            for feed in feeds:
                feed.deliver(delivery_ids)
            run_available_now(writer)
