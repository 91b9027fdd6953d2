"""Streaming pipelines for price lines and ticker files."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmarket.functions.dates import real_date, utc_day
from reelmarket.functions.numbers import percent_change
from reelmarket.operators.cleaning import nullify_non_finite
from reelmarket.operators.joins import fits_broadcast
from reelmarket.operators.ranking import get_top_n_per_group
from reelmarket.plans import deliveries
from reelmarket.plans.returns import SYMBOL_DAY_KEYS, filter_valid_closes
from reelmarket.scratch import materialize
from reelmarket.sources.csv_records import read_listed_records
from reelmarket.warehouse import updates
from reelmarket.warehouse.store import Warehouse

STOCKS_TABLE = "stocks"
DISTINCT_LINES_TABLE = "distinct_lines"
RECENT_CLOSES_TABLE = "recent_closes"
ARRIVALS_TABLE = "arrivals"

# Maximum number of ID range predicates pushed down to a scan.
MAX_ID_RANGES = 64

# Candidate range widths in bits, and the number of hash slots per width. The slot count is prime
# so that IDs a round number apart do not collide.
_RANGE_BITS = range(12, 64, 4)
_RANGE_SLOTS = 4_093

_STOCK_SCHEMA = (
    "stock_id string, trade_date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)
_RECENT_CLOSE_SCHEMA = "symbol string, trade_date date, line_id bigint, close double"


def load_ticker_files(
    warehouse: Warehouse, files: DataFrame, sector_map: DataFrame
) -> DataStreamWriter:
    """Append parsed price lines from incoming allowlisted ticker files, loading each file once.

    The stream carries only file metadata. Each micro-batch reads the files as a batch folder load
    does, so files outside the allowlist are never opened and large files are split across tasks.
    """
    ticker_filter = deliveries.select_ticker_files(sector_map)
    warehouse.create_empty(STOCKS_TABLE, StructType.fromDDL(_STOCK_SCHEMA))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = deliveries.price_lines(read_listed_records(batch_df))
        warehouse.append(STOCKS_TABLE, lines, "stream", batch_id)

    return _create_foreach_batch_writer(
        warehouse, STOCKS_TABLE, ticker_filter(files), append_batch
    )


def deduplicate_lines(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Append each ``line_id`` once, no matter how late its duplicates arrive.

    Stateful deduplication would need unbounded state and would shuffle all duplicates of a line to
    one task. Instead, each micro-batch is reduced to distinct rows and anti-joined against the
    target table. The scan is limited to the batch's ID ranges, so Parquet statistics can be used
    to skip the rest of the table.
    """
    cleaned = nullify_non_finite(lines)
    warehouse.create_empty(DISTINCT_LINES_TABLE, cleaned.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids = batch_df.select("line_id")
        existing_ids = (
            warehouse.read(DISTINCT_LINES_TABLE)
            .select("line_id")
            .filter(build_id_range_filter(ids))
        )
        # This semi join only avoids shuffling the existing IDs if the batch can be broadcast.
        if fits_broadcast(batch_df):
            existing_ids = existing_ids.join(ids.distinct(), "line_id", "left_semi")
        new_lines = (
            batch_df.distinct()
            .join(existing_ids, "line_id", "left_anti")
            .select(*cleaned.columns)
        )
        warehouse.append(DISTINCT_LINES_TABLE, new_lines, "stream", batch_id)

    return _create_foreach_batch_writer(
        warehouse, DISTINCT_LINES_TABLE, cleaned, append_batch
    )


def build_id_range_filter(ids: DataFrame) -> Column:
    """Build a predicate that covers every ``line_id`` in ``ids`` with a few narrow ranges.

    Widely scattered IDs produce fewer, wider ranges rather than no filter. The IDs are scanned
    once: the narrowest ranges are rolled up to every width, using a fixed number of hash slots.
    """
    narrowest_ranges = (
        ids.dropna()
        .groupBy(shiftright("line_id", _RANGE_BITS[0]))
        .agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"))
    )
    candidates = (
        narrowest_ranges.withColumn("bits", explode(lit(list(_RANGE_BITS))))
        .groupBy("bits", pmod(expr("shiftright(low, bits)"), lit(_RANGE_SLOTS)))
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    for range_bits in _RANGE_BITS:
        ranges = [
            (low, high) for bits, _, low, high in candidates if bits == range_bits
        ]
        is_collision_free = all(
            low >> range_bits == high >> range_bits for low, high in ranges
        )
        if is_collision_free and len(ranges) <= MAX_ID_RANGES:
            break
    predicates = (col("line_id").between(low, high) for low, high in ranges)
    return reduce(or_, predicates, lit(False))


def track_sector_performance(
    warehouse: Warehouse, lines: DataFrame, symbols: DataFrame
) -> DataStreamWriter:
    """Merge each micro-batch into the sector performance table.

    A late line changes the volatility of all later days, which no streaming window can express.
    The table therefore holds the state, and the batch ID makes replays idempotent.
    """
    updates.create_sector_performance(warehouse)
    sectors = materialize(symbols)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates.add_to_sector_performance(
            warehouse, batch_df, sectors, "stream", batch_id
        )

    return _create_foreach_batch_writer(
        warehouse, updates.SECTOR_PERFORMANCE, lines, merge_batch
    )


def track_recent_closes(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Maintain each symbol's two most recent daily closes for ``latest_quotes``.

    An older day can never re-enter the latest two, so the state needs only two rows per symbol.
    The row with the highest ``line_id`` is kept for each day, which makes replays idempotent.
    """
    warehouse.create_empty(
        RECENT_CLOSES_TABLE, StructType.fromDDL(_RECENT_CLOSE_SCHEMA)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing = warehouse.read(RECENT_CLOSES_TABLE)
        closes = (
            existing.union(filter_valid_closes(batch_df).select(*existing.columns))
            .groupBy(*SYMBOL_DAY_KEYS)
            .agg(
                F.max("line_id").alias("line_id"),
                max_by("close", "line_id").alias("close"),
            )
        )
        recent_closes = get_top_n_per_group(closes, "symbol", [desc("trade_date")], 2)
        warehouse.replace(RECENT_CLOSES_TABLE, recent_closes.select(*existing.columns))

    return _create_foreach_batch_writer(
        warehouse, RECENT_CLOSES_TABLE, lines, merge_batch
    )


def latest_quotes(warehouse: Warehouse) -> DataFrame:
    """Return each symbol's latest stored close and its percent change from the previous close."""
    recency_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    quotes = warehouse.read(RECENT_CLOSES_TABLE).select(
        *SYMBOL_DAY_KEYS,
        "close",
        lead("trade_date").over(recency_window).alias("previous_date"),
        lead("close").over(recency_window).alias("previous_close"),
        row_number().over(recency_window).alias("place"),
    )
    latest = quotes.filter(col("place") == 1).drop("place")
    return latest.withColumn(
        "price_change_percent", percent_change("close", "previous_close")
    )


def monitor_arrivals(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Count total, undated and late lines per UTC arrival date, with one state row per date."""
    arrival_date = utc_day("received_at")
    delays = lines.select(
        arrival_date.alias("arrival_date"),
        datediff(arrival_date, real_date("trade_date")).alias("delay"),
    )
    counts = delays.groupBy("arrival_date").agg(
        count("*").alias("total_rows"),
        count_if(isnull("delay")).alias("undated_rows"),
        count_if(col("delay") > 0).alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )
    warehouse.create_empty(ARRIVALS_TABLE, counts.schema)

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(ARRIVALS_TABLE, batch_df)

    return _create_foreach_batch_writer(
        warehouse, ARRIVALS_TABLE, counts, overwrite_table
    ).outputMode("complete")


def _create_foreach_batch_writer(
    warehouse: Warehouse,
    table: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    checkpoint = warehouse.checkpoint_folder(table)
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
