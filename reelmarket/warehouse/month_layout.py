"""Partition prices so that key matching and the month-partitioned write share one shuffle."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    get,
    least,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType

from reelmarket.functions.columns import array_literal
from reelmarket.session import get_shuffle_partitions
from reelmarket.warehouse.store import WRITER_COLUMN

# A task that aggregates, sorts and writes holds up to three copies of its rows, so each task is
# sized to a fraction of a shuffle partition.
TASKS_PER_SHUFFLE_PARTITION = 4
MIN_TASK_ROWS = 10_000

_DAYS_PER_MONTH = 31


class MonthLayout:
    """A range partitioning of price data by month into similarly sized tasks.

    Small months share a task and large ones are split by symbol, so a write produces about one file
    per month plus one per task. Size estimation scans only the keys and collects one row per month.
    """

    def __init__(self, prices_df: DataFrame) -> None:
        symbol_counts_df = prices_df.groupBy(
            _month_start().alias("month"), "symbol"
        ).count()
        month_stats_df = symbol_counts_df.groupBy("month").agg(
            F.sum(least("count", lit(_DAYS_PER_MONTH))).alias("size"),
            F.max("count").alias("most_lines"),
        )
        self._months = sorted(month_stats_df.collect())
        self._size = sum(stats.size for stats in self._months)
        max_tasks = TASKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(
            prices_df.sparkSession
        )
        self._task_rows = max(MIN_TASK_ROWS, math.ceil(self._size / max_tasks))

    def is_crowded(self) -> Column:
        """Flag rows in skewed months, where one symbol's row count exceeds the target task size."""
        skewed_months = [
            stats.month for stats in self._months if stats.most_lines > self._task_rows
        ]
        if not skewed_months:
            return lit(False)
        return array_contains(array_literal(skewed_months, DateType()), _month_start())

    def deal(self, prices_df: DataFrame) -> DataFrame:
        """Repartition prices in this layout's months, adding the partition ID as ``WRITER_COLUMN``.

        An aggregation or join whose keys include that column needs no additional shuffle.
        """
        months = array_literal([stats.month for stats in self._months], DateType())
        month_sizes = [stats.size for stats in self._months]
        month_index = array_position(months, _month_start()).cast("int") - 1
        month_offset = get(
            array_literal(list(accumulate(month_sizes, initial=0)), LongType()),
            month_index,
        )
        symbol_offset = pmod(
            xxhash64("symbol"), get(array_literal(month_sizes, LongType()), month_index)
        )
        assigned_df = prices_df.withColumn(
            WRITER_COLUMN,
            ((month_offset + symbol_offset) / self._task_rows).cast("int"),
        )
        return assigned_df.repartitionById(
            max(1, math.ceil(self._size / self._task_rows)), WRITER_COLUMN
        )


def _month_start() -> Column:
    return trunc("trade_date", "month")
