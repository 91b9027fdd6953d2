"""Tests for writing and upserting current prices: shuffle count, partition skew and file count."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, format_string, least, lit, spark_partition_id

from reelmarket.warehouse import month_layout, updates
from reelmarket.warehouse.month_layout import MonthLayout
from tests.support import assert_same_rows, get_final_plan, to_tuples

PRICE_LINE_SCHEMA = "id bigint, symbol string, trade_date string, close double"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, no_broadcast):
    monkeypatch.setattr(month_layout, "MIN_TASK_ROWS", 4)


def to_delivery_df(df, id_column):
    value_columns = dict.fromkeys(
        ["open", "high", "low", "adj_close", "volume"], col("close")
    )
    return df.withColumns(value_columns).withColumnRenamed("id", id_column)


def make_skewed_prices(spark):
    """Return one price row for each of 6,000 symbols, with more than half dated in December."""
    month = least(col("id") % 24 + 1, lit(12))
    return spark.range(6_000).select(
        "id",
        col("id").cast("string").alias("symbol"),
        format_string("2021-%02d-01", month).alias("trade_date"),
        col("id").cast("double").alias("close"),
    )


def test_each_write_shuffles_the_table_once(spark, warehouse, monkeypatch):
    written_dfs = []
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, path: (written_dfs.append(self._df), original_save(self, path)),
    )
    updates.init_current_prices(
        warehouse, to_delivery_df(make_skewed_prices(spark), "line_id")
    )
    merged_df = updates.merge_prices(
        warehouse, to_delivery_df(make_skewed_prices(spark), "update_id")
    )
    # Two of the merge's three exchanges shuffle the updates.
    assert [get_final_plan(df).count("Exchange") for df in written_dfs] == [1, 3]
    assert to_tuples(merged_df.groupBy("origin").count()) == [("updated", 6_000)]
    assert len(merged_df.inputFiles()) <= 32 + 12


def test_skewed_month_is_split_into_balanced_partitions(spark):
    prices_df = make_skewed_prices(spark)
    partition_counts = (
        MonthLayout(prices_df).deal(prices_df).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert len(sizes) == 32 and max(sizes) < 1.5 * 6_000 / 32


def test_hot_key_is_deduplicated_before_repartitioning(spark, warehouse, monkeypatch):
    repartition_inputs = []
    original_deal = MonthLayout.deal
    monkeypatch.setattr(
        MonthLayout,
        "deal",
        lambda self, df: repartition_inputs.append(df) or original_deal(self, df),
    )
    duplicates_df = spark.range(6_000, 9_000).selectExpr(
        "id", "'HOT'", "'2021-03-01'", "double(id)"
    )
    prices_df = to_delivery_df(
        make_skewed_prices(spark).union(duplicates_df), "line_id"
    )
    stored_df = updates.init_current_prices(warehouse, prices_df)
    assert repartition_inputs[0].count() == stored_df.count() == 6_001
    assert to_tuples(stored_df.filter("symbol = 'HOT'").select("close")) == [(8_999.0,)]


@pytest.mark.parametrize("copies", [1, 5])
def test_merge_handles_null_keys_duplicates_and_edge_case_dates(
    spark, warehouse, copies
):
    base_rows = [
        (1, "A", "2021-01-04", 1.0),
        (2, "A", "2021-01-04", None),
        (3, None, "2021-01-04", 3.0),
        (None, "B", "2021-01-04", 4.0),
        (5, "", "0001-01-01", 5.0),
        (6, "A", "2021-02-30", 6.0),
        (7, "A", None, 7.0),
    ]
    update_rows = [
        (1, None, "2021-01-04", 8.0),
        (2, "", "0001-01-01", None),
        (3, "A", "9999-12-31", 9.0),
    ]
    base_df = to_delivery_df(
        spark.createDataFrame(base_rows * copies, PRICE_LINE_SCHEMA), "line_id"
    )
    updates_df = to_delivery_df(
        spark.createDataFrame(update_rows * copies, PRICE_LINE_SCHEMA), "update_id"
    )
    updates.init_current_prices(warehouse, base_df)
    updates.merge_prices(warehouse, updates_df.limit(0))
    merged_df = updates.merge_prices(warehouse, updates_df)
    expected = [
        ("A", date(2021, 1, 4), None, "base"),
        (None, date(2021, 1, 4), 3.0, "base"),
        (None, date(2021, 1, 4), 8.0, "inserted"),
        ("B", date(2021, 1, 4), None, "base"),
        ("", date.min, None, "updated"),
        ("A", date.max, 9.0, "inserted"),
    ]
    assert_same_rows(
        merged_df.select("symbol", "trade_date", "close", "origin"), expected
    )
