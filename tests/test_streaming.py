"""Streaming queries recover from a crash between writing a micro-batch and committing it."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelmarket.jobs.inputs import Inputs
from reelmarket.session import get_shuffle_partitions
from reelmarket.streaming import prices, releases
from reelmarket.streaming.replay import (
    run_available_now,
    create_file_feed,
    create_row_feed,
    replay,
)
from reelmarket.streaming.sources import read_file_metadata_stream, read_parquet_stream
from reelmarket.warehouse import updates
from tests import brute_force
from tests.support import assert_same_rows, assert_same_table, run_sql_definition


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


def run_with_crashes(warehouse, table_name, writer, *feeds):
    """Process deliveries in reverse order, one feed at a time, with simulated crashes.

    Deleting the latest checkpoint commit after each round forces Spark to replay that micro-batch.
    """
    commits_dir = Path(
        urlparse(warehouse.checkpoint_folder(table_name)).path, "commits"
    )
    for delivery_index in (2, 1, 0):
        for feed in feeds:
            feed.deliver([delivery_index])
            run_available_now(writer)
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)
    run_available_now(writer)


def test_ticker_file_load_recovers_from_crashes(warehouse, inputs, awkward_dir):
    feed = create_file_feed(inputs.table("price_files"))
    writer = prices.load_ticker_files(warehouse, feed.stream, inputs.sector_map)
    run_with_crashes(warehouse, prices.STOCKS_TABLE, writer, feed)
    files = brute_force.read_csv_files(awkward_dir, "price_files")
    expected = brute_force.prices(files, brute_force.read_sector_map(awkward_dir))
    assert_same_rows(
        warehouse.read(prices.STOCKS_TABLE), [tuple(row.values()) for row in expected]
    )


def test_loads_late_file_with_old_modification_time(spark, warehouse, inputs, tmp_path):
    input_dir = tmp_path / "inbox"
    (input_dir / "stocks").mkdir(parents=True)
    writer = prices.load_ticker_files(
        warehouse, read_file_metadata_stream(spark, str(input_dir)), inputs.sector_map
    )
    for symbol, mtime in (("AAA", 1.7e9), ("HOT", 1e9)):
        path = input_dir / "stocks" / f"{symbol}.csv"
        path.write_text("Close\n1\n")
        os.utime(path, (mtime, mtime))
        run_available_now(writer)
    assert_same_rows(
        warehouse.read(prices.STOCKS_TABLE).select("stock_id"), [("AAA",), ("HOT",)]
    )


def test_deduplication_recovers_from_crashes(warehouse, inputs, awkward_dir):
    feed = create_row_feed(inputs.price_lines)
    writer = prices.deduplicate_lines(warehouse, feed.stream)
    run_with_crashes(warehouse, prices.DISTINCT_LINES_TABLE, writer, feed)
    expected = run_sql_definition(awkward_dir, "stream_distinct_lines")
    assert_same_table(
        warehouse.read(prices.DISTINCT_LINES_TABLE).select(expected.column_names),
        expected,
    )


def test_sector_performance_recovers_from_crashes(warehouse, inputs, awkward_dir):
    feed = create_row_feed(inputs.price_lines)
    writer = prices.track_sector_performance(
        warehouse, feed.stream, inputs.listed_sectors
    )
    run_with_crashes(warehouse, updates.SECTOR_PERFORMANCE, writer, feed)
    expected = run_sql_definition(awkward_dir, "stream_sector_performance")
    assert_same_table(updates.read_sector_performance(warehouse), expected)


def test_latest_quotes_recover_from_crashes(warehouse, inputs, awkward_dir):
    feed = create_row_feed(inputs.price_lines)
    writer = prices.track_recent_closes(warehouse, feed.stream)
    run_with_crashes(warehouse, prices.RECENT_CLOSES_TABLE, writer, feed)
    assert_same_table(
        prices.latest_quotes(warehouse),
        run_sql_definition(awkward_dir, "stream_latest_quotes"),
    )


def test_arrival_monitor_recovers_from_crashes(warehouse, inputs, awkward_dir):
    feed = create_row_feed(inputs.price_lines)
    writer = prices.monitor_arrivals(warehouse, feed.stream)
    run_with_crashes(warehouse, prices.ARRIVALS_TABLE, writer, feed)
    expected = run_sql_definition(awkward_dir, "stream_arrival_monitor")
    assert_same_table(warehouse.read(prices.ARRIVALS_TABLE), expected)


def test_release_impact_recovers_from_crashes(warehouse, inputs, awkward_dir):
    feed = create_row_feed(inputs.table("movie_updates"))
    writer = releases.append_release_impact(warehouse, feed.stream, inputs.sector_days)
    run_with_crashes(warehouse, releases.RELEASE_IMPACT, writer, feed)
    expected = run_sql_definition(awkward_dir, "stream_release_impact")
    assert expected.num_rows > 0
    assert_same_table(warehouse.read(releases.RELEASE_IMPACT), expected)


def test_release_day_quotes_join_is_independent_of_arrival_order(
    warehouse, inputs, awkward_dir
):
    movie_feed, price_feed = (
        create_row_feed(inputs.table(name))
        for name in ("movie_updates", "price_updates")
    )
    writer = releases.join_release_day_quotes(
        warehouse, movie_feed.stream, price_feed.stream, inputs.watch_list
    )
    run_with_crashes(
        warehouse, releases.RELEASE_DAY_QUOTES, writer, movie_feed, price_feed
    )
    expected = run_sql_definition(awkward_dir, "stream_release_day_quotes")
    assert expected.num_rows > 0
    assert_same_table(warehouse.read(releases.RELEASE_DAY_QUOTES), expected)


def test_replay_runs_multiple_batches_and_restores_session_state(
    spark, inputs, tmp_path
):
    feed = create_row_feed(inputs.price_lines)
    batch_sizes = {}
    writer = feed.stream.writeStream.option("checkpointLocation", str(tmp_path))
    original_partitions = get_shuffle_partitions(spark)
    replay(
        writer.foreachBatch(
            lambda df, batch_id: batch_sizes.update({batch_id: df.count()})
        ),
        feed,
    )
    assert (
        list(batch_sizes) == [0, 1, 2]
        and sum(batch_sizes.values()) == inputs.price_lines.count()
    )
    assert (
        get_shuffle_partitions(spark) == original_partitions
        and not spark.streams.active
    )


def test_rejects_mixing_streaming_and_batch_writes(spark, warehouse):
    stream_df = create_row_feed(spark.range(3)).stream
    warehouse.replace("loaded", spark.range(3))
    with pytest.raises(ValueError, match="stream"):
        warehouse.stream_into("loaded", stream_df)
    warehouse.stream_into("streamed", stream_df)
    with pytest.raises(ValueError, match="stream"):
        warehouse.append("streamed", spark.range(3), "load")


def test_outlier_id_does_not_widen_id_range_filter(spark):
    history_df = spark.range(1_000_000).toDF("line_id")
    batch_df = history_df.filter("line_id = 7 OR line_id >= 990000")
    assert history_df.filter(prices.build_id_range_filter(batch_df)).count() == 10_001
    sparse_df = history_df.filter("line_id % 1000 = 0")
    assert sparse_df.filter(prices.build_id_range_filter(sparse_df)).count() == 1_000


def test_id_range_filter_scans_sparse_ids_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    numbers_rdd = spark.sparkContext.parallelize(range(-100, 100), 2)
    ids_rdd = numbers_rdd.map(lambda number: rows_read.add(1) or (number * 10**9,))
    ids_df = spark.createDataFrame(ids_rdd, "line_id bigint")
    range_filter = prices.build_id_range_filter(ids_df)
    assert rows_read.value == 200
    assert ids_df.filter(range_filter).count() == 200


def test_id_ranges_stay_separate_on_slot_collision(spark):
    colliding_id = prices._RANGE_SLOTS << prices._RANGE_BITS[0]
    history_df = spark.range(0, colliding_id + 1, colliding_id // 4).toDF("line_id")
    batch_df = history_df.filter(history_df.line_id.isin(0, colliding_id))
    assert history_df.filter(prices.build_id_range_filter(batch_df)).count() == 2


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_deduplication_keeps_null_and_extreme_ids_without_materializing(
    spark, warehouse, configure, monkeypatch, tmp_path, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    materialized_dfs = []
    monkeypatch.setattr(
        prices, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    schema = "line_id bigint, symbol string"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    writer = prices.deduplicate_lines(
        warehouse, read_parquet_stream(spark, str(input_dir), schema)
    )
    initial_rows = [
        (1, "A"),
        (1, "B"),
        (None, "A"),
        (None, "B"),
        (-(2**63), None),
        (2**63 - 1, ""),
    ]
    for batch_index, rows in enumerate(
        [initial_rows * 2, [], [*initial_rows, (1, "C"), (2, None)]]
    ):
        spark.createDataFrame(rows, schema).write.parquet(
            str(input_dir / str(batch_index))
        )
        run_available_now(writer)
    expected = [*initial_rows, (None, "A"), (None, "B"), (2, None)]
    assert_same_rows(warehouse.read(prices.DISTINCT_LINES_TABLE), expected)
    assert materialized_dfs == []
