"""Jobs that replay the raw tables through the streaming pipelines.

Each job runs in several micro-batches, stops once and resumes from its checkpoint. A replay always
starts from the first row, so it writes to a new warehouse. To read from a live directory instead,
pass the pipeline a source from ``streaming.sources``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_sum

from reelmarket.jobs.inputs import Inputs
from reelmarket.streaming import prices, releases
from reelmarket.streaming.replay import create_file_feed, create_row_feed, replay
from reelmarket.warehouse import updates
from reelmarket.warehouse.store import Warehouse


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming ticker file exactly once and summarize the loaded table per ticker."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    feed = create_file_feed(inputs.table("price_files"))
    replay(prices.load_ticker_files(warehouse, feed.stream, inputs.sector_map), feed)
    return (
        warehouse.read(prices.STOCKS_TABLE)
        .groupBy("stock_id")
        .agg(
            count("*").alias("total_rows"),
            F.max("trade_date").alias("last_date"),
            F.sum("close").alias("close_sum"),
            try_sum("volume").alias("volume_sum"),
        )
    )


def stream_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming price rows to a table, dropping duplicates caused by retries."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    feed = create_row_feed(inputs.price_lines.drop("open", "high", "low", "adj_close"))
    replay(prices.deduplicate_lines(warehouse, feed.stream), feed)
    return warehouse.read(prices.DISTINCT_LINES_TABLE)


def stream_sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily sector fact table, including volatility, as rows arrive in any order."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    feed = create_row_feed(
        inputs.price_lines.select("symbol", "trade_date", "close", "volume")
    )
    replay(
        prices.track_sector_performance(warehouse, feed.stream, inputs.listed_sectors),
        feed,
    )
    return updates.read_sector_performance(warehouse)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's latest close and price change as new rows and corrections arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    feed = create_row_feed(
        inputs.price_lines.select("line_id", "symbol", "trade_date", "close")
    )
    replay(prices.track_recent_closes(warehouse, feed.stream), feed)
    return prices.latest_quotes(warehouse)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and undated price rows per arrival date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    feed = create_row_feed(inputs.price_lines.select("trade_date", "received_at"))
    replay(prices.monitor_arrivals(warehouse, feed.stream), feed)
    return warehouse.read(prices.ARRIVALS_TABLE)


def stream_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the release-day report as new catalogue records arrive."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    feed = create_row_feed(inputs.table("movie_updates"))
    replay(
        releases.append_release_impact(warehouse, feed.stream, inputs.sector_days), feed
    )
    return warehouse.read(releases.RELEASE_IMPACT)


def stream_release_day_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the movie and price streams to get release-day quotes for watchlist tickers."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark)
    movie_feed = create_row_feed(inputs.table("movie_updates"))
    price_feed = create_row_feed(inputs.table("price_updates"))
    writer = releases.join_release_day_quotes(
        warehouse, movie_feed.stream, price_feed.stream, inputs.watch_list
    )
    replay(writer, movie_feed, price_feed)
    return warehouse.read(releases.RELEASE_DAY_QUOTES)
