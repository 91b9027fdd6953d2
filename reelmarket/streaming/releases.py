"""Streaming pipelines for movie catalogue records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence
from pyspark.sql.streaming import DataStreamWriter

from reelmarket.functions.numbers import finite
from reelmarket.operators.cleaning import filter_valid_dates
from reelmarket.operators.joins import fits_broadcast
from reelmarket.plans import reports, staging, star
from reelmarket.scratch import materialize
from reelmarket.warehouse.store import Warehouse

RELEASE_IMPACT = "release_impact"
RELEASE_DAY_QUOTES = "release_day_quotes"

# Streaming joins have no adaptive skew handling, so release dates are salted with this many buckets
# per core. The bucket count is part of the stream's state and is fixed when the query first starts.
SALT_BUCKETS_PER_CORE = 2


def append_release_impact(
    warehouse: Warehouse,
    records: DataFrame,
    levels: DataFrame,
    salt_buckets: int | None = None,
) -> DataStreamWriter:
    """Append every sector's release-day level for each new movie.

    The sector ``levels`` are materialized once to avoid recomputing them for every micro-batch.
    """
    movie_genres = star.explode_genres(staging.clean_movies(records))
    releases = _deduplicate_stream(
        movie_genres.select(col("title").alias("movie_title"), "release_date")
    )
    day_levels = materialize(reports.get_release_day_levels(levels))
    if fits_broadcast(day_levels):
        impact = releases.join(broadcast(day_levels), "release_date")
    else:
        num_buckets = _get_salt_bucket_count(warehouse, RELEASE_IMPACT, salt_buckets)
        impact = _salted_join_on_release_date(
            releases, "movie_title", day_levels, num_buckets
        )
    report = impact.select(
        "movie_title", "release_date", "sector_name", "average_impact"
    )
    return warehouse.stream_into(RELEASE_IMPACT, report)


def join_release_day_quotes(
    warehouse: Warehouse,
    records: DataFrame,
    lines: DataFrame,
    watch_list: DataFrame,
    salt_buckets: int | None = None,
) -> DataStreamWriter:
    """Join movie updates to watched symbols' release-day price updates and append the matches.

    Either side may arrive first. Both are filtered and projected before entering the state store.
    """
    movies = filter_valid_dates(records, "release_date").select(
        col("update_id").alias("movie_update_id"), "title", "release_date"
    )
    watched_lines = lines.join(watch_list, "symbol", "left_semi")
    quotes = filter_valid_dates(watched_lines, "trade_date").select(
        col("update_id").alias("price_update_id"),
        col("trade_date").alias("release_date"),
        "symbol",
        finite("close").alias("close"),
    )
    joined = _salted_join_on_release_date(
        _deduplicate_stream(movies, ["movie_update_id"]),
        "movie_update_id",
        _deduplicate_stream(quotes, ["price_update_id"]),
        _get_salt_bucket_count(warehouse, RELEASE_DAY_QUOTES, salt_buckets),
    )
    columns = (
        "movie_update_id",
        "price_update_id",
        "title",
        "release_date",
        "symbol",
        "close",
    )
    return warehouse.stream_into(RELEASE_DAY_QUOTES, joined.select(*columns))


def _get_salt_bucket_count(
    warehouse: Warehouse, table: str, requested: int | None
) -> int:
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    return warehouse.fixed_setting(
        table, "day_splits", requested or SALT_BUCKETS_PER_CORE * parallelism
    )


def _deduplicate_stream(stream: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a stream on ``keys``, or on all columns by default.

    Spark does not drop duplicates before the shuffle in streaming queries, so a heavily duplicated
    record would overload one task. Each Arrow batch is deduplicated first to reduce this skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def _salted_join_on_release_date(
    movies: DataFrame, salt_key: str, prices: DataFrame, num_buckets: int
) -> DataFrame:
    """Join on ``release_date``, hashing movies to one salt bucket and replicating prices to all."""
    salted_movies = movies.withColumn("split", pmod(F.hash(salt_key), lit(num_buckets)))
    replicated_prices = prices.withColumn(
        "split", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    return salted_movies.join(replicated_prices, ["release_date", "split"])
