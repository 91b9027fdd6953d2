"""Data quality checks that find issues in the raw tables and measure their impact on reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    split,
    struct,
    when,
    xxhash64,
)

from reelmarket.functions.dates import real_date
from reelmarket.functions.numbers import finite, is_non_negative, is_positive
from reelmarket.operators.cleaning import filter_valid_dates, nullify_non_finite, stack
from reelmarket.operators.joins import lookup_join
from reelmarket.operators.ranking import get_top_n_per_group
from reelmarket.plans.returns import SYMBOL_DAY_KEYS
from reelmarket.plans.staging import deduplicate_sector_map
from reelmarket.scratch import materialize

SAMPLE_SIZE = 100

# Relative tolerance when comparing closing prices, to allow for rounding.
CLOSE_TOLERANCE = 0.001

# HyperLogLog sketches with 2**15 registers estimate distinct counts with a 0.6% standard error.
SKETCH_BITS = 15


def get_price_rules() -> dict[str, Column]:
    """Return a mapping of validation rule name to violation condition, in reporting order."""
    return {
        "bad_date": real_date("trade_date").isNull(),
        "unknown_symbol": isnull("is_listed"),
        "bad_close": isnull("close") | ~is_positive("close"),
        "bad_range": finite("high") < finite("low"),
        "bad_volume": isnull("volume") | ~is_non_negative("volume"),
    }


def validate_prices(prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of violated rules that is empty for valid rows."""
    listed = (
        directory.select("symbol", lit(True).alias("is_listed")).dropna().distinct()
    )
    reasons = concat_ws(
        ",", *(when(violated, name) for name, violated in get_price_rules().items())
    )
    joined = lookup_join(prices, listed, "symbol", "left")
    return joined.select(*prices.columns, reasons.alias("reasons"))


def count_rule_violations(quarantined: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, including rules with no violations."""
    reasons = split("reasons", ",")
    rules = list(get_price_rules())
    counts = quarantined.agg(
        *(count_if(array_contains(reasons, r)).alias(r) for r in rules)
    )
    return counts.unpivot([], rules, "rule", "line_count")


def find_price_revisions(prices: DataFrame) -> DataFrame:
    """Find (symbol, date) keys loaded more than once and summarize how their close changed.

    Most keys are unique. Counting by key hash filters those out cheaply, so the exact distinct
    counts run only on the remaining rows.
    """
    key_hash = xxhash64(*SYMBOL_DAY_KEYS).alias("day_hash")
    hashed = prices.select(
        *SYMBOL_DAY_KEYS, "line_id", "close", "received_at", key_hash
    )
    duplicates = hashed.groupBy("day_hash").count().filter(col("count") > 1)
    candidates = lookup_join(
        hashed, materialize(duplicates.drop("count")), "day_hash", "left_semi"
    )

    cleaned = filter_valid_dates(candidates, "trade_date").withColumn(
        "close", finite("close")
    )
    # Each line_id has one close, so distinct IDs can be counted per close and then summed. Two
    # distinct counts in one aggregation would triple the rows before the shuffle.
    close_stats = cleaned.groupBy(*SYMBOL_DAY_KEYS, "close").agg(
        count("*").alias("rows"),
        count_distinct("line_id").alias("lines"),
        F.min("line_id").alias("first_line"),
        F.max("line_id").alias("last_line"),
        F.max("received_at").alias("received_at"),
    )
    daily_stats = close_stats.groupBy(*SYMBOL_DAY_KEYS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("lines").alias("line_count"),
        count("close").alias("distinct_closes"),
        min_by("close", "first_line").alias("first_close"),
        max_by("close", "last_line").alias("last_close"),
        F.max("received_at").alias("last_received_at"),
    )
    return daily_stats.filter(col("row_count") > 1)


def reconcile_closes(delivered: DataFrame, closes: DataFrame) -> DataFrame:
    """Reconcile the typed rows of a file delivery against the loaded daily closes, per symbol.

    A day is a mismatch if any of its delivered closes differs by more than ``CLOSE_TOLERANCE``.
    """
    valid_prices = delivered.filter(isnotnull("trade_date") & is_positive("close"))
    daily_ranges = valid_prices.groupBy(
        col("stock_id").alias("symbol"), "trade_date"
    ).agg(F.min("close").alias("lowest"), F.max("close").alias("highest"))
    close = col("close")
    relative_diff = greatest(col("highest") - close, close - col("lowest")) / close
    return (
        daily_ranges.join(closes, list(SYMBOL_DAY_KEYS), "left")
        .groupBy("symbol")
        .agg(
            count("*").alias("delivered_days"),
            count_if(close.isNull()).alias("unloaded_days"),
            count_if(relative_diff > CLOSE_TOLERANCE).alias("differing_days"),
            (100 * F.max(relative_diff)).alias("max_gap_percent"),
        )
    )


def profile_date_ranges(dates_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return the date range and counts of null and invalid dates, per source and overall.

    Each input DataFrame must have a single column of date strings.
    """

    def summarize(source: str, df: DataFrame) -> DataFrame:
        parsed = df.toDF("text").withColumn("day", real_date("text"))
        return parsed.agg(
            lit([source, "all"]).alias("sources"),
            count("*").alias("rows"),
            count("text").alias("texts"),
            count("day").alias("days"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )

    summaries = stack(summarize(source, df) for source, df in dates_by_source.items())
    return (
        summaries.withColumn("source", explode("sources"))
        .groupBy("source")
        .agg(
            F.sum("rows").alias("total_rows"),
            (F.sum("rows") - F.sum("texts")).alias("null_dates"),
            (F.sum("texts") - F.sum("days")).alias("bad_dates"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def compute_symbol_coverage(
    sector_map: DataFrame,
    watch_list: DataFrame,
    directory: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Report which of the four tables contain each symbol, by aggregating over their union."""
    price_stats = prices.groupBy("symbol").agg(
        count("*").alias("lines"), F.max(real_date("trade_date")).alias("last_day")
    )
    combined = stack(
        [
            price_stats,
            sector_map.select("symbol", "sector_name"),
            watch_list.select("symbol", lit(True).alias("is_watched")),
            directory.select("symbol", lit(True).alias("is_listed")),
        ]
    )
    return (
        combined.dropna(subset="symbol")
        .groupBy("symbol")
        .agg(
            F.max("sector_name").alias("sector_name"),
            (count("is_watched") > 0).alias("watched"),
            (count("is_listed") > 0).alias("listed"),
            coalesce(F.sum("lines"), lit(0)).alias("price_count"),
            F.max("last_day").alias("last_trade_date"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's missing and approximate distinct counts, in one scan per table."""

    def profile(table_name: str, column: str, dtype: str) -> Column:
        is_present = isnotnull(column)
        if dtype == "double":
            is_present &= ~isnan(column)
        sketch = hll_sketch_agg(when(is_present, xxhash64(column)), SKETCH_BITS)
        return struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(~is_present).alias("missing_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = stack(
        df.agg(
            array(*(profile(name, *column) for column in df.dtypes)).alias("columns")
        )
        for name, df in tables.items()
    )
    return profiles.select(inline("columns"))


def sample_per_sector(
    prices: DataFrame, sector_map: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a uniform sample of up to ``sample_size`` distinct rows from each sector.

    Rows with the lowest ``line_id`` hashes are selected, so the sample does not depend on input
    order or partitioning.
    """
    columns = ["line_id", "symbol", "trade_date", "close"]
    mapped = lookup_join(
        prices.select(*columns), deduplicate_sector_map(sector_map), "symbol"
    ).distinct()
    sector_counts = mapped.groupBy("sector_name").agg(count("*").alias("sector_lines"))
    hash_order = [xxhash64("line_id"), "line_id"]
    selected = get_top_n_per_group(
        mapped, "sector_name", hash_order, sample_size, "draw_no"
    )
    sample = selected.join(sector_counts, "sector_name")
    return nullify_non_finite(
        sample.select("sector_name", "draw_no", "sector_lines", *columns)
    )
