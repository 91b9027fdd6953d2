"""Ticker renames. ``aliases`` has at most one ``new_symbol`` for each ``old_symbol``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    when,
)

from reelmarket.operators.cleaning import stack
from reelmarket.operators.graph import find_connected_components, resolve_chains
from reelmarket.operators.joins import lookup_join
from reelmarket.scratch import materialize


def apply_renames(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply a single rename hop to all symbols, keeping the original as ``source_symbol``."""
    renames = aliases.select(col("old_symbol").alias("symbol"), "new_symbol")
    renamed = lookup_join(df, renames, "symbol", "left").withColumns(
        {"source_symbol": col("symbol"), "symbol": coalesce("new_symbol", "symbol")}
    )
    return renamed.select(*df.columns, "source_symbol")


def summarize_renames(prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Count prices, listings, renamed rows and source symbols per symbol, after renaming."""

    def count_rows(df: DataFrame, count_column: str) -> DataFrame:
        with_symbol = df.dropna(subset="symbol")
        return with_symbol.groupBy("symbol", "source_symbol").agg(
            count("*").alias(count_column)
        )

    counts = stack(
        [count_rows(prices, "prices"), count_rows(directory, "listings")]
    ).fillna(0)
    is_renamed = col("symbol") != col("source_symbol")
    renamed_rows = when(is_renamed, col("prices") + col("listings")).otherwise(0)
    return counts.groupBy("symbol").agg(
        F.sum("prices").alias("price_count"),
        F.sum("listings").alias("listing_count"),
        F.sum(renamed_rows).alias("renamed_count"),
        count_distinct("source_symbol").alias("source_symbols"),
    )


def resolve_renames(aliases: DataFrame, prices: DataFrame) -> DataFrame:
    """Resolve every priced or renamed symbol to its final symbol, and flag rename cycles."""
    chains = resolve_chains(_aliases_to_edges(aliases)).toDF("symbol", "target", "hops")
    chains = chains.withColumn("in_loop", isnull("target"))
    priced = prices.select("symbol", lit(1).alias("line"))
    renamed = aliases.select(col("old_symbol").alias("symbol"))
    symbols = (
        stack([priced, renamed])
        .groupBy("symbol")
        .agg(count("line").alias("price_count"))
    )

    resolved = symbols.join(chains, "symbol", "left").fillna(False, ["in_loop"])
    is_acyclic = ~col("in_loop")
    return resolved.select(
        "symbol",
        when(is_acyclic, coalesce("target", "symbol")).alias("final_symbol"),
        when(is_acyclic, coalesce("hops", lit(0))).cast("int").alias("hops"),
        "in_loop",
        "price_count",
    )


def group_symbols_by_company(directory: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group symbols into connected components linked by shared security names and renames.

    Symbols that share a name are linked to that name's minimum symbol rather than pairwise, so
    the edge count is linear in the number of symbols.
    """
    listings = (
        directory.select(col("symbol").alias("node"), "security_name")
        .dropna()
        .distinct()
    )
    min_symbols = listings.groupBy("security_name").agg(F.min("node").alias("target"))
    name_edges = lookup_join(listings, min_symbols, "security_name").select(
        "node", "target"
    )
    roots = find_connected_components(
        name_edges.union(_aliases_to_edges(aliases))
    ).toDF("symbol", "root")

    renamed = aliases.select(explode(array("old_symbol", "new_symbol")).alias("symbol"))
    symbols = directory.select("symbol").union(renamed).dropna().distinct()
    members = materialize(
        symbols.join(roots, "symbol", "left").select(
            "symbol", coalesce("root", "symbol").alias("group_symbol")
        )
    )
    sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    return lookup_join(members, sizes, "group_symbol").select(
        *members.columns, "group_size"
    )


def _aliases_to_edges(aliases: DataFrame) -> DataFrame:
    return aliases.select(
        col("old_symbol").alias("node"), col("new_symbol").alias("target")
    )
