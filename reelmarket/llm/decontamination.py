"""Detect benchmark contamination in training documents using a positional index."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmarket.llm.documents import replace_key_with_doc_id, drop_rejected
from reelmarket.llm.positional_index import (
    Phrases,
    build_index,
    document_lengths,
    search,
)
from reelmarket.llm.tasks import collect_as_arrow, store

# Search the benchmark in blocks of roughly this many bytes of text to limit the broadcast size.
BLOCK_BYTES = 2 << 20


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and ``benchmark(item_id, text)``.

    A window is an item's n-gram of ``window_words`` words, or the whole item if shorter. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact window matches), ``items`` (sorted
    exact matches) and ``near_items`` (items that match only with up to ``slop`` words inserted).

    Null and blank texts on either side never match. Items with a null ID count toward ``n_hit``
    but are not listed, and items that share an ID are listed once. Document IDs may be null or
    duplicated: each row is evaluated on its own text.
    """
    index = store(build_index(docs))
    is_exact = col("exact")
    item_id = col("item_id")
    matches_by_doc = (
        _find_matches(index, benchmark, window_words, slop, BLOCK_BYTES)
        .groupBy("key")
        .agg(
            _count_covered_words(
                collect_set(when(is_exact, struct("start", "end")))
            ).alias("n_hit"),
            sort_array(collect_set(when(is_exact, item_id))).alias("items"),
            sort_array(collect_set(item_id)).alias("all_items"),
        )
    )
    return (
        document_lengths(index)
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
            coalesce(array_except("all_items", "items"), array()).alias("near_items"),
        )
    )


def find_contaminated_spans(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find contaminated spans in a materialized index, avoiding a corpus scan per benchmark.

    Returns ``doc_id``, ``item_id``, the word span ``[start, end)`` and an ``exact`` flag that is
    true for exact phrase matches and false for proximity matches.
    """
    return replace_key_with_doc_id(
        _find_matches(index, benchmark, window_words, slop, block_bytes)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark window, preserving all columns."""
    index = store(build_index(docs))
    return drop_rejected(
        docs, _find_matches(index, benchmark, window_words, slop, BLOCK_BYTES)
    )


def _find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
    block_bytes: int,
) -> DataFrame:
    if window_words < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    items = store(benchmark.select("item_id", "text").distinct())
    text_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    block_count = math.ceil(text_bytes / block_bytes)
    block_id_col = pmod(xxhash64("item_id", "text"), lit(block_count))

    def search_block(block_id: int) -> DataFrame:
        block = collect_as_arrow(
            items.filter((block_id_col == block_id) & (col("text") != ""))
        )
        id_columns = {
            "query": pa.array(range(len(block)), pa.int32()),
            "item_id": block["item_id"],
        }
        item_ids = broadcast(index.sparkSession.createDataFrame(pa.table(id_columns)))
        matches = search(index, Phrases.of(block["text"], window_words), slop).join(
            item_ids, "query"
        )
        return store(matches.select("key", "item_id", "start", "end", "exact"))

    return reduce(DataFrame.union, map(search_block, range(block_count)))


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        return make_state(
            acc.words + max_end - greatest(acc.reach, span.start), max_end
        )

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), add_span).words
