"""Helpers for joining narrow per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelmarket.llm.tasks import store

KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, text_hash: bigint>"

# Key bitmap size in 64-bit words. Filters out most non-matches for up to tens of millions of keys.
BITMAP_WORDS = 1 << 20


def document_key() -> Column:
    """Build a composite key that identifies a document even when IDs are null or duplicated.

    Keys sort by ID (nulls last), then by text hash. Struct comparison is null-safe for fields,
    so a plain equi-join on the key drops no rows.
    """
    return struct(
        isnull("doc_id").alias("unnumbered"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias("key")


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``."""
    return docs.select(document_key(), col("text").cast("string").alias("text"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests the input columns to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_sparse_results(
    docs: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Left-join sparse, materialized ``results`` to ``docs``, prefiltering to limit the shuffle.

    Returns the packed rows excluded by a key bitmap, and the candidate rows joined to ``results``.
    Only the fixed-size bitmap is broadcast. As it saturates, more false positives reach the join.
    """
    word_index = pmod(xxhash64("key"), lit(BITMAP_WORDS))
    bit_index = pmod(F.hash("key"), lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = store(
        results.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    docs_with_bits = (
        pack_rows(docs)
        .withColumn("word", word_index)
        .join(broadcast(bitmap), "word", "left")
    )
    is_candidate = getbit("bits", bit_index).eqNullSafe(1)
    non_candidates, candidates = (
        docs_with_bits.filter(condition).select("key", "row")
        for condition in (~is_candidate, is_candidate)
    )
    return non_candidates, candidates.join(results.hint("merge"), "key", "left")


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``rejected`` (an anti-join)."""
    rejected_keys = store(
        rejected.select("key", lit(True).alias("rejected")).distinct()
    )
    non_candidates, candidates = join_sparse_results(docs, rejected_keys)
    return non_candidates.select("row.*").union(
        candidates.filter(isnull("rejected")).select("row.*")
    )


def replace_key_with_doc_id(results: DataFrame) -> DataFrame:
    """Replace the internal document key with the original ``doc_id``."""
    return results.select(
        "key.doc_id", *(name for name in results.columns if name != "key")
    )
