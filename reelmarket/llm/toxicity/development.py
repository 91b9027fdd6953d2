"""Build the hand-labelled development set used for cue mining."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from reelmarket.llm.arrays import SpanHasher, mix64
from reelmarket.llm.documents import select_id_and_text
from reelmarket.llm.tasks import Columns, bounded_sample, map_texts, store
from reelmarket.llm.words import ALPHANUMERIC_TABLE, split_words

_MINHASH_COLUMNS = ("first_mark", "second_mark", "third_mark")
_SHINGLE_WORDS = 5


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, toxic)`` row per labelled ID in ``docs``; conflicts resolve to toxic."""
    return store(
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )


def build_development_set(
    docs: DataFrame, resolved_labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows // 2`` ``(doc_id, toxic)`` rows per class from ``resolved_labels``.

    MinHash deduplication keeps roughly one text per group of near-duplicates. Otherwise every
    benign word in a frequently reposted toxic text would look like a toxicity cue.
    """
    clean_labels, toxic_labels = (
        bounded_sample(
            resolved_labels.filter(col("toxic") == label), max_rows // 2, "doc_id"
        )
        for label in (0, 1)
    )
    sample = select_id_and_text(docs).join(
        broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    schema = ", ".join(
        [
            "doc_id long, toxic int",
            *(f"{hash_column} long" for hash_column in _MINHASH_COLUMNS),
        ]
    )
    signatures = map_texts(sample, _compute_minhashes, schema)
    for hash_column in _MINHASH_COLUMNS:
        first_row = F.min(struct(*signatures.columns)).alias("first")
        signatures = (
            signatures.groupBy("toxic", hash_column).agg(first_row).select("first.*")
        )
    return store(signatures.select("doc_id", "toxic"))


def _compute_minhashes(chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Compute MinHash values over each text's word shingles; near-duplicates tend to share them."""
    words = split_words(chunk["text"], ALPHANUMERIC_TABLE).with_end_marks()
    doc_indices, shingle_starts, shingle_ends = words.shingles(_SHINGLE_WORDS)
    hashes = SpanHasher(words.hashes())(shingle_starts, shingle_ends)
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(chunk)))
    columns = {"doc_id": chunk["doc_id"], "toxic": chunk["toxic"]}
    for hash_column in _MINHASH_COLUMNS:
        hashes = mix64(hashes)
        columns[hash_column] = np.minimum.reduceat(hashes.view(np.int64), doc_offsets)
    yield columns
