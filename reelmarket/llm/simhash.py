"""Near-duplicate document detection using SimHash fingerprints bucketed by Golay-code keys.

Fingerprints are deduplicated first, so a group of exact duplicates costs as much as one document.
Distinct fingerprints are bucketed by their fuzzy keys, and the Hamming distance is verified within
each bucket. No pair within the distance is missed. A bucket holds only fingerprints that are a few
bits from its key, so its size is bounded independently of the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from reelmarket.llm.arrays import lengths_to_offsets, run_offsets
from reelmarket.llm.components import EDGE_SCHEMA, UnionFind, min_per_component
from reelmarket.llm.documents import KEY_TYPE, join_sparse_results, select_key_and_text
from reelmarket.llm.golay import MAX_DISTANCE, fuzzy_keys
from reelmarket.llm.tasks import Columns, map_batches, map_groups, map_texts, store
from reelmarket.llm.words import LOWERCASE_TABLE, split_words
from reelmarket.operators.joins import lookup_join

SHINGLE_SEED = 42

# Maximum bucket size for pairwise comparison. Larger buckets are split first.
MAX_COMPARED = 64

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long), ``component_id`` and ``kept`` for every row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, which may
    be 0 to 5; above 2 the keys are much less selective. ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks that document. Null and blank texts have fingerprint
    zero and are matched like any other. Null ids sort last, and duplicate rows get the same result.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    return lookup_join(fingerprints, clusters, "node").select(
        "key.doc_id",
        col("node").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` cluster, with all its columns."""
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    is_canonical = (col("key") == col("keeper")).alias("kept")
    key_counts = (
        lookup_join(fingerprints, clusters, "node").groupBy("key", is_canonical).count()
    )
    unaffected, joined = join_sparse_results(
        docs, store(key_counts.filter("NOT kept OR count > 1"))
    )
    deduped = joined.filter("kept IS NOT FALSE").dropDuplicates(["key"])
    return unaffected.select("row.*").union(deduped.select("row.*"))


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    A shingle's words are joined by single spaces, with A-Z lower-cased. Shingles are weighted by
    frequency. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    data = np.frombuffer(words.data, np.uint8)
    in_word = data != ord(" ")
    normalized = data[1:][in_word[1:] | in_word[:-1]].tobytes()
    byte_offsets = lengths_to_offsets(words.lengths + 1)
    doc_indices, starts, ends = words.shingles(shingle_words)
    spans = zip(byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(normalized[a:b], SHINGLE_SEED) for a, b in spans], np.uint64
    )

    shingle_counts = np.bincount(doc_indices, minlength=len(texts))[:, None]
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(doc_indices * 256 + byte, minlength=len(texts) * 256)
        majority_bits.append(
            2 * (histograms.reshape(-1, 256) @ _BITS_OF_BYTE) > shingle_counts
        )
    return np.packbits(np.hstack(majority_bits)).view(np.int64)


def find_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    """
    bucketed = map_batches(
        nodes.select("node"),
        partial(_bucket_keys, max_distance),
        "bucket long, node long",
    )
    return map_groups(
        bucketed.repartition("bucket"),
        "bucket",
        partial(_verify, max_distance),
        EDGE_SCHEMA,
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint (``node``) and each fingerprint's canonical key (``keeper``)."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Shingles need a word, and the distance must be 0 to {MAX_DISTANCE}."
        )

    def hash_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "key": chunk["key"],
            "node": compute_fingerprints(chunk["text"], shingle_words),
        }

    fingerprints = store(
        map_texts(select_key_and_text(docs), hash_chunk, f"key {KEY_TYPE}, node long")
    )
    nodes = store(fingerprints.groupBy("node").agg(F.min("key").alias("first")))
    components = min_per_component(
        nodes, find_near_duplicate_edges(nodes, max_distance), "first"
    )
    canonical_key = coalesce("least", "first").alias("keeper")
    return fingerprints, store(
        nodes.join(components, "node", "left").select("node", canonical_key)
    )


def _bucket_keys(max_distance: int, batch: pa.RecordBatch) -> Columns:
    nodes = batch["node"].to_numpy()
    rows, keys = fuzzy_keys(nodes, max_distance)
    return {"bucket": keys, "node": nodes[rows]}


def _verify(max_distance: int, buckets: pa.Table) -> Iterator[Columns]:
    nodes, members = np.unique(buckets["node"].to_numpy(), return_inverse=True)
    union_find = UnionFind(len(nodes))
    fingerprints = nodes.view(np.uint64)
    for left, right in _find_close_pairs(
        buckets["bucket"].to_numpy(), members, fingerprints, max_distance
    ):
        union_find.link(left, right)
    yield union_find.links(nodes)


def _find_close_pairs(
    keys: np.ndarray, members: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join ``members`` on their sorted ``keys``, and yield the pairs within ``max_distance``.

    In an oversized bucket, the varying bits are divided into ``max_distance + 1`` bands. By the
    pigeonhole principle a close pair agrees on at least one whole band, so re-bucketing by each
    band loses no pairs.
    """
    offsets = run_offsets(keys)
    sizes = np.diff(offsets)
    bucket_ends = np.repeat(offsets[1:], sizes)
    rows = np.flatnonzero(np.repeat(sizes <= MAX_COMPARED, sizes))
    for lag in count(1):
        rows = rows[rows + lag < bucket_ends[rows]]
        if not len(rows):
            break
        left, right = members[rows], members[rows + lag]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]

    for bucket_idx in np.flatnonzero(sizes > MAX_COMPARED):
        bucket = members[offsets[bucket_idx] : offsets[bucket_idx + 1]]
        varying_mask = int(
            np.bitwise_or.reduce(fingerprints[bucket] ^ fingerprints[bucket[0]])
        )
        bits = [1 << bit for bit in range(64) if varying_mask >> bit & 1]
        for band in range(max_distance + 1):
            band_keys = fingerprints[bucket] & np.uint64(
                sum(bits[band :: max_distance + 1])
            )
            order = np.argsort(band_keys)
            yield from _find_close_pairs(
                band_keys[order], bucket[order], fingerprints, max_distance
            )
