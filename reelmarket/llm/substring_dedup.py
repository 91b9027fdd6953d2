"""Remove long passages that also occur in an earlier document, using fixed-size blocks as anchors.

1. *Index.* Split every document into non-overlapping blocks of half the minimum match length, so
   any duplicate passage contains a whole block of its source. The block hashes are the anchors.
2. *Probe.* Look up every block-sized rolling window among the anchors.
3. *Extend.* Extend each hit to the minimum match length, in every split between left and right,
   and merge the extensions that also occur in an earlier document into maximal duplicate spans.

Extensions are compared by hash, against the first document that contains them. Pairwise comparison
would be quadratic in a passage's copies, and checking only the first document with an anchor would
miss duplicates whose context that document lacks. Extensions are partitioned into fixed-size shards
by one hash and compared by 64 bits of another, so the false positive rate per extension is below
1e-12 at any corpus size. Hashes are shuffled as packed arrays, and a chunk of documents sends a hot
key for comparison only once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from reelmarket.llm.arrays import (
    GOLDEN_RATIO_64,
    SpanHasher,
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from reelmarket.llm.documents import select_id_and_text
from reelmarket.llm.tasks import BATCH_BYTES, Columns, map_groups, map_texts, store
from reelmarket.llm.words import CASE_PRESERVING_TABLE, Words, split_words, encode_utf8
from reelmarket.session import get_shuffle_partitions

# Bytes of input text per shard. A task holds all hashes of a shard in memory.
SHARD_BYTES = 8 << 20

# A probe that occurs more often than this in one chunk counts as a hit without a lookup.
MAX_SHARED_PROBES = 16

_ANCHOR, _OPEN, _SETTLED = range(3)
_PACK_SCHEMA = "shard int, role tinyint, keys binary, doc_ids binary"
_REPORT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)

# Pairs of parallel arrays: the selected keys and their document ids.
_Selections = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Sightings:
    """Hash occurrences in documents, sharded by ``routes`` and compared by ``keys``."""

    routes: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "_Sightings":
        return _Sightings(self.routes[rows], self.keys[rows], self.doc_ids[rows])

    def sorted(self) -> "_Sightings":
        return self[np.argsort(self.routes)]

    def settled(self, shard_count: int) -> Columns:
        """Pack already resolved occurrences, which pass through the shards without comparison."""
        return _partition_by_document(self.keys, self.doc_ids).packs(
            _SETTLED, shard_count
        )

    def packs(self, role: int, shard_count: int) -> Columns:
        """Pack the occurrences into one row per shard. They must be sorted by ``routes``."""
        shards = (self.routes >> 32) * shard_count >> 32
        offsets = run_offsets(shards)
        return {
            "shard": shards[offsets[:-1]],
            "role": np.full(len(offsets) - 1, role),
            "keys": _pack_binary(self.keys, offsets),
            "doc_ids": _pack_binary(self.doc_ids, offsets),
        }


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed``.

    Words are split on ASCII whitespace and compared exactly. A word is removed, with its trailing
    whitespace, if it is in a span of ``min_words`` words that also occurs in a document with a
    smaller id. Spans are matched against the original input. ``removed`` lists the maximal
    duplicate spans as word offsets ``[start, end)``.

    Shorter texts and nulls are unchanged. Duplicates within a document, or between rows with the
    same id, are kept. Rows with a null id are unchanged and excluded from matching.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word.")
    texts = select_id_and_text(docs)
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    partition_count = get_shuffle_partitions(docs.sparkSession)
    text_bytes = texts_with_id.agg(F.sum(octet_length("text"))).first()[0] or 1
    shard_count = partition_count * math.ceil(
        text_bytes / SHARD_BYTES / partition_count
    )
    block = (min_words + 1) // 2

    def map_sorted_chunks(
        df: DataFrame, func: Callable[..., Iterator[Columns]]
    ) -> DataFrame:
        # Map-side results depend on a chunk's rows, so a retried task must produce the same chunks.
        return map_texts(
            df.sortWithinPartitions("doc_id", "text"), func, _PACK_SCHEMA, BATCH_BYTES
        )

    probes = map_sorted_chunks(
        texts_with_id, partial(_index_and_probe, block, shard_count)
    )
    hits = _decide(probes, _find_anchor_hits, shard_count)
    with_hits = texts_with_id.join(hits, "doc_id")
    extensions = map_sorted_chunks(
        with_hits, partial(_extend_hits, block, min_words, shard_count)
    )
    duplicates = _decide(extensions, _find_duplicate_extensions, shard_count)
    return map_texts(
        texts.join(duplicates, "doc_id", "left"),
        partial(_remove_duplicate_spans, min_words),
        _REPORT_SCHEMA,
    )


def _decide(
    packed: DataFrame, selector: Callable[[pa.Table], _Selections], shard_count: int
) -> DataFrame:
    """Apply ``selector`` to every shard and return the selected ``keys`` grouped by document.

    The results are also shuffled in packed form, since a document's keys span all shards.
    """

    def select_and_pack(shard: pa.Table) -> Columns:
        keys, doc_ids = map(np.concatenate, zip(*selector(shard)))
        return _partition_by_document(keys.astype(np.int64), doc_ids).packs(
            _SETTLED, shard_count
        )

    def group_by_document(shard: pa.Table) -> Columns:
        keys, doc_ids = _unpack_shard(shard, _SETTLED, np.int64)
        order = np.argsort(doc_ids)
        offsets = run_offsets(doc_ids[order])
        return {
            "doc_id": doc_ids[order[offsets[:-1]]],
            "keys": to_list_array(keys[order], offsets),
        }

    selected = _map_shards(packed, select_and_pack, _PACK_SCHEMA)
    return store(
        _map_shards(selected, group_by_document, "doc_id long, keys array<long>")
    )


def _map_shards(
    packed: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    def process_shards(table: pa.Table) -> Iterator[Columns]:
        offsets = run_offsets(table["shard"].to_numpy())
        return (func(table[start:end]) for start, end in zip(offsets, offsets[1:]))

    partitioned = packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), "shard"
    )
    return map_groups(partitioned, "shard", process_shards, schema)


def _partition_by_document(keys: np.ndarray, doc_ids: np.ndarray) -> _Sightings:
    """Partition by document id, which also spreads a hot key's occurrences over all shards."""
    return _Sightings(mix64(doc_ids.view(np.uint64)), keys, doc_ids).sorted()


def _index_and_probe(
    block: int, shard_count: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit anchors and probes. Keys are 32-bit, since a false positive only costs an extension."""
    words = split_words(chunk["text"], CASE_PRESERVING_TABLE)
    doc_indices, window_starts = words.windows(block)
    hashes = SpanHasher(words.hashes())(window_starts, window_starts + block)
    windows = _Sightings(
        hashes, hashes.astype(np.uint32), chunk["doc_id"].to_numpy()[doc_indices]
    )
    is_anchor = (window_starts - words.offsets[doc_indices]) % block == 0
    yield windows[is_anchor].sorted().packs(_ANCHOR, shard_count)

    probes = windows.sorted()
    offsets = run_offsets(probes.routes)
    counts = np.diff(offsets)
    needs_lookup = np.repeat(counts <= MAX_SHARED_PROBES, counts)
    yield probes[~needs_lookup].settled(shard_count)
    needs_lookup[offsets[:-1]] = True
    yield probes[needs_lookup].packs(_OPEN, shard_count)


def _find_anchor_hits(shard: pa.Table) -> _Selections:
    """Select the probes that match an anchor, excluding blocks that only match themselves."""
    anchors, _ = _unpack_shard(shard, _ANCHOR, np.uint32)
    keys, doc_ids = _unpack_shard(shard, _OPEN, np.uint32)
    hits = np.flatnonzero(_is_in(keys, anchors))
    _, anchor_idx, hit_counts = np.unique(
        keys[hits], return_inverse=True, return_counts=True
    )
    hits = hits[hit_counts[anchor_idx] > 1]
    return [(keys[hits], doc_ids[hits]), _unpack_shard(shard, _SETTLED, np.uint32)]


def _extend_hits(
    block: int, width: int, shard_count: int, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Emit each window of ``width`` words that contains a hit."""
    words = split_words(chunk["text"], CASE_PRESERVING_TABLE)
    word_hashes = words.hashes()
    hasher = SpanHasher(word_hashes)
    doc_indices, starts = words.windows(block)
    is_hit = _is_in_parent_list(
        hasher(starts, starts + block).astype(np.uint32), doc_indices, chunk["keys"]
    )
    doc_indices = doc_indices[is_hit]
    hits = starts[is_hit]
    min_starts = np.maximum(hits + block - width, words.offsets[doc_indices])
    max_starts = np.minimum(hits, words.offsets[doc_indices + 1] - width)
    in_bounds = min_starts <= max_starts
    range_starts, range_ends = merge_spans(
        min_starts[in_bounds], max_starts[in_bounds] + 1
    )
    starts = concat_ranges(range_starts, range_ends - range_starts)

    extensions = _Sightings(
        routes=SpanHasher(mix64(word_hashes))(starts, starts + width),
        keys=hasher(starts, starts + width),
        doc_ids=chunk["doc_id"].to_numpy()[words.owners()[starts]],
    ).sorted()
    is_duplicate = _is_later_occurrence(extensions.routes, extensions.doc_ids)
    yield extensions[is_duplicate].settled(shard_count)
    earliest = extensions[~is_duplicate]
    yield earliest[run_offsets(earliest.routes)[:-1]].packs(_OPEN, shard_count)


def _find_duplicate_extensions(shard: pa.Table) -> _Selections:
    """Select the extensions that also occur in a document with a smaller id."""
    keys, doc_ids = _unpack_shard(shard, _OPEN, np.uint64)
    order = np.argsort(keys)
    duplicates = order[_is_later_occurrence(keys[order], doc_ids[order])]
    return [
        (keys[duplicates], doc_ids[duplicates]),
        _unpack_shard(shard, _SETTLED, np.uint64),
    ]


def _remove_duplicate_spans(width: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Merge each document's duplicate extensions into spans and remove them from its text."""
    words = split_words(chunk["text"], CASE_PRESERVING_TABLE)
    doc_indices, window_starts = words.windows(width)
    hashes = SpanHasher(words.hashes())(window_starts, window_starts + width)
    duplicate_starts = window_starts[
        _is_in_parent_list(hashes, doc_indices, chunk["keys"])
    ]
    starts, ends = merge_spans(duplicate_starts, duplicate_starts + width)
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    relative_bounds = [
        starts - words.offsets[doc_indices],
        ends - words.offsets[doc_indices],
    ]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(chunk)))

    texts = encode_utf8(chunk["text"])
    for row in np.unique(doc_indices):
        doc_slice = slice(offsets[row], offsets[row + 1])
        texts[row] = _remove_spans(
            texts[row], words, row, starts[doc_slice], ends[doc_slice]
        )
    is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
    yield {
        "doc_id": chunk["doc_id"],
        "text": pa.array(texts, pa.binary(), mask=is_null).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
        "removed": to_list_array(spans, offsets),
    }


def _remove_spans(
    text: bytes, words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    doc_start, doc_end = words.offsets[row : row + 2]
    offsets = np.append(
        words.starts[doc_start:doc_end] - words.text_starts[row], len(text)
    )
    kept_ranges = zip(
        [0, *offsets[ends - doc_start]], [*offsets[starts - doc_start], len(text)]
    )
    return b"".join(text[left:right] for left, right in kept_ranges)


def _is_later_occurrence(sorted_keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    offsets = run_offsets(sorted_keys)
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _is_in_parent_list(
    keys: np.ndarray, parent_indices: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Return whether each key is in the list at its parent index."""

    def combine_with_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return values.astype(np.uint64) + rows.astype(np.uint64) * GOLDEN_RATIO_64

    list_keys = combine_with_row(
        lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
    )
    return _is_in(combine_with_row(keys, parent_indices), list_keys)


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_shard(
    shard: pa.Table, role: int, key_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and document ids from a shard's packed rows with the given role."""
    packed = shard.filter(pc.equal(shard["role"], role))
    keys, doc_ids = (b"".join(packed[name].to_numpy()) for name in ("keys", "doc_ids"))
    return np.frombuffer(keys, key_type), np.frombuffer(doc_ids, np.int64)
