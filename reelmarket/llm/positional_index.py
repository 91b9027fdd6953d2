"""A positional inverted index of a corpus, with phrase and proximity search.

The index is an ordinary table, partitioned by document: a *segment* concatenates a few megabytes
of whole documents, and has one row per term with the term's ``positions``. The row for the empty
term lists the segment's ``documents`` and their start positions. Building the index requires no
shuffle, and each posting list is bounded by the segment size, even for frequent words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline, struct, transform

from reelmarket.llm.arrays import (
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from reelmarket.llm.documents import KEY_TYPE, select_key_and_text
from reelmarket.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_groups,
    map_partitions,
    text_chunks,
)
from reelmarket.llm.words import ALPHANUMERIC_TABLE, split_words

# Number of candidate positions that a task verifies at a time.
CANDIDATES_PER_BATCH = 500_000

_DIRECTORY_TERM, _NO_TERM = "", -1
_POSITION_BITS = 32
_INDEX_SCHEMA = (
    f"segment long, term string, positions array<int>, documents array<{KEY_TYPE}>"
)
_MATCHES_SCHEMA = f"key {KEY_TYPE}, query int, start long, end long, exact boolean"


@dataclass(frozen=True)
class Phrases:
    """Word n-grams of the query texts. Each row of ``terms`` holds indices into ``vocabulary``."""

    vocabulary: pa.Array
    terms: np.ndarray
    queries: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Phrases":
        """Extract ``width``-word n-grams. A shorter text gives one phrase, an empty text none."""
        words = split_words(texts, ALPHANUMERIC_TABLE)
        encoded = words.strings().dictionary_encode()
        queries, starts, ends = words.shingles(width)
        positions = starts[:, None] + np.arange(width)
        terms = encoded.indices.to_numpy().take(positions, mode="clip")
        terms[positions >= ends[:, None]] = _NO_TERM
        distinct = np.unique(np.column_stack([queries.astype(np.int32), terms]), axis=0)
        return cls(encoded.dictionary, distinct[:, 1:], distinct[:, 0])


def build_index(docs: DataFrame) -> DataFrame:
    """Return the postings for all words in ``docs``. Materialize the table before searching it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, chunk in enumerate(
            text_chunks(batches, BATCH_BYTES), first_segment_id
        ):
            yield from _build_postings(segment_id, chunk)

    return map_partitions(select_key_and_text(docs), build_segments, _INDEX_SCHEMA)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the ``key`` and ``n_words`` of every indexed row."""
    starts = col("positions")
    doc_lengths = transform(
        "documents",
        lambda key, i: struct(
            key.alias("key"), (starts[i + 1] - starts[i]).cast("long").alias("n_words")
        ),
    )
    return index.filter(col("term") == _DIRECTORY_TERM).select(inline(doc_lengths))


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Return ``key``, ``query``, ``start``, ``end`` and ``exact`` for each matching passage.

    A match contains a phrase's words in order, with at most ``slop`` intervening words; it is
    exact if there are none. Overlapping matches with the same ``query`` and ``exact`` are merged
    into a passage covering word offsets ``[start, end)`` of its document. Phrases are broadcast.
    """
    vocabulary = phrases.vocabulary.to_pylist()
    term_ids = {
        "term": [_DIRECTORY_TERM, *vocabulary],
        "number": range(_NO_TERM, len(vocabulary)),
    }
    query_terms = index.sparkSession.createDataFrame(pa.table(term_ids))
    postings = index.join(broadcast(query_terms), "term").drop("term")

    def search_segments(table: pa.Table) -> Iterator[Columns]:
        offsets = run_offsets(table["segment"].to_numpy())
        for start, end in zip(offsets, offsets[1:]):
            yield from _Segment(table[start:end], len(phrases.vocabulary)).search(
                phrases, slop
            )

    return map_groups(
        postings.repartition("segment"), "segment", search_segments, _MATCHES_SCHEMA
    )


def _build_postings(segment_id: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = split_words(chunk["text"], ALPHANUMERIC_TABLE)
    yield {
        "segment": [segment_id],
        "term": [_DIRECTORY_TERM],
        "positions": [words.offsets.astype(np.int32)],
        "documents": to_list_array(chunk["key"], [0, len(chunk)]),
    }
    encoded = words.strings().dictionary_encode()
    terms = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(terms << _POSITION_BITS | np.arange(len(terms))).astype(
        np.int32
    )
    yield {
        "segment": np.full(len(encoded.dictionary), segment_id),
        "term": encoded.dictionary,
        "positions": to_list_array(positions, lengths_to_offsets(np.bincount(terms))),
        "documents": pa.nulls(len(encoded.dictionary), pa.list_(chunk["key"].type)),
    }


class _Segment:
    """One segment's posting lists for the query terms."""

    def __init__(self, rows: pa.Table, term_count: int) -> None:
        rows = rows.sort_by("number")
        self.documents = rows["documents"][0].values
        self.document_starts = rows["positions"][0].values.to_numpy()
        terms = rows["number"].to_numpy()[1:]
        posting_lists = rows["positions"][1:]
        lengths = pc.list_value_length(posting_lists).to_numpy()
        self.frequencies = np.zeros(term_count, np.int64)
        self.frequencies[terms] = lengths
        self.list_starts = lengths_to_offsets(self.frequencies)
        self.positions = pc.list_flatten(posting_lists).to_numpy()
        # Pack all lists into one sorted array; a trailing sentinel keeps binary searches in bounds.
        packed = np.repeat(terms << _POSITION_BITS, lengths) | self.positions
        self.postings = np.append(packed, (term_count + 1) << _POSITION_BITS)

    def search(self, phrases: Phrases, slop: int) -> Iterator[Columns]:
        padding_freq = len(self.postings)
        freqs = np.append(self.frequencies, padding_freq)[phrases.terms]
        min_freqs = freqs.min(axis=1)
        candidates = np.flatnonzero(min_freqs)
        for batch in slices_by_weight(
            min_freqs[candidates] * (slop + 1), CANDIDATES_PER_BATCH
        ):
            batch_ids = candidates[batch]
            terms = phrases.terms[batch_ids].astype(np.int64)
            phrase_idx, starts = self._intersect(
                terms, np.argsort(freqs[batch_ids], axis=1), slop
            )
            ends = self._earliest_ends(terms[phrase_idx], starts)
            gaps = ends - starts - (terms[phrase_idx] != _NO_TERM).sum(axis=1)
            is_match = (gaps <= slop) & (
                self._document_at(starts) == self._document_at(ends - 1)
            )
            for exact in (True, False):
                mask = is_match & ((gaps == 0) == exact)
                queries = phrases.queries[batch_ids[phrase_idx[mask]]]
                yield self._passages(queries, starts[mask], ends[mask], exact)

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and starts where each term is at most ``slop`` past its offset.

        Candidate starts come from the rarest term's posting list, shifted back by its offset. The
        other lists only have to be probed for the remaining candidates.
        """
        offset = rarest_first[:, 0]
        rarest = terms[np.arange(len(terms)), offset]
        phrase_idx = parent_indices(self.frequencies[rarest])
        hits = self.positions[
            concat_ranges(self.list_starts[rarest], self.frequencies[rarest])
        ]
        starts = ((hits - offset[phrase_idx])[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        is_valid = starts >= 0
        for offset in rarest_first.T[1:]:
            phrase_idx = phrase_idx[is_valid]
            starts = starts[is_valid]
            term = terms[phrase_idx, offset[phrase_idx]]
            is_valid = (term == _NO_TERM) | (
                self._wait(term, starts + offset[phrase_idx]) <= slop
            )
        is_valid &= self._wait(terms[phrase_idx, 0], starts) == 0
        return phrase_idx[is_valid], starts[is_valid]

    def _earliest_ends(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each phrase's earliest end by greedily matching each term's next occurrence."""
        ends = starts
        out_of_bounds = self.document_starts[-1] + 1
        for term in terms.T:
            next_ends = np.minimum(ends + self._wait(term, ends) + 1, out_of_bounds)
            ends = np.where(term == _NO_TERM, ends, next_ends)
        return ends

    def _wait(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance in words to each term's next occurrence, or a huge value if none."""
        search_keys = (terms << _POSITION_BITS) + positions
        return self.postings[np.searchsorted(self.postings, search_keys)] - search_keys

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_starts, positions, "right") - 1

    def _passages(
        self, queries: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool
    ) -> Columns:
        query_offsets = queries.astype(np.int64) << _POSITION_BITS
        merged_starts, merged_ends = merge_spans(
            query_offsets + starts, query_offsets + ends
        )
        queries, starts = np.divmod(merged_starts, 1 << _POSITION_BITS)
        doc_indices = self._document_at(starts)
        starts = starts - self.document_starts[doc_indices]
        return {
            "key": self.documents.take(doc_indices),
            "query": queries,
            "start": starts,
            "end": starts + merged_ends - merged_starts,
            "exact": np.full(len(starts), exact),
        }
