"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, one bit per language in each byte, so a few lookups return the
bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for each filter's false positive rate, and the highest-scoring language is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from reelmarket.llm.arrays import lengths_to_offsets, run_offsets
from reelmarket.llm.documents import select_id_and_text
from reelmarket.llm.tasks import Columns, collect_as_arrow, map_groups, map_texts, store

UNDETERMINED = "und"

# Maximum n-gram length. One n-gram of each odd length is centred on every letter.
MAX_ORDER = 5

# Limit on the combined size of all filters, because they are broadcast.
MAX_FILTER_BYTES = 256 << 20

# Odd constants for multiplicative hashing: one for n-grams, and one per Bloom hash function.
_GRAM_MULTIPLIER = 0x9E3779B1
_SLOT_MULTIPLIERS = (0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)

_TRAINING_CHUNK_BYTES = 2 << 20
_SCORING_CHUNK_BYTES = 64 << 10


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters, eight per plane, for ``languages`` sorted by descending document count."""

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, based only on its text.

        ``score`` estimates the fraction of the text's n-grams that belong to the predicted language.
        Ties go to the language with more training documents. A text that is null or has no letters
        gets ``und`` and 0, as do all texts if the model has no languages. Ids are passed through.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict(chunk: pa.RecordBatch) -> Iterator[Columns]:
            ngram_counts, hit_rates = self.shares(chunk["text"])
            # Append a sentinel column of -1 for the undetermined label.
            hit_rates = np.pad(hit_rates, [(0, 0), (0, 1)], constant_values=-1)
            predicted_ids = np.where(
                ngram_counts > 0, hit_rates.argmax(axis=1), len(self.languages)
            )
            scores = hit_rates.max(axis=1).clip(0, 1)
            yield {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(predicted_ids),
                "score": scores,
            }

        schema = "doc_id long, lang_pred string, score double"
        return store(
            map_texts(select_id_and_text(docs), predict, schema, _SCORING_CHUNK_BYTES)
        )

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and per-language hit rate, net of false positives."""
        letters, offsets = _encode_letters(texts)
        is_letter = letters != 0

        def count_by_text(flags: np.ndarray) -> np.ndarray:
            set_bits = np.bitwise_count(np.packbits(flags).view(np.uint64))
            return np.add.reduceat(set_bits, offsets[:-1] // 64, dtype=np.int64)

        ngram_counts = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.languages)))
        for hashes in _ngram_hashes(letters):
            ngram_counts += count_by_text(is_letter)
            slots = _bloom_filter_slots(hashes, self.planes.shape[1])
            for first_lang_id, plane in zip(
                range(0, len(self.languages), 8), self.planes
            ):
                masks = is_letter * np.uint8(0xFF)
                for slot in slots:
                    masks &= plane.take(slot)
                for lang_id in range(
                    first_lang_id, min(first_lang_id + 8, len(self.languages))
                ):
                    hits[:, lang_id] += count_by_text(masks & (1 << lang_id % 8))
        fp_rates = self.false_positive_rates
        hit_rates = (hits / np.maximum(ngram_counts, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        return ngram_counts, hit_rates.clip(0, 1)


def fit(
    docs: DataFrame, slot_bits: int = 20, min_rate: float = 1e-6, max_ratio: float = 4.0
) -> LanguageFilters:
    """Train on all rows of ``docs(text, lang)`` with a non-null language, including duplicates.

    An n-gram is added to a language's filter of ``2**slot_bits`` bits if its relative frequency in
    that language is at least ``min_rate``, and no other language uses it more than ``max_ratio``
    times as often. This keeps large corpora and foreign quotations from saturating the filters.
    """
    labelled = docs.select(
        col("text").cast("string").alias("text"),
        col("lang").cast("string").alias("lang"),
    ).filter(col("lang").isNotNull())
    max_languages = MAX_FILTER_BYTES * 8 >> slot_bits
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = collect_as_arrow(doc_counts.limit(max_languages + 1))[
        "lang"
    ].combine_chunks()
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {slot_bits} slot bits."
        )

    def count_ngrams(chunk: pa.RecordBatch) -> Iterator[Columns]:
        lang_ids = pc.index_in(chunk["lang"], languages).to_numpy()
        for lang_id in np.unique(lang_ids):
            letters, _ = _encode_letters(chunk["text"].filter(lang_ids == lang_id))
            letter_positions = np.flatnonzero(letters)
            for hashes in _ngram_hashes(letters):
                distinct_hashes, counts = np.unique(
                    hashes.take(letter_positions), return_counts=True
                )
                yield {
                    "language": np.full(len(counts), lang_id),
                    "gram": distinct_hashes,
                    "count": counts,
                }

    partial_counts = map_texts(
        labelled,
        count_ngrams,
        "language int, gram long, count long",
        _TRAINING_CHUNK_BYTES,
    )
    counts = store(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    rate = col("count") / col("total")
    selected_ngrams = (
        counts.join(broadcast(totals), "language")
        .filter(rate >= min_rate)
        .withColumn("highest_rate", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate * max_ratio >= col("highest_rate"))
    )
    return _build_filters(
        languages.to_pylist(),
        selected_ngrams.select("language", "gram"),
        1 << slot_bits,
    )


def _build_filters(
    languages: list[str], ngrams: DataFrame, slot_count: int
) -> LanguageFilters:
    """Build each language's Bloom filter on an executor, then interleave the bits on the driver."""

    def populate_filters(table: pa.Table) -> Iterator[Columns]:
        lang_ids = table["language"].to_numpy()
        hashes = table["gram"].to_numpy().astype(np.uint32)
        offsets = run_offsets(lang_ids)
        for start, end in zip(offsets, offsets[1:]):
            bits = np.zeros(slot_count, bool)
            bits[np.concatenate(_bloom_filter_slots(hashes[start:end], slot_count))] = (
                True
            )
            yield {"language": [lang_ids[start]], "bits": [np.packbits(bits).tobytes()]}

    filters = map_groups(
        ngrams.repartition("language"),
        "language",
        populate_filters,
        "language int, bits binary",
    )
    planes = np.zeros((-(-len(languages) // 8), slot_count), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_id, packed_bits in zip(*collect_as_arrow(filters).to_pydict().values()):
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        planes[lang_id // 8] |= bits << lang_id % 8
        fill_ratios[lang_id] = bits.sum() / (slot_count + 1)
    return LanguageFilters(languages, planes, fill_ratios ** len(_SLOT_MULTIPLIERS))


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points of ``texts`` (0 for non-letters) and the text offsets.

    Each text is padded to a multiple of 64, so its flags fill whole machine words and no n-gram
    crosses into the next text.
    """
    lowercased = [(text or "").lower() for text in texts.to_pylist()]
    padded = [
        text.ljust((len(text) + MAX_ORDER // 2 + 63) // 64 * 64) for text in lowercased
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letter_lookup = np.arange(code_points.max(initial=0) + 1, dtype=np.uint32)
    letter_lookup *= np.strings.isalpha(letter_lookup.view("U1"))
    return letter_lookup.take(code_points), lengths_to_offsets(
        [len(text) for text in padded]
    )


def _ngram_hashes(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each odd order, yield the 32-bit hashes of the n-grams centred on every position."""
    hashes = letters * _GRAM_MULTIPLIER
    yield hashes
    for radius in range(1, MAX_ORDER // 2 + 1):
        hashes = (hashes + np.roll(letters, radius)) * _GRAM_MULTIPLIER
        hashes = (hashes + np.roll(letters, -radius)) * _GRAM_MULTIPLIER
        yield hashes


def _bloom_filter_slots(hashes: np.ndarray, slot_count: int) -> list[np.ndarray]:
    shift = 33 - slot_count.bit_length()
    return [
        (hashes * multiplier >> shift).astype(np.intp)
        for multiplier in _SLOT_MULTIPLIERS
    ]
