"""Tokenize a batch of texts without allocating a Python object per word.

All separators are ASCII, so tokenization runs directly on the UTF-8 bytes. A byte translation
table maps separators to spaces and optionally folds case.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from reelmarket.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_LANE_BYTES = 8
_LANE_MASKS = np.array([256**width - 1 for width in range(_LANE_BYTES + 1)], np.uint64)

# Split on ASCII whitespace, either preserving case or lowercasing A-Z.
CASE_PRESERVING_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()

# Also split on ASCII punctuation and control characters, and lowercase A-Z.
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words stored as byte ranges of ``data``.

    Text ``i`` starts at byte ``text_starts[i]`` and contains the words from ``offsets[i]`` to
    ``offsets[i + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return parent_indices(counts), concat_ranges(self.offsets[:-1], counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's text index, start word index and exclusive end word index.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        text_indices = parent_indices(counts)
        shingle_starts = concat_ranges(self.offsets[:-1], counts)
        return (
            text_indices,
            shingle_starts,
            np.minimum(shingle_starts + width, self.offsets[1:][text_indices]),
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32))
        data_buffer = pa.py_buffer(self.data.translate(None, b" "))
        return pa.StringArray.from_buffers(len(self.starts), offsets, data_buffer)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        hashes = self._hash_lanes(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > _LANE_BYTES)
        extra_lanes = (self.lengths[long_words] - 1) // _LANE_BYTES
        word_indices = np.repeat(long_words, extra_lanes)
        byte_offsets = concat_ranges(1, extra_lanes) * _LANE_BYTES
        tail_hashes = self._hash_lanes(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(hashes, word_indices, tail_hashes)
        return hashes

    def sort_keys(self) -> np.ndarray:
        """Return integer sort keys that order the words by their first eight bytes."""
        return self._lanes(self.starts, self.lengths).byteswap()

    def with_end_marks(self) -> "Words":
        """Append an empty sentinel word to every text."""
        ends = self.offsets[1:]
        return replace(
            self,
            starts=np.insert(self.starts, ends, 0),
            lengths=np.insert(self.lengths, ends, 0),
            offsets=lengths_to_offsets(self.counts + 1),
        )

    def _lanes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        strided_view = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return strided_view[starts] & _LANE_MASKS.take(lengths, mode="clip")

    def _hash_lanes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return mix64(
            mix64(self._lanes(starts, remaining_bytes))
            + remaining_bytes.view(np.uint64)
        )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, or empty bytes for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize ``texts`` into words. Null texts produce no words."""
    encoded = encode_utf8(texts)
    data = b" ".join([b"", *encoded, b" " * _LANE_BYTES]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
    return Words(
        data, starts, lengths, np.searchsorted(starts, text_starts), text_starts[:-1]
    )
