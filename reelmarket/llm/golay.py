"""Fuzzy-match keys for 64-bit fingerprints, based on the perfect binary Golay code.

The code has 4,096 codewords of 23 bits, and every 23-bit value is within Hamming distance 3 of
exactly one. Decoding a value and its 23 one-bit neighbours gives one or six codewords. Two values
that differ in at most two bits have a common neighbour, and therefore a common codeword (Berkovich
and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000).
"""

from itertools import combinations, product

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
MAX_DISTANCE = 5

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101
_SEGMENTS = 3
_NEARBY_CODEWORD_COUNT = 6


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Return the remainders modulo the generator polynomial, which are zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        values = values ^ ((values >> (shift + CHECK_BITS)) & 1) * (_GENERATOR << shift)
    return values


def _correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to the error patterns of nearby codewords, nearest first.

    A value at distance 3 from its codeword is at distance 4 from five others. A closer value has no
    other codeword within distance 4, so its row repeats the nearest codeword's error pattern.
    """
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    correctable_errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bit_masks, weight)]
    )
    four_bit_errors = np.array([sum(flips) for flips in combinations(bit_masks, 4)])
    four_bit_errors = four_bit_errors[
        np.argsort(_syndromes(four_bit_errors), kind="stable")
    ].reshape(-1, _NEARBY_CODEWORD_COUNT - 1)
    table = np.empty((1 << CHECK_BITS, _NEARBY_CODEWORD_COUNT), np.int64)
    table[_syndromes(correctable_errors)] = correctable_errors[:, None]
    table[_syndromes(four_bit_errors[:, 0]), 1:] = four_bit_errors
    return table


_CORRECTIONS = _correction_table()


def nearby_codewords(values: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per value: its own, then those of its neighbours."""
    return (values[:, None] ^ _CORRECTIONS[_syndromes(values)]) >> CHECK_BITS


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(rows, keys)`` such that fingerprints within ``max_distance`` bits share a key.

    A fingerprint is split into three segments, and each of three hash tables treats one specially.
    By the pigeonhole principle, up to two bit errors leave one segment unchanged, so the key
    includes it verbatim. With three to five errors, at most one segment has more than two, so the
    key omits it. The other two segments are encoded as nearby codewords. Each fingerprint in a pair
    covers half of the errors, which limits how many of its segments need a neighbouring codeword.
    """
    unsigned = fingerprints.view(np.uint64)
    segments = [
        ((unsigned >> (WORD_BITS * index)) % (1 << WORD_BITS)).astype(np.int64)
        for index in range(_SEGMENTS)
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    max_perturbations = (max_distance + 1) // 2
    probes = [
        pair
        for pair in product(range(_NEARBY_CODEWORD_COUNT), repeat=2)
        if 2 - pair.count(0) <= max_perturbations
    ]
    left_indices, right_indices = np.array(probes).T

    keys_by_table = []
    for table_id, segment in enumerate(segments):
        prefix = (table_id << WORD_BITS) | (
            segment[:, None] if max_distance < _SEGMENTS else 0
        )
        left = codewords[table_id - 2][:, left_indices]
        right = codewords[table_id - 1][:, right_indices]
        keys_by_table.append((prefix << 2 * INDEX_BITS) | (left << INDEX_BITS) | right)
    keys = np.sort(np.hstack(keys_by_table), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], keys[is_distinct]
