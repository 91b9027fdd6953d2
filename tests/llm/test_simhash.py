"""Tests for SimHash fingerprints, Golay keys and clusters against pairwise Hamming distances."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelmarket.llm import golay, simhash
from reelmarket.llm.components import UnionFind
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, to_tuples


def get_blocking_key_sets(fingerprints, max_distance):
    row_indices, keys = golay.fuzzy_keys(
        np.array(fingerprints, np.uint64), max_distance
    )
    return [
        set(part.tolist())
        for part in np.split(keys, np.flatnonzero(np.diff(row_indices)) + 1)
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(rng, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\tWORDS",
        "a b c d",
        " a  b\n\nc ",
        "x y " * 40,
        generate_text(rng, 3000),
    ]
    actual = simhash.compute_fingerprints(pa.array(texts), width).view(np.uint64)
    assert actual.tolist() == [
        brute_force.compute_simhash(text, width) for text in texts
    ]


def test_nearby_codewords_match_decoded_one_bit_neighbours():
    values = np.random.default_rng(0).integers(0, 1 << 23, 300)
    for value, codewords in zip(values, golay.nearby_codewords(values)):
        neighbours = np.append(value ^ (1 << np.arange(23)), value)
        assert set(codewords) == set(golay.nearby_codewords(neighbours)[:, 0])


def test_fingerprints_within_two_bits_share_a_blocking_key(rng):
    masks = [1 << a | 1 << b for a, b in combinations(range(64), 2)] + [
        1 << a for a in range(64)
    ]
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        base_keys, *neighbour_key_sets = get_blocking_key_sets(
            [base, *(base ^ mask for mask in masks)], 2
        )
        assert all(base_keys & keys for keys in neighbour_key_sets)


@pytest.mark.parametrize("distance", range(6))
def test_random_bit_flips_preserve_a_blocking_key(rng, distance):
    bases = [rng.getrandbits(64) for _ in range(2000)]
    flipped = [
        base ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for base in bases
    ]
    assert all(
        map(
            set.intersection,
            get_blocking_key_sets(bases, distance),
            get_blocking_key_sets(flipped, distance),
        )
    )


def test_unrelated_fingerprints_rarely_share_a_blocking_key(rng):
    fingerprints = np.array([rng.getrandbits(64) for _ in range(20_000)], np.uint64)
    _, keys = golay.fuzzy_keys(fingerprints, 2)
    assert len(keys) - len(np.unique(keys)) < 10


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_oversized_buckets_preserve_connected_components(spark, rng, distance):
    base = rng.getrandbits(64)
    masks = {
        sum(1 << bit for bit in rng.sample(range(46), rng.randint(2, 5)))
        for _ in range(2500)
    }
    fingerprints = np.array([base ^ mask for mask in masks], np.uint64)
    _, keys = golay.fuzzy_keys(fingerprints, distance)
    assert np.unique(keys, return_counts=True)[1].max() > simhash.MAX_COMPARED

    nodes = np.sort(fingerprints.view(np.int64))
    edges = simhash.find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"node": nodes})), distance
    ).toArrow()
    union_find = UnionFind(len(nodes))
    union_find.link(*(np.searchsorted(nodes, column) for column in edges.columns))
    expected = brute_force.cluster_by_hamming(
        range(len(nodes)), nodes.view(np.uint64), distance
    )
    assert union_find.roots.tolist() == expected
    assert len(edges) < len(keys)


def test_document_clusters_match_brute_force(spark, rng, no_broadcast):
    original = generate_text(rng, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        *[original] * 20,
        *(f"{original} {generate_text(rng, n)}" for n in range(1, 40)),
    ]
    texts += [generate_text(rng, 50) for _ in range(30)]
    rng.shuffle(texts)
    fingerprints = [brute_force.compute_simhash(text) for text in texts]
    cluster_ids = brute_force.cluster_by_hamming(range(len(texts)), fingerprints, 2)
    assert len(set(cluster_ids)) < len(set(fingerprints))

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    expected = [
        (doc_id, signed[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in enumerate(cluster_ids)
    ]
    assert_same_rows(
        simhash.near_duplicates(table(spark, list(enumerate(texts)))), expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A b c"),
        (None, "d e f"),
        (5, "g h"),
        (9, None),
        (8, ""),
    ]
    docs = table(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(5, "a b c"), (None, "d e f"), (5, "g h"), (8, "")],
    )


def test_empty_input(spark):
    assert to_tuples(simhash.near_duplicates(table(spark, []))) == []
