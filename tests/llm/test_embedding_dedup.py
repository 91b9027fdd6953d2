"""Tests comparing near-duplicate embedding detection with all-pairs cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelmarket.llm import embedding_dedup
from tests.llm import brute_force
from tests.support import assert_same_rows, to_tuples


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return df.withColumns(
        {name: lit("extra") for name in ("node", "digest", "count", "core")}
    )


def rotate_vector(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("core_sample", [0, 2048], ids=["tiles alone", "with cores"])
def test_finds_all_links_in_large_clusters(spark, core_sample):
    rng = np.random.default_rng(0)
    centroid, duplicate = rng.standard_normal((2, 32))
    vectors = [
        *(rotate_vector(rng, centroid, 0.995) for _ in range(150)),
        *(rotate_vector(rng, centroid, 0.981) for _ in range(12)),
        *[duplicate] * 40,
        *(rotate_vector(rng, duplicate, 0.99) * 3 for _ in range(3)),
        *rng.standard_normal((200, 32)),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 5 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    actual = embedding_dedup.find_near_duplicates(
        make_embeddings_df(spark, rows),
        recall=0.99999,
        block_size=16,
        core_sample=core_sample,
    )
    assert_same_rows(actual, brute_force.cluster_by_cosine(rows, 0.93))


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    rows = []
    for pair_id, base in enumerate(rng.standard_normal((600, 64))):
        neighbor = rotate_vector(rng, base, 0.9301 if pair_id < 400 else 0.9299)
        rows += [
            (2 * pair_id, base.tolist(), 0),
            (2 * pair_id + 1, neighbor.tolist(), 0),
        ]
    link_counts = {
        row[0]: row[1]
        for row in to_tuples(
            embedding_dedup.find_near_duplicates(make_embeddings_df(spark, rows))
        )
    }
    assert sum(link_counts[vec_id] == 1 for vec_id in range(800)) >= 0.98 * 800
    assert not any(link_counts[vec_id] for vec_id in range(800, 1200))


@pytest.mark.parametrize("count", [1, 10**4, 10**7, 10**10])
def test_lsh_params_scale_to_maintain_recall(count):
    n_tables, n_bits = embedding_dedup.choose_lsh_params(count, 0.93, 0.99)
    assert count / 2**n_bits <= embedding_dedup.BUCKET_SIZE
    assert (1 - (1 - math.acos(0.93) / math.pi) ** n_bits) ** n_tables <= 0.01


def test_edge_case_rows(spark, no_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    expected_invalid = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e30, 2e30], 1),
        (32, [1.0, 2.0, 0.0], 1),
    ]
    expected_valid = [
        (31, 2, 30, False),
        (31, 2, 30, False),
        (30, 2, 30, True),
        (32, 0, 32, True),
    ]
    assert_same_rows(
        embedding_dedup.find_near_duplicates(make_embeddings_df(spark, rows)),
        expected_invalid + expected_valid,
    )


def test_empty_input(spark):
    assert (
        embedding_dedup.find_near_duplicates(make_embeddings_df(spark, [])).count() == 0
    )


def test_pairs_are_deduplicated_across_passes(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((60, 32)), 3, axis=0) + rng.normal(
        0, 0.05, (180, 32)
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    expected = [
        (vec_id, 2, vec_id - vec_id % 3, vec_id % 3 == 0) for vec_id in range(180)
    ]
    for tables_per_pass in (4, 100):
        actual = embedding_dedup.find_near_duplicates(
            embeddings, tables_per_pass=tables_per_pass
        )
        assert_same_rows(actual, expected)
