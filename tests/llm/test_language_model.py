"""Tests for exact counts, normalization and held-out gain of the maximum-entropy language model."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelmarket.llm import language_model, maxent
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, to_tuples


def generate_sentences(rng, count, suffix_offset=0):
    """Generate three-word sentences where the first word determines the last; the middle is noise."""
    suffixes = (rng.randrange(8) for _ in range(count))
    return " ".join(
        f"Open{n} {generate_text(rng, 1)} close{(n + suffix_offset) % 8}"
        for n in suffixes
    )


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        "again " * 20_000,
        *(generate_sentences(rng, 40) for _ in range(300)),
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return language_model.fit(
        table(spark, list(enumerate(training_texts))), table_bits=16, rounds=2
    )


@pytest.mark.parametrize("max_broadcast_words", [1, 100, 1 << 20])
def test_base_scores_are_exact_for_any_broadcast_limit(
    spark, rng, model, training_texts, max_broadcast_words
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "never seen", generate_text(rng, 500)]),
        (None, "one"),
        *[(3, "ONE")] * 2,
    ]
    actual = model.score(table(spark, docs), max_broadcast_words)
    assert_same_rows(
        actual.drop("score"), brute_force.unigram_scores(training_texts, docs)
    )
    assert all(-math.inf < score < 0 for (score,) in to_tuples(actual.select("score")))


def test_skip_gram_features_predict_held_out_text(spark, model):
    docs = [
        (offset, generate_sentences(random.Random(1), 300, offset)) for offset in (0, 1)
    ]
    matched, mismatched = model.score(table(spark, docs)).orderBy("doc_id").collect()
    assert (matched.score - matched.base_score) / matched.n_tokens > 0.5
    assert (matched.score - mismatched.score) / 300 > 1
    assert matched.base_score == pytest.approx(mismatched.base_score, rel=0.01)


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    words = [f"w{slot:04}" for slot in range(maxent.SLOTS)]
    frequent_keys = maxent.tokenize(pa.array([" ".join(words[1::2])])).sort_keys()[:-1]
    weights = rng.standard_normal((256, maxent.BRANCHES), np.float32)
    model = maxent.MaxEnt(
        frequent_keys, maxent.branch_priors(rng.random(maxent.SLOTS)), weights
    )
    slots, log_probs = model.log_probabilities(
        maxent.tokenize(pa.array([f"a b {w}" for w in words]))
    )
    assert slots[2::4].tolist() == list(range(maxent.SLOTS))
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1, abs=1e-5)


def test_slot_masses_include_all_counts_and_one_oov_word_per_slot(model):
    smoothing = language_model.SMOOTHING * (model.type_count + maxent.SLOTS)
    assert model.slot_masses.sum() == pytest.approx(model.token_count + smoothing)


def test_sharded_training_beats_baseline_and_is_independent_of_partitioning(
    spark, rng, training_texts, monkeypatch
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 8000)
    docs = table(spark, list(enumerate(training_texts)))
    first, second = (
        language_model.fit(docs.repartition(n), 16, rounds=2) for n in (2, 5)
    )
    assert np.array_equal(first.maxent.weights, second.maxent.weights)
    held_out = first.score(table(spark, [(1, generate_sentences(rng, 300))])).first()
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.4


def test_empty_input(spark):
    untrained = language_model.fit(table(spark, []), table_bits=8, rounds=1)
    assert to_tuples(untrained.score(table(spark, []))) == []
    expected = [(1, 2, 0, 0.0, -2 * math.log10(maxent.SLOTS))]
    assert_same_rows(
        untrained.score(table(spark, [(1, "a")])), expected, tolerance=1e-6
    )


def test_averages_shard_updates_in_bounded_memory():
    def make_update_batch(visits, delta):
        updates = np.zeros(1000, language_model.UPDATE_DTYPE)
        updates["row"], updates["visits"], updates["change"] = (
            np.arange(1000),
            visits,
            delta,
        )
        return pa.record_batch({"updates": [updates.tobytes()]})

    batches = [make_update_batch(1, 8.0), make_update_batch(3, -4.0)] * 500
    tracemalloc.start()
    [result] = language_model.average_updates(1024, iter(batches))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result["updates"] == make_update_batch(2, -1.0)["updates"].to_pylist()
    assert peak_bytes < sum(batch.nbytes for batch in batches) / 20
