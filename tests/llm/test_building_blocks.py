"""Tests for the tokenization, grouping and union-find utilities shared by all corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, sqrt

from reelmarket.llm.arrays import SpanHasher, merge_spans, mix64, concat_ranges
from reelmarket.llm.components import UnionFind, min_per_component
from reelmarket.llm.tasks import bounded_sample, map_groups, store, text_chunks
from reelmarket.llm.words import (
    ALPHANUMERIC_TABLE,
    CASE_PRESERVING_TABLE,
    LOWERCASE_TABLE,
    split_words,
)
from tests.llm import brute_force
from tests.support import assert_same_rows, to_tuples

TEXTS = st.lists(st.none() | st.text("aAbZ9_.É😀 \t\n\x0b\x00\x1c \x7f", max_size=40))


@pytest.mark.parametrize(
    ("spelling", "split"),
    [
        (CASE_PRESERVING_TABLE, brute_force.words),
        (LOWERCASE_TABLE, lambda text: brute_force.words(brute_force.lower(text))),
        (ALPHANUMERIC_TABLE, brute_force.terms),
    ],
    ids=["as written", "lower case", "alphanumeric"],
)
@settings(deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_split_words_matches_regex_tokenizer(spelling, split, texts):
    words = split_words(pa.array(texts, pa.string()), spelling)
    expected = [word for text in texts for word in split(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += ["a", "a\0", "a\0\0"]
    assert len(
        set(split_words(pa.array(variants), CASE_PRESERVING_TABLE).hashes())
    ) == len(variants)


def test_span_hashes_depend_on_content_not_offset():
    values = np.random.default_rng(0).integers(1, 3, 500).astype(np.uint64)
    starts = np.arange(495)
    hashes = SpanHasher(mix64(values))(starts, starts + 6).tolist()
    spans = brute_force.ngrams(values.tolist(), 6)
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_merges_only_overlapping_spans():
    starts, ends = merge_spans(np.array([7, 0, 1, 5]), np.array([9, 5, 2, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [5, 9])
    assert concat_ranges(starts, ends - starts).tolist() == list(range(9))


def test_chunks_are_bounded_and_do_not_split_long_texts():
    texts = ["a" * 100] * 50 + ["b" * 9000] + [None] * 200
    chunks = [
        chunk["text"].to_pylist()
        for chunk in text_chunks([pa.record_batch({"text": texts})], 1000)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert max(map(len, chunks)) <= 16


def test_map_groups_does_not_split_groups_across_calls(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    df = (
        spark.range(100)
        .select(floor(sqrt("id")).alias("group"))
        .repartition(2, "group")
    )

    def count_by_group(table):
        groups, counts = table["group"].value_counts().flatten()
        yield {"group": groups, "size": counts}

    actual = map_groups(df, "group", count_by_group, "group long, size long")
    assert_same_rows(actual, [(group, 2 * group + 1) for group in range(10)])


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_tuples(bounded_sample(spark.range(0, 5000, 1, n), 40, "id")) for n in (1, 7)
    )
    assert first == second and len(first) == 40


def test_store_preserves_session_config(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    assert store(spark.range(3)).count() == 3
    assert spark.conf.get(config_key) == original_value


def test_union_find_root_is_min_id_in_component():
    left, right = np.random.default_rng(1).integers(0, 300, (2, 220))
    union_find = UnionFind(300)
    union_find.link(left[:100], right[:100])
    union_find.link(left[100:], right[100:])
    adjacency = np.zeros((300, 300), bool)
    adjacency[left, right] = adjacency[right, left] = True
    assert union_find.roots.tolist() == brute_force.connected_components(
        range(300), adjacency
    )


def test_components_merge_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = spark.range(60).select(col("id").alias("node"), (-col("id")).alias("value"))
    edges = spark.range(49).select(
        col("id").alias("node"), (col("id") + 1).alias("target")
    )
    assert_same_rows(
        min_per_component(nodes, edges, "value"), [(node, -49) for node in range(50)]
    )
