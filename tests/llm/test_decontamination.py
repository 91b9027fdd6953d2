"""Tests comparing positional index searches with a brute-force sliding-window scan."""

import pytest
from pyspark.sql.functions import col

from reelmarket.llm import decontamination
from reelmarket.llm.positional_index import build_index
from reelmarket.llm.tasks import store
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, to_tuples


def make_benchmark_df(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


def generate_noisy_text(rng, n_words):
    return "".join(
        rng.choice("aAbcdé") + rng.choice([" ", ", ", "_", "\n"])
        for _ in range(n_words)
    )


def test_index_records_all_term_positions(spark):
    index = build_index(table(spark, [(1, "To be, or not to BE")])).filter(
        col("term") != ""
    )
    expected = [("to", [0, 4]), ("be", [1, 5]), ("or", [2]), ("not", [3])]
    assert_same_rows(index.select("term", "positions"), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_exact_and_proximity_matches(spark, rng, configure, slop):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_noisy_text(rng, rng.randrange(30)) for _ in range(150)),
            ]
        )
    )
    items = list(
        enumerate(
            [
                None,
                "",
                "?!",
                "ONE",
                *(generate_noisy_text(rng, n) for n in (3, 4, 5, 5, 9, 12)),
            ]
        )
    )
    expected = []
    for (_, text), row in zip(docs, brute_force.find_contamination(docs, items, 5)):
        near_item_ids = [
            item_id
            for item_id, item_text in items
            if item_id not in row[3]
            for phrase in brute_force.shingles(brute_force.terms(item_text), 5)
            if brute_force.matches_with_slop(phrase, brute_force.terms(text), slop)
        ]
        expected.append((*row, sorted(set(near_item_ids))))
    actual = decontamination.contamination_report(
        table(spark, docs), make_benchmark_df(spark, items), 5, slop
    )
    assert_same_rows(actual, expected)


def test_finds_spans_in_materialized_index_with_small_blocks(spark, rng):
    first, second = ([f"{prefix}{i}" for i in range(12)] for prefix in "xy")
    near_match = " ".join([*second[:6], "inserted", *second[6:]])
    docs = [
        (1, f"{generate_text(rng, 40_000)} {' '.join(first)}"),
        (2, f"so {near_match}"),
    ]
    items = make_benchmark_df(spark, [(10, " ".join(first)), (11, " ".join(second))])
    index = store(build_index(table(spark, docs)))
    actual = decontamination.find_contaminated_spans(index, items, block_bytes=30)
    assert_same_rows(actual, [(1, 10, 40_000, 40_012, True), (2, 11, 1, 14, False)])


def test_null_and_duplicate_ids(spark):
    docs = table(
        spark, [(1, "a b"), (1, "a b"), (1, "clean"), (None, "c d e"), (None, None)]
    )
    items = make_benchmark_df(spark, [(4, "a b"), (4, "a b"), (4, "b"), (None, "d")])
    expected = [
        (1, 2, 2, [4]),
        (1, 2, 2, [4]),
        (1, 1, 0, []),
        (None, 3, 1, []),
        (None, 0, 0, []),
    ]
    assert_same_rows(
        decontamination.contamination_report(docs, items).drop("near_items"), expected
    )

    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), [(1, "clean"), (None, None)])


def test_empty_corpus_or_benchmark(spark):
    docs, items = [(1, "a b")], [(1, "a")]
    assert (
        to_tuples(
            decontamination.contamination_report(
                table(spark, []), make_benchmark_df(spark, items)
            )
        )
        == []
    )
    actual = decontamination.contamination_report(
        table(spark, docs), make_benchmark_df(spark, [])
    )
    assert to_tuples(actual) == [(1, 2, 0, [], [])]
