"""Tests for substring deduplication against a brute-force sliding-window reference."""

import pytest

from reelmarket.llm import substring_dedup
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, to_tuples


def assert_matches_brute_force(spark, docs, width):
    rows = to_tuples(substring_dedup.find_repeated_passages(table(spark, docs), width))
    normalized = sorted(
        (doc_id, " ".join(brute_force.words(text)), *counts)
        for doc_id, text, *counts, _ in rows
    )
    expected = brute_force.remove_duplicate_passages(docs, width)
    assert normalized == expected
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)


@pytest.mark.parametrize("width", [1, 2, 7, 12])
@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_two_word_vocabulary(spark, rng, configure, width, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    texts = [" ".join(rng.choices(["a", "A"], k=rng.randrange(40))) for _ in range(120)]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, *EDGE_CASE_TEXTS], -50)), width
    )


def test_detects_duplicate_passages_at_every_offset(spark, rng, no_broadcast):
    source = generate_text(rng, 20_000).split()
    passages = [
        source[start : start + 49 + start % 3] for start in range(0, 15_150, 101)
    ]
    texts = [
        " ".join(source),
        *(f"{generate_text(rng, rng.randrange(30))}\n{' '.join(p)}" for p in passages),
    ]
    boilerplate = generate_text(rng, 70)
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {boilerplate} {generate_text(rng, 5)}"
        for _ in range(200)
    ]
    texts += ["spam " * 5000, "spam " * 50, "spam " * 49]
    assert_matches_brute_force(spark, list(enumerate(texts, 2**62)), 50)


def test_detects_passage_whose_blocks_first_occur_in_other_documents(spark, rng):
    words = generate_text(rng, 60).split()
    docs = [
        (1, " ".join(words[:25])),
        (2, " ".join(words[25:50])),
        (3, " ".join(words)),
    ]
    assert_matches_brute_force(spark, [*docs, (4, " ".join(words[3:55]))], 50)


def test_output_text_and_spans_with_null_and_duplicate_ids(spark):
    docs = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (2, " x\n\na  b\tc\ny a b c "),
        (2, "q"),
        (3, None),
    ]
    spans = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    expected = [(doc_id, "a b c", 3, 0, []) for doc_id in (1, 1, None)]
    expected += [(2, " x\n\ny ", 8, 6, spans), (2, "q", 1, 0, []), (3, None, 0, 0, [])]
    assert_same_rows(
        substring_dedup.find_repeated_passages(table(spark, docs), 3), expected
    )


def test_empty_input(spark):
    assert to_tuples(substring_dedup.find_repeated_passages(table(spark, []))) == []
