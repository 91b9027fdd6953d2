"""Tests comparing line-window deduplication with a sequential scan."""

import pytest

from reelmarket.llm import line_dedup
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force_on_random_lines(spark, rng, no_broadcast, width):
    lines = ["a", "b", "ab", "A", "a\r", "é", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *texts, "\n".join(rng.choices(lines, k=30_000))])
    )
    actual = line_dedup.find_repeated_lines(table(spark, docs), width).drop("removed")
    assert_same_rows(actual, brute_force.remove_duplicate_lines(docs, width))


def test_overlapping_windows_merge_into_ranges(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nb\nc\nd\na\nb\nc")]
    ranges = [{"start": 1, "end": 5}, {"start": 6, "end": 12}]
    expected = [(1, "a\nb\nc\nd", 4, 0, []), (2, "x\ny", 12, 10, ranges)]
    assert_same_rows(line_dedup.find_repeated_lines(table(spark, docs)), expected)


def test_dedup_preserves_schema_and_drops_only_fully_duplicated_docs(spark):
    shared = "a\nb\nc"
    docs = table(
        spark,
        [
            (7, shared),
            (7, shared),
            (None, f"{shared}\nz"),
            (8, shared),
            (9, None),
            (3, ""),
        ],
    )
    deduped = line_dedup.remove_repeated_lines(docs)
    assert deduped.dtypes == docs.dtypes
    expected = [(7, shared), (7, shared), (None, "z"), (9, None), (3, "")]
    assert_same_rows(
        deduped.select("doc_id", "text", "row"), [(*row, "extra") for row in expected]
    )


def test_empty_input(spark):
    assert to_tuples(line_dedup.find_repeated_lines(table(spark, []))) == []
