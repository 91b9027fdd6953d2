"""Tests for the PII detector: regex patterns, exact inference and held-out accuracy.

All names, addresses and numbers in this file are synthetic.
"""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmarket.llm import pii
from reelmarket.llm.pii.crf import Lattice, SegmentModel, train
from reelmarket.llm.pii.examples import SPANS_TYPE, inject_synthetic_values
from reelmarket.llm.pii.patterns import KINDS, find_base_spans
from reelmarket.llm.pii.segments import FEATURE_BITS, Tokens
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, assert_same_table, to_tuples

PII_FRAGMENTS = [
    "a",
    "_",
    "@",
    "@b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "1.2",
    "0255",
    "256",
    "4111 1111",
    "٣",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        ". ".join(generate_text(rng, 5).capitalize() for _ in range(9))
        for _ in range(200)
    ]
    return pii.fit(
        pii.weak_examples(table(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS]))))
    )


def enumerate_segmentations(segments, transitions, start=0, prev_kind=None):
    """Yield each sequence of non-overlapping ``(start, end, kind, score)`` and its total score."""
    yield (), 0.0
    for segment in segments:
        seg_start, seg_end, kind, score = segment
        if seg_start >= start:
            score += (
                transitions[prev_kind, kind]
                if seg_start == start and prev_kind is not None
                else 0
            )
            for rest, total in enumerate_segmentations(
                segments, transitions, seg_end, kind
            ):
                yield (segment, *rest), score + total


@settings(deadline=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_base_spans_match_reference_regexes(text):
    actual = [(KINDS[kind], start, end) for kind, start, end in find_base_spans(text)]
    assert actual == brute_force.find_strict_pii(text)


@pytest.mark.parametrize("seed", range(5))
def test_inference_matches_exhaustive_enumeration(seed):
    rng, text = np.random.default_rng(seed), "1 a 2@"
    weights = rng.normal(0.3, 0.4, (1 << FEATURE_BITS, len(KINDS))).astype(np.float32)
    model = SegmentModel(weights, rng.normal(0, 2, (len(KINDS), len(KINDS))))
    tokens = Tokens([text])
    starts, ends = tokens.candidates(0, len(tokens))
    scores = model.scores(tokens.features(starts, ends))
    segments = [
        (starts[row], ends[row], kind, float(s))
        for (row, kind), s in np.ndenumerate(scores)
    ]
    paths = dict(enumerate_segmentations(segments, model.transitions))

    best_spans = [
        (kind, tokens.starts[a], tokens.ends[b - 1])
        for a, b, kind, _ in max(paths, key=paths.get)
    ]
    assert model.decode([text]) == [best_spans]

    normalizer = sum(map(math.exp, paths.values()))
    marginals = Counter()
    expected_transitions = np.zeros_like(model.transitions)
    for path, total in paths.items():
        marginals.update(dict.fromkeys(path, math.exp(total) / normalizer))
        for left, right in zip(path, path[1:]):
            expected_transitions[left[2], right[2]] += (
                (left[1] == right[0]) * math.exp(total) / normalizer
            )
    actual_marginals, actual_transitions = Lattice([text], [[]]).expectations(model)
    assert actual_marginals.ravel() == pytest.approx(
        [marginals[seg] for seg in segments], abs=1e-4
    )
    assert actual_transitions == pytest.approx(expected_transitions, abs=1e-4)


def test_held_out_precision_and_recall(model, rng):
    texts, spans = zip(
        *(
            inject_synthetic_values(generate_text(rng, 20, "be di fu go ha pe"), rng)
            for _ in range(600)
        )
    )
    expected = {
        (row, *span.values())
        for row, doc_spans in enumerate(spans)
        for span in doc_spans
    }
    predicted = {
        (row, KINDS[k], a, b)
        for row, doc_spans in enumerate(model.decode(texts))
        for k, a, b in doc_spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_model_redacts_pii_missed_by_patterns(spark, model):
    redactions = {
        "write to jo at sample dot org today": "write to [EMAIL] today",
        "please call (202) 555-0142 or not": "please call [PHONE] or not",
        "ask Dr. Ada Quill about it": "ask Dr. [NAME] about it",
        "she lives in 12 Maple Street now": "she lives in [ADDRESS] now",
        "mail zoé.1@mail7.example.com soon": "mail [EMAIL] soon",
        "both 4111111111111111 5555555555554444 work": "both [CARD] [CARD] work",
        "from +1 (202) 555-0142 192.0.2.44 came": "from [PHONE] [IP] came",
    }
    non_pii_texts = [
        "version 3.2.1 of 2021-04-05 costs $1,200.50",
        "order 4111111111111112 left at 10:30",
    ]
    cases = [*redactions.items(), *zip(non_pii_texts, non_pii_texts), (None, None)]
    input_df, expected_df = (
        table(spark, list(enumerate(texts))) for texts in zip(*cases)
    )
    assert_same_table(pii.redact(input_df, model), expected_df)


def test_redacts_email_with_obfuscated_at_sign(spark, model):
    texts = [
        "write to jane [at] example.com today",
        "we met at noon in Green Valley again",
    ]
    redacted = pii.redact(table(spark, list(enumerate(texts))), model).select(
        "doc_id", "text"
    )
    assert_same_rows(redacted, [(0, "write to [EMAIL] today"), (1, texts[1])])


@pytest.mark.parametrize("name", ["Jane Smith", "jane"])
def test_learns_names_without_titles_from_annotations(spark, rng, name):
    texts, spans = [], []
    for _ in range(600):
        prefix = f"{generate_text(rng, 3)} contact "
        entity = (
            generate_text(rng, 2).title() if name.istitle() else generate_text(rng, 1)
        )
        texts.append(f"{prefix}{entity}, {generate_text(rng, 3)}")
        spans.append([(KINDS.index("name"), len(prefix), len(prefix) + len(entity))])
    docs = table(
        spark, list(enumerate([f"please contact {name}, or not", *EDGE_CASE_TEXTS]))
    )
    redacted = pii.redact(docs, train(texts, spans, epochs=3)).select("doc_id", "text")
    assert_same_rows(
        redacted, list(enumerate(["please contact [NAME], or not", *EDGE_CASE_TEXTS]))
    )


def test_training_logs_skipped_spans(caplog):
    train(["1 " * 30], [[(0, 0, 59)]], epochs=1)
    assert "Skipped 1 spans" in caplog.text


def test_redaction_preserves_edge_case_rows_and_other_columns(spark, model):
    docs = table(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (None, "a")])
    assert_same_table(pii.redact(docs, model), docs)
    assert to_tuples(pii.redact(table(spark, []), model)) == []


def test_base_spans_are_preserved_in_long_and_edge_case_rows(spark, model):
    long_text = f"{'a' * 300_000} {'7' * 300_000} {'1 x ' * 5000} 😀 jo@example.com"
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (9, "to 192.0.2.1"),
        (9, "to 192.0.2.1"),
    ]
    email_spans = [
        {"kind": "email", "start": len(long_text) - 14, "end": len(long_text)}
    ]
    ip_spans = [{"kind": "ip", "start": 3, "end": 12}]
    expected = [(doc_id, [], []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [
        (None, email_spans, email_spans),
        (9, ip_spans, ip_spans),
        (9, ip_spans, ip_spans),
    ]
    assert_same_rows(pii.find_personal_data(table(spark, docs), model), expected)


def test_empty_input(spark):
    assert pii.weak_examples(table(spark, []), 5).count() == 5
    untrained = pii.fit(spark.createDataFrame([], f"text string, spans {SPANS_TYPE}"))
    assert untrained.decode(["call (202) 555-0142"]) == [[]]
    assert to_tuples(pii.find_personal_data(table(spark, []), untrained)) == []
