"""Tests for the held-out accuracy and false-positive correction of the language filters."""

import random

import pyarrow as pa
import pytest

from reelmarket.llm import language_id
from tests.llm.corpora import generate_text, table
from tests.support import assert_same_rows, to_tuples

# Use eleven synthetic languages so that the bitmask spans two bytes. Nine share an alphabet.
_PAIRS = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
SYLLABLES = {f"l{n}": " ".join(random.Random(n).sample(_PAIRS, 14)) for n in range(9)}
SYLLABLES |= {"cyrillic": "да не ко ми ру ста", "han": "山 水 火 木 人 日 月"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (1, generate_text(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(12)
    ]
    rows += [
        (None, None, "l0"),
        (2, "zzz", None),
        (3, generate_text(rng, 60, SYLLABLES["l2"]), "l1"),
    ]
    return table(spark, rows, "lang")


@pytest.fixture(scope="module")
def filters(labelled):
    return language_id.fit(labelled)


def test_identifies_held_out_texts(spark, rng, filters):
    expected_langs = [*SYLLABLES] * 20
    docs = [
        (doc_id, generate_text(rng, 8, SYLLABLES[lang]).upper())
        for doc_id, lang in enumerate(expected_langs)
    ]
    actual = sorted(to_tuples(filters.identify(table(spark, docs))))
    assert [lang for _, lang, _ in actual] == expected_langs
    assert all(0.5 < score <= 1 for _, _, score in actual)


def test_prediction_uses_full_text(spark, rng, filters):
    text = f"{generate_text(rng, 20_000, SYLLABLES['l1'])} {generate_text(rng, 30_000, SYLLABLES['l2'])}"
    assert filters.identify(table(spark, [(1, text)])).first().lang_pred == "l2"


def test_edge_case_rows(spark, filters):
    non_alpha_docs = [(1, None), (2, ""), (2, ""), (None, "12 + 3² \0😀")]
    actual = filters.identify(table(spark, [*non_alpha_docs, (4, "ש")]))
    # All languages tie on an unknown script, so the first one with the most documents is chosen.
    assert_same_rows(
        actual,
        [*((doc_id, "und", 0.0) for doc_id, _ in non_alpha_docs), (4, "l0", 0.0)],
    )


def test_corrects_false_positives_in_undersized_filters(rng, labelled):
    undersized_filters = language_id.fit(labelled, slot_bits=13)
    assert undersized_filters.false_positive_rates.max() > 0.3
    unseen_script_text = generate_text(
        rng, 5000, " ".join(map(chr, range(0xAC00, 0xBC00)))
    )
    _, hit_rates = undersized_filters.shares(pa.array([unseen_script_text]))
    assert hit_rates.max() < 0.03


def test_empty_input(spark, filters):
    assert to_tuples(filters.identify(table(spark, []))) == []
    untrained = language_id.fit(table(spark, [], "lang"))
    assert to_tuples(untrained.identify(table(spark, [(1, "text")]))) == [
        (1, "und", 0.0)
    ]
