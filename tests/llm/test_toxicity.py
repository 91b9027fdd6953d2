"""Tests for the label model on simulated votes and the toxicity classifier on held-out data."""

from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelmarket.llm import toxicity
from reelmarket.llm.toxicity.label_model import fit_label_model
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, table
from tests.support import to_tuples

# Synthetic toxic vocabulary: nonsense words and mild English insults.
SYNTHETIC_SLURS = [f"grux{suffix}" for suffix in ("al", "en", "ith", "or", "um", "ay")]
ENGLISH_TOXIC_TERMS = ["idiot", "moron", "stupid", "pathetic", "shut up"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", lit("extra")
    )


def generate_toxic_text(rng, terms, length=80):
    return f"{generate_text(rng, length)} {' '.join(rng.choices(terms, k=3 + length // 60))}"


def get_flagged_ids(scores):
    return {doc_id for doc_id, score in to_tuples(scores) if score >= 0.5}


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.25
    rates = np.where(
        y_true[:, None],
        [0.9, 0.8, 0.85, 0.7, 0.8, 0.5],
        [0.03, 0.05, 0.02, 0.04, 0.1, 0.1],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[voter].mean() for voter in votes.T], abs=0.03
    )
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    accuracy = ((model.posterior(votes) > 0.5) == y_true).mean()
    assert accuracy > max(0.98, ((votes.sum(axis=1) > 3) == y_true).mean())


def test_learns_out_of_lexicon_terms_without_overfitting_to_duplicates(spark, rng):
    texts = [
        (
            generate_toxic_text(rng, SYNTHETIC_SLURS)
            if doc_id % 8 == 0
            else generate_text(rng, 80)
        )
        for doc_id in range(800)
    ]
    duplicated_text = (
        f"harmless bystander {generate_toxic_text(rng, SYNTHETIC_SLURS, 300)}"
    )
    texts += [f"{duplicated_text} {generate_text(rng, 1)}" for _ in range(100)]
    labels = [
        *((doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)),
        *((doc_id, 1) for doc_id in range(800, 900)),
    ]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (5000, 1)]
    model = toxicity.fit(
        table(spark, list(enumerate(texts))),
        make_labels_df(spark, labels + edge_case_labels),
    )

    held_out = [
        (900, generate_toxic_text(rng, ["GRUXOID!", "gruxling"])),
        (901, generate_toxic_text(rng, SYNTHETIC_SLURS, 30_000)),
        (902, f"{generate_text(rng, 40)} harmless bystander harmless"),
        (903, generate_text(rng, 30_000)),
    ]
    scores = model.score(table(spark, [*list(enumerate(texts))[200:800], *held_out]))
    assert get_flagged_ids(scores) == {*range(200, 800, 8), 900, 901}


def test_learns_rare_toxic_terms_alongside_many_common_terms(spark, rng):
    # Random strings simulate the toxic vocabulary of a high-resource and a low-resource language.
    terms = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(2140)]
    common, rare = terms[:2100], terms[2100:]
    toxic_texts = []
    for vocabulary in [common] * 18 + [rare] * 12:
        shuffled = rng.sample(vocabulary, len(vocabulary))
        chunks = (shuffled[start : start + 10] for start in range(0, len(shuffled), 10))
        toxic_texts += [
            f"{generate_text(rng, 20)} {' '.join(chunk)}" for chunk in chunks
        ]
    texts = [*toxic_texts, *(generate_text(rng, 30) for _ in range(9000))]
    labels_df = make_labels_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = toxicity.fit(table(spark, list(enumerate(texts))), labels_df)

    held_out = [
        f"{generate_text(rng, 26)} {' '.join(rare[start::10])}" for start in range(10)
    ]
    held_out += [generate_text(rng, 30) for _ in range(50)]
    assert get_flagged_ids(model.score(table(spark, list(enumerate(held_out))))) == set(
        range(10)
    )
    assert set(terms) <= set(model.classifier.voters.terms)


def test_prior_matches_toxic_rate_above_and_below_max_labelled(spark, rng):
    texts = [
        (
            generate_text(rng, 80)
            if doc_id % 10
            else generate_toxic_text(rng, SYNTHETIC_SLURS)
        )
        for doc_id in range(2000)
    ]
    docs = table(spark, list(enumerate(texts)))
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(1000)]
    )
    priors = [
        toxicity.fit(docs, labels_df, limit).label_model.prior for limit in (100, 2000)
    ]
    assert priors == pytest.approx([0.1, 0.1], abs=0.005)


def test_lexicon_only_supervision_drops_toxic_and_keeps_edge_case_rows(spark, rng):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 60) for _ in range(200))]),
        (None, "a"),
        (4, "one"),
    ]
    toxic_rows = [
        (doc_id, generate_toxic_text(rng, ENGLISH_TOXIC_TERMS))
        for doc_id in [None, 4, *range(1000, 1030)]
    ]
    docs = table(spark, clean_rows + toxic_rows + toxic_rows[:3])
    filtered_df = toxicity.drop_toxic(docs, make_labels_df(spark, []))
    assert filtered_df.columns == docs.columns
    assert sorted(to_tuples(filtered_df.select("doc_id", "text")), key=repr) == sorted(
        clean_rows, key=repr
    )


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["no rows", "nothing toxic"]
)
def test_non_toxic_corpus_scores_below_threshold(spark, texts):
    scores = to_tuples(
        toxicity.score_toxicity(
            table(spark, list(enumerate(texts))), make_labels_df(spark, [(0, 0)])
        )
    )
    assert len(scores) == len(texts) and all(0 <= score < 0.5 for _, score in scores)
