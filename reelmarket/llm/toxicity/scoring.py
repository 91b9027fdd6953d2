"""Train and apply the toxicity classifier using data programming (Ratner et al., 2016).

1. Hand labels, if any, are only used to mine cues and to anchor the label model.
2. Cue counts are extracted from every text in a single pass.
3. The label model is fitted to the vote patterns of all documents, using all their hand labels.
4. The classifier is fitted to that model's probabilistic labels and scores the stored counts.

Two parameters limit the data used for single-process fitting: cues are mined from up to
``max_labelled`` hand-labelled documents, at most half of that per class, and the classifier is
trained on up to ``max_training_rows`` documents with probabilistic labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from reelmarket.llm.documents import (
    KEY_TYPE,
    replace_key_with_doc_id,
    select_id_and_text,
    drop_rejected,
)
from reelmarket.llm.tasks import Columns, bounded_sample, collect_as_arrow, map_batches
from reelmarket.llm.toxicity.classifier import Classifier, fit_classifier
from reelmarket.llm.toxicity.cues import extract_evidence, mine_cues
from reelmarket.llm.toxicity.development import build_development_set, resolve_labels
from reelmarket.llm.toxicity.label_model import LabelModel, fit_label_model
from reelmarket.llm.toxicity.voters import LABELING_FUNCTIONS, Evidence, Voters

MAX_LABELLED = 20_000
MAX_TRAINING_ROWS = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A label model over ``voters.LABELING_FUNCTIONS`` and the classifier trained on its output."""

    label_model: LabelModel
    classifier: Classifier

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents the same way ``score_toxicity`` scores its training documents."""
        evidence = extract_evidence(docs, self.classifier.voters.terms)
        return replace_key_with_doc_id(_score_documents(self.classifier, evidence))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``; ``labels(doc_id, toxic)`` may cover only a subset."""
    return _fit(docs, labels, max_labelled, max_training_rows)[0]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train as in ``fit`` and return ``doc_id`` and a ``score`` from 0 to 1 for every row.

    Scores depend only on the text; null text is treated as empty. IDs may be null or duplicated.
    Null labels and labels for unknown documents are ignored, and conflicts resolve to toxic.
    Without labels, only the built-in lexicons and patterns are used.
    """
    model, evidence = _fit(docs, labels, max_labelled, max_training_rows)
    return replace_key_with_doc_id(_score_documents(model.classifier, evidence))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    model, evidence = _fit(docs, labels, MAX_LABELLED, MAX_TRAINING_ROWS)
    rejected = _score_documents(model.classifier, evidence).filter(
        col("score") >= threshold
    )
    return drop_rejected(docs, rejected)


def _fit(
    docs: DataFrame, labels: DataFrame, max_labelled: int, max_training_rows: int
) -> tuple[ToxicityModel, DataFrame]:
    resolved_labels = resolve_labels(docs, labels)
    dev_labels = broadcast(build_development_set(docs, resolved_labels, max_labelled))
    labeling_functions = Voters.of(
        mine_cues(select_id_and_text(docs).join(dev_labels, "doc_id"))
    )
    evidence = extract_evidence(docs, labeling_functions.terms)
    # The development set is class-balanced, so using only its labels would bias the prior.
    label_model = _fit_label_model(labeling_functions, evidence, resolved_labels)

    sample = Evidence.of(
        collect_as_arrow(bounded_sample(evidence, max_training_rows, "key"))
    )
    classifier = fit_classifier(
        labeling_functions,
        sample,
        label_model.posterior(labeling_functions.votes(sample)),
    )
    return ToxicityModel(label_model, classifier), evidence


def _fit_label_model(
    labeling_functions: Voters, evidence: DataFrame, labels: DataFrame
) -> LabelModel:
    """Fit the label model on document counts grouped by vote pattern and label.

    The number of patterns is bounded by the labeling functions, regardless of corpus size.
    """
    bit_masks = 1 << np.arange(len(LABELING_FUNCTIONS))

    def encode_votes(batch: pa.RecordBatch) -> Columns:
        votes = labeling_functions.votes(Evidence.of(batch))
        return {"doc_id": batch["key"].field("doc_id"), "ballot": votes @ bit_masks}

    grouped_votes = (
        map_batches(evidence, encode_votes, "doc_id long, ballot long")
        .join(labels, "doc_id", "left")
        .groupBy("ballot", col("toxic").cast("double").alias("toxic"))
    )
    pattern_counts = collect_as_arrow(grouped_votes.count()).sort_by(
        [("ballot", "ascending"), ("toxic", "ascending")]
    )
    vote_patterns, labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    return fit_label_model(vote_patterns[:, None] & bit_masks > 0, counts, labels)


def _score_documents(classifier: Classifier, evidence: DataFrame) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "score": classifier.probabilities(Evidence.of(batch)),
        }

    return map_batches(evidence, score_batch, f"key {KEY_TYPE}, score double")
