"""Logistic regression on soft labels, with dense labeling-function scores and sparse cue features."""

from dataclasses import dataclass

import numpy as np

from reelmarket.llm.toxicity.label_model import sigmoid
from reelmarket.llm.toxicity.voters import Evidence, Voters, density_score

MEASURE_PENALTY, CUE_PENALTY = 0.1, 2.0
ITERATIONS = 40

# The intercept starts at and is regularized toward this prior: text is non-toxic by default.
_CLEAN_LOG_ODDS = -3.0


@dataclass(frozen=True)
class Classifier:
    voters: Voters
    measure_weights: np.ndarray
    cue_weights: np.ndarray

    def probabilities(self, evidence: Evidence) -> np.ndarray:
        features, cue_values = _build_features(self.voters, evidence)
        cue_logits = np.bincount(
            evidence.rows, cue_values * self.cue_weights[evidence.cues], len(features)
        )
        return sigmoid(_CLEAN_LOG_ODDS + features @ self.measure_weights + cue_logits)


def fit_classifier(
    voters: Voters, evidence: Evidence, targets: np.ndarray
) -> Classifier:
    """Minimize the L2-regularized cross-entropy against ``targets`` between 0 and 1.

    Alternates Newton steps for the few dense weights with updates to the many sparse weights. The
    sparse updates use a diagonal bound on the curvature to avoid building a Hessian.
    """
    features, cue_values = _build_features(voters, evidence)
    rows, cues = evidence.rows, evidence.cues
    w_dense, w_sparse = np.zeros(features.shape[1]), np.zeros(voters.lexicons.shape[1])
    row_totals = np.bincount(rows, cue_values, len(features))

    def compute_residuals_and_curvatures() -> tuple[np.ndarray, np.ndarray]:
        cue_logits = np.bincount(rows, cue_values * w_sparse[cues], len(features))
        predicted = sigmoid(_CLEAN_LOG_ODDS + features @ w_dense + cue_logits)
        residuals = targets - predicted
        # Floor the curvature of confidently wrong predictions so early steps do not overshoot.
        return residuals, np.maximum(predicted * (1 - predicted), np.abs(residuals) / 2)

    for _ in range(ITERATIONS):
        residuals, curvatures = compute_residuals_and_curvatures()
        hessian = features.T * curvatures @ features + MEASURE_PENALTY * np.eye(
            len(w_dense)
        )
        w_dense += np.linalg.solve(
            hessian, residuals @ features - MEASURE_PENALTY * w_dense
        )

        residuals, curvatures = compute_residuals_and_curvatures()
        gradient = (
            np.bincount(cues, cue_values * residuals[rows], len(w_sparse))
            - CUE_PENALTY * w_sparse
        )
        bounds = np.bincount(
            cues, cue_values * (curvatures * row_totals)[rows], len(w_sparse)
        )
        w_sparse += gradient / (bounds + CUE_PENALTY)
    return Classifier(voters, w_dense, w_sparse)


def _build_features(
    voters: Voters, evidence: Evidence
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense features with a trailing intercept column, and the sparse feature values."""
    features = np.pad(voters.measures(evidence), [(0, 0), (0, 1)], constant_values=1)
    return features, density_score(evidence.hits, evidence.word_counts[evidence.rows])
