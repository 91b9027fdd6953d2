"""Weakly supervised toxicity scoring: labeling functions, a label model and a linear classifier."""

from reelmarket.llm.toxicity.scoring import (
    ToxicityModel,
    drop_toxic,
    fit,
    score_toxicity,
)

__all__ = ["ToxicityModel", "drop_toxic", "fit", "score_toxicity"]
