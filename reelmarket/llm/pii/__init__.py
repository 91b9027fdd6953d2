"""PII detection using strict regex patterns and a semi-Markov conditional random field."""

from reelmarket.llm.pii.detection import find_personal_data, fit, redact
from reelmarket.llm.pii.examples import weak_examples
from reelmarket.llm.pii.patterns import BASE_KINDS, KINDS

__all__ = [
    "BASE_KINDS",
    "KINDS",
    "find_personal_data",
    "fit",
    "redact",
    "weak_examples",
]
