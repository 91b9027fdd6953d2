"""Convert per-document cue counts into labeling function votes and classifier features."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmarket.llm.arrays import parent_indices
from reelmarket.llm.toxicity.cues import LEXICONS, PATTERNS, STEM_LENGTHS, MinedCue

# Mined cues that meet both thresholds form a lexicon. Weaker cues are only used as features.
TRUSTED_EVIDENCE, TRUSTED_LIFT = 12.0, 15.0

# Minimum fraction of a text's words that must match a lexicon for its "dense" rule to fire.
DENSITY_THRESHOLD = 0.01

_LEXICON_NAMES = (*LEXICONS, "mined", "any_lexicon")
LABELING_FUNCTIONS = (
    *(
        f"{name}_{rule}"
        for rule in ("once", "twice", "dense")
        for name in _LEXICON_NAMES
    ),
    *PATTERNS,
)


@dataclass(frozen=True)
class Evidence:
    """Sparse counts for a batch: cue ``cues[i]`` occurs ``hits[i]`` times in document ``rows[i]``."""

    word_counts: np.ndarray
    rows: np.ndarray
    cues: np.ndarray
    hits: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "Evidence":
        cue_ids, hits, pattern_counts = (
            pc.list_flatten(table[name]).to_numpy()
            for name in ("cues", "hits", "patterns")
        )
        row_indices = parent_indices(pc.list_value_length(table["cues"]).to_numpy())
        word_counts = np.maximum(table["n_words"].to_numpy(), 1)
        return cls(
            word_counts,
            row_indices,
            cue_ids,
            hits,
            pattern_counts.reshape(-1, len(PATTERNS)),
        )


@dataclass(frozen=True)
class Voters:
    """Labeling functions. ``lexicons[i, j]`` is true if cue ``terms[j]`` is in lexicon ``i``."""

    terms: list[str]
    lexicons: np.ndarray

    @classmethod
    def of(cls, mined_cues: list[MinedCue]) -> "Voters":
        """Combine the built-in lexicons with a lexicon of the high-confidence ``mined_cues``."""
        lexicon_terms = [
            *(words.split() for words in LEXICONS.values()),
            _select_strong_terms(mined_cues),
        ]
        terms = list(
            dict.fromkeys(chain(*lexicon_terms, (cue.term for cue in mined_cues)))
        )
        membership = [
            [term in lexicon for term in terms] for lexicon in map(set, lexicon_terms)
        ]
        return cls(terms, np.array(membership))

    def votes(self, evidence: Evidence) -> np.ndarray:
        """Apply ``LABELING_FUNCTIONS`` to each document. True means toxic; False means abstain."""
        hits = self._lexicon_hits(evidence)
        is_dense = hits >= DENSITY_THRESHOLD * evidence.word_counts[:, None]
        return np.hstack([hits >= 1, hits >= 2, is_dense, evidence.patterns >= 1])

    def measures(self, evidence: Evidence) -> np.ndarray:
        """Return the count and density features underlying the votes, plus log text length."""
        hits = self._lexicon_hits(evidence)
        word_counts = evidence.word_counts[:, None]
        counts = np.hstack([hits, evidence.patterns])
        return np.hstack(
            [
                np.log1p(counts),
                counts >= 2,
                density_score(hits, word_counts),
                np.log10(word_counts),
            ]
        )

    def _lexicon_hits(self, evidence: Evidence) -> np.ndarray:
        doc_count = len(evidence.word_counts)
        hits = [
            np.bincount(
                evidence.rows, evidence.hits * lexicon[evidence.cues], doc_count
            )
            for lexicon in self.lexicons
        ]
        # A word can match both a built-in and a mined cue, so take the max to avoid double-counting.
        return np.column_stack([*hits, np.maximum(sum(hits[:-1]), hits[-1])])


def density_score(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Map the fraction of matching words to a score from 0 to 1, with 0.5 at ``DENSITY_THRESHOLD``."""
    return hits / (hits + DENSITY_THRESHOLD * word_counts)


def _select_strong_terms(mined_cues: list[MinedCue]) -> list[str]:
    """Return the strong cues, skipping any that match the same word as a higher-ranked selection."""
    selected_terms: dict[str, None] = {}
    selected_prefixes: set[str] = set()
    for cue in mined_cues:
        is_strong = cue.evidence >= TRUSTED_EVIDENCE and cue.lift >= TRUSTED_LIFT
        base_term = cue.term.rstrip("*")
        prefixes = [
            f"{base_term[:length]}*"
            for length in STEM_LENGTHS
            if length <= len(base_term)
        ]
        if (
            is_strong
            and cue.term not in selected_prefixes
            and not any(prefix in selected_terms for prefix in prefixes)
        ):
            selected_terms[cue.term] = None
            selected_prefixes.update(prefixes)
    return list(selected_terms)
