"""Training and inference for a hashed maximum-entropy language model on sparse token batches.

The model uses a class-based hierarchical softmax (Goodman, 2001): it predicts a token's class, then
its subclass, then its *slot* (a leaf of the tree). Slots are ordered alphabetically. Each frequent
word has its own slot, and the rarer words between two frequent words share one. Each softmax sums
one weight row per context feature, indexed by hashing the feature with the tree node (Mikolov et
al., 2011).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelmarket.llm.arrays import mix64, concat_ranges
from reelmarket.llm.words import LOWERCASE_TABLE, Words, split_words

BRANCHES, LEVELS = 16, 3
SLOTS = BRANCHES**LEVELS
FEATURES = 4

MINIBATCH = 2048
LEARNING_RATE = 0.6

# Offset added to each weight row's visit count when decaying its learning rate.
_PRIOR_VISITS = 10
_NODE_STRIDE = 40_503
_RUNNING_SUM = np.tri(BRANCHES, dtype=np.float32)
_LEVEL_STARTS = np.cumsum([0, *(BRANCHES**level for level in range(LEVELS - 1))])[
    :, None
]
_SLOTS_PER_BRANCH = BRANCHES ** np.arange(LEVELS)[::-1, None]


def tokenize(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lowercase A-Z and append an empty end token to each text."""
    return split_words(texts, LOWERCASE_TABLE).with_end_marks()


def assign_slots(tokens: Words, frequent_keys: np.ndarray) -> np.ndarray:
    """Map tokens to slots via sorted ``frequent_keys``: odd for a match, even between two keys."""
    keys = tokens.sort_keys()
    indices = np.searchsorted(frequent_keys, keys)
    return 2 * indices + (np.append(frequent_keys, ~np.uint64(0))[indices] == keys)


def branch_priors(slot_masses: np.ndarray) -> np.ndarray:
    """Return the context-independent log probabilities of each node's branches."""
    log_priors = []
    for level in range(LEVELS):
        masses = slot_masses.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
        log_priors.append(np.log(masses / masses.sum(axis=1, keepdims=True)))
    return np.concatenate(log_priors).astype(np.float32)


@dataclass(frozen=True)
class MaxEnt:
    """Fixed-size model parameters. With all-zero ``weights``, predictions use only ``priors``."""

    frequent: np.ndarray
    priors: np.ndarray
    weights: np.ndarray

    def log_probabilities(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot and the natural log of that slot's probability."""
        slots = assign_slots(tokens, self.frequent)
        features = _context_features(tokens, slots)
        log_probs = np.empty(len(slots))
        for start in range(0, len(slots), MINIBATCH):
            batch = slice(start, start + MINIBATCH)
            _, targets, exp_logits = self._decide(features[:, batch], slots[batch])
            probs = exp_logits[np.arange(len(exp_logits)), targets] / np.einsum(
                "ij->i", exp_logits
            )
            log_probs[batch] = np.log(probs).reshape(LEVELS, -1).sum(axis=0)
        return slots, log_probs

    def descend(
        self, tokens: Words, visit_counts: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one pass of minibatch SGD, updating ``weights`` and ``visit_counts`` in place.

        The exact gradient raises the target branch and lowers every branch by its probability. The
        second term is estimated without bias by sampling one branch, so a step changes only two
        weights per row. The step size decays with the row's total visit count and its frequency in
        the minibatch, which keeps heavily repeated words from causing overshoot.
        """
        slots = assign_slots(tokens, self.frequent)
        order = rng.permutation(len(slots))
        slots, features = slots[order], _context_features(tokens, slots).take(
            order, axis=1
        )
        for start in range(0, len(slots), MINIBATCH):
            batch = slice(start, start + MINIBATCH)
            rows, targets, exp_logits = self._decide(features[:, batch], slots[batch])
            cumulative_mass = _RUNNING_SUM @ exp_logits.T
            thresholds = cumulative_mass[-1] * rng.random(len(exp_logits), np.float32)
            sampled_branches = (cumulative_mass[:-1] < thresholds).sum(
                axis=0, dtype=np.uint8
            )

            counts_before = visit_counts.take(rows)
            np.add.at(visit_counts, rows.ravel(), 1.0)
            counts_after = visit_counts.take(rows)
            damping = np.sqrt(counts_after + _PRIOR_VISITS) / LEARNING_RATE + (
                counts_after - counts_before
            )
            step_sizes = np.reciprocal(damping.ravel(), dtype=np.float32)
            rows *= BRANCHES
            np.add.at(self.weights.ravel(), (rows + targets).ravel(), step_sizes)
            np.subtract.at(
                self.weights.ravel(), (rows + sampled_branches).ravel(), step_sizes
            )

    def _decide(
        self, features: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass for every node on the path from the root to each slot.

        Returns the weight row indices per feature, the target branches, and the unnormalized
        probabilities of all branches.
        """
        nodes, branches = np.divmod(slots // _SLOTS_PER_BRANCH, BRANCHES)
        nodes += _LEVEL_STARTS
        rows_per_feature = len(self.weights) // FEATURES
        rows = (features[:, None, :] + nodes * _NODE_STRIDE).reshape(FEATURES, -1) & (
            rows_per_feature - 1
        )
        rows += np.arange(FEATURES)[:, None] * rows_per_feature
        logits = self.priors.take(nodes.ravel(), axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        return rows, branches.ravel(), np.exp(logits, out=logits)


def _context_features(tokens: Words, slots: np.ndarray) -> np.ndarray:
    """Hash each token's left context within its text into two n-gram and two skip-gram features.

    Only the bigram uses the word itself. The others use slots and subclasses, which keeps them
    dense enough to learn from rare words too.
    """
    positions = concat_ranges(0, tokens.counts)

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        return np.roll(values + 1, offset) * (positions >= offset)

    slots = slots.view(np.uint64)
    subclasses = slots // BRANCHES
    bigram = lag(tokens.hashes(), 1)
    trigram = lag(subclasses, 1) * SLOTS + lag(subclasses, 2)
    features = [bigram, trigram, lag(slots, 2), lag(subclasses, 3)]
    return (mix64(np.stack(features)) >> 32).view(np.int64)
