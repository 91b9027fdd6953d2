"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A segmentation's score is the sum of its entities' feature weights, plus a transition weight for
each pair of adjacent entities. Tokens outside any entity score zero. Training maximizes the
conditional likelihood using forward-backward over all segmentations. Decoding is exact and predicts
entity boundaries and kinds jointly.
"""

import heapq
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmarket.llm.arrays import parent_indices, concat_ranges
from reelmarket.llm.pii.patterns import KINDS, Span
from reelmarket.llm.pii.segments import FEATURE_BITS, MAX_TOKENS, Tokens, trigger_places

log = logging.getLogger(__name__)

MINIBATCH = 64
LEARNING_RATE = 0.4

_OUTSIDE = len(KINDS)
_IMPOSSIBLE = -1e9
_TOKENS_PER_BATCH = 4096

# Fixed penalty per entity, so segments with unseen features default to the outside label.
_ENTITY_COST = 6.0


@dataclass(frozen=True)
class SegmentModel:
    """A semi-Markov CRF with ``weights[feature, kind]`` and ``transitions[kind, next_kind]``.

    A ``gated`` model scores only the segments that contain a trigger.
    """

    weights: np.ndarray
    transitions: np.ndarray
    gated: bool = True

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each segment's score for each entity kind."""
        return sum(self.weights.take(row, axis=0) for row in features) - _ENTITY_COST

    def decode(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in each text's highest-scoring segmentation."""
        tokens = Tokens(texts, self.gated)
        # A segment adds its own score and at most two transitions, so lower scores can be pruned.
        min_score = -2 * max(self.transitions.max(), 0)
        candidates = []
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            starts, ends = tokens.candidates(start, start + _TOKENS_PER_BATCH)
            scores = self.scores(tokens.features(starts, ends))
            rows, kinds = np.nonzero(scores > min_score)
            columns = starts[rows], ends[rows], kinds, scores[rows, kinds]
            candidates += zip(*(column.tolist() for column in columns))

        spans_by_text = [[] for _ in texts]
        for start, end, kind in best_segmentation(
            candidates, self.transitions.tolist()
        ):
            span = kind, int(tokens.starts[start]), int(tokens.ends[end - 1])
            spans_by_text[tokens.owners[start]].append(span)
        return spans_by_text


def best_segmentation(
    segments: Sequence[tuple[int, int, int, float]],
    transitions: Sequence[Sequence[float]],
) -> list[tuple[int, int, int]]:
    """Return the highest-scoring sequence of non-overlapping segments.

    ``segments`` must be ``(start, end, kind, score)`` tuples sorted by start. Uses the Viterbi
    algorithm, visiting only the positions where a segment starts.
    """
    best, backpointers = (0.0, -1), []
    open_paths, paths_by_end = [], defaultdict(list)
    for index, (start, end, kind, score) in enumerate(segments):
        while open_paths and open_paths[0][0] < start:
            best = max(best, heapq.heappop(open_paths)[1:])
        adjacent_paths = [
            (total + transitions[segments[prev][2]][kind], prev)
            for total, prev in paths_by_end[start]
        ]
        total, prev = max([best, *adjacent_paths])
        backpointers.append(prev)
        paths_by_end[end].append((total + score, index))
        heapq.heappush(open_paths, (end, total + score, index))

    best_path = []
    _, index = max([best, *(path[1:] for path in open_paths)])
    while index >= 0:
        best_path.append(segments[index][:3])
        index = backpointers[index]
    return best_path[::-1]


def train(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], epochs: int
) -> SegmentModel:
    """Train a model on annotated texts with AdaGrad.

    The model is gated only if every annotated span contains a trigger. Spans that are too long,
    cross a line or split a token cannot be learned; they are skipped and counted in a warning.
    """
    gated = all(
        ((start <= triggers) & (triggers < end)).any()
        for triggers, entities in zip(map(trigger_places, texts), spans)
        for _, start, end in entities
    )
    lattices = [
        Lattice(
            texts[start : start + MINIBATCH], spans[start : start + MINIBATCH], gated
        )
        for start in range(0, len(texts), MINIBATCH)
    ]
    if skipped := sum(lattice.skipped_spans for lattice in lattices):
        log.warning(
            "Skipped %d spans that are too long, cross a line or split a token", skipped
        )
    num_kinds = len(KINDS)
    weights = np.zeros((1 << FEATURE_BITS, num_kinds), np.float32)
    model = SegmentModel(weights, np.zeros((num_kinds, num_kinds)), gated)
    weight_accum = np.full_like(model.weights, 0.1)
    transition_accum = np.ones((num_kinds, num_kinds))
    for lattice in lattices * epochs:
        weight_grad, transition_grad = lattice.gradient(model)
        rows = lattice.used_features
        weight_accum[rows] += weight_grad**2
        model.weights[rows] += LEARNING_RATE * weight_grad / np.sqrt(weight_accum[rows])
        transition_accum += transition_grad**2
        model.transitions[:] += (
            LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
        )
    return model


class Lattice:
    """The segmentation lattice for a minibatch of annotated texts, vectorized across lines."""

    def __init__(
        self, texts: Sequence[str], spans: Sequence[Sequence[Span]], gated: bool = True
    ) -> None:
        tokens = Tokens(texts, gated)
        starts, ends = tokens.candidates(0, len(tokens))
        self.features = tokens.features(starts, ends)
        self.used_features, self._feature_numbers = np.unique(
            self.features, return_inverse=True
        )

        lengths = np.diff(np.flatnonzero(tokens.is_break), append=len(tokens))
        lines, line_idx = np.unique(
            parent_indices(lengths)[starts], return_inverse=True
        )
        self._places = concat_ranges(-1, lengths)[starts], ends - starts - 1, line_idx
        self._shape = (
            lengths[lines].max(initial=1) - 1,
            MAX_TOKENS,
            len(lines),
            _OUTSIDE + 1,
        )

        bounds = tokens.owners[starts], tokens.starts[starts], tokens.ends[ends - 1]
        row_by_span = {
            key: row for row, key in enumerate(zip(*(part.tolist() for part in bounds)))
        }
        self._true_segments = np.zeros((len(starts), _OUTSIDE))
        self._true_transitions = np.zeros((_OUTSIDE, _OUTSIDE))
        annotated = [
            (row_by_span[text_idx, start, end], kind)
            for text_idx, entities in enumerate(spans)
            for kind, start, end in entities
            if (text_idx, start, end) in row_by_span
        ]
        self.skipped_spans = sum(map(len, spans)) - len(annotated)
        prev_end, prev_kind = 0, 0
        for row, kind in sorted(annotated):
            if starts[row] >= prev_end:
                self._true_segments[row, kind] = 1
                self._true_transitions[prev_kind, kind] += starts[row] == prev_end
                prev_end, prev_kind = ends[row], kind

    def gradient(self, model: SegmentModel) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for ``used_features`` and for the transitions."""
        marginals, expected_transitions = self.expectations(model)
        errors = self._true_segments - marginals
        rows, kinds = np.nonzero(np.abs(errors) > 1e-6)
        flat_indices = self._feature_numbers[:, rows] * _OUTSIDE + kinds
        tiled_errors = np.tile(errors[rows, kinds], len(flat_indices))
        grad = np.bincount(
            flat_indices.ravel(), tiled_errors, len(self.used_features) * _OUTSIDE
        )
        return grad.reshape(-1, _OUTSIDE), self._true_transitions - expected_transitions

    def expectations(self, model: SegmentModel) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's marginal probability by kind, and expected transition counts."""
        length, _, line_count, label_count = self._shape
        scores = model.scores(self.features)
        # emissions[start token, length - 1, line, label]
        emissions = np.full(self._shape, _IMPOSSIBLE, np.float32)
        emissions[(*self._places, slice(_OUTSIDE))] = scores
        emissions[:, 0, :, _OUTSIDE] = 0
        transitions = np.pad(model.transitions, (0, 1)).astype(np.float32)

        # Forward (alpha) and backward (beta) log scores at segment ends and starts, per label.
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, length + 1, line_count, label_count), _IMPOSSIBLE, np.float32
        )
        alpha_end[0, :, _OUTSIDE] = beta_end[length] = 0
        for pos in range(length):
            alpha_start[pos] = _logsumexp(
                alpha_end[pos].T[:, :, None] + transitions[:, None, :]
            )
            lags = np.arange(min(pos + 1, MAX_TOKENS))
            alpha_end[pos + 1] = _logsumexp(
                alpha_start[pos - lags] + emissions[pos - lags, lags]
            )
        for pos in reversed(range(length)):
            beta_next = beta_end[pos + 1 : pos + 1 + MAX_TOKENS]
            beta_start[pos] = _logsumexp(emissions[pos, : len(beta_next)] + beta_next)
            beta_end[pos] = _logsumexp(
                beta_start[pos].T[:, :, None] + transitions.T[:, None, :]
            )
        log_z = beta_end[0, :, _OUTSIDE, None]

        start, length_idx, line = self._places
        log_context = (
            alpha_start[start, line]
            + beta_end[start + length_idx + 1, line]
            - log_z[line]
        )
        log_pair_marginals = (
            (alpha_end - log_z)[..., None] + transitions + beta_start[:, :, None, :]
        )
        transition_counts = np.exp(log_pair_marginals).sum(axis=(0, 1))
        return (
            np.exp(log_context[:, :_OUTSIDE] + scores),
            transition_counts[:_OUTSIDE, :_OUTSIDE],
        )


def _logsumexp(values: np.ndarray) -> np.ndarray:
    """Compute a numerically stable log-sum-exp along the first axis."""
    max_values = values.max(axis=0)
    return max_values + np.log(np.exp(values - max_values).sum(axis=0))
