"""A generative model of labeling function (LF) votes on toxic and clean documents.

Given the latent label, each LF depends on at most one other. The dependencies form the maximum
spanning tree of the LFs' conditional mutual information (Chow and Liu, 1968), so correlated LFs
are not double-counted. The tree and probabilities are fitted by expectation maximization on the
counts of distinct vote patterns, which are sufficient statistics for the corpus.
"""

from dataclasses import dataclass

import numpy as np

ITERATIONS = 50

# Additive smoothing pseudocount that keeps probabilities away from 0 and 1.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters, with ``fire_rates[label, LF, parent vote]``. The root LF's parent is -1."""

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of boolean ``votes``."""
        parent_votes = (votes[:, self.parents] & (self.parents >= 0)).astype(int)
        rates = self.fire_rates[:, np.arange(votes.shape[1]), parent_votes]
        clean_log_likelihood, toxic_log_likelihood = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            toxic_log_likelihood
            - clean_log_likelihood
            + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the label model, given ``counts[i]`` documents with ``votes[i]`` and ``labels[i]``.

    Labels are 0, 1, or NaN if unknown, and may all be unknown. If both classes occur, the total
    weight of unlabelled documents is capped at that of the labelled ones. This anchors the latent
    label to toxicity rather than to some other split of the data.

    In the result, ``accuracies`` holds each LF's precision, and ``correlations`` holds the
    correlations between LFs conditional on the label.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if len(np.unique(labels[is_labelled])) == 2:
        weights[~is_labelled] *= min(
            1.0, weights[is_labelled].sum() / max(weights[~is_labelled].sum(), 1)
        )
    posterior = np.where(is_labelled, labels, 1 - 0.5 ** votes.sum(axis=1))
    for _ in range(ITERATIONS):
        model = _m_step(
            votes, np.stack([weights * (1 - posterior), weights * posterior])
        )
        posterior = np.where(is_labelled, labels, model.posterior(votes))
    return model


def _m_step(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Maximize the likelihood, given expected counts ``weights[y, i]`` for label ``y``, row ``i``."""
    lf_count = votes.shape[1]
    one_hot_votes = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * lf_count)
        .astype(float)
    )
    # joint_counts[label, LF a, vote of a, LF b, vote of b]
    joint_counts = np.stack(
        [one_hot_votes.T * label_weights @ one_hot_votes for label_weights in weights]
    )
    joint_counts = joint_counts.reshape(2, lf_count, 2, lf_count, 2) + 1e-9
    marginals = joint_counts[:, :, :, 0].sum(axis=3)
    class_totals = joint_counts[:, 0, :, 0].sum(axis=(1, 2))
    independent_counts = np.einsum(
        "yav,ybw,y->yavbw", marginals, marginals, 1 / class_totals
    )
    parents = _maximum_spanning_tree(
        (joint_counts * np.log(joint_counts / independent_counts)).sum(axis=(0, 2, 4))
    )

    # count_tables[label, LF, parent vote, LF vote]
    count_tables = joint_counts[:, parents, :, np.arange(lf_count)].swapaxes(0, 1)
    count_tables[:, 0, 0] = marginals[:, 0]
    pooled_counts = count_tables.sum(axis=0) + _SMOOTHING
    pooled_rates = pooled_counts[..., 1] / pooled_counts.sum(axis=2)
    fire_rates = (count_tables[..., 1] + _SMOOTHING * pooled_rates) / (
        count_tables.sum(axis=3) + _SMOOTHING
    )

    covariances = (joint_counts - independent_counts)[:, :, 1, :, 1].sum(axis=0)
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 1e-3))
    return LabelModel(
        prior=(class_totals[1] + _SMOOTHING) / (class_totals.sum() + 3 * _SMOOTHING),
        parents=parents,
        fire_rates=fire_rates,
        accuracies=marginals[1, :, 1] / marginals[:, :, 1].sum(axis=0),
        correlations=covariances / np.outer(stddevs, stddevs),
    )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm from node 0."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
