"""A generative label model that combines noisy labeling function votes into label probabilities.

Given the latent label, each labeling function (LF) depends on at most one other. The dependencies
form the tree of maximum conditional mutual information (Chow and Liu, 1968), so correlated LFs are
not double-counted. The tree and firing rates are estimated jointly by expectation maximisation.
"""

from dataclasses import dataclass

import numpy as np

# Prior rates, and the strength of the prior as an equivalent number of documents.
_PRIOR_POSITIVE_RATE = 0.05
_PRIOR_FIRING_RATES = np.array([0.02, 0.4])
_PRIOR_PSEUDOCOUNT = 2.0

# Weaker edges are pruned, since they would explain away agreement that is due to the label.
_MIN_CORRELATION = 0.5
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters, where `firing[label, lf, parent vote]` is the probability an LF fires.

    An LF with no dependency has parent -1, whose vote is treated as 0.
    """

    positive_share: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of 0/1 votes."""
        lf_indices = np.arange(votes.shape[1])
        firing_probs = self.firing[
            :, lf_indices, _get_parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(axis=2)
        log_odds = (
            np.log(self.positive_share / (1 - self.positive_share))
            + log_lik_pos
            - log_lik_neg
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return smoothed counts indexed by [label, first vote, second vote, first LF, second LF]."""
    indicators = 1.0 - votes, 1.0 * votes
    observed = [
        [[(first.T * row) @ second for second in indicators] for first in indicators]
        for row in weights
    ]
    prior = np.stack([1 - _PRIOR_FIRING_RATES, _PRIOR_FIRING_RATES], axis=1)
    prior = _PRIOR_PSEUDOCOUNT * prior[:, :, None] * prior[:, None, :]
    return np.array(observed) + prior[..., None, None]


def _build_max_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at 0, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        candidates = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(candidates.argmax(), candidates.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    """Run the M-step: fit the model given each row's probability of being positive."""
    weights = counts * np.stack([1 - posteriors, posteriors])
    joint = _count_vote_pairs(votes, weights)
    first_marginal = joint.sum(axis=2, keepdims=True)
    second_marginal = joint.sum(axis=1, keepdims=True)
    totals = first_marginal.sum(axis=1, keepdims=True)
    expected = first_marginal * second_marginal / totals
    covariance = (joint - expected)[:, 1, 1].sum(axis=0)
    stddev = np.sqrt((first_marginal.prod(axis=1) / totals[:, 0]).sum(axis=(0, 1)))
    correlations = covariance / (stddev * stddev.T)
    parents = _build_max_spanning_tree(
        (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))
    )
    parents[abs(correlations[np.arange(len(parents)), parents]) < _MIN_CORRELATION] = -1

    parent_masks = [_get_parent_votes(votes, parents) == vote for vote in (0, 1)]
    fired = np.stack([weights @ (votes * mask) for mask in parent_masks], axis=2)
    trials = np.stack([weights @ mask for mask in parent_masks], axis=2)
    firing = (fired + _PRIOR_PSEUDOCOUNT * _PRIOR_FIRING_RATES[:, None, None]) / (
        trials + _PRIOR_PSEUDOCOUNT
    )

    total_count = counts.sum() + _PRIOR_PSEUDOCOUNT
    return LabelModel(
        positive_share=(weights[1].sum() + _PRIOR_PSEUDOCOUNT * _PRIOR_POSITIVE_RATE)
        / total_count,
        parents=parents,
        firing=firing,
        accuracies=(weights[1] @ votes + 0.5) / (counts @ votes + 1),
        correlations=correlations,
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, first_guess: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of 0/1 `votes`, each occurring `counts` times.

    `labels` is NaN for unlabeled rows, which are initialized from `first_guess`. Labeled rows are
    optional. They are upweighted to at least the total weight of the unlabeled rows, which anchors
    the latent label to their meaning. In the result, `accuracies` holds each LF's precision, and
    `correlations` holds the pairwise LF correlations conditional on the label.
    """
    is_labeled = ~np.isnan(labels)
    if is_labeled.any():
        labeled_weight = max(1, counts[~is_labeled].sum() / counts[is_labeled].sum())
        counts = np.where(is_labeled, labeled_weight, 1) * counts
    posteriors = np.where(is_labeled, labels, first_guess)
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_parameters(votes, counts, posteriors)
        previous = posteriors
        posteriors = np.where(is_labeled, labels, model.posterior(votes))
        if np.allclose(posteriors, previous, rtol=0, atol=1e-6):
            break
    return model
