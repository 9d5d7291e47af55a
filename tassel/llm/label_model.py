"""Generative label model that infers latent labels from labelling function (LF) votes.

Given the label, each LF depends on at most one other. The dependencies form a Chow-Liu tree, which
maximises conditional mutual information and avoids double-counting correlated LFs. Expectation
maximisation (EM) jointly fits the tree and its conditional probability tables. It uses only the
count of each vote pattern, so its cost is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1
_MAX_STEPS = 200
_TOLERANCE = 1e-6
# Pseudocount per probability table row. Smooths low-coverage LFs towards the majority-vote prior.
_PRIOR_PSEUDOCOUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted LF statistics and the posterior probability of toxicity for each vote pattern."""

    toxic_share: float
    # Per LF: coverage, estimated accuracy, parent in the dependency tree (the root is its own
    # parent), and correlation with that parent conditional on the label.
    coverage: np.ndarray
    accuracy: np.ndarray
    parent: np.ndarray
    correlation: np.ndarray
    posterior: np.ndarray


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    predicts_toxic: np.ndarray,
) -> LabelModel:
    """Fit the model on the patterns in ``votes`` (1 voted, 0 abstained), weighted by ``counts``.

    Each pattern's label is 0 or 1 if known and ``UNLABELLED`` otherwise. All may be unlabelled.
    """
    votes = votes.astype(float)
    is_labelled = labels != UNLABELLED
    vote_margin = votes @ np.where(predicts_toxic, 1.0, -1.0)
    posterior = np.where(is_labelled, labels, np.where(vote_margin > 0, 0.9, 0.01))
    coverage = counts @ votes / max(counts.sum(), 1)
    prior_rates = [
        np.clip(weights @ votes / (weights.sum() + 1e-12), 1e-9, 0.99)
        for weights in (counts * (1 - posterior), counts * posterior)
    ]

    # Fit with conditionally independent LFs first, so the tree only models the agreement that
    # the label does not explain.
    parent = np.arange(len(predicts_toxic))
    for use_tree in (False, True):
        for _ in range(_MAX_STEPS):
            weights = [counts * (1 - posterior), counts * posterior]
            if use_tree:
                parent = _maximum_spanning_tree(
                    sum(_mutual_information(votes, w) for w in weights)
                )
            log_clean, log_toxic = (
                _log_joint(votes, parent, *pair) for pair in zip(weights, prior_rates)
            )
            updated = np.where(
                is_labelled,
                labels,
                np.exp(log_toxic - np.logaddexp(log_clean, log_toxic)),
            )
            max_delta, posterior = np.abs(updated - posterior).max(initial=0), updated
            if max_delta < _TOLERANCE:
                break

    toxic_rate = (counts * posterior) @ votes / np.maximum(counts @ votes, 1)
    covariance = sum(_scatter_matrix(votes, w) for w in weights)
    scale = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return LabelModel(
        toxic_share=float(counts @ posterior / max(counts.sum(), 1)),
        coverage=coverage,
        accuracy=np.where(
            coverage > 0, np.where(predicts_toxic, toxic_rate, 1 - toxic_rate), np.nan
        ),
        parent=parent,
        correlation=covariance[np.arange(len(parent)), parent]
        / (scale * scale[parent]),
        posterior=posterior,
    )


def _log_joint(
    votes: np.ndarray, parent: np.ndarray, weights: np.ndarray, prior_rates: np.ndarray
) -> np.ndarray:
    """Return log P(pattern, class), up to a constant, for the class given by ``weights``."""
    parent_votes = votes[:, parent] * (parent != np.arange(len(parent)))
    pseudocounts = _PRIOR_PSEUDOCOUNT * prior_rates
    rates = sum(
        mask
        * (weights @ (mask * votes) + pseudocounts)
        / (weights @ mask + _PRIOR_PSEUDOCOUNT)
        for mask in (parent_votes, 1 - parent_votes)
    )
    return np.log(weights.sum() + 1e-3) + np.log(np.where(votes, rates, 1 - rates)).sum(
        axis=1
    )


def _mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information of LFs within a class, scaled by the class weight."""
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for left in (votes, 1 - votes):
        for right in (votes, 1 - votes):
            observed = (left.T * weights) @ right + 1e-12
            expected = (
                np.outer(weights @ left, weights @ right) / (weights.sum() + 1e-12)
                + 1e-12
            )
            mutual_info += observed * np.log(observed / expected)
    return mutual_info


def _scatter_matrix(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    centred = votes - weights @ votes / (weights.sum() + 1e-12)
    return (centred.T * weights) @ centred


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm from node 0)."""
    parent = np.zeros(len(edge_weights), np.int64)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        source, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parent[node], in_tree[node] = source, True
    return parent
