"""Train a classifier from the votes of noisy labelers, without ground-truth labels."""

import numpy as np

from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
# Assume labelers are better than chance, which prevents label switching, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.995)
_MAX_ITERATIONS = 300
_TOLERANCE = 1e-7
_REGULARIZATION = 0.05


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation (Dawid and Skene, 1979).

    Each row of ``votes`` is a pattern with one vote (1, -1 or 0) per labeler, and ``counts`` holds the number of items
    with each pattern. ``prior`` is the prior probability of the positive class.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        posteriors = compute_soft_labels(votes, reliabilities, prior)[:, None]
        n_correct = (
            counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
            + _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        prev_reliabilities = reliabilities
        reliabilities = np.clip(
            n_correct / (counts @ (votes != 0) + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        if np.abs(reliabilities - prev_reliabilities).max() < _TOLERANCE:
            break
    return reliabilities


def compute_soft_labels(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the posterior probability of the positive class for each vote pattern."""
    return sigmoid(
        np.log(prior / (1 - prior))
        + votes @ np.log(reliabilities / (1 - reliabilities))
    )


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Fit logistic regression weights on soft labels with AdaGrad. Rows of ``features`` hold active feature indices."""
    weights = np.zeros(n_features)
    squared_gradients = np.ones(n_features)
    for _ in range(_MAX_ITERATIONS):
        errors = (sigmoid(weights[features].sum(axis=1)) - labels) * sample_weights
        gradient = (
            np.bincount(
                features.ravel(), np.repeat(errors, features.shape[1]), n_features
            )
            + _REGULARIZATION * weights
        )
        squared_gradients += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradients)
    return weights
