"""Weak supervision from noisy labelling functions (Dawid and Skene, 1979; Ratner et al., 2016).

A labelling function votes 1 (good), -1 (bad) or 0 (abstain), and has its own accuracy when it does
not abstain. No ground truth is needed: expectation-maximisation estimates the accuracies from how
often the functions agree where they overlap.
"""

from dataclasses import dataclass

import numpy as np

# The prior treats each labelling function as correct in 8 of 10 votes. This breaks the symmetry
# between the two classes and prevents overconfident accuracy estimates on a small corpus.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
_MAX_ROUNDS, _TOLERANCE = 1000, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of the good class and the accuracy of each labelling function."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model to distinct vote patterns, weighted by their counts."""
    model = LabelModel(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
    n_votes = counts @ np.abs(votes)
    for _ in range(_MAX_ROUNDS):
        p_good = model.posterior(votes)
        n_correct = (counts * p_good) @ (votes > 0) + (counts * (1 - p_good)) @ (
            votes < 0
        )
        prev_model = model
        model = LabelModel(
            float(counts @ p_good + 1) / float(counts.sum() + 2),
            (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (n_votes + _PRIOR_VOTES),
        )
        if np.abs(model.accuracies - prev_model.accuracies).max() < _TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
