"""Weak supervision from labeler votes, without ground truth. Both models are fitted on counts aggregated by Spark."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cardrisk.models.trees import probability

# (lower bound, prior mean, upper bound). The bounds tie each labeler to its declared class; without them, the two
# classes could converge to any two clusters of vote patterns.
_CORRECT_VOTE_RATE = (0.25, 0.6, 0.9)
_WRONG_VOTE_RATE = (0.01, 0.05, 0.2)
_POSITIVE_SHARE = (0.05, 0.3, 0.5)
_PRIOR_ITEMS = 20.0
_MAX_ROUNDS = 300
_TOLERANCE = 1e-9


def _estimate_smoothed_rate(
    successes: np.ndarray, trials: float, prior: np.ndarray
) -> np.ndarray:
    lower, prior_mean, upper = prior.T
    return np.clip(
        (successes + _PRIOR_ITEMS * prior_mean) / (trials + _PRIOR_ITEMS), lower, upper
    )


@dataclass(frozen=True)
class LabelModel:
    """Labeler reliability, assuming votes are conditionally independent given the true class (Dawid and Skene, 1979).

    Attributes:
        positive_share: Fraction of items that are positive.
        on_positive: Each labeler's probability of voting on a positive item.
        on_negative: Each labeler's probability of voting on a negative item.
    """

    positive_share: float
    on_positive: np.ndarray
    on_negative: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, votes_positive: Sequence[bool]) -> "LabelModel":
        """Fit by expectation-maximisation. `counts[b]` is the number of items whose labeler vote bitmask is b."""
        patterns = _enumerate_vote_patterns(len(votes_positive))
        polarity = np.array(votes_positive)[:, None]
        positives = negatives = np.zeros(len(counts))
        for _ in range(_MAX_ROUNDS):
            model = cls(
                float(
                    _estimate_smoothed_rate(
                        positives.sum(),
                        (positives + negatives).sum(),
                        np.array(_POSITIVE_SHARE),
                    )
                ),
                _estimate_smoothed_rate(
                    positives @ patterns,
                    positives.sum(),
                    np.where(polarity, _CORRECT_VOTE_RATE, _WRONG_VOTE_RATE),
                ),
                _estimate_smoothed_rate(
                    negatives @ patterns,
                    negatives.sum(),
                    np.where(polarity, _WRONG_VOTE_RATE, _CORRECT_VOTE_RATE),
                ),
            )
            expected_positives = counts * probability(model.log_odds())
            if np.allclose(
                expected_positives, positives, rtol=_TOLERANCE, atol=_TOLERANCE
            ):
                break
            positives = expected_positives
            negatives = counts - expected_positives
        return model

    def log_odds(self) -> np.ndarray:
        """Return the log odds of the positive class for every possible vote pattern."""
        patterns = _enumerate_vote_patterns(len(self.on_positive))
        vote_terms = patterns @ np.log(self.on_positive / self.on_negative)
        abstention_terms = (1 - patterns) @ np.log(
            (1 - self.on_positive) / (1 - self.on_negative)
        )
        return (
            np.log(self.positive_share / (1 - self.positive_share))
            + vote_terms
            + abstention_terms
        )


def _enumerate_vote_patterns(num_labelers: int) -> np.ndarray:
    return np.arange(2**num_labelers)[:, None] >> np.arange(num_labelers) & 1


def fit_logistic(
    feature_indices: np.ndarray,
    counts: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float = 1.0,
) -> np.ndarray:
    """Fit logistic regression on probabilistic labels, with L2 regularisation towards the `prior` weights.

    Row i represents `counts[i]` items whose active binary features are `feature_indices[i]`. Uses accelerated gradient
    descent, with each weight's step size set by an upper bound on its curvature.
    """

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices.ravel(),
            np.repeat(values, feature_indices.shape[1]),
            len(prior),
        )

    curvature = feature_indices.shape[1] * sum_by_feature(counts) / 4 + penalty
    weights = lookahead = prior
    for step in range(_MAX_ROUNDS):
        residuals = probability(lookahead[feature_indices].sum(axis=1)) - targets
        previous = weights
        weights = (
            lookahead
            - (sum_by_feature(counts * residuals) + penalty * (lookahead - prior))
            / curvature
        )
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights
