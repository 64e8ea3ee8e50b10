"""Weak supervision: train a classifier from noisy labeling functions, without ground-truth labels.

Expectation-maximisation estimates each labeler's accuracy from inter-labeler agreement (Dawid and Skene, 1979). The
resulting soft labels are used to train a logistic regression, which can also use features that no labeler
depends on (Ratner et al., "Data programming", 2016).

Both steps need only the candidate count for each combination of votes and features. Spark aggregates these counts
over all candidates, and the result size is bounded by the number of labelers and features, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A prior of 16 correct votes out of 20 per labeler, which matters only when data is sparse.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 20
# Labelers are assumed to be better than chance, which makes the classes identifiable, but never perfect.
_RELIABILITY_RANGE = (0.6, 0.98)
# Candidate generation favours recall, so ties lean negative and candidates with no votes are almost surely negative.
_PRIOR_LOG_ODDS, _UNSUPPORTED = -0.5, 0.05
_L2_PENALTY = 0.02
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Estimated labeler reliabilities and the weights of the classifier trained on their votes."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]
    """Classifier weights, keyed by SQL predicate on a candidate."""

    @classmethod
    def fit(
        cls,
        candidates_df: DataFrame,
        labeler_cols: Sequence[str],
        features: Sequence[str],
    ) -> LabelModel:
        """Estimate labeler reliabilities and train the classifier.

        ``labeler_cols`` hold 1 (positive), -1 (negative) or 0 (abstain). ``features`` are SQL predicates that must
        never evaluate to null.
        """
        conditions = [
            "true",
            *(f"{name} = {vote}" for name in labeler_cols for vote in (1, -1)),
            *features,
        ]
        patterns_df = candidates_df.selectExpr(
            f"array({', '.join(labeler_cols)})", f"array({', '.join(conditions)})"
        )
        pattern_counts = sorted(
            patterns_df.toDF("votes", "facts")
            .groupBy("votes", "facts")
            .count()
            .collect()
        )
        votes = np.array([row["votes"] for row in pattern_counts], float).reshape(
            -1, len(labeler_cols)
        )
        feature_matrix = np.array(
            [row["facts"] for row in pattern_counts], float
        ).reshape(-1, len(conditions))
        counts = np.array([row["count"] for row in pattern_counts], float)

        reliabilities = _estimate_reliabilities(votes, counts)
        soft_labels = np.where(
            votes.any(axis=1),
            _sigmoid(_vote_log_odds(votes, reliabilities) + _PRIOR_LOG_ODDS),
            _UNSUPPORTED,
        )
        weights = _fit_logistic_regression(feature_matrix, soft_labels, counts)
        return cls(
            dict(zip(labeler_cols, reliabilities.tolist())),
            dict(zip(conditions, weights.tolist())),
        )

    def probability(self) -> Column:
        """Return the predicted probability that a candidate is positive."""
        logit = " + ".join(
            f"IF({condition}, {weight:.9f}D, 0D)"
            for condition, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({logit})))")


def _vote_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return votes @ np.log(reliabilities / (1 - reliabilities))


def _estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Single-vote patterns carry no agreement signal. They do not change the optimum and only slow convergence.
    counts = np.where(np.count_nonzero(votes, axis=1) > 1, counts, 0)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_STEPS):
        posterior = _sigmoid(_vote_log_odds(votes, reliabilities))[:, None]
        correct_votes = (
            counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
            + _PRIOR_RELIABILITY * _PRIOR_VOTES
        )
        total_votes = counts @ abs(votes) + _PRIOR_VOTES
        previous = reliabilities
        reliabilities = (correct_votes / total_votes).clip(*_RELIABILITY_RANGE)
        if abs(reliabilities - previous).max() < _TOLERANCE:
            break
    return reliabilities


def _fit_logistic_regression(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Minimise soft-label cross-entropy with Newton's method, capping the step size to avoid overshooting."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - soft_labels)) + _L2_PENALTY * weights
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, abs(step).max())
        if abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))
