"""Positive-unlabelled (PU) learning with a non-negative risk estimator (Kiryo et al., 2017).

A fraction ``prior`` of the unlabelled examples is positive. The negative-class risk is therefore
the loss on all unlabelled examples minus ``prior`` times the loss of classifying the positives as
negative. A flexible model can push this estimate below zero by overfitting the labelled positives,
so it is clamped at zero.

The risk depends on the examples only through sums, so it can be aggregated across tasks.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

STEPS = 80
LEARNING_RATE = 0.5


class Examples(NamedTuple):
    """A batch of ``count`` examples, each made up of passages with sparse, non-negative features.

    ``owners`` maps passages to examples. The other arrays hold the feature matrix in COO format.
    """

    count: int
    owners: np.ndarray
    passages: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's logistic score, max-pooled over passages.

        The last weight is the bias.
        """
        return self._pooled(weights)[0]

    def sums(self, weights: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Return the gradient and value of the weighted score sum per row of ``sample_weights``.

        An example's score equals the sigmoid loss of classifying it as negative.
        """
        scores, top_passages = self._pooled(weights)
        in_top_passage = (top_passages[self.owners] == np.arange(len(self.owners)))[
            self.passages
        ]
        example_ids = self.owners[self.passages[in_top_passage]]
        features = self.features[in_top_passage]
        logit_grads = sample_weights * scores * (1 - scores)
        feature_grads = logit_grads[:, example_ids] * self.values[in_top_passage]
        gradients = [
            np.bincount(features, row, len(weights) - 1) for row in feature_grads
        ]
        return np.column_stack(
            [gradients, logit_grads.sum(axis=1), sample_weights @ scores]
        )

    def _pooled(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        logits = np.bincount(
            self.passages, weights[self.features] * self.values, len(self.owners)
        )
        max_logits = np.zeros(self.count)
        top_passages = np.full(self.count, -1)
        np.maximum.at(max_logits, self.owners, logits)
        max_indices = np.flatnonzero(logits == max_logits[self.owners])
        top_passages[self.owners[max_indices]] = max_indices
        return (1 + np.tanh((max_logits + weights[-1]) / 2)) / 2, top_passages


def non_negative_risk(means: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """Return the non-negative risk under the sigmoid loss, and its gradient.

    ``means`` holds ``Examples.sums`` averaged over the positive and over the unlabelled examples.
    """
    positives, unlabelled = means
    negative_risk = unlabelled - prior * positives
    total = negative_risk * (negative_risk[-1] >= 0) - prior * positives
    return prior + total[-1], total[:-1]


def fit(
    means_at: Callable[[np.ndarray], np.ndarray],
    prior: float,
    start: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise the risk plus an L2 ``penalty`` with Adam. Only the bias may become negative.

    An L1 penalty would keep only one of several features that co-occur in the labelled positives.
    """
    weights = start
    is_feature = np.arange(len(start)) < len(start) - 1
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, STEPS + 1):
        gradient = (
            non_negative_risk(means_at(weights), prior)[1]
            + penalty * weights * is_feature
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - LEARNING_RATE * min(1, 2 - 2 * (step - 1) / STEPS) * update
        weights = np.maximum(weights, np.where(is_feature, 0, -np.inf))
    return weights
