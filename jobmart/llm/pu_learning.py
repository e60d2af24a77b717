"""Non-negative positive-unlabelled (nnPU) learning of a linear classifier (Kiryo, Niu, du Plessis and Sugiyama, 2017).

Unlabelled examples are a mixture in which the fraction ``prior`` is positive. The risk on the unobserved negatives is
therefore the risk of classifying all unlabelled examples as negative, minus ``prior`` times that of classifying the
positives as negative. A flexible model can drive this estimate below zero by overfitting, so whenever it is negative
the optimizer takes a gradient ascent step on it instead.
"""

from typing import NamedTuple

import numpy as np

from jobmart.llm.arrays import Ragged, sigmoid

# Gradients are accumulated in batches of this many examples to keep intermediate arrays small.
_EXAMPLE_BATCH_SIZE = 1_000


class LinearModel(NamedTuple):
    """A linear model over sparse features, with one weight per feature and a bias term."""

    weights: np.ndarray
    bias: float

    def predict(self, examples: Ragged) -> np.ndarray:
        """Return a score from 0 to 1 for each example, given as a list of feature indices."""
        return sigmoid(
            examples.with_values(self.weights[examples.values]).reduce() + self.bias
        )


def compute_risk_gradients(
    scores: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the nnPU gradient for each example's margin under sigmoid loss. Each sample's weights must sum to one."""
    negative_weights = unlabelled - prior * positive
    sigmoid_grad = scores * (1 - scores)
    if negative_weights @ scores < 0:
        return -negative_weights * sigmoid_grad
    return (negative_weights - prior * positive) * sigmoid_grad


def fit_positive_unlabelled(
    examples: Ragged,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalties: np.ndarray,
    steps: int = 300,
    learning_rate: float = 0.2,
) -> LinearModel:
    """Minimise the non-negative risk with Adam. ``positive`` and ``unlabelled`` are per-example occurrence counts.

    Features are evidence for the positive class, so weights are constrained to be non-negative. ``penalties`` holds
    each feature's L2 penalty, on the scale of the loss for a single unlabelled example.
    """
    weight_decay = np.append(penalties / unlabelled.sum(), 0)
    positive = positive / positive.sum()
    unlabelled = unlabelled / unlabelled.sum()
    batch_starts = range(0, len(examples), _EXAMPLE_BATCH_SIZE)
    batch_offsets = (
        examples.offsets[start : start + _EXAMPLE_BATCH_SIZE + 1]
        for start in batch_starts
    )
    batches = [
        Ragged(examples.values[offsets[0] : offsets[-1]], offsets - offsets[0])
        for offsets in batch_offsets
    ]
    parameters = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, steps + 1):
        scores = np.concatenate(
            [
                LinearModel(parameters[:-1], parameters[-1]).predict(batch)
                for batch in batches
            ]
        )
        margin_grads = compute_risk_gradients(scores, positive, unlabelled, prior)
        gradient = weight_decay * parameters
        gradient[-1] = margin_grads.sum()
        for start, batch in zip(batch_starts, batches, strict=True):
            np.add.at(
                gradient,
                batch.values,
                np.repeat(margin_grads[start : start + len(batch)], batch.lengths),
            )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= learning_rate * (1 - step / steps) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return LinearModel(parameters[:-1], float(parameters[-1]))
