"""Train a linear classifier with positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled examples are a mixture in which a fraction `prior` is positive, so the negative-class
risk is estimated as the unlabelled risk minus the contribution of those positives. A model that
overfits the labelled positives drives this estimate below zero, which is impossible for a true
risk. When that happens, the non-negative estimator takes a gradient ascent step on that term.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import Ragged

_INITIAL_WEIGHT = 2.0


class LinearModel(NamedTuple):
    """A linear model whose log-odds are the bias plus the weights of an example's features."""

    weights: np.ndarray
    bias: float

    def scores(self, examples: Ragged) -> np.ndarray:
        """Return a sigmoid score in [0, 1] for each list of feature indices."""
        weights = self.weights[examples.values]
        weight_sums = np.bincount(examples.owners(), weights, len(examples.lengths()))
        return 0.5 + 0.5 * np.tanh((weight_sums + self.bias) / 2)


def fit_non_negative_pu(
    positives: Ragged,
    unlabelled: Ragged,
    prior: float,
    feature_count: int,
    l1_penalty: float = 0.01,
    steps: int = 400,
    learning_rate: float = 0.3,
) -> LinearModel:
    """Minimise the non-negative PU risk under the sigmoid loss using Adam.

    Weights are constrained to be non-negative, so features only add evidence for the positive
    class. They are initialised to a moderate value at which the loss is not saturated. Each unit of
    weight costs as much as misclassifying `l1_penalty` labelled positives. If either set of
    examples is empty, the model always predicts the prior.
    """
    counts = [len(examples.lengths()) for examples in (positives, unlabelled)]
    clipped_prior = np.clip(prior, 1e-6, 1 - 1e-6)
    bias = np.log(clipped_prior / (1 - clipped_prior))
    if not all(counts):
        return LinearModel(np.zeros(feature_count), bias)
    model = LinearModel(np.full(feature_count, _INITIAL_WEIGHT), bias)
    parameters = np.append(*model)

    def compute_risk(
        examples: Ragged, scores: np.ndarray, label: int
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient, treating every example as having `label`."""
        logit_grads = (1 - 2 * label) * scores * (1 - scores) / len(scores)
        weight_grads = np.bincount(
            examples.values, logit_grads.repeat(examples.lengths()), feature_count
        )
        return np.abs(scores - label).mean(), np.append(weight_grads, logit_grads.sum())

    l1_grad = np.append(np.full(feature_count, l1_penalty * prior / counts[0]), 0)
    first_moment = second_moment = 0
    for step in range(1, steps + 1):
        positive_scores = model.scores(positives)
        _, positive_grad = compute_risk(positives, positive_scores, 1)
        correction_risk, correction_grad = compute_risk(positives, positive_scores, 0)
        unlabelled_risk, unlabelled_grad = compute_risk(
            unlabelled, model.scores(unlabelled), 0
        )
        negative_grad = unlabelled_grad - prior * correction_grad
        if unlabelled_risk >= prior * correction_risk:
            gradient = prior * positive_grad + negative_grad
        else:
            gradient = -negative_grad

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + l1_grad + 1e-12
        step_sizes = learning_rate * (1 - step / (steps + 1)) / scale
        parameters = parameters - step_sizes * (
            first_moment / (1 - 0.9**step) + l1_grad
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
        model = LinearModel(parameters[:-1], parameters[-1])
    return model
