"""A linear-chain conditional random field that labels each word as negative (0) or positive (1).

A label sequence's score is the sum of its positive words' feature weights, plus a transition weight
(`bond`) for each adjacent positive pair. With two labels, this one scalar can represent any
transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_TRANSITION = 4.0
_MAX_EMISSION = 30.0


class SequenceBatch(NamedTuple):
    """The concatenated words of several texts.

    `features` holds feature indices with shape (features, words), and `owners` holds the index of
    the text that each word belongs to.
    """

    features: np.ndarray
    owners: np.ndarray

    @property
    def linked(self) -> np.ndarray:
        return self.owners[1:] == self.owners[:-1]


@dataclass
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    bond: float = 0.0

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probability that each word, and each adjacent pair, is positive."""
        emissions = (
            sum(self.weights.take(indices) for indices in batch.features) + self.bias
        )
        return forward_backward(emissions, self.bond * batch.linked)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute unary and pairwise marginals, given the transition weights between adjacent words.

    Messages are positive-to-negative odds, so they need no rescaling on long sequences.
    """
    odds = np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    factors = np.exp(transitions)
    forward = odds * _forward_messages(odds, factors)
    backward = _forward_messages(odds[::-1], factors[::-1])[::-1]
    unary = forward * backward
    left, right = forward[:-1], (odds * backward)[1:]
    pairwise = left * right * factors
    return unary / (1 + unary), pairwise / (1 + left + right + pairwise)


def fit_crf(
    examples: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_features: int,
    epochs: int = 6,
    learning_rate: float = 0.5,
    l2: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised likelihood with AdaGrad, one step per batch."""
    n_positive = sum(int(labels.sum()) for _, labels in examples)
    n_words = sum(len(labels) for _, labels in examples)
    model = LinearChainCRF(
        np.zeros(n_features),
        bias=np.log((n_positive + 0.5) / (n_words - n_positive + 0.5)),
    )
    grad_sq_sum = np.full(n_features, 0.1)
    scalar_grad_sq_sum = np.ones(2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch_index in rng.permutation(len(examples)):
            batch, labels = examples[batch_index]
            unary, pairwise = model.marginals(batch)
            errors = labels - unary
            feature_indices = batch.features.ravel()
            gradient = np.bincount(
                feature_indices, np.tile(errors, len(batch.features)), n_features
            )
            active = np.flatnonzero(gradient != 0)
            grad_sq_sum[active] += gradient[active] ** 2
            model.weights[active] += (
                learning_rate * gradient[active] / np.sqrt(grad_sq_sum[active])
            )

            pair_errors = ((labels[1:] & labels[:-1]) - pairwise)[batch.linked]
            scalar_gradient = np.array([errors.sum(), pair_errors.sum()])
            scalar_grad_sq_sum += scalar_gradient**2
            bias_step, transition_step = (
                learning_rate * scalar_gradient / np.sqrt(scalar_grad_sq_sum)
            )
            model.bias += bias_step
            model.bond = float(
                np.clip(model.bond + transition_step, -_MAX_TRANSITION, _MAX_TRANSITION)
            )
        model.weights /= 1 + learning_rate * l2 / np.sqrt(grad_sq_sum)
    return model


def _forward_messages(odds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute forward messages by vectorised fixed-point iteration over all words.

    A word's influence on later words decays geometrically, so this converges in a few iterations.
    """
    messages = np.ones(len(odds))
    while True:
        incoming = (odds * messages)[:-1]
        updated = (1 + factors * incoming) / (1 + incoming)
        max_delta = np.abs(updated - messages[1:]).max(initial=0)
        messages[1:] = updated
        if max_delta < 1e-10:
            return messages
