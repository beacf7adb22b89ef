"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001), vectorized over sequences."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from metercast.llm.ragged import sizes_to_offsets, local_indices

_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
_STRIDE = 256
_BLOCK_SIZE = 2048
# Relative tolerance that allows for a few float32 rounding errors.
_TOLERANCE = 1e-6


class SequenceBatch(NamedTuple):
    """Word sequences of the given ``lengths``, dictionary-encoded as ``codes``. Word ``words[i]`` has ``features[i]``."""

    codes: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    features: np.ndarray


def _forward_probabilities(
    emissions: np.ndarray, transitions: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Compute the label probabilities at each position, given its sequence's emissions up to that position.

    Forward passes start in parallel every ``_STRIDE`` positions, as if a sequence began there. Each continues into
    the next pass's range, overwriting it until the values converge. The influence of earlier positions decays quickly,
    so a sequence of any length takes little more than ``_STRIDE`` steps, and the result matches one sequential pass.
    """
    alpha = np.full_like(emissions, 2)
    ones = np.ones(len(transitions), np.float32)
    positions = np.union1d(
        np.flatnonzero(is_boundary[:-1]), np.arange(0, len(emissions), _STRIDE)
    )
    while len(positions):
        updated = alpha.take(positions - 1, axis=0) @ transitions
        updated[is_boundary[positions]] = 1
        updated *= emissions.take(positions, axis=0)
        updated /= (updated @ ones)[:, None]
        has_changed = (
            np.abs(updated - alpha.take(positions, axis=0)) > _TOLERANCE * updated
        ) @ ones > 0
        alpha[positions] = updated
        positions = positions[has_changed & ~is_boundary[positions + 1]] + 1
    return alpha


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters in log space: ``weights[label, feature]`` and ``transitions[label, next label]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal label probabilities at each position and the expected transition counts."""
        scores = np.stack(
            [
                np.bincount(batch.words, weights[batch.features])
                for weights in self.weights
            ]
        )
        word_emissions = np.ascontiguousarray(
            np.exp(scores - scores.max(axis=0)).T, np.float32
        )
        emissions = word_emissions.take(batch.codes, axis=0)
        transitions = np.exp(self.transitions).astype(np.float32)
        is_boundary = np.zeros(len(emissions) + 1, bool)
        is_boundary[sizes_to_offsets(batch.lengths)] = True
        forward = _forward_probabilities(emissions, transitions, is_boundary)
        reversed_backward = _forward_probabilities(
            word_emissions.take(batch.codes[::-1], axis=0),
            transitions.T.copy(),
            is_boundary[::-1],
        )

        marginals = emissions
        expected = np.zeros(transitions.shape)
        ones = np.ones(len(transitions), np.float32)
        for start in range(0, len(emissions), _BLOCK_SIZE):
            positions = np.arange(start, min(start + _BLOCK_SIZE, len(emissions)))
            prev_forward = forward.take(positions - 1, axis=0)
            backward = reversed_backward.take(~positions, axis=0)
            predicted = prev_forward @ transitions
            sequence_starts = np.flatnonzero(is_boundary[positions])
            prev_forward[sequence_starts], predicted[sequence_starts] = 0, 1
            backward /= (predicted * backward @ ones)[:, None]
            marginals[start : start + _BLOCK_SIZE] = predicted * backward
            expected += prev_forward.T @ backward
        return marginals, expected * transitions


def fit_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    n_labels: int,
    n_features: int,
    epochs: int,
) -> LinearChainCRF:
    """Fit a CRF to one label per position, maximising the L2-regularised log-likelihood with AdaGrad."""
    model = LinearChainCRF(
        np.zeros((n_labels, n_features)), np.zeros((n_labels, n_labels))
    )
    label_pairs = (np.roll(labels, 1) * n_labels + labels)[
        local_indices(batch.lengths) > 0
    ]
    observed = np.bincount(label_pairs, minlength=n_labels**2).reshape(
        n_labels, n_labels
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(epochs):
        marginals, expected = model.forward_backward(batch)
        errors = [
            np.bincount(batch.codes, (labels == label) - marginals[:, label])
            for label in range(n_labels)
        ]
        weight_grad = np.stack(
            [
                np.bincount(batch.features, error[batch.words], n_features)
                for error in errors
            ]
        )
        grads = (weight_grad, observed - expected)
        for params, grad, accumulator in zip(
            (model.weights, model.transitions), grads, accumulators
        ):
            grad = grad - _L2_PENALTY * params
            accumulator += grad**2
            params += _LEARNING_RATE * grad / np.sqrt(accumulator)
    return model
