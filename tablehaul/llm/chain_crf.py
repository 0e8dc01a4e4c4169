"""A linear-chain conditional random field with binary labels, 0 and 1 (Lafferty, McCallum and Pereira, 2001).

With binary labels, each message is a scalar: the log odds of label 1. Sequences are concatenated into a flat array,
and each step of the forward-backward algorithm is vectorized across all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablehaul.llm.support.arrays import sizes_to_offsets, spans_to_positions

UNKNOWN = -1
NUM_HASH_BUCKETS = 1 << 13

# Log odds large enough to clamp a position to its observed label.
_KNOWN_LABEL_SCORE = 100.0


@dataclass(frozen=True)
class Features:
    """Per-position features: a ``dense`` row and an L2-normalized set of hashed features.

    ``slots`` holds the concatenated sets as bucket indices below `NUM_HASH_BUCKETS`; ``sizes`` holds each set's size.
    """

    dense: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        hashed_scores = np.add.reduceat(
            weights.take(self.slots), sizes_to_offsets(self.sizes)[:-1]
        )
        return self.dense @ weights[NUM_HASH_BUCKETS:] + hashed_scores / np.sqrt(
            self.sizes
        )

    def summed(self, position_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each feature over all positions."""
        hashed_sums = np.bincount(
            self.slots,
            np.repeat(position_weights / np.sqrt(self.sizes), self.sizes),
            NUM_HASH_BUCKETS,
        )
        return np.append(hashed_sums, position_weights @ self.dense)


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF, defined by feature ``weights`` for label 1 and a ``transitions`` score matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given ``emissions`` (features times weights)."""
        forward, backward = self._messages(emissions, offsets)
        return (1 + np.tanh((forward + backward - emissions) / 2)) / 2

    def expectations(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the expected transition counts."""
        forward, backward = self._messages(emissions, offsets)
        next_positions = spans_to_positions(
            np.minimum(offsets[:-1] + 1, offsets[1:]), offsets[1:]
        )
        labels = np.arange(2)
        scores = (
            self.transitions[..., None]
            + labels[:, None, None] * forward[next_positions - 1]
        )
        scores = scores + labels[:, None] * backward[next_positions]
        exp_scores = np.exp(scores - scores.max(axis=(0, 1)))
        return (1 + np.tanh((forward + backward - emissions) / 2)) / 2, (
            exp_scores / exp_scores.sum(axis=(0, 1))
        ).sum(axis=2)

    def _messages(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log odds at each position. Both include that position's emission score."""
        longest_first = np.argsort(-np.diff(offsets))
        lengths = np.diff(offsets)[longest_first]
        active_counts = np.searchsorted(
            -lengths, -np.arange(1, lengths.max(initial=0))
        ).tolist()

        def propagate_messages(
            starts: np.ndarray, step: int, transitions: np.ndarray
        ) -> np.ndarray:
            log_odds = emissions.astype(float)
            positions = starts[longest_first]
            for num_active in active_counts:
                positions = positions[:num_active] + step
                incoming = np.logaddexp(
                    transitions[0], log_odds[positions - step, None] + transitions[1]
                )
                log_odds[positions] += incoming[:, 1] - incoming[:, 0]
            return log_odds

        return propagate_messages(
            offsets[:-1], 1, self.transitions
        ), propagate_messages(offsets[1:] - 1, -1, self.transitions.T)


def fit_crf(
    features: Features,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float = 0.03,
    num_iterations: int = 80,
) -> ChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of the labels that are not `UNKNOWN`.

    The gradient is the difference between the model's expectations with and without those labels clamped. Rprop gives
    each parameter its own step size, which grows while its gradient keeps the same sign, so features need no scaling.
    """
    clamp_scores = np.select(
        [labels == 1, labels == 0], [_KNOWN_LABEL_SCORE, -_KNOWN_LABEL_SCORE]
    )
    parameters = np.zeros(NUM_HASH_BUCKETS + features.dense.shape[1] + 4)
    step_sizes = np.full(len(parameters), 0.1)
    prev_signs = np.zeros(len(parameters))
    for _ in range(num_iterations):
        model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
        emissions = features.times(model.weights)
        (clamped_marginals, clamped_transitions), (free_marginals, free_transitions) = (
            model.expectations(emissions + bias, offsets) for bias in (clamp_scores, 0)
        )
        gradient = (
            np.append(
                features.summed(clamped_marginals - free_marginals),
                clamped_transitions - free_transitions,
            )
            - l2_penalty * parameters
        )
        sign_agreement = np.sign(gradient) * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
            1,
        )
        prev_signs = np.where(sign_agreement < 0, 0, np.sign(gradient))
        parameters = parameters + step_sizes * prev_signs
    return ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
