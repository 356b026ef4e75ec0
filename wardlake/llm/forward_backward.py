"""The forward-backward algorithm for hidden Markov models, vectorized across sequences."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from wardlake.llm import arrays

_INITIAL_SELF_TRANSITION_PROB = 0.98
_BACKGROUND_WEIGHT = 0.01
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its start, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, background: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize with random emissions and sticky transitions, so states quickly specialize by language and topic."""
        noise = np.random.default_rng(seed).lognormal(size=(n_states, len(background)))
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states), transitions, _normalize(background * noise)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, background: np.ndarray) -> Self:
        """Estimate a model from expected counts (the M-step), smoothed so that no sequence has zero probability."""
        start_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + len(counts)], axis=1
        )
        emissions = (1 - _BACKGROUND_WEIGHT) * _normalize(
            emission_counts + background
        ) + _BACKGROUND_WEIGHT * background
        return cls(
            _normalize(start_counts.ravel() + _PSEUDO_COUNT),
            _normalize(transition_counts + _PSEUDO_COUNT),
            emissions,
        )

    def no_counts(self) -> np.ndarray:
        """Return a zero count matrix with one row per state and columns for its start, transitions and emissions."""
        n_states, n_symbols = self.emissions.shape
        return np.zeros((n_states, 1 + n_states + n_symbols))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        indices, step_offsets = _get_time_major_indices(offsets)
        _, scales = self._forward(symbols[indices], step_offsets, np.float64)
        log_probs = np.empty(len(symbols))
        log_probs[indices] = np.log10(scales)
        return arrays.row_sums(log_probs, offsets)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute expected start, transition and emission counts (the E-step), laid out as in ``no_counts``."""
        indices, step_offsets = _get_time_major_indices(offsets)
        symbols, transitions = symbols[indices].astype(
            np.intp
        ), self.transitions.astype(np.float32)
        beliefs, _ = self._forward(symbols, step_offsets, np.float32)

        # Backward pass: convert filtered state probabilities to smoothed posteriors in place.
        transition_weights = np.zeros_like(self.transitions)
        for step in range(len(step_offsets) - 2, 0, -1):
            current = beliefs[:, step_offsets[step] : step_offsets[step + 1]]
            previous = beliefs[
                :, step_offsets[step - 1] : step_offsets[step - 1] + current.shape[1]
            ]
            correction = current / (transitions.T @ previous)
            transition_weights += previous @ correction.T
            previous *= transitions @ correction

        start_counts = beliefs[:, : step_offsets[1]].sum(axis=1, dtype=np.float64)
        emission_counts = [
            np.bincount(symbols, belief, self.emissions.shape[1]) for belief in beliefs
        ]
        return np.column_stack(
            [start_counts, transition_weights * self.transitions, emission_counts]
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int], dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and scaling factors (each symbol's probability given its prefix)."""
        beliefs = self.emissions.astype(dtype).take(symbols, axis=1)
        scales = np.empty(len(symbols), dtype)
        transitions_t = self.transitions.T.astype(dtype)
        predicted = self.start.astype(dtype)[:, None]
        for start, stop in pairwise(step_offsets):
            belief = beliefs[:, start:stop]
            belief *= predicted[:, : stop - start]
            belief /= np.add.reduce(belief, axis=0, out=scales[start:stop])
            predicted = transitions_t @ belief
        return beliefs, scales


def _get_time_major_indices(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the indices that put symbols in time-major order, and the offsets of the time steps.

    Sequences are sorted longest first, so those active at each step are a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(n_active)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return (
        starts[arrays.concat_ranges(0, n_active)]
        + arrays.offsets_to_row_indices(step_offsets),
        step_offsets.tolist(),
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
