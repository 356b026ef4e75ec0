"""Compute shingle sets, similarity sketches and exact intersection sizes for a batch of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlake.llm import arrays
from wardlake.llm.words import split_words, ngram_hashes

EMPTY_BIN = np.uint64(2**64 - 1)

_SHINGLE_BLOCK_SIZE = 8192


def build_shingle_sets(
    texts: pa.StringArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each ASCII-lowercased text, and the offsets of each set."""
    hashes, offsets = ngram_hashes(split_words(pc.ascii_lower(texts)), shingle_size)
    shingles = hashes.view(np.int64)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def compute_sketches(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute one sketch of ``n_bins`` coordinates per set.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each of the first ``n_bins`` rounds
    hashes every shingle to a bin. Each of the next ``n_bins`` rounds assigns all shingles to one fixed bin, so every
    bin of a non-empty set is filled. A bin keeps the minimum value from its earliest round, and a set is skipped once
    all its bins are filled. Two sketches match in a coordinate with probability equal to the sets' Jaccard
    similarity, and the number of matches satisfies Chernoff bounds.
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN)
    active_rows, next_round = np.flatnonzero(sizes), 0
    while len(active_rows):
        # Later rounds never overwrite earlier ones, so rounds can run in increasingly large batches.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        members = shingles[
            arrays.concat_ranges(offsets[active_rows], sizes[active_rows])
        ].view(np.uint64)
        hashes = arrays.mix64(members + (rounds + 1) * arrays.ODD_MULTIPLIER)
        bins = np.where(
            rounds < n_bins, (hashes & 0xFFFFFFFF) * n_bins >> 32, rounds % n_bins
        ).view(np.int64)
        bins += np.repeat(active_rows * n_bins, sizes[active_rows])
        np.minimum.at(
            sketches.reshape(-1), bins.ravel(), (rounds << 48 | hashes >> 16).ravel()
        )
        active_rows = active_rows[(sketches[active_rows] == EMPTY_BIN).any(axis=1)]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH key per sketch and band. Keys are equal if the band and all its coordinates match."""
    keys = np.arange(n_bands, dtype=np.uint64) * arrays.ODD_MULTIPLIER
    for coordinates in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = arrays.mix64(keys + coordinates)
    return keys.view(np.int64)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sorted sets in ``left`` and ``right``."""
    counts = np.zeros((len(left), len(right)), np.int64)
    shingles = np.unique(np.concatenate(left)) if len(left) > 1 else left[0]
    for start in range(0, len(shingles), _SHINGLE_BLOCK_SIZE):
        block = shingles[start : start + _SHINGLE_BLOCK_SIZE]
        counts += (
            _incidence_matrix(left, block) @ _incidence_matrix(right, block).T
        ).astype(np.int64)
    return counts


def _incidence_matrix(sets: Sequence[np.ndarray], shingles: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), len(shingles)), np.float32)
    for row, members in zip(matrix, sets, strict=True):
        candidates = members[
            members.searchsorted(shingles[0]) : members.searchsorted(
                shingles[-1], side="right"
            )
        ]
        indices = shingles.searchsorted(candidates)
        row[indices[shingles[indices] == candidates]] = 1
    return matrix
