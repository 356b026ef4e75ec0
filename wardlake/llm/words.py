"""Vectorized word splitting with dictionary encoding, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlake.llm import arrays


class Words(NamedTuple):
    """Dictionary-encoded words. Text i consists of ``distinct[code] for code in codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        distinct_words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_offsets = arrays.lengths_to_offsets(word_lists.value_lengths().to_numpy())
    data, byte_offsets = arrays.from_binary(words)
    empty = np.flatnonzero(byte_offsets[:-1] == byte_offsets[1:])
    return _dictionary_encode(
        data,
        np.delete(byte_offsets, empty),
        text_offsets - np.searchsorted(empty, text_offsets),
    )


def split_fragments(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Split texts losslessly after each byte flagged in ``split_mask``. Return the fragments and their byte offsets."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(split_mask) + 1] = split_mask
    is_boundary[text_offsets] = True
    byte_offsets = np.flatnonzero(is_boundary)
    return (
        _dictionary_encode(
            data, byte_offsets, np.searchsorted(byte_offsets, text_offsets)
        ),
        byte_offsets,
    )


def ngram_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word n-gram hashes and per-text offsets. A non-empty text under ``size`` words is one n-gram."""
    n_words = np.diff(words.bounds)
    padded = np.insert(
        words.hashes()[words.codes], np.repeat(words.bounds[1:], size), 0
    )
    window_hashes = padded[:-size].copy()
    for shift in range(1, size):
        window_hashes *= arrays.ODD_MULTIPLIER
        window_hashes += padded[shift : shift - size]
    n_windows = np.maximum(n_words - size + 1, n_words > 0)
    starts = words.bounds[:-1] + size * np.arange(len(n_words))
    return window_hashes[
        arrays.concat_ranges(starts, n_windows)
    ], arrays.lengths_to_offsets(n_windows)


def _dictionary_encode(
    data: np.ndarray, byte_offsets: np.ndarray, text_offsets: np.ndarray
) -> Words:
    encoded = arrays.to_binary(data, byte_offsets).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), text_offsets
    )
