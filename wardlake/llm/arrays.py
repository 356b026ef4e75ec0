"""Ragged arrays stored as flat values and offsets, where row i is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def from_binary(
    column: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as a zero-copy view) and offsets of a string or binary column."""
    _, offsets_buffer, data_buffer = column.buffers()
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )[column.offset :]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty rows."""
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
