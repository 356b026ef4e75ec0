"""Pack token ids into fixed-width binary training sequences, using best-fit decreasing to reduce document splits.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from wardlake.llm import arrays
from wardlake.llm.documents import doc_id, text_or_empty
from wardlake.llm.tasks import Columns, iter_chunks, map_partitions
from wardlake.llm.tokenizing import Encoder

_SCHEMA = """n_tokens int, dtype string, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"""


def pack_best_fit(
    docs: DataFrame,
    vocab_path: str,
    end_id: int,
    width: int = 4096,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and pack them into sequences of ``width`` tokens.

    Only documents longer than ``width`` are split, into full sequences plus a remainder, and no tokens are dropped.
    Each task packs its own documents in pools of about ``pool_tokens``, so there is no shuffle; repartition first
    to mix sources.

    Each row has a unique ``sequence_id`` and ``n_tokens`` tokens followed by padding (``end_id``, position id 0).
    ``input_ids`` and ``position_ids`` hold ``width`` integers of the NumPy type ``dtype``; positions restart with
    each segment. Segment i spans ``cu_seqlens[i]:cu_seqlens[i + 1]`` and comes from document ``doc_ids[i]``,
    starting at token offset ``doc_starts[i]``.

    All input rows are packed, including duplicates, and equal-length segments are packed in input order.
    Null text produces only the end token, and null document ids are preserved. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocab_path))
    pack = partial(_pack_partition, encoder, end_id, width, pool_tokens)
    sequences = map_partitions(docs.select(doc_id(), text_or_empty()), pack, _SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory, one matrix per file, and read them back."""
    sequences.write.parquet(path, compression="zstd")
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrix(table: pa.Table, column: str = "input_ids") -> np.ndarray:
    """Return a matrix view of a binary column in a non-empty table of packed sequences, such as one output file."""
    values, _ = arrays.from_binary(
        table[column].combine_chunks(), table["dtype"][0].as_py()
    )
    return values.reshape(len(table), -1)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[int]:
    """Return each item's bin id. Items are placed longest first into the fullest bin that fits, or a new bin."""
    open_bins = _BinSegmentTree(capacity)
    bin_ids = [0] * len(lengths)
    n_bins = 0
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if best_fit := open_bins.take_tightest(lengths[index]):
            free_space, bin_ids[index] = best_fit
        else:
            free_space, bin_ids[index], n_bins = capacity, n_bins, n_bins + 1
        open_bins.put(free_space - lengths[index], bin_ids[index])
    return bin_ids


class _BinSegmentTree:
    """Segment tree that indexes open bins by free space for O(log capacity) best-fit lookups.

    Leaf r stores r if any bin has exactly that much free space. Internal nodes store the maximum of their children.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def put(self, free_space: int, bin_id: int) -> None:
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin for ``length`` and return ``(free_space, bin_id)``, or None if no bin fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._tree[2 * node] < length)
        free_space = node - self._first_leaf
        if len(self._bins[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return free_space, self._bins[free_space].pop()

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node = node // 2


def _pack_partition(
    encoder: Broadcast,
    end_id: int,
    width: int,
    pool_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    dtype = encoder.value.dtype if width <= 1 << 16 else np.dtype("<u4")
    chunks = iter_chunks(batches, "text")
    while True:
        doc_ids, token_ids, doc_lengths = [], [], []
        while (
            sum(map(len, token_ids)) < pool_tokens
            and (chunk := next(chunks, None)) is not None
        ):
            tokens = encoder.value.encode(chunk["text"], end_id)
            doc_ids.append(chunk["doc_id"])
            token_ids.append(tokens.ids)
            doc_lengths.append(np.diff(tokens.bounds))
        if not token_ids:
            return
        pool = (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids, dtype=dtype),
            np.concatenate(doc_lengths),
        )
        yield _pack_pool(*pool, end_id, width)


def _pack_pool(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    pad_id: int,
    width: int,
) -> Columns:
    n_segments = -(-doc_lengths // width)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_segments)
    doc_starts = arrays.concat_ranges(0, n_segments) * width
    segment_lengths = np.minimum(doc_lengths[doc_indices] - doc_starts, width)
    bin_ids = best_fit_decreasing(segment_lengths.tolist(), width)

    input_ids = np.full((max(bin_ids) + 1, width), pad_id, token_ids.dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(width, dtype=token_ids.dtype)
    cu_seqlens = [[0] for _ in input_ids]
    for row, segment in zip(
        bin_ids, np.split(token_ids, np.cumsum(segment_lengths[:-1])), strict=True
    ):
        start = cu_seqlens[row][-1]
        cu_seqlens[row].append(stop := start + len(segment))
        input_ids[row, start:stop], position_ids[row, start:stop] = (
            segment,
            positions[: len(segment)],
        )

    segment_order = np.argsort(bin_ids, kind="stable")
    segment_offsets = arrays.lengths_to_offsets(np.bincount(bin_ids))
    row_offsets = np.arange(len(input_ids) + 1) * width
    return {
        "n_tokens": [offsets[-1] for offsets in cu_seqlens],
        "dtype": [token_ids.dtype.str] * len(input_ids),
        "input_ids": arrays.to_binary(input_ids.ravel(), row_offsets),
        "position_ids": arrays.to_binary(position_ids.ravel(), row_offsets),
        "cu_seqlens": cu_seqlens,
        "doc_ids": arrays.to_lists(
            doc_ids.take(doc_indices[segment_order]), segment_offsets
        ),
        "doc_starts": arrays.to_lists(doc_starts[segment_order], segment_offsets),
    }
