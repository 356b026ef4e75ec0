"""Pack documents into training sequences in order, minimizing padding and split penalties."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from wardlake.llm import arrays
from wardlake.llm.documents import doc_id, version, text_or_empty
from wardlake.llm.tasks import Columns, map_chunks, map_groups
from wardlake.llm.tokenizing import Encoder
from wardlake.operators.running import with_running_totals
from wardlake.sources.scratch import materialize

_PLACEMENT_COLUMNS = ("start", "length", "sequence_id", "offset")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and split penalties, measured in padding tokens. Splitting between documents has no penalty.

    A sentence can be split only if it is longer than ``mid_sentence_penalty``: padding around a shorter one is cheaper.
    Packing is planned in shards of about ``shard_tokens``, each of which adds less than one sequence of padding.
    """

    size: int = 4096
    between_sentences_penalty: int = 16
    mid_sentence_penalty: int = 256
    shard_tokens: int = 1 << 21


def pack_in_order(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    windows: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split the token stream into sequences in ``doc_id`` order.

    Returns one row per document segment: ``doc_id``, ``doc_tokens``, the segment's ``start`` and ``length`` in the
    document, its ``sequence_id`` and ``offset`` in the sequence, and its ``ids`` as little-endian 32-bit integers.
    A sequence's id is the position of its first token in the stream, so ids are increasing but not consecutive.
    Splits are planned from token counts alone, so token ids are shuffled once. Results do not depend on partitioning.

    Rows are neither truncated nor deduplicated. Null text produces only the end token. Null ids sort first, and rows
    that share an id are ordered by a hash of their text. Other columns are ignored, and empty input returns an empty
    result.
    """
    encoder = Encoder(vocabulary)
    tokenize = partial(
        _tokenize, docs.sparkSession.sparkContext.broadcast(encoder), end_id
    )
    schema = (
        "doc_id long, version long, doc_tokens long, sentence_ends binary, ids binary"
    )
    tokenized = map_chunks(
        docs.select(doc_id(), version(), text_or_empty()), tokenize, schema
    )
    tokenized = materialize(
        tokenized.withColumn("row", monotonically_increasing_id()), compression="zstd"
    )

    running_totals = with_running_totals(
        tokenized.drop("ids"), [], ["doc_id", "version", "row"], {"stop": "doc_tokens"}
    )
    shards = running_totals.withColumn(
        "shard", expr(f"(stop - doc_tokens) div {windows.shard_tokens}")
    )
    schema = "row long, " + ", ".join(
        f"{name} array<long>" for name in _PLACEMENT_COLUMNS
    )
    plans = map_groups(
        shards.drop("doc_id", "version"),
        ["shard"],
        partial(_plan_shard, windows),
        schema,
    )

    planned_docs = tokenized.select("row", "doc_id", "doc_tokens", "ids").join(
        plans.hint("shuffle_hash"), "row"
    )
    schema = (
        "doc_id long, doc_tokens long, "
        + ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
        + ", ids binary"
    )
    return map_chunks(
        planned_docs, partial(_cut_documents, encoder.dtype), schema, sized_by="ids"
    )


def choose_cuts(
    positions: np.ndarray | list[int], penalties: np.ndarray | list[int], size: int
) -> list[int]:
    """Select minimum-cost split points at most ``size`` apart from sorted positions, including the first and last.

    A window from i to j costs its padding, ``size - (positions[j] - positions[i])``, plus the penalty of j. The best
    predecessor of j is therefore the reachable position with the lowest ``cost + position``, with ties going to the
    latest. The dynamic program is vectorized over blocks of all positions within ``size`` of the last solved one.
    Each predecessor is either a solved position, or an earlier position in the same block whose own predecessor is
    solved: a third window in a block only adds cost.
    """
    positions = np.asarray(positions, np.int64)
    step_costs = size + np.asarray(penalties, np.int64)
    if (np.diff(positions) > size).any():
        raise ValueError(f"neighbouring positions must be at most {size} apart")
    min_start = np.searchsorted(positions, positions - size)
    costs = np.zeros(len(positions), np.int64)
    n_solved = 1
    while n_solved < len(positions):
        block = slice(
            n_solved,
            positions.searchsorted(positions[n_solved - 1] + size, side="right"),
        )
        via_solved = np.minimum.accumulate(costs[min_start[n_solved] : n_solved][::-1])[
            n_solved - 1 - min_start[block]
        ]
        via_block = np.minimum.accumulate(via_solved + step_costs[block])
        costs[block], n_solved = (
            np.minimum(via_solved, via_block) + step_costs[block],
            block.stop,
        )

    cut_indices = [len(positions) - 1]
    while last := cut_indices[-1]:
        cut_indices.append(last - 1 - costs[min_start[last] : last][::-1].argmin())
    return positions[cut_indices[::-1]].tolist()


def _tokenize(encoder: Broadcast, end_id: int, chunk: pa.RecordBatch) -> Columns:
    token_ids, offsets, sentence_ends = encoder.value.encode(chunk["text"], end_id)
    sentence_offsets = np.searchsorted(sentence_ends, offsets)
    relative_ends = (
        sentence_ends - offsets[arrays.offsets_to_row_indices(sentence_offsets)]
    ).astype("<u4")
    return {
        "doc_tokens": np.diff(offsets),
        "sentence_ends": arrays.to_binary(relative_ends, sentence_offsets),
        "ids": arrays.to_binary(token_ids, offsets),
    }


def _plan_shard(windows: PackingConfig, shard: pa.Table) -> Columns:
    shard = shard.sort_by("stop")
    doc_ends = shard["stop"].to_numpy()
    doc_bounds = np.append(doc_ends - shard["doc_tokens"].to_numpy(), doc_ends[-1])
    relative_ends, offsets = arrays.from_binary(
        shard["sentence_ends"].combine_chunks(), "<u4"
    )
    sentence_bounds = np.union1d(
        doc_bounds, relative_ends + doc_bounds[arrays.offsets_to_row_indices(offsets)]
    )

    lengths = np.diff(sentence_bounds)
    is_splittable = lengths > min(windows.mid_sentence_penalty, windows.size)
    positions = np.append(
        arrays.concat_ranges(sentence_bounds[:-1], np.where(is_splittable, lengths, 1)),
        doc_ends[-1],
    )
    penalties = np.full(len(positions), windows.mid_sentence_penalty)
    penalties[np.searchsorted(positions, sentence_bounds)] = (
        windows.between_sentences_penalty
    )
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    cuts = np.array(choose_cuts(positions, penalties, windows.size))

    bounds = np.union1d(doc_bounds, cuts)
    starts = bounds[:-1]
    doc_offsets = np.searchsorted(bounds, doc_bounds)
    seq_ids = cuts[np.searchsorted(cuts, starts, side="right") - 1]
    placement = (
        starts - doc_bounds[arrays.offsets_to_row_indices(doc_offsets)],
        np.diff(bounds),
        seq_ids,
        starts - seq_ids,
    )
    segments = {
        name: arrays.to_lists(col, doc_offsets)
        for name, col in zip(_PLACEMENT_COLUMNS, placement, strict=True)
    }
    return {"row": shard["row"], **segments}


def _cut_documents(dtype: np.dtype, chunk: pa.RecordBatch) -> Columns:
    lengths, offsets = arrays.from_lists(chunk["length"])
    token_ids, _ = arrays.from_binary(chunk["ids"], dtype)
    row_indices = arrays.offsets_to_row_indices(offsets)
    return {
        **{name: chunk[name].take(row_indices) for name in ("doc_id", "doc_tokens")},
        **{name: chunk[name].flatten() for name in _PLACEMENT_COLUMNS},
        "ids": arrays.to_binary(
            token_ids.astype("<u4"), arrays.lengths_to_offsets(lengths)
        ),
    }
