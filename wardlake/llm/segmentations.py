"""Sample distinct SentencePiece segmentations of each text, and decode piece ids back into text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k samples k of them without
replacement. The noise is sampled top-down, so only a few path sets are ever expanded: see Maddison,
Tarlow and Minka, "A* Sampling" (2014), and Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them"
(2019).
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from wardlake.functions.basics import ColumnOrName
from wardlake.llm import arrays
from wardlake.llm.documents import doc_id, text_or_empty
from wardlake.llm.piece_lattice import Lattice, PieceModel
from wardlake.llm.tasks import Columns, iter_chunks, map_partitions, ship_library

_SCHEMA = """doc_id long, sample int, ids array<int>, log_prob double, perturbed double, log_inclusion double,
    round_trip boolean"""

# A lattice uses about 50 times as much memory as its input texts.
_LATTICE_TEXT_BYTES = 1024 * 1024
_DECODE_BATCH_SIZE = 256


def sample_segmentations(
    docs: DataFrame, model_path: str, k: int = 2, power: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each full text, or all of them if it has fewer.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``power``.
    Each sample is one row with ``doc_id``, ``sample`` (zero-based rank), the piece ``ids``, ``log_prob`` (natural log),
    ``perturbed`` (``log_prob`` plus Gumbel noise) and ``round_trip`` (whether the ids decode to the text).
    ``log_inclusion`` is the log inclusion probability, conditional on the highest perturbed value not sampled;
    weighting by ``exp(log_prob - log_inclusion)`` makes sums over samples unbiased.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so retries and duplicate rows give the same samples.
    A null id is treated like any other key. A null or empty text gives one sample with no ids. Other columns are
    ignored, and an empty input returns an empty DataFrame.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))
    texts = docs.select(
        doc_id(), xxhash64(lit(seed), doc_id()).alias("seed"), text_or_empty()
    )
    return map_partitions(
        texts, partial(_sample_partition, broadcast_model, k, power), _SCHEMA
    )


def decode_ids(spark: SparkSession, ids: ColumnOrName, model_path: str) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, nulls and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(PieceModel(model_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists.slice(start, _DECODE_BATCH_SIZE)
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE)
        )
        return pa.chunked_array(
            [_decode(broadcast_model.value, batch) for batch in batches], pa.string()
        ).combine_chunks()

    return arrow_udf(decode, "string")(ids)


class _PathSet(NamedTuple):
    """The set of paths that share the first ``step`` edges of ``path``, excluding ``path`` itself if it is complete.

    ``reach[i]`` is the cumulative log probability of its first i edges. It is None while ``path`` is only a prefix.
    """

    path: np.ndarray
    step: int
    reach: np.ndarray | None = None


class _BestFirstSearch:
    """Best-first search over disjoint sets of one text's paths, prioritized by each set's maximum perturbed value.

    That value is a Gumbel variable whose location is the log probability of the set, so it is an exact heuristic.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self._lattice = lattice
        self._random = Random(seed)
        self._order = count()
        self._agenda: list[tuple[float, int, _PathSet]] = []
        self._push(self._gumbel(0.0), _PathSet(np.zeros(0, np.intp), 0))

    def best_value(self) -> float:
        return -self._agenda[0][0] if self._agenda else -math.inf

    def best_beginning(self) -> np.ndarray | None:
        """Split sets until the best one contains all paths with some prefix, and return that prefix.

        The set's best path is then an ordinary random completion of the prefix. Return None if no paths remain.
        """
        while self._agenda and self._agenda[0][2].reach is not None:
            value, (path, step, prefix_log_probs) = (
                self.best_value(),
                heapq.heappop(self._agenda)[2],
            )
            subsets = self._others(path, step + 1, prefix_log_probs)
            for edge in self._lattice.alternatives(path[step]):
                branch = _PathSet(np.append(path[:step], edge), step + 1)
                subsets.append(
                    (prefix_log_probs[step] + self._lattice.log_prob[edge], branch)
                )
            # One subset, sampled in proportion to its probability, inherits the maximum. The rest are bounded by it.
            argmax_subset = max(subsets, key=lambda entry: self._gumbel(entry[0]))[1]
            for log_prob, subset in subsets:
                self._push(
                    (
                        value
                        if subset is argmax_subset
                        else self._gumbel_below(log_prob, value)
                    ),
                    subset,
                )
        return self._agenda[0][2].path if self._agenda else None

    def accept(self, path: np.ndarray) -> tuple[float, float]:
        """Remove a completion of the best prefix from the search and return its log probability and perturbed value."""
        value = self.best_value()
        step = heapq.heappop(self._agenda)[2].step
        prefix_log_probs = np.concatenate(
            [[0.0], np.cumsum(self._lattice.log_prob[path])]
        )
        for log_prob, remaining_paths in self._others(path, step, prefix_log_probs):
            self._push(self._gumbel_below(log_prob, value), remaining_paths)
        return prefix_log_probs[-1], value

    @staticmethod
    def _others(
        path: np.ndarray, step: int, prefix_log_probs: np.ndarray
    ) -> list[tuple[float, _PathSet]]:
        """Return the paths, if any, that diverge from a complete path at or after ``step``, with their log probability."""
        remaining_mass = -math.expm1(prefix_log_probs[-1] - prefix_log_probs[step])
        return (
            [
                (
                    prefix_log_probs[step] + math.log(remaining_mass),
                    _PathSet(path, step, prefix_log_probs),
                )
            ]
            if remaining_mass > 0
            else []
        )

    def _push(self, value: float, paths: _PathSet) -> None:
        heapq.heappush(self._agenda, (-value, next(self._order), paths))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self._random.expovariate() or math.ulp(0))

    def _gumbel_below(self, location: float, upper_bound: float) -> float:
        untruncated = self._gumbel(location)
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def _sample_partition(
    pieces: Broadcast, k: int, power: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text", _LATTICE_TEXT_BYTES):
        yield _sample_chunk(pieces.value, k, power, chunk)


def _sample_chunk(
    pieces: PieceModel, k: int, power: float, chunk: pa.RecordBatch
) -> Columns:
    lattice = Lattice(pieces, chunk["text"], power)
    seeds = chunk["seed"].to_numpy().view(np.uint64)
    searches = [_BestFirstSearch(lattice, seed) for seed in seeds.tolist()]
    samples = []
    for rank in range(k):
        prefixes = {
            row: path
            for row, search in enumerate(searches)
            if (path := search.best_beginning()) is not None
        }
        for row, path in lattice.complete(
            prefixes, arrays.mix64(seeds + np.uint64(rank))
        ).items():
            samples.append((row, rank, path, *searches[row].accept(path)))

    rows, ranks, paths, log_probs, perturbed_values = zip(*samples, strict=True)
    margins = (
        np.array(log_probs)
        - np.array([search.best_value() for search in searches])[list(rows)]
    )
    # To double precision, log(1 - exp(-exp(x))) equals x for x << 0 and 0 for x >> 0.
    log_inclusion = np.where(
        margins < -40, margins, np.log(-np.expm1(-np.exp(margins.clip(-40, 40))))
    )
    ids = arrays.to_lists(
        lattice.piece[np.concatenate(paths)],
        arrays.lengths_to_offsets([len(path) for path in paths]),
    )
    source_rows = chunk.take(list(rows))
    return {
        "doc_id": source_rows["doc_id"],
        "sample": ranks,
        "ids": ids,
        "log_prob": log_probs,
        "perturbed": perturbed_values,
        "log_inclusion": log_inclusion,
        "round_trip": pc.equal(_decode(pieces, ids), source_rows["text"]),
    }


def _decode(pieces: PieceModel, id_lists: pa.ListArray) -> pa.StringArray:
    ids, list_offsets = arrays.from_lists(id_lists)
    in_vocabulary = (ids >= 0) & (ids < len(pieces.spellings))
    piece_bytes = pieces.spelled.take(
        pa.array(np.where(in_vocabulary, ids, 0).astype(np.int32), mask=~in_vocabulary)
    )
    content, byte_offsets = arrays.from_binary(piece_bytes)
    dummy_prefix = b" " if pieces.adds_space else b""
    texts = (
        text.tobytes().removeprefix(dummy_prefix)
        for text in np.split(content, byte_offsets[list_offsets[1:-1]])
    )
    is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
    return pa.array(
        [text.decode(errors="replace") for text in texts], pa.string(), mask=is_null
    )
