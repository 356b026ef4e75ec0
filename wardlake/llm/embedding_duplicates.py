"""Near-duplicate embedding detection using an exact cosine similarity join with an int8 dot product prefilter."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardlake.llm import components
from wardlake.llm.tasks import Columns, map_groups
from wardlake.operators.joins import Lookup
from wardlake.sources.scratch import ScratchDir, materialize

_ROWS_PER_CHUNK = 256
# Exceeds the total rounding error of the prefilter, which scales exact integer dot products in single precision.
_ROUNDING_TOLERANCE = 1e-5


def group_embeddings(
    embeddings: DataFrame, min_cosine: float = 0.93, block_size: int = 4096
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity (float64) is at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the lowest id in the connected component) and ``kept`` per row.

    Identical vectors are deduplicated before comparison. Each label is split into blocks of about ``block_size``
    vectors. A task compares two blocks at a time and returns counts and a spanning forest instead of the pairs. The
    search is exhaustive, so cost is quadratic in a label's distinct vectors: labels should be clusters of bounded size.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zero or contains a
    null or non-finite value. A row with a null id has no component and is kept. Vectors of different lengths are not
    linked. Rows that share an id share a component, and a duplicate row counts as a link.
    Other columns are ignored, and empty input returns an empty result.
    """
    is_valid = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    digest = struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    rows = embeddings.select(
        col("vec_id").cast("long").alias("node"),
        when(expr(is_valid), digest).alias("digest"),
        struct("label", size("embedding").alias("length")).alias("family"),
        "embedding",
    )
    with ScratchDir(embeddings.sparkSession) as scratch:
        by_digest = rows.filter("digest IS NOT NULL").groupBy("digest", "family")
        vectors = scratch.table(
            by_digest.agg(
                F.min("node").alias("node"),
                count("*").alias("n_rows"),
                first("embedding").alias("vector"),
            )
        )
        schema = (
            "digest struct<high: long, low: long>, node long, n_links long, root long"
        )
        tiles = _assign_tiles(vectors, block_size, scratch)
        matches = scratch.table(
            map_groups(
                tiles, ["family", "tile"], partial(_link_tile, min_cosine), schema
            )
        )

        exact_duplicates = vectors.filter("n_rows > 1").selectExpr(
            "digest", "node", "n_rows - 1 AS n_links"
        )
        totals = matches.drop("root").union(exact_duplicates).groupBy("digest")
        totals = Lookup(
            totals.agg(F.min("node").alias("root"), F.sum("n_links").alias("n_links")),
            "digest",
            scratch,
        )
        link_counts = scratch.table(
            totals.join(rows.select("node", "digest"), "left").drop("digest")
        )

        edges = (
            matches.select("node", "root")
            .union(link_counts.select("node", "root"))
            .filter("node != root")
        )
        grouped = components.with_root(
            link_counts.drop("root"),
            components.find_connected_components(edges, scratch),
        )
        columns = (
            "node AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "root AS component_id",
            "node <=> root AS kept",
        )
        return materialize(grouped.selectExpr(*columns))


class QuantizedVectors(NamedTuple):
    """Unit vectors and their int8 approximation ``codes * scale``. ``error`` is the L2 norm of each residual."""

    units: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        # Divide by the maximum absolute value first so the squares do not overflow or underflow.
        scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
        norms = np.linalg.norm(scaled, axis=1)
        units = scaled / norms[:, None]
        codes = np.rint(scaled * 127).astype(np.int8)
        scale = 1 / (127 * norms)
        return cls(
            units, codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1)
        )

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(values[indices] for values in self))

    def cosine_bounds(self, other: Self) -> np.ndarray:
        """Return upper bounds on the pairwise cosine similarities between these vectors and ``other``.

        If u = p + d and v = q + e are unit vectors, then u.v - p.q = d.v + p.e, which is at most |d| + (1 + |d|) |e|.
        """
        # Use a float type whose mantissa holds the integer dot products exactly, so the multiplication can use BLAS.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        bounds = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        bounds *= np.outer(self.scale.astype(dtype), other.scale.astype(dtype))
        bounds += np.outer(
            (1 + self.error).astype(dtype), (1 + other.error).astype(dtype)
        )
        bounds += _ROUNDING_TOLERANCE - 1
        return bounds


def _assign_tiles(
    vectors: DataFrame, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Replicate each vector once per block in its ``family``, keyed by the tile that pairs its block with that one."""
    block_counts = vectors.groupBy("family").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    blocks = Lookup(block_counts, "family", scratch).join(vectors, "inner")
    blocks = blocks.withColumn("block", pmod("digest.low", col("n_blocks")))
    block_pairs = blocks.withColumn(
        "other", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    tile = "least(block, other) * n_blocks + greatest(block, other) AS tile"
    sides = "block <= other AS is_left", "block >= other AS is_right"
    return block_pairs.selectExpr(
        "family", tile, *sides, "digest", "node", "n_rows", "vector"
    )


def _link_tile(min_cosine: float, tile: pa.Table) -> Columns:
    tile = tile.sort_by("node")
    vectors = QuantizedVectors.of(
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    nodes = tile["node"].to_numpy()
    n_rows = tile["n_rows"].to_numpy()

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left_idx, right_idx in _find_similar_pairs(vectors, left, right, min_cosine):
        np.add.at(n_links, left_idx, n_rows[right_idx])
        np.add.at(n_links, right_idx, n_rows[left_idx])
        roots = components.merge_components(roots, left_idx, right_idx)
    linked = np.flatnonzero(n_links)
    matches = {
        "node": nodes[linked],
        "n_links": n_links[linked],
        "root": nodes[roots[linked]],
    }
    return {"digest": tile["digest"].take(linked), **matches}


def _find_similar_pairs(
    vectors: QuantizedVectors, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's unique similar pairs in chunks. Only pairs whose upper bound meets the threshold are rescored."""
    is_diagonal = np.array_equal(left, right)
    for start in range(0, len(left), _ROWS_PER_CHUNK):
        left_idx = left[start : start + _ROWS_PER_CHUNK]
        right_idx = right[start:] if is_diagonal else right
        left_vectors = vectors.take(left_idx)
        right_vectors = vectors.take(right_idx)
        is_similar = left_vectors.cosine_bounds(right_vectors) >= min_cosine
        if is_diagonal:
            is_similar &= left_idx[:, None] < right_idx
        for row in np.flatnonzero(is_similar.any(axis=1)):
            candidates = np.flatnonzero(is_similar[row])
            is_similar[row, candidates] = (
                right_vectors.units[candidates] @ left_vectors.units[row] >= min_cosine
            )
        rows, columns = np.nonzero(is_similar)
        yield left_idx[rows], right_idx[columns]
