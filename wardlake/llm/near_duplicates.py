"""Find near-duplicate documents using similarity sketches, LSH banding and verification on the full shingle sets.

No step materializes all pairs in a bucket, so buckets can be arbitrarily large:

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents them from then on.
2. Each member of an LSH bucket is verified against the bucket's pivot (its lowest id). This resolves tight clusters.
3. A bucket that still spans multiple components is unresolved. Its members remain candidates only if enough of their
   shingles occur in other components, which filters out documents that only share a passage.
4. Overlapping unresolved buckets are merged into neighbourhoods, which are verified in tiles of bounded size.
   Members of a neighbourhood's largest component are not compared with each other again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    size,
    struct,
)

from wardlake.llm import arrays, components, sketching
from wardlake.llm.components import with_root
from wardlake.llm.documents import wrap_rows_in_struct, doc_id, text_or_empty
from wardlake.llm.tasks import Columns, map_chunks, map_partitions
from wardlake.operators.joins import Lookup, join_groups
from wardlake.sources.scratch import ScratchDir, materialize

_SETS_PER_PIVOT_TILE = 64
_MAX_TILES_PER_PIVOT = 4**7
_MAX_SETS_PER_BLOCK = 128

_LabelledSet = tuple[int, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingles have a Jaccard similarity of at least ``min_percent``.

    A pair with similarity s shares no bucket with a probability of about (1 - s ** band_size) ** n_bands. With the
    defaults that is 5e-6 at 0.75 and 5e-8 at 0.8. ``block_shingles`` limits the shingles a task holds in memory.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 32
    band_size: int = 4
    block_shingles: int = 1 << 20


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` for each row.

    Shingles cover the full text and are compared by 64-bit hash. Text shorter than one shingle counts as a single
    shingle; null or blank text has none and is never linked. Rows that share an id are treated as one document with
    their combined edges. Rows with a null id are never linked, have no component and are kept.
    Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(doc_id().alias("node"), text_or_empty())
    with ScratchDir(docs.sparkSession) as scratch:
        schema = "node long, n_shingles long, digest binary, buckets array<long>"
        sketches = scratch.table(
            map_chunks(texts, partial(_compute_sketches, similarity), schema)
        )
        roots = _find_roots(
            texts,
            sketches.filter("node IS NOT NULL AND n_shingles > 0"),
            similarity,
            scratch,
        )
        grouped = with_root(sketches.select("node", "n_shingles"), roots)
        columns = (
            "node AS doc_id",
            "n_shingles",
            "root AS component_id",
            "node <=> root AS kept",
        )
        return materialize(grouped.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all its columns.

    If retained rows share an id, keep one whose text sorts first. All rows with a null id are kept.
    """
    rows_per_id = (
        group_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = rows_per_id.filter("NOT kept OR count > 1").drop("count")
    duplicate_lookup = Lookup(
        duplicate_ids,
        "doc_id",
        ScratchDir.for_session(docs.sparkSession),
        hot_keys=False,
    )
    deduplicated = duplicate_lookup.others(wrap_rows_in_struct(docs, doc_id())).select(
        "row"
    )
    if not (repeated_ids := duplicate_lookup.table.filter("kept")).isEmpty():
        versions = wrap_rows_in_struct(docs, doc_id(), text_or_empty()).join(
            repeated_ids, "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            versions.groupBy("doc_id").agg(min_by("row", "text")).drop("doc_id")
        )
    return deduplicated.select("row.*")


def _find_roots(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> Lookup:
    joined = Lookup(
        _find_duplicate_keys(sketches, "digest").drop("size"), "digest", scratch
    ).join(sketches, "left")
    exact_match_edges = joined.filter("node != first").select(
        "node", col("first").alias("root")
    )

    entries = joined.filter("first IS NULL OR node = first").select(
        "node", explode("buckets").alias("bucket")
    )
    members = scratch.table(
        join_groups(
            entries,
            scratch.table(_find_duplicate_keys(entries, "bucket")),
            "bucket",
            "size",
        )
    )

    pivots = Lookup(_get_bucket_pivots(members), "node", scratch, hot_keys=False)
    docs = pivots.matching(texts).distinct()
    sets = scratch.table(
        map_chunks(
            docs,
            partial(_compute_shingles, similarity),
            "node long, shingles array<long>",
        )
    )
    pivot_edges = _verify_candidate_pairs(
        _build_pivot_tiles(pivots.join(sets, "inner")), similarity
    )
    roots = components.find_connected_components(
        pivot_edges.union(exact_match_edges), scratch
    )

    members = with_root(members.filter("size > 2"), roots)
    if not (
        unresolved_buckets := _find_cross_component_keys(members, "bucket", scratch)
    ).n_keys:
        return roots
    members = unresolved_buckets.matching(members)
    if (candidates := _find_candidates(members, sets, similarity, scratch)).n_keys < 2:
        return roots
    assignments = Lookup(
        _assign_candidate_tiles(members, candidates, scratch),
        "node",
        scratch,
        hot_keys=False,
    )
    tiles = assignments.join(sets, "inner").selectExpr(
        "inline(places) AS (tile, is_left)", "root AS label", "shingles"
    )
    return components.find_connected_components(
        roots.table.union(_verify_candidate_pairs(tiles, similarity)), scratch
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.min("node").alias("first"), count("*").alias("size"))
        .filter("size > 1")
    )


def _find_cross_component_keys(df: DataFrame, key: str, scratch: ScratchDir) -> Lookup:
    """Return the keys that occur in more than one component."""
    flagged_keys = df.groupBy(key).agg((F.min("root") != F.max("root")).alias("spans"))
    return Lookup(flagged_keys.filter("spans").select(key), key, scratch)


def _get_bucket_pivots(members: DataFrame) -> DataFrame:
    """Return each document's bucket pivots, with the number of tiles each pivot's comparisons are split across.

    The tile count is a power of four, so a pair that shares many buckets is usually compared in only one tile.
    """
    target_tiles = least(
        ceil(col("size") / _SETS_PER_PIVOT_TILE), lit(_MAX_TILES_PER_PIVOT)
    )
    pivot = struct(
        "first", F.pow(4, ceil(log(4.0, target_tiles))).cast("long").alias("n_tiles")
    )
    return members.groupBy("node").agg(collect_set(pivot).alias("firsts"))


def _build_pivot_tiles(sets: DataFrame) -> DataFrame:
    """Replicate each pivot to the left side of all its tiles, and hash every other member to the right side of one."""
    salts = "if(node = first, sequence(0, n_tiles - 1), array(pmod(xxhash64(node), n_tiles)))"
    tile_expr = f"explode(transform({salts}, number -> xxhash64(first, n_tiles, number))) AS tile"
    exploded = sets.select("node", "shingles", inline("firsts"))
    return exploded.selectExpr(
        tile_expr, "node = first AS is_left", "node AS label", "shingles"
    )


def _find_candidates(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchDir,
) -> Lookup:
    """Return members that could still match outside their ``component``, with the ``share`` of a block each uses.

    A match requires an intersection of at least ``min_percent`` of the union, and therefore of either set.
    """
    node_sets = Lookup(
        members.select("node", "root").distinct(), "node", scratch, hot_keys=False
    ).join(sets, "inner")
    sized_sets = node_sets.withColumn("n", size("shingles").cast("long"))
    shingles = sized_sets.select(
        "node", "root", "n", explode("shingles").alias("shingle")
    )
    share = least(
        greatest(F.max("n") / similarity.block_shingles, lit(1 / _MAX_SETS_PER_BLOCK)),
        lit(1.0),
    )
    can_match = 100 * count("*") >= similarity.min_percent * F.min("n")
    shared = _find_cross_component_keys(shingles, "shingle", scratch).matching(shingles)
    stats = shared.groupBy("node", col("root").alias("component")).agg(
        share.alias("share"), can_match.alias("able")
    )
    return Lookup(stats.filter("able").drop("able"), "node", scratch, hot_keys=False)


def _assign_candidate_tiles(
    members: DataFrame, candidates: Lookup, scratch: ScratchDir
) -> DataFrame:
    """Assign tiles covering all candidate pairs in a bucket, except pairs in the neighbourhood's largest component."""
    groups = components.find_connected_components(
        candidates.matching(members).selectExpr("node", "first AS root"), scratch
    )
    nodes = with_root(candidates.table, groups).withColumnRenamed("root", "hood")
    component_sizes = nodes.groupBy("hood", "component").agg(
        F.sum("share").alias("share")
    )
    layouts = component_sizes.groupBy("hood").agg(
        max_by("component", struct("share", "component")).alias("largest"),
        ceil(F.max("share")).alias("n_inner"),
        ceil(F.sum("share") - F.max("share")).alias("n_outer"),
    )
    # The largest component's blocks are numbered last and never appear on the left side of a tile.
    block_expr = "if(component = largest, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer))"
    left_tiles = "transform(sequence(block, n_outer + n_inner - 1), b -> (xxhash64(hood, block, b), true))"
    right_tiles = "transform(sequence(0L, least(block, n_outer - 1)), b -> (xxhash64(hood, b, block), false))"
    tiles_expr = (
        f"concat(if(block < n_outer, {left_tiles}, array()), {right_tiles}) AS places"
    )
    node_layouts = Lookup(layouts.filter("n_outer > 0"), "hood", scratch).join(
        nodes, "inner"
    )
    return node_layouts.withColumn("block", expr(block_expr)).selectExpr(
        "node", "component AS root", tiles_expr
    )


def _verify_candidate_pairs(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the left and right sets of each tile and return edges connecting the labels of similar pairs."""
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("is_left")
    )
    return map_partitions(
        sorted_tiles,
        partial(_link_tiles, similarity.min_percent),
        components.EDGE_SCHEMA,
    )


def _compute_sketches(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = sketching.build_shingle_sets(
        chunk["text"], similarity.shingle_words
    )
    sketches = sketching.compute_sketches(
        shingles, offsets, similarity.n_bands * similarity.band_size
    )
    band_keys = sketching.compute_band_keys(sketches, similarity.n_bands)
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "buckets": arrays.to_lists(
            band_keys.ravel(), np.arange(len(offsets)) * similarity.n_bands
        ),
    }


def _compute_shingles(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> Columns:
    return {
        "shingles": arrays.to_lists(
            *sketching.build_shingle_sets(chunk["text"], similarity.shingle_words)
        )
    }


def _link_tiles(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield edges between similar sets, buffering each tile's left side and streaming its right side in batches."""
    current_tile, left = None, []
    for batch in batches:
        shingles, offsets = arrays.from_lists(batch["shingles"])
        columns = (batch[name].to_pylist() for name in ("tile", "is_left", "label"))
        rows = zip(*columns, np.split(shingles, offsets[1:-1]), strict=True)
        edges = []
        for (tile, is_left), side_rows in groupby(rows, key=itemgetter(0, 1)):
            if tile != current_tile:
                current_tile, left = tile, []
            labelled_sets = [
                (label, shingle_set) for _, _, label, shingle_set in side_rows
            ]
            if is_left:
                left += labelled_sets
            elif left:
                edges.append(_find_links(left, labelled_sets, min_percent))
        if edges:
            yield components.build_star_edges(*np.concatenate(edges, axis=1))


def _find_links(
    left: list[_LabelledSet], right: list[_LabelledSet], min_percent: int
) -> np.ndarray:
    (left_labels, left_sets), (right_labels, right_sets) = zip(*left, strict=True), zip(
        *right, strict=True
    )
    intersection_sizes = sketching.intersection_sizes(left_sets, right_sets)
    union_sizes = (
        np.add.outer([len(s) for s in left_sets], [len(s) for s in right_sets])
        - intersection_sizes
    )
    left_indices, right_indices = np.nonzero(
        100 * intersection_sizes >= min_percent * union_sizes
    )
    edges = components.build_star_edges(
        np.take(left_labels, left_indices), np.take(right_labels, right_indices)
    )
    return np.stack([edges["node"], edges["root"]])
