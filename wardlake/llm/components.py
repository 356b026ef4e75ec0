"""Connected components over a distributed edge list."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit

from wardlake.llm.tasks import Columns, map_partitions
from wardlake.operators.joins import Lookup
from wardlake.sources.scratch import ScratchDir

EDGE_SCHEMA = "node long, root long"


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return each index's new root, the lowest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce the edges to a spanning forest, with one edge from each non-root node to its component's lowest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        merge_components(
            np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
        )
    ]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def find_connected_components(
    edges: DataFrame, scratch: ScratchDir, links_at_once: int = 1_000_000
) -> Lookup:
    """Return a lookup from each non-root ``node`` to its ``root``, the lowest node in its component.

    Each iteration contracts the edges within every partition, then points the children of internal nodes at their
    grandparents (pointer jumping), which halves path lengths. Edges are partitioned by their higher endpoint to
    avoid skew on the root of a large component. The edge count never grows. Each task buffers at most about
    ``links_at_once`` edges, and once the total is within that limit, a single-partition contraction finishes the job.
    """
    contract = partial(_contract_edges, links_at_once)
    edge_lookup = Lookup(edges, "node", scratch)
    edges = edge_lookup.table
    while edge_lookup.n_keys > links_at_once:
        edge_lookup = Lookup(
            map_partitions(edges.repartition("node"), contract, EDGE_SCHEMA),
            "node",
            scratch,
            hot_keys=False,
        )
        edges = edge_lookup.table
        endpoints = edges.withColumn("is_root", lit(False)).union(
            edges.select("root", lit(None), lit(True))
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("root").alias("above"),
            count("root").alias("n_above"),
            bool_or("is_root").alias("is_root"),
        )
        unresolved = node_stats.filter(
            "n_above > 1 OR n_above = 1 AND is_root"
        ).selectExpr("node AS root", "above")
        parent_lookup = Lookup(unresolved, "root", scratch)
        if not parent_lookup.n_keys:
            return edge_lookup
        edges = parent_lookup.join(edges, "left").select(
            "node", coalesce("above", "root").alias("root")
        )
    return Lookup(
        map_partitions(edges.coalesce(1), contract, EDGE_SCHEMA),
        "node",
        scratch,
        hot_keys=False,
    )


def with_root(df: DataFrame, roots: Lookup) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return roots.join(df, "left").withColumn("root", coalesce("root", "node"))


def _contract_edges(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    while True:
        buffer, n_edges = [], 0
        while n_edges < links_at_once and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_edges += len(batch)
        if not n_edges:
            return
        edges = pa.Table.from_batches(buffer)
        yield build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())
