from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm import arrays, components, sketching
from wardlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from wardlake.sources.scratch import ScratchDir


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text, lower=True)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_expected_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node: dict[int, set[int]] = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def group_by_brute_force(rows: list[tuple]) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingled_docs
        if shingle_set and doc_id is not None
    ]
    roots = find_expected_roots(
        [
            (a, b)
            for (a, x), (b, y) in combinations(valid_docs, 2)
            if 4 * len(x & y) >= 3 * len(x | y)
        ]
    )
    return sort_rows(
        (i, len(shingle_set), roots.get(i, i), roots.get(i, i) == i)
        for i, shingle_set in shingled_docs
    )


def generate_borderline_texts() -> list[str]:
    """Generate text clusters with many pairs above and below the Jaccard threshold, and one pair exactly at it."""
    rng, texts = Random(3), []
    template, passage, window_words, boundary_words = (
        generate_words(seed, 200) for seed in ("template", "passage", "stream", "edge")
    )
    for i in range(90):
        changed_positions = rng.sample(range(100), rng.choice([1, 2, 2, 3, 4]))
        texts.append(
            [
                f"own{i}" if position in changed_positions else word
                for position, word in enumerate(template[:100])
            ]
        )
    texts += [
        passage[:60] + generate_words(i, rng.choice([5, 9, 12, 40])) for i in range(50)
    ]
    texts += [window_words[start : start + 60] for start in range(0, 140, 7)]
    texts += [
        boundary_words[:34],
        boundary_words[:44],
        boundary_words[100:133],
        boundary_words[100:144],
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
    ]
    texts += [template[100:]] * 80
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_groups_match_brute_force_when_buckets_span_many_blocks(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, generate_prose("another version", 4)),
        *enumerate(generate_borderline_texts(), start=100),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert sort_rows(
        group_near_duplicates(docs, SimilarityConfig(block_shingles=800)).collect()
    ) == group_by_brute_force(rows)


@pytest.mark.usefixtures("no_broadcast")
def test_keeps_one_row_per_group_with_broadcast_disabled(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_borderline_texts(), start=100)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns

    root_ids = {
        doc_id for doc_id, *_, is_root in group_by_brute_force(rows) if is_root
    } - {None}
    expected = [
        min((row for row in rows if row[0] == doc_id), key=lambda row: row[1] or "")
        for doc_id in root_ids
    ]
    null_id_rows = [row for row in rows if row[0] is None]
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected + null_id_rows
    )


@pytest.mark.parametrize("size", [4, 40, 1000])
def test_sketches_have_no_empty_bins_and_are_as_accurate_as_independent_hashes(size):
    n_pairs, n_bins = 400, 128
    union_hashes = np.random.default_rng(size).integers(
        -(2**63), 2**63, (n_pairs, size)
    )
    union_sketches, subset_sketches = (
        sketching.compute_sketches(
            hashes.ravel(),
            arrays.lengths_to_offsets([hashes.shape[1]] * n_pairs),
            n_bins,
        )
        for hashes in (union_hashes, union_hashes[:, : size * 3 // 4])
    )
    estimates = (union_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != sketching.EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert estimates.var() < 1.2 * 0.75 * 0.25 / n_bins
    assert (
        (
            sketching.compute_band_keys(union_sketches, 32)
            == sketching.compute_band_keys(subset_sketches, 32)
        )
        .any(axis=1)
        .all()
    )


def test_finds_connected_components_across_partitions_for_chain_and_star_graphs(spark):
    chain = Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9_999, leaf) for leaf in range(1_000, 1_300)),
        (5_000, 5_000),
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip(("node", "root"), zip(*edges)))))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with ScratchDir(spark) as scratch:
            actual = sort_rows(
                components.find_connected_components(
                    edges_df, scratch, links_at_once=50
                ).table.collect()
            )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == sort_rows(
        (node, root)
        for node, root in find_expected_roots(edges).items()
        if node != root
    )
