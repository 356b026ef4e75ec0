import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import sort_rows, with_conflicting_columns
from tests.llm.test_near_duplicates import find_expected_roots
from wardlake.llm.embedding_duplicates import QuantizedVectors, group_embeddings

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)


def is_linked(left: tuple, right: tuple) -> bool:
    if None in (*left, *right) or left[1] != right[1] or len(left[2]) != len(right[2]):
        return False
    a, b = (np.array(row[2], float) for row in (left, right))
    norm_product = (
        np.linalg.norm(a) * np.linalg.norm(b) if np.isfinite([a, b]).all() else 0
    )
    return norm_product > 0 and a @ b / norm_product >= 0.93


def test_groups_match_brute_force_with_label_skew_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(4, 12))
    vectors = [
        (centroids[n % 4] + rng.normal(scale=0.3, size=12)).tolist() for n in range(150)
    ]
    rows = [
        (int(vec_id), 0 if n % 5 else 1, vectors[n])
        for n, vec_id in enumerate(rng.permutation(150))
    ]
    rows += [(200 + n, 0, vectors[1]) for n in range(40)] + [(200, 0, vectors[1])]
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, 0.1],
        [3.0, 0.3, 0.0],
    ]
    rows += [(300 + n, 0, vector) for n, vector in enumerate(edge_cases * 2)]
    rows += [(400, None, vectors[1]), (401, None, vectors[1]), (None, 0, vectors[1])]
    embeddings_df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )

    adjacency = [
        [b[0] for m, b in enumerate(rows) if m != n and is_linked(a, b)]
        for n, a in enumerate(rows)
    ]
    roots = find_expected_roots(
        [
            (row[0], neighbor)
            for row, neighbors in zip(rows, adjacency)
            for neighbor in neighbors
        ]
    )
    expected = [
        (i, len(neighbors), roots.get(i, i), roots.get(i, i) == i)
        for (i, *_), neighbors in zip(rows, adjacency)
    ]
    assert sort_rows(
        group_embeddings(
            with_conflicting_columns(embeddings_df), block_size=25
        ).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("n_dimensions", [1, 3, 64, 1500])
def test_quantized_cosine_bound_is_a_tight_upper_bound(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    vectors = QuantizedVectors.of(
        rng.standard_t(5, (200, n_dimensions))
        * 10.0 ** rng.integers(-200, 200, (200, 1))
    )
    slack = vectors.cosine_bounds(vectors) - vectors.units @ vectors.units.T
    assert vectors.codes.dtype == np.int8
    assert slack.min() >= 0 and np.median(slack) < 0.05
