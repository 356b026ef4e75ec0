from collections import Counter
from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from wardlake.llm.piece_lattice import PieceModel
from wardlake.llm.queries import PIECE_MODEL
from wardlake.llm.segmentations import decode_ids, sample_segmentations
from wardlake.llm.tokenizing import vocabulary_path

TEXT, POWER = "to be", 0.2


@pytest.fixture(scope="module")
def model() -> str:
    return vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def chances(model: str) -> dict[tuple[int, ...], float]:
    """Return the probability of every possible segmentation of TEXT."""
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    log_probs = PieceModel(model).log_probs

    def iter_segmentations(suffix: str) -> Iterator[tuple[int, ...]]:
        for stop in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:stop]):
                yield from (
                    ((piece_id, *tail) for tail in iter_segmentations(suffix[stop:]))
                    if suffix[stop:]
                    else [(piece_id,)]
                )

    weights = {
        ids: exp(POWER * log_probs[list(ids)].sum())
        for ids in iter_segmentations(f" {TEXT}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_sample_size_above_population_returns_each_segmentation_once(
    spark, model, chances
):
    docs = documents(spark, [(1, TEXT)])
    samples = (
        sample_segmentations(docs, model, len(chances) + 3, POWER)
        .sort("sample")
        .collect()
    )
    assert [row["sample"] for row in samples] == list(range(len(chances)))
    assert {tuple(row.ids): exp(row.log_prob) for row in samples} == pytest.approx(
        chances
    )
    assert all(np.diff([row.perturbed for row in samples]) < 0)
    assert all(row.log_inclusion == 0 for row in samples)


def test_samples_without_replacement_and_inclusion_weighted_estimates_are_unbiased(
    spark, model, chances
):
    n_rows = 6_000
    samples = sample_segmentations(
        documents(spark, [(n, TEXT) for n in range(n_rows)]), model, 4, POWER
    ).collect()
    first_draw_counts, second_draw_counts = (
        Counter(tuple(row.ids) for row in samples if row["sample"] == rank)
        for rank in (0, 1)
    )
    estimates = Counter()
    for row in samples:
        estimates[tuple(row.ids)] += exp(row.log_prob - row.log_inclusion)
    for ids, prob in chances.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in chances.items()
            if first_ids != ids
        )
        assert first_draw_counts[ids] / n_rows == pytest.approx(prob, abs=0.025)
        assert second_draw_counts[ids] / n_rows == pytest.approx(
            second_draw_prob, abs=0.025
        )
        assert estimates[ids] / n_rows == pytest.approx(prob, abs=0.01)


def test_edge_case_rows_round_trip_and_sampling_is_independent_of_partitioning(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (8, "ab" * 1_500), (9, "1234")]
    docs = with_conflicting_columns(documents(spark, rows))
    samples = (
        sample_segmentations(docs.coalesce(1), model)
        .withColumn("text", decode_ids(spark, "ids", model))
        .collect()
    )
    expected = [
        (doc_id, text or "")
        for doc_id, text in rows
        for _ in range(1 if text in (None, "", "1234") else 2)
    ]
    assert sort_rows((row.doc_id, row.text) for row in samples) == sort_rows(expected)
    assert all(row.round_trip for row in samples)
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {(row.doc_id, processor.decode(row.ids)) for row in samples} == set(expected)

    repartitioned_samples = sample_segmentations(docs.repartition(3), model).collect()
    assert sort_rows(repartitioned_samples) == sort_rows(row[:-1] for row in samples)
    assert sort_rows(
        sample_segmentations(docs.coalesce(1), model, seed=1).collect()
    ) != sort_rows(repartitioned_samples)


def test_decoding_handles_null_special_and_invalid_token_ids(spark, model):
    to_id, lead_byte_id = sentencepiece.SentencePieceProcessor(
        model_file=model
    ).piece_to_id(["▁to", "<0xC3>"])
    token_ids = pa.array(
        [None, [], [1, to_id, None, -1, 10**6, to_id, 2], [lead_byte_id]],
        pa.list_(pa.int32()),
    )
    texts = (
        spark.createDataFrame(pa.table({"ids": token_ids}))
        .coalesce(1)
        .select(decode_ids(spark, "ids", model))
    )
    assert [text for (text,) in texts.collect()] == [
        None,
        "",
        "to to",
        "\N{REPLACEMENT CHARACTER}",
    ]
