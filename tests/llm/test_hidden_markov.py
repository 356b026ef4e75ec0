from collections import Counter
from itertools import pairwise, product
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm import arrays
from wardlake.llm.forward_backward import HiddenMarkovModel
from wardlake.llm.hidden_markov import TrainingConfig, score_documents, train

SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 0], [3, 3, 0, 1, 1], [0, 2, 1]]
SYMBOLS = np.concatenate(SEQUENCES).astype("<u2")
BOUNDS = arrays.lengths_to_offsets([len(seq) for seq in SEQUENCES])


def test_likelihoods_and_expected_counts_match_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    log_likelihoods, counts = [], model.no_counts()
    for sequence in SEQUENCES:
        weighted_counts = model.no_counts()
        total_prob = 0.0
        for path in product(range(3), repeat=len(sequence)):
            path_prob = model.start[path[0]] * model.emissions[path, sequence].prod()
            path_prob *= np.prod(
                [model.transitions[transition] for transition in pairwise(path)]
            )
            event_indices = [
                0,
                *(1 + state for state in path[1:]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                weighted_counts,
                ([path[0], *path[:-1], *path], event_indices),
                path_prob,
            )
            total_prob += path_prob
        log_likelihoods.append(log10(total_prob))
        counts += weighted_counts / total_prob
    assert model.log10_likelihoods(SYMBOLS, BOUNDS) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    assert model.expected_counts(SYMBOLS, BOUNDS) == pytest.approx(counts, rel=1e-4)


def test_distributed_training_matches_local_training(spark):
    background = np.full(4, 0.25)
    config = TrainingConfig(n_states=3, n_iterations=2)
    expected = HiddenMarkovModel.initial(background, config.n_states, config.seed)
    for _ in range(config.n_iterations):
        expected = HiddenMarkovModel.from_counts(
            expected.expected_counts(SYMBOLS, BOUNDS), background
        )
    sequences_df = spark.createDataFrame(
        pa.table({"symbols": arrays.to_binary(SYMBOLS, BOUNDS)})
    ).repartition(3)
    actual = train(sequences_df, background, config)
    assert actual.emissions == pytest.approx(expected.emissions, rel=1e-4)
    assert actual.transitions == pytest.approx(expected.transitions, rel=1e-4)


def test_counts_are_exact_and_single_state_matches_unigram_model_with_small_broadcast_limit(
    spark,
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_prose(doc_id % 25, 3)) for doc_id in range(10, 60)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    config = TrainingConfig(n_states=1, n_iterations=1, broadcast_tokens=40)
    actual = sorted(
        score_documents(docs, col("doc_id") % 3 == 0, config).collect(),
        key=lambda row: repr(row[:5]),
    )

    tokenized = [
        (i, i is not None and i % 3 == 0, [*split_words(text, lower=True), ""])
        for i, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            i,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for i, held_out, tokens in tokenized
    ]
    assert [row[:5] for row in actual] == sort_rows(expected)
    base_scores = [
        sum(log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for *_, tokens in tokenized
    ]
    assert sorted(row.base_score for row in actual) == pytest.approx(
        sorted(base_scores), rel=1e-12
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.base_score for row in actual], rel=0.1
    )


def test_model_learns_languages_and_penalizes_mixed_language_text(spark):
    rng = Random(6)
    vocabularies = [
        [f"w{i}{suffix}" for i in range(40)] for suffix in ("ing", "ung", "ción")
    ]
    rows = [
        (doc_id, " ".join(rng.choices(vocabularies[doc_id % 3], k=80)))
        for doc_id in range(300)
    ]
    rows.append((1000, " ".join(rng.choices(sum(vocabularies, []), k=80))))
    held_out = (
        score_documents(documents(spark, rows), col("doc_id") >= 280)
        .filter("held_out")
        .collect()
    )
    gains = {
        row.doc_id: (row.score - row.base_score) / row.n_tokens for row in held_out
    }
    assert gains.pop(1000) < 0
    assert len(gains) == 20 and min(gains.values()) > 0.8 * log10(3)
