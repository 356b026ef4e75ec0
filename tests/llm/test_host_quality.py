from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm import host_quality


def compute_expected_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force_for_edge_cases_and_thresholds(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (10, generate_prose(10, 1, words_each=9)),
        (11, generate_prose(11, 1, words_each=10)),
        (12, f"a b c d e {generate_prose(12, 4, words_each=10)} a b c d e"),
        (13, f"a b c d e {generate_prose(13, 3, words_each=13)} a b c d e"),
        (14, "x x x x x x A b c d e a b c d e"),
        (15, "<a> 5% | $\n \n \nsame\nsame\nsame \nsame"),
    ]
    evaluated_df = host_quality.evaluate_documents(
        with_conflicting_columns(documents(spark, rows))
    )
    actual = evaluated_df.select(
        "doc_id", *host_quality.QUALITY_METRICS, "base_failed", "kept"
    ).collect()
    assert sort_rows(row[:-1] for row in actual) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} & {10, 11, 12, 13} == {11, 12}


def test_rejects_large_low_quality_host_but_keeps_host_with_small_sample(spark):
    counts_by_source = {f"https://site{i}.example/page": (18, 2) for i in range(30)}
    counts_by_source |= {
        "http://WWW.Bad.example:80/a": (3, 12),
        "bad.example": (3, 12),
        "unlucky.example": (1, 2),
        None: (1, 9),
    }
    sources = [
        (source, is_good)
        for source, (n_good, n_bad) in counts_by_source.items()
        for is_good in [1] * n_good + [0] * n_bad
    ]
    rows = [
        (doc_id, generate_prose(doc_id, 2) if is_good else "short", source)
        for doc_id, (source, is_good) in enumerate(sources)
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    filtered_df = host_quality.drop_rejected(docs)
    assert filtered_df.columns == docs.columns
    expected = [
        row
        for row in rows
        if row[1] != "short" and "bad.example" not in (row[2] or "").lower()
    ]
    assert sort_rows(
        filtered_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(expected)


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 200, 5_000)
    host_counts = pa.table(
        {
            "n_docs": n_docs,
            "n_failed": rng.binomial(n_docs, rng.beta(2, 7, len(n_docs))),
        }
    )
    assert host_quality.fit_prior(spark.createDataFrame(host_counts)) == pytest.approx(
        (2 / 9, 1 / 10), rel=0.08
    )


def test_no_host_is_rejected_when_all_counts_are_equal(spark):
    host_counts_df = spark.createDataFrame(
        pa.table({"n_docs": [10, 10], "n_failed": [9, 9]})
    )
    assert [
        row.host_rejected
        for row in host_quality.evaluate_hosts(host_counts_df).collect()
    ] == [False, False]
