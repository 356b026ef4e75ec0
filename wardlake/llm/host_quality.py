"""Document quality rules and host-level filtering based on document failure rates."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    trim,
)

from wardlake.functions.basics import ColumnOrName, as_column
from wardlake.llm import arrays
from wardlake.llm.documents import wrap_rows_in_struct, doc_id, version, text_or_empty
from wardlake.llm.tasks import Columns, map_chunks
from wardlake.llm.words import Words, split_words, ngram_hashes
from wardlake.operators.joins import Lookup
from wardlake.sources.scratch import ScratchDir

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# A document that fails a base rule is dropped. Host rules only count toward its host's failure rate.
BASE_RULES = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
HOST_RULES = "10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * n_lines"


class BetaPrior(NamedTuple):
    """The beta distribution of failure rates over hosts: mean a / (a + b) and dispersion 1 / (a + b + 1)."""

    mean: float
    dispersion: float


def evaluate_documents(
    docs: DataFrame, host: ColumnOrName = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Compute quality metrics and mark each document as kept unless it fails a base rule or its host is rejected.

    Returns ``doc_id``, the ``QUALITY_METRICS``, ``base_failed``, ``kept``, ``host`` and ``host_failure_rate``.
    ``host`` is a column of URLs, domains or other source names. See ``evaluate_hosts`` for the rejection criteria.

    The output has one row per input row. Duplicate rows are each counted, and null ids are preserved.
    A null text has no words and fails. A document without a host is checked against the base rules only.
    Texts are not truncated, other columns are ignored, and empty input returns an empty result.
    """
    evaluated = _with_quality_verdicts(
        docs, host, max_failure_rate, ScratchDir.for_session(docs.sparkSession)
    )
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", "host", "host_failure_rate"
    )


def drop_rejected(
    docs: DataFrame, host: ColumnOrName = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, with their original columns."""
    with ScratchDir(docs.sparkSession) as scratch:
        keys = _with_quality_verdicts(docs, host, max_failure_rate, scratch).filter(
            "NOT kept"
        )
        keys = keys.select(struct("doc_id", "version", "host").alias("key")).distinct()
        rejected = Lookup(
            keys, "key", ScratchDir.for_session(docs.sparkSession), hot_keys=False
        )
    join_key = struct(doc_id(), version(), extract_domain(host).alias("host"))
    return rejected.others(wrap_rows_in_struct(docs, join_key.alias("key"))).select(
        "row.*"
    )


def evaluate_hosts(counts: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Add ``host_failure_rate`` and ``host_rejected`` to per-host ``n_docs`` and ``n_failed`` counts.

    The rate is the posterior mean under a prior fitted to all hosts, so a small host is not rejected for a few bad
    documents. A host is rejected only if its rate strictly exceeds both ``max_failure_rate`` and the corpus-wide rate.
    """
    mean, dispersion = fit_prior(counts)
    n_docs = col("n_docs")
    observed_weight = n_docs * dispersion / (n_docs * dispersion + 1 - dispersion)
    rate = mean + observed_weight * (col("n_failed") / n_docs - mean)
    return counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max(max_failure_rate, mean)}
    )


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model by the method of moments (Kleinman, 1973). Sampling noise alone gives no dispersion."""
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    n_hosts, total, failed, squared_sizes, squared_rates = counts.agg(
        count("*"),
        F.sum(n_docs),
        F.sum(n_failed),
        F.sum(n_docs * n_docs),
        F.sum(n_failed * n_failed / n_docs),
    ).first()
    mean = failed / total if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == total or mean in (0, 1):
        return BetaPrior(mean, 0.0)
    chi_squared = (squared_rates - total * mean**2) / (mean * (1 - mean))
    dispersion = (chi_squared - (n_hosts - 1)) / (
        total - squared_sizes / total - (n_hosts - 1)
    )
    return BetaPrior(mean, min(max(dispersion, 0.0), 1.0))


def extract_domain(source: ColumnOrName) -> Column:
    """Return the lowercase URL host without "www.", or the lowercase plain name. Null if there is neither."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(
        regexp_extract(lower(trim(as_column(source).cast("string"))), pattern, 1),
        lit(""),
    )


def _with_quality_verdicts(
    docs: DataFrame, host: ColumnOrName, max_failure_rate: float, scratch: ScratchDir
) -> DataFrame:
    texts = docs.select(
        doc_id(), version(), extract_domain(host).alias("host"), text_or_empty()
    )
    schema = "doc_id long, version long, host string, n_lines long, " + ", ".join(
        f"{name} long" for name in QUALITY_METRICS
    )
    metrics = scratch.table(map_chunks(texts, _compute_metrics, schema)).withColumn(
        "base_failed", expr(BASE_RULES)
    )

    failures = count_if(col("base_failed") | expr(HOST_RULES)).alias("n_failed")
    counts = (
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), failures)
    )
    host_verdicts = Lookup(
        evaluate_hosts(scratch.table(counts), max_failure_rate), "host"
    )
    is_kept = ~col("base_failed") & ~coalesce("host_rejected", lit(False))
    return host_verdicts.join(metrics, "left").withColumn("kept", is_kept)


def _compute_metrics(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"])
    word_bytes, word_offsets = arrays.from_binary(words.distinct)
    char_counts = np.diff(word_offsets) - arrays.row_counts(
        word_bytes & 0xC0 == 0x80, word_offsets
    )
    symbol_counts = arrays.row_counts(
        np.isin(np.arange(256), list(SYMBOLS)).take(word_bytes), word_offsets
    )
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    lines_per_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": arrays.row_sums(char_counts[words.codes], words.bounds),
        "n_symbols": arrays.row_sums(symbol_counts[words.codes], words.bounds),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    hashes, offsets = ngram_hashes(words, REPEAT_WINDOW)
    n_covered = np.zeros(len(offsets) - 1, np.int64)
    for row, ngrams in enumerate(np.split(hashes, offsets[1:-1])):
        sorted_ngrams = np.sort(ngrams)
        duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
        if len(duplicates):
            starts = np.flatnonzero(
                duplicates.take(duplicates.searchsorted(ngrams), mode="clip") == ngrams
            )
            n_covered[row] = (
                REPEAT_WINDOW + np.minimum(np.diff(starts), REPEAT_WINDOW).sum()
            )
    return n_covered
