"""A hidden Markov language model, trained by Baum-Welch over the whole corpus and used to score every document.

Tokens are the ASCII-lowercased words of a text plus an end token. States emit symbols. Each frequent token has its own
symbol; all others are hashed by suffix into shared symbols. A shared symbol's probability is split among its tokens by
their add-one smoothed counts, with one pseudo-count reserved for unseen tokens. The matrices therefore have a fixed
size and are broadcast, while the full token counts stay in a table that grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
)

from wardlake.functions.basics import zero_if_null
from wardlake.llm import arrays
from wardlake.llm.documents import doc_id, text_or_empty
from wardlake.llm.forward_backward import HiddenMarkovModel
from wardlake.llm.tasks import Columns, iter_chunks, map_chunks, map_partitions
from wardlake.llm.words import split_words
from wardlake.sources.scratch import ScratchDir, materialize

_N_SYMBOLS = 1 << 15
_N_SUFFIX_BUCKETS = 1 << 12
_MIN_COUNT_FOR_OWN_SYMBOL = 5
_END_KEY = 0
_MAX_STATE_CELLS_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. ``broadcast_tokens`` caps the number of token counts broadcast to tasks."""

    n_states: int = 8
    n_iterations: int = 5
    seed: int = 0
    broadcast_tokens: int = 1 << 19


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent tokens, sorted by key. ``shares`` holds the total smoothed token count of each symbol."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    shares: np.ndarray
    n_tokens: int
    n_distinct: int


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents for which ``held_out`` is not true, then score every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    log10 probability of the text under an add-one unigram model (``base_score``) and under the HMM (``score``).
    Tokens are identified by their suffix and a 52-bit hash.

    The output has one row per input row. Duplicate rows each contribute to training, and null ids are preserved.
    A null text yields only the end token, and a long text is a single sequence. Without training documents every token
    is unseen. Other columns are ignored, and empty input returns an empty result.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        doc_id(), coalesce(held_out, lit(False)).alias("held_out"), text_or_empty()
    )
    with ScratchDir(docs.sparkSession) as scratch:
        counts = map_chunks(
            texts.filter("NOT held_out").select("text"),
            _count_tokens,
            "key long, count long",
        )
        counts = scratch.table(counts.groupBy("key").agg(F.sum("count").alias("count")))
        lexicon = _build_lexicon(counts, config.broadcast_tokens)

        schema = """doc_id long, held_out boolean, n_tokens long, n_frequent long, log_shares double,
            log_totals double, symbols binary, rare array<struct<key: long, times: int>>"""
        encoded = map_chunks(texts, partial(_encode, sc.broadcast(lexicon)), schema)
        encoded = scratch.table(
            encoded.withColumn("row", monotonically_increasing_id())
        )

        model = train(
            encoded.filter("NOT held_out"),
            lexicon.shares / lexicon.shares.sum(),
            config,
        )
        score_partition = partial(_score_sequences, sc.broadcast(model))
        likelihoods = map_partitions(
            encoded.select("row", "symbols"),
            score_partition,
            "row long, log_likelihood double",
        )

        scored = encoded.join(likelihoods, "row").join(
            _score_rare_tokens(encoded, counts), "row", "left"
        )
        log_counts = col("log_shares") + zero_if_null("rare_log_shares")
        log_normalizer = log10(lexicon.n_tokens + lexicon.n_distinct + 1)
        columns = {
            "n_known": col("n_frequent") + zero_if_null("n_rare"),
            "train_tokens": lit(lexicon.n_tokens).cast("long"),
            "base_score": log_counts - col("n_tokens") * log_normalizer,
            "score": col("log_likelihood") + log_counts - col("log_totals"),
        }
        return materialize(
            scored.withColumns(columns).select(
                "doc_id", "held_out", "n_tokens", *columns
            )
        )


def train(
    sequences: DataFrame,
    background: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> HiddenMarkovModel:
    """Fit a model to the column ``symbols``, which holds non-empty sequences of little-endian 16-bit integers.

    Each iteration computes expected counts per partition and sums them in Spark, so only one set of matrices is
    collected to the driver. Emissions are initialized near the ``background`` distribution and smoothed with it.
    """
    model = HiddenMarkovModel.initial(background, config.n_states, config.seed)
    states = [f"state_{state}" for state in range(config.n_states)]
    schema = "event int, " + ", ".join(f"{name} double" for name in states)
    for _ in range(config.n_iterations):
        broadcast_model = sequences.sparkSession.sparkContext.broadcast(model)
        partial_counts = map_partitions(
            sequences.select("symbols"),
            partial(_compute_expected_counts, broadcast_model, states),
            schema,
        )
        totals = (
            partial_counts.groupBy("event")
            .agg(*(F.sum(name).alias(name) for name in states))
            .toArrow()
        )
        broadcast_model.unpersist()

        counts = model.no_counts()
        counts[:, totals["event"].to_numpy()] = [
            totals[name].to_numpy() for name in states
        ]
        model = HiddenMarkovModel.from_counts(counts, background)
    return model


def _build_lexicon(counts: DataFrame, max_tokens: int) -> _Lexicon:
    # Tokens with tied counts are included or excluded together, so the highest counts alone determine the cutoff.
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("n"))
        .orderBy(desc("count"))
        .limit(max_tokens)
        .toArrow()
    )
    distinct_counts = histogram["count"].to_numpy()
    n_at_least = np.cumsum(histogram["n"].to_numpy())

    def get_count_cutoff(limit: int) -> int:
        return int(
            distinct_counts[n_at_least <= limit].min(initial=np.iinfo(np.int64).max)
        )

    frequent = (
        counts.filter(col("count") >= get_count_cutoff(max_tokens))
        .toArrow()
        .sort_by("key")
    )
    keys = frequent["key"].to_numpy()
    token_counts = frequent["count"].to_numpy()
    has_own_symbol = token_counts >= max(
        get_count_cutoff(_N_SYMBOLS - _N_SUFFIX_BUCKETS), _MIN_COUNT_FOR_OWN_SYMBOL
    )
    symbols = np.where(
        has_own_symbol,
        _N_SUFFIX_BUCKETS + np.cumsum(has_own_symbol) - 1,
        keys % _N_SUFFIX_BUCKETS,
    )

    bucket_stats = (
        counts.groupBy(pmod("key", lit(_N_SUFFIX_BUCKETS)))
        .agg(F.sum("count"), count("*"))
        .toArrow()
    )
    buckets, n_tokens, n_distinct = (
        column.to_numpy() for column in bucket_stats.columns
    )
    symbol_totals = np.concatenate(
        [np.ones(_N_SUFFIX_BUCKETS, np.int64), token_counts[has_own_symbol] + 1]
    )
    symbol_totals[buckets] += n_tokens + n_distinct
    np.subtract.at(
        symbol_totals,
        keys[has_own_symbol] % _N_SUFFIX_BUCKETS,
        token_counts[has_own_symbol] + 1,
    )
    return _Lexicon(
        keys,
        token_counts,
        symbols,
        symbol_totals,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def _score_rare_tokens(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each row's out-of-lexicon tokens. All are rarer in training than any lexicon token, so no join key is hot."""
    rare = encoded.select("row", inline("rare")).join(
        counts.hint("shuffle_hash"), "key"
    )
    log_counts = F.sum(col("times") * F.log10(col("count") + 1))
    return rare.groupBy("row").agg(
        F.sum("times").alias("n_rare"), log_counts.alias("rare_log_shares")
    )


def _tokenize(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, the texts encoded as indices into those keys, and the row offsets.

    A key is a hash of the token whose lowest bits are replaced by a hash of its last three bytes.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = arrays.from_binary(words.distinct)
    suffixes = np.zeros(len(words.distinct), np.uint64)
    for from_end in (1, 2, 3):
        suffixes = (
            suffixes << 8
            | word_bytes[np.maximum(word_offsets[1:] - from_end, word_offsets[:-1])]
        )
    keys = (
        words.hashes() // _N_SUFFIX_BUCKETS * _N_SUFFIX_BUCKETS
        + arrays.mix64(suffixes) % _N_SUFFIX_BUCKETS
    )
    codes = np.insert(words.codes, words.bounds[1:], len(keys))
    return (
        np.append(keys.view(np.int64), _END_KEY),
        codes,
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    keys, codes, _ = _tokenize(chunk["text"])
    return {"key": keys, "count": np.bincount(codes)}


def _encode(shared: Broadcast, chunk: pa.RecordBatch) -> Columns:
    lexicon: _Lexicon = shared.value
    keys, codes, offsets = _tokenize(chunk["text"])
    order = np.argsort(keys)
    indices = np.empty(len(keys), np.intp)
    indices[order] = np.searchsorted(lexicon.keys, keys[order])
    in_lexicon = indices < len(lexicon.keys)
    in_lexicon[in_lexicon] = lexicon.keys[indices[in_lexicon]] == keys[in_lexicon]
    symbols = keys % _N_SUFFIX_BUCKETS
    counts = np.zeros(len(keys))
    symbols[in_lexicon], counts[in_lexicon] = (
        lexicon.symbols[indices[in_lexicon]],
        lexicon.counts[indices[in_lexicon]],
    )

    rare = np.flatnonzero(~in_lexicon[codes])
    rare_offsets = np.searchsorted(rare, offsets)
    pairs, pair_counts = np.unique(
        arrays.offsets_to_row_indices(rare_offsets) * len(keys) + codes[rare],
        return_counts=True,
    )
    entries = pa.StructArray.from_arrays(
        [keys[pairs % len(keys)], pair_counts.astype(np.int32)], ["key", "times"]
    )
    return {
        "n_tokens": np.diff(offsets),
        "n_frequent": np.diff(offsets - rare_offsets),
        "log_shares": arrays.row_sums(np.log10(counts + 1)[codes], offsets),
        "log_totals": arrays.row_sums(
            np.log10(lexicon.shares[symbols])[codes], offsets
        ),
        "symbols": arrays.to_binary(symbols.astype("<u2")[codes], offsets),
        "rare": arrays.to_lists(
            entries, np.searchsorted(pairs, np.arange(len(offsets)) * len(keys))
        ),
    }


def _batch_by_length(
    batches: Iterator[pa.RecordBatch], n_states: int
) -> Iterator[pa.RecordBatch]:
    """Group sequences of similar length into chunks, since a chunk takes as many steps as its longest sequence."""
    sorted_batches = (
        batch.take(np.argsort(-pc.binary_length(batch["symbols"]).to_numpy()))
        for batch in batches
    )
    return iter_chunks(
        sorted_batches, "symbols", 2 * _MAX_STATE_CELLS_PER_BATCH // n_states
    )


def _compute_expected_counts(
    shared: Broadcast, states: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model: HiddenMarkovModel = shared.value
    counts = model.no_counts()
    for chunk in _batch_by_length(batches, len(states)):
        counts += model.expected_counts(*arrays.from_binary(chunk["symbols"], "<u2"))
    events = np.flatnonzero(counts.any(axis=0))
    yield {"event": events, **dict(zip(states, counts[:, events], strict=True))}


def _score_sequences(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    model: HiddenMarkovModel = shared.value
    for chunk in _batch_by_length(batches, len(model.start)):
        likelihoods = model.log10_likelihoods(
            *arrays.from_binary(chunk["symbols"], "<u2")
        )
        yield {"row": chunk["row"], "log_likelihood": likelihoods}
