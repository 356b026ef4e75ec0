"""Deduplicate passages across a corpus using a sliding window of sentences over each text."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from wardlake.functions.basics import evaluate_once, zero_if_null
from wardlake.llm.documents import wrap_rows_in_struct, row_key, text_or_empty
from wardlake.llm.tasks import Columns, map_chunks
from wardlake.operators.joins import join_groups
from wardlake.sources.scratch import ScratchDir, materialize

# A sentence ends at a newline, or at terminal punctuation plus any closing marks. It includes trailing whitespace.
_SENTENCE_END = re.compile(
    r"""[.!?…\n。！？](?:(?<=\n)\s*|(?<=[。！？])[」』”）]*\s*|["'”’»)\]]*\s+)"""
)
_WORD_AND_SPACE = re.compile(r"\s*\S+\s*", re.ASCII)

_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class SpanLength:
    """Span size settings: ``sentences`` consecutive sentences, adjusted for unusually short or long ones.

    A span is extended until it has ``min_words``, since short phrases recur by chance. It ends early once it has
    ``enough_words``, so that passages of one or two long sentences are also detected.

    An unpunctuated run of more than ``run_on_words``, as in transcripts and lists, is split into sentences of at most
    ``clause_words``. The boundaries are content-defined, so with the defaults every repeated passage of 50
    unpunctuated words is detected, regardless of its offset in the run.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 25
    run_on_words: int = 49
    clause_words: int = 12


def remove_repeated_spans(
    docs: DataFrame, length: SpanLength = SpanLength()
) -> DataFrame:
    """Remove every sentence in a span that already occurred in a document with a lower id or earlier in the same text.

    Spans are compared by a 64-bit hash of their words, so matching ignores whitespace but is case-sensitive. The
    remaining text is unchanged. All rows and columns are returned, with ``text`` replaced and ``removed_chars``
    added or overwritten.

    Null texts and texts shorter than a span are unchanged; long texts are searched in full. Null ids sort last.
    Rows that share an id are not deduplicated against each other, so duplicate rows give identical output.
    An empty input returns an empty DataFrame.
    """
    removed_chars = zero_if_null(F.length("row.text") - F.length("shorter")).cast(
        "long"
    )
    row = _replace_row_text().withField("removed_chars", removed_chars)
    return (
        _with_deduplicated_text(docs, length).select(row.alias("row")).select("row.*")
    )


def drop_repeated_spans(
    docs: DataFrame, length: SpanLength = SpanLength()
) -> DataFrame:
    """Like ``remove_repeated_spans``, but keep exactly the input columns and drop rows whose text is fully removed."""
    return (
        _with_deduplicated_text(docs, length)
        .filter("NOT shorter <=> ''")
        .select(_replace_row_text().alias("row"))
        .select("row.*")
    )


def find_spans(text: str, length: SpanLength) -> list[tuple[int, int, int]]:
    """Return ``(hash, start, stop)`` for the shortest span starting, and the shortest ending, at each sentence."""
    boundaries, sentences = [0], []
    for stop, words in _split_sentences(text, length):
        boundaries.append(stop)
        sentences.append(words)
    word_offsets = [0, *accumulate(map(len, sentences))]

    windows = set()
    for index, n_words in enumerate(word_offsets):
        default_bound = max(
            index + length.sentences,
            bisect_left(word_offsets, n_words + length.min_words),
        )
        if (
            stop := min(
                default_bound, bisect_left(word_offsets, n_words + length.enough_words)
            )
        ) < len(boundaries):
            windows.add((index, stop))
        default_bound = min(
            index - length.sentences,
            bisect_right(word_offsets, n_words - length.min_words) - 1,
        )
        if (
            start := max(
                default_bound,
                bisect_right(word_offsets, n_words - length.enough_words) - 1,
            )
        ) >= 0:
            windows.add((start, index))

    normalized = [b" ".join(words) for words in sentences]
    return [
        (
            xxhash.xxh3_64_intdigest(b" ".join(normalized[a:b])),
            boundaries[a],
            boundaries[b],
        )
        for a, b in sorted(windows)
    ]


def _split_sentences(
    text: str, length: SpanLength
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the end offset and the words of each sentence."""
    boundaries = [
        0,
        *(
            match.end()
            for match in _SENTENCE_END.finditer(text, len(text) - len(text.lstrip()))
        ),
    ]
    if boundaries[-1] < len(text):
        boundaries.append(len(text))
    for start, stop in pairwise(boundaries):
        words = text[start:stop].encode().split()
        if len(words) <= length.run_on_words:
            yield stop, words
            continue
        word_stops = list(
            accumulate(
                map(len, _WORD_AND_SPACE.findall(text, start, stop)), initial=start
            )
        )
        for first, last in pairwise(
            _find_clause_boundaries(words, length.clause_words)
        ):
            yield word_stops[last], words[first:last]


def _find_clause_boundaries(words: list[bytes], window_size: int) -> list[int]:
    """Return both endpoints and the index of the word with the minimum hash in each window.

    This is the winnowing algorithm of Schleimer, Wilkerson and Aiken (2003).
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    min_offsets = sliding_window_view(hashes, min(window_size, len(words))).argmin(
        axis=1
    )
    return sorted(
        {0, *(min_offsets + np.arange(len(min_offsets))).tolist(), len(words)}
    )


def _with_deduplicated_text(docs: DataFrame, length: SpanLength) -> DataFrame:
    """Return each ``row`` with its deduplicated text in ``shorter``, which is null if it has no repeated spans."""
    with ScratchDir(docs.sparkSession) as scratch:
        schema = "key struct<doc_id: long, version: long>, span long, start int, stop int, is_repeat boolean"
        spans = scratch.table(
            map_chunks(
                docs.select(row_key(), text_or_empty()),
                partial(_hash_spans, length),
                schema,
            )
        )

        rank = coalesce("key.doc_id", lit(_MAX_DOC_ID))
        first_in_doc = spans.filter("NOT is_repeat")
        shared_spans = (
            first_in_doc.groupBy("span")
            .agg(F.min(rank).alias("first"), count("*").alias("size"))
            .filter("size > 1")
        )
        # Flatten the key struct to reduce shuffle size.
        matched = join_groups(
            first_in_doc.select("span", "key.*", "start", "stop"),
            scratch.table(shared_spans),
            "span",
            "size",
        )
        cross_doc_repeats = matched.withColumn(
            "key", struct("doc_id", "version")
        ).filter(rank > col("first"))

        span_range = struct("start", "stop").alias("cut")
        removals = cross_doc_repeats.select("key", span_range).union(
            spans.filter("is_repeat").select("key", span_range)
        )
        removals_by_doc = materialize(
            removals.groupBy("key").agg(sort_array(collect_set("cut")).alias("cuts"))
        )

    joined = wrap_rows_in_struct(docs, row_key()).join(
        removals_by_doc.hint("shuffle_hash"), "key", "left"
    )
    # Only send texts that have spans to remove to the Python UDF.
    text_to_edit = when(isnotnull("cuts"), col("row.text").cast("string"))
    deduplicated_text = arrow_udf(_remove_spans, "string")(
        text_to_edit, "cuts.start", "cuts.stop"
    )
    return joined.select("row", evaluate_once(deduplicated_text).alias("shorter"))


def _replace_row_text() -> Column:
    return col("row").withField("text", coalesce("shorter", "row.text"))


def _hash_spans(length: SpanLength, chunk: pa.RecordBatch) -> Columns:
    spans_per_row = [find_spans(text, length) for text in _decode_utf8(chunk["text"])]
    rows = np.repeat(
        np.arange(len(spans_per_row)), [len(spans) for spans in spans_per_row]
    )
    hashes, starts, stops = (
        np.array([span for spans in spans_per_row for span in spans], np.uint64)
        .reshape(-1, 3)
        .T
    )
    order = np.argsort(hashes, kind="stable")
    is_repeat = np.zeros(len(rows), bool)
    is_repeat[order[1:]] = (np.diff(hashes[order]) == 0) & (np.diff(rows[order]) == 0)
    columns = {
        "span": hashes.astype(np.int64),
        "start": starts,
        "stop": stops,
        "is_repeat": is_repeat,
    }
    return {"key": chunk["key"].take(rows), **columns}


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    results = _decode_utf8(texts)
    for row, text in enumerate(results):
        if text is not None:
            keep_starts = [
                0,
                *np.maximum.accumulate(stops[row].values.to_numpy()).tolist(),
            ]
            keep_stops = [*starts[row].values.to_numpy().tolist(), len(text)]
            results[row] = "".join(
                text[start:stop]
                for start, stop in zip(keep_starts, keep_stops, strict=True)
            )
    return pa.array(results, pa.string())


def _decode_utf8(texts: pa.Array) -> list[str | None]:
    return [
        None if text is None else text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]
