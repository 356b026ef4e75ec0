from collections import defaultdict
from collections.abc import Callable
from functools import cache
from itertools import combinations, pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from wardlake.llm.ordered_packing import PackingConfig, choose_cuts, pack_in_order
from wardlake.llm.queries import (
    BYTE_END_ID,
    BYTE_VOCABULARY,
    WORD_END_ID,
    WORD_VOCABULARY,
)
from wardlake.llm.token_matrices import (
    as_matrix,
    best_fit_decreasing,
    pack_best_fit,
    write_matrices,
)
from wardlake.llm.tokenizing import Encoder, vocabulary_path

EDGE_CASE_STRINGS = [
    *"ab Σ.,'s\n\t\r1!é́\u0085  　\x1c\x00İ漢🙂",
    "<|endoftext|>",
    "  ",
    "'ll",
]
ROWS = [
    *EDGE_CASE_ROWS,
    (8, " ".join(generate_words("no stop", 400))),
    *((n, generate_prose(n, n % 9)) for n in range(10, 70)),
]


@cache
def plain_encoder(vocabulary: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that runs ``tokenizers`` on whole texts. Rank files use their JSON equivalent."""
    tokenizer = Tokenizer.from_file(
        vocabulary_path(vocabulary.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = vocabulary.endswith(".tiktoken")
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary_path(vocabulary))


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_VOCABULARY, "byte_bpe_50k.json"]
)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join)
        | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_per_word_encoding_matches_whole_text_encoding(vocabulary, texts):
    ids, offsets, _ = encoder(vocabulary).encode(pa.array(texts), end_id=7)
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*plain_encoder(vocabulary)(t), 7] for t in texts
    ]


def test_simple_words_bypass_tokenizer_preprocessing_without_changing_ids(monkeypatch):
    chars = [
        chr(code)
        for code in (10, *range(32, 127), *range(0xC0, 0x100))
        if chr(code) not in "×÷"
    ]
    texts = [
        f"{first}{second} Ab{first}'S{second}12{first}"
        for first in chars
        for second in chars
    ]
    expected = [[*plain_encoder(WORD_VOCABULARY)(text), 7] for text in texts]
    fresh_encoder = Encoder(vocabulary_path(WORD_VOCABULARY))
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    tokenizer_spy = mock.Mock(wraps=tokenizer, model=tokenizer.model)
    monkeypatch.setattr(
        "tokenizers.Tokenizer", mock.Mock(from_buffer=lambda _: tokenizer_spy)
    )

    ids, offsets, _ = fresh_encoder.encode(pa.array(texts), end_id=7)

    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert (
        not tokenizer_spy.encode.called and not tokenizer_spy.encode_batch_fast.called
    )


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    text = "one, two.\nthree"
    assert (
        Encoder(path).encode(pa.array([text]), 0).ids[:-1].tolist()
        == tokenizer.encode(text).ids
    )


def test_full_cache_resets_without_corrupting_ids(monkeypatch):
    monkeypatch.setattr("wardlake.llm.tokenizing._CACHE_SLOTS", 16)
    monkeypatch.setattr("wardlake.llm.tokenizing._CACHE_IDS", 200)
    small_cache_encoder = Encoder(vocabulary_path(WORD_VOCABULARY))
    for text in [generate_prose(i % 3, 4) for i in range(9)]:
        assert small_cache_encoder.encode(pa.array([text]), 0).ids[
            :-1
        ].tolist() == plain_encoder(WORD_VOCABULARY)(text)


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 1, 3, 20])),
        min_size=1,
        max_size=9,
    )
)
@settings(deadline=None, database=None)
def test_choose_cuts_minimizes_total_cost(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = [0, *(cost for _, cost in steps)]

    def compute_cost(cuts: list[int]) -> float:
        return sum(
            10 - (b - a) + penalties[positions.index(b)] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for n in range(len(steps))
        for inner_cuts in combinations(positions[1:-1], n)
    )
    assert compute_cost(choose_cuts(positions, penalties, 10)) == min(
        map(compute_cost, candidates)
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 1, 3, 20, 50])), max_size=200
    )
)
@settings(deadline=None, database=None)
def test_blockwise_cut_selection_matches_naive_search_including_ties(steps):
    positions = [0, *np.cumsum([gap for gap, _ in steps]).tolist()]
    penalties = [0, *(cost for _, cost in steps)]
    best = {0: (0, [0])}
    for end, penalty in zip(positions[1:], penalties[1:]):
        candidates = [
            (cost + 10 - (end - start) + penalty, [*cuts, end])
            for start, (cost, cuts) in best.items()
            if end - start <= 10
        ]
        best[end] = min(reversed(candidates), key=lambda candidate: candidate[0])
    assert choose_cuts(positions, penalties, 10) == best[positions[-1]][1]


def test_ordered_packing_preserves_all_tokens_in_order_and_splits_at_sentence_boundaries(
    spark,
):
    config = PackingConfig(512, 16, 100, shard_tokens=9_000)
    vocabulary = vocabulary_path(WORD_VOCABULARY)
    docs = with_conflicting_columns(documents(spark, ROWS))
    segments = pack_in_order(
        docs.repartition(2), vocabulary, WORD_END_ID, config
    ).collect()

    rebuilt_docs = []
    sequence_lengths = defaultdict(int)
    period_ids = plain_encoder(WORD_VOCABULARY)(".")
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        if not segment.start:
            rebuilt_docs.append((segment.doc_id, []))
        assert (segment.start, segment.offset, segment.length) == (
            len(rebuilt_docs[-1][1]),
            sequence_lengths[segment.sequence_id],
            len(ids),
        )
        assert segment.sequence_id + segment.offset == sum(sequence_lengths.values())
        rebuilt_docs[-1][1].extend(ids)
        sequence_lengths[segment.sequence_id] += segment.length
        assert (
            segment.start + segment.length == segment.doc_tokens
            or segment.doc_id in (8, -7)
            or ids[-1:] == period_ids
        )

    assert sort_rows(rebuilt_docs) == sort_rows(
        (i, [*plain_encoder(WORD_VOCABULARY)(text), WORD_END_ID]) for i, text in ROWS
    )
    assert [i for i, _ in rebuilt_docs] == [
        None,
        None,
        *sorted(i for i, _ in ROWS if i is not None),
    ]
    assert (
        max(sequence_lengths.values()) <= 512
        and np.mean(list(sequence_lengths.values())) > 0.9 * 512
    )
    assert sort_rows(
        pack_in_order(docs.coalesce(1), vocabulary, WORD_END_ID, config).collect()
    ) == sort_rows(segments)


@given(st.lists(st.integers(1, 16)))
@settings(deadline=None, database=None)
def test_segment_tree_bin_packing_matches_linear_search(lengths):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            capacity for capacity in remaining_capacities if capacity >= length
        ]
        remaining_capacities.append(
            (
                remaining_capacities.pop(remaining_capacities.index(min(candidates)))
                if candidates
                else 16
            )
            - length
        )
    bin_loads = np.bincount(np.array(best_fit_decreasing(lengths, 16), int), lengths)
    assert sorted(16 - bin_loads) == sorted(remaining_capacities)


def test_written_matrices_contain_each_token_once_and_split_only_oversized_documents(
    spark, tmp_path
):
    docs = with_conflicting_columns(documents(spark, ROWS)).repartition(2)
    output_path = str(tmp_path / "matrices")
    written_df = write_matrices(
        pack_best_fit(docs, vocabulary_path(BYTE_VOCABULARY), BYTE_END_ID, width=256),
        output_path,
    )
    table = pa.concat_tables(
        pq.read_table(file) for file in Path(output_path).glob("*.parquet")
    )
    assert written_df.select("sequence_id").distinct().count() == len(table)
    assert (
        as_matrix(table).shape == (len(table), 256)
        and np.mean(table["n_tokens"]) > 0.98 * 256
    )

    segments = []
    for row, ids, positions in zip(
        table.to_pylist(), as_matrix(table), as_matrix(table, "position_ids")
    ):
        for doc_id, doc_start, (start, stop) in zip(
            row["doc_ids"], row["doc_starts"], pairwise(row["cu_seqlens"])
        ):
            assert positions[start:stop].tolist() == list(range(stop - start))
            segments.append((doc_id, doc_start, ids[start:stop].tolist()))
        assert (
            stop == row["n_tokens"]
            and (ids[stop:] == BYTE_END_ID).all()
            and not positions[stop:].any()
        )

    encoded_docs = [
        (doc_id, [*plain_encoder(BYTE_VOCABULARY)(text), BYTE_END_ID])
        for doc_id, text in ROWS
    ]
    expected = (
        (doc_id, offset, ids[offset : offset + 256])
        for doc_id, ids in encoded_docs
        for offset in range(0, len(ids), 256)
    )
    assert sort_rows(segments) == sort_rows(expected)
