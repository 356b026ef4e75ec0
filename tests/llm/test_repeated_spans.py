from random import Random

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from wardlake.llm.repeated_spans import (
    SpanLength,
    drop_repeated_spans,
    find_spans,
    remove_repeated_spans,
)

PASSAGE = generate_prose("passage", 6)


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    before = generate_prose("before", 2)
    after = generate_prose("after", 2)
    long_sentence = generate_prose("long one", 1, words_each=55)
    cases = [
        (20, f"{generate_prose(20, 3)} {PASSAGE}", None),
        (21, f"{before} {PASSAGE} {after}", f"{before} {after}"),
        (22, PASSAGE.replace(". ", ".\n\n").replace(" ", "\t "), ""),
        (22, PASSAGE, ""),
        (None, f"{PASSAGE}\nKept line", "Kept line"),
        (23, PASSAGE.upper(), None),
        (
            24,
            f"{generate_prose(24, 3)} Once. {generate_prose(24, 3)}",
            f"{generate_prose(24, 3)} Once. ",
        ),
        (25, f"First. {long_sentence}", None),
        (26, f"Second. {long_sentence} Third.", "Second. Third."),
        (27, f"Yes. No. Maybe. So. {generate_prose(27, 3)}", None),
        (28, f"Yes. No. Maybe. So. {generate_prose(28, 3)}", None),
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
    ]
    docs = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    actual = remove_repeated_spans(docs).collect()
    expected = [
        (i, text, 0) if deduped is None else (i, deduped, len(text) - len(deduped))
        for i, text, deduped in cases
    ]
    assert sort_rows(
        (row.doc_id, row.text, row.removed_chars) for row in actual
    ) == sort_rows(expected)
    assert all(
        row[name] == f"own {name}" for row in actual for name in CONFLICTING_COLUMNS
    )


def test_three_sentence_span_deduplication_matches_brute_force_on_skewed_data(spark):
    rng = Random(4)
    sentence_pool = [" ".join(generate_words(seed, 3)) + ". " for seed in range(14)]
    texts = [
        rng.choices(sentence_pool, k=rng.randint(1, 7))
        + sentence_pool[:3] * (i % 5 > 0)
        for i in range(700)
    ]

    seen, expected = set(), []
    for doc_id, sentences in enumerate(texts):
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(span)
        if deduped := "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        ):
            expected.append((doc_id, deduped, None))

    docs = documents(spark, enumerate(map("".join, texts)))
    span_length = SpanLength(3, min_words=1, enough_words=99)
    assert sort_rows(drop_repeated_spans(docs, span_length).collect()) == sort_rows(
        expected
    )


def test_copies_of_fifty_unpunctuated_words_share_a_span_at_any_offset():
    def find_spans_with_padding(
        seed: tuple, passage: list[str]
    ) -> dict[int, list[str]]:
        before, after = (
            generate_words((seed, side), Random(f"{seed}{side}").randrange(30))
            for side in "ab"
        )
        text = " \t".join(["", *before, *passage, *after])
        return {
            span_hash: text[start:stop].split()
            for span_hash, start, stop in find_spans(text, SpanLength())
        }

    for trial in range(500):
        spans_a, spans_b = (
            find_spans_with_padding((trial, copy), generate_words(trial, 50))
            for copy in range(2)
        )
        shared_hashes = spans_a.keys() & spans_b.keys()
        assert shared_hashes and all(
            spans_a[span_hash] == spans_b[span_hash] for span_hash in shared_hashes
        )


def test_removes_only_repeated_passage_from_unpunctuated_text(spark):
    passage, *unique = (" ".join(generate_words(("run-on", i), 200)) for i in range(5))
    texts = [
        f"{unique[0]} {passage}",
        f"{unique[1]} {passage} {unique[2]}",
        unique[3],
        "again " * 5_000,
    ]
    actual = dict(
        drop_repeated_spans(documents(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert (actual[0], actual[2]) == (texts[0], texts[2]) and len(
        actual[3].split()
    ) < 50
    assert (
        actual[1].startswith(unique[1])
        and actual[1].endswith(unique[2])
        and len(actual[1].split()) <= 400 + 2 * 12
    )


def test_splits_sentences_on_punctuation_and_newlines_but_not_decimal_points():
    text = '  Pi is 3.14 or so. "Really?!" Yes\n\n好。好吗？Done'
    spans = find_spans(text, SpanLength(sentences=1, min_words=1))
    sentences = [text[start:stop] for _, start, stop in spans]
    assert sentences == [
        "  Pi is 3.14 or so. ",
        '"Really?!" ',
        "Yes\n\n",
        "好。",
        "好吗？",
        "Done",
    ]
