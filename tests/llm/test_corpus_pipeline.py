from zlib import crc32

import pytest
from pyspark.sql.functions import from_json, inline, length, lit

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from wardlake.llm import queries
from wardlake.sources.scratch import materialize

# Synthetic address used only for testing.
EMAIL_ADDRESS = "ann.lee@mail.example.com"


def test_each_stage_transforms_previous_stage_output(spark):
    original = generate_prose("original", 20)
    passage = generate_prose("passage", 7)
    rows = [
        *EDGE_CASE_ROWS,
        (10, "again and " * 30),
        (11, original),
        (12, f"{original} One more sentence."),
        (13, f"{generate_prose(13, 9)} {passage}"),
        (14, f"{passage} {generate_prose(14, 9)}"),
        (15, f"{generate_prose(15, 3)} Write to {EMAIL_ADDRESS}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )
    input_dtypes, texts_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            row[name] == f"own {name}"
            for row in output_rows
            for name in CONFLICTING_COLUMNS
        )
        assert all(row.n_chars == len(row.text) for row in output_rows)
        texts_by_stage.append({row.doc_id: row.text for row in output_rows})

    filtered, near_deduped, substring_deduped, pseudonymized = texts_by_stage
    assert set(filtered) == {None, -7, 1, 5, 6, 11, 12, 13, 14, 15, 2**62}
    assert set(near_deduped) == set(filtered) - {12} and len(output_rows) == len(
        near_deduped
    )
    assert substring_deduped == near_deduped | {14: generate_prose(14, 9)}
    assert (
        pseudonymized == substring_deduped | {15: pseudonymized[15]}
        and EMAIL_ADDRESS not in pseudonymized[15]
    )

    segments = corpus_pipeline.pack(spark, docs, "").collect()
    assert {segment.doc_id for segment in segments} == set(pseudonymized)
    assert all(
        segment.ids_crc32 == crc32(segment.ids)
        and segment.offset + segment.length <= 4096
        for segment in segments
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table_schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in table_schemas.items():
        spark.range(0).select(
            inline(from_json(lit("[]"), f"array<struct<{schema}>>"))
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.page_texts,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.sampled_segmentations,
        queries.texts_without_repeats,
        queries.packed_token_matrices,
        queries.ordered_sequences,
        queries.embedding_groups,
        queries.pseudonymized_texts,
        queries.quality_verdicts,
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
