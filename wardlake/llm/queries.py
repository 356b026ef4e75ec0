"""Queries that run each operator with production settings on a corpus, a directory of ``NAME.parquet`` tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from wardlake.llm.embedding_duplicates import group_embeddings
from wardlake.llm.hidden_markov import score_documents
from wardlake.llm.host_quality import evaluate_documents
from wardlake.llm.main_text import extract_main_text
from wardlake.llm.near_duplicates import group_near_duplicates
from wardlake.llm.ordered_packing import pack_in_order
from wardlake.llm.pseudonyms import pseudonymize_documents
from wardlake.llm.repeated_spans import remove_repeated_spans
from wardlake.llm.segmentations import sample_segmentations
from wardlake.llm.token_matrices import pack_best_fit, write_matrices
from wardlake.llm.tokenizing import vocabulary_path
from wardlake.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

# Spark redacts the values of config keys that contain "secret".
KEY_SETTING = "spark.wardlake.pseudonymSecret"
EXAMPLE_KEY = "a public example key, fit for trials only"

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
BYTE_END_ID = 50256
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 2


def read_table(spark: SparkSession, corpus: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the session config, or log a warning and fall back to the example key."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set: anyone can undo pseudonyms made with the public example key",
        KEY_SETTING,
    )
    return EXAMPLE_KEY


def update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that consumers can verify their copy."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return extract_main_text(read_table(spark, corpus, "pages"))


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's likelihood under a model trained on the corpus, holding out one seventh for validation."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, corpus), is_held_out)


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, corpus))


def sampled_segmentations(
    spark: SparkSession, corpus: str, *, vocabularies: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations per document and flag whether each decodes to the original text."""
    return sample_segmentations(
        read_table(spark, corpus), vocabulary_path(PIECE_MODEL, vocabularies)
    )


def texts_without_repeats(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document."""
    return update_char_counts(remove_repeated_spans(read_table(spark, corpus)))


def packed_token_matrices(
    spark: SparkSession,
    corpus: str,
    *,
    vocabularies: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Pack the corpus and write it as matrices with 4096 token ids per row.

    Without a ``target``, the output goes to a scratch directory that lasts until the application ends.
    """
    sequences = pack_best_fit(
        read_table(spark, corpus),
        vocabulary_path(BYTE_VOCABULARY, vocabularies),
        BYTE_END_ID,
    )
    return write_matrices(
        sequences, target or f"{ScratchDir.for_session(spark).path}/matrices"
    )


def ordered_sequences(
    spark: SparkSession, corpus: str, *, vocabularies: str | None = None
) -> DataFrame:
    """Pack the corpus in order into 4096-token sequences and return the position of each document piece."""
    pieces = pack_in_order(
        read_table(spark, corpus),
        vocabulary_path(WORD_VOCABULARY, vocabularies),
        WORD_END_ID,
    )
    return with_checksums(pieces).drop("ids")


def embedding_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each embedding to a near-duplicate group and flag the one to keep in each group."""
    return group_embeddings(read_table(spark, corpus, "embeddings"))


def pseudonymized_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    return update_char_counts(
        pseudonymize_documents(read_table(spark, corpus), get_pseudonym_key(spark))
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it and its source pass the quality filters."""
    return evaluate_documents(read_table(spark, corpus))
