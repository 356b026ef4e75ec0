"""Build training sequences from raw documents: filter, deduplicate documents and passages, pseudonymise and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve the input schema. See the individual operators for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm import queries
from wardlake.llm.host_quality import drop_rejected
from wardlake.llm.near_duplicates import drop_near_duplicates
from wardlake.llm.ordered_packing import pack_in_order
from wardlake.llm.pseudonyms import pseudonymize_documents
from wardlake.llm.repeated_spans import drop_repeated_spans
from wardlake.llm.tokenizing import vocabulary_path
from wardlake.sources.scratch import ScratchDir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or come from a rejected source."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, dropping documents whose text is removed entirely."""
    return queries.update_char_counts(drop_repeated_spans(docs))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms derived from the session's key."""
    return queries.update_char_counts(
        pseudonymize_documents(docs, queries.get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in order into sequences of up to 4096 token ids, returning one row per segment."""
    return queries.with_checksums(
        pack_in_order(
            docs, vocabulary_path(queries.WORD_VOCABULARY), queries.WORD_END_ID
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packed segments.

    Each stage's output is written to the shared scratch directory and read back, so losing an executor recomputes at
    most part of one stage. Intermediate output is deleted once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchDir.for_session(spark)
        docs = scratch.table(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
