"""Column helpers for the document schema that operators expect: an integer ``doc_id`` and a ``text``, both nullable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def version() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("version")


def row_key() -> Column:
    """Return a composite join key of id and version. Wrapping them in a struct makes joins null-safe."""
    return struct(doc_id(), version()).alias("key")


def wrap_rows_in_struct(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return docs.select(struct("*").alias("row"), *extra_columns)
