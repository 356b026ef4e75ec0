"""Readers for the request table's raw change feed: JSON documents of the form {"Records": [...]}."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType

from wardlake.functions.strict_json import with_json_object
from wardlake.schemas import (
    DELIVERED_CHANGE_SCHEMA,
    EVENT_NAMES,
    REQUEST_CHANGE_SCHEMA,
    TEXT,
    record,
)
from wardlake.sources.documents import parse_files


def read_records(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read one row per record in the change table's schema, plus its ``file_name`` and that file's ``is_readable`` flag.

    A document that is not a JSON object with a list of records yields one row with null change fields. Records are
    parsed individually, so a malformed one also yields such a row without affecting others. Unknown fields are ignored.
    """
    documents_df = parse_files(reader, path, record(Records=ArrayType(TEXT)))
    records_array = col("document.Records")
    record_json = explode(coalesce(records_array, array(lit(None).cast(TEXT)))).alias(
        "text"
    )
    records_df = documents_df.select(
        "file_name", records_array.isNotNull().alias("is_readable"), record_json
    )
    epoch_seconds = col("record.dynamodb.ApproximateCreationDateTime").try_cast(
        "double"
    )
    images = struct("record.dynamodb.NewImage", "record.dynamodb.OldImage")
    return with_json_object(
        records_df, "record", "text", DELIVERED_CHANGE_SCHEMA
    ).select(
        col("record.dynamodb.SequenceNumber").try_cast("long").alias("sequence_number"),
        col("record.eventName").alias("eventname"),
        epoch_seconds.try_cast("timestamp").alias("changed_at"),
        images.cast(REQUEST_CHANGE_SCHEMA["dynamodb"].dataType).alias("dynamodb"),
        "file_name",
        "is_readable",
    )


def read_changes(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the change table, failing the job on malformed records or unknown event names to avoid silent data loss."""
    error_message = concat(
        lit("unreadable document or unrecognised change record in "), "file_name"
    )
    validated_event_name = when(
        col("eventname").isin(*EVENT_NAMES), col("eventname")
    ).otherwise(raise_error(error_message))
    return (
        read_records(reader, path)
        .withColumn("eventname", validated_event_name)
        .select(*REQUEST_CHANGE_SCHEMA.names)
    )
