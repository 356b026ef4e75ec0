"""Read and write directories of JSON documents: load-test manifests, result files and batches of change records.

A file contains either a single (possibly multiline) document or JSON Lines. Files are read whole.
"""

import logging
from collections.abc import Iterable
from itertools import groupby
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    spark_partition_id,
    split,
    substring_index,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wardlake.functions.basics import is_blank
from wardlake.functions.strict_json import is_json_object, with_json_object
from wardlake.sources import files
from wardlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_LINES_PER_FILE = 100_000
_FILES_PER_FOLDER = 1000
_READERS_PER_CORE = 4


def write_texts(rows: DataFrame, column: str, path: str) -> None:
    """Append a string column to a directory, writing one file per value."""
    rows.select(column).write.mode("append").option("maxRecordsPerFile", 1).text(path)


def write_many_texts(rows: DataFrame, column: str, path: str) -> str:
    """Write a string column to a new directory, one file per value, and return a glob pattern for reading the files.

    The write uses all cores and creates subdirectories of about a thousand files. Each is committed as a unit and
    listed on the executors, whereas files in a single flat directory are moved and listed sequentially.
    """
    row_count = rows.count()
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        row_count // _FILES_PER_FOLDER,
    )
    text_df = (
        rows.select(col(column).alias("text"))
        .repartition(num_partitions)
        .withColumn("lot", spark_partition_id())
    )
    if files.exists(rows.sparkSession, path):
        raise FileExistsError(path)
    if row_count and (local_path := files.mounted_path(rows.sparkSession, path)):
        _write_to_mount(text_df, local_path)
    else:
        text_df.write.partitionBy("lot").option("maxRecordsPerFile", 1).text(path)
    # Spark readers fail on a glob pattern with no matches.
    return f"{path}/lot=*" if row_count else path


def write_documents(documents: DataFrame, path: str) -> None:
    """Append documents to a directory, writing one JSON file per row."""
    documents.write.mode("append").option("maxRecordsPerFile", 1).json(
        path, ignoreNullFields=False
    )


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Append documents to a directory in JSON Lines format."""
    documents.write.mode("append").option("maxRecordsPerFile", _LINES_PER_FILE).json(
        path, ignoreNullFields=False
    )


def parse_files(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Parse files into one row per document, with ``file_name`` and ``document`` columns.

    ``document`` is null if the text is not a JSON object matching the schema.
    """
    raw_df = reader.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_name"), "value"
    )
    # The first line of a multiline document is never a complete JSON object.
    is_json_lines = col("value").rlike(r"\}\s*\n\s*\{") & is_json_object(
        substring_index("value", "\n", 1)
    )
    lines = F.filter(split("value", "\n"), lambda line: ~is_blank(line))
    text_df = raw_df.select(
        "file_name",
        explode(when(is_json_lines, lines).otherwise(array("value"))).alias("text"),
    )
    return with_json_object(
        text_df.filter(~is_blank("text")), "document", "text", schema
    ).drop("text")


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the fields and ``file_name`` of each document matching the schema, skipping the rest with a warning.

    The result is materialized eagerly, so the files are opened and parsed only once.
    """
    # Without coalescing, Spark would launch a task for every few dozen small files.
    num_partitions = _READERS_PER_CORE * spark.sparkContext.defaultParallelism
    parsed_df = materialize(
        parse_files(spark.read, path, schema).coalesce(num_partitions)
    )
    skipped_count, sample_file = (
        parsed_df.filter("document IS NULL").agg(count("*"), F.min("file_name")).first()
    )
    if skipped_count:
        log.warning(
            "Skipping %d unreadable documents, such as one in %s",
            skipped_count,
            sample_file,
        )
    return parsed_df.filter("document IS NOT NULL").select(
        "file_name", *(f"document.{name}" for name in schema.names)
    )


def _write_to_mount(text_df: DataFrame, output_dir: str) -> None:
    """Write files directly from the tasks. Without its native library, Hadoop spawns two processes per file."""

    def write_partition(rows: Iterable[Row]) -> None:
        for partition_id, partition_rows in groupby(rows, lambda row: row.lot):
            # Commit by rename so that readers never see partial output or duplicates from task retries.
            temp_dir = Path(output_dir, f"_{uuid4().hex}")
            target_dir = Path(output_dir, f"lot={partition_id}")
            temp_dir.mkdir(parents=True)
            for file_index, row in enumerate(partition_rows):
                (temp_dir / f"part-{file_index:05d}.txt").write_bytes(
                    (row.content or b"") + b"\n"
                )
            if not target_dir.exists():
                temp_dir.rename(target_dir)

    text_df.select("lot", col("text").cast("binary").alias("content")).foreachPartition(
        write_partition
    )
