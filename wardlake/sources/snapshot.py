"""Read snapshots: directories with one ``NAME.parquet`` file or subdirectory per exported table.

A deployment root can also be read as a snapshot, for tables that are backed by one of its stores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardlake import schemas
from wardlake.sources import files
from wardlake.sources.layout import Stores
from wardlake.sources.store import Store

TABLE_SCHEMAS = {
    "vital_events": schemas.DELIVERED_EVENT_SCHEMA,
    "raw_lines": schemas.DELIVERED_LINE_SCHEMA,
    "curated_vitals": schemas.LAKE_SCHEMA,
    "patient_vitals": schemas.WAREHOUSE_SCHEMA,
    "quarantined_vitals": schemas.QUARANTINE_SCHEMA,
    "erasure_requests": schemas.REQUEST_SCHEMA,
    "request_changes": schemas.REQUEST_CHANGE_SCHEMA,
    "metric_points": schemas.METRIC_POINT_SCHEMA,
    "job_runs": schemas.JOB_RUN_SCHEMA,
    "scenario_manifests": schemas.MANIFEST_SCHEMA,
    "result_files": schemas.record(file_name=schemas.TEXT, body=schemas.TEXT),
    "stored_objects": schemas.STORED_OBJECT_SCHEMA,
}

TABLE_TO_STORE = {
    "curated_vitals": "lake",
    "patient_vitals": "warehouse",
    "quarantined_vitals": "quarantine",
    "erasure_requests": "requests",
    "metric_points": "metrics",
    "job_runs": "job_runs",
}

_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def _find_live_store(spark: SparkSession, root: str, table_name: str) -> Store | None:
    """Return the store backing a table if ``root`` is a deployment root with no export of it, otherwise None."""
    if table_name not in TABLE_TO_STORE or files.exists(
        spark, f"{root}/{table_name}.parquet"
    ):
        return None
    store = getattr(Stores.under(spark, root), TABLE_TO_STORE[table_name])
    return store if store.exists() else None


def read_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if store := _find_live_store(spark, root, table_name):
        return store.read().select(*TABLE_SCHEMAS[table_name].names)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{root}/{table_name}.parquet"
    )


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that splits a backlog into micro-batches sized to the cluster, limiting rework on restart."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def stream_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Replay a table as a stream from the beginning."""
    # The file source requires a non-glob path to be a directory; a glob can also match a single file.
    return (
        stream_reader(spark)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{root}/{{{table_name}.parquet}}")
    )


def read_with_stored_schema(
    spark: SparkSession, root: str, table_name: str
) -> DataFrame | None:
    """Read a table with the merged schema of its files, or return None if it does not exist."""
    store = _find_live_store(spark, root, table_name)
    path = (
        store.path if store and store.partitions() else f"{root}/{table_name}.parquet"
    )
    return (
        spark.read.option("mergeSchema", "true").parquet(path)
        if files.exists(spark, path)
        else None
    )
