"""Queries that load and read the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardlake.operators import curation, events, quality
from wardlake.plans import warehouse
from wardlake.queries.defaults import NOW, SALT
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN
from wardlake.sources.snapshot import read_table


def _read_curated_events(
    spark: SparkSession, snapshot: str, salt: str, now: datetime
) -> DataFrame:
    return curation.lake_rows(
        events.delivered_readings(read_table(spark, snapshot, "vital_events"), salt),
        now,
    )


def warehouse_replace_days(
    spark: SparkSession, snapshot: str, *, salt: str = SALT, now: datetime = NOW
) -> DataFrame:
    """Overwrite the day partitions that received valid events, and return the warehouse table."""
    sandbox = Sandbox(spark, snapshot, "warehouse")
    curated_df = _read_curated_events(spark, snapshot, salt, now)
    return warehouse.load_table(
        sandbox.stores, curated_df, now, sandbox.table_name("patient_vitals")
    )


def warehouse_rejects(
    spark: SparkSession, snapshot: str, *, salt: str = SALT, now: datetime = NOW
) -> DataFrame:
    """Route valid events that violate a not-null or length constraint to the reject store so they cannot fail a load."""
    reject_store = Sandbox(spark, snapshot).stores.rejects
    reject_store.overwrite(
        curation.rejected_rows(_read_curated_events(spark, snapshot, salt, now))
    )
    return reject_store.read().select(
        "delivery_id", "record_id", "reject_reason", *DAY_COLUMNS
    )


def warehouse_upsert(
    spark: SparkSession, snapshot: str, *, salt: str = SALT, now: datetime = NOW
) -> DataFrame:
    """Upsert new and corrected readings by record ID, and return the warehouse table."""
    store = Sandbox(spark, snapshot, "warehouse").stores.warehouse
    warehouse.merge_readings(
        store, _read_curated_events(spark, snapshot, salt, now), now
    )
    return store.read()


def warehouse_reload_missing_days(
    spark: SparkSession, snapshot: str, *, now: datetime = NOW
) -> DataFrame:
    """Backfill the day partitions that are in the lake but not in the warehouse, and return the added rows."""
    stores = Sandbox(spark, snapshot, "warehouse").stores
    loaded_partitions = warehouse.reload_missing_days(
        stores, read_table(spark, snapshot, "curated_vitals"), now
    )
    return stores.warehouse.read(loaded_partitions)


def warehouse_cluster_by_subject(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the warehouse distributed by subject and sorted by time, and return statistics per subject and slice."""
    sandbox = Sandbox(spark, snapshot)
    table = sandbox.table_name("patient_vitals")
    warehouse.cluster_by_subject(
        read_table(spark, snapshot, "patient_vitals"),
        sandbox.stores.subject_slices,
        table,
    )
    return (
        spark.table(table)
        .groupBy(SUBJECT_COLUMN, col("slice").cast("int").alias("slice"))
        .agg(
            count("*").alias("n_rows"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def warehouse_sample(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a deterministic sample of 100 rows, with the table's total row count."""
    return quality.spot_check(read_table(spark, snapshot, "patient_vitals"))


def patient_daily_vitals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate each pseudonymised patient's vitals by day."""
    return curation.daily_vitals(read_table(spark, snapshot, "patient_vitals"))
