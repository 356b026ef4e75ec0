"""Store maintenance jobs and reports on the underlying object storage listing."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.operators import objects, quality
from wardlake.operators.joins import union_with_label
from wardlake.plans import erasure, maintenance
from wardlake.queries.defaults import NEXT_SALT, NOW, REQUESTS_AS_OF, SALT
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN
from wardlake.sources.snapshot import read_table


def quarantine_expire(
    spark: SparkSession,
    snapshot: str,
    *,
    now: datetime = NOW,
    retention_days: int = objects.RETENTION_DAYS,
) -> DataFrame:
    """Apply retention to the quarantine, which contains raw IDs, and return daily row counts before and after."""
    quarantine = Sandbox(spark, snapshot, "quarantine").stores.quarantine
    expired = maintenance.expire(quarantine, now.date(), retention_days)
    original_df = read_table(spark, snapshot, "quarantined_vitals")
    counts = quality.count_by(
        DAY_COLUMNS, rows_before=original_df, rows_after=quarantine.read()
    )
    return counts.select(
        *DAY_COLUMNS,
        "rows_before",
        quarantine.is_in(expired).alias("expired"),
        "rows_after",
    )


def archive_split(
    spark: SparkSession,
    snapshot: str,
    *,
    now: datetime = NOW,
    hot_days: int = objects.RETENTION_DAYS,
) -> DataFrame:
    """Archive old lake partitions so routine erasures need not rewrite them, and report each partition's tier."""
    stores = Sandbox(spark, snapshot, "lake").stores
    maintenance.move_to_archive(stores.lake, stores.archive, now.date(), hot_days)
    tiers = union_with_label(
        "tier",
        {"hot": stores.lake.read(), "archive": stores.archive.read()},
        SUBJECT_COLUMN,
        *DAY_COLUMNS,
    )
    return quality.partition_profile(tiers, "tier")


def retention_run(
    spark: SparkSession,
    snapshot: str,
    *,
    first_run_at: datetime = REQUESTS_AS_OF,
    now: datetime = NOW,
    retention_days: int = objects.RETENTION_DAYS,
) -> DataFrame:
    """Run retention before and after the change feed's erasures, and report each partition's store and archive date."""
    stores = Sandbox(spark, snapshot, "lake", "quarantine").stores
    maintenance.run_retention(stores, first_run_at.date(), retention_days)
    erasure.erase_from_feed(stores, read_table(spark, snapshot, "request_changes"))
    maintenance.run_retention(stores, now.date(), retention_days)

    store_dfs = {
        name: getattr(stores, name).read() for name in ("lake", "archive", "quarantine")
    }
    archive_log = (
        stores.retention_log.read()
        .filter("store = 'lake'")
        .withColumn("store", lit("archive"))
    )
    partition_stats = quality.partition_profile(
        union_with_label("store", store_dfs, SUBJECT_COLUMN, *DAY_COLUMNS), "store"
    )
    archived_as_of = col("as_of").cast("date").alias("archived_as_of")
    return partition_stats.join(archive_log, ["store", *DAY_COLUMNS], "left").select(
        "store", *DAY_COLUMNS, "n_rows", "n_subjects", archived_as_of
    )


def curated_dedupe(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove duplicate readings appended by reruns, and return the deduplicated lake."""
    lake = Sandbox(spark, snapshot, "lake").stores.lake
    maintenance.deduplicate_lake(lake)
    return lake.read()


def pseudonym_rotate(
    spark: SparkSession, snapshot: str, *, salt: str = SALT, new_salt: str = NEXT_SALT
) -> DataFrame:
    """Recompute lake pseudonyms from the available raw IDs with a new salt, and flag rows that could not be rotated."""
    raw_id_sources = (
        read_table(spark, snapshot, name)
        for name in ("vital_events", "quarantined_vitals")
    )
    rotated = maintenance.rotate_pseudonyms(
        read_table(spark, snapshot, "curated_vitals"),
        Sandbox(spark, snapshot).stores.lake,
        quality.known_patient_ids(*raw_id_sources),
        salt,
        new_salt,
    )
    return rotated.read().select(
        "record_id", "timestamp", SUBJECT_COLUMN, "rotated", *DAY_COLUMNS
    )


def object_lifecycle_actions(
    spark: SparkSession, snapshot: str, *, now: datetime = NOW
) -> DataFrame:
    """List the objects due for expiration or transition to a cheaper storage class."""
    return objects.lifecycle_actions(read_table(spark, snapshot, "stored_objects"), now)


def interrupted_swap_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find staged files that an erasure never committed, and report whether their target partition was left empty."""
    return objects.find_interrupted_swaps(read_table(spark, snapshot, "stored_objects"))


def old_version_exposure(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the noncurrent object versions that may still contain data for erased subjects."""
    listing, requests = (
        read_table(spark, snapshot, name)
        for name in ("stored_objects", "erasure_requests")
    )
    return objects.find_exposed_versions(listing, requests)


def curation_batch_triggers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group each day's landed files into batches large enough to amortise job startup time."""
    return objects.curation_batches(read_table(spark, snapshot, "stored_objects"))
