"""Queries that erase the subjects of accepted requests."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from wardlake.functions.basics import is_blank, is_non_empty
from wardlake.operators import audit
from wardlake.operators.joins import Lookup, union_with_label
from wardlake.operators.quality import partition_profile
from wardlake.operators.requests import accepted_subjects, approved_by_update
from wardlake.parallel import run_concurrently
from wardlake.plans import curation, erasure, flows, sweep
from wardlake.queries.defaults import REQUESTS_AS_OF, SALT
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import DAY_COLUMNS, LONG, SUBJECT_COLUMN
from wardlake.sources.snapshot import read_table, stream_table
from wardlake.streaming.erasure import start_erasure, start_curation_with_erasure

_OUTCOME_COLUMNS = (
    "status",
    "partitions_affected",
    "lake_rows_deleted",
    "warehouse_rows_deleted",
)


def erase_requested_subjects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the erasure job on the change feed, and return the lake and warehouse deletion counts per request."""
    stores = Sandbox(spark, snapshot, "lake", "warehouse", "requests").stores
    outcomes = erasure.erase_from_feed(
        stores, read_table(spark, snapshot, "request_changes")
    )
    return outcomes.select("request_id", SUBJECT_COLUMN, *_OUTCOME_COLUMNS)


def audit_record_build(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the erasure job, and return the audit record for each erasure."""
    stores = Sandbox(spark, snapshot, "lake", "warehouse").stores
    outcomes = erasure.erase_from_feed(
        stores, read_table(spark, snapshot, "request_changes")
    )
    return audit.with_audit(outcomes).select(
        "request_id",
        SUBJECT_COLUMN,
        "partitions",
        col("warehouse_rows_deleted").alias("rows_deleted"),
        col("audit.steps.step").alias("step_names"),
        "audit_log",
    )


def erasure_retry_unfinished(
    spark: SparkSession, snapshot: str, *, now: datetime = REQUESTS_AS_OF
) -> DataFrame:
    """Retry the failed and stalled requests in the request table."""
    stores = Sandbox(spark, snapshot, "lake", "warehouse", "requests").stores
    return erasure.retry_unfinished(stores, now).select(
        "request_id", "previous_status", *_OUTCOME_COLUMNS
    )


def erase_missed_approvals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Process requests that were approved by an update, which does not trigger an erasure automatically."""
    stores = Sandbox(spark, snapshot, "lake", "warehouse").stores
    missed = approved_by_update(read_table(spark, snapshot, "request_changes")).filter(
        is_non_empty(SUBJECT_COLUMN)
    )
    return erasure.erase(stores, missed).select(
        "request_id", SUBJECT_COLUMN, *_OUTCOME_COLUMNS
    )


def concurrent_curate_erase(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Run curation and erasure concurrently on the same stores, and return the resulting counts by store and day."""
    stores = Sandbox(spark, snapshot, "raw", "lake", "warehouse").stores
    changes = read_table(spark, snapshot, "request_changes")
    run_concurrently(
        spark,
        lambda: curation.backfill(stores, date.min, date.max, salt),
        lambda: erasure.erase_from_feed(stores, changes),
    )
    store_dfs = {"lake": stores.lake.read(), "warehouse": stores.warehouse.read()}
    lookup = Lookup(
        accepted_subjects(changes).withColumn("requested", lit(True)), SUBJECT_COLUMN
    )
    remaining_df = lookup.join(
        union_with_label("store", store_dfs, "record_id", SUBJECT_COLUMN, *DAY_COLUMNS),
        "left",
    )
    aggs = {
        "n_record_ids": count_distinct("record_id"),
        "residual_rows": count("requested"),
    }
    return partition_profile(remaining_df, "store", **aggs).select(
        "store", *DAY_COLUMNS, "n_rows", "n_subjects", *aggs
    )


def stream_erasure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run streaming erasure, and return the remaining row and subject counts by store and day."""
    sandbox = Sandbox(spark, snapshot, "lake", "warehouse")
    changes = stream_table(spark, snapshot, "request_changes")
    start_erasure(
        changes, sandbox.stores, sandbox.path("checkpoint"), interval_seconds=None
    ).awaitTermination()
    remaining_df = union_with_label(
        "store",
        {
            "lake": sandbox.stores.lake.read(),
            "warehouse": sandbox.stores.warehouse.read(),
        },
        SUBJECT_COLUMN,
        *DAY_COLUMNS
    )
    return partition_profile(remaining_df, "store").select(
        "store", *DAY_COLUMNS, "n_rows", "n_subjects"
    )


def stream_suppress_erased(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Run streaming curation with erasure, and return the lake with erased subjects deleted and suppressed."""
    sandbox = Sandbox(spark, snapshot)
    stores = replace(
        sandbox.stores, lake=sandbox.stores.lake.with_columns(delivery_id=LONG)
    )
    event_stream, changes = (
        stream_table(spark, snapshot, name)
        for name in ("vital_events", "request_changes")
    )
    query = start_curation_with_erasure(
        event_stream,
        changes,
        stores,
        salt,
        sandbox.path("checkpoint"),
        interval_seconds=None,
    )
    query.awaitTermination()
    return stores.lake.read().select(
        "delivery_id", "record_id", SUBJECT_COLUMN, "heart_rate", *DAY_COLUMNS
    )


def land_curate_erase_verify(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Run the end-to-end pipeline from raw lines to verified erasure, and reconcile record counts per day."""
    sandbox = Sandbox(spark, snapshot)
    return flows.land_curate_erase(
        sandbox.stores,
        stream_table(spark, snapshot, "raw_lines"),
        read_table(spark, snapshot, "request_changes"),
        salt,
        sandbox.path("checkpoint"),
        sandbox.table_name("curated_health_records"),
    )


def _erase_and_read(
    spark: SparkSession, snapshot: str, store_name: str, salt: str | None = None
) -> DataFrame:
    store = getattr(Sandbox(spark, snapshot, store_name).stores, store_name)
    sweep.erase_from(
        store, accepted_subjects(read_table(spark, snapshot, "request_changes")), salt
    )
    return store.read()


def erase_curated_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rewrite the lake without the requested subjects, and return the remaining rows."""
    return _erase_and_read(spark, snapshot, "lake")


def erase_warehouse_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Delete the requested subjects from the warehouse, and return the remaining rows."""
    return _erase_and_read(spark, snapshot, "warehouse")


def erase_quarantine_rows(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Erase subjects from the quarantine by stored pseudonym or raw id, and return the remaining rows."""
    return _erase_and_read(spark, snapshot, "quarantine", salt)


def erase_raw_lines(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Erase subjects from the raw files by recomputing pseudonyms, and return the remaining non-blank lines."""
    return _erase_and_read(spark, snapshot, "raw", salt).filter(~is_blank("line"))
