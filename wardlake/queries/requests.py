"""Queries on the erasure request table and its change feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import footprint, requests
from wardlake.plans.requests import (
    apply_changes,
    reject_incomplete_requests,
    write_history,
)
from wardlake.queries.defaults import NOW, REQUESTS_AS_OF
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import REQUEST_SCHEMA, REQUEST_VERSION_SCHEMA, SUBJECT_COLUMN
from wardlake.sources.snapshot import read_table, stream_table
from wardlake.streaming import views


def request_intake(spark: SparkSession, snapshot: str) -> DataFrame:
    """Determine whether each change triggers an erasure, and write incomplete requests to the rejected store."""
    changes = read_table(spark, snapshot, "request_changes")
    reject_incomplete_requests(
        Sandbox(spark, snapshot).stores.rejected_requests, changes
    )
    return requests.intake_decisions(changes).drop("changed_at")


def request_table_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply the change feed to the request table, and return the latest state of every request."""
    table = Sandbox(spark, snapshot, "requests").stores.requests
    apply_changes(table, read_table(spark, snapshot, "request_changes"))
    return table.read().select(*REQUEST_SCHEMA.names)


def requests_by_status(
    spark: SparkSession, snapshot: str, *, now: datetime = REQUESTS_AS_OF
) -> DataFrame:
    """List the privacy team's work queues: requests by status in submission order, with their age."""
    return requests.work_queues(read_table(spark, snapshot, "erasure_requests"), now)


def request_deadlines(
    spark: SparkSession,
    snapshot: str,
    *,
    now: datetime = NOW,
    warning: timedelta = requests.DEADLINE_WARNING
) -> DataFrame:
    """List open requests that are near or past the one-month legal deadline, or whose deadline is unknown."""
    exported, changes = (
        read_table(spark, snapshot, name)
        for name in ("erasure_requests", "request_changes")
    )
    return requests.deadlines(
        requests.current_requests(exported, changes), now, warning
    )


def request_history(
    spark: SparkSession, snapshot: str, *, exported_at: datetime = REQUESTS_AS_OF
) -> DataFrame:
    """Write and return the SCD Type 2 request history: every version of each request with its validity period."""
    history = Sandbox(spark, snapshot).stores.request_history
    exported, changes = (
        read_table(spark, snapshot, name)
        for name in ("erasure_requests", "request_changes")
    )
    write_history(history, exported, exported_at, changes)
    return history.read().select(*REQUEST_VERSION_SCHEMA.names)


def request_transitions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate each status transition against the state machine, and measure the wait time before it."""
    return requests.status_transitions(read_table(spark, snapshot, "request_changes"))


def missed_approvals(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find requests that never started because they were approved by an update, and count the rows left to erase."""
    missed_requests = requests.approved_by_update(
        read_table(spark, snapshot, "request_changes")
    )
    return footprint.with_rows_held(
        missed_requests.select("request_id", SUBJECT_COLUMN, "approved_at"),
        lake_rows=read_table(spark, snapshot, "curated_vitals"),
        warehouse_rows=read_table(spark, snapshot, "patient_vitals"),
    )


def stream_request_state(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain a view of each request's current state from the change feed, handling duplicate and late changes."""
    sandbox = Sandbox(spark, snapshot)
    view = views.open_request_view(spark, sandbox.path("view"))
    changes = stream_table(spark, snapshot, "request_changes")
    views.start_request_view(
        changes, view, sandbox.path("checkpoint"), interval_seconds=None
    ).awaitTermination()
    return view.read()
