"""Sync the request table, rejected requests and request metrics with the change feed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.functions.times import utc_month
from wardlake.operators import metrics
from wardlake.operators.requests import (
    intake_decisions,
    net_changes,
    requests_as_of,
    build_version_history,
    with_filed_month,
)
from wardlake.plans import edits
from wardlake.sources.store import Store

log = logging.getLogger(__name__)


def reject_incomplete_requests(rejected: Store, changes: DataFrame) -> int:
    """Write approved requests that lack an id or a subject, with masked hashes, and return their count."""
    incomplete = intake_decisions(changes).filter(col("decision") == "missing_field")
    if count := incomplete.count():
        log.warning(
            "Skipping %d approved requests without an id or a subject; see %s",
            count,
            rejected.path,
        )
        rejected_df = incomplete.withColumn("changed_month", utc_month("changed_at"))
        edits.insert_missing(rejected, rejected_df, ["sequence_number"])
    return count


def apply_changes(table: Store, changes: DataFrame) -> None:
    """Merge a change feed into the request table, upserting or deleting each request based on its latest change."""
    edits.upsert(
        table, with_filed_month(net_changes(changes)), ["request_id"], deleted="removed"
    )


def write_history(
    history: Store, exported: DataFrame, exported_at: datetime, changes: DataFrame
) -> None:
    """Rebuild the version history from a request table export and the complete change feed since that export."""
    versions = build_version_history(exported, exported_at, changes).withColumn(
        "begun_month", utc_month("valid_from")
    )
    history.replace_partitions(history.partitions(), versions)


def restore(history: Store, as_of: datetime, target: Store) -> None:
    """Write a point-in-time snapshot of the request table to a new store."""
    if target.partitions():
        raise ValueError(
            f"{target.path} is in use; the restored table needs an empty location"
        )
    target.overwrite(with_filed_month(requests_as_of(history.read(), as_of)))


def emit_outcome_metrics(table: Store, changes: DataFrame, environment: str) -> None:
    """Idempotently append metric points for requests that reach a terminal status in the change feed."""
    points = metrics.points_from_changes(changes, environment).withColumn(
        "metric_month", utc_month("ts")
    )
    edits.insert_missing(table, points, ["environment", "sequence_number", "name"])
