"""Erasure job: delete the subjects of a batch of requests from the lake and warehouse in a single pass.

Copies in the archive, retired lake partitions, subject slices and first deliveries are deleted too. The sweep job
handles the remaining stores, and each audit log lists those that exist as pending.

Each request's scan results are journaled before any row is deleted, and its outcome after everything else is
recorded. A restarted run can therefore finish the erasure and still report the rows originally found.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType

from wardlake.functions.basics import length_or_zero, zero_if_null
from wardlake.functions.privacy import describe_error
from wardlake.functions.times import (
    format_iso_timestamp,
    partition_path,
    timestamp_literal,
    utc_month,
    utc_now,
)
from wardlake.operators import audit, metrics
from wardlake.operators.joins import Lookup, salted_join, union_all
from wardlake.operators.requests import (
    COMPLETED,
    FAILED,
    PROCESSING,
    accepted_requests,
    completed,
    unfinished_requests,
    with_filed_month,
)
from wardlake.parallel import run_concurrently
from wardlake.plans import edits, indexing, sweep
from wardlake.plans.requests import reject_incomplete_requests
from wardlake.schemas import (
    DAY_COLUMNS,
    DAY_COUNT_SCHEMA,
    DAY_PARTITION_SCHEMA,
    REQUEST_SCHEMA,
    REWRITE_DETAIL_SCHEMA,
    SUBJECT_COLUMN,
    TEXT,
)
from wardlake.sources import catalog
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir, materialize
from wardlake.sources.store import Partition, Store, SwapError, as_given

log = logging.getLogger(__name__)

DEFAULT_ENVIRONMENT = "live"
_REQUEST_KEY = ["request_id", SUBJECT_COLUMN]


def erase_from_feed(
    stores: Stores,
    changes: DataFrame,
    environment: str = DEFAULT_ENVIRONMENT,
    include_updates: bool = False,
    lake_table: str | None = None,
) -> DataFrame:
    """Erase the subjects of all accepted requests in a change feed. Incomplete requests are logged and rejected.

    By default, only requests inserted as approved are accepted. ``include_updates`` also accepts those approved later.
    """
    with stores.writing():
        _, outcomes_df = run_concurrently(
            stores.spark,
            lambda: reject_incomplete_requests(stores.rejected_requests, changes),
            lambda: erase(
                stores,
                accepted_requests(changes, include_updates),
                environment,
                lake_table=lake_table,
            ),
        )
    return outcomes_df


def erase_and_reindex(
    stores: Stores, changes: DataFrame, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Erase using the subject index, refresh the index, and return each partition's index state before the erasure."""
    with stores.writing():
        index_states_df = indexing.entry_states(stores)
        erase_from_feed(stores, changes, environment)
        indexing.refresh(stores)
    return index_states_df


def retry_unfinished(
    stores: Stores, as_of: datetime, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Retry failed and stalled requests from the request table and return their outcomes with ``previous_status``."""
    with stores.writing():
        stores.requests.recover()
        unfinished_df = materialize(unfinished_requests(stores.requests.read(), as_of))
        outcomes_df = erase(stores, unfinished_df, environment, reopen=True)
    return outcomes_df.join(
        unfinished_df.select("request_id", "previous_status"), "request_id"
    )


def erase(
    stores: Stores,
    requests: DataFrame,
    environment: str = DEFAULT_ENVIRONMENT,
    reopen: bool = False,
    lake_table: str | None = None,
) -> DataFrame:
    """Erase subjects, record the status, audit log and metrics, and return each request's outcome.

    ``requests`` has one row per request_id and patient_id_hash, with precedence, requested_at and requester.
    If a subject has several open requests, deleted rows are attributed to the one with the lowest precedence value.
    A completed request is recorded again only if its subject's rows have reappeared or ``reopen`` is set.
    A failed partition rewrite fails only the requests whose subjects are in that partition.

    If ``lake_table`` is given (e.g. 'database.table'), the lake is resolved through the catalog. An unknown table
    fails the requests.
    """

    def open_lake() -> Store:
        return (
            catalog.open_lake(stores.spark, lake_table) if lake_table else stores.lake
        )

    with stores.writing(), ScratchDir(stores.spark) as scratch:
        stores.journal.recover()
        batch = scratch.table(_with_previous_attempt(requests, stores.journal, reopen))
        subjects = Lookup(
            batch.select(SUBJECT_COLUMN).distinct(), SUBJECT_COLUMN, scratch
        )
        if subjects.n_keys:
            log.info("Erasing %d subjects", subjects.n_keys)
            finished_df = scratch.table(
                _execute_erasure(stores, open_lake, batch, subjects, scratch)
            )
            _set_status(stores.requests, finished_df)
            run_concurrently(
                stores.spark,
                lambda: _add_to_journal(stores.journal, finished_df),
                lambda: _emit_metrics(stores.metrics, finished_df, environment),
            )
    return outcomes(stores.journal, requests)


def outcomes(journal: Store, requests: DataFrame | None = None) -> DataFrame:
    """Return the latest outcome of ``requests`` (all journaled ones by default). Counts are null unless completed."""
    is_completed = col("status") == COMPLETED
    return _latest_entries(journal, requests, "error_message", "audit_log").select(
        *_REQUEST_KEY,
        "status",
        when(is_completed, length_or_zero("partitions")).alias("partitions_affected"),
        when(is_completed, col("lake_rows")).alias("lake_rows_deleted"),
        when(is_completed, col("warehouse_rows")).alias("warehouse_rows_deleted"),
        transform("partitions", lambda partition: partition_path(partition)).alias(
            "partitions"
        ),
        "error_message",
        "audit_log",
    )


def erased_subjects(stores: Stores) -> DataFrame:
    """Return all subjects whose erasure has started or is recorded as completed. Curation must exclude them."""
    source_dfs = (
        stores.journal.read(),
        stores.blocked.read(),
        completed(stores.requests.read()),
    )
    return union_all(df.select(SUBJECT_COLUMN) for df in source_dfs).dropna().distinct()


def load_blocklist(
    stores: Stores, scratch: ScratchDir, extra_subjects_df: DataFrame | None = None
) -> Lookup | None:
    """Return a lookup of erased and extra subjects, or None if neither source exists. Requires the ``writing`` lock."""
    source_stores = [
        store
        for store in (stores.journal, stores.blocked, stores.requests)
        if store.exists()
    ]
    if not source_stores and extra_subjects_df is None:
        return None
    for store in source_stores:
        store.recover()
    erased_df = erased_subjects(stores)
    return Lookup(
        (
            erased_df
            if extra_subjects_df is None
            else erased_df.union(extra_subjects_df.select(SUBJECT_COLUMN)).distinct()
        ),
        SUBJECT_COLUMN,
        scratch,
    )


def exclude_erased_subjects(
    stores: Stores, rows: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Filter out rows that belong to erased subjects."""
    blocklist = load_blocklist(stores, scratch)
    return blocklist.others(rows) if blocklist else rows


def count_erased_since(
    journal: Store, days: DataFrame, cutoff_column: str
) -> DataFrame:
    """Return the ``n_rows`` that erasures found in the lake after each day's cutoff. ``days`` must be distinct."""
    findings_df = journal.read().select(
        SUBJECT_COLUMN, "recorded_at", inline("lake_rows_by_day")
    )
    # Safe to broadcast: there is only one row per calendar day.
    recent_df = findings_df.join(
        broadcast(days.select(*DAY_COLUMNS, cutoff_column)), list(DAY_COLUMNS)
    ).filter(col("recorded_at") > col(cutoff_column))
    # Every attempt journals the rows it finds for a subject, so the first attempt has the full count.
    subject_counts_df = recent_df.groupBy(*DAY_COLUMNS, SUBJECT_COLUMN).agg(
        F.max("n_rows").alias("n_rows")
    )
    return subject_counts_df.groupBy(*DAY_COLUMNS).agg(F.sum("n_rows").alias("n_rows"))


def _latest_entries(
    journal: Store, requests: DataFrame | None, *extra_columns: str
) -> DataFrame:
    entries_df = journal.read()
    if requests is not None:
        entries_df = entries_df.join(
            requests.select(*_REQUEST_KEY), _REQUEST_KEY, "left_semi"
        )
    entry = struct(
        "status", "partitions", "lake_rows", "warehouse_rows", *extra_columns
    )
    latest_df = entries_df.groupBy(*_REQUEST_KEY).agg(
        max_by(entry, "recorded_at").alias("latest")
    )
    return latest_df.select(*_REQUEST_KEY, "latest.*")


def _with_previous_attempt(
    requests: DataFrame, journal: Store, reopen: bool
) -> DataFrame:
    """Add a ``settled`` flag (completed and not reopened) and carry over scan results for unsettled requests."""
    is_settled = col("status").eqNullSafe(COMPLETED) & lit(not reopen)
    no_partitions = array().cast(ArrayType(DAY_PARTITION_SCHEMA))
    submitted_df = requests.select(
        *_REQUEST_KEY, "precedence", "requested_at", "requester"
    )
    return submitted_df.join(
        _latest_entries(journal, requests), _REQUEST_KEY, "left"
    ).select(
        *submitted_df.columns,
        is_settled.alias("settled"),
        coalesce(when(~is_settled, col("partitions")), no_partitions).alias(
            "partitions"
        ),
        *(
            zero_if_null(when(~is_settled, col(name))).alias(name)
            for name in ("lake_rows", "warehouse_rows")
        ),
        lit(None).cast(ArrayType(DAY_COUNT_SCHEMA)).alias("lake_rows_by_day"),
        lit(PROCESSING).alias("status"),
        *(
            lit(None).cast("string").alias(name)
            for name in ("error_message", "audit_log")
        ),
    )


def _execute_erasure(
    stores: Stores,
    open_lake: Callable[[], Store],
    batch: DataFrame,
    subjects: Lookup,
    scratch: ScratchDir,
) -> DataFrame:
    """Run the find, rewrite and delete steps. Return the requests to record, each with status, error and audit log."""
    started_at = utc_now()
    open_requests_df = batch.filter("NOT settled")
    pending_stores = [
        name for name in sweep.SWEPT_STORES if getattr(stores, name).exists()
    ]
    try:
        targets = _target_stores(stores, open_lake())
        _, work = run_concurrently(
            stores.spark,
            lambda: _set_status(stores.requests, open_requests_df),
            lambda: scratch.table(_with_findings(stores, targets, batch, subjects)),
        )
    except Exception as error:
        # No request can be certified as complete unless every store was fully scanned.
        log.error("The search for the subjects failed: %s", describe_error(error))
        return _with_outcome(
            open_requests_df, lit(describe_error(error)), [], started_at, pending_stores
        )
    scan_ended_at = utc_now()

    _add_to_journal(stores.journal, work)
    removals = (
        partial(_remove_subjects, store, work, name, subjects)
        for name, store in targets.items()
    )
    removals = dict(
        zip(targets, run_concurrently(stores.spark, *removals), strict=True)
    )

    lake_removal = removals["lake"]
    partitions = col("partitions")
    n_partitions = size("partitions")
    find_step = audit.build_step(
        audit.FIND_STEP,
        scan_ended_at,
        partitions_found=n_partitions,
        partitions=partitions,
    )
    rewrite_step = audit.build_step(
        audit.REWRITE_STEP,
        lake_removal.ended_at,
        partitions_rewritten=n_partitions,
        details=lake_removal.details("partitions"),
    )
    removals_ended_at = max(removal.ended_at for removal in removals.values())
    delete_step = audit.build_step(
        audit.DELETE_STEP, removals_ended_at, rows_deleted=col("warehouse_rows")
    )
    steps = [
        find_step,
        when(n_partitions > 0, rewrite_step),
        when(isnull("warehouse_error"), delete_step),
    ]
    for name, removal in removals.items():
        work = removal.with_error(work, name)
    return _with_outcome(
        work,
        coalesce(*(f"{name}_error" for name in removals)),
        steps,
        started_at,
        pending_stores,
    )


def _target_stores(stores: Stores, lake: Store) -> dict[str, Store]:
    """Return the lake, the warehouse and every copy store with at least one partition."""
    copy_stores = {
        name: getattr(stores, name).with_retired() for name in sweep.COPY_STORES
    }
    for store in (lake, stores.warehouse, *copy_stores.values()):
        store.recover()
    non_empty_copies = {
        name: store for name, store in copy_stores.items() if store.partitions()
    }
    return {
        "lake": lake.with_retired(),
        "warehouse": stores.warehouse.with_retired(),
        **non_empty_copies,
    }


def _with_findings(
    stores: Stores, targets: Mapping[str, Store], batch: DataFrame, subjects: Lookup
) -> DataFrame:
    """Scan the target stores and attribute each subject's row counts and partitions to one of its requests."""

    def locate_subjects(name: str, store: Store) -> DataFrame:
        is_indexed = store == stores.lake.with_retired()
        partitions = (
            indexing.partitions_to_search(stores, subjects.table)
            if is_indexed
            else None
        )
        candidates_df = store.physical().read(
            store.parts_for(subjects.table, partitions)
        )
        location = struct(*store.partition_by, col("count").alias("n_rows"))
        return subjects.count_matching(candidates_df, *store.partition_by).select(
            SUBJECT_COLUMN, location.alias(f"in_{name}")
        )

    def sum_row_counts(name: str) -> Column:
        return aggregate(
            f"in_{name}.n_rows", lit(0).cast("long"), lambda acc, n_rows: acc + n_rows
        )

    location_columns = [f"in_{name}" for name in targets]
    priorities_df = batch.select(
        SUBJECT_COLUMN, struct("settled", "precedence", "request_id").alias("claim")
    )
    subject_findings_df = (
        union_all(
            [
                priorities_df,
                *(locate_subjects(name, store) for name, store in targets.items()),
            ]
        )
        .groupBy(SUBJECT_COLUMN)
        .agg(
            F.min("claim")["request_id"].alias("credited"),
            *(sort_array(collect_list(name)).alias(name) for name in location_columns),
        )
    )
    has_attributed_rows = (col("request_id") == col("credited")) & (
        greatest(*map(size, location_columns)) > 0
    )
    attributed_df = salted_join(batch, subject_findings_df, SUBJECT_COLUMN).filter(
        has_attributed_rows | ~col("settled")
    )
    attributed_df = attributed_df.withColumns(
        {name: when(has_attributed_rows, col(name)) for name in location_columns}
    )
    # A previous attempt may already have deleted some rows, so merge in its scan results.
    lake_days = transform("in_lake", lambda location: location.dropFields("n_rows"))
    return attributed_df.withColumns(
        {
            "partitions": coalesce(
                sort_array(array_union("partitions", lake_days)), "partitions"
            ),
            "lake_rows": greatest("lake_rows", sum_row_counts("lake")),
            "lake_rows_by_day": col("in_lake"),
            "warehouse_rows": greatest("warehouse_rows", sum_row_counts("warehouse")),
        }
    )


@dataclass(frozen=True)
class _RemovalResult:
    """Rewrite results for one store, keyed by partition path."""

    partition_by: tuple[str, ...]
    by_partition: Mapping[str, dict]
    ended_at: datetime

    def details(self, partitions: str) -> Column:
        details_by_path = from_json(
            lit(json.dumps(self.by_partition)), MapType(TEXT, REWRITE_DETAIL_SCHEMA)
        )
        prior_success_detail = from_json(
            lit(json.dumps({"status": audit.REWRITE_SUCCEEDED})), REWRITE_DETAIL_SCHEMA
        )
        paths = transform(
            partitions, lambda partition: partition_path(partition, self.partition_by)
        )
        return transform(
            paths,
            lambda path: coalesce(
                details_by_path[path], prior_success_detail
            ).withField("partition", path),
        )

    def with_error(self, work: DataFrame, store: str) -> DataFrame:
        """Add the store's error to every request whose subject is in a partition that could not be rewritten."""
        location_column = f"in_{store}"
        error_column = f"{store}_error"
        if not any("error" in detail for detail in self.by_partition.values()):
            return work.withColumn(error_column, lit(None).cast("string"))
        first_error = concat(
            lit(f"{store} "),
            get(array_compact(self.details(location_column)["error"]), 0),
        )
        return salted_join(
            work,
            work.filter(isnotnull(location_column)).select(
                SUBJECT_COLUMN, first_error.alias(error_column)
            ),
            SUBJECT_COLUMN,
        )


def _remove_subjects(
    store: Store, work: DataFrame, name: str, subjects: Lookup
) -> _RemovalResult:
    partitions = sorted(store.partitions_of(work.select(inline(f"in_{name}"))), key=str)
    details = _rewrite_partitions(
        store, partitions, subjects, count_files=name == "lake"
    )
    return _RemovalResult(
        store.partition_by,
        {_path(store, partition): detail for partition, detail in details.items()},
        utc_now(),
    )


def _rewrite_partitions(
    store: Store, partitions: list[Partition], subjects: Lookup, count_files: bool
) -> dict[Partition, dict]:
    """Rewrite all partitions in one job. If some cannot be read, halve them until the faulty ones stand alone."""
    try:
        store.recover()
        swaps = edits.rewrite_without(
            store, partitions, subjects, count_files=count_files
        )
    except Exception as error:
        if len(partitions) > 1 and not isinstance(error, SwapError):
            left = partitions[: len(partitions) // 2]
            right = partitions[len(partitions) // 2 :]
            return _rewrite_partitions(
                store, left, subjects, count_files
            ) | _rewrite_partitions(store, right, subjects, count_files)
        reason = describe_error(error)
        log.error(
            "Could not rewrite %d partitions of %s: %s",
            len(partitions),
            store.path,
            reason,
        )
        return {
            partition: {
                "status": audit.REWRITE_FAILED,
                "error": f"{_path(store, partition)}: {reason}",
            }
            for partition in partitions
        }
    details = {
        partition: {"status": audit.REWRITE_SUCCEEDED} for partition in partitions
    }
    for partition, swap in swaps.items():
        details[partition] |= {
            "original_files_deleted": swap.deleted,
            "new_files_created": swap.created,
        }
    return details


def _path(store: Store, partition: Partition) -> str:
    return "/".join(
        f"{name}={value or ''}"
        for name, value in zip(store.partition_by, partition, strict=True)
    )


def _with_outcome(
    work: DataFrame,
    error: Column,
    steps: list[Column],
    started_at: datetime,
    pending_stores: list[str],
) -> DataFrame:
    succeeded = col("error_message").isNull()
    return work.withColumn("error_message", error).withColumns(
        {
            "status": when(succeeded, COMPLETED).otherwise(FAILED),
            "audit_log": audit.build_log(
                steps, started_at, utc_now(), succeeded, pending_stores
            ),
        }
    )


def _set_status(table: Store, requests: DataFrame) -> None:
    now = lit(format_iso_timestamp(utc_now()))
    updates_df = requests.withColumns(
        {"updated_at": now, "completed_at": when(col("status") == COMPLETED, now)}
    )
    # If a request_id was reused for another subject, keep the latest submission. The journal retains both.
    # Wrap precedence in a struct so that max_by does not skip nulls.
    latest_df = updates_df.groupBy("request_id").agg(
        max_by(struct(*REQUEST_SCHEMA.names), struct("precedence")).alias("latest")
    )
    edits.upsert(table, with_filed_month(latest_df.select("latest.*")), ["request_id"])


def _add_to_journal(journal: Store, requests: DataFrame) -> None:
    now = timestamp_literal(utc_now())
    journal.append(
        requests.withColumns({"recorded_at": now, "recorded_month": utc_month(now)}),
        as_given,
    )


def _emit_metrics(table: Store, finished_df: DataFrame, environment: str) -> None:
    """Append outcome metrics. Errors are only logged, because monitoring must never fail an erasure."""
    try:
        timestamped_df = finished_df.withColumns(
            {
                "ts": timestamp_literal(utc_now()),
                "sequence_number": lit(None).cast("long"),
            }
        )
        table.append(
            metrics.outcome_points(timestamped_df, environment).withColumn(
                "metric_month", utc_month("ts")
            ),
            as_given,
        )
    except Exception as error:
        log.warning("Could not emit erasure metrics: %s", describe_error(error))
