"""Transformations on the erasure request table and its change feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from wardlake.functions.basics import first_matching_label, is_non_empty
from wardlake.functions.privacy import is_pseudonym, mask_pseudonym
from wardlake.functions.times import (
    parse_iso_timestamp,
    add_one_month,
    seconds_between,
    timestamp_literal,
    utc_month,
)
from wardlake.operators.joins import union_all
from wardlake.operators.running import with_position, with_running_totals
from wardlake.schemas import (
    EVENT_NAMES,
    REQUEST_SCHEMA,
    REQUEST_VERSION_SCHEMA,
    SUBJECT_COLUMN,
)

PENDING = "PENDING"
APPROVED = "APPROVED"
PROCESSING = "PROCESSING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
ALLOWED_TRANSITIONS = (
    (PENDING, APPROVED),
    (APPROVED, PROCESSING),
    (PROCESSING, COMPLETED),
    (PROCESSING, FAILED),
)
STALL_TIMEOUT_SECONDS = 900
DEADLINE_WARNING = timedelta(days=7)
UNREADABLE, UNRECOGNISED = FEED_FAULTS = ("UNREADABLE", "UNRECOGNISED")

_NUM_BUCKETS = 256


def new(attribute: str) -> Column:
    """Return a request attribute from the change record's new image."""
    return col(f"dynamodb.newimage.{attribute}.s")


def old(attribute: str) -> Column:
    """Return a request attribute from the change record's old image."""
    return col(f"dynamodb.oldimage.{attribute}.s")


def _is_event(event_name: str) -> Column:
    return col("eventname").eqNullSafe(event_name)


def is_status_change() -> Column:
    return _is_event("MODIFY") & ~old("status").eqNullSafe(new("status"))


def _intake_decision() -> Column:
    rejection_reason = first_matching_label(
        {
            "not_insert": ~_is_event("INSERT"),
            "not_approved": ~new("status").eqNullSafe(APPROVED),
            "missing_field": ~is_non_empty(new("request_id"))
            | ~is_non_empty(new(SUBJECT_COLUMN)),
        }
    )
    return rejection_reason.otherwise("accepted")


def _is_accepted() -> Column:
    """Return a predicate equivalent to an 'accepted' intake decision that can be pushed down to the file scan."""
    return (
        _is_event("INSERT")
        & (new("status") == APPROVED)
        & (new("request_id") != "")
        & (new(SUBJECT_COLUMN) != "")
    )


def _request_id() -> Column:
    return when(_is_event("REMOVE"), old("request_id")).otherwise(new("request_id"))


def _with_request_id(changes: DataFrame) -> DataFrame:
    return changes.withColumn("request_id", _request_id()).filter(
        is_non_empty("request_id")
    )


def _is_known_event() -> Column:
    return coalesce(col("eventname").isin(*EVENT_NAMES), lit(False))


def classify_records(records: DataFrame) -> DataFrame:
    """Classify and deduplicate feed records, keeping each one's first source file. ``verdict`` is null if accepted."""
    verdict_conditions = {
        UNREADABLE: ~col("is_readable"),
        UNRECOGNISED: ~_is_known_event(),
        "REJECTED": _intake_decision() == "missing_field",
        "SKIPPED": _intake_decision() != "accepted",
    }
    dedup_keys = (
        "sequence_number",
        col("eventname").alias("event_name"),
        _request_id().alias("request_id"),
        new(SUBJECT_COLUMN).alias(SUBJECT_COLUMN),
        first_matching_label(verdict_conditions).alias("verdict"),
    )
    # Records without a sequence number cannot be deduplicated across files.
    file_key = when(col("sequence_number").isNull(), col("file_name")).alias("own_file")
    return (
        records.groupBy(*dedup_keys, file_key)
        .agg(F.min("file_name").alias("file_name"))
        .drop("own_file")
    )


def intake_decisions(changes: DataFrame) -> DataFrame:
    """Report whether each change triggers an erasure and, if not, why. Subject pseudonyms are masked."""
    return changes.select(
        "sequence_number",
        _intake_decision().alias("decision"),
        new("request_id").alias("request_id"),
        mask_pseudonym(new(SUBJECT_COLUMN)).alias("masked_hash"),
        is_pseudonym(new(SUBJECT_COLUMN)).alias("hash_well_formed"),
        "changed_at",
    ).distinct()


def accepted_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that trigger an erasure: approved inserts with a request ID and a subject."""
    attributes = ("request_id", SUBJECT_COLUMN, "requested_at", "requester")
    return changes.filter(_is_accepted()).select(
        "sequence_number", *(new(name).alias(name) for name in attributes)
    )


def accepted_requests(changes: DataFrame, include_updates: bool = False) -> DataFrame:
    """Return the earliest accepted record per request and subject. Earlier requests have a lower ``precedence`` value.

    ``include_updates`` adds requests that were approved by an update after the initial insert.
    """
    if include_updates:
        return union_all(
            [
                accepted_requests(changes),
                approved_by_update(changes).filter(is_non_empty(SUBJECT_COLUMN)),
            ]
        )
    return (
        accepted_changes(changes)
        .groupBy("request_id", SUBJECT_COLUMN)
        .agg(
            F.min("sequence_number").alias("precedence"),
            *(
                min_by(name, struct("sequence_number")).alias(name)
                for name in ("requested_at", "requester")
            ),
        )
    )


def accepted_subjects(changes: DataFrame) -> DataFrame:
    return accepted_changes(changes).select(SUBJECT_COLUMN).distinct()


def completed(requests: DataFrame) -> DataFrame:
    return requests.filter(col("status") == COMPLETED)


def blocked_subjects(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Return subjects that must not be re-ingested because their erasure is completed or accepted."""
    return (
        completed(requests)
        .select(SUBJECT_COLUMN)
        .union(accepted_changes(changes).select(SUBJECT_COLUMN))
        .dropna()
        .distinct()
    )


def unfinished_requests(
    requests: DataFrame, as_of: datetime, timeout_seconds: int = STALL_TIMEOUT_SECONDS
) -> DataFrame:
    """Return failed or stalled requests in the erasure job's input schema."""
    idle_seconds = seconds_between(
        parse_iso_timestamp("updated_at"), timestamp_literal(as_of)
    )
    is_stalled = (col("status") == PROCESSING) & coalesce(
        idle_seconds > timeout_seconds, lit(True)
    )
    return requests.filter(
        is_non_empty(SUBJECT_COLUMN) & ((col("status") == FAILED) | is_stalled)
    ).select(
        "request_id",
        SUBJECT_COLUMN,
        col("request_id").alias("precedence"),
        "requested_at",
        "requester",
        col("status").alias("previous_status"),
    )


def with_filed_month(requests: DataFrame) -> DataFrame:
    """Add the ``filed_month`` partition column. Most changes affect recent requests, so old months are rarely rewritten."""
    return requests.withColumn(
        "filed_month",
        coalesce(utc_month(parse_iso_timestamp("requested_at")), lit("unknown")),
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Compact the feed to the latest image per request, with ``removed`` set if the latest change is a delete."""
    attributes = [
        new(name).alias(name) for name in REQUEST_SCHEMA.names if name != "request_id"
    ]
    latest_image = max_by(
        struct(*attributes, _is_event("REMOVE").alias("removed")),
        struct("sequence_number"),
    ).alias("last")
    valid_changes = _with_request_id(changes).filter(_is_known_event())
    return (
        valid_changes.groupBy("request_id")
        .agg(latest_image)
        .select("request_id", "last.*")
    )


def current_requests(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change feed's upserts and deletes to an exported snapshot of the request table."""
    latest_changes = net_changes(changes)
    return snapshot.join(latest_changes, "request_id", "left_anti").unionByName(
        latest_changes.filter("NOT removed").drop("removed")
    )


def deadlines(
    requests: DataFrame, as_of: datetime, warning_period: timedelta = DEADLINE_WARNING
) -> DataFrame:
    """Return open requests whose one-month deadline is 'overdue', 'near' (within ``warning_period``) or 'unknown'."""
    open_requests = requests.filter(~col("status").eqNullSafe(COMPLETED))
    open_requests = open_requests.select(
        "request_id",
        "status",
        parse_iso_timestamp("requested_at").alias("requested_at"),
    )
    seconds_left = seconds_between(timestamp_literal(as_of), "due_at")
    urgency = first_matching_label(
        {
            "unknown": seconds_left.isNull(),
            "overdue": seconds_left < 0,
            "near": seconds_left <= warning_period.total_seconds(),
        }
    )
    with_deadline = open_requests.withColumn("due_at", add_one_month("requested_at"))
    return with_deadline.withColumns(
        {"seconds_left": seconds_left, "urgency": urgency}
    ).filter("urgency IS NOT NULL")


def build_version_history(
    snapshot: DataFrame, snapshot_at: datetime, changes: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of requests, with versions ordered by sequence number.

    The snapshot provides the initial versions. Each change closes the current version and, unless it is a delete, opens
    a new one. To handle skewed requests, changes are numbered across range partitions and self-joined to their successors.
    """
    attributes = [
        new(name).alias(name) for name in REQUEST_SCHEMA.names if name != "request_id"
    ]
    feed_events = (
        _with_request_id(changes)
        .filter(_is_known_event())
        .withColumnRenamed("changed_at", "valid_from")
    )
    feed_events = feed_events.select(
        "request_id", "sequence_number", "eventname", "valid_from", *attributes
    ).distinct()
    events = union_all(
        [snapshot.withColumn("valid_from", timestamp_literal(snapshot_at)), feed_events]
    )
    counters = {"step": lit(1), "version_no": (~_is_event("REMOVE")).cast("int")}
    events = with_running_totals(
        events, ["request_id"], [asc_nulls_first("sequence_number")], counters
    )
    next_events = events.selectExpr(
        "request_id",
        "step - 1 AS step",
        "valid_from AS valid_to",
        "eventname AS ended_by",
    )
    return (
        events.filter(~_is_event("REMOVE"))
        .join(next_events, ["request_id", "step"], "left")
        .to(REQUEST_VERSION_SCHEMA)
    )


def requests_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest version of each request at ``as_of``, excluding requests deleted by then."""
    versions = history.filter(col("valid_from") <= timestamp_literal(as_of))
    is_removed = coalesce(
        (col("ended_by") == "REMOVE") & (col("valid_to") <= timestamp_literal(as_of)),
        lit(False),
    )
    latest_version = max_by(
        struct(*REQUEST_SCHEMA.names, is_removed.alias("removed")), "version_no"
    ).alias("last")
    return (
        versions.groupBy("request_id")
        .agg(latest_version)
        .filter("NOT last.removed")
        .select("last.*")
        .drop("removed")
    )


def request_states(changes: DataFrame) -> DataFrame:
    """Return each request's latest state, tolerating duplicate and late changes. Supports streaming in update mode."""
    flattened = _with_request_id(changes).select(
        "request_id",
        "sequence_number",
        "changed_at",
        when(~_is_event("REMOVE"), new("status")).alias("status"),
        _is_event("REMOVE").alias("removed"),
    )
    # Streaming deduplication has no map-side combine, so deduplicate on a salted key first to limit skew.
    return (
        flattened.withColumn("lane", spark_partition_id() % _NUM_BUCKETS)
        .dropDuplicates(["sequence_number", "lane"])
        .dropDuplicates(["sequence_number"])
        .groupBy("request_id")
        .agg(
            max_by("status", "sequence_number").alias("status"),
            max_by("removed", "sequence_number").alias("removed"),
            F.max("sequence_number").alias("last_sequence_number"),
            max_by("changed_at", "sequence_number").alias("last_changed_at"),
            F.min("changed_at").alias("first_changed_at"),
            count("*").alias("n_changes"),
        )
    )


def work_queues(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Return each request's age and its queue position within its status, ordered by request time."""
    queued = requests.select("request_id", "status", "requested_at").dropna(
        subset=["status", "requested_at"]
    )
    numbered = with_position(queued, ["status"], ["requested_at", "request_id"])
    return numbered.withColumn(
        "age_seconds",
        seconds_between(parse_iso_timestamp("requested_at"), timestamp_literal(as_of)),
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Return each status transition, whether the state machine allows it, and the time since the request last changed."""
    events = _with_request_id(changes).select(
        "sequence_number",
        "request_id",
        "changed_at",
        old("status").alias("from_status"),
        new("status").alias("to_status"),
        is_status_change().alias("is_transition"),
    )
    numbered = with_position(events.distinct(), ["request_id"], ["sequence_number"])
    previous_events = numbered.selectExpr(
        "request_id", "position + 1 AS position", "changed_at AS previous_at"
    )
    is_allowed = greatest(
        *(
            col("from_status").eqNullSafe(source) & col("to_status").eqNullSafe(target)
            for source, target in ALLOWED_TRANSITIONS
        )
    )
    return (
        numbered.filter("is_transition")
        .join(previous_events, ["request_id", "position"], "left")
        .select(
            "sequence_number",
            "request_id",
            "from_status",
            "to_status",
            is_allowed.alias("allowed"),
            seconds_between("previous_at", "changed_at").alias(
                "seconds_since_previous"
            ),
        )
    )


def approved_by_update(changes: DataFrame) -> DataFrame:
    """Return currently approved requests that never triggered an erasure, because only inserts trigger one."""
    last_change = struct(
        (_is_event("MODIFY") & (new("status") == APPROVED)).alias("approves"),
        new(SUBJECT_COLUMN).alias(SUBJECT_COLUMN),
        col("changed_at").alias("approved_at"),
        col("sequence_number").alias("precedence"),
        new("requested_at").alias("requested_at"),
        new("requester").alias("requester"),
    )
    return (
        _with_request_id(changes)
        .groupBy("request_id")
        .agg(
            max_by(last_change, "sequence_number").alias("last"),
            count_if(_is_accepted()).alias("n_accepted"),
        )
        .filter("last.approves AND n_accepted = 0")
        .select("request_id", "last.*")
        .drop("approves")
    )
