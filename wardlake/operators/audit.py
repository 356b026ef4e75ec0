"""Build, parse and validate erasure audit logs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    inline,
    lit,
    nullifzero,
    posexplode,
    struct,
    to_json,
    when,
)

from wardlake.functions.basics import (
    first_matching_label,
    length_or_zero,
    is_non_empty,
    zero_if_null,
)
from wardlake.functions.strict_json import with_json_object
from wardlake.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    seconds_between,
    utc_month,
)
from wardlake.operators.requests import completed
from wardlake.schemas import AUDIT_LOG_SCHEMA, AUDIT_STEP_SCHEMA

# Step names and rewrite statuses as they appear in stored logs.
FIND_STEP = "find_partitions"
REWRITE_STEP = "rewrite_partitions"
DELETE_STEP = "redshift_delete"
REWRITE_SUCCEEDED = "success"
REWRITE_FAILED = "failed"

TARGET_SECONDS = 120
# Maximum number of partitions holding a subject's data for each span bucket.
SPAN_LIMITS = {"day": 1, "week": 7, "month": 30}


def build_step(name: str, completed_at: datetime, **fields: Column) -> Column:
    """Build the struct for one audit log step. Fields that are not provided are null."""
    values = fields | {
        "step": lit(name),
        "completed_at": lit(format_iso_timestamp(completed_at)),
    }
    return struct(
        *(
            values.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in AUDIT_STEP_SCHEMA
        )
    )


def build_log(
    steps: list[Column],
    started_at: datetime,
    ended_at: datetime,
    succeeded: Column,
    pending_stores: list[str],
) -> Column:
    """Build a request's JSON audit log. Null steps are omitted, as are the completion time and duration on failure.

    ``pending_stores`` lists the stores that may still contain the subject's data until they are swept.
    """
    duration = round((ended_at - started_at).total_seconds(), 2)
    log = struct(
        "request_id",
        lit(format_iso_timestamp(started_at)).alias("started_at"),
        array_compact(array(lit(None).cast(AUDIT_STEP_SCHEMA), *steps)).alias("steps"),
        when(succeeded, format_iso_timestamp(ended_at)).alias("completed_at"),
        when(succeeded, duration).alias("duration_seconds"),
        lit(pending_stores or None).cast("array<string>").alias("pending_stores"),
    )
    return to_json(log, {"ignoreNullFields": "true"})


def with_audit(requests: DataFrame) -> DataFrame:
    """Add an ``audit`` column with the parsed audit_log, or null if the log is missing or malformed."""
    return with_json_object(requests, "audit", "audit_log", AUDIT_LOG_SCHEMA)


def audited_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a parseable audit log, adding it as the ``audit`` column."""
    return with_audit(requests.filter(col("audit_log").isNotNull())).filter(
        col("audit").isNotNull()
    )


def step(name: str) -> Column:
    """Return the first step in ``audit`` with the given name, or null."""
    return get(F.filter("audit.steps", lambda entry: entry["step"] == name), 0)


def listed_partition_count() -> Column:
    """Return the number of partitions listed in the find step of ``audit``."""
    return length_or_zero(step(FIND_STEP)["partitions"])


def step_timings(requests: DataFrame) -> DataFrame:
    """Return one row per logged step, with its partition or row count and the seconds since the previous step."""
    boundaries = concat(array("audit.started_at"), col("audit.steps.completed_at"))
    steps = (
        audited_requests(requests)
        .select("request_id", "audit.steps", boundaries.alias("boundaries"))
        .select("request_id", "boundaries", posexplode("steps").alias("index", "entry"))
        .withColumn("completed_at", parse_iso_timestamp("entry.completed_at"))
    )
    counts = (
        nullifzero(f"entry.{name}")
        for name in ("partitions_found", "partitions_rewritten", "rows_deleted")
    )
    return steps.select(
        "request_id",
        (col("index") + 1).alias("step_no"),
        coalesce("entry.step", lit("unknown")).alias("step"),
        coalesce(*counts, lit(0)).alias("detail"),
        "completed_at",
        seconds_between(
            parse_iso_timestamp(get("boundaries", "index")), "completed_at"
        ).alias("step_seconds"),
    )


def partition_churn(requests: DataFrame) -> DataFrame:
    """Count erasure rewrites, failures, and files deleted and created per lake partition."""
    rewrites = (
        audited_requests(requests)
        .select("request_id", inline("audit.steps"))
        .filter(col("step") == REWRITE_STEP)
        .withColumn("rewritten_at", parse_iso_timestamp("completed_at"))
        .select("request_id", "rewritten_at", inline("details"))
        .filter(col("partition").isNotNull())
    )
    return rewrites.groupBy(col("partition").alias("partition_path")).agg(
        count("*").alias("n_rewrites"),
        count_distinct("request_id").alias("n_requests"),
        count_if(col("status") == REWRITE_FAILED).alias("n_failed"),
        F.sum(zero_if_null("original_files_deleted")).alias("files_deleted"),
        F.sum(zero_if_null("new_files_created")).alias("files_created"),
        F.max("rewritten_at").alias("last_rewritten_at"),
    )


def check_audit_trails(requests: DataFrame) -> DataFrame:
    """Validate each completed request's audit trail and report the first failed check, or 'ok'."""
    find_step = step(FIND_STEP)
    rewrite_step = step(REWRITE_STEP)
    n_partitions = zero_if_null(find_step["partitions_found"])
    finding = first_matching_label(
        {
            "missing_log": ~is_non_empty("audit_log"),
            "unreadable_log": col("audit").isNull(),
            "no_find_step": find_step.isNull(),
            "count_mismatch": n_partitions != listed_partition_count(),
            "no_rewrite_step": (n_partitions > 0) & rewrite_step.isNull(),
            "failed_partition": exists(
                rewrite_step["details"],
                lambda detail: ~detail["status"].eqNullSafe(REWRITE_SUCCEEDED),
            ),
            "no_delete_step": step(DELETE_STEP).isNull(),
            "no_duration": col("audit.duration_seconds").isNull(),
        }
    )
    return with_audit(completed(requests)).select(
        "request_id", finding.otherwise("ok").alias("finding")
    )


def sla_compliance(
    requests: DataFrame, target_seconds: float = TARGET_SECONDS
) -> DataFrame:
    """Compute the erasure SLA pass rate by completion month and partition span bucket."""
    n_partitions = zero_if_null(step(FIND_STEP)["partitions_found"])
    durations = audited_requests(completed(requests)).select(
        utc_month(parse_iso_timestamp("completed_at")).alias("completed_month"),
        first_matching_label(
            {span: n_partitions <= limit for span, limit in SPAN_LIMITS.items()}
        )
        .otherwise("longer")
        .alias("span"),
        col("audit.duration_seconds").alias("seconds"),
    )
    n_requests = count("*")
    n_passing = count_if(col("seconds") <= target_seconds)
    return (
        durations.filter(col("seconds").isNotNull())
        .groupBy("completed_month", "span")
        .agg(
            n_requests.alias("n_requests"),
            n_passing.alias("n_passing"),
            (n_passing / n_requests).alias("pass_rate"),
            avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
