"""Forecast curation and erasure runtimes from job history, and schedule long-running erasures."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wardlake.functions.times import SECONDS_PER_HOUR, as_utc
from wardlake.operators import audit, footprint
from wardlake.operators.costs import DAILY_RECORDS, DEFAULT_CAPACITY, successful_runs
from wardlake.operators.joins import salted_join
from wardlake.operators.requests import completed
from wardlake.operators.running import with_position
from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN
from wardlake.sources.scratch import materialize

HOURS_PER_DAY = 24

_END_OF_QUEUE = 2**63 - 1


def _least_squares(y: str, x: str) -> Column:
    """Return the intercept and slope of the linear regression of y on x, or null if x has under two distinct values."""
    coefficients = struct(
        regr_intercept(y, x).alias("intercept"), regr_slope(y, x).alias("slope")
    )
    return when(F.min(x) < F.max(x), coefficients)


def curation_runtime_model(
    job_runs: DataFrame, daily_records: int = DAILY_RECORDS
) -> DataFrame:
    """Estimate curation startup time, steady-state throughput and runtime for a day's records, per cluster size."""
    runs = successful_runs(job_runs).filter(
        col("execution_time").isNotNull() & (col("records") > 0)
    )
    fitted = runs.groupBy("capacity").agg(
        count("*").alias("n_runs"),
        _least_squares("execution_time", "records").alias("line"),
    )
    startup_seconds = col("line.intercept")
    seconds_per_record = col("line.slope")
    return fitted.select(
        "capacity",
        "n_runs",
        startup_seconds.alias("startup_seconds"),
        seconds_per_record.alias("seconds_per_record"),
        when(seconds_per_record > 0, 1 / seconds_per_record).alias(
            "records_per_second"
        ),
        (startup_seconds + seconds_per_record * daily_records).alias(
            "projected_seconds"
        ),
    )


def erasure_durations(
    history: DataFrame,
    requests: DataFrame,
    lake: DataFrame,
    target_seconds: float = audit.TARGET_SECONDS,
) -> DataFrame:
    """Predict each request's duration from its subject's partition count, using a regression on past audit logs."""
    training_df = audit.audited_requests(completed(history)).select(
        col("audit.duration_seconds").alias("seconds"),
        audit.step(audit.FIND_STEP)["partitions_found"].alias("partitions"),
    )
    coefficients = (
        training_df.dropna().agg(_least_squares("seconds", "partitions")).scalar()
    )
    return (
        footprint.with_partition_count(
            requests.select("request_id", SUBJECT_COLUMN), lake
        )
        .withColumn("line", coefficients)
        .withColumn(
            "predicted_seconds", expr("line.intercept + line.slope * n_partitions")
        )
        .withColumn("at_risk", col("predicted_seconds") > target_seconds)
        .drop("line")
    )


def quietest_hours(job_runs: DataFrame, n_hours: int = 4) -> list[int]:
    """Return the consecutive UTC hours of the day with the lowest capacity usage by curation runs."""
    start = unix_seconds("started_on")
    end = coalesce(start + col("execution_time"), unix_seconds("completed_on"))
    runs = job_runs.select(
        (start / SECONDS_PER_HOUR).alias("start"),
        (end / SECONDS_PER_HOUR).alias("end"),
        coalesce("allocated_capacity", lit(DEFAULT_CAPACITY)).alias("capacity"),
    ).filter("end > start")

    def cumulative_overlap(column: str) -> Column:
        days = floor(col(column) / HOURS_PER_DAY)
        return days + greatest(
            lit(0), least(lit(1), col(column) - days * HOURS_PER_DAY - col("hour"))
        )

    by_hour = runs.withColumn(
        "hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    ).groupBy("hour")
    capacity_hours = F.sum(
        col("capacity") * (cumulative_overlap("end") - cumulative_overlap("start"))
    )
    usage_by_hour = dict(by_hour.agg(F.round(capacity_hours, 3)).collect())
    windows = (
        [(first + offset) % HOURS_PER_DAY for offset in range(n_hours)]
        for first in range(HOURS_PER_DAY)
    )
    return min(
        windows, key=lambda hours: sum(usage_by_hour.get(hour, 0) for hour in hours)
    )


def upcoming_slots(
    hours: Sequence[int], now: datetime, days: int = 28
) -> list[datetime]:
    """Return upcoming slot start times for the given UTC hours. The four-week default fits a one-month deadline."""
    current_hour = as_utc(now).replace(minute=0, second=0, microsecond=0)
    start_times = (
        current_hour + timedelta(hours=offset)
        for offset in range(1, days * HOURS_PER_DAY + 1)
    )
    return [start for start in start_times if start.hour in hours]


@dataclass(frozen=True)
class RewriteSpeed:
    """Erasure runtime parameters: row throughput and the fixed overhead of swapping each partition."""

    rows_per_second: float = 8_500
    seconds_per_partition: float = 5.0

    @classmethod
    def measured(cls, job_runs: DataFrame) -> Self:
        """Estimate throughput from curation runs that loaded rows, falling back to the default if there are none."""
        runs = successful_runs(job_runs).filter("records > 0 AND execution_time > 0")
        (throughput,) = runs.agg(F.sum("records") / F.sum("execution_time")).first()
        return cls(throughput) if throughput else cls()


def schedule_background_batches(
    requests: DataFrame,
    lake: DataFrame,
    slots: Sequence[datetime],
    speed: RewriteSpeed,
    slot_seconds: float = SECONDS_PER_HOUR,
    target_seconds: float = audit.TARGET_SECONDS,
) -> DataFrame:
    """Assign requests estimated to exceed the target duration to batches, one batch per slot.

    Subjects are scheduled in order of their first request, and all requests for one subject share a batch. A batch
    rewrites each partition once, even if several subjects share it, and adds subjects while its runtime fits in a
    slot. ``overflow`` flags subjects whose runtime alone exceeds a slot, and subjects left unscheduled when no slots
    remain.
    """
    rewrite_seconds = (
        speed.seconds_per_partition + col("partition_rows") / speed.rows_per_second
    )
    partitions = footprint.with_partition_size(
        footprint.subject_partitions(lake, requests), lake
    )
    partitions = materialize(
        partitions.select(
            SUBJECT_COLUMN, *DAY_COLUMNS, rewrite_seconds.alias("seconds")
        )
    )
    costs = partitions.groupBy(SUBJECT_COLUMN).agg(
        count("*").alias("n_partitions"), F.sum("seconds").alias("estimated_seconds")
    )
    first_requests = requests.groupBy(SUBJECT_COLUMN).agg(
        F.min("precedence").alias("first_asked")
    )
    over_target = costs.filter(col("estimated_seconds") > target_seconds).join(
        first_requests, SUBJECT_COLUMN
    )
    queue = materialize(with_position(over_target, [], ["first_asked", SUBJECT_COLUMN]))

    rewrites = materialize(
        partitions.join(queue.select(SUBJECT_COLUMN, "position"), SUBJECT_COLUMN)
    )
    batches = [
        {
            "stop": stop,
            "batch_no": batch_no,
            "starts": int(as_utc(slot).timestamp()),
            "batch_seconds": seconds,
        }
        for batch_no, (slot, (stop, seconds)) in enumerate(
            zip(slots, _fill_slots(rewrites, slot_seconds), strict=False), 1
        )
    ]
    schema = (
        "array<struct<stop: long, batch_no: int, starts: long, batch_seconds: double>>"
    )
    candidates = F.filter(
        from_json(lit(json.dumps(batches)), schema),
        lambda batch: col("position") < batch["stop"],
    )
    scheduled = salted_join(
        requests.select("request_id", SUBJECT_COLUMN), queue, SUBJECT_COLUMN, "inner"
    )
    return scheduled.withColumn("batch", get(candidates, 0)).select(
        "request_id",
        SUBJECT_COLUMN,
        "n_partitions",
        "estimated_seconds",
        "batch.batch_no",
        timestamp_seconds("batch.starts").alias("scheduled_at"),
        "batch.batch_seconds",
        coalesce(col("batch.batch_seconds") > slot_seconds, lit(True)).alias(
            "overflow"
        ),
    )


def _fill_slots(
    rewrites: DataFrame, slot_seconds: float
) -> Iterator[tuple[int, float]]:
    """Yield each batch's end position in the queue (exclusive) and its runtime in seconds.

    A partition's cost is attributed to its first subject in the batch, so at most one row per day is collected.
    """
    start = 0
    while start < _END_OF_QUEUE:
        pending = rewrites.filter(col("position") >= start)
        first_positions = pending.groupBy(*DAY_COLUMNS, "seconds").agg(
            F.min("position").alias("at")
        )
        batch_seconds, start = 0.0, _END_OF_QUEUE
        for position, seconds in sorted(
            first_positions.groupBy("at").sum("seconds").collect()
        ):
            if batch_seconds and batch_seconds + seconds > slot_seconds:
                start = position
                break
            batch_seconds += seconds
        yield start, batch_seconds
