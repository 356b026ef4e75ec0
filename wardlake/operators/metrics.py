"""Erasure service monitoring: metric data points, five-minute window statistics and alarms."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    stack,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wardlake.functions.basics import zero_if_null
from wardlake.functions.times import parse_iso_timestamp, utc_month, window_start
from wardlake.operators import audit
from wardlake.operators.joins import union_all
from wardlake.operators.requests import (
    COMPLETED,
    FAILED,
    completed,
    is_status_change,
    new,
)
from wardlake.operators.running import with_running_totals

WINDOW_SECONDS = 300


@dataclass(frozen=True)
class Alarm:
    """An alarm that fires when a metric's window statistic exceeds the threshold, or equals it if ``inclusive``."""

    name: str
    metric: str
    statistic: str
    threshold: float
    inclusive: bool

    def is_breached(self) -> Column:
        observed = col(self.statistic)
        breaches_threshold = (
            observed >= self.threshold if self.inclusive else observed > self.threshold
        )
        return (col("name") == self.metric) & breaches_threshold


ERRORS_ALARM = Alarm("errors", "Errors", "sum_value", 1, inclusive=True)
# Request failures are handled without raising a service error, so they need a separate alarm.
FAILURES_ALARM = Alarm(
    "erasure_failures", "ErasureFailures", "sum_value", 1, inclusive=True
)
DURATION_ALARM = Alarm(
    "duration", "Duration", "avg_value", audit.TARGET_SECONDS * 1000, inclusive=False
)
SERVICE_ALARMS = (ERRORS_ALARM, DURATION_ALARM)
ALL_ALARMS = (*SERVICE_ALARMS, FAILURES_ALARM)


def outcome_points(outcomes: DataFrame, environment: str) -> DataFrame:
    """Build metric points from finished requests with columns sequence_number, ts, status and audit_log."""
    is_completed = col("status") == COMPLETED
    n_rewritten = audit.step(audit.REWRITE_STEP)["partitions_rewritten"]

    def build_point(name: str, value: Column, unit: str = "Count") -> Column:
        return struct(
            lit(name).alias("name"),
            value.cast("double").alias("value"),
            lit(unit).alias("unit"),
        )

    points = array(
        build_point("ErasureFailures", when(col("status") == FAILED, 1)),
        build_point("ErasureRequestsProcessed", when(is_completed, 1)),
        build_point(
            "ErasureDuration",
            when(is_completed, col("audit.duration_seconds")),
            "Seconds",
        ),
        build_point(
            "PartitionsRewritten", when(is_completed & (n_rewritten > 0), n_rewritten)
        ),
    )
    return (
        audit.with_audit(outcomes)
        .select("sequence_number", "ts", inline(points))
        .filter(col("value").isNotNull())
        .select(
            "sequence_number",
            "name",
            "ts",
            "value",
            "unit",
            lit(environment).alias("environment"),
        )
    )


def points_from_changes(changes: DataFrame, environment: str) -> DataFrame:
    """Build metric points for every request status transition to COMPLETED or FAILED."""
    outcomes = changes.filter(
        is_status_change() & new("status").isin(COMPLETED, FAILED)
    ).select(
        "sequence_number",
        col("changed_at").alias("ts"),
        new("status").alias("status"),
        new("audit_log").alias("audit_log"),
    )
    # Deduplicate the narrow metric points rather than the changes to avoid shuffling audit logs.
    return outcome_points(outcomes, environment).distinct()


def _filter_finite(points: DataFrame) -> DataFrame:
    return points.filter(F.abs("value") < float("inf"))


def _window() -> Column:
    return window_start("ts", WINDOW_SECONDS).alias("window_start")


def window_statistics(points: DataFrame) -> DataFrame:
    """Compute count, sum, mean and max per environment, metric and window. Supports streaming in update mode."""
    return (
        _filter_finite(points)
        .groupBy("environment", "name", _window())
        .agg(
            count("*").alias("n_points"),
            F.sum("value").alias("sum_value"),
            avg("value").alias("avg_value"),
            F.max("value").alias("max_value"),
        )
    )


def service_metrics(points: DataFrame) -> DataFrame:
    """Aggregate invocations, errors and durations per environment and window. Supports streaming in update mode."""
    metric_names = ("Invocations", "Errors", "Duration")
    invocations, errors, duration = (
        when(col("name") == name, col("value")) for name in metric_names
    )
    return (
        _filter_finite(points.filter(col("name").isin(*metric_names)))
        .groupBy("environment", _window())
        .agg(
            zero_if_null(F.sum(invocations)).alias("invocations"),
            zero_if_null(F.sum(errors)).alias("errors"),
            zero_if_null(avg(duration)).alias("avg_duration_ms"),
            zero_if_null(F.max(duration)).alias("max_duration_ms"),
        )
    )


def load_during_requests(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Sum invocations and errors for each completed request over the windows from submission to completion.

    Each total is the difference between two running totals, which avoids a range join of requests and windows. Sums
    are exact for integer values. Totals are null if a request's timestamps are missing, malformed or out of order.
    """
    requested_at = parse_iso_timestamp("requested_at")
    completed_at = parse_iso_timestamp("completed_at")
    first_window, last_window = (
        unix_seconds(window_start(ts, WINDOW_SECONDS))
        for ts in (requested_at, completed_at)
    )
    sign = when(requested_at <= completed_at, 1)
    bounds = stack(
        lit(2), first_window, -sign, last_window + WINDOW_SECONDS, sign
    ).alias("at", "sign")
    bounds_df = completed(requests).select("request_id", bounds)

    metrics = ("invocations", "errors")
    windows = service_metrics(points).select(
        unix_seconds("window_start").alias("at"), *metrics
    )
    order = ["at", asc_nulls_last("request_id")]
    timeline = with_running_totals(
        union_all([bounds_df, windows]),
        [],
        order,
        {f"{name}_before": name for name in metrics},
    )
    request_totals = (
        F.sum(col("sign") * col(f"{name}_before")).alias(name) for name in metrics
    )
    return (
        timeline.filter(col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(*request_totals)
    )


def find_breaches(
    statistics: DataFrame, alarms: Sequence[Alarm] = ALL_ALARMS
) -> DataFrame:
    """Return the windows that breach each alarm's threshold. Windows with no data are treated as not breaching."""

    def evaluate_alarm(alarm: Alarm) -> Column:
        breach = struct(
            lit(alarm.name).alias("alarm"), col(alarm.statistic).alias("observed")
        )
        return when(alarm.is_breached(), breach)

    monitored = statistics.filter(col("name").isin([alarm.metric for alarm in alarms]))
    breaches = monitored.select(
        "*", inline(array_compact(array(*map(evaluate_alarm, alarms))))
    )
    return breaches.select(
        "environment", "alarm", "window_start", "observed", "n_points"
    )


def alarm_episodes(breaches: DataFrame) -> DataFrame:
    """Merge consecutive breaching windows into episodes, from when an alarm fired to when it cleared."""
    # Each alarm has at most one row per five minutes regardless of point count, so window partitions stay small.
    row_number = F.row_number().over(
        Window.partitionBy("environment", "alarm").orderBy("window_start")
    )
    start_seconds = unix_seconds("window_start")
    return (
        breaches.withColumn(
            "episode", start_seconds - row_number.cast("long") * WINDOW_SECONDS
        )
        .groupBy("environment", "alarm", "episode")
        .agg(
            F.min("window_start").alias("fired_at"),
            timestamp_seconds(F.max(start_seconds) + WINDOW_SECONDS).alias(
                "cleared_at"
            ),
            count("*").alias("n_windows"),
            F.max("observed").alias("peak"),
        )
        .drop("episode")
    )


def duration_percentiles(
    points: DataFrame, target_seconds: float = audit.TARGET_SECONDS
) -> DataFrame:
    """Compute approximate p50, p95 and p99 erasure durations per environment and month, within 0.1% rank error."""
    return (
        _filter_finite(points.filter(col("name") == "ErasureDuration"))
        .groupBy("environment", utc_month("ts").alias("metric_month"))
        .agg(
            count("*").alias("n_points"),
            count_if(col("value") > target_seconds).alias("n_over_target"),
            percentile_approx("value", [0.5, 0.95, 0.99], accuracy=10_000).alias(
                "percentiles"
            ),
        )
        .withColumns(
            {
                name: col("percentiles")[index]
                for index, name in enumerate(("p50", "p95", "p99"))
            }
        )
        .drop("percentiles")
    )
