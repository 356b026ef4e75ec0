"""Metrics and alarms for the erasure service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.operators import metrics
from wardlake.plans.erasure import DEFAULT_ENVIRONMENT
from wardlake.plans.requests import emit_outcome_metrics
from wardlake.queries.rehearsal import Sandbox
from wardlake.sources.snapshot import read_table, stream_table
from wardlake.streaming import views


def erasure_metric_emit(
    spark: SparkSession, snapshot: str, *, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Append metric points for completed and failed requests to the metrics table, and return the table."""
    table = Sandbox(spark, snapshot).stores.metrics
    emit_outcome_metrics(
        table, read_table(spark, snapshot, "request_changes"), environment
    )
    return table.read().select(
        "sequence_number", "name", "ts", "value", "unit", "environment"
    )


def metric_windows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate metric points over five-minute tumbling windows."""
    return metrics.window_statistics(read_table(spark, snapshot, "metric_points"))


def metric_alarms(spark: SparkSession, snapshot: str) -> DataFrame:
    """List the five-minute windows that breached a failure or duration alarm threshold."""
    return metrics.find_breaches(
        metrics.window_statistics(read_table(spark, snapshot, "metric_points"))
    )


def erasure_service_load(
    spark: SparkSession, snapshot: str, *, environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Count service invocations and errors in one environment while each completed request was open."""
    points = read_table(spark, snapshot, "metric_points").filter(
        col("environment") == environment
    )
    service_load = metrics.load_during_requests(
        read_table(spark, snapshot, "erasure_requests"), points
    )
    return service_load.withColumn("environment", lit(environment))


def approx_duration_percentiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the median and tail percentiles of erasure duration per environment and month."""
    return metrics.duration_percentiles(read_table(spark, snapshot, "metric_points"))


def stream_metric_windows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Maintain five-minute streaming aggregates of invocations, errors and durations, with no cutoff for late data."""
    sandbox = Sandbox(spark, snapshot)
    view = views.open_service_windows_view(spark, sandbox.path("view"))
    points = stream_table(spark, snapshot, "metric_points")
    views.start_service_windows(
        points, view, sandbox.path("checkpoint"), interval_seconds=None
    ).awaitTermination()
    return view.read()


def stream_alarm_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Process the metric stream to track when each alarm fired and cleared."""
    sandbox = Sandbox(spark, snapshot)
    history = views.AlarmHistory(spark, sandbox.path("alarms"))
    points = stream_table(spark, snapshot, "metric_points")
    history.start(
        points, sandbox.path("checkpoint"), interval_seconds=None
    ).awaitTermination()
    return history.read()
