"""Ingestion queries: landing, parsing and profiling raw input lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import curation, events
from wardlake.plans.curation import count_landed_lines
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import DAY_COLUMNS
from wardlake.sources.scratch import materialize
from wardlake.sources.snapshot import read_table, stream_table
from wardlake.streaming.landing import start_landing


def stream_landing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the raw stream to files partitioned by arrival day, and return line and byte totals for each zone."""
    sandbox = Sandbox(spark, snapshot)
    lines = stream_table(spark, snapshot, "raw_lines")
    start_landing(
        lines, sandbox.stores, sandbox.path("checkpoint"), interval_seconds=None
    ).awaitTermination()
    return events.landed_volume(
        raw=sandbox.stores.raw.read(), errors=sandbox.stores.errors.read()
    )


def raw_flatten(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse well-formed lines and flatten them into twelve typed columns."""
    lines = read_table(spark, snapshot, "raw_lines").drop("arrived_at")
    return events.flatten(events.decoded_events(events.parse_lines(lines)))


def dead_letter_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write malformed lines to the dead-letter store with their error type, so that none is silently dropped."""
    parsed = events.parse_lines(
        events.with_arrival_day(read_table(spark, snapshot, "raw_lines"))
    )
    malformed = materialize(
        events.malformed_lines(parsed).select(
            "delivery_id", *DAY_COLUMNS, "error_type", "line"
        )
    )
    Sandbox(spark, snapshot).stores.errors.overwrite(malformed)
    return malformed


def raw_line_count(
    spark: SparkSession,
    snapshot: str,
    *,
    start_date: date = date(2025, 12, 1),
    end_date: date = date(2026, 1, 7)
) -> DataFrame:
    """Count landed lines per day in a date range, including days with no data."""
    return count_landed_lines(
        Sandbox(spark, snapshot, "raw").stores.raw, start_date, end_date
    )


def raw_field_census(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the fields and JSON types in the raw lines to detect schema drift before curation drops data."""
    return events.profile_fields(read_table(spark, snapshot, "raw_lines"))


def late_arrival_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the lag between each reading's event date and its arrival-day partition."""
    return curation.lateness_profile(read_table(spark, snapshot, "vital_events"))
