"""Queries that pseudonymise and validate events, and route them to the lake or quarantine."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from wardlake.functions.basics import is_blank
from wardlake.functions.times import date_of
from wardlake.operators import costs, curation, events
from wardlake.operators.joins import Lookup, union_all
from wardlake.operators.quality import partition_profile
from wardlake.operators.requests import blocked_subjects
from wardlake.plans import curation as job
from wardlake.plans.maintenance import clear_corrected
from wardlake.plans.run_log import curate_days
from wardlake.queries.defaults import NOW, SALT
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN
from wardlake.sources.snapshot import read_table, stream_table
from wardlake.streaming.curation import start_curation, start_deduplication


def curate_day(
    spark: SparkSession,
    snapshot: str,
    *,
    run_date: date = date(2025, 12, 27),
    salt: str = SALT,
    now: datetime = NOW
) -> DataFrame:
    """Run the daily job on one day of raw files, and return the resulting lake rows."""
    stores = Sandbox(spark, snapshot, "raw").stores
    job.curate_day(stores, run_date, salt, now)
    return stores.lake.read()


def curate_backfill(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Curate every raw partition, and return a run summary per day."""
    stores = Sandbox(spark, snapshot, "raw").stores
    return job.backfill(stores, date.min, date.max, salt)


def curation_run_log(
    spark: SparkSession,
    snapshot: str,
    *,
    salt: str = SALT,
    capacity: int = costs.DEFAULT_CAPACITY
) -> DataFrame:
    """Curate each raw partition in a separate run, and return the run log with each run's throughput and cost."""
    stores = Sandbox(spark, snapshot, "raw", "warehouse").stores
    days = stores.raw.partitions_of(stores.raw.read().filter(~is_blank("line")))
    runs = costs.run_costs(
        curate_days(stores, sorted(map(date_of, days)), salt, capacity)
    )
    return runs.select(
        "run_date", *runs.drop("run_date", "scenario_id", "error_message").columns
    )


def pseudonymize_events(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Replace the patient id of every event with its salted pseudonym."""
    pseudonymised = events.with_pseudonym(
        read_table(spark, snapshot, "vital_events"), salt
    )
    return pseudonymised.select("delivery_id", "record_id", SUBJECT_COLUMN)


def quarantine_events(
    spark: SparkSession, snapshot: str, *, salt: str = SALT, now: datetime = NOW
) -> DataFrame:
    """Quarantine events with a missing or out-of-range heart rate, and return the quarantined rows."""
    quarantine = Sandbox(spark, snapshot).stores.quarantine
    readings = events.delivered_readings(
        read_table(spark, snapshot, "vital_events"), salt
    )
    quarantine.overwrite(curation.quarantine_rows(readings, now))
    return quarantine.read()


def validation_by_source(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate validation results by day and source to identify the devices with the most quarantined records."""
    return curation.validation_by_source(read_table(spark, snapshot, "vital_events"))


def curate_without_erased(
    spark: SparkSession, snapshot: str, *, salt: str = SALT, now: datetime = NOW
) -> DataFrame:
    """Load the lake, excluding erased subjects so that late-arriving data cannot reintroduce them."""
    lake = Sandbox(spark, snapshot).stores.lake
    requests, changes = (
        read_table(spark, snapshot, name)
        for name in ("erasure_requests", "request_changes")
    )
    readings = events.delivered_readings(
        read_table(spark, snapshot, "vital_events"), salt
    )
    lake.overwrite(
        Lookup(blocked_subjects(requests, changes), SUBJECT_COLUMN).others(
            curation.lake_rows(readings, now)
        )
    )
    return lake.read()


def quarantine_resolution(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove quarantined records that have since been corrected, and return the state of each record."""
    quarantine = Sandbox(spark, snapshot, "quarantine").stores.quarantine
    return clear_corrected(quarantine, read_table(spark, snapshot, "vital_events"))


def stream_curate(spark: SparkSession, snapshot: str, *, salt: str = SALT) -> DataFrame:
    """Run streaming curation, and return lake and quarantine counts by day and outcome."""
    sandbox = Sandbox(spark, snapshot)
    event_stream = stream_table(spark, snapshot, "vital_events")
    start_curation(
        event_stream,
        sandbox.stores,
        salt,
        sandbox.path("checkpoint"),
        interval_seconds=None,
    ).awaitTermination()
    output_df = union_all(
        [sandbox.stores.lake.read(), sandbox.stores.quarantine.read()]
    )
    output_df = output_df.withColumn(
        "outcome", coalesce("quarantine_reason", lit("valid"))
    )
    return partition_profile(output_df, "outcome", min_hash=F.min(SUBJECT_COLUMN))


def stream_dedupe_events(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Deduplicate the event stream, keeping each record's first delivery so that record_id stays unique."""
    sandbox = Sandbox(spark, snapshot)
    event_stream = stream_table(spark, snapshot, "vital_events")
    start_deduplication(
        event_stream,
        sandbox.stores,
        salt,
        sandbox.path("checkpoint"),
        interval_seconds=None,
    ).awaitTermination()
    return sandbox.stores.first_deliveries.read().drop(*DAY_COLUMNS)
