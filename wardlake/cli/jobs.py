"""CLI subcommands that run jobs against a deployment's stores."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from wardlake import schemas
from wardlake.cli.options import (
    BUCKETS,
    CHANGES,
    CHECKPOINT,
    DATE,
    ENVIRONMENT,
    EVENTS,
    FORMAT,
    INTO,
    KEEP_DAYS,
    LAKE_TABLE,
    LINES,
    NEW_SALT,
    POINTS,
    SALT,
    STREAMING,
    Option,
)
from wardlake.functions.times import utc_now
from wardlake.operators import costs, load_tests, quality
from wardlake.operators.curation import lake_rows
from wardlake.operators.events import delivered_readings, line_patient_id
from wardlake.operators.requests import COMPLETED, FAILED, FEED_FAULTS, deadlines
from wardlake.plans import (
    curation,
    erasure,
    flows,
    indexing,
    maintenance,
    requests,
    run_log,
    sweep,
    warehouse,
)
from wardlake.plans.change_feed import erase_from_documents
from wardlake.sources import buckets, catalog, documents
from wardlake.sources.change_feed import read_changes
from wardlake.sources.layout import BUCKETABLE_STORES, Stores
from wardlake.sources.scratch import ScratchDir
from wardlake.sources.snapshot import stream_reader
from wardlake.streaming import views
from wardlake.streaming.curation import start_curation, start_deduplication
from wardlake.streaming.erasure import (
    start_erasure,
    start_erasure_from_documents,
    start_curation_with_erasure,
)
from wardlake.streaming.landing import FLUSH_SECONDS, start_landing
from wardlake.streaming.runner import DEFAULT_INTERVAL_SECONDS

Run = Callable[[Stores, Namespace], DataFrame | None]

_FEED_SCHEMAS = {
    "lines": schemas.DELIVERED_LINE_SCHEMA,
    "events": schemas.DELIVERED_EVENT_SCHEMA,
    "changes": schemas.REQUEST_CHANGE_SCHEMA,
    "points": schemas.METRIC_POINT_SCHEMA,
}


@dataclass(frozen=True)
class Job:
    """A CLI subcommand. It fails if any result row matches the SQL condition ``fails_if``.

    If ``certifies`` is set, the lake must exist; otherwise a mistyped root would let the job pass incorrectly.
    If ``exclusive`` is set, the job holds the write lock for its entire run. Other writers acquire it themselves.
    """

    run: Run
    options: tuple[Option, ...]
    fails_if: str | None = None
    certifies: bool = False
    exclusive: bool = False


JOBS: dict[str, Job] = {}


def job(name: str, *options: Option, **job_kwargs: str | bool) -> Callable[[Run], Run]:
    def register(func: Run) -> Run:
        JOBS[name] = Job(func, options, **job_kwargs)
        return func

    return register


def _read_feed(
    stores: Stores, given: Namespace, name: str, stream: bool = False
) -> DataFrame:
    reader = stream_reader(stores.spark) if stream else stores.spark.read
    if (name, given.format) == ("changes", "json"):
        return read_changes(reader, given.changes)
    return (
        reader.format(given.format)
        .schema(_FEED_SCHEMAS[name])
        .option("mode", "FAILFAST")
        .load(getattr(given, name))
    )


def _get_trigger_interval(
    given: Namespace, seconds: int = DEFAULT_INTERVAL_SECONDS
) -> int | None:
    return None if given.once else seconds


def _get_run_date(given: Namespace) -> date:
    return given.date or utc_now().date()


@job("divide", BUCKETS, exclusive=True)
def _init_bucketed_stores(stores: Stores, given: Namespace) -> None:
    """Bucket a new lake, archive and warehouse by subject, so that an erasure rewrites only the affected buckets."""
    for name in BUCKETABLE_STORES:
        buckets.divide(getattr(stores, name), given.buckets)


@job("copy-divided", BUCKETS, INTO, exclusive=True)
def _copy_to_bucketed_stores(stores: Stores, given: Namespace) -> None:
    """Copy an existing lake, archive and warehouse to a new directory, bucketed by subject."""
    for name in BUCKETABLE_STORES:
        maintenance.copy_divided(
            getattr(stores, name), f"{given.into.rstrip('/')}/{name}", given.buckets
        )


@job("land", LINES, *STREAMING)
def _land(stores: Stores, given: Namespace) -> None:
    """Write delivered lines to the landing zone, partitioned by arrival date."""
    lines_df = _read_feed(stores, given, "lines", stream=True)
    start_landing(
        lines_df, stores, given.checkpoint, _get_trigger_interval(given, FLUSH_SECONDS)
    ).awaitTermination()


@job(
    "curate",
    DATE,
    SALT,
    Option(
        "--capacity",
        "processing units to log for the run",
        type=int,
        default=costs.DEFAULT_CAPACITY,
    ),
    fails_if=f"job_run_state != '{costs.RUN_SUCCEEDED}'",
)
def _curate(stores: Stores, given: Namespace) -> DataFrame:
    """Curate a day of raw data into the lake, warehouse and quarantine, excluding erased subjects, and log the run."""
    return costs.run_costs(
        run_log.curate_days(stores, [_get_run_date(given)], given.salt, given.capacity)
    )


@job(
    "backfill",
    Option("--first", "first day", type=date.fromisoformat, default=date.min),
    Option("--last", "last day", type=date.fromisoformat, default=date.max),
    SALT,
)
def _backfill(stores: Stores, given: Namespace) -> DataFrame:
    """Curate all new or changed raw partitions in a date range."""
    return curation.backfill(stores, given.first, given.last, given.salt)


@job("curate-stream", EVENTS, SALT, *STREAMING)
def _curate_stream(stores: Stores, given: Namespace) -> None:
    """Curate a stream of decoded events into the lake and quarantine, excluding erased subjects."""
    events_df = _read_feed(stores, given, "events", stream=True)
    start_curation(
        events_df, stores, given.salt, given.checkpoint, _get_trigger_interval(given)
    ).awaitTermination()


@job("curate-and-erase-stream", EVENTS, CHANGES, SALT, *STREAMING)
def _curate_and_erase_stream(stores: Stores, given: Namespace) -> None:
    """Run curation and erasure in one stream, for when both must write to the same lake concurrently."""
    events_df, changes_df = (
        _read_feed(stores, given, name, stream=True) for name in ("events", "changes")
    )
    start_curation_with_erasure(
        events_df,
        changes_df,
        stores,
        given.salt,
        given.checkpoint,
        _get_trigger_interval(given),
    ).awaitTermination()


@job("dedupe-stream", EVENTS, SALT, *STREAMING)
def _dedupe_stream(stores: Stores, given: Namespace) -> None:
    """Maintain a deduplicated table with the earliest delivery of each record."""
    events_df = _read_feed(stores, given, "events", stream=True)
    start_deduplication(
        events_df, stores, given.salt, given.checkpoint, _get_trigger_interval(given)
    ).awaitTermination()


@job("upsert", EVENTS, FORMAT, SALT, exclusive=True)
def _upsert(stores: Stores, given: Namespace) -> None:
    """Upsert new and corrected events into the warehouse by record id, excluding erased subjects."""
    readings_df = delivered_readings(_read_feed(stores, given, "events"), given.salt)
    now = utc_now()
    with ScratchDir(stores.spark) as scratch:
        filtered_df = erasure.exclude_erased_subjects(
            stores, lake_rows(readings_df, now), scratch
        )
        warehouse.merge_readings(stores.warehouse, filtered_df, now)


@job(
    "cluster",
    Option(
        "--table", "catalog name of the copy", default="patient_data.vitals_by_subject"
    ),
    exclusive=True,
)
def _cluster(stores: Stores, given: Namespace) -> None:
    """Publish a copy of the warehouse clustered by subject and sorted by time."""
    stores.warehouse.recover()
    warehouse.cluster_by_subject(
        stores.warehouse.read(), stores.subject_slices, given.table
    )


@job("reload", exclusive=True)
def _load_missing_partitions(stores: Stores, _given: Namespace) -> None:
    """Load the lake's date partitions that are missing from the warehouse."""
    stores.lake.recover()
    warehouse.reload_missing_days(stores, stores.lake.read(), utc_now())


@job(
    "catalog",
    LAKE_TABLE,
    Option(
        "--warehouse-table",
        "catalog name of the warehouse",
        default="patient_data.patient_vitals",
    ),
)
def _register_tables(stores: Stores, given: Namespace) -> None:
    """Register or refresh the catalog tables for the lake and warehouse."""
    catalog.crawl(stores.spark, stores.lake.path, given.lake_table)
    catalog.register(stores.warehouse, given.warehouse_table)


@job("merge-requests", CHANGES, FORMAT, exclusive=True)
def _merge_requests(stores: Stores, given: Namespace) -> None:
    """Apply new change records to the request table. Run this before erasure, which sets statuses itself."""
    requests.apply_changes(stores.requests, _read_feed(stores, given, "changes"))


@job("deadlines", fails_if="urgency = 'overdue'")
def _check_deadlines(stores: Stores, _given: Namespace) -> DataFrame:
    """List open requests that are near or past their one-month deadline, and fail if any are overdue."""
    return deadlines(stores.requests.read(), utc_now())


@job(
    "history",
    Option("--export", "folder with an export of the request table as Parquet"),
    Option("--exported-at", "ISO time of that export", type=datetime.fromisoformat),
    CHANGES,
    FORMAT,
    exclusive=True,
)
def _build_request_history(stores: Stores, given: Namespace) -> None:
    """Write the version history of every request from a table export and all subsequent change records."""
    export_df = stores.spark.read.schema(schemas.REQUEST_SCHEMA).parquet(given.export)
    requests.write_history(
        stores.request_history,
        export_df,
        given.exported_at,
        _read_feed(stores, given, "changes"),
    )


@job(
    "restore-requests",
    Option("--as-of", "ISO time to go back to", type=datetime.fromisoformat),
    INTO,
)
def _restore_requests(stores: Stores, given: Namespace) -> None:
    """Restore a point-in-time copy of the request table to a new directory."""
    requests.restore(
        stores.request_history, given.as_of, stores.requests.moved_to(given.into)
    )


@job(
    "erase",
    CHANGES,
    FORMAT,
    ENVIRONMENT,
    Option(
        "--include-updates",
        "also take requests that were approved by an update",
        action="store_true",
    ),
    fails_if=f"status != '{COMPLETED}'",
    certifies=True,
)
def _erase(stores: Stores, given: Namespace) -> DataFrame:
    """Erase the subjects of approved requests from the lake and warehouse."""
    changes_df = _read_feed(stores, given, "changes")
    return erasure.erase_from_feed(
        stores, changes_df, given.environment, given.include_updates
    )


@job(
    "erase-documents",
    CHANGES,
    ENVIRONMENT,
    fails_if=f"outcome IN {(FAILED, *FEED_FAULTS)}",
    certifies=True,
)
def _erase_documents(stores: Stores, given: Namespace) -> DataFrame:
    """Run erasures from JSON change documents and report each record's outcome. Bad input fails the job at the end."""
    return erase_from_documents(stores, given.changes, given.environment)


@job(
    "erase-table",
    CHANGES,
    FORMAT,
    ENVIRONMENT,
    LAKE_TABLE,
    fails_if=f"status != '{COMPLETED}'",
)
def _erase_table(stores: Stores, given: Namespace) -> DataFrame:
    """Erase subjects from the warehouse and from a lake identified by its catalog name, such as DATABASE.TABLE."""
    changes_df = _read_feed(stores, given, "changes")
    return erasure.erase_from_feed(
        stores, changes_df, given.environment, lake_table=given.lake_table
    )


@job("erase-stream", CHANGES, ENVIRONMENT, *STREAMING, fails_if="true", certifies=True)
def _erase_stream(stores: Stores, given: Namespace) -> DataFrame:
    """Erase subjects as their requests arrive, and list all rejected input when the stream stops."""
    stream_args = (
        stores,
        given.checkpoint,
        _get_trigger_interval(given),
        given.environment,
    )
    if given.format == "json":
        start_erasure_from_documents(given.changes, *stream_args).awaitTermination()
    else:
        start_erasure(
            _read_feed(stores, given, "changes", stream=True), *stream_args
        ).awaitTermination()
    return stores.feed_errors.read()


@job("retry", ENVIRONMENT, fails_if=f"status != '{COMPLETED}'", certifies=True)
def _retry_requests(stores: Stores, given: Namespace) -> DataFrame:
    """Retry failed and stalled erasure requests."""
    return erasure.retry_unfinished(stores, utc_now(), given.environment)


@job("sweep", SALT, certifies=True, exclusive=True)
def _purge_erased_subjects(stores: Stores, given: Namespace) -> DataFrame:
    """Purge all erased subjects from quarantine, rejects, raw files and copies of the lake and warehouse."""
    return sweep.sweep(stores, erasure.erased_subjects(stores), given.salt)


@job("verify", SALT, fails_if="NOT clean", certifies=True, exclusive=True)
def _verify_erasure(stores: Stores, given: Namespace) -> DataFrame:
    """Verify that each store contains no erased subjects and no staged data from an interrupted job."""
    return sweep.verify(stores, erasure.erased_subjects(stores), given.salt)


@job("watch-requests", CHANGES, INTO, *STREAMING)
def _watch_requests(stores: Stores, given: Namespace) -> None:
    """Maintain a materialized view of each request's current state."""
    changes_df = _read_feed(stores, given, "changes", stream=True)
    view = views.open_request_view(stores.spark, given.into)
    views.start_request_view(
        changes_df, view, given.checkpoint, _get_trigger_interval(given)
    ).awaitTermination()


@job("watch-metrics", POINTS, INTO, *STREAMING)
def _watch_metrics(stores: Stores, given: Namespace) -> None:
    """Maintain a materialized view of erasure service metrics in five-minute windows."""
    points_df = _read_feed(stores, given, "points", stream=True)
    view = views.open_service_windows_view(stores.spark, given.into)
    views.start_service_windows(
        points_df, view, given.checkpoint, _get_trigger_interval(given)
    ).awaitTermination()


@job("watch-alarms", POINTS, INTO, *STREAMING)
def _watch_alarms(stores: Stores, given: Namespace) -> None:
    """Maintain a materialized view of when each alarm fired and cleared."""
    points_df = _read_feed(stores, given, "points", stream=True)
    history = views.AlarmHistory(stores.spark, given.into)
    history.start(
        points_df, given.checkpoint, _get_trigger_interval(given)
    ).awaitTermination()


@job("check", fails_if="NOT passed", certifies=True)
def _check_data_quality(stores: Stores, _given: Namespace) -> DataFrame:
    """Run the data-quality and privacy rules over the whole warehouse and lake."""
    return quality.rule_violations(
        {"warehouse": stores.warehouse.read(), "lake": stores.lake.read()}
    )


@job("check-columns", fails_if="NOT passed")
def _check_columns(stores: Stores, _given: Namespace) -> DataFrame:
    """Check that the warehouse and lake exist, have the required columns and contain no raw id column."""
    discovered_stores = {
        name: catalog.discover_store(stores.spark, getattr(stores, name).path)
        for name in ("warehouse", "lake")
    }
    return quality.check_column_contract(
        stores.spark,
        {name: store and store.read() for name, store in discovered_stores.items()},
    )


@job(
    "flow",
    LINES,
    CHANGES,
    FORMAT,
    SALT,
    CHECKPOINT,
    LAKE_TABLE,
    fails_if="residual_rows > 0",
)
def _run_pipeline(stores: Stores, given: Namespace) -> DataFrame:
    """Run the end-to-end pipeline: land, curate, catalog, erase and verify."""
    lines_df = _read_feed(stores, given, "lines", stream=True)
    changes_df = _read_feed(stores, given, "changes")
    return flows.land_curate_erase(
        stores, lines_df, changes_df, given.salt, given.checkpoint, given.lake_table
    )


@job("retain", DATE, KEEP_DAYS, fails_if="true")
def _apply_retention(stores: Stores, given: Namespace) -> DataFrame:
    """Expire and archive old partitions in one logged run, list their directories, and fail until those are deleted."""
    return maintenance.run_retention(stores, _get_run_date(given), given.keep_days)


@job("expire", DATE, KEEP_DAYS, fails_if="true", exclusive=True)
def _expire_quarantine(stores: Stores, given: Namespace) -> DataFrame:
    """Expire quarantine partitions past retention, list their directories, and fail until those are deleted."""
    maintenance.expire(stores.quarantine, _get_run_date(given), given.keep_days)
    return maintenance.retired_folders(stores.quarantine)


@job("archive", DATE, KEEP_DAYS, fails_if="true", exclusive=True)
def _archive(stores: Stores, given: Namespace) -> DataFrame:
    """Archive and retire old lake partitions, list their lake directories, and fail until those are deleted."""
    maintenance.move_to_archive(
        stores.lake, stores.archive, _get_run_date(given), given.keep_days
    )
    return maintenance.retired_folders(stores.lake)


@job("dedupe", exclusive=True)
def _dedupe(stores: Stores, _given: Namespace) -> None:
    """Remove duplicate readings that reruns appended to the lake."""
    maintenance.deduplicate_lake(stores.lake)


@job(
    "compact",
    Option("--name", "the store to compact", choices=Stores.names(), default="lake"),
    exclusive=True,
)
def _compact(stores: Stores, given: Namespace) -> DataFrame:
    """Compact a store's small files into files of about 128 MB."""
    return maintenance.compact(getattr(stores, given.name))


@job("rotate", SALT, NEW_SALT, INTO)
def _rotate_salt(stores: Stores, given: Namespace) -> DataFrame:
    """Write a copy of the lake pseudonymised with a new salt, using patient ids from raw files and quarantine."""
    raw_ids_df = stores.raw.read().select(line_patient_id().alias("patient_id"))
    known_ids_df = quality.known_patient_ids(raw_ids_df, stores.quarantine.read())
    lake = stores.lake.with_stored_columns()
    rotated_store = maintenance.rotate_pseudonyms(
        lake.read(), lake.moved_to(given.into), known_ids_df, given.salt, given.new_salt
    )
    return rotated_store.read().groupBy("rotated").count()


@job("index")
def _update_subject_index(stores: Stores, _given: Namespace) -> None:
    """Index the subjects in new and changed lake partitions, so that erasures avoid a full scan."""
    indexing.refresh(stores)


@job(
    "load-test",
    DATE,
    SALT,
    Option("--scenarios", "letters of the standard scenarios to run", default="ABCDE"),
    Option("--manifests", "folder of manifest documents to run instead", default=None),
    fails_if="residual_rows > 0 OR n_completed < n_requests",
)
def _run_load_test(stores: Stores, given: Namespace) -> DataFrame:
    """Generate, curate and erase data for load-test scenarios. Use a dedicated test root."""
    if given.manifests:
        manifests_df = documents.read_documents(
            stores.spark, given.manifests, schemas.MANIFEST_SCHEMA
        )
    else:
        selected_scenarios = [
            scenario
            for scenario in load_tests.STANDARD_SCENARIOS
            if scenario.scenario_id in given.scenarios
        ]
        manifests_df = load_tests.build_manifests(
            stores.spark, selected_scenarios, _get_run_date(given), given.salt
        )
    return flows.run_load_test(stores, manifests_df, given.salt)


@job(
    "load-test-summary",
    Option("--results", "folder of result documents"),
    fails_if="NOT meets_sla",
)
def _summarize_load_test(stores: Stores, given: Namespace) -> DataFrame:
    """Report per scenario whether the erasures in a directory of result documents met the two-minute SLA."""
    results_df = documents.read_documents(
        stores.spark, given.results, schemas.RESULT_DOCUMENT_SCHEMA
    )
    return load_tests.sla_summary(results_df)
