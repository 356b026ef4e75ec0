"""Curation job: load raw JSON lines from the landing zone into the lake, warehouse and quarantine."""

import logging
from collections.abc import Collection, Iterable
from datetime import date, datetime
from itertools import accumulate, groupby, product

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_or, col, expr, when

from wardlake.functions import vitals
from wardlake.functions.privacy import describe_error, require_strong_salt
from wardlake.functions.times import (
    date_of,
    list_date_partitions,
    date_to_partition,
    timestamp_literal,
    utc_now,
)
from wardlake.operators import curation, events
from wardlake.operators.quality import count_by
from wardlake.parallel import run_concurrently
from wardlake.plans import edits, erasure, warehouse
from wardlake.schemas import (
    DAY_COLUMNS,
    DAY_PARTITION_SCHEMA,
    EVENT_SCHEMA,
    LONG,
    record,
)
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir, cached
from wardlake.sources.store import (
    FileStats,
    Partition,
    Store,
    as_given,
    create_literal_df,
)

log = logging.getLogger(__name__)

# A run caches its parsed lines on the executors, so the default batch size scales with the cluster.
_RUN_BYTES_PER_CORE = 1024 * 1024 * 1024
_LARGE_FILE_BYTES = 32 * 1024 * 1024


def curate_day(
    stores: Stores,
    run_date: date,
    salt: str,
    processed_at: datetime | None = None,
    blocked: DataFrame | None = None,
) -> DataFrame:
    """Curate one day of raw data, overwriting the output of any previous run, and return the run summary.

    A day with no input lines is a no-op. Readings of erased subjects and of any additional ``blocked`` subjects are
    excluded from both the output and the summary.
    """
    require_strong_salt(salt)
    with stores.curating():
        stats_by_day = stores.raw.file_stats([date_to_partition(run_date)])
        curate_landed(stores, stats_by_day, salt, processed_at or utc_now(), blocked)
    return run_summaries(stores, list(stats_by_day))


def backfill(
    stores: Stores,
    start_date: date,
    end_date: date,
    salt: str,
    processed_at: datetime | None = None,
    blocked: DataFrame | None = None,
    bytes_per_run: int | None = None,
) -> DataFrame:
    """Curate every raw partition in an inclusive date range and return a summary per day.

    Whole days are processed in batches of about ``bytes_per_run``, then checkpointed with a digest of their input
    files. A restart skips checkpointed days unless their files have changed. Archived days are never
    reprocessed.
    """
    require_strong_salt(salt)
    bytes_per_run = (
        bytes_per_run
        or _RUN_BYTES_PER_CORE * stores.spark.sparkContext.defaultParallelism
    )
    with stores.curating():
        days_in_range = [
            day
            for day in stores.raw.partitions()
            if date_of(day) and start_date <= date_of(day) <= end_date
        ]
        stats_by_day = stores.raw.file_stats(days_in_range)
        curated_digests = {
            row[:-1]: row[-1]
            for row in stores.curation_runs.read(stats_by_day)
            .select(*DAY_COLUMNS, "files_digest")
            .collect()
        }
        pending_days = sorted(
            day
            for day, stats in stats_by_day.items()
            if curated_digests.get(day) != stats.digest
        )
        log.info(
            "%d of %d landed days need curating", len(pending_days), len(stats_by_day)
        )
        cumulative_bytes = dict(
            zip(
                pending_days,
                accumulate(stats_by_day[day].n_bytes for day in pending_days),
                strict=True,
            )
        )
        for _, batch_days in groupby(
            pending_days, key=lambda day: cumulative_bytes[day] // bytes_per_run
        ):
            curate_landed(
                stores,
                {day: stats_by_day[day] for day in batch_days},
                salt,
                processed_at or utc_now(),
                blocked,
            )
    return run_summaries(stores, list(stats_by_day))


def run_summaries(stores: Stores, days: list[Partition] | None = None) -> DataFrame:
    """Return the record counts and validation rate for each curated day with at least one non-blank line."""
    runs_df = stores.curation_runs.read(days).filter(
        "total_records + malformed_lines > 0 OR blocked_records > 0"
    )
    return runs_df.drop("blocked_records", "files_digest", "processed_at", "written_at")


def curate_landed(
    stores: Stores,
    stats_by_day: dict[Partition, FileStats],
    salt: str,
    processed_at: datetime,
    blocked: DataFrame | None = None,
) -> None:
    """Curate the given raw partitions in a single run. The caller must hold the ``curating`` lock.

    Parsing runs concurrently with other jobs. The write lock is acquired only for the write, and the blocklist is
    loaded under that lock, so an erased subject's rows are either deleted by the erasure or never written.
    """
    if archived_days := sorted(set(stats_by_day) & set(stores.archive.partitions())):
        log.warning(
            "Not curating the archived days %s; their landed lines are left out",
            _format_days(archived_days),
        )
        stats_by_day = {
            day: stats
            for day, stats in stats_by_day.items()
            if day not in archived_days
        }
    parsed_df = events.parse_lines(stores.raw.read(stats_by_day)).select(
        *DAY_COLUMNS,
        "error_type",
        when(col("event").isNull(), col("line")).alias("line"),
        *(f"event.{name}" for name in EVENT_SCHEMA.names),
    )
    # Cache so that parsing and hashing run once for all five stores and the summary.
    with cached(events.to_readings(parsed_df, salt)) as lines_df:
        has_valid_by_day = {
            row[:-1]: row[-1]
            for row in lines_df.groupBy(*DAY_COLUMNS)
            .agg(bool_or(vitals.is_valid_heart_rate()))
            .collect()
        }
        with stores.writing():
            # Overwrite a day even if all its valid lines are blocked or have been removed since a previous run.
            days_to_replace = {
                day for day, has_valid in has_valid_by_day.items() if has_valid
            } | _previously_loaded_days(stores, stats_by_day)
            if has_valid_by_day or days_to_replace:
                _write_outputs(
                    stores,
                    lines_df,
                    stats_by_day,
                    days_to_replace,
                    processed_at,
                    blocked,
                )
            else:
                log.info("Nothing to curate in %d landed days", len(stats_by_day))


def _previously_loaded_days(
    stores: Stores, days: Collection[Partition]
) -> set[Partition]:
    runs_store = stores.curation_runs
    return (
        set(runs_store.partitions_of(runs_store.read(days).filter("valid_records > 0")))
        if runs_store.folders(days)
        else set()
    )


def _write_outputs(
    stores: Stores,
    lines_df: DataFrame,
    stats_by_day: dict[Partition, FileStats],
    days_to_replace: set[Partition],
    processed_at: datetime,
    blocked: DataFrame | None,
) -> None:
    parsed_df = lines_df.filter("error_type IS NULL")
    malformed_df = lines_df.filter("error_type IS NOT NULL")
    error_partitions = [
        (error_type, *day)
        for error_type, day in product(events.ERROR_TYPES, stats_by_day)
    ]
    with ScratchDir(stores.spark) as scratch:
        readings_df, skip_shuffle = parsed_df, _can_skip_shuffle(stats_by_day)
        if blocklist := erasure.load_blocklist(stores, scratch, blocked):
            readings_df, skip_shuffle = (
                blocklist.others(parsed_df),
                skip_shuffle and blocklist.is_broadcast,
            )
        layout_transform = as_given if skip_shuffle else None
        valid_df = curation.lake_rows(readings_df, processed_at)
        invalid_df = curation.quarantine_rows(readings_df, processed_at)
        run_concurrently(
            stores.spark,
            lambda: stores.lake.replace_partitions(
                days_to_replace, valid_df, layout_transform
            ),
            lambda: warehouse.load_days(
                stores, valid_df, processed_at, days_to_replace, layout_transform
            ),
            lambda: stores.quarantine.replace_partitions(stats_by_day, invalid_df),
            lambda: edits.add_missing_rows(
                stores.errors, error_partitions, malformed_df
            ),
        )
        counts_df = count_by(
            DAY_COLUMNS,
            readable_lines=parsed_df,
            total_records=readings_df,
            malformed_lines=malformed_df,
            valid_records=stores.lake.read(days_to_replace),
            quarantined_records=stores.quarantine.read(stats_by_day),
            warehouse_rows=stores.warehouse.read(days_to_replace),
        )
        counts_df = counts_df.withColumn(
            "blocked_records", expr("readable_lines - total_records")
        ).drop("readable_lines")
        _record_runs(stores.curation_runs, counts_df, stats_by_day, processed_at)


def _format_days(days: Iterable[Partition]) -> str:
    return ", ".join("-".join(map(str, day)) for day in days)


def _can_skip_shuffle(stats_by_day: dict[Partition, FileStats]) -> bool:
    """Return whether to skip the shuffle. Without it, small input files across many days yield as many output files."""
    n_files = sum(stats.n_files for stats in stats_by_day.values())
    n_bytes = sum(stats.n_bytes for stats in stats_by_day.values())
    return (
        len(stats_by_day) == 1
        or n_files <= len(stats_by_day) + n_bytes // _LARGE_FILE_BYTES
    )


def _record_runs(
    runs_store: Store,
    counts_df: DataFrame,
    stats_by_day: dict[Partition, FileStats],
    processed_at: datetime,
) -> None:
    digest_schema = record(DAY_PARTITION_SCHEMA, files_digest=LONG)
    summaries_df = (
        create_literal_df(
            runs_store.spark,
            [(*day, stats.digest) for day, stats in stats_by_day.items()],
            digest_schema,
        )
        .join(counts_df, list(DAY_COLUMNS), "left")
        .fillna(0)
        .withColumn(
            "validation_rate",
            curation.validation_rate("valid_records", "total_records"),
        )
    )
    summary_rows = sorted(summaries_df.collect())
    runs_df = create_literal_df(runs_store.spark, summary_rows, summaries_df.schema)
    timestamp_columns = {
        "processed_at": timestamp_literal(processed_at),
        "written_at": timestamp_literal(utc_now()),
    }
    runs_store.overwrite(runs_df.withColumns(timestamp_columns), as_given)
    for summary in summary_rows:
        log.info(
            "Curated %s",
            {
                name: value
                for name, value in summary.asDict().items()
                if name != "files_digest"
            },
        )


def count_landed_lines(raw_store: Store, start_date: date, end_date: date) -> DataFrame:
    """Count raw lines per day in a date range. Days with no files or any unreadable file get zeros and a warning."""
    days = list_date_partitions(start_date, end_date)
    existing_days = set(raw_store.partitions())
    if missing_days := [day for day in days if day not in existing_days]:
        log.warning("No files landed on %s", _format_days(missing_days))

    def count_lines(partitions: list[Partition]) -> list[Row]:
        """Count lines for all partitions in one job. On failure, bisect to isolate the unreadable partitions."""
        try:
            return events.line_counts(
                raw_store.read_folders(raw_store.folders(partitions))
            ).collect()
        except (Py4JJavaError, PySparkException) as error:
            if len(partitions) > 1:
                return count_lines(partitions[: len(partitions) // 2]) + count_lines(
                    partitions[len(partitions) // 2 :]
                )
            log.warning(
                "The files of %s cannot be read: %s",
                _format_days(partitions),
                describe_error(error),
            )
            return []

    count_rows = count_lines([day for day in days if day in existing_days])
    schema = record(DAY_PARTITION_SCHEMA, n_lines=LONG, n_blank=LONG)
    return events.fill_missing_days(
        create_literal_df(raw_store.spark, count_rows, schema), start_date, end_date
    )
