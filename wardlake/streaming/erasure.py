"""Streaming queries that process subject erasure requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.privacy import require_strong_salt
from wardlake.functions.times import utc_now
from wardlake.operators import curation
from wardlake.operators.events import delivered_readings
from wardlake.operators.joins import Lookup, union_all
from wardlake.operators.requests import accepted_changes
from wardlake.plans import edits
from wardlake.plans.change_feed import handle_records
from wardlake.plans.erasure import (
    DEFAULT_ENVIRONMENT,
    erase_from_feed,
    exclude_erased_subjects,
)
from wardlake.plans.indexing import partitions_to_search
from wardlake.schemas import SUBJECT_COLUMN
from wardlake.sources.change_feed import read_records
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir, cached
from wardlake.sources.snapshot import stream_reader
from wardlake.sources.store import MicroBatch
from wardlake.streaming import runner


def start_erasure(
    changes: DataFrame,
    stores: Stores,
    checkpoint_path: str,
    interval_seconds: int | None = runner.DEFAULT_INTERVAL_SECONDS,
    environment: str = DEFAULT_ENVIRONMENT,
) -> StreamingQuery:
    """Start a query that runs the erasure job on each micro-batch of the change feed.

    The job's journal makes it idempotent across replayed batches and duplicate changes. Failed requests are
    recorded as FAILED for the retry job and do not stop the query.
    """

    def process_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        with cached(batch_df):
            erase_from_feed(stores, batch_df, environment)

    return runner.start(changes, process_batch, checkpoint_path, interval_seconds)


def start_erasure_from_documents(
    source_dir: str,
    stores: Stores,
    checkpoint_path: str,
    interval_seconds: int | None = runner.DEFAULT_INTERVAL_SECONDS,
    environment: str = DEFAULT_ENVIRONMENT,
) -> StreamingQuery:
    """Start a query like ``start_erasure`` that reads change documents as they arrive in ``source_dir``.

    Invalid records are logged as errors and written to ``feed_errors`` so they do not block later requests.
    """

    def process_batch(batch_df: DataFrame, _batch: MicroBatch) -> None:
        with cached(batch_df):
            handle_records(stores, batch_df, environment)

    return runner.start(
        read_records(stream_reader(stores.spark), source_dir),
        process_batch,
        checkpoint_path,
        interval_seconds,
    )


def start_curation_with_erasure(
    events: DataFrame,
    changes: DataFrame,
    stores: Stores,
    salt: str,
    checkpoint_path: str,
    interval_seconds: int | None = runner.DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that ingests events into the lake, deletes erased subjects and blocks their re-ingestion.

    Both streams are unioned into one query so the lake has a single writer. This prevents an append from
    occurring between the read and the overwrite of a partition that is being rewritten.
    """
    require_strong_salt(salt)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        now = utc_now()
        with cached(batch_df), stores.writing(), ScratchDir(stores.spark) as scratch:
            subjects_to_erase = (
                batch_df.select(col("erase").alias(SUBJECT_COLUMN)).dropna().distinct()
            )
            lookup = Lookup(subjects_to_erase, SUBJECT_COLUMN, scratch)
            if lookup.n_keys:
                stores.blocked.append_once(
                    subjects_to_erase.withColumn("blocked_month", lit(f"{now:%Y-%m}")),
                    batch,
                )
                stores.lake.recover()
                edits.delete_keys(
                    stores.lake.with_retired(),
                    lookup,
                    partitions_to_search(stores, lookup.table),
                )
            readings = delivered_readings(batch_df.filter(col("erase").isNull()), salt)
            stores.lake.append_once(
                exclude_erased_subjects(
                    stores, curation.lake_rows(readings, now), scratch
                ),
                batch,
            )

    combined_stream = union_all(
        [events, accepted_changes(changes).select(col(SUBJECT_COLUMN).alias("erase"))]
    )
    return runner.start(
        combined_stream, process_batch, checkpoint_path, interval_seconds
    )
