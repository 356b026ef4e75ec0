"""Streaming curation and deduplication of decoded events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.basics import is_non_empty
from wardlake.functions.privacy import require_strong_salt
from wardlake.functions.times import list_date_partitions, utc_date, utc_now
from wardlake.operators import curation
from wardlake.operators.events import (
    delivered_readings,
    with_arrival_day,
    with_pseudonym,
)
from wardlake.parallel import run_concurrently
from wardlake.plans import edits
from wardlake.plans.erasure import exclude_erased_subjects
from wardlake.schemas import SUBJECT_COLUMN
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir, cached
from wardlake.sources.store import MicroBatch
from wardlake.streaming import runner


def start_curation(
    events: DataFrame,
    stores: Stores,
    salt: str,
    checkpoint_path: str,
    interval_seconds: int | None = runner.DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that appends valid events to the lake and invalid events to the quarantine table.

    Each event is written exactly once, partitioned by arrival date. Subjects erased from these stores are excluded.
    """
    require_strong_salt(salt)

    def curate_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with stores.writing(), ScratchDir(stores.spark) as scratch:
            now = utc_now()
            with cached(
                exclude_erased_subjects(
                    stores, delivered_readings(batch_df, salt), scratch
                )
            ) as readings:
                run_concurrently(
                    stores.spark,
                    lambda: stores.lake.append_once(
                        curation.lake_rows(readings, now), batch
                    ),
                    lambda: stores.quarantine.append_once(
                        curation.quarantine_rows(readings, now), batch
                    ),
                )

    return runner.start(events, curate_batch, checkpoint_path, interval_seconds)


def start_deduplication(
    events: DataFrame,
    stores: Stores,
    salt: str,
    checkpoint_path: str,
    interval_seconds: int | None = runner.DEFAULT_INTERVAL_SECONDS,
) -> StreamingQuery:
    """Start a query that deduplicates events into ``first_deliveries``, keeping each record's earliest delivery.

    New records are appended and duplicates are dropped using streaming state. Late and out-of-order data is always
    accepted. Only a late-arriving earlier delivery triggers a rewrite, limited to the partitions in that record's
    arrival date range. Erased subjects are excluded.
    """
    require_strong_salt(salt)
    table = stores.first_deliveries

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with stores.writing(), ScratchDir(table.spark) as scratch:
            first_deliveries = exclude_erased_subjects(
                stores, with_arrival_day(scratch.table(batch_df)), scratch
            )
            table.append_once(first_deliveries.filter("NOT supersedes"), batch)
            late_arrivals = first_deliveries.filter("supersedes")
            start_date, end_date = late_arrivals.agg(
                F.min("first_day"), F.max("last_day")
            ).first()
            if start_date:
                edits.upsert(
                    table,
                    late_arrivals,
                    ["record_id"],
                    among=list_date_partitions(start_date, end_date),
                )

    deliveries = with_pseudonym(events, salt).select(
        "delivery_id", "record_id", "arrived_at", SUBJECT_COLUMN, "data.heart_rate"
    )
    with runner.state_on_disk(table.spark):
        return runner.start(
            _get_new_first_deliveries(deliveries),
            write_batch,
            checkpoint_path,
            interval_seconds,
            "update",
        )


def _get_new_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each record's earliest delivery if it was first seen in the current micro-batch.

    ``supersedes`` flags rows that replace a previously emitted delivery. Rows without a record ID are
    deduplicated by delivery ID.
    """
    has_record_id = is_non_empty("record_id")
    # In a streaming query this is the micro-batch timestamp, which is restored from the checkpoint on replay.
    batch_time = current_timestamp()
    payload_columns = [name for name in deliveries.columns if name != "delivery_id"]
    return (
        deliveries.withColumn("seen_at", batch_time)
        .groupBy(
            when(has_record_id, col("record_id")).alias("record"),
            when(~has_record_id, col("delivery_id")).alias("own"),
        )
        .agg(
            F.min(struct("delivery_id", "seen_at", *payload_columns)).alias("winner"),
            (F.min("seen_at") != F.max("seen_at")).alias("supersedes"),
            F.min(utc_date("arrived_at")).alias("first_day"),
            F.max(utc_date("arrived_at")).alias("last_day"),
        )
        .filter(col("winner.seen_at") == batch_time)
        .select("winner.*", "supersedes", "first_day", "last_day")
    )
