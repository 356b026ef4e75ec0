"""Jobs that run the erasures requested in change feed documents and report the outcome of every record."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from wardlake.functions.times import utc_now
from wardlake.operators.joins import Lookup
from wardlake.operators.requests import (
    COMPLETED,
    FEED_FAULTS,
    accepted_requests,
    classify_records,
)
from wardlake.plans import edits, erasure
from wardlake.schemas import SUBJECT_COLUMN
from wardlake.sources.change_feed import read_records
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir, materialize

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("partitions_affected", "lake_rows_deleted", "warehouse_rows_deleted")


def erase_from_documents(
    stores: Stores,
    input_dir: str,
    environment: str = erasure.DEFAULT_ENVIRONMENT,
    include_updates: bool = False,
) -> DataFrame:
    """Erase the approved subjects in a directory of change documents, and return the ``outcome`` of every record.

    An outcome in ``FEED_FAULTS`` means that a request may have been missed; callers must treat it as a failure.
    If a request has multiple records, its counts are attributed to the first. The result contains no pseudonyms.
    """
    with ScratchDir(stores.spark) as scratch:
        records = scratch.table(read_records(stores.spark.read, input_dir))
        outcomes = handle_records(stores, records, environment, include_updates)
        request_key = struct("request_id", SUBJECT_COLUMN)
        results = outcomes.join(
            accepted_requests(records, include_updates), ["request_id", SUBJECT_COLUMN]
        )
        results = Lookup(
            results.select(
                request_key.alias("request"), "precedence", "status", *_COUNT_COLUMNS
            ),
            "request",
            scratch,
        )

        is_first = col("sequence_number").eqNullSafe(col("precedence"))
        outcome = coalesce(when(is_first, col("status")), "verdict", "status")
        counts = (
            when(outcome == COMPLETED, col(name) * is_first.cast("long")).alias(name)
            for name in _COUNT_COLUMNS
        )
        record_results = results.join(classify_records(records), "left", request_key)
        columns = (
            "sequence_number",
            "event_name",
            "request_id",
            outcome.alias("outcome"),
            *counts,
            "file_name",
        )
        return materialize(record_results.select(*columns))


def handle_records(
    stores: Stores,
    records: DataFrame,
    environment: str = erasure.DEFAULT_ENVIRONMENT,
    include_updates: bool = False,
) -> DataFrame:
    """Note unreadable documents and unrecognised records in ``feed_errors``, and run the erasure job on the rest."""
    errors = classify_records(records).filter(col("verdict").isin(*FEED_FAULTS))
    with stores.writing():
        if n_errors := errors.count():
            log.error(
                "%d documents or records of the feed cannot be used; see %s",
                n_errors,
                stores.feed_errors.path,
            )
            month = f"{utc_now():%Y-%m}"
            edits.add_missing_rows(
                stores.feed_errors,
                [(month,)],
                errors.withColumn("seen_month", lit(month)),
            )
        return erasure.erase_from_feed(stores, records, environment, include_updates)
