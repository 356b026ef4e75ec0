"""Extend erasure beyond the lake and warehouse to every other store that holds a copy of a subject's data."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardlake.functions.basics import ColumnOrName
from wardlake.functions.privacy import pseudonym
from wardlake.operators.events import (
    extract_ids_from_malformed_lines,
    line_patient_id,
    with_pseudonym,
)
from wardlake.operators.joins import Lookup
from wardlake.parallel import run_concurrently
from wardlake.plans import edits
from wardlake.schemas import LONG, SUBJECT_COLUMN, TEXT, record
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir
from wardlake.sources.store import Partition, Store, create_literal_df

log = logging.getLogger(__name__)

# The erasure job also covers COPY_STORES (copies of lake and warehouse data). Only a sweep covers SWEPT_STORES.
COPY_STORES = ("archive", "subject_slices", "first_deliveries")
SWEPT_STORES = ("quarantine", "rejects", "raw", "errors")
COLD_STORES = (*COPY_STORES, *SWEPT_STORES)
ALL_STORES = ("lake", "warehouse", *COLD_STORES)


def subject_keys(store: Store, salt: str | None) -> list[ColumnOrName]:
    """Return a store's subject join keys, derived from its pseudonym, raw id and JSON line columns where present."""
    keys = [SUBJECT_COLUMN] if SUBJECT_COLUMN in store.schema.names else []
    for column, raw_id in {
        "patient_id": col("patient_id"),
        "line": line_patient_id(),
    }.items():
        if column in store.schema.names:
            if salt is None:
                raise ValueError(
                    f"{store.path} holds raw patient ids, so erasing from it needs the salt"
                )
            keys.append(pseudonym(raw_id, salt))
    return keys


def erase_from(store: Store, subjects: DataFrame, salt: str | None = None) -> int:
    """Erase distinct subjects from one store, including retired partitions, and return the deleted row count.

    All other rows are unchanged, and raw lines are preserved byte for byte, including those that are not JSON objects.
    """
    with ScratchDir(store.spark) as scratch:
        return _erase_from(store, Lookup(subjects, SUBJECT_COLUMN, scratch), salt)


def sweep(
    stores: Stores,
    subjects: DataFrame,
    salt: str,
    store_names: tuple[str, ...] = COLD_STORES,
) -> DataFrame:
    """Erase distinct subjects from the named stores and return ``rows_deleted`` per store."""
    with stores.writing(), _subject_lookup(stores, subjects) as lookup:
        tasks = (
            partial(_erase_from, getattr(stores, name), lookup, salt)
            for name in store_names
        )
        deleted_counts = zip(
            store_names, run_concurrently(stores.spark, *tasks), strict=True
        )
    return create_literal_df(
        stores.spark, deleted_counts, record(store=TEXT, rows_deleted=LONG)
    )


def verify(stores: Stores, subjects: DataFrame, salt: str) -> DataFrame:
    """Count residual data for distinct subjects per personal data store. ``clean`` means all three counts are 0.

    ``residual_rows`` counts rows that a sweep would delete, including in retired partitions. ``unreadable_mentions``
    counts ids recoverable from truncated or malformed lines, which a sweep keeps. ``staged_copies`` counts staging
    directories orphaned by interrupted jobs, regardless of their contents.
    """

    def verify_store(name: str, lookup: Lookup) -> tuple[str, int, int, int]:
        store = getattr(stores, name).with_retired()
        orphaned_folders = store.leftovers()
        for folder in orphaned_folders:
            log.warning(
                "A stopped job has left %s behind; run that job again, then delete the folder",
                folder,
            )
        n_mentions = 0
        if "line" in store.schema.names:
            n_mentions = lookup.matching(
                with_pseudonym(extract_ids_from_malformed_lines(store.read()), salt)
            ).count()
        return (
            name,
            sum(_count_subject_rows(store, lookup, salt).values()),
            n_mentions,
            len(orphaned_folders),
        )

    # Hold the write lock so active staging directories are not reported as orphaned and no partition swap hides rows.
    with stores.writing(), _subject_lookup(stores, subjects) as lookup:
        results = run_concurrently(
            stores.spark, *(partial(verify_store, name, lookup) for name in ALL_STORES)
        )
    schema = record(
        store=TEXT, residual_rows=LONG, unreadable_mentions=LONG, staged_copies=LONG
    )
    report_df = create_literal_df(stores.spark, results, schema)
    return report_df.withColumn(
        "clean", expr("residual_rows + unreadable_mentions + staged_copies = 0")
    )


def erase_from_all_stores(stores: Stores, subjects: DataFrame, salt: str) -> DataFrame:
    """Erase distinct subjects from every personal data store, and return deleted and residual counts per store."""
    return sweep(stores, subjects, salt, ALL_STORES).join(
        verify(stores, subjects, salt), "store"
    )


@contextmanager
def _subject_lookup(stores: Stores, subjects: DataFrame) -> Iterator[Lookup]:
    with ScratchDir(stores.spark) as scratch, Lookup(
        subjects, SUBJECT_COLUMN, scratch
    ).for_many_joins() as lookup:
        yield lookup


def _count_subject_rows(
    store: Store, subjects: Lookup, salt: str | None
) -> dict[Partition, int]:
    keys = subject_keys(store, salt)
    if not store.exists():
        return {}
    counts_df = (
        edits.count_matches(store, subjects, *keys)
        .groupBy(*store.partition_by)
        .sum("count")
    )
    return {row[:-1]: row[-1] for row in counts_df.collect()}


def _erase_from(store: Store, subjects: Lookup, salt: str | None) -> int:
    store = store.with_retired()
    store.recover()
    match_counts = _count_subject_rows(store, subjects, salt)
    edits.rewrite_without(
        store, match_counts, subjects, *subject_keys(store, salt), count_files=True
    )
    log.info(
        "Deleted %d rows from %d partitions of %s",
        sum(match_counts.values()),
        len(match_counts),
        store.path,
    )
    return sum(match_counts.values())
