"""Store maintenance: retention, archiving, repair, compaction and pseudonym rotation."""

import logging
import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wardlake.functions.privacy import pseudonym, require_strong_salt
from wardlake.functions.times import date_of
from wardlake.operators import curation
from wardlake.operators.joins import Lookup
from wardlake.operators.objects import RETENTION_DAYS
from wardlake.operators.quality import partition_profile
from wardlake.plans import edits
from wardlake.schemas import (
    BOOLEAN,
    DAY_COLUMNS,
    INT,
    LONG,
    SUBJECT_COLUMN,
    TEXT,
    record,
)
from wardlake.sources import buckets
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir, materialize
from wardlake.sources.store import (
    FileStats,
    Partition,
    Store,
    as_given,
    create_literal_df,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def partitions_older_than(store: Store, as_of: date, days: int) -> list[Partition]:
    """Return the partitions dated more than ``days`` before ``as_of``, skipping those without a valid date."""
    if days < 0:
        raise ValueError("the number of days to keep cannot be negative")
    cutoff = as_of - timedelta(days=days)
    return [
        partition
        for partition in store.partitions()
        if (date_of(partition[-3:]) or cutoff) < cutoff
    ]


def run_retention(
    stores: Stores, as_of: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Expire old quarantine partitions, archive old lake partitions, and record both in the retention log.

    Returns the directories that this or earlier runs could not delete. They are hidden from store readers.
    """
    stores_by_name = {"quarantine": stores.quarantine, "lake": stores.lake}
    with stores.writing():
        for store in (*stores_by_name.values(), stores.retention_log):
            store.recover()
        # Write the log first so that an interrupted and retried run is still recorded.
        logged = set(stores.retention_log.read().drop("as_of").collect())
        expired = [
            (name, *day)
            for name in stores_by_name
            for day in partitions_older_than(
                stores_by_name[name], as_of, retention_days
            )
        ]
        if entries := [
            (*entry, as_of.isoformat()) for entry in expired if entry not in logged
        ]:
            stores.retention_log.append(
                create_literal_df(stores.spark, entries, stores.retention_log.schema)
            )
        expire(stores.quarantine, as_of, retention_days)
        move_to_archive(stores.lake, stores.archive, as_of, retention_days)
    return retired_folders(*stores_by_name.values())


def retired_folders(*stores: Store) -> DataFrame:
    """Return the directories of retired partitions, which only the store's owner may delete."""
    folders = [
        (folder,)
        for store in stores
        for folder in store.with_retired().folders(store.retired())
    ]
    return create_literal_df(stores[0].spark, folders, record(folder_to_delete=TEXT))


def expire(
    store: Store, as_of: date, retention_days: int = RETENTION_DAYS
) -> list[Partition]:
    """Drop and return the partitions older than the retention period."""
    store.recover()
    expired = partitions_older_than(store, as_of, retention_days)
    store.drop(expired)
    log.info("%d partitions of %s are past their retention", len(expired), store.path)
    return expired


def move_to_archive(
    lake: Store, archive: Store, as_of: date, hot_days: int = RETENTION_DAYS
) -> list[Partition]:
    """Move old lake partitions to the archive, and return them.

    Partitions are dropped from the lake only after they are archived. Archived rows are never overwritten, so the
    job can safely be retried from any point. A retired partition is reprocessed only if its files have changed.
    """
    if lake.path == archive.path:
        raise ValueError("the archive needs a location of its own")
    lake.recover()
    retired_digests, source = lake.retired(), lake.with_retired()
    changed = [
        day
        for day, stats in source.file_stats(retired_digests).items()
        if stats.digest != retired_digests[day]
    ]
    to_archive = partitions_older_than(lake, as_of, hot_days) + changed
    if to_archive:
        source = source.with_stored_columns(to_archive)
        all_columns = {field.name: field.dataType for field in source.schema}
        edits.add_missing_rows(
            archive.with_columns(**all_columns),
            to_archive,
            source.read(to_archive),
            as_given,
        )
    lake.drop(to_archive)
    log.info("Archived %d partitions of %s", len(to_archive), lake.path)
    return to_archive


def deduplicate_lake(lake: Store) -> list[Partition]:
    """Deduplicate rows that differ only in processed_at, keeping the latest. Returns the affected partitions."""
    lake.recover()
    key_columns = [name for name in lake.schema.names if name != "processed_at"]
    # Hashing limits the shuffle to 8 bytes per row. A collision only adds one partition to the exact deduplication.
    row_hash = xxhash64(*key_columns, *(isnull(name) for name in key_columns))
    affected = lake.partitions_of(
        lake.read().groupBy(*lake.partition_by, row_hash).count().filter("count > 1")
    )
    lake = lake.with_stored_columns(affected)
    lake.rewrite(
        affected, lake.clustered(curation.deduplicate_readings(lake.read(affected)))
    )
    return affected


def compact(store: Store, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact partitions that have too many files for their size. Returns the file counts before and after.

    Small files shrink when merged, so compaction repeats until it converges and a second call is a no-op.
    A store that is bucketed by subject is compacted per bucket, which keeps each subject's rows co-located.
    """
    store = store.physical()
    store.recover()
    before = after = store.file_stats()
    plan = _plan_compaction(before, target_bytes)
    while plan:
        store = store.with_stored_columns(plan)
        store.rewrite(
            plan,
            store.read(plan),
            arrange=partial(_repartition_for_compaction, store, plan),
        )
        merged = dict.fromkeys(plan, FileStats()) | store.file_stats(plan)
        reduced = {
            partition: stats
            for partition, stats in merged.items()
            if stats.n_files < after[partition].n_files
        }
        after, plan = after | merged, _plan_compaction(reduced, target_bytes)
    schema = record(
        **dict.fromkeys(store.partition_by, TEXT), files_before=LONG, files_after=LONG
    )
    return create_literal_df(
        store.spark, [(*p, before[p].n_files, after[p].n_files) for p in before], schema
    )


def compaction_report(lake: Store, file_counts: DataFrame) -> DataFrame:
    """Profile each daily partition and join it with the file counts returned by ``compact``."""
    profile = partition_profile(
        lake.read(),
        first_timestamp=F.min("timestamp"),
        last_timestamp=F.max("timestamp"),
    )
    return profile.join(file_counts, list(DAY_COLUMNS))


def _plan_compaction(
    stats: Mapping[Partition, FileStats], target_bytes: int
) -> dict[Partition, int]:
    target_counts = {
        partition: max(1, math.ceil(files.n_bytes / target_bytes))
        for partition, files in stats.items()
    }
    return {
        partition: n_files
        for partition, n_files in target_counts.items()
        if n_files < stats[partition].n_files
    }


def _repartition_for_compaction(
    store: Store, files_wanted: Mapping[Partition, int], rows: DataFrame
) -> DataFrame:
    """Distribute each partition's rows round-robin over one task per target file."""
    end_offsets = dict(
        zip(files_wanted, accumulate(files_wanted.values()), strict=True)
    )
    schema = record(
        **dict.fromkeys(store.partition_by, TEXT), _files=INT, _first_slot=INT
    )
    plan = create_literal_df(
        store.spark,
        [(*p, n, end_offsets[p] - n) for p, n in files_wanted.items()],
        schema,
    )
    partition = struct(*store.partition_by)
    plan_lookup = Lookup(
        plan.select(partition.alias("partition"), "_files", "_first_slot"), "partition"
    )
    slot = col("_first_slot") + monotonically_increasing_id() % col("_files")
    # Each full-size file gets its own task. The last, partial file of each partition may share one.
    n_tasks = (
        sum(files_wanted.values())
        - len(files_wanted)
        + store.spark.sparkContext.defaultParallelism
    )
    assigned_df = plan_lookup.join(rows, "inner", partition).withColumn(
        "_task", (slot % n_tasks).cast("int")
    )
    return assigned_df.repartitionById(n_tasks, "_task")


def clear_corrected(quarantine: Store, events: DataFrame) -> DataFrame:
    """Remove the records that senders have since corrected, and return the state of every quarantined record."""
    quarantine.recover()
    states = materialize(curation.quarantine_outcomes(quarantine.read(), events))
    edits.delete_keys(
        quarantine,
        Lookup(states.filter("state = 'corrected'").select("record_id"), "record_id"),
    )
    return states


def copy_divided(store: Store, path: str, n_buckets: int) -> Store:
    """Copy a store to an empty location, bucketed by subject and including every column found in its files.

    The source is unchanged. Stores with retired partitions are rejected, since erasure on the copy would miss them.
    """
    store.recover()
    if store.only_retired().partitions():
        raise ValueError(f"{store.path} has retired days; delete their folders first")
    target = buckets.divide(replace(store.with_stored_columns(), path=path), n_buckets)
    if store.partitions():
        target.append(replace(store, schema=target.schema).read())
        log.warning(
            "%s still holds personal data; please delete it once the jobs use %s",
            store.path,
            path,
        )
    return target


def rotate_pseudonyms(
    lake: DataFrame, target: Store, patient_ids: DataFrame, old_salt: str, new_salt: str
) -> Store:
    """Re-key the lake with a new salt and write it to a new store, flagging re-keyed rows in ``rotated``.

    Pseudonyms are irreversible, so only subjects in ``patient_ids``, which must be distinct, get a new one.
    """
    require_strong_salt(new_salt)
    if target.partitions():
        raise ValueError(
            f"{target.path} is in use; the re-keyed lake needs an empty location"
        )
    target = target.with_columns(rotated=BOOLEAN)
    hash_mapping = patient_ids.select(
        pseudonym("patient_id", old_salt).alias(SUBJECT_COLUMN),
        pseudonym("patient_id", new_salt).alias("new_hash"),
    )
    with ScratchDir(target.spark) as scratch:
        joined = Lookup(hash_mapping, SUBJECT_COLUMN, scratch).join(lake, "left")
        updates = {
            SUBJECT_COLUMN: coalesce("new_hash", SUBJECT_COLUMN),
            "rotated": isnotnull("new_hash"),
        }
        target.overwrite(joined.withColumns(updates))
    return target
