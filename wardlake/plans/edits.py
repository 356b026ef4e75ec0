"""Row-level delete, upsert and insert operations on a store. Only the affected partitions are written."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wardlake.functions.basics import ColumnOrName, evaluate_once
from wardlake.operators.joins import Lookup, union_all
from wardlake.sources.scratch import ScratchDir
from wardlake.sources.store import LayoutTransform, FileSwap, Partition, Store


def rewrite_without(
    store: Store,
    partitions: Collection[Partition],
    keys: Lookup,
    *key_columns: ColumnOrName,
    count_files: bool = False
) -> dict[Partition, FileSwap]:
    """Rewrite partitions, dropping rows where any of ``key_columns`` matches one of ``keys``. Nulls never match.

    If the store is subpartitioned by subject, only the subpartitions containing a matching subject are rewritten.
    """
    physical_partitions = partitions
    physical_store = store.physical()
    if physical_store is not store:
        physical_partitions = physical_store.partitions_of(
            keys.matching(physical_store.read(store.parts_for(keys.table, partitions)))
        )
    physical_store = physical_store.with_stored_columns(physical_partitions)
    retained_df = physical_store.read(physical_partitions)
    is_shuffled = False
    with ScratchDir(store.spark) as scratch:
        for key_column in key_columns or [keys.key]:
            unshuffled_df = (
                None
                if is_shuffled
                else keys.others_in_place(retained_df, key_column, scratch)
            )
            is_shuffled = unshuffled_df is None
            retained_df = (
                keys.others(retained_df, key_column) if is_shuffled else unshuffled_df
            )
        # Recluster only after a shuffle; otherwise the rows still have their on-disk clustering.
        retained_df = (
            physical_store.clustered(retained_df) if is_shuffled else retained_df
        )
        return store.by_partition(
            physical_store.rewrite(
                physical_partitions, retained_df, count_files=count_files
            )
        )


def count_matches(store: Store, keys: Lookup, *key_columns: ColumnOrName) -> DataFrame:
    """Return the ``count`` of rows matching on any of ``key_columns``, per key and partition. Each row counts once."""
    remaining_df, candidate_dfs = store.read(), []
    for i, key_column in enumerate(key_columns):
        if i:
            remaining_df = keys.others(remaining_df, key_columns[i - 1])
        key_expr = (
            col(key_column)
            if isinstance(key_column, str)
            else evaluate_once(key_column)
        )
        candidate_dfs.append(
            remaining_df.select(*store.partition_by, key_expr.alias(keys.key))
        )
    return keys.count_matching(union_all(candidate_dfs), *store.partition_by)


def delete_keys(
    store: Store, keys: Lookup, among: Collection[Partition] | None = None
) -> None:
    """Delete rows matching ``keys``, scanning the partitions in ``among`` (all partitions by default)."""
    store.recover()
    candidates_df = store.physical().read(store.parts_for(keys.table, among))
    rewrite_without(store, store.partitions_of(keys.matching(candidates_df)), keys)


def upsert(
    store: Store,
    changes: DataFrame,
    key: Sequence[str],
    deleted: str | None = None,
    among: Collection[Partition] | None = None,
    in_place: bool = False,
    repack: bool = True,
) -> None:
    """Idempotently upsert ``changes`` (one row per key), replacing all existing rows for each key.

    A change whose ``deleted`` column is true is a delete. Existing rows are looked up in the ``among`` partitions
    (all by default). Set ``in_place`` if keys never move between partitions, to scan only those in ``changes``.
    Disabling ``repack`` avoids shuffling unchanged rows, at the cost of more output files.
    """
    store.recover()
    if not store.exists():
        store.overwrite(changes.filter(~col(deleted)) if deleted else changes)
        return
    merge_key = struct(*key)
    with ScratchDir(store.spark) as scratch:
        changed_keys = Lookup(
            changes.withColumn("_identity", merge_key),
            "_identity",
            scratch,
            keys_only=True,
        )
        if not changed_keys.n_keys:
            return
        changes = changed_keys.table
        upserts_df = (changes.filter(~col(deleted)) if deleted else changes).select(
            *store.schema.names
        )
        affected_df = (
            changes
            if in_place
            else upserts_df.unionByName(
                changed_keys.matching(store.read(among), merge_key)
            )
        )
        affected_partitions = store.partitions_of(affected_df)
        target_store = store.with_stored_columns(affected_partitions)
        unchanged_df = changed_keys.others(
            target_store.read(affected_partitions), merge_key
        )
        if changed_keys.is_broadcast and not repack:
            target_store.rewrite(
                affected_partitions,
                union_all([unchanged_df, store.clustered(upserts_df)]),
            )
        else:
            target_store.rewrite(
                affected_partitions,
                target_store.clustered(union_all([unchanged_df, upserts_df])),
            )


def insert_missing(store: Store, rows: DataFrame, key: Sequence[str]) -> None:
    """Idempotently append rows whose key is not yet in the store. The key must determine the partition."""
    store.recover()
    if store.exists():
        rows = rows.join(store.read(store.partitions_of(rows)), list(key), "left_anti")
    store.append(rows)


def add_missing_rows(
    store: Store,
    partitions: Collection[Partition],
    rows: DataFrame,
    arrange: LayoutTransform | None = None,
) -> None:
    """Append keyless rows that are missing from ``partitions``, preserving duplicate counts (``EXCEPT ALL``).

    Existing rows are never removed, and a rerun completes an interrupted append.
    """
    store.recover()
    rows = rows.select(*store.schema.names)
    if set(partitions) & set(store.partitions()):
        store.append(rows.exceptAll(store.read(partitions)))
    else:
        store.append(rows, arrange)
