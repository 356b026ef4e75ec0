"""Maintain the subject index and use it for partition pruning, so erasures avoid a full scan of the lake.

Each entry stores a digest of its source files. A partition whose files have changed since indexing is scanned
as if it were unindexed, so a stale index slows an erasure down but never causes it to miss rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from wardlake.operators import subject_index
from wardlake.schemas import DAY_COLUMNS, DAY_PARTITION_SCHEMA, LONG, TEXT, record
from wardlake.sources.layout import Stores
from wardlake.sources.store import Partition, Store, create_literal_df


def index_rows(index_store: Store, lake_df: DataFrame) -> None:
    """Index an export of the lake. The entries have no file digest, so erasures never use them for pruning."""
    index_store.overwrite(
        subject_index.build_bloom_filters(lake_df).withColumn(
            "files_digest", lit(None).cast(LONG)
        )
    )


def refresh(stores: Stores) -> list[Partition]:
    """Index new or changed lake partitions and return them. Remove entries for partitions that no longer exist."""
    lake = stores.lake.with_retired()
    with stores.writing():
        lake.recover()
        current_digests, indexed_digests = _digests(stores)
        if changed_digests := {
            day: digest
            for day, digest in current_digests.items()
            if indexed_digests.get(day) != digest
        }:
            digest_schema = record(DAY_PARTITION_SCHEMA, files_digest=LONG)
            digests_df = create_literal_df(
                stores.spark,
                [(*day, digest) for day, digest in changed_digests.items()],
                digest_schema,
            )
            bloom_filters_df = (
                subject_index.build_bloom_filters(lake.read(changed_digests))
                .withColumn("key", struct(*DAY_COLUMNS))
                .drop(*DAY_COLUMNS)
            )
            # A partition with files but no rows gets an empty Bloom filter, which matches no subject.
            entries_df = digests_df.join(
                bloom_filters_df, struct(*DAY_COLUMNS) == col("key"), "left"
            ).fillna(1, "n_words")
            stores.index.overwrite(entries_df)
        stores.index.clear(set(indexed_digests) - set(current_digests))
    return sorted(changed_digests, key=str)


def partitions_to_search(
    stores: Stores, subjects_df: DataFrame
) -> set[Partition] | None:
    """Return the lake partitions that may contain any of the given distinct subjects, or None if no index exists."""
    if not stores.index.exists():
        return None
    current_digests, indexed_digests = _digests(stores)
    candidates_df = subject_index.candidate_partitions(stores.index.read(), subjects_df)
    return {
        *stores.lake.partitions_of(candidates_df),
        *(
            day
            for day in current_digests
            if indexed_digests.get(day) != current_digests[day]
        ),
    }


def entry_states(stores: Stores) -> DataFrame:
    """Return the ``index_state`` of each lake partition: 'current', 'outgrown' (stale) or 'missing'."""
    stores.lake.recover()
    current_digests, indexed_digests = _digests(stores)

    def get_index_state(day: Partition) -> str:
        return (
            "missing"
            if day not in indexed_digests
            else (
                "current"
                if indexed_digests[day] == current_digests[day]
                else "outgrown"
            )
        )

    return create_literal_df(
        stores.spark,
        [(*day, get_index_state(day)) for day in current_digests],
        record(DAY_PARTITION_SCHEMA, index_state=TEXT),
    )


def _digests(stores: Stores) -> tuple[dict[Partition, int], dict[Partition, int]]:
    """Return the current file digests and those recorded in the index, both keyed by partition."""
    current_digests = {
        day: stats.digest
        for day, stats in stores.lake.with_retired().file_stats().items()
    }
    entries_df = (
        stores.index.read()
        .filter("n_words IS NOT NULL")
        .select(*DAY_COLUMNS, "files_digest")
    )
    return current_digests, {row[:-1]: row[-1] for row in entries_df.collect()}
