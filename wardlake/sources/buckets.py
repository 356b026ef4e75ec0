"""Stores hash-bucketed by subject, so that an erasure reads and rewrites only a fraction of each day partition."""

from collections.abc import Collection
from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wardlake.schemas import SUBJECT_COLUMN, TEXT
from wardlake.sources import files
from wardlake.sources.store import (
    LayoutTransform,
    MicroBatch,
    FileSwap,
    Partition,
    Store,
    as_given,
)

BUCKET_COLUMN = "subject_bucket"

_BUCKET_METADATA_FILE = "_subject_buckets"


def divide(store: Store, n_buckets: int) -> Store:
    """Enable bucketing on an empty store. The bucket count is persisted, so all later jobs use the same layout."""
    if n_buckets < 1:
        raise ValueError("a store needs at least one bucket")
    if store.with_retired().partitions():
        raise ValueError(f"{store.path} is in use; only an empty store can be divided")
    files.write_metadata_file(
        store.spark, f"{store.path}/{_BUCKET_METADATA_FILE}", str(n_buckets)
    )
    return resolve_layout(store)


def resolve_layout(store: Store) -> Store:
    """Return a BucketedStore if the store has bucket metadata, otherwise the store unchanged."""
    bucket_metadata = files.read_metadata_file(
        store.spark, f"{store.path}/{_BUCKET_METADATA_FILE}"
    )
    return (
        BucketedStore(**_get_store_kwargs(store), n_buckets=int(bucket_metadata))
        if bucket_metadata
        else store
    )


def _get_store_kwargs(store: Store) -> dict:
    return {field.name: getattr(store, field.name) for field in fields(Store)}


@dataclass(frozen=True)
class BucketedStore(Store):
    """A store with bucket subdirectories in each partition. Readers and writers still address whole day partitions."""

    n_buckets: int = 1

    def physical(self) -> Store:
        physical_store = Store(
            **_get_store_kwargs(self)
            | {"partition_by": (*self.partition_by, BUCKET_COLUMN)}
        )
        return physical_store.with_columns(**{BUCKET_COLUMN: TEXT})

    def with_stored_columns(
        self, partitions: Collection[Partition] | None = None
    ) -> Self:
        physical_store = self.physical().with_stored_columns(
            None if partitions is None else self._parts(partitions)
        )
        return self.with_columns(
            **{
                field.name: field.dataType
                for field in physical_store.schema
                if field.name != BUCKET_COLUMN
            }
        )

    def parts_for(
        self, subjects_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> list[Partition]:
        target_buckets = {
            bucket
            for (bucket,) in self._bucketed(subjects_df)
            .select(BUCKET_COLUMN)
            .distinct()
            .collect()
        }
        return [
            partition
            for partition in self._parts(partitions)
            if partition[-1] in target_buckets
        ]

    def clustered(self, df: DataFrame) -> DataFrame:
        return self.physical().clustered(self._bucketed(df)).drop(BUCKET_COLUMN)

    # Incoming rows are always clustered, ignoring ``arrange``: otherwise every task would write a file to every bucket.

    def append(self, df: DataFrame, arrange: LayoutTransform | None = None) -> None:
        self.physical().append(self._bucketed(df))

    def append_once(
        self,
        df: DataFrame,
        batch: MicroBatch,
        max_rows_per_file: int = 0,
        arrange: LayoutTransform | None = None,
    ) -> None:
        self.physical().append_once(self._bucketed(df), batch, max_rows_per_file)

    def overwrite(self, df: DataFrame, arrange: LayoutTransform | None = None) -> None:
        self.replace_partitions(self.partitions_of(df), df)

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        arrange: LayoutTransform | None = None,
    ) -> None:
        self.recover()
        self.physical().replace_partitions(self._parts(partitions), self._bucketed(df))

    def clear(self, partitions: Collection[Partition]) -> None:
        self.recover()
        self.physical().clear(self._parts(partitions))

    def rewrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        arrange: LayoutTransform = as_given,
        count_files: bool = False,
    ) -> dict[Partition, FileSwap]:
        physical_partitions = [
            (*partition, str(bucket))
            for partition in partitions
            for bucket in range(self.n_buckets)
        ]
        return self.by_partition(
            self.physical().rewrite(
                physical_partitions, self._bucketed(df), arrange, count_files
            )
        )

    def recover(self) -> bool:
        return self.physical().recover()

    def moved_to(self, path: str) -> Store:
        return divide(replace(self, path=path), self.n_buckets)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            BUCKET_COLUMN,
            pmod(xxhash64(SUBJECT_COLUMN), lit(self.n_buckets)).cast("string"),
        )

    def _parts(self, partitions: Collection[Partition] | None) -> list[Partition]:
        selected = None if partitions is None else set(partitions)
        return [
            partition
            for partition in self.physical().partitions()
            if selected is None or partition[:-1] in selected
        ]
