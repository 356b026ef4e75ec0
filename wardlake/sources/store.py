"""Read and write operations for a partitioned directory of Parquet or text files."""

import json
import logging
import posixpath
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import Literal, NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bit_xor,
    collect_set,
    count,
    from_json,
    inline,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from wardlake.parallel import run_file_calls, run_concurrently
from wardlake.schemas import DAY_COLUMNS, LONG, TEXT, TIME, record
from wardlake.sources import files
from wardlake.sources.scratch import NAME_PREFIX, ScratchDir, remove_if_owned

log = logging.getLogger(__name__)

Partition = tuple[str | None, ...]
LayoutTransform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_STORE_STAGING_GLOB = f"_staged/{NAME_PREFIX}*"
_RETIRED_DIR = "_retired"
_SPARK_STAGING_GLOBS = (".spark-staging-*", "_temporary")
_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    # Use LF as the only line separator to preserve carriage returns within a line.
    "text": {"compression": "none", "lineSep": "\n"},
}
_MIN_ROWS_PER_FILE = 2000
_FILE_LISTING_SCHEMA = record(
    path=TEXT, modificationTime=TIME, length=LONG, content=BinaryType()
)


class SwapError(Exception):
    """A rewrite was staged but could not be published. The store's next writer will retry it."""


class MicroBatch(NamedTuple):
    """The identifier of a micro-batch in a streaming query."""

    writer: str
    number: int


class FileStats(NamedTuple):
    """File statistics for a partition. The digest changes whenever a file is added, removed or modified."""

    n_files: int = 0
    n_bytes: int = 0
    digest: int = 0


class FileSwap(NamedTuple):
    """The number of files deleted and created when a partition was rewritten."""

    deleted: int
    created: int


def as_given(rows: DataFrame) -> DataFrame:
    """Return rows unchanged. Use as the layout transform for rows already clustered by partition."""
    return rows


def parse_partition(partition_path: str) -> Partition:
    """Parse the partition values from a relative path such as 'year=2025/month=09/day=01'."""
    values = (
        unquote(segment.partition("=")[2]) for segment in partition_path.split("/")
    )
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame inside the JVM to avoid starting a Python worker."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    df = spark.sql("SELECT 1").select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
    return df.limit(0) if rows_json == "[]" else df


@dataclass(frozen=True)
class Store:
    """A Hive-style partitioned table (``path/column=value/.../files``) with string partition values.

    Partitions are date-based, so partition lists are small enough to handle on the driver; rows are never collected.
    Existing rows are replaced using Spark's dynamic partition overwrite. Concurrent writers are not supported.
    ``evolves`` allows schema evolution: files from other writers may have columns that ``schema`` does not declare.
    ``shows`` selects the visible partitions: live, retired (soft-deleted), or all.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = DAY_COLUMNS
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    evolves: bool = False
    shows: Literal["live", "retired", "all"] = "live"

    def with_retired(self) -> Self:
        """Return a view that includes retired partitions whose files still exist. Erasure must cover these too."""
        return replace(self, shows="all")

    def only_retired(self) -> Self:
        return replace(self, shows="retired")

    def moved_to(self, path: str) -> "Store":
        """Return a store with the same layout at a different path."""
        return replace(self, path=path)

    def physical(self) -> "Store":
        """Return a view of the physical directory layout, which may be finer-grained than the logical partitions."""
        return self

    def parts_for(
        self, subjects_df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> Collection[Partition] | None:
        """Prune ``partitions`` (all by default) to the ``physical`` partitions that can contain the subjects."""
        return partitions

    def by_partition(
        self, swaps: Mapping[Partition, FileSwap]
    ) -> dict[Partition, FileSwap]:
        """Aggregate the file swap counts of ``physical`` partitions by logical partition."""
        totals: dict[Partition, FileSwap] = {}
        for physical_partition, swap in swaps.items():
            subtotal = totals.get(
                partition := physical_partition[: len(self.partition_by)],
                FileSwap(0, 0),
            )
            totals[partition] = FileSwap(
                subtotal.deleted + swap.deleted, subtotal.created + swap.created
            )
        return totals

    def with_columns(self, **columns: DataType) -> Self:
        """Return a view with additional columns, which are read as null from files that lack them."""
        new_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in self.schema.names
        }
        return replace(self, schema=record(self.schema, **new_columns))

    def with_stored_columns(
        self, partitions: Collection[Partition] | None = None
    ) -> Self:
        """Return a view with the partitions' file schemas merged in, so that a rewrite does not drop columns."""
        paths = self._paths(partitions) if self.evolves else []
        stored_schema = (
            self.spark.read.option("mergeSchema", "true").parquet(*paths).schema
            if paths
            else []
        )
        return self.with_columns(
            **{field.name: field.dataType for field in stored_schema}
        )

    # Reads

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def partitions(self) -> list[Partition]:
        """List the partitions that have a directory."""
        return list(self._folders())

    def folders(self, partitions: Collection[Partition]) -> list[str]:
        """Return the existing directories of the given partitions."""
        requested = set(partitions)
        return [
            folder
            for partition, folder in self._folders().items()
            if partition in requested
        ]

    def retired(self) -> dict[Partition, int]:
        """Map each retired (soft-deleted) partition to its file digest at the time it was retired."""
        manifests = files.matching(self.spark, self.path, f"{_RETIRED_DIR}/*.json")
        entries = (
            json.loads(
                files.read_metadata_file(self.spark, f"{self.path}/{manifests[-1]}")
            )
            if manifests
            else []
        )
        return {tuple(partition): digest for partition, digest in entries}

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that the rows belong to."""
        return [
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        ]

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate matching rows in any of the given partitions."""
        partition_values = from_json(
            lit(json.dumps(list(partitions))), "array<array<string>>"
        )
        return array_contains(partition_values, array(*self.partition_by))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the store does not exist."""
        return self._only(partitions, self.read_folders(self._paths(partitions)))

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given directories of the store without listing any others."""
        reader = self.spark.read.format(self.format).options(
            **_FORMAT_OPTIONS[self.format]
        )
        return self._load(reader, self.schema, folders)

    def file_stats(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, FileStats]:
        """Compute data file statistics per partition without opening any files."""
        if partitions is not None and not partitions:
            return {}
        schema = record(_FILE_LISTING_SCHEMA, **dict.fromkeys(self.partition_by, TEXT))
        files_df = self._load(
            self.spark.read.format("binaryFile"), schema, self._paths(partitions)
        )
        stats = struct(
            count("*"),
            F.sum("length"),
            bit_xor(xxhash64("path", "length", "modificationTime")),
        )
        stats_df = (
            self._only(partitions, files_df).groupBy(*self.partition_by).agg(stats)
        )
        return {row[:-1]: FileStats(*row[-1]) for row in stats_df.collect()}

    def _folders(self) -> dict[Partition, str]:
        folders = files.matching(self.spark, self.path, self._folder_pattern())
        paths = {parse_partition(folder): f"{self.path}/{folder}" for folder in folders}
        if self.shows == "all":
            return paths
        retired = self.retired()
        retired_only = self.shows == "retired"
        return {
            part: path
            for part, path in paths.items()
            if (part in retired or part[:-1] in retired) == retired_only
        }

    def _count_files(self, partitions: Collection[Partition]) -> dict[Partition, int]:
        """Count data files in the given partitions that exist, using one listing each and no Spark job."""
        folders = {
            partition: folder
            for partition, folder in self._folders().items()
            if partition in partitions
        }
        counts = run_file_calls(
            partial(files.count_data_files, self.spark, folder)
            for folder in folders.values()
        )
        return dict(zip(folders, counts, strict=True))

    def _folder_pattern(self) -> str:
        return "/".join(f"{name}=*" for name in self.partition_by)

    def _paths(self, partitions: Collection[Partition] | None) -> list[str]:
        """Return the paths to load for the given partitions, or an empty list if they have no data files."""
        if partitions is not None and not partitions:
            return []
        folders = self._folders()
        requested = set(folders if partitions is None else partitions)
        selected_paths = [
            folder for partition, folder in folders.items() if partition in requested
        ]
        if not any(
            files.find_first_data_file(self.spark, folder) for folder in selected_paths
        ):
            return []
        # Listing from the store root is faster than listing most of its directories individually.
        all_visible = self.shows == "all" or not self.retired()
        return (
            [self.path]
            if all_visible and 2 * len(selected_paths) > len(folders)
            else selected_paths
        )

    def _load(
        self, reader: DataFrameReader, schema: StructType, paths: list[str]
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            reader.schema(schema)
            .option("basePath", self.path)
            .load(paths)
            .select(*schema.names)
        )

    def _only(
        self, partitions: Collection[Partition] | None, rows: DataFrame
    ) -> DataFrame:
        return rows if partitions is None else rows.filter(self.is_in(partitions))

    # Writes of rows sourced outside this store. After an interruption, the caller simply retries the write.

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns. Spark splits large partitions and coalesces small ones."""
        return rows.select(*self.schema.names).hint("rebalance", *self.partition_by)

    def clustered_if_scattered(self, rows: DataFrame) -> DataFrame:
        """Apply ``clustered`` only if the current partitioning would write small files. Costs an extra pass."""
        rows_per_file_df = rows.groupBy(
            spark_partition_id(), *self.partition_by
        ).count()
        (mean_rows,) = rows_per_file_df.agg(avg("count")).first()
        return (
            rows
            if mean_rows and mean_rows >= _MIN_ROWS_PER_FILE
            else self.clustered(rows)
        )

    def append(self, rows: DataFrame, arrange: LayoutTransform | None = None) -> None:
        """Append rows without using Spark's append mode, which would also commit files left by a killed job."""
        writer = self._writer((arrange or self.clustered)(rows))
        if self.exists():
            self.recover()
            self._append_staged(writer, None)
        else:
            writer.save(self.path)

    def overwrite(
        self, rows: DataFrame, arrange: LayoutTransform | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions untouched.

        ``arrange`` distributes the rows across write tasks and defaults to ``clustered``.
        """
        self.recover()
        self._overwrite((arrange or self.clustered)(rows))

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Replace the entire contents of ``partitions`` with ``rows`` in a single pass."""
        self.recover()
        requested = set(partitions)
        existing = {
            partition: folder
            for partition, folder in self._folders().items()
            if partition in requested
        }
        old_files = {
            partition: files.find_first_data_file(self.spark, folder)
            for partition, folder in existing.items()
        }
        self.overwrite(rows, arrange)
        # New files get new names, so a partition that still contains an old file received no rows.
        self._clear(
            [
                partition
                for partition, file in old_files.items()
                if file and files.exists(self.spark, file)
            ]
        )

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop partitions, deleting their directories if the store is in a scratch directory owned by this process.

        Otherwise they are retired (soft-deleted) and logged, and subsequent reads of the store skip them.
        """
        self.recover()
        full_store = self.with_retired()
        for folder in full_store._drop(partitions):
            log.warning("%s is due for removal; please delete it", folder)
        previously_retired = self.retired()
        existing = set(full_store.partitions())
        retired = {
            partition: digest
            for partition, digest in previously_retired.items()
            if partition in existing
        }
        retired |= {
            part: stats.digest
            for part, stats in full_store.file_stats(existing & {*partitions}).items()
        }
        if retired != previously_retired:
            manifest_stem = f"{self.path}/{_RETIRED_DIR}/{len(self._entries(f'{_RETIRED_DIR}/*.json')):08d}"
            files.write_metadata_file(
                self.spark, f"{manifest_stem}.draft", json.dumps(list(retired.items()))
            )
            files.move(self.spark, f"{manifest_stem}.draft", f"{manifest_stem}.json")

    def clear(self, partitions: Collection[Partition]) -> None:
        """Clear partitions that received no rows in an overwrite, since Spark leaves those unchanged.

        They are deleted if the store is in a scratch directory owned by this process, and otherwise
        overwritten with an empty file.
        """
        self.recover()
        self._clear(partitions)

    def _overwrite(self, rows: DataFrame) -> None:
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _drop(self, partitions: Collection[Partition]) -> list[str]:
        return [
            folder
            for folder in self.folders(partitions)
            if not remove_if_owned(self.spark, folder)
        ]

    def _clear(self, partitions: Collection[Partition]) -> None:
        def write_empty(folder: str) -> None:
            empty_df = self.read([]).drop(*self.partition_by)
            empty_df.write.save(
                folder, self.format, "overwrite", **_FORMAT_OPTIONS[self.format]
            )

        if partitions:
            remaining_folders = self.with_retired()._drop(partitions)
            run_concurrently(
                self.spark,
                *(partial(write_empty, folder) for folder in remaining_folders),
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        df = rows.to(self.schema).sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        return (
            df.write.format(self.format)
            .options(**_FORMAT_OPTIONS[self.format])
            .partitionBy(*self.partition_by)
        )

    # Non-idempotent writes. All rows are staged and a commit plan is written next to them before the store is
    # modified. The next writer completes any recorded plan and ignores staged data that has none.

    def rewrite(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        arrange: LayoutTransform = as_given,
        count_files: bool = False,
    ) -> dict[Partition, FileSwap]:
        """Replace the entire contents of ``partitions`` with ``rows``, which may be derived from this store.

        Partitions left without rows are cleared; a plain overwrite would keep their old rows. No shuffle
        occurs unless ``arrange`` repartitions the staged rows to control the output file layout. With
        ``count_files``, the deleted and created file counts of each partition are logged and returned.
        """
        if not partitions:
            return {}
        staging_dir = ScratchDir(self.spark, self._staging)
        try:
            plan = self._stage(staging_dir.path, set(partitions), rows, count_files)
        except Exception:
            staging_dir.remove()
            raise
        self._note(staging_dir.path, plan)
        swaps = self._publish_rewrite(staging_dir.path, plan, arrange)
        staging_dir.remove()
        return swaps

    def append_once(
        self,
        rows: DataFrame,
        batch: MicroBatch,
        max_rows_per_file: int = 0,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Append a micro-batch idempotently, skipping it if it was already committed.

        Spark's file sink gives the same guarantee through its metadata log, but a later erasure or
        compaction would invalidate that log. This method writes plain partition directories instead.
        """
        self.recover()
        last_batch_id = files.read_metadata_file(self.spark, self._receipt(batch))
        if last_batch_id is not None and int(last_batch_id) >= batch.number:
            return
        writer = self._writer((arrange or self.clustered)(rows))
        self._append_staged(
            writer.option("maxRecordsPerFile", max_rows_per_file), batch
        )

    def recover(self) -> bool:
        """Recover interrupted writes and return whether any were found. Call this before reading rows to rewrite.

        Staging directories from earlier processes are never deleted here. They are marked as settled and logged.
        """
        staging_paths = self._entries(_STORE_STAGING_GLOB)
        interrupted = [
            path
            for path in staging_paths
            if not files.exists(self.spark, f"{path}/settled")
        ]
        for staging_path in interrupted:
            plan = json.loads(
                files.read_metadata_file(self.spark, f"{staging_path}/plan.json")
                or "{}"
            )
            if "batch" in plan:
                log.warning("Finishing an interrupted append to %s", self.path)
                self._publish_append(
                    staging_path, plan["batch"] and MicroBatch(*plan["batch"])
                )
            elif plan and self._is_intact(staging_path, plan):
                log.warning("Finishing an interrupted rewrite of %s", self.path)
                replace(
                    self, schema=StructType.fromJson(plan["schema"])
                )._publish_rewrite(staging_path, plan)
            if not remove_if_owned(self.spark, staging_path):
                files.write_metadata_file(self.spark, f"{staging_path}/settled", "")
                log.warning(
                    "%s is no longer needed and may hold copies of rows; please delete it",
                    staging_path,
                )
        return bool(interrupted)

    def leftovers(self) -> list[str]:
        """List the staging directories left in the store by interrupted jobs, including Spark's own."""
        return [
            folder
            for pattern in (_STORE_STAGING_GLOB, *_SPARK_STAGING_GLOBS)
            for folder in self._entries(pattern)
        ]

    def _entries(self, pattern: str) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in files.matching(self.spark, self.path, pattern)
        ]

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staged"

    def _append_staged(self, writer: DataFrameWriter, batch: MicroBatch | None) -> None:
        staging_dir = ScratchDir(self.spark, self._staging)
        writer.save(f"{staging_dir.path}/rows")
        self._note(staging_dir.path, {"batch": batch})
        self._publish_append(staging_dir.path, batch)
        staging_dir.remove()

    def _stage(
        self,
        staging_path: str,
        partitions: set[Partition],
        rows: DataFrame,
        count_files: bool,
    ) -> dict:
        old_file_counts = self._count_files(partitions) if count_files else {}
        # Collect metrics during the write to avoid reading the rows back. Task retries are not double-counted.
        observation = Observation()
        metrics = count("*").alias("rows"), to_json(
            collect_set(array(*self.partition_by))
        ).alias("filled")
        rows.to(self.schema).observe(observation, *metrics).write.parquet(
            f"{staging_path}/rows", compression="zstd"
        )
        staged_partitions = set(map(tuple, json.loads(observation.get["filled"])))
        if unexpected_partitions := staged_partitions - partitions:
            raise ValueError(
                f"rows for partitions that are not being rewritten: {unexpected_partitions}"
            )
        plan = {
            "schema": self.schema.jsonValue(),
            "rows": observation.get["rows"],
            "emptied": list(partitions - staged_partitions),
            "files": list(old_file_counts.items()),
        }
        # Clearing a partition is irreversible, so verify the staged rows instead of trusting the metrics alone.
        if plan["emptied"] and not self._is_intact(staging_path, plan):
            raise OSError(f"rows are missing from {staging_path}")
        return plan

    def _staged(self, staging_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")

    def _is_intact(self, staging_path: str, plan: dict) -> bool:
        """Return whether the staged row count matches the plan.

        Staged rows only go missing after they were published, when a job was interrupted during cleanup.
        """
        return (
            files.exists(self.spark, f"{staging_path}/rows")
            and self._staged(staging_path).count() == plan["rows"]
        )

    def _receipt(self, batch: MicroBatch) -> str:
        return f"{self.path}/_last_batch_{batch.writer}"

    def _note(self, staging_path: str, plan: dict) -> None:
        files.write_metadata_file(
            self.spark, f"{staging_path}/draft.json", json.dumps(plan)
        )
        files.move(
            self.spark, f"{staging_path}/draft.json", f"{staging_path}/plan.json"
        )

    def _publish_rewrite(
        self, staging_path: str, plan: dict, arrange: LayoutTransform = as_given
    ) -> dict[Partition, FileSwap]:
        try:
            self._overwrite(arrange(self._staged(staging_path)))
            self._clear([tuple(partition) for partition in plan["emptied"]])
        except Exception as error:
            raise SwapError(f"could not swap in {staging_path}: {error}") from error
        deleted = {
            tuple(partition): file_count for partition, file_count in plan["files"]
        }
        created = self._count_files(deleted) if deleted else {}
        swaps = {
            partition: FileSwap(deleted[partition], created.get(partition, 0))
            for partition in deleted
        }
        for partition, swap in swaps.items():
            log.info(
                "Rewrote %s of %s: %d files deleted, %d created",
                partition,
                self.path,
                *swap,
            )
        return swaps

    def _publish_append(self, staging_path: str, batch: MicroBatch | None) -> None:
        staged = files.matching(
            self.spark, f"{staging_path}/rows", f"{self._folder_pattern()}/part-*"
        )
        for partition_path, _ in groupby(staged, posixpath.dirname):
            files.make_folder(self.spark, f"{self.path}/{partition_path}")
        # Every move is a copy on an object store, so run the moves concurrently.
        moves = (
            partial(
                files.move,
                self.spark,
                f"{staging_path}/rows/{name}",
                f"{self.path}/{name}",
            )
            for name in staged
        )
        run_file_calls(moves)
        if batch:
            files.write_metadata_file(
                self.spark, self._receipt(batch), str(batch.number)
            )
