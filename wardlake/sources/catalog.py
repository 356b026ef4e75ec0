"""Catalog tables over partition directories, so that SQL users and jobs can look up a store by name."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.parallel import run_concurrently
from wardlake.schemas import (
    DAY_COLUMNS,
    DAY_PARTITION_SCHEMA,
    LAKE_SCHEMA,
    SUBJECT_COLUMN,
    TEXT,
    record,
)
from wardlake.sources import files
from wardlake.sources.buckets import resolve_layout
from wardlake.sources.store import Partition, Store, parse_partition

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogChanges:
    created: bool
    added_columns: list[str]
    added_partitions: set[Partition]
    vanished_partitions: set[Partition]


def discover_store(spark: SparkSession, path: str) -> Store | None:
    """Infer a store from day-partitioned Parquet files by merging their schemas. Return None if there are no files."""
    store = resolve_layout(
        Store(spark, path, DAY_PARTITION_SCHEMA, evolves=True)
    ).with_stored_columns()
    return None if store.schema == DAY_PARTITION_SCHEMA else store


def crawl(spark: SparkSession, path: str, table: str) -> CatalogChanges:
    """Sync a catalog table with the lake under ``path``. An empty lake falls back to the declared schema."""
    return register(
        discover_store(spark, path) or resolve_layout(Store(spark, path, LAKE_SCHEMA)),
        table,
    )


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog schema if it does not exist."""
    if location:
        spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            args=[name, location],
        )
    else:
        spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", args=[name])


def register(store: Store, table: str) -> CatalogChanges:
    """Create an external table for the store if absent, then add new columns and partitions.

    Partitions whose directories are missing are logged and stay registered; they read as empty. Retired partitions
    are dropped from the table.
    """
    spark, store = store.spark, store.physical()
    created = not spark.catalog.tableExists(table)
    if created:
        _create_table(store, table)
    elif _qualify_path(
        spark, _describe_table(spark, table)["Location"]
    ) != _qualify_path(spark, store.path):
        raise ValueError(
            f"table {table} already describes another location than {store.path}"
        )

    existing_columns = spark.table(table).columns
    new_columns = StructType(
        [column for column in store.schema if column.name not in existing_columns]
    )
    if new_columns:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(?) ADD COLUMNS ({new_columns.toDDL()})",
            args=[table],
        )

    stored = set(store.partitions())
    registered = _list_registered_partitions(spark, table)
    if stored - registered:
        spark.catalog.recoverPartitions(table)
    if retired := set(store.only_retired().partitions()):
        _unregister_partitions(
            spark,
            table,
            store.partition_by,
            retired & _list_registered_partitions(spark, table),
        )
        registered -= retired
    for partition in sorted(registered - stored, key=str):
        log.warning("Partition %s of %s has no folder any more", partition, table)
    spark.catalog.refreshTable(table)
    return CatalogChanges(
        created, new_columns.names, stored - registered, registered - stored
    )


def add_partitions(table: str, external_store: Store) -> None:
    """Register the partitions of a store located outside the table's root directory."""
    if partitions := external_store.partitions():
        locations = zip(partitions, external_store.folders(partitions), strict=True)
        clauses = (
            f"{_build_partition_clause(external_store.partition_by, partition)} LOCATION {_to_sql_literal(path)}"
            for partition, path in locations
        )
        external_store.spark.sql(
            f"ALTER TABLE IDENTIFIER(?) ADD {' '.join(clauses)}", args=[table]
        )


def open_lake(spark: SparkSession, table: str) -> Store:
    """Open a lake using the schema, day partitions and partition locations registered in the catalog."""
    details = _describe_table(spark, table)
    columns = spark.catalog.listColumns(table)
    schema = record(
        **{
            column.name: TEXT if column.name in DAY_COLUMNS else column.dataType
            for column in spark.table(table).schema
        }
    )
    path = _qualify_path(spark, details["Location"])
    if (
        details.get("Provider", "").lower() != "parquet"
        or tuple(c.name for c in columns if c.isPartition) != DAY_COLUMNS
    ):
        raise ValueError(
            f"{table} is no Parquet table that is partitioned by {', '.join(DAY_COLUMNS)}"
        )

    def resolve_location(partition: Partition) -> tuple[Partition, str]:
        return partition, _qualify_path(
            spark,
            _describe_table(
                spark, table, _build_partition_clause(DAY_COLUMNS, partition)
            )["Location"],
        )

    locations = run_concurrently(
        spark,
        *(
            partial(resolve_location, partition)
            for partition in _list_registered_partitions(spark, table)
        ),
    )
    return CatalogStore(
        spark,
        path,
        schema,
        sort_by=(SUBJECT_COLUMN,),
        table=table,
        locations=dict(locations),
    )


@dataclass(frozen=True)
class CatalogStore(Store):
    """A store backed by a catalog table's partitions, including custom locations. Rewrites keep the table in sync."""

    table: str = ""
    locations: Mapping[Partition, str] = field(default_factory=dict)

    def with_stored_columns(
        self, partitions: Collection[Partition] | None = None
    ) -> Self:
        """Raise if the files have columns missing from the table schema, since a rewrite would drop them."""
        paths = self.folders(self.locations if partitions is None else partitions)
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        if paths and (
            extra_columns := set(reader.parquet(*paths).columns)
            - set(self.schema.names)
        ):
            raise ValueError(
                f"{self.table} lacks the stored columns {', '.join(sorted(extra_columns))}; add them first"
            )
        return self

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self._only(partitions, self.spark.table(self.table).to(self.schema))

    def _folders(self) -> dict[Partition, str]:
        return {} if self.shows == "retired" else dict(self.locations)

    def _overwrite(self, df: DataFrame) -> None:
        def write_partition(partition: Partition) -> None:
            partition_df = (
                df.filter(self.is_in([partition]))
                .drop(*DAY_COLUMNS)
                .sortWithinPartitions(*self.sort_by)
            )
            partition_df.write.parquet(
                self.locations[partition], "overwrite", compression="snappy"
            )

        default_locations = Store._folders(self.with_retired())
        custom_partitions = [
            partition
            for partition in self.partitions_of(df)
            if default_locations.get(partition) != self.locations[partition]
        ]
        write_default_partitions = partial(
            Store._overwrite, self, df.filter(~self.is_in(custom_partitions))
        )
        run_concurrently(
            self.spark,
            write_default_partitions,
            *(partial(write_partition, partition) for partition in custom_partitions),
        )

    def _clear(self, partitions: Collection[Partition]) -> None:
        Store._clear(self, partitions)
        registered = set(partitions) & set(self.locations)
        deleted = [
            partition
            for partition in registered
            if not files.exists(self.spark, self.locations[partition])
        ]
        _unregister_partitions(self.spark, self.table, DAY_COLUMNS, deleted)
        self.spark.catalog.refreshTable(self.table)


def _create_table(store: Store, table: str) -> None:
    schema_name, _, _ = table.rpartition(".")
    if schema_name:
        create_schema(store.spark, schema_name)
    store.spark.sql(
        f"CREATE TABLE IDENTIFIER(?) ({store.schema.toDDL()}) USING {store.format} "
        f"PARTITIONED BY ({', '.join(store.partition_by)}) LOCATION ?",
        args=[table, _qualify_path(store.spark, store.path)],
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = files.resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _describe_table(
    spark: SparkSession, table: str, partition_clause: str = ""
) -> dict[str, str]:
    """Return catalog metadata for a table or partition. A partition's location is listed first and takes precedence."""
    rows = spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER(?) {partition_clause}", args=[table]
    ).collect()
    start = next(
        index for index, row in enumerate(rows) if row.col_name.startswith("# Detailed")
    )
    details = {row.col_name: row.data_type for row in reversed(rows[start:])}
    return details | {"Location": unquote(details.get("Location", ""))}


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _build_partition_clause(columns: Collection[str], partition: Partition) -> str:
    pairs = (
        f"{name} = {_to_sql_literal(value)}"
        for name, value in zip(columns, partition, strict=True)
    )
    return f"PARTITION ({', '.join(pairs)})"


def _unregister_partitions(
    spark: SparkSession,
    table: str,
    columns: Collection[str],
    partitions: Collection[Partition],
) -> None:
    """Drop partitions from an external table. Managed tables are skipped because the drop would delete their files."""
    if partitions and _describe_table(spark, table)["Type"] == "EXTERNAL":
        clauses = ", ".join(
            _build_partition_clause(columns, partition) for partition in partitions
        )
        spark.sql(f"ALTER TABLE IDENTIFIER(?) DROP IF EXISTS {clauses}", args=[table])


def _list_registered_partitions(spark: SparkSession, table: str) -> set[Partition]:
    rows = spark.sql("SHOW PARTITIONS IDENTIFIER(?)", args=[table]).collect()
    return {parse_partition(row.partition) for row in rows}
