"""Warehouse loads: daily partition overwrites, record-level upserts and backfills from the lake."""

import logging
from collections.abc import Collection
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from wardlake.operators import curation
from wardlake.parallel import run_concurrently
from wardlake.plans import edits
from wardlake.schemas import SUBJECT_COLUMN
from wardlake.sources import catalog
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import cached
from wardlake.sources.store import LayoutTransform, Partition, Store

log = logging.getLogger(__name__)


def load_days(
    stores: Stores,
    lake_rows: DataFrame,
    loaded_at: datetime,
    days: Collection[Partition] | None = None,
    arrange: LayoutTransform | None = None,
) -> None:
    """Overwrite each day in ``lake_rows`` with its valid rows, and write the rest to rejects with a reason.

    ``lake_rows`` is computed once. Pass ``days`` if it is already cached and its partitions are known; any listed
    partition without rows is emptied. See ``Store.overwrite`` for ``arrange``.
    """
    with stores.writing(), cached(lake_rows) if days is None else nullcontext():
        days = stores.lake.partitions_of(lake_rows) if days is None else days
        run_concurrently(
            stores.spark,
            lambda: stores.warehouse.replace_partitions(
                days, curation.warehouse_rows(lake_rows, loaded_at), arrange
            ),
            lambda: stores.rejects.replace_partitions(
                days, curation.rejected_rows(lake_rows)
            ),
        )


def load_table(
    stores: Stores, lake_rows: DataFrame, loaded_at: datetime, table: str
) -> DataFrame:
    """Run ``load_days`` and register the warehouse as a catalog table, creating the table if it does not exist."""
    load_days(stores, lake_rows, loaded_at)
    catalog.register(stores.warehouse, table)
    return stores.spark.table(table).select(*stores.warehouse.schema.names)


def merge_readings(warehouse: Store, lake_rows: DataFrame, loaded_at: datetime) -> None:
    """Upsert by record id, using each record's latest delivery that meets the warehouse constraints."""
    latest = curation.latest_deliveries(curation.warehouse_rows(lake_rows, loaded_at))
    edits.upsert(warehouse, latest, ["record_id"], repack=False)


def reload_missing_days(
    stores: Stores, lake: DataFrame, loaded_at: datetime
) -> set[Partition]:
    """Backfill and return the lake partitions that are missing from the warehouse."""
    stores.warehouse.recover()
    missing = set(stores.lake.partitions_of(lake)) - set(
        stores.warehouse.partitions_of(stores.warehouse.read())
    )
    rows = lake.filter(stores.lake.is_in(missing))
    stores.rejects.replace_partitions(missing, curation.rejected_rows(rows))
    # A partially written partition would no longer count as missing, so stage the load to make it recoverable.
    stores.warehouse.rewrite(missing, curation.warehouse_rows(rows, loaded_at))
    log.info("Loaded %d missing days into %s", len(missing), stores.warehouse.path)
    return missing


def cluster_by_subject(
    rows: DataFrame, target: Store, table: str, slices: int | None = None
) -> None:
    """Publish warehouse rows as a catalog table, hash-partitioned into slices by subject and sorted by time.

    Unlike a bucket, a slice is written by a number of tasks that scales with its size: each writes a time range, and
    the files are numbered in that order. This keeps a skewed subject from causing a straggler task. The default
    is two slices per core. ``target`` is the ``subject_slices`` store, which is covered by erasure.
    """
    spark = rows.sparkSession
    slices = slices or 2 * spark.sparkContext.defaultParallelism

    def repartition_by_range(df: DataFrame) -> DataFrame:
        return df.withColumn("tie", spark_partition_id()).repartitionByRange(
            "slice", *target.sort_by, "tie"
        )

    sliced = rows.withColumn("slice", _slice_id(col(SUBJECT_COLUMN), slices))
    target.replace_partitions(target.partitions(), sliced, repartition_by_range)
    catalog.register(target, table)
    spark.sql(
        f"ALTER TABLE IDENTIFIER(?) SET TBLPROPERTIES ('slices' = '{slices:d}')",
        args=[table],
    )


def subject_readings(spark: SparkSession, table: str, subject: str) -> DataFrame:
    """Return one subject's rows from a table written by ``cluster_by_subject``, pruning all other slices."""
    slices = int(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?) ('slices')", args=[table])
        .first()
        .value
    )
    return spark.table(table).filter(
        (col("slice") == _slice_id(lit(subject), slices))
        & (col(SUBJECT_COLUMN) == subject)
    )


def _slice_id(subject: Column, slices: int) -> Column:
    return pmod(xxhash64(subject), lit(slices)).cast("string")
