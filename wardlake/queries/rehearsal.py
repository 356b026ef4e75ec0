"""Isolated temporary stores for running jobs against a snapshot."""

from functools import partial

from pyspark.sql import SparkSession

from wardlake.operators.events import with_arrival_day
from wardlake.operators.requests import with_filed_month
from wardlake.parallel import run_concurrently
from wardlake.sources import catalog
from wardlake.sources.layout import Stores
from wardlake.sources.scratch import ScratchDir
from wardlake.sources.snapshot import TABLE_TO_STORE, read_table

_STORE_TO_TABLE = {store: table for table, store in TABLE_TO_STORE.items()} | {
    "raw": "raw_lines"
}
_ADD_PARTITION = {"raw": with_arrival_day, "requests": with_filed_month}


def _restore_store(stores: Stores, snapshot: str, name: str, repack: bool) -> None:
    store = getattr(stores, name)
    df = read_table(stores.spark, snapshot, _STORE_TO_TABLE[name])
    cluster_fn = store.clustered if repack else store.clustered_if_scattered
    store.append(_ADD_PARTITION[name](df) if name in _ADD_PARTITION else df, cluster_fn)


class Sandbox:
    """Stores in a dedicated scratch directory that exists for the lifetime of the application.

    Stores named in ``stores_to_restore`` are loaded from the snapshot; the rest start empty.
    With ``repack=False``, a large table is restored without a shuffle, at the cost of multiple files per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot: str,
        *stores_to_restore: str,
        repack: bool = True,
    ):
        self._folder = ScratchDir.for_session(spark)
        self.stores = Stores.under(spark, self._folder.path)
        run_concurrently(
            spark,
            *(
                partial(_restore_store, self.stores, snapshot, name, repack)
                for name in stores_to_restore
            ),
        )

    def path(self, name: str) -> str:
        """Return a sandbox path for a checkpoint or other output that does not belong to a store."""
        return f"{self._folder.path}/{name}"

    def table_name(self, name: str) -> str:
        """Qualify a table name with this sandbox's catalog schema to avoid collisions with real tables."""
        catalog.create_schema(
            self.stores.spark, self._folder.name, self.path("catalog")
        )
        return f"{self._folder.name}.{name}"
