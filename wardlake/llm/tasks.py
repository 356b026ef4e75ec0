"""Helpers for running Arrow and NumPy code in Spark tasks with bounded memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.sources import files
from wardlake.sources.scratch import ScratchDir

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

CHUNK_BYTES = 2 * 1024 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = ScratchDir.for_session(spark)
    zip_path = f"{scratch_dir.path}/{scratch_dir.name}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        # Adding a fixed per-row overhead also caps the number of rows in a chunk.
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + 256, dtype=np.int64
        )
        start = 0
        while start < len(cumulative_bytes):
            consumed_bytes = cumulative_bytes[start - 1] if start else 0
            stop = max(
                start + 1,
                int(
                    np.searchsorted(
                        cumulative_bytes, consumed_bytes + max_bytes, side="right"
                    )
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop
        pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return a DataFrame with the given schema."""
    arrow_schema = _prepare(df, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of about 2 MB. Schema columns it does not return are passed through from the input."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, sized_by):
            yield {
                **dict(zip(chunk.column_names, chunk.columns, strict=True)),
                **func(chunk),
            }

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def _prepare(df: DataFrame, schema: str) -> pa.Schema:
    ship_library(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))
