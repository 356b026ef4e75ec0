"""Scratch directories on shared storage, so that intermediate results survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
NAME_PREFIX = "wardlake_"

_owned_scratch_dirs: dict[str, str] = {}


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a path at or under a scratch directory created by this process. Return whether the path was owned.

    All deletes go through this function, so a bad argument or setting cannot make a job remove anything else.
    """
    segments = path.split("/")
    for depth, name in enumerate(segments, start=1):
        if (
            _owned_scratch_dirs.get(name) == "/".join(segments[:depth])
            and ".." not in segments[depth:]
        ):
            fs, hadoop_path = files.resolve(spark, path)
            if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
                raise OSError(f"could not remove {path}")
            _owned_scratch_dirs.pop(segments[-1], None)
            return True
    return False


class ScratchDir:
    """A randomly named temporary directory that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self.name = NAME_PREFIX + uuid4().hex
        self.path = f"{parent or get_scratch_root(spark)}/{self.name}"
        self._system, self._location = files.resolve(spark, self.path)
        self._system.mkdirs(self._location)
        _owned_scratch_dirs[self.name] = self.path

    @classmethod
    def for_session(cls, spark: SparkSession) -> Self:
        """Create a directory that is deleted on application exit, for data backing a returned DataFrame."""
        scratch_dir = cls(spark)
        scratch_dir._system.deleteOnExit(scratch_dir._location)
        return scratch_dir

    def table(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write rows to Parquet and read them back. This truncates lineage and gives the planner size statistics."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(path, compression=compression)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        remove_if_owned(self.spark, self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet files that are kept until the application exits."""
    return ScratchDir.for_session(rows.sparkSession).table(rows, compression)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
