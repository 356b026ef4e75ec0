"""Hadoop file system helpers for operations that DataFrame readers and writers do not provide."""

from collections.abc import Sequence
from contextlib import closing
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    """Return Hadoop's ``Path`` class and configuration. Cached because the lookup takes seven JVM calls."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path is only accessible through Hadoop."""
    fs, hadoop_path = resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def _glob_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, JavaObject]:
    fs, glob_path = resolve(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(glob_path) or []
    return {
        "/".join(status.getPath().toString().split("/")[-depth:]): status
        for status in statuses
    }


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    return sorted(_glob_statuses(spark, folder, pattern))


def get_modification_times(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, float]:
    """Return the modification time, in epoch seconds, of each relative path matching a glob pattern."""
    return {
        name: status.getModificationTime() / 1000
        for name, status in _glob_statuses(spark, folder, pattern).items()
    }


def _list_data_files(spark: SparkSession, folder: str) -> Sequence[JavaObject]:
    """List a directory, excluding the hidden entries that Spark readers skip."""
    fs, glob_path = resolve(spark, f"{folder}/[!_.]*")
    return fs.globStatus(glob_path) or []


def count_data_files(spark: SparkSession, folder: str) -> int:
    return len(_list_data_files(spark, folder))


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    statuses = _list_data_files(spark, folder)
    return f"{folder}/{statuses[0].getPath().getName()}" if statuses else None


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target's parent directory must exist."""
    fs, source_path = resolve(spark, source)
    if not fs.rename(source_path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_metadata_file(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small metadata file."""
    write_bytes(spark, path, text.encode())


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small metadata file, or None if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None
