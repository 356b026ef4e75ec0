"""Test data builders and helpers. All patients, readings, requests and the salt are synthetic."""

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake import Store
from wardlake.sources.snapshot import TABLE_SCHEMAS

SALT = "a-salt-made-up-for-the-tests-only"
NOW = datetime(2025, 6, 1, 12, tzinfo=UTC)


class SimulatedCrash(BaseException):
    """Simulates the process being killed, so it is not caught by ``except Exception``."""


def subject(patient_id: str, salt: str = SALT) -> str:
    return hashlib.sha256((patient_id + salt).encode()).hexdigest()


def may_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, 5, day, hour, minute, tzinfo=UTC)


def partition(day: int) -> tuple[str, str, str]:
    return "2025", "05", f"{day:02d}"


def partition_values(day: int) -> dict[str, str]:
    return dict(zip(("year", "month", "day"), partition(day), strict=True))


def event(
    record_id: str | None,
    patient_id: str | None,
    heart_rate: object = 70,
    **fields: object,
) -> dict:
    base_fields = {
        "record_id": record_id,
        "patient_id": patient_id,
        "timestamp": "2025-04-30T08:00:00Z",
    }
    return base_fields | {"data": {"heart_rate": heart_rate}} | fields


def make_delivery(delivery_id: int, day: int, content: dict | str) -> dict:
    """Build a delivery record from a decoded event or a raw line of text."""
    payload = {"line": content} if isinstance(content, str) else content
    return {"delivery_id": delivery_id, "arrived_at": may_timestamp(day, 23)} | payload


def make_landed_row(day: int, content: dict | str) -> dict:
    return partition_values(day) | {
        "line": content if isinstance(content, str) else json.dumps(content)
    }


def make_reading(
    record_id: str | None, subject_hash: str | None, day: int, **fields: object
) -> dict:
    """Build a row compatible with the lake, warehouse and quarantine schemas."""
    base_fields = {
        "record_id": record_id,
        "patient_id_hash": subject_hash,
        "timestamp": may_timestamp(day),
    }
    return (
        base_fields
        | {"heart_rate": 70, "processed_at": may_timestamp(day)}
        | partition_values(day)
        | fields
    )


def make_change_record(
    sequence_number: int,
    request_id: str | None,
    subject_hash: str | None,
    status: str = "APPROVED",
    kind: str = "INSERT",
) -> dict:
    attributes = {
        "request_id": request_id,
        "patient_id_hash": subject_hash,
        "status": status,
    }
    image = {name: {"s": value} for name, value in attributes.items()}
    images = {"oldimage" if kind == "REMOVE" else "newimage": image}
    return {
        "sequence_number": sequence_number,
        "eventname": kind,
        "changed_at": may_timestamp(20, 0, sequence_number % 60),
        "dynamodb": images,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def append_rows(store: Store, rows: Iterable[dict]) -> None:
    store.append(make_df(store.spark, store.schema, rows))


def write_snapshot(snapshot_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet snapshot with the given rows and return its path. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of scalars if a single column is requested."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def list_data_files(store: Store, day: int | None = None) -> set[Path]:
    partition_glob = "year=*/month=*/day=" + ("*" if day is None else f"{day:02d}")
    return set(Path(store.path).glob(f"{partition_glob}/part-*"))


@contextmanager
def failing(
    owner: object, name: str, error: BaseException, after_calls: int = 0
) -> Iterator[None]:
    """Patch a function to run normally for ``after_calls`` calls and raise ``error`` on every later call."""
    original, calls = getattr(owner, name), []

    def wrapper(*args: object, **kwargs: object) -> object:
        calls.append(args)
        if len(calls) > after_calls:
            raise error
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, wrapper):
        yield


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files, read one file per micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            _to_arrow_table(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(str(self.folder))

    def stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(self.folder))
        )
