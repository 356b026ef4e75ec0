"""Locations, partitioning and sort order of the stores in a deployment."""

import posixpath
from contextlib import AbstractContextManager
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardlake import schemas
from wardlake.schemas import DAY_COLUMNS, LONG, SUBJECT_COLUMN, TEXT, record
from wardlake.sources.buckets import resolve_layout
from wardlake.sources.leases import lease
from wardlake.sources.store import Store

# Sorting by subject keeps min/max statistics tight, so filtering on a few subjects skips most Parquet pages.
SUBJECT_SORT_COLUMNS = (SUBJECT_COLUMN, "timestamp")
# Stores whose daily partitions can be bucketed by subject.
BUCKETABLE_STORES = ("lake", "archive", "warehouse")


@dataclass(frozen=True)
class Stores:
    """The stores shared by all jobs.

    raw:               landed JSON lines, partitioned by arrival day
    errors:            dead-letter lines that are not events, partitioned by error type and arrival day
    lake:              valid, pseudonymized readings
    index:             a Bloom filter of the subjects in each daily lake partition; optional
    archive:           daily lake partitions past the hot retention period
    quarantine:        invalid readings, which still contain the raw patient id
    warehouse:         valid readings cast to the analytics types
    rejects:           valid readings that do not fit the warehouse schema
    subject_slices:    a copy of the warehouse, distributed by subject and sorted by time; optional
    first_deliveries:  the first delivery of each record in the event stream; optional
    curation_runs:     a summary of each curated day
    job_runs:          the timing and outcome of each daily curation run
    retention_log:     the partitions expired or archived by each retention run
    requests:          the latest state of each erasure request
    request_history:   the full version history of each request; optional
    rejected_requests: approved requests missing an id or a subject
    feed_errors:       change feed documents and records that could not be processed
    journal:           an append-only log of erasure attempts and their findings
    blocked:           subjects erased by the combined curation and erasure stream
    metrics:           metric data points from the erasure job
    """

    raw: Store
    errors: Store
    lake: Store
    index: Store
    archive: Store
    quarantine: Store
    warehouse: Store
    rejects: Store
    subject_slices: Store
    first_deliveries: Store
    curation_runs: Store
    job_runs: Store
    retention_log: Store
    requests: Store
    request_history: Store
    rejected_requests: Store
    feed_errors: Store
    journal: Store
    blocked: Store
    metrics: Store

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def writing(self) -> AbstractContextManager[None]:
        """Wait for and hold the write lease. The holder may treat any existing staged write as interrupted."""
        return self._lease("writing")

    def curating(self) -> AbstractContextManager[None]:
        """Wait for and hold the exclusive curation lease. Acquire it before ``writing``, never after."""
        return self._lease("curating")

    def _lease(self, name: str) -> AbstractContextManager[None]:
        # Keep leases next to the lake so that all jobs using that lake share them, even if their roots differ.
        return lease(
            self.spark,
            posixpath.join(posixpath.dirname(self.lake.path), "_leases", name),
        )

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def under(cls, spark: SparkSession, root: str, **locations: str) -> Self:
        """Configure each store at ``<root>/<name>``, unless ``locations`` overrides its path."""
        if unknown_names := set(locations) - set(cls.names()):
            raise ValueError(f"no such store: {', '.join(sorted(unknown_names))}")

        def build_store(
            name: str, schema: StructType, **options: object
        ) -> tuple[str, Store]:
            path = locations.get(name, f"{root.rstrip('/')}/{name}")
            base_store = Store(spark, path.rstrip("/"), schema, **options)
            return name, (
                resolve_layout(base_store) if name in BUCKETABLE_STORES else base_store
            )

        def build_monthly_store(
            name: str, schema: StructType, month_col: str, sort_col: str
        ) -> tuple[str, Store]:
            return build_store(
                name,
                record(schema, **{month_col: TEXT}),
                partition_by=(month_col,),
                sort_by=(sort_col,),
            )

        rejected_request_schema = record(
            sequence_number=LONG, request_id=TEXT, masked_hash=TEXT
        )
        feed_error_schema = record(
            file_name=TEXT, sequence_number=LONG, event_name=TEXT, verdict=TEXT
        )
        slice_schema = record(schemas.WAREHOUSE_SCHEMA, slice=TEXT)
        stores = [
            build_store("raw", schemas.LANDED_LINE_SCHEMA, format="text"),
            build_store(
                "errors",
                schemas.DEAD_LETTER_SCHEMA,
                format="text",
                partition_by=("error_type", *DAY_COLUMNS),
            ),
            build_store(
                "lake", schemas.LAKE_SCHEMA, sort_by=SUBJECT_SORT_COLUMNS, evolves=True
            ),
            build_store("index", schemas.INDEX_ENTRY_SCHEMA),
            build_store(
                "archive",
                schemas.LAKE_SCHEMA,
                sort_by=SUBJECT_SORT_COLUMNS,
                evolves=True,
            ),
            build_store(
                "quarantine",
                schemas.QUARANTINE_SCHEMA,
                sort_by=SUBJECT_SORT_COLUMNS,
                evolves=True,
            ),
            build_store(
                "warehouse",
                schemas.WAREHOUSE_SCHEMA,
                sort_by=SUBJECT_SORT_COLUMNS,
                evolves=True,
            ),
            build_store("rejects", schemas.WAREHOUSE_REJECT_SCHEMA),
            build_store(
                "subject_slices",
                slice_schema,
                partition_by=("slice",),
                sort_by=("timestamp", SUBJECT_COLUMN),
            ),
            build_store(
                "first_deliveries",
                schemas.FIRST_DELIVERY_SCHEMA,
                sort_by=("record_id",),
            ),
            build_store("curation_runs", schemas.CURATION_RUN_SCHEMA),
            build_monthly_store(
                "job_runs", schemas.JOB_RUN_SCHEMA, "run_month", "started_on"
            ),
            build_store(
                "retention_log", schemas.RETENTION_ENTRY_SCHEMA, partition_by=("as_of",)
            ),
            build_monthly_store(
                "requests", schemas.REQUEST_SCHEMA, "filed_month", "request_id"
            ),
            build_monthly_store(
                "rejected_requests",
                rejected_request_schema,
                "changed_month",
                "sequence_number",
            ),
            build_monthly_store(
                "request_history",
                schemas.REQUEST_VERSION_SCHEMA,
                "begun_month",
                "request_id",
            ),
            build_monthly_store(
                "feed_errors", feed_error_schema, "seen_month", "file_name"
            ),
            build_monthly_store(
                "journal", schemas.JOURNAL_ENTRY_SCHEMA, "recorded_month", "request_id"
            ),
            build_monthly_store(
                "blocked", record(patient_id_hash=TEXT), "blocked_month", SUBJECT_COLUMN
            ),
            build_monthly_store(
                "metrics",
                record(schemas.METRIC_POINT_SCHEMA, sequence_number=LONG),
                "metric_month",
                "ts",
            ),
        ]
        return cls(**dict(stores))
