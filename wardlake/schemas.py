"""Explicit schemas for every feed, store and document. No schema is inferred on the hot path."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN, TIME = BooleanType(), TimestampType()

SUBJECT_COLUMN = "patient_id_hash"
DAY_COLUMNS = ("year", "month", "day")
VITAL_COLUMNS = (
    "heart_rate",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "temperature_celsius",
    "oxygen_saturation",
)


def record(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a StructType from the fields of ``base`` followed by the given fields as nullable columns."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


_DAY_FIELDS = dict.fromkeys(DAY_COLUMNS, TEXT)
_VITAL_FIELDS = dict.fromkeys(VITAL_COLUMNS, DOUBLE)
_METADATA_FIELDS = {"source": TEXT, "version": TEXT, "is_test": BOOLEAN}

DAY_PARTITION_SCHEMA = record(**_DAY_FIELDS)

# Events and the stores they are curated into.

EVENT_SCHEMA = record(
    record_id=TEXT,
    patient_id=TEXT,
    timestamp=TEXT,
    event_type=TEXT,
    data=record(**_VITAL_FIELDS),
    metadata=record(**_METADATA_FIELDS, scenario=TEXT),
)
DELIVERED_EVENT_SCHEMA = record(EVENT_SCHEMA, delivery_id=LONG, arrived_at=TIME)
DELIVERED_LINE_SCHEMA = record(delivery_id=LONG, arrived_at=TIME, line=TEXT)
LANDED_LINE_SCHEMA = record(**_DAY_FIELDS, line=TEXT)
DEAD_LETTER_SCHEMA = record(**_DAY_FIELDS, error_type=TEXT, line=TEXT)

LAKE_SCHEMA = record(
    record_id=TEXT,
    timestamp=TIME,
    event_type=TEXT,
    **_VITAL_FIELDS,
    **_METADATA_FIELDS,
    patient_id_hash=TEXT,
    processed_at=TIME,
    **_DAY_FIELDS,
)
QUARANTINE_SCHEMA = record(
    record_id=TEXT,
    patient_id=TEXT,
    timestamp=TIME,
    event_type=TEXT,
    **_VITAL_FIELDS,
    **_METADATA_FIELDS,
    patient_id_hash=TEXT,
    quarantine_reason=TEXT,
    quarantined_at=TEXT,
    **_DAY_FIELDS,
)
WAREHOUSE_SCHEMA = record(
    record_id=TEXT,
    patient_id_hash=TEXT,
    timestamp=TIME,
    event_type=TEXT,
    heart_rate=INT,
    blood_pressure_systolic=INT,
    blood_pressure_diastolic=INT,
    temperature_celsius=DecimalType(4, 2),
    oxygen_saturation=DecimalType(5, 2),
    **_METADATA_FIELDS,
    processed_at=TIME,
    **_DAY_FIELDS,
    loaded_at=TIME,
)
WAREHOUSE_REJECT_SCHEMA = record(LAKE_SCHEMA, delivery_id=LONG, reject_reason=TEXT)
FIRST_DELIVERY_SCHEMA = record(
    delivery_id=LONG,
    record_id=TEXT,
    arrived_at=TIME,
    patient_id_hash=TEXT,
    heart_rate=DOUBLE,
    **_DAY_FIELDS,
)
CURATION_RUN_SCHEMA = record(
    **_DAY_FIELDS,
    total_records=LONG,
    malformed_lines=LONG,
    valid_records=LONG,
    quarantined_records=LONG,
    warehouse_rows=LONG,
    validation_rate=DOUBLE,
    blocked_records=LONG,
    files_digest=LONG,
    processed_at=TIME,
    written_at=TIME,
)
INDEX_ENTRY_SCHEMA = record(
    **_DAY_FIELDS,
    n_words=LONG,
    words=ArrayType(record(place=LONG, bits=LONG)),
    files_digest=LONG,
)
RETENTION_ENTRY_SCHEMA = record(store=TEXT, **_DAY_FIELDS, as_of=TEXT)

# Erasure requests, their change feed and their audit log.

REQUEST_SCHEMA = record(
    request_id=TEXT,
    patient_id_hash=TEXT,
    status=TEXT,
    requested_at=TEXT,
    updated_at=TEXT,
    requester=TEXT,
    completed_at=TEXT,
    error_message=TEXT,
    audit_log=TEXT,
)
_IMAGE_SCHEMA = record(**dict.fromkeys(REQUEST_SCHEMA.names, record(s=TEXT)))
REQUEST_CHANGE_SCHEMA = record(
    sequence_number=LONG,
    eventname=TEXT,
    changed_at=TIME,
    dynamodb=record(newimage=_IMAGE_SCHEMA, oldimage=_IMAGE_SCHEMA),
)
EVENT_NAMES = ("INSERT", "MODIFY", "REMOVE")
_DELIVERED_IMAGE_SCHEMA = record(**dict.fromkeys(REQUEST_SCHEMA.names, record(S=TEXT)))
DELIVERED_CHANGE_SCHEMA = record(
    eventName=TEXT,
    dynamodb=record(
        SequenceNumber=TEXT,
        ApproximateCreationDateTime=TEXT,
        NewImage=_DELIVERED_IMAGE_SCHEMA,
        OldImage=_DELIVERED_IMAGE_SCHEMA,
    ),
)
REQUEST_VERSION_SCHEMA = record(
    request_id=TEXT,
    version_no=INT,
    sequence_number=LONG,
    valid_from=TIME,
    valid_to=TIME,
    ended_by=TEXT,
    **dict.fromkeys(REQUEST_SCHEMA.names[1:], TEXT),
)

REWRITE_DETAIL_SCHEMA = record(
    partition=TEXT,
    original_files_deleted=LONG,
    new_files_created=LONG,
    status=TEXT,
    error=TEXT,
)
AUDIT_STEP_SCHEMA = record(
    step=TEXT,
    partitions_found=LONG,
    partitions=ArrayType(DAY_PARTITION_SCHEMA),
    partitions_rewritten=LONG,
    details=ArrayType(REWRITE_DETAIL_SCHEMA),
    rows_deleted=LONG,
    completed_at=TEXT,
)
AUDIT_LOG_SCHEMA = record(
    request_id=TEXT,
    started_at=TEXT,
    steps=ArrayType(AUDIT_STEP_SCHEMA),
    completed_at=TEXT,
    duration_seconds=DOUBLE,
)
DAY_COUNT_SCHEMA = record(**_DAY_FIELDS, n_rows=LONG)
JOURNAL_ENTRY_SCHEMA = record(
    request_id=TEXT,
    patient_id_hash=TEXT,
    status=TEXT,
    partitions=ArrayType(DAY_PARTITION_SCHEMA),
    lake_rows=LONG,
    lake_rows_by_day=ArrayType(DAY_COUNT_SCHEMA),
    warehouse_rows=LONG,
    error_message=TEXT,
    audit_log=TEXT,
    recorded_at=TIME,
)

# Monitoring and load tests.

METRIC_POINT_SCHEMA = record(
    ts=TIME, name=TEXT, value=DOUBLE, unit=TEXT, environment=TEXT
)
JOB_RUN_SCHEMA = record(
    job_run_id=TEXT,
    scenario_id=TEXT,
    run_date=DateType(),
    job_run_state=TEXT,
    started_on=TIME,
    completed_on=TIME,
    execution_time=INT,
    allocated_capacity=INT,
    rows_before=LONG,
    rows_after=LONG,
    error_message=TEXT,
)
STORED_OBJECT_SCHEMA = record(
    object_key=TEXT,
    version_id=TEXT,
    is_latest=BOOLEAN,
    size_bytes=LONG,
    last_modified=TIME,
)

MANIFEST_SCHEMA = record(
    scenario_id=TEXT,
    scenario_name=TEXT,
    generated_at=TEXT,
    total_records=LONG,
    total_partitions=LONG,
    patients=ArrayType(
        record(
            patient_id=TEXT,
            patient_id_hash=TEXT,
            date_range=record(start=TEXT, end=TEXT),
            partition_count=INT,
        )
    ),
)
LOAD_TEST_RESULT_SCHEMA = record(
    patient_id=TEXT,
    patient_id_hash=TEXT,
    request_id=TEXT,
    status=TEXT,
    partition_count=LONG,
    total_duration_seconds=DOUBLE,
    error=TEXT,
)
RESULT_DOCUMENT_SCHEMA = record(
    benchmark_date=TEXT,
    environment=TEXT,
    scenarios=ArrayType(
        record(
            scenario_id=TEXT,
            scenario_name=TEXT,
            total_partitions=LONG,
            tested_patients=LONG,
            results=ArrayType(LOAD_TEST_RESULT_SCHEMA),
        )
    ),
)
