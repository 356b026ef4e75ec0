"""Shared DuckDB SQL fragments used by the ``*_sql`` modules to define each query's result with default parameters."""

from wardlake.queries.defaults import SALT
from wardlake.schemas import VITAL_COLUMNS

NOW = "TIMESTAMPTZ '2026-01-08 00:00:00+00'"
REQUESTS_AS_OF = "TIMESTAMPTZ '2025-12-28 00:00:00+00'"
DAY_COLUMNS_SQL = '"year", "month", "day"'
VITAL_COLUMNS_SQL = ", ".join(VITAL_COLUMNS)
PARTITION_PATH = """'year=' || "year" || '/month=' || "month" || '/day=' || "day" """

WHOLE = ["BIGINT", "UBIGINT"]
NUMBER = ["BIGINT", "UBIGINT", "DOUBLE"]
OBJECT, ARRAY = ["OBJECT"], ["ARRAY"]


def parse_iso_timestamp(expr: str) -> str:
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return rf"""TRY_CAST(CASE WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END AS TIMESTAMPTZ)"""


def parse_iso_date(expr: str) -> str:
    return rf"TRY_CAST(CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN {expr} END AS DATE)"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utc_month(timestamp: str) -> str:
    return f"strftime({utc_date(timestamp)}, '%Y-%m')"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def pseudonym(patient_id: str, salt: str = SALT) -> str:
    return f"sha256({patient_id} || '{salt}')"


def parse_json_object(expr: str) -> str:
    """Return SQL that parses a strict JSON object or yields NULL. DuckDB alone also accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""TRY_CAST(CASE WHEN regexp_matches({expr}, '^\s*\{{')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {expr} END AS JSON)"""


def matches_json_types(document: str, types_by_path: dict[str, list[str]]) -> str:
    """Return a predicate that the document is non-null and every value at each path is null or of an allowed type."""

    def build_type_check(path: str, allowed_types: list[str]) -> str:
        actual_type = f"json_type({document}, '$.{path}')"
        return f"list_has_all({[*allowed_types, 'NULL']}, {actual_type if '*' in path else f'[{actual_type}]'})"

    return " AND ".join(
        [
            f"{document} IS NOT NULL",
            *(
                build_type_check(path, allowed_types)
                for path, allowed_types in types_by_path.items()
            ),
        ]
    )


def count_subject_rows(table: str, subject: str) -> str:
    return f"(SELECT count(*) FROM {table} held WHERE held.patient_id_hash = {subject})"


ARRIVAL_DAY = f"""strftime({utc_date("arrived_at")}, '%Y') AS "year",
    strftime({utc_date("arrived_at")}, '%m') AS "month", strftime({utc_date("arrived_at")}, '%d') AS "day" """
NOT_BLANK = r"regexp_matches(line, '[^\s\pZ\x0B\x85]')"
IS_VALID_READING = "coalesce(heart_rate BETWEEN 0 AND 300, false)"
QUARANTINE_REASON = """CASE WHEN heart_rate IS NULL THEN 'missing_heart_rate'
    WHEN heart_rate < 0 THEN 'heart_rate_below_minimum' WHEN heart_rate > 300 THEN 'heart_rate_above_maximum' END"""
MEETS_WAREHOUSE_CONSTRAINTS = """coalesce(length(record_id) <= 64 AND length(patient_id_hash) <= 64 AND "timestamp" IS NOT NULL
    AND length(coalesce(event_type, '')) <= 50 AND length(coalesce(source, '')) <= 100
    AND length(coalesce(version, '')) <= 20, false)"""
LAKE_COLUMNS = f"""record_id, "timestamp", event_type, {VITAL_COLUMNS_SQL}, source, version, is_test, patient_id_hash,
    {NOW} AS processed_at, {DAY_COLUMNS_SQL}"""

_EVENT_JSON_TYPES = {
    "data": OBJECT,
    "metadata": OBJECT,
    "metadata.is_test": ["BOOLEAN"],
}
_EVENT_JSON_TYPES |= {f"data.{name}": NUMBER for name in VITAL_COLUMNS}

# lines: non-blank raw lines with their parsed JSON object, if valid. line_readings: the parseable lines, flattened.
LINES_CTE = f"""
lines AS (
    SELECT *, {matches_json_types("j", _EVENT_JSON_TYPES)} AS readable
    FROM (SELECT *, {ARRIVAL_DAY}, {parse_json_object("line")} AS j FROM raw_lines WHERE {NOT_BLANK})
), line_readings AS (
    SELECT delivery_id, j->>'record_id' AS record_id, j->>'patient_id' AS patient_id,
        {parse_iso_timestamp("(j->>'timestamp')")} AS "timestamp", j->>'event_type' AS event_type,
        {", ".join(f"TRY_CAST(j->>'$.data.{name}' AS DOUBLE) AS {name}" for name in VITAL_COLUMNS)},
        j->>'$.metadata.source' AS source, j->>'$.metadata.version' AS version,
        TRY_CAST(j->>'$.metadata.is_test' AS BOOLEAN) AS is_test,
        {pseudonym("(j->>'patient_id')")} AS patient_id_hash, {DAY_COLUMNS_SQL}
    FROM lines WHERE readable
)"""

# readings: the decoded events, flattened.
READINGS_CTE = f"""
readings AS (
    SELECT delivery_id, arrived_at, record_id, patient_id, {parse_iso_timestamp('e."timestamp"')} AS "timestamp", event_type,
        {", ".join(f"data.{name} AS {name}" for name in VITAL_COLUMNS)},
        metadata.source AS source, metadata.version AS version, metadata.is_test AS is_test,
        metadata.scenario AS scenario, {pseudonym("patient_id")} AS patient_id_hash, {ARRIVAL_DAY}
    FROM vital_events e
)"""

# changes: the change feed, flattened and deduplicated. accepted: the requests that trigger an erasure.
CHANGES_CTE = """
changes AS (
    SELECT DISTINCT sequence_number, eventname, changed_at, dynamodb.newimage AS image,
        dynamodb.oldimage.status.s AS old_status, dynamodb.newimage.status.s AS new_status,
        dynamodb.newimage.patient_id_hash.s AS patient_id_hash,
        if(eventname = 'REMOVE', dynamodb.oldimage.request_id.s, dynamodb.newimage.request_id.s) AS request_id
    FROM request_changes
), accepted AS (
    SELECT request_id, patient_id_hash, min(sequence_number) AS precedence FROM changes
    WHERE eventname = 'INSERT' AND new_status = 'APPROVED' AND request_id <> '' AND patient_id_hash <> ''
    GROUP BY ALL
)"""


def is_erasure_requested(subject: str = "patient_id_hash") -> str:
    return f"coalesce({subject} IN (SELECT a.patient_id_hash FROM accepted a), false)"


_AUDIT_LOG_JSON_TYPES = {
    "duration_seconds": NUMBER,
    "steps": ARRAY,
    "steps[*]": OBJECT,
    "steps[*].partitions_found": WHOLE,
    "steps[*].partitions": ARRAY,
    "steps[*].partitions[*]": OBJECT,
    "steps[*].partitions_rewritten": WHOLE,
    "steps[*].details": ARRAY,
    "steps[*].details[*]": OBJECT,
    "steps[*].details[*].original_files_deleted": WHOLE,
    "steps[*].details[*].new_files_created": WHOLE,
    "steps[*].rows_deleted": WHOLE,
}
_AUDIT_LOG_JSON_STRUCTURE = """{"started_at": "VARCHAR", "duration_seconds": "DOUBLE", "steps": [{
    "step": "VARCHAR", "completed_at": "VARCHAR", "partitions_found": "BIGINT", "partitions": ["JSON"],
    "partitions_rewritten": "BIGINT", "rows_deleted": "BIGINT", "details": [{"partition": "VARCHAR",
    "original_files_deleted": "BIGINT", "new_files_created": "BIGINT", "status": "VARCHAR"}]}]}"""


def with_parsed_audit_log(table: str) -> str:
    """Return SQL that adds the parsed audit_log as ``trail`` (NULL if malformed) and the first step of each name."""
    return f"""
    SELECT *, [s FOR s IN trail.steps IF s.step = 'find_partitions'][1] AS find_step,
        [s FOR s IN trail.steps IF s.step = 'rewrite_partitions'][1] AS rewrite_step,
        [s FOR s IN trail.steps IF s.step = 'redshift_delete'][1] AS delete_step
    FROM (
        SELECT *, CASE WHEN {matches_json_types("j", _AUDIT_LOG_JSON_TYPES)} THEN from_json(j, '{_AUDIT_LOG_JSON_STRUCTURE}') END AS trail
        FROM (SELECT *, {parse_json_object("audit_log")} AS j FROM {table})
    )"""


AUDIT_LOGS_CTE = f"logged AS ({with_parsed_audit_log('erasure_requests')})"
