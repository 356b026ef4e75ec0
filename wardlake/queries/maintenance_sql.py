"""Expected results of the maintenance queries, expressed in DuckDB SQL."""

from wardlake.queries.defaults import NEXT_SALT
from wardlake.queries.shared_sql import (
    CHANGES_CTE,
    DAY_COLUMNS_SQL,
    AUDIT_LOGS_CTE,
    NOW,
    PARTITION_PATH,
    is_erasure_requested,
    parse_iso_date,
    parse_iso_timestamp,
    pseudonym,
    seconds_between,
)

_IS_PAST_RETENTION = f"""coalesce({parse_iso_date(f"concat_ws('-', {DAY_COLUMNS_SQL})")} < DATE '2025-10-10', false)"""


def _select_latest_objects(prefix_pattern: str) -> str:
    return f"""SELECT *, unnest(regexp_extract(object_key, '^{prefix_pattern}', ['year', 'month', 'day']))
    FROM stored_objects WHERE is_latest AND regexp_matches(object_key, '^{prefix_pattern}')"""


_STAGED_FILES = _select_latest_objects(
    r"temp-erasure/temp_erasure_(\d{4})_(\d\d)_(\d\d)_\d+/"
)
_LANDED_FILES = _select_latest_objects(r"raw/year=(\d{4})/month=(\d\d)/day=(\d\d)/")

EXPIRED_DAYS = f"""
SELECT {DAY_COLUMNS_SQL}, count(*) AS rows_before, {_IS_PAST_RETENTION} AS expired, if(expired, 0, rows_before) AS rows_after
FROM quarantined_vitals GROUP BY {DAY_COLUMNS_SQL}
"""

TIERED_DAYS = f"""
SELECT {DAY_COLUMNS_SQL}, if({_IS_PAST_RETENTION}, 'archive', 'hot') AS tier, count(*) AS n_rows, count(DISTINCT patient_id_hash) AS n_subjects
FROM curated_vitals GROUP BY ALL
"""

DAYS_AFTER_RETENTION = f"""
WITH {CHANGES_CTE}, held AS (
    SELECT if({_IS_PAST_RETENTION}, 'archive', 'lake') AS store, patient_id_hash, {DAY_COLUMNS_SQL}
    FROM curated_vitals WHERE NOT {is_erasure_requested()}
    UNION ALL SELECT 'quarantine', patient_id_hash, {DAY_COLUMNS_SQL} FROM quarantined_vitals WHERE NOT {_IS_PAST_RETENTION}
)
SELECT store, {DAY_COLUMNS_SQL}, count(*) AS n_rows, count(DISTINCT patient_id_hash) AS n_subjects,
    CASE WHEN store <> 'archive' THEN NULL WHEN concat_ws('-', {DAY_COLUMNS_SQL}) < '2025-09-29' THEN DATE '2025-12-28'
        ELSE DATE '2026-01-08' END AS archived_as_of
FROM held GROUP BY store, {DAY_COLUMNS_SQL}
"""

DEDUPLICATED_LAKE = f"""
SELECT * EXCLUDE (processed_at, {DAY_COLUMNS_SQL}), max(processed_at) AS processed_at, {DAY_COLUMNS_SQL} FROM curated_vitals GROUP BY ALL
"""

ROTATED_LAKE = f"""
SELECT record_id, "timestamp", coalesce({pseudonym("patient_id", NEXT_SALT)}, c.patient_id_hash) AS patient_id_hash,
    patient_id IS NOT NULL AS rotated, {DAY_COLUMNS_SQL}
FROM curated_vitals c
LEFT JOIN (SELECT patient_id FROM vital_events UNION SELECT patient_id FROM quarantined_vitals)
    ON c.patient_id_hash = {pseudonym("patient_id")}
"""

LIFECYCLE_ACTIONS = f"""
SELECT object_key, version_id, if(starts_with(object_key, 'quarantine/'), 'expire', 'transition') AS "action",
    floor({seconds_between("last_modified", NOW)} / 86400)::BIGINT AS age_days, size_bytes
FROM stored_objects WHERE is_latest AND age_days >= 90
"""

INTERRUPTED_SWAPS = f"""
WITH staged AS (
    SELECT split_part(object_key, '/', 2) AS staging_folder, {DAY_COLUMNS_SQL}, count(*) AS staged_files,
        sum(size_bytes)::BIGINT AS staged_bytes
    FROM ({_STAGED_FILES}) GROUP BY ALL
)
SELECT *, if(live_files = 0, 'partition_empty', 'leftover') AS state
FROM (
    SELECT *, (
        SELECT count(*) FROM stored_objects
        WHERE is_latest AND size_bytes > 0 AND starts_with(object_key, 'curated/' || {PARTITION_PATH} || '/')
    ) AS live_files
    FROM staged
)
"""

EXPOSED_VERSIONS = f"""
WITH {AUDIT_LOGS_CTE}, covered AS (
    SELECT request_id, {parse_iso_timestamp("completed_at")} AS erased_at, unnest(rewrite_step.details)."partition" AS path
    FROM logged WHERE status = 'COMPLETED'
)
SELECT object_key, version_id, size_bytes, count(DISTINCT request_id) AS n_requests, min(erased_at) AS first_erased_at
FROM stored_objects
JOIN covered ON path = nullif(regexp_extract(object_key, '^curated/(year=[^/]+/month=[^/]+/day=[^/]+)/', 1), '')
WHERE NOT is_latest AND last_modified < erased_at GROUP BY ALL
"""

CURATION_BATCHES = f"""
WITH RECURSIVE files AS (
    SELECT {DAY_COLUMNS_SQL}, size_bytes, last_modified,
        row_number() OVER (PARTITION BY {DAY_COLUMNS_SQL} ORDER BY last_modified, object_key, version_id) AS n
    FROM ({_LANDED_FILES})
), filled AS (
    SELECT {DAY_COLUMNS_SQL}, n, last_modified, 1 AS batch_no, size_bytes AS so_far FROM files WHERE n = 1
    UNION ALL
    SELECT {DAY_COLUMNS_SQL}, f.n, f.last_modified, batch_no + (so_far >= 134217728)::INT,
        if(so_far >= 134217728, 0, so_far) + size_bytes
    FROM filled JOIN files f USING ({DAY_COLUMNS_SQL}) WHERE f.n = filled.n + 1
)
SELECT {DAY_COLUMNS_SQL}, batch_no, count(*) AS n_files, arg_max(so_far, n) AS n_bytes, arg_max(last_modified, n) AS ready_at,
    n_bytes >= 134217728 AS is_full
FROM filled GROUP BY {DAY_COLUMNS_SQL}, batch_no
"""
