"""Reference DuckDB SQL for the erasure request queries."""

from wardlake.queries.shared_sql import (
    CHANGES_CTE,
    NOW,
    REQUESTS_AS_OF,
    parse_iso_timestamp,
    count_subject_rows,
    seconds_between,
)
from wardlake.schemas import REQUEST_SCHEMA

_IS_LATEST_CHANGE = (
    "sequence_number = max(sequence_number) OVER (PARTITION BY request_id)"
)

INTAKE_DECISIONS = f"""
WITH {CHANGES_CTE}
SELECT sequence_number,
    CASE WHEN eventname <> 'INSERT' THEN 'not_insert'
        WHEN new_status IS DISTINCT FROM 'APPROVED' THEN 'not_approved'
        WHEN c.request_id <> '' AND patient_id_hash <> '' THEN 'accepted' ELSE 'missing_field' END AS decision,
    image.request_id.s AS request_id,
    left(nullif(patient_id_hash, ''), 16) || '...' AS masked_hash,
    coalesce(regexp_full_match(patient_id_hash, '[0-9a-f]{{64}}'), false) AS hash_well_formed
FROM changes c
"""

MERGED_REQUESTS = f"""
WITH {CHANGES_CTE}, latest AS (
    FROM changes WHERE request_id <> '' AND eventname IN ('INSERT', 'MODIFY', 'REMOVE') QUALIFY {_IS_LATEST_CHANGE}
)
SELECT * FROM erasure_requests ANTI JOIN latest USING (request_id)
UNION ALL SELECT {", ".join(f"image.{name}.s" for name in REQUEST_SCHEMA.names)} FROM latest WHERE eventname <> 'REMOVE'
"""

DEADLINES = f"""
SELECT request_id, status, filed AS requested_at,
    timezone('UTC', timezone('UTC', filed) + INTERVAL 1 MONTH) AS due_at,
    {seconds_between(NOW, "due_at")} AS seconds_left,
    CASE WHEN filed IS NULL THEN 'unknown' WHEN seconds_left < 0 THEN 'overdue'
        WHEN seconds_left <= 7 * 86400 THEN 'near' END AS urgency
FROM (SELECT request_id, status, {parse_iso_timestamp("requested_at")} AS filed FROM ({MERGED_REQUESTS}))
WHERE status IS DISTINCT FROM 'COMPLETED' AND urgency IS NOT NULL
"""

REQUEST_VERSIONS = f"""
WITH {CHANGES_CTE}, steps AS (
    SELECT *, NULL::BIGINT AS sequence_number, 'EXPORT' AS eventname, {REQUESTS_AS_OF} AS valid_from
    FROM erasure_requests
    UNION ALL SELECT request_id, {", ".join(f"image.{name}.s" for name in REQUEST_SCHEMA.names[1:])},
        sequence_number, eventname, changed_at
    FROM changes WHERE request_id <> '' AND eventname IN ('INSERT', 'MODIFY', 'REMOVE')
)
SELECT request_id, (count_if(eventname <> 'REMOVE') OVER life)::INT AS version_no, sequence_number, valid_from,
    lead(valid_from) OVER life AS valid_to, lead(eventname) OVER life AS ended_by, {", ".join(REQUEST_SCHEMA.names[1:])}
FROM steps WINDOW life AS (PARTITION BY request_id ORDER BY sequence_number NULLS FIRST)
QUALIFY eventname <> 'REMOVE'
"""

WORK_QUEUES = f"""
SELECT request_id, status, requested_at,
    row_number() OVER (PARTITION BY status ORDER BY requested_at, request_id) AS "position",
    {seconds_between(parse_iso_timestamp("requested_at"), REQUESTS_AS_OF)} AS age_seconds
FROM erasure_requests WHERE status IS NOT NULL AND requested_at IS NOT NULL
"""

STATUS_TRANSITIONS = f"""
WITH {CHANGES_CTE}
SELECT sequence_number, request_id, old_status AS from_status, new_status AS to_status,
    coalesce(old_status || '>' || new_status
        IN ('PENDING>APPROVED', 'APPROVED>PROCESSING', 'PROCESSING>COMPLETED', 'PROCESSING>FAILED'), false) AS allowed,
    {seconds_between("lag(changed_at) OVER (PARTITION BY request_id ORDER BY sequence_number)", "changed_at")}
        AS seconds_since_previous
FROM changes WHERE request_id <> ''
QUALIFY eventname = 'MODIFY' AND old_status IS DISTINCT FROM new_status
"""

MISSED_APPROVALS = f"""
WITH {CHANGES_CTE}
SELECT request_id, patient_id_hash, changed_at AS approved_at,
    {count_subject_rows("curated_vitals", "r.patient_id_hash")} AS lake_rows,
    {count_subject_rows("patient_vitals", "r.patient_id_hash")} AS warehouse_rows
FROM (FROM changes WHERE request_id <> '' QUALIFY {_IS_LATEST_CHANGE}) r ANTI JOIN accepted USING (request_id)
WHERE eventname = 'MODIFY' AND new_status = 'APPROVED'
"""

REQUEST_STATES = f"""
WITH {CHANGES_CTE}
SELECT request_id, CASE WHEN eventname <> 'REMOVE' THEN new_status END AS status, eventname = 'REMOVE' AS removed,
    sequence_number AS last_sequence_number, changed_at AS last_changed_at,
    min(changed_at) OVER (PARTITION BY request_id) AS first_changed_at,
    count(*) OVER (PARTITION BY request_id) AS n_changes
FROM changes WHERE request_id <> '' QUALIFY {_IS_LATEST_CHANGE}
"""
