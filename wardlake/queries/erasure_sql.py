"""Expected results of the erasure queries, expressed in DuckDB SQL."""

from wardlake.queries.shared_sql import (
    CHANGES_CTE,
    DAY_COLUMNS_SQL,
    MEETS_WAREHOUSE_CONSTRAINTS,
    LINES_CTE,
    READINGS_CTE,
    REQUESTS_AS_OF,
    IS_VALID_READING,
    is_erasure_requested,
    parse_iso_timestamp,
    pseudonym,
    count_subject_rows,
    seconds_between,
)

# Attribute deleted rows only to each subject's first request. Expects requests aliased as r with a precedence column.
_IS_FIRST_REQUEST = (
    "r.precedence = min(r.precedence) OVER (PARTITION BY r.patient_id_hash)"
)
_OUTCOME_COLUMNS = f"""'COMPLETED' AS status,
    if({_IS_FIRST_REQUEST},
        (SELECT count(DISTINCT ({DAY_COLUMNS_SQL})) FROM curated_vitals c WHERE c.patient_id_hash = r.patient_id_hash), 0)
        AS partitions_affected,
    if({_IS_FIRST_REQUEST}, {count_subject_rows("curated_vitals", "r.patient_id_hash")}, 0) AS lake_rows_deleted,
    if({_IS_FIRST_REQUEST}, {count_subject_rows("patient_vitals", "r.patient_id_hash")}, 0) AS warehouse_rows_deleted"""

REQUEST_OUTCOMES = f"WITH {CHANGES_CTE} SELECT request_id, patient_id_hash, {_OUTCOME_COLUMNS} FROM accepted r"

RETRY_OUTCOMES = f"""
SELECT request_id, r.status AS previous_status, {_OUTCOME_COLUMNS}
FROM (
    SELECT *, request_id AS precedence FROM erasure_requests
    WHERE patient_id_hash <> '' AND (status = 'FAILED' OR status = 'PROCESSING'
        AND coalesce({seconds_between(parse_iso_timestamp("updated_at"), REQUESTS_AS_OF)} > 900, true))
) r
"""

MISSED_APPROVAL_OUTCOMES = f"""
WITH {CHANGES_CTE}, last_changes AS (
    SELECT *, max(sequence_number) OVER (PARTITION BY request_id) AS precedence FROM changes
    WHERE request_id <> '' QUALIFY sequence_number = precedence
)
SELECT request_id, patient_id_hash, {_OUTCOME_COLUMNS}
FROM last_changes r ANTI JOIN accepted USING (request_id)
WHERE eventname = 'MODIFY' AND new_status = 'APPROVED' AND patient_id_hash <> ''
"""

CURATED_THEN_ERASED = f"""
WITH {LINES_CTE}, {CHANGES_CTE}, curated AS (FROM line_readings WHERE {IS_VALID_READING}), held AS (
    SELECT 'lake' AS store, record_id, patient_id_hash, {DAY_COLUMNS_SQL} FROM curated_vitals ANTI JOIN curated USING ({DAY_COLUMNS_SQL})
    UNION ALL SELECT 'lake', record_id, patient_id_hash, {DAY_COLUMNS_SQL} FROM curated
    UNION ALL SELECT 'warehouse', record_id, patient_id_hash, {DAY_COLUMNS_SQL} FROM patient_vitals ANTI JOIN curated USING ({DAY_COLUMNS_SQL})
    UNION ALL SELECT 'warehouse', record_id, patient_id_hash, {DAY_COLUMNS_SQL} FROM curated WHERE {MEETS_WAREHOUSE_CONSTRAINTS}
)
SELECT store, {DAY_COLUMNS_SQL}, count(*) AS n_rows, count(DISTINCT patient_id_hash) AS n_subjects,
    count(DISTINCT record_id) AS n_record_ids, 0::BIGINT AS residual_rows
FROM held WHERE NOT {is_erasure_requested()} GROUP BY store, {DAY_COLUMNS_SQL}
"""

REMAINING_PER_DAY = f"""
WITH {CHANGES_CTE}
SELECT store, {DAY_COLUMNS_SQL}, count(*) AS n_rows, count(DISTINCT patient_id_hash) AS n_subjects
FROM (
    SELECT 'lake' AS store, patient_id_hash, {DAY_COLUMNS_SQL} FROM curated_vitals
    UNION ALL SELECT 'warehouse', patient_id_hash, {DAY_COLUMNS_SQL} FROM patient_vitals
)
WHERE NOT {is_erasure_requested()} GROUP BY ALL
"""

LAKE_WITHOUT_ERASED = f"""
WITH {READINGS_CTE}, {CHANGES_CTE}
SELECT delivery_id, record_id, patient_id_hash, heart_rate, {DAY_COLUMNS_SQL} FROM readings WHERE {IS_VALID_READING} AND NOT {is_erasure_requested()}
"""

VERIFIED_DAYS = f"""
WITH {LINES_CTE}, {CHANGES_CTE}
SELECT {DAY_COLUMNS_SQL}, count(*) AS total_records, count(*) FILTER (NOT {IS_VALID_READING}) AS quarantined_rows,
    count(*) FILTER ({IS_VALID_READING} AND erased) AS erased_rows, count(*) FILTER ({IS_VALID_READING} AND NOT erased) AS lake_rows,
    count(*) FILTER ({IS_VALID_READING} AND {MEETS_WAREHOUSE_CONSTRAINTS} AND NOT erased) AS warehouse_rows, 0::BIGINT AS residual_rows
FROM (SELECT *, {is_erasure_requested()} AS erased FROM line_readings) GROUP BY {DAY_COLUMNS_SQL}
"""

REMAINING_LAKE = f"WITH {CHANGES_CTE} SELECT * FROM curated_vitals WHERE NOT {is_erasure_requested()}"

REMAINING_WAREHOUSE = f"WITH {CHANGES_CTE} SELECT * FROM patient_vitals WHERE NOT {is_erasure_requested()}"

REMAINING_QUARANTINE = f"""
WITH {CHANGES_CTE}
SELECT * FROM quarantined_vitals WHERE NOT {is_erasure_requested()} AND NOT {is_erasure_requested(pseudonym("patient_id"))}
"""

REMAINING_LINES = f"""
WITH {LINES_CTE}, {CHANGES_CTE} SELECT {DAY_COLUMNS_SQL}, line FROM lines WHERE NOT {is_erasure_requested(pseudonym("(j->>'patient_id')"))}
"""
