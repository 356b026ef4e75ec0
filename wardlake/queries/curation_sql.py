"""DuckDB SQL equivalents of the curation queries."""

from wardlake.queries.shared_sql import (
    CHANGES_CTE,
    DAY_COLUMNS_SQL,
    MEETS_WAREHOUSE_CONSTRAINTS,
    LAKE_COLUMNS,
    LINES_CTE,
    QUARANTINE_REASON,
    READINGS_CTE,
    IS_VALID_READING,
    VITAL_COLUMNS_SQL,
    is_erasure_requested,
)

CURATED_DAY = f"""
WITH {LINES_CTE} SELECT {LAKE_COLUMNS} FROM line_readings WHERE {IS_VALID_READING} AND ({DAY_COLUMNS_SQL}) = ('2025', '12', '27')
"""

RUN_SUMMARIES = f"""
WITH {LINES_CTE}, read AS (
    SELECT {DAY_COLUMNS_SQL}, count(*) FILTER (readable) AS total_records, count(*) FILTER (NOT readable) AS malformed_lines
    FROM lines GROUP BY ALL
), routed AS (
    SELECT {DAY_COLUMNS_SQL}, count(*) FILTER ({IS_VALID_READING}) AS n_valid, count(*) FILTER ({IS_VALID_READING} AND {MEETS_WAREHOUSE_CONSTRAINTS}) AS n_fitting
    FROM line_readings GROUP BY ALL
)
SELECT {DAY_COLUMNS_SQL}, total_records, malformed_lines, coalesce(n_valid, 0) AS valid_records,
    total_records - valid_records AS quarantined_records, coalesce(n_fitting, 0) AS warehouse_rows,
    100 * n_valid / total_records AS validation_rate
FROM read LEFT JOIN routed USING ({DAY_COLUMNS_SQL})
"""

PSEUDONYMS = (
    f"WITH {READINGS_CTE} SELECT delivery_id, record_id, patient_id_hash FROM readings"
)

QUARANTINED_EVENTS = f"""
WITH {READINGS_CTE}
SELECT record_id, patient_id, "timestamp", event_type, {VITAL_COLUMNS_SQL}, source, version, is_test, patient_id_hash,
    {QUARANTINE_REASON} AS quarantine_reason, '2026-01-08T00:00:00' AS quarantined_at, {DAY_COLUMNS_SQL}
FROM readings WHERE NOT {IS_VALID_READING}
"""

VALIDATION_BY_SOURCE = f"""
WITH {READINGS_CTE}
SELECT concat_ws('-', {DAY_COLUMNS_SQL})::DATE AS arrival_date, source, count(*) AS total, count(*) FILTER ({IS_VALID_READING}) AS "valid",
    count(*) FILTER (heart_rate IS NULL) AS missing, count(*) FILTER (heart_rate < 0) AS below_minimum,
    count(*) FILTER (heart_rate > 300) AS above_maximum, 100 * "valid" / total AS validation_rate
FROM readings GROUP BY arrival_date, source
"""

LAKE_WITHOUT_BLOCKED = f"""
WITH {READINGS_CTE}, {CHANGES_CTE}
SELECT {LAKE_COLUMNS}
FROM readings ANTI JOIN (FROM erasure_requests WHERE status = 'COMPLETED') USING (patient_id_hash)
WHERE {IS_VALID_READING} AND NOT {is_erasure_requested()}
"""

QUARANTINE_STATES = f"""
WITH {READINGS_CTE}, corrections AS (
    SELECT DISTINCT ON (record_id) record_id, delivery_id, heart_rate FROM readings WHERE {IS_VALID_READING}
    ORDER BY delivery_id DESC
)
SELECT record_id, quarantined_rows,
    CASE WHEN delivery_id IS NOT NULL THEN 'corrected'
        WHEN record_id IN (SELECT record_id FROM readings) THEN 'still_invalid' ELSE 'open' END AS state,
    delivery_id, heart_rate
FROM (SELECT record_id, count(*) AS quarantined_rows FROM quarantined_vitals WHERE record_id <> '' GROUP BY ALL)
LEFT JOIN corrections USING (record_id)
"""

DAILY_OUTCOMES = f"""
WITH {READINGS_CTE}
SELECT {DAY_COLUMNS_SQL}, coalesce({QUARANTINE_REASON}, 'valid') AS outcome, count(*) AS n_rows,
    count(DISTINCT patient_id_hash) AS n_subjects, min(patient_id_hash) AS min_hash
FROM readings GROUP BY ALL
"""

FIRST_DELIVERIES = f"""
WITH {READINGS_CTE}
SELECT DISTINCT delivery_id, record_id, arrived_at, patient_id_hash, heart_rate FROM readings
QUALIFY coalesce(record_id, '') = '' OR delivery_id = min(delivery_id) OVER (PARTITION BY record_id)
"""
