"""Reference DuckDB SQL for the data subject queries."""

from wardlake.queries.shared_sql import (
    CHANGES_CTE,
    DAY_COLUMNS_SQL,
    LINES_CTE,
    AUDIT_LOGS_CTE,
    PARTITION_PATH,
    READINGS_CTE,
    is_erasure_requested,
    parse_iso_timestamp,
    pseudonym,
    count_subject_rows,
)

_SUBJECT_ROW_COUNTS = f"""{count_subject_rows("curated_vitals", "r.patient_id_hash")} AS lake_rows,
    {count_subject_rows("patient_vitals", "r.patient_id_hash")} AS warehouse_rows,
    {count_subject_rows("quarantined_vitals", "r.patient_id_hash")} AS quarantine_rows,
    {count_subject_rows("readings", "r.patient_id_hash")} AS raw_events"""
_SUBJECT_DAYS_CTE = f"subject_days AS (SELECT patient_id_hash, {DAY_COLUMNS_SQL}, count(*) AS n_rows FROM curated_vitals GROUP BY ALL)"

SUBJECT_PARTITIONS = f"""
WITH {CHANGES_CTE}, {_SUBJECT_DAYS_CTE}
SELECT patient_id_hash, {DAY_COLUMNS_SQL}, {PARTITION_PATH} AS partition_path, n_rows FROM subject_days WHERE {is_erasure_requested()}
"""

ERASURE_IMPACT = f"""
WITH {CHANGES_CTE}, {READINGS_CTE}, {_SUBJECT_DAYS_CTE}, neighbours AS (
    SELECT patient_id_hash, sum(n_rows) OVER (PARTITION BY {DAY_COLUMNS_SQL}) - n_rows AS n_others FROM subject_days
)
SELECT request_id, patient_id_hash, {_SUBJECT_ROW_COUNTS}, {count_subject_rows("subject_days", "r.patient_id_hash")} AS lake_partitions,
    (SELECT coalesce(sum(n_others), 0)::BIGINT FROM neighbours n WHERE n.patient_id_hash = r.patient_id_hash)
        AS rows_to_rewrite
FROM accepted r
"""

RESIDUAL_ROW_COUNTS = f"""
WITH {READINGS_CTE}
SELECT *, lake_rows + warehouse_rows + quarantine_rows + raw_events = 0 AS clean
FROM (
    SELECT request_id, {_SUBJECT_ROW_COUNTS},
        CASE WHEN done_at IS NOT NULL THEN (
            SELECT count(*) FROM curated_vitals c WHERE c.patient_id_hash = r.patient_id_hash AND processed_at > done_at
        ) END AS reloaded_rows
    FROM (SELECT *, {parse_iso_timestamp("completed_at")} AS done_at FROM erasure_requests) r
    WHERE status = 'COMPLETED' AND patient_id_hash <> ''
)
"""

UNREADABLE_LINE_EXPOSURE = rf"""
WITH {LINES_CTE}, {CHANGES_CTE}, mentions AS (
    SELECT {DAY_COLUMNS_SQL}, unnest(list_distinct([
        {pseudonym("(quoted::JSON->>'$')")}
        FOR quoted IN regexp_extract_all(line, '"patient_id"\s*:\s*("([^"\\]|\\.)*")', 1)
    ])) AS patient_id_hash
    FROM lines WHERE j IS NULL
)
SELECT patient_id_hash, {DAY_COLUMNS_SQL}, count(*) AS n_lines FROM mentions
WHERE {is_erasure_requested()} OR patient_id_hash IN (SELECT patient_id_hash FROM erasure_requests WHERE status = 'COMPLETED')
GROUP BY ALL
"""

DURATION_FORECAST = f"""
WITH {CHANGES_CTE}, {AUDIT_LOGS_CTE}, {_SUBJECT_DAYS_CTE}, fitted AS (
    SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM (SELECT trail.duration_seconds AS y, find_step.partitions_found AS x FROM logged WHERE status = 'COMPLETED')
    WHERE y IS NOT NULL HAVING count(DISTINCT x) > 1
)
SELECT request_id, patient_id_hash, n_partitions, intercept + slope * n_partitions AS predicted_seconds,
    predicted_seconds > 120 AS at_risk
FROM (SELECT *, {count_subject_rows("subject_days", "r.patient_id_hash")} AS n_partitions FROM accepted r) LEFT JOIN fitted ON true
"""

TOP_SUBJECTS_BY_PARTITION_COUNT = f"""
SELECT (row_number() OVER (ORDER BY n_partitions DESC, n_rows DESC, patient_id_hash))::INT AS "rank", *,
    n_rows / (SELECT count(*) FROM curated_vitals) AS row_share
FROM (
    SELECT patient_id_hash, count(DISTINCT ({DAY_COLUMNS_SQL})) AS n_partitions, count(*) AS n_rows,
        min(concat_ws('-', {DAY_COLUMNS_SQL})) AS first_partition, max(concat_ws('-', {DAY_COLUMNS_SQL})) AS last_partition
    FROM curated_vitals WHERE patient_id_hash IS NOT NULL GROUP BY ALL
)
QUALIFY "rank" <= 100
"""

LINKED_GROUPS = f"""
WITH RECURSIVE {READINGS_CTE}, filings AS (
    SELECT record_id, patient_id_hash FROM curated_vitals UNION SELECT record_id, patient_id_hash FROM readings
), links AS (
    SELECT DISTINCT a.patient_id_hash, b.patient_id_hash AS partner
    FROM filings a JOIN filings b USING (record_id) WHERE record_id <> '' AND a.patient_id_hash <> b.patient_id_hash
), reached AS (
    SELECT * FROM links
    UNION SELECT r.patient_id_hash, l.partner FROM reached r JOIN links l ON r.partner = l.patient_id_hash
)
SELECT patient_id_hash, min(partner) AS group_id, count(*) AS group_size,
    {count_subject_rows("links", "r.patient_id_hash")} AS n_links
FROM reached r GROUP BY patient_id_hash
"""
