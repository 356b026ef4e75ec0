"""Expected results of the ingestion queries, expressed in DuckDB SQL."""

from wardlake.queries.shared_sql import (
    DAY_COLUMNS_SQL,
    LINES_CTE,
    NOT_BLANK,
    READINGS_CTE,
    utc_date,
)
from wardlake.schemas import VITAL_COLUMNS

LANDED_VOLUME = f"""
WITH {LINES_CTE}
SELECT if(readable, 'raw', 'errors') AS "zone", {DAY_COLUMNS_SQL}, count(*) AS n_lines, sum(strlen(line))::BIGINT AS n_bytes
FROM lines GROUP BY ALL
"""

FLAT_LINES = f"WITH {LINES_CTE} SELECT * EXCLUDE (patient_id_hash, {DAY_COLUMNS_SQL}) FROM line_readings"

DEAD_LETTERS = f"""
WITH {LINES_CTE}
SELECT delivery_id, {DAY_COLUMNS_SQL}, if(j IS NULL, 'not_json_object', 'wrong_type') AS error_type, line
FROM lines WHERE NOT readable
"""

DAILY_LINE_COUNTS = f"""
SELECT arrival_date, count(line) FILTER ({NOT_BLANK}) AS n_lines, count(line) FILTER (NOT {NOT_BLANK}) AS n_blank
FROM (SELECT DATE '2025-12-01' + n::INT AS arrival_date FROM range(38) t(n))
LEFT JOIN raw_lines ON arrival_date = {utc_date("arrived_at")}
GROUP BY ALL
"""

FIELD_PROFILE = f"""
WITH {LINES_CTE}, parents AS (
    SELECT arrived_at, '' AS prefix, j AS parent FROM lines
    UNION ALL SELECT arrived_at, 'data.', j->'data' FROM lines
    UNION ALL SELECT arrived_at, 'metadata.', j->'metadata' FROM lines
), members AS (
    SELECT {utc_date("arrived_at")} AS arrival_date, prefix || m.key AS path, lower(m.type) AS kind
    FROM (SELECT *, row_number() OVER () AS n FROM parents WHERE json_type(parent) = 'OBJECT') p, json_each(p.parent) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY n, m.key)
)
SELECT path,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
        AS json_type,
    count(*) AS n_lines, min(arrival_date) AS first_day, max(arrival_date) AS last_day,
    path IN ('record_id', 'patient_id', 'timestamp', 'event_type', 'data', 'metadata', 'metadata.source',
        'metadata.version', 'metadata.is_test', 'metadata.scenario', {", ".join(f"'data.{vital}'" for vital in VITAL_COLUMNS)})
        AS known
FROM members GROUP BY ALL
"""

LATENESS = f"""
WITH {READINGS_CTE}
SELECT *, n_events / sum(n_events) OVER (PARTITION BY arrival_date) AS "share"
FROM (
    SELECT {utc_date("arrived_at")} AS arrival_date, (arrival_date - {utc_date('"timestamp"')})::INT AS days_late,
        count(*) AS n_events, count(DISTINCT patient_id) AS n_patients
    FROM readings GROUP BY ALL
)
"""
