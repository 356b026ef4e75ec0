"""Reference DuckDB SQL for the warehouse queries."""

from wardlake.queries.shared_sql import (
    DAY_COLUMNS_SQL,
    MEETS_WAREHOUSE_CONSTRAINTS,
    NOW,
    READINGS_CTE,
    IS_VALID_READING,
    utc_date,
)

# Cast doubles via VARCHAR to round from their shortest decimal representation, so that 36.665 becomes 36.67.
_WAREHOUSE_PROJECTION = f"""record_id, patient_id_hash, "timestamp", event_type,
    TRY_CAST(trunc(heart_rate) AS INT) AS heart_rate,
    TRY_CAST(trunc(blood_pressure_systolic) AS INT) AS blood_pressure_systolic,
    TRY_CAST(trunc(blood_pressure_diastolic) AS INT) AS blood_pressure_diastolic,
    TRY_CAST(TRY_CAST(temperature_celsius::VARCHAR AS DECIMAL(18, 2)) AS DECIMAL(4, 2)) AS temperature_celsius,
    TRY_CAST(TRY_CAST(oxygen_saturation::VARCHAR AS DECIMAL(18, 2)) AS DECIMAL(5, 2)) AS oxygen_saturation,
    source, version, is_test, processed_at, {DAY_COLUMNS_SQL}, {NOW} AS loaded_at"""
_VALID_EVENTS_CTE = f"{READINGS_CTE}, curated AS (SELECT *, {NOW} AS processed_at FROM readings WHERE {IS_VALID_READING})"

AFTER_REPLACING_DAYS = f"""
WITH {_VALID_EVENTS_CTE}
SELECT * FROM patient_vitals ANTI JOIN curated USING ({DAY_COLUMNS_SQL})
UNION ALL SELECT {_WAREHOUSE_PROJECTION} FROM curated WHERE {MEETS_WAREHOUSE_CONSTRAINTS}
"""

AFTER_UPSERT = f"""
WITH {_VALID_EVENTS_CTE}, latest AS (
    SELECT DISTINCT ON (record_id) * FROM curated WHERE {MEETS_WAREHOUSE_CONSTRAINTS} AND record_id <> '' ORDER BY delivery_id DESC
)
SELECT * FROM patient_vitals ANTI JOIN latest USING (record_id)
UNION ALL SELECT {_WAREHOUSE_PROJECTION} FROM latest
"""

MISSING_DAYS = f"SELECT {_WAREHOUSE_PROJECTION} FROM curated_vitals ANTI JOIN patient_vitals USING ({DAY_COLUMNS_SQL}) WHERE {MEETS_WAREHOUSE_CONSTRAINTS}"

REJECTS = f"""
WITH {_VALID_EVENTS_CTE}
SELECT delivery_id, record_id,
    CASE WHEN record_id IS NULL THEN 'missing_record_id'
        WHEN patient_id IS NULL THEN 'missing_patient_id'
        WHEN "timestamp" IS NULL THEN 'missing_timestamp'
        WHEN length(record_id) > 64 THEN 'record_id_too_long'
        WHEN length(event_type) > 50 THEN 'event_type_too_long'
        WHEN length(source) > 100 THEN 'source_too_long'
        ELSE 'version_too_long' END AS reject_reason,
    {DAY_COLUMNS_SQL}
FROM curated WHERE NOT {MEETS_WAREHOUSE_CONSTRAINTS}
"""

SPOT_CHECK = """
SELECT record_id, patient_id_hash, "timestamp", heart_rate, count(*) OVER () AS table_rows
FROM patient_vitals ORDER BY ALL NULLS FIRST LIMIT 100
"""

DAILY_VITALS = f"""
SELECT patient_id_hash, {utc_date('"timestamp"')} AS reading_date, count(*) AS n_readings,
    min(heart_rate) AS min_heart_rate, avg(heart_rate) AS avg_heart_rate, max(heart_rate) AS max_heart_rate,
    avg(blood_pressure_systolic) AS avg_systolic, avg(blood_pressure_diastolic) AS avg_diastolic,
    max(temperature_celsius) AS max_temperature, min(oxygen_saturation) AS min_oxygen
FROM patient_vitals WHERE is_test IS NOT TRUE GROUP BY ALL
"""
