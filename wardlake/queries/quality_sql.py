"""Expected results of the data quality queries, expressed in DuckDB SQL."""

from wardlake.queries.shared_sql import ARRIVAL_DAY, DAY_COLUMNS_SQL, NOT_BLANK
from wardlake.schemas import VITAL_COLUMNS

_STORED_ROWS_CTE = f"""
stored AS (
    SELECT 'warehouse' AS store, record_id, patient_id_hash, heart_rate::DOUBLE AS heart_rate, source, processed_at,
        {DAY_COLUMNS_SQL}
    FROM patient_vitals
    UNION ALL SELECT 'lake', record_id, patient_id_hash, heart_rate, source, processed_at, {DAY_COLUMNS_SQL} FROM curated_vitals
)"""

RULE_VIOLATIONS = f"""
WITH {_STORED_ROWS_CTE}, counted AS (
    SELECT store, count(*) AS rows_checked,
        count(*) FILTER (heart_rate < 0 OR heart_rate > 300) AS heart_rate_out_of_range,
        count(*) FILTER (patient_id_hash IS NULL) AS null_hash,
        count(*) FILTER ("year" IS NULL OR "month" IS NULL OR "day" IS NULL) AS null_partition,
        count(*) FILTER (NOT regexp_full_match(patient_id_hash, '[0-9a-fA-F]{{64}}')) AS malformed_hash,
        count(*) FILTER (patient_id_hash LIKE 'patient%' OR patient_id_hash LIKE 'P-%') AS raw_id_in_hash,
        count(DISTINCT record_id) FILTER (copies > 1) AS duplicate_record_id
    FROM (SELECT *, count(*) OVER (PARTITION BY store, record_id) AS copies FROM stored) GROUP BY ALL
    UNION ALL SELECT store, 0, 0, 0, 0, 0, 0, 0
    FROM unnest(['warehouse', 'lake']) t(store) ANTI JOIN stored USING (store)
)
SELECT store, "rule", violations, rows_checked, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (store, rows_checked)) INTO NAME "rule" VALUE violations)
"""


def _build_column_check_sql(store: str, table: str) -> str:
    columns_to_check = [
        "record_id",
        "patient_id_hash",
        "timestamp",
        *VITAL_COLUMNS,
        "year",
        "month",
        "day",
        "patient_id",
    ]
    return f"""
    SELECT '{store}' AS store, column_name, if(column_name = 'patient_id', 'forbidden', 'required') AS expectation,
        ordinal IS NOT NULL AS present, ordinal, null_rows,
        present = (expectation = 'required') AND (column_name <> 'patient_id_hash' OR column_type = 'VARCHAR') AS passed
    FROM unnest({columns_to_check}) t(column_name)
    LEFT JOIN (SELECT *, (row_number() OVER ())::INT AS ordinal FROM (DESCRIBE {table})) USING (column_name)
    LEFT JOIN (
        UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE null_rows
    ) USING (column_name)"""


COLUMN_CONTRACT = f"""
{_build_column_check_sql("warehouse", "patient_vitals")}
UNION ALL {_build_column_check_sql("lake", "curated_vitals")}
UNION ALL {_build_column_check_sql("quarantine", "quarantined_vitals")}
"""

DUPLICATE_RECORDS = f"""
WITH {_STORED_ROWS_CTE}
SELECT store, record_id, count(*) AS n_rows, count(DISTINCT ({DAY_COLUMNS_SQL})) AS n_partitions,
    count(DISTINCT patient_id_hash) AS n_subjects, count(DISTINCT processed_at) AS n_runs
FROM stored WHERE record_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""

RECONCILED_DAYS = f"""
WITH stages AS (
    SELECT 'raw' AS stage, {ARRIVAL_DAY} FROM raw_lines WHERE {NOT_BLANK}
    UNION ALL SELECT 'lake', {DAY_COLUMNS_SQL} FROM curated_vitals
    UNION ALL SELECT 'quarantine', {DAY_COLUMNS_SQL} FROM quarantined_vitals
    UNION ALL SELECT 'warehouse', {DAY_COLUMNS_SQL} FROM patient_vitals
)
SELECT {DAY_COLUMNS_SQL}, count(*) FILTER (stage = 'raw') AS raw_rows, count(*) FILTER (stage = 'lake') AS lake_rows,
    count(*) FILTER (stage = 'quarantine') AS quarantine_rows, count(*) FILTER (stage = 'warehouse') AS warehouse_rows,
    CASE WHEN raw_rows > 0 THEN raw_rows - lake_rows - quarantine_rows END AS unaccounted,
    lake_rows - warehouse_rows AS not_loaded,
    not_loaded = 0 AND (unaccounted IS NULL OR unaccounted = 0) AS balanced
FROM stages GROUP BY {DAY_COLUMNS_SQL}
"""

STORE_DIFFERENCES = f"""
WITH {_STORED_ROWS_CTE}
SELECT record_id, patient_id_hash, {DAY_COLUMNS_SQL},
    count(*) FILTER (store = 'lake') AS lake_rows, count(*) FILTER (store = 'warehouse') AS warehouse_rows,
    CASE WHEN warehouse_rows = 0 THEN 'only_lake' WHEN lake_rows = 0 THEN 'only_warehouse' ELSE 'count_differs' END
        AS difference
FROM stored GROUP BY record_id, patient_id_hash, {DAY_COLUMNS_SQL} HAVING lake_rows <> warehouse_rows
"""

LEAKED_IDS = f"""
WITH {_STORED_ROWS_CTE}, pieces AS (
    SELECT *, unnest(regexp_split_to_array(cell, '[:/]')) AS piece
    FROM (
        UNPIVOT (SELECT *, row_number() OVER () AS row_no FROM stored)
        ON record_id, patient_id_hash, source INTO NAME column_name VALUE cell
    )
)
SELECT store, column_name, {DAY_COLUMNS_SQL}, count(DISTINCT row_no) AS leaking_rows, count(DISTINCT piece) AS n_ids
FROM pieces
WHERE piece <> '' AND piece IN (SELECT patient_id FROM vital_events UNION SELECT patient_id FROM quarantined_vitals)
GROUP BY ALL
"""
