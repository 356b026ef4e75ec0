"""Expected results of the load-test queries, expressed in DuckDB SQL."""

from wardlake.queries.shared_sql import (
    ARRAY,
    AUDIT_LOGS_CTE,
    NOT_BLANK,
    NUMBER,
    OBJECT,
    READINGS_CTE,
    WHOLE,
    matches_json_types,
    parse_iso_date,
    parse_iso_timestamp,
    parse_json_object,
    seconds_between,
    utc_date,
    utc_month,
)

_RUNS = """
runs AS (
    SELECT *, coalesce(allocated_capacity, 10) AS capacity, rows_after - rows_before AS records
    FROM job_runs WHERE job_run_state = 'SUCCEEDED'
)"""
_COST_PER_MILLION = "if(records_loaded > 0, total_cost / records_loaded * 1000000, 0) AS cost_per_million"

LOAD_TEST_OUTCOMES = f"""
WITH entries AS (
    SELECT scenario_id, p.patient_id AS patient_id, per_day, {parse_iso_date('p.date_range."start"')} AS first_day,
        {parse_iso_date('p.date_range."end"')} AS last_day
    FROM (
        SELECT scenario_id, unnest(patients) AS p,
            CASE WHEN total_partitions > 0 THEN total_records // (len(patients) * total_partitions) END AS per_day
        FROM scenario_manifests
    )
    WHERE p.patient_id IS NOT NULL
), landed AS (
    SELECT patient_id, count(DISTINCT event_day) AS n_days, sum(per_day) AS n_events
    FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS event_day FROM entries)
    WHERE per_day > 0 GROUP BY ALL
), requests AS (
    SELECT DISTINCT scenario_id, patient_id, scenario_id = min(scenario_id) OVER (PARTITION BY patient_id) AS credited
    FROM entries
)
SELECT scenario_id, count(*) AS n_requests, count(*) AS n_completed,
    coalesce(max(n_days) FILTER (credited), 0) AS max_partitions,
    coalesce(sum(n_events) FILTER (credited), 0)::BIGINT AS lake_rows_deleted,
    lake_rows_deleted AS warehouse_rows_deleted, 0::BIGINT AS residual_rows
FROM requests LEFT JOIN landed USING (patient_id) GROUP BY scenario_id
"""

OBSERVED_MANIFESTS = f"""
WITH {READINGS_CTE}, labelled AS (
    SELECT *, scenario AS scenario_id, {utc_date("arrived_at")}::VARCHAR AS arrival FROM readings WHERE scenario <> ''
), entries AS (
    SELECT scenario_id, {{'patient_id': patient_id, 'patient_id_hash': patient_id_hash,
        'date_range': {{'start': min(arrival), 'end': max(arrival)}}, 'partition_count': count(DISTINCT arrival)::INT}}
        AS entry
    FROM labelled WHERE patient_id IS NOT NULL GROUP BY scenario_id, patient_id, patient_id_hash
)
SELECT scenario_id, count(*) AS total_records, count(DISTINCT arrival) AS total_partitions,
    (SELECT coalesce(list(entry ORDER BY entry.patient_id), []) FROM entries e WHERE e.scenario_id = l.scenario_id)
        AS patients
FROM labelled l GROUP BY scenario_id
"""

CURATION_REPORT = f"""
WITH {_RUNS}, totals AS (
    SELECT scenario_id, total_records AS expected_records,
        (SELECT count(*) FROM raw_lines WHERE {NOT_BLANK} AND {utc_date("arrived_at")} BETWEEN first_day AND last_day)
            AS raw_record_count,
        count(job_run_id) AS n_runs, coalesce(sum(records), 0)::BIGINT AS records_loaded,
        coalesce(sum(execution_time), 0)::BIGINT AS total_seconds,
        coalesce(sum(execution_time::BIGINT * capacity), 0)::BIGINT AS dpu_seconds
    FROM (
        SELECT *, {parse_iso_date('patients[1].date_range."start"')} AS first_day,
            {parse_iso_date('patients[1].date_range."end"')} AS last_day
        FROM scenario_manifests
    )
    LEFT JOIN runs USING (scenario_id) GROUP BY scenario_id, total_records, first_day, last_day
)
SELECT *, if(total_seconds > 0, records_loaded / total_seconds, 0) AS throughput,
    dpu_seconds / 3600 * 0.44 + records_loaded / 1000 * 0.005 AS total_cost, {_COST_PER_MILLION}
FROM totals
"""

ERASURE_REPORT = f"""
WITH {AUDIT_LOGS_CTE}
SELECT scenario_id, p.patient_id_hash AS patient_id_hash, p.partition_count AS expected_partitions, request_id, status,
    CASE WHEN status = 'COMPLETED' THEN {seconds_between(parse_iso_timestamp("requested_at"), parse_iso_timestamp("completed_at"))} END
        AS total_seconds,
    total_seconds <= 120 AS meets_sla,
    CASE WHEN status = 'COMPLETED' AND trail IS NOT NULL THEN coalesce(len(find_step.partitions), 0) END
        AS n_partitions,
    n_partitions * 0.1 / 1024 + coalesce(trail.duration_seconds, 0) * 0.5 * 0.0000166667 + n_partitions * 0.000025
        + 0.0000027 AS total_cost
FROM (SELECT scenario_id, unnest(patients) AS p FROM scenario_manifests)
LEFT JOIN logged ON logged.patient_id_hash = p.patient_id_hash
"""

_RESULT_JSON_TYPES = {
    "scenarios": ARRAY,
    "scenarios[*]": OBJECT,
    "scenarios[*].total_partitions": WHOLE,
    "scenarios[*].tested_patients": WHOLE,
    "scenarios[*].results": ARRAY,
    "scenarios[*].results[*]": OBJECT,
    "scenarios[*].results[*].partition_count": WHOLE,
    "scenarios[*].results[*].total_duration_seconds": NUMBER,
}

TARGET_SUMMARY = f"""
WITH scenarios AS (
    SELECT file_name, unnest(j->'$.scenarios[*]') AS s
    FROM (SELECT file_name, {parse_json_object("body")} AS j FROM result_files) WHERE {matches_json_types("j", _RESULT_JSON_TYPES)}
), results AS (
    SELECT *,
        CASE WHEN (r->>'status') = 'COMPLETED' THEN coalesce((r->>'total_duration_seconds')::DOUBLE, 0) END AS took
    FROM (SELECT file_name, s->>'scenario_id' AS scenario_id, unnest(s->'$.results[*]') AS r FROM scenarios)
)
SELECT scenario_id, count(DISTINCT file_name) AS n_files, count(*) AS n_results, count(took) AS n_completed,
    count(*) FILTER (took <= 120) AS n_passing, max(took) AS max_seconds, bool_and(took <= 120) AS meets_sla
FROM results WHERE scenario_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_PROJECTION = f"""
WITH {_RUNS}
SELECT {utc_month("started_on")} AS run_month, capacity, count(*) AS n_runs, sum(records)::BIGINT AS records_loaded,
    sum(execution_time) * capacity / 3600 * 0.44 + records_loaded / 1000 * 0.005 AS total_cost, {_COST_PER_MILLION},
    10 * cost_per_million * 30 + 7.20 + 2700 AS projected_monthly_cost
FROM runs WHERE execution_time IS NOT NULL AND records IS NOT NULL GROUP BY run_month, capacity
"""

RUNTIME_MODEL = f"""
WITH {_RUNS}
SELECT capacity, count(*) AS n_runs,
    CASE WHEN count(DISTINCT records) > 1 THEN regr_intercept(execution_time, records) END AS startup_seconds,
    CASE WHEN count(DISTINCT records) > 1 THEN regr_slope(execution_time, records) END AS seconds_per_record,
    CASE WHEN seconds_per_record > 0 THEN 1 / seconds_per_record END AS records_per_second,
    startup_seconds + seconds_per_record * 10000000 AS projected_seconds
FROM runs WHERE execution_time IS NOT NULL AND records > 0 GROUP BY capacity
"""
