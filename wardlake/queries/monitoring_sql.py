"""Expected results of the monitoring queries, expressed in DuckDB SQL."""

from wardlake.queries.shared_sql import (
    CHANGES_CTE,
    parse_iso_timestamp,
    with_parsed_audit_log,
)

_WINDOWS_CTE = """
windows AS (
    SELECT environment, name, to_timestamp(floor(epoch_us(ts) / 300e6) * 300) AS window_start, count(*) AS n_points,
        sum(value) AS sum_value, avg(value) AS avg_value, max(value) AS max_value
    FROM metric_points WHERE isfinite(value) GROUP BY ALL
), breaches AS (
    SELECT environment,
        CASE name WHEN 'Errors' THEN 'errors' WHEN 'Duration' THEN 'duration' ELSE 'erasure_failures' END AS alarm,
        window_start, if(name = 'Duration', avg_value, sum_value) AS observed, n_points
    FROM windows
    WHERE name IN ('Errors', 'ErasureFailures') AND sum_value >= 1 OR name = 'Duration' AND avg_value > 120000
)"""

OUTCOME_METRICS = f"""
WITH {CHANGES_CTE}, moved AS (
    SELECT *, image.audit_log.s AS audit_log FROM changes
    WHERE eventname = 'MODIFY' AND new_status IS DISTINCT FROM old_status
), logged AS ({with_parsed_audit_log("moved")}), points AS (
    SELECT sequence_number, changed_at, 'ErasureFailures' AS name, 1::DOUBLE AS value
    FROM logged WHERE new_status = 'FAILED'
    UNION ALL SELECT sequence_number, changed_at, 'ErasureRequestsProcessed', 1
    FROM logged WHERE new_status = 'COMPLETED'
    UNION ALL SELECT sequence_number, changed_at, 'ErasureDuration', trail.duration_seconds
    FROM logged WHERE new_status = 'COMPLETED' AND trail.duration_seconds IS NOT NULL
    UNION ALL SELECT sequence_number, changed_at, 'PartitionsRewritten', rewrite_step.partitions_rewritten
    FROM logged WHERE new_status = 'COMPLETED' AND rewrite_step.partitions_rewritten > 0
)
SELECT sequence_number, name, changed_at AS ts, value, if(name = 'ErasureDuration', 'Seconds', 'Count') AS unit,
    'live' AS environment
FROM points
"""

WINDOW_STATISTICS = f"WITH {_WINDOWS_CTE} SELECT * FROM windows"

BREACHES = f"WITH {_WINDOWS_CTE} SELECT * FROM breaches"

SERVICE_METRICS = f"""
WITH {_WINDOWS_CTE}
SELECT environment, window_start,
    coalesce(max(sum_value) FILTER (name = 'Invocations'), 0) AS invocations,
    coalesce(max(sum_value) FILTER (name = 'Errors'), 0) AS errors,
    coalesce(max(avg_value) FILTER (name = 'Duration'), 0) AS avg_duration_ms,
    coalesce(max(max_value) FILTER (name = 'Duration'), 0) AS max_duration_ms
FROM windows WHERE name IN ('Invocations', 'Errors', 'Duration') GROUP BY ALL
"""

SERVICE_LOAD = f"""
WITH {_WINDOWS_CTE}
SELECT request_id,
    coalesce(sum(sum_value) FILTER (name = 'Invocations'), 0) * if(filed <= done, 1, NULL) AS invocations,
    coalesce(sum(sum_value) FILTER (name = 'Errors'), 0) * if(filed <= done, 1, NULL) AS errors, 'live' AS environment
FROM (SELECT *, {parse_iso_timestamp("requested_at")} AS filed, {parse_iso_timestamp("completed_at")} AS done FROM erasure_requests)
LEFT JOIN (FROM windows WHERE environment = 'live') ON window_start + INTERVAL 5 MINUTE > filed AND window_start <= done
WHERE status = 'COMPLETED' GROUP BY request_id, filed, done
"""

ALARM_EPISODES = f"""
WITH {_WINDOWS_CTE}, marked AS (
    SELECT *, lag(window_start) OVER history IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS fires
    FROM breaches WHERE alarm <> 'erasure_failures'
    WINDOW history AS (PARTITION BY environment, alarm ORDER BY window_start)
)
SELECT environment, alarm, min(window_start) AS fired_at, max(window_start) + INTERVAL 5 MINUTE AS cleared_at,
    count(*) AS n_windows, max(observed) AS peak
FROM (SELECT *, count_if(fires) OVER (PARTITION BY environment, alarm ORDER BY window_start) AS episode FROM marked)
GROUP BY environment, alarm, episode
"""
