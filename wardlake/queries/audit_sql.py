"""DuckDB SQL equivalents of the audit queries."""

from wardlake.queries.shared_sql import (
    AUDIT_LOGS_CTE,
    parse_iso_timestamp,
    seconds_between,
    utc_month,
)

_PREVIOUS_TIME = parse_iso_timestamp(
    "if(n = 1, trail.started_at, trail.steps[n - 1].completed_at)"
)

STEP_TIMINGS = f"""
WITH {AUDIT_LOGS_CTE}
SELECT request_id, n::INT AS step_no, coalesce(s.step, 'unknown') AS step,
    coalesce(nullif(s.partitions_found, 0), nullif(s.partitions_rewritten, 0), s.rows_deleted, 0) AS detail,
    {parse_iso_timestamp("s.completed_at")} AS completed_at,
    {seconds_between(_PREVIOUS_TIME, parse_iso_timestamp("s.completed_at"))} AS step_seconds
FROM (SELECT request_id, trail, unnest(trail.steps) AS s, generate_subscripts(trail.steps, 1) AS n FROM logged)
"""

PARTITION_CHURN = f"""
WITH {AUDIT_LOGS_CTE}
SELECT d."partition" AS partition_path, count(*) AS n_rewrites, count(DISTINCT request_id) AS n_requests,
    count(*) FILTER (d.status = 'failed') AS n_failed,
    coalesce(sum(d.original_files_deleted), 0)::BIGINT AS files_deleted,
    coalesce(sum(d.new_files_created), 0)::BIGINT AS files_created,
    max({parse_iso_timestamp("s.completed_at")}) AS last_rewritten_at
FROM (SELECT *, unnest(s.details) AS d FROM (SELECT request_id, unnest(trail.steps) AS s FROM logged))
WHERE s.step = 'rewrite_partitions' AND d."partition" IS NOT NULL GROUP BY ALL
"""

AUDIT_TRAIL_FINDINGS = f"""
WITH {AUDIT_LOGS_CTE}
SELECT request_id,
    CASE WHEN coalesce(audit_log, '') = '' THEN 'missing_log'
        WHEN trail IS NULL THEN 'unreadable_log'
        WHEN find_step IS NULL THEN 'no_find_step'
        WHEN coalesce(find_step.partitions_found, 0) <> coalesce(len(find_step.partitions), 0) THEN 'count_mismatch'
        WHEN find_step.partitions_found > 0 AND rewrite_step IS NULL THEN 'no_rewrite_step'
        WHEN len([d FOR d IN rewrite_step.details IF d.status IS DISTINCT FROM 'success']) > 0 THEN 'failed_partition'
        WHEN delete_step IS NULL THEN 'no_delete_step'
        WHEN trail.duration_seconds IS NULL THEN 'no_duration'
        ELSE 'ok' END AS finding
FROM logged WHERE status = 'COMPLETED'
"""

ERASURE_COSTS = f"""
WITH {AUDIT_LOGS_CTE}
SELECT request_id, coalesce(len(find_step.partitions), 0) AS n_partitions,
    n_partitions * 0.01 / 1024 * 5 * 2 AS scan_cost,
    0.5 * coalesce(trail.duration_seconds, 0) * 0.0000166667 + 0.20 / 1000000 AS compute_cost,
    n_partitions * 5 / 1000 * 0.005 AS storage_cost,
    2 / 1000000 * 1.25 AS table_cost,
    scan_cost + compute_cost + storage_cost + table_cost AS total_cost
FROM logged WHERE status = 'COMPLETED' AND trail IS NOT NULL
"""

SLA_COMPLIANCE = f"""
WITH {AUDIT_LOGS_CTE}
SELECT {utc_month(parse_iso_timestamp("completed_at"))} AS completed_month,
    CASE WHEN find_step.partitions_found > 30 THEN 'longer' WHEN find_step.partitions_found > 7 THEN 'month'
        WHEN find_step.partitions_found > 1 THEN 'week' ELSE 'day' END AS span,
    count(*) AS n_requests, count(*) FILTER (trail.duration_seconds <= 120) AS n_passing,
    n_passing / n_requests AS pass_rate,
    avg(trail.duration_seconds) AS avg_seconds, max(trail.duration_seconds) AS max_seconds
FROM logged WHERE status = 'COMPLETED' AND trail.duration_seconds IS NOT NULL GROUP BY completed_month, span
"""
