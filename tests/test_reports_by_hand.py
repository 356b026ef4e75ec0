"""Test reports against hand-calculated results on small synthetic datasets with nulls, ties and boundary values."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from tests.builders import (
    SALT,
    make_change_record,
    make_delivery,
    event,
    may_timestamp,
    partition,
    make_reading,
    subject,
    write_snapshot,
)
from tests.test_reports import (
    DAY_ONE,
    DELETE_STEP,
    FIND_STEP,
    REWRITE_STEP,
    make_completed_request,
    make_audit_log,
)
from wardlake.queries import (
    audit,
    curation,
    ingestion,
    load_tests,
    maintenance,
    monitoring,
    quality,
    requests,
    warehouse,
)
from wardlake.sources.snapshot import TABLE_SCHEMAS

ANN, MAY_FIRST = subject("ann"), date(2025, 5, 1)


@pytest.fixture
def report(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a function that runs a query on the given tables and returns its rows sorted by value, nulls first."""

    def run_query(query: Callable, **kwargs: object) -> list[tuple]:
        snapshot = write_snapshot(
            tmp_path,
            **{name: kwargs.pop(name) for name in TABLE_SCHEMAS if name in kwargs},
        )
        rows = (
            tuple(row.values())
            for row in query(spark, snapshot, **kwargs).toArrow().to_pylist()
        )
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def make_job_run(
    execution_seconds: int | None,
    rows_added: int | None,
    capacity: int | None = None,
    **overrides: object,
) -> dict:
    metrics = {
        "rows_before": 5_000,
        "rows_after": rows_added and 5_000 + rows_added,
        "allocated_capacity": capacity,
    }
    return (
        {
            "job_run_state": "SUCCEEDED",
            "started_on": may_timestamp(31, 23),
            "execution_time": execution_seconds,
        }
        | metrics
        | overrides
    )


def test_late_arrival_profile_normalizes_time_zones_and_groups_invalid_timestamps(
    report,
):
    timestamps = [
        "2025-05-01T01:00:00+02:00",
        "2025-04-30 23:59:59",
        "2025-05-01T23:30:00-01:00",
        "soon",
    ]
    events = [
        make_delivery(0, 1, event("r", patient_id, timestamp=ts))
        for patient_id, ts in zip(["ann", "Ann", None, "ann"], timestamps)
    ]
    expected = [
        (MAY_FIRST, None, 1, 1, 0.25),
        (MAY_FIRST, -1, 1, 0, 0.25),
        (MAY_FIRST, 1, 2, 2, 0.5),
    ]
    assert report(ingestion.late_arrival_profile, vital_events=events) == expected


def test_validation_uses_inclusive_bounds_and_distinguishes_null_from_empty_source(
    report,
):
    events = [
        event("r", "p", rate, metadata={"source": ""})
        for rate in (0, 300, -0.1, 300.1, float("nan"))
    ]
    events += [event("r", "p", None), event("r", "p", data=None, metadata={})]
    actual = report(
        curation.validation_by_source,
        vital_events=[make_delivery(0, 1, payload) for payload in events],
    )
    assert actual == [
        (MAY_FIRST, None, 2, 0, 2, 0, 0, 0.0),
        (MAY_FIRST, "", 5, 2, 0, 1, 2, 40.0),
    ]


def test_daily_vitals_group_by_event_date_and_ignore_nulls_and_test_traffic(report):
    rows = [
        make_reading(
            "r", "s", 9, timestamp=may_timestamp(1, 23), heart_rate=rate, is_test=False
        )
        for rate in (60, 60, 61, None)
    ]
    rows += [
        make_reading("r", "s", 1, heart_rate=400, oxygen_saturation=Decimal(95)),
        make_reading("r", "s", 1, is_test=True),
    ]
    actual = report(warehouse.patient_daily_vitals, patient_vitals=rows)
    assert actual == [("s", MAY_FIRST, 5, 60, 145.25, 400, None, None, None, 95)]


def test_warehouse_sample_returns_first_100_rows_in_code_point_order_nulls_first(
    report,
):
    rows = [
        make_reading("a", "s", 1),
        make_reading("Z", "s", 1),
        make_reading("Z", "s", 1, heart_rate=None),
    ]
    actual = report(
        warehouse.warehouse_sample,
        patient_vitals=rows + [make_reading("A", "s", 1)] * 99,
    )
    assert actual == [("A", "s", may_timestamp(1), 70, 102)] * 99 + [
        ("Z", "s", may_timestamp(1), None, 102)
    ]


def test_duplicates_are_counted_per_store_including_empty_ids_but_not_null_ids(report):
    lake_rows = [
        make_reading("", "s", 1),
        make_reading("", None, 2, processed_at=None),
        make_reading("once", "s", 1),
    ]
    warehouse_rows = [make_reading("once", "s", 1), *[make_reading("r", "s", 1)] * 2]
    lake_rows += [make_reading(None, "s", 1)] * 2
    actual = report(
        quality.duplicate_record_ids,
        curated_vitals=lake_rows,
        patient_vitals=warehouse_rows,
    )
    assert actual == [("lake", "", 2, 2, 1, 1), ("warehouse", "r", 2, 1, 1, 1)]


def test_reconciliation_reports_missing_and_duplicate_rows_and_skips_blank_days(report):
    actual = report(
        quality.load_reconcile,
        raw_lines=[
            make_delivery(0, day, line)
            for day, line in [(1, "{}"), (1, "junk"), (2, "{}"), (9, " \t")]
        ],
        curated_vitals=[make_reading("r", "s", day) for day in (1, 2, 2, 3)],
        quarantined_vitals=[make_reading("r", "s", 1)],
        patient_vitals=[make_reading("r", "s", day) for day in (1, 3, 4)],
    )
    assert [row[2:] for row in actual] == [
        ("01", 2, 1, 1, 1, 0, 0, True),
        ("02", 1, 2, 0, 0, -1, 2, False),
        ("03", 0, 1, 0, 1, None, 0, True),
        ("04", 0, 0, 0, 1, None, -1, False),
    ]


def test_lake_warehouse_diff_uses_null_safe_equality(report):
    lake_rows = [
        make_reading(None, None, 1),
        make_reading("a", "s", 1),
        make_reading("a", "s", 1),
        make_reading("b", "s", 1),
    ]
    actual = report(
        quality.lake_warehouse_diff,
        curated_vitals=lake_rows,
        patient_vitals=[*lake_rows[:2], make_reading("b", "S", 1)],
    )
    expected = [
        ("a", "s", 2, 1, "count_differs"),
        ("b", "S", 0, 1, "only_warehouse"),
        ("b", "s", 1, 0, "only_lake"),
    ]
    assert [row[:2] + row[5:] for row in actual] == expected


def test_request_queues_sort_by_timestamp_string_then_id_including_invalid_timestamps(
    report,
):
    rows = [
        ("b", "PENDING", "2025-05-01T00:00:00.5"),
        ("a", "PENDING", "2025-05-01T00:00:00.5"),
        ("c", "PENDING", "1"),
    ]
    rows += [
        ("d", "pending", "2025-04-30 23:59:00"),
        ("e", None, "1"),
        ("f", "PENDING", None),
    ]
    request_rows = [
        dict(zip(("request_id", "status", "requested_at"), row)) for row in rows
    ]
    actual = report(
        requests.requests_by_status, erasure_requests=request_rows, now=may_timestamp(1)
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        ("a", 2, -0.5),
        ("b", 3, -0.5),
        ("c", 1, None),
        ("d", 1, 60),
    ]


def test_approval_is_missed_only_if_it_is_the_latest_change_and_no_insert_was_accepted(
    report,
):
    changes = [
        make_change_record(10 + i, request_id, "s", kind="MODIFY")
        for i, request_id in enumerate(("missed", "accepted", "removed"))
    ]
    changes += [
        make_change_record(13, "no subject", None, kind="MODIFY"),
        make_change_record(20, "removed", "s", kind="REMOVE"),
    ]
    changes += [
        make_change_record(1, "missed", "s", "PENDING"),
        make_change_record(2, "accepted", "s"),
    ]
    lake_rows = [
        make_reading("r", "s", 1),
        make_reading("r", "s", 1),
        make_reading("r", None, 1),
    ]
    actual = report(
        requests.missed_approvals, request_changes=changes * 2, curated_vitals=lake_rows
    )
    assert actual == [
        ("missed", "s", may_timestamp(20, 0, 10), 2, 0),
        ("no subject", None, may_timestamp(20, 0, 13), 0, 0),
    ]


def test_deadlines_clamp_to_month_end_and_warn_one_week_ahead(report):
    requested_at_by_id = {
        "a": "2025-01-31T11:59:59.5",
        "b": "2025-01-29T12:00:00Z",
        "c": "2025-02-07T14:00:00+02:00",
        "d": "junk",
        "later": "2025-02-07T12:00:01",
        "removed": None,
        "done": None,
    }
    request_rows = [
        {"request_id": request_id, "requested_at": ts}
        for request_id, ts in requested_at_by_id.items()
    ]
    changes = [
        make_change_record(1, "removed", "s", kind="REMOVE"),
        make_change_record(2, "done", "s", "COMPLETED", "MODIFY"),
    ]
    now = datetime(2025, 2, 28, 12, tzinfo=UTC)
    actual = report(
        requests.request_deadlines,
        erasure_requests=request_rows,
        request_changes=changes,
        now=now,
    )
    expected = [
        ("a", -0.5, "overdue"),
        ("b", 0, "near"),
        ("c", 604_800, "near"),
        ("d", None, "unknown"),
    ]
    assert [(row[0], *row[4:]) for row in actual] == expected


def test_audit_steps_report_time_since_previous_step_and_first_nonzero_count(report):
    steps = [
        FIND_STEP | {"completed_at": "2025-05-01T00:01:00"},
        {"partitions_found": 0, "rows_deleted": 7},
    ]
    steps.append(DELETE_STEP | {"completed_at": "2025-05-01T00:02:00"})
    audit_log = make_audit_log(*steps, started_at="2025-05-01T00:00:58.5")
    actual = report(
        audit.audit_steps,
        erasure_requests=[
            make_completed_request("r", audit_log, status="FAILED"),
            make_completed_request("x", audit_log[:-1]),
        ],
    )
    assert actual == [
        ("r", 1, FIND_STEP["step"], 1, may_timestamp(1, 0, 1), 1.5),
        ("r", 2, "unknown", 7, None, None),
        ("r", 3, DELETE_STEP["step"], 0, may_timestamp(1, 0, 2), None),
    ]


def test_partition_rewrites_are_aggregated_across_all_steps_and_detail_entries(report):
    details = [
        {"partition": DAY_ONE, "original_files_deleted": 3, "new_files_created": 1}
    ] * 2 + [{"status": "failed"}]
    first_step = REWRITE_STEP | {
        "details": details,
        "completed_at": "2025-05-02T00:00:00",
    }
    second_step = REWRITE_STEP | {
        "details": [{"partition": DAY_ONE, "status": "failed"}],
        "completed_at": "9999",
    }
    request_rows = [
        make_completed_request("a", make_audit_log(first_step, second_step)),
        make_completed_request("b", make_audit_log(REWRITE_STEP), status=None),
    ]
    assert report(audit.audit_partition_rewrites, erasure_requests=request_rows) == [
        (DAY_ONE, 4, 2, 1, 6, 2, may_timestamp(2))
    ]


def test_erasure_cost_scales_with_listed_partitions_and_empty_log_incurs_only_fixed_cost(
    report,
):
    request_rows = [
        make_completed_request(
            "a",
            make_audit_log(FIND_STEP | {"partitions": [{}] * 4}, duration_seconds=60),
        ),
        make_completed_request("b", "{}"),
    ]
    multi_partition_row, empty_log_row = report(
        audit.erasure_cost,
        erasure_requests=[
            *request_rows,
            make_completed_request("c", "{}", status="completed"),
        ],
    )
    assert multi_partition_row == approx(
        ("a", 4, 0.000390625, 0.000500201, 0.0001, 0.0000025, 0.000993326)
    )
    assert empty_log_row == approx(("b", 0, 0, 0.0000002, 0, 0.0000025, 0.0000027))


def test_span_upper_bounds_and_two_minute_sla_are_inclusive(report):
    duration_by_partition_count = {
        1: 120,
        2: 120.5,
        7: 10.5,
        8: 1,
        30: 3,
        31: 500,
        99: None,
    }
    audit_logs = {
        n: make_audit_log(
            FIND_STEP | {"partitions_found": n}, duration_seconds=duration
        )
        for n, duration in duration_by_partition_count.items()
    }
    request_rows = [
        make_completed_request(
            str(n), audit_log, completed_at="2025-06-01T01:00:00+02:00"
        )
        for n, audit_log in audit_logs.items()
    ]
    assert report(
        audit.erasure_sla_by_span,
        erasure_requests=[
            *request_rows,
            make_completed_request("bare", make_audit_log()),
        ],
    ) == [
        (None, "day", 1, 1, 1, 1, 1),
        ("2025-05", "day", 1, 1, 1, 120, 120),
        ("2025-05", "longer", 1, 0, 0, 500, 500),
        ("2025-05", "month", 2, 2, 1, 2, 3),
        ("2025-05", "week", 2, 1, 0.5, 65.5, 120.5),
    ]


def test_service_load_sums_full_windows_from_one_environment_per_completed_request(
    report,
):
    samples = [
        ("Invocations", minute, 2**i) for i, minute in enumerate((4, 5, 9, 10, 14, 15))
    ]
    samples.append(("Errors", 7, 0.25))
    points = [
        {
            "name": name,
            "ts": may_timestamp(1, 0, minute),
            "value": value,
            "environment": "live",
        }
        for name, minute, value in samples
    ]
    intervals = {
        "a": ("06", "10"),
        "b": ("00", "04"),
        "c": ("04", "59"),
        "d": ("30", "31"),
    }
    intervals |= {"e": ("09", "08"), "f": ("09", "xx")}
    request_rows = [
        make_completed_request(
            request_id,
            requested_at=f"2025-05-01T00:{start_minute}:00",
            completed_at=f"2025-05-01T00:{end_minute}:00",
        )
        for request_id, (start_minute, end_minute) in intervals.items()
    ]
    points += [point | {"environment": "staging"} for point in points]
    actual = report(
        monitoring.erasure_service_load,
        erasure_requests=request_rows,
        metric_points=points,
    )
    expected = [
        ("a", 30, 0.25),
        ("b", 1, 0),
        ("c", 63, 0.25),
        ("d", 0, 0),
        ("e", None, None),
        ("f", None, None),
    ]
    assert actual == [(*row, "live") for row in expected]


def test_etl_benchmark_sums_non_null_values_and_avoids_division_by_zero(report):
    date_ranges = [
        {"date_range": {"start": "2025-05-01", "end": "2025-05-02"}},
        {"date_range": None},
    ]
    manifests = [{"scenario_id": "A", "total_records": 9, "patients": date_ranges}]
    manifests.append({"scenario_id": "B", "patients": date_ranges[::-1]})
    runs = [
        make_job_run(360, 2_000),
        make_job_run(40, None, 90),
        make_job_run(None, -1_000),
        make_job_run(9, 9, job_run_state="FAILED"),
    ]
    lines = [
        make_delivery(0, day, line)
        for day, line in [(1, "x"), (2, "x"), (2, " "), (3, "x")]
    ]
    runs = [run | {"scenario_id": "A"} for run in runs]
    row_with_runs, row_without_runs = report(
        load_tests.etl_benchmark_report,
        scenario_manifests=manifests,
        raw_lines=lines,
        job_runs=runs,
    )
    assert row_with_runs == approx(("A", 9, 2, 3, 1_000, 400, 7_200, 2.5, 0.885, 885))
    assert row_without_runs == ("B", None, 0, 0, 0, 0, 0, 0, 0, 0)


def test_erasure_benchmark_joins_patients_to_requests_without_matching_null_hashes(
    report,
):
    manifests = [
        {
            "scenario_id": "A",
            "patients": [{"patient_id_hash": "s", "partition_count": 3}, {}],
        }
    ]
    common_fields = {
        "patient_id_hash": "s",
        "requested_at": "2025-05-01T00:00:00",
        "completed_at": "2025-05-01T00:02:00",
    }
    request_rows = [
        make_completed_request("a", make_audit_log(FIND_STEP), **common_fields),
        make_completed_request(
            "b", make_audit_log(FIND_STEP), status="FAILED", **common_fields
        ),
        make_completed_request("c"),
    ]
    tables = {"scenario_manifests": manifests, "erasure_requests": request_rows}
    unmatched_row, completed_row, failed_row = report(
        load_tests.erasure_benchmark_report, **tables
    )
    assert unmatched_row == ("A", *[None] * 8)
    assert completed_row == approx(
        ("A", "s", 3, "a", "COMPLETED", 120, True, 1, 0.0001336896)
    )
    assert failed_row == ("A", "s", 3, "b", "FAILED", None, None, None, None)


def test_cost_projection_defaults_capacity_to_ten_and_uses_only_fixed_costs_when_no_rows_are_added(
    report,
):
    runs = [
        make_job_run(360, 1_500_000),
        make_job_run(360, -500_000, 10),
        make_job_run(None, 5),
        make_job_run(3_600, -1_000, 2),
    ]
    net_decrease_row, net_increase_row = report(
        load_tests.monthly_cost_projection, job_runs=runs
    )
    assert net_decrease_row == approx(("2025-05", 2, 1, -1_000, 0.875, 0, 2_707.2))
    assert net_increase_row == approx(
        ("2025-05", 10, 2, 1_000_000, 5.88, 5.88, 4_471.2)
    )


def test_interrupted_swap_scan_treats_partition_with_only_markers_and_old_versions_as_empty(
    report,
):
    first_staging_dir, second_staging_dir = (
        f"temp_erasure_2025_05_0{day}_17" for day in (1, 2)
    )
    size_by_key = {
        f"temp-erasure/{first_staging_dir}/a": 5,
        f"temp-erasure/{first_staging_dir}/b/c": 0,
        f"temp-erasure/{second_staging_dir}/a": 7,
    }
    size_by_key["temp-erasure/temp_erasure_2025_5_1_17/a"] = 1
    size_by_key |= {f"curated/{DAY_ONE}/marker": 0, f"curated/{DAY_ONE[:-1]}2/a": 1}
    listing = [
        {"object_key": key, "is_latest": True, "size_bytes": size}
        for key, size in size_by_key.items()
    ]
    listing += [entry | {"is_latest": False, "size_bytes": 9} for entry in listing]
    expected = [
        (first_staging_dir, *partition(1), 2, 5, 0, "partition_empty"),
        (second_staging_dir, *partition(2), 1, 7, 1, "leftover"),
    ]
    assert report(maintenance.interrupted_swap_scan, stored_objects=listing) == expected
