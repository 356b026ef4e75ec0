"""Check queries that have no SQL equivalent against brute-force results on small synthetic snapshots."""

import json
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.builders import (
    make_change_record,
    may_timestamp,
    partition,
    make_reading,
    subject,
    write_snapshot,
)
from wardlake.queries import erasure, load_tests, monitoring, warehouse


@pytest.fixture(scope="module")
def lake() -> list[dict]:
    """Return 12 days of skewed rows (a third for one subject), plus null subjects, duplicates and a day of only null subjects."""
    rng = random.Random(1)
    patient_ids = [
        rng.choice(["busy", str(rng.randrange(1500)), str(rng.randrange(40))])
        for _ in range(4000)
    ]
    rows = [
        make_reading(f"r{i}", subject(patient_id), rng.randint(1, 12))
        for i, patient_id in enumerate(patient_ids)
    ]
    return [
        *rows,
        *rows[:50],
        make_reading("x", None, 1),
        make_reading("y", None, 13),
        make_reading("z", "", 1, month="06"),
    ]


def get_row_partition(row: dict) -> tuple[str, str, str]:
    return row["year"], row["month"], row["day"]


def test_clustering_keeps_each_subject_in_one_slice(spark, tmp_path, lake):
    rows = [row for row in lake if row["patient_id_hash"] is not None]
    timestamps_by_subject = defaultdict(list)
    for row in rows:
        timestamps_by_subject[row["patient_id_hash"]].append(row["timestamp"])

    result_df = warehouse.warehouse_cluster_by_subject(
        spark, write_snapshot(tmp_path, patient_vitals=rows)
    )
    actual = result_df.toArrow().to_pylist()

    assert len(actual) == len(timestamps_by_subject)
    assert len({row["slice"] for row in actual}) > 1
    for row in actual:
        timestamps = timestamps_by_subject[row["patient_id_hash"]]
        assert (row["n_rows"], row["first_timestamp"], row["last_timestamp"]) == (
            len(timestamps),
            min(timestamps),
            max(timestamps),
        )


def test_approx_duration_percentiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(2)
    durations_by_env = {
        "live": [rng.expovariate(1 / 90) for _ in range(3000)],
        None: [5.0, 5.0, 121.0],
        "lone": [120.0],
    }
    ignored_metrics = [
        ("ErasureDuration", float("nan")),
        ("ErasureDuration", float("-inf")),
        ("Duration", 1e9),
    ]
    points = [
        {"ts": may_timestamp(1), "name": name, "value": value, "environment": "live"}
        for name, value in ignored_metrics
    ]
    for environment, durations in durations_by_env.items():
        points += [
            {
                "ts": may_timestamp(31, 23),
                "name": "ErasureDuration",
                "value": v,
                "environment": environment,
            }
            for v in durations
        ]

    actual = monitoring.approx_duration_percentiles(
        spark, write_snapshot(tmp_path, metric_points=points)
    ).collect()

    assert {(row.environment, row.metric_month) for row in actual} == {
        (name, "2025-05") for name in durations_by_env
    }
    for row in actual:
        durations = durations_by_env[row.environment]
        assert (row.n_points, row.n_over_target) == (
            len(durations),
            sum(value > 120 for value in durations),
        )
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in durations
            assert sum(value <= estimate for value in durations) >= (
                quantile - 0.001
            ) * len(durations)
            assert sum(value < estimate for value in durations) <= (
                quantile + 0.001
            ) * len(durations)


def test_generated_events_match_scenario_manifests(spark, tmp_path):
    def make_patient(
        patient_id: str | None, start: str = "2025-02-27", end: str = "2025-03-01"
    ) -> dict:
        return {"patient_id": patient_id, "date_range": {"start": start, "end": end}}

    def make_manifest(
        scenario_id: str, n_records: int, n_partitions: int, patients: list | None
    ) -> dict:
        return {
            "scenario_id": scenario_id,
            "total_records": n_records,
            "total_partitions": n_partitions,
            "patients": patients,
        }

    invalid_patients = [
        make_patient(None),
        make_patient("reversed", start="2025-03-02"),
        make_patient("junk", end="soon"),
        {"patient_id": "bare"},
    ]
    manifests = [
        make_manifest(
            "mixed",
            7 * 3 * 4 + 5,
            3,
            [
                make_patient('quo"te'),
                make_patient("twice"),
                make_patient("twice"),
                *invalid_patients,
            ],
        ),
        make_manifest("large", 10_001, 1, [make_patient("one", end="2025-02-27")]),
        make_manifest("no days", 10, 0, [make_patient("one")]),
        make_manifest("too few", 2, 3, [make_patient("one")]),
        make_manifest("nobody", 10, 1, []),
        make_manifest("no list", 10, 1, None),
    ]
    days = [date(2025, 2, 27) + timedelta(days=offset) for offset in range(3)]
    expected = {
        ("mixed", patient, day): n
        for patient, n in (('quo"te', 4), ("twice", 8))
        for day in days
    }

    snapshot = write_snapshot(tmp_path, scenario_manifests=manifests)
    actual = load_tests.scenario_generate(spark, snapshot).collect()

    assert {row[:3]: row.n_records for row in actual} == expected | {
        ("large", "one", days[0]): 10_001
    }
    assert all(row.n_record_ids == row.n_records for row in actual)
    assert all(60 <= row.min_heart_rate <= row.max_heart_rate <= 119 for row in actual)
    assert sorted(load_tests.scenario_generate(spark, snapshot).collect()) == sorted(
        actual
    )


def test_audit_records_match_stored_data(spark, tmp_path):
    ann = subject("ann")
    bob = subject("bob")
    absent_subject = subject("nobody")
    rows = [
        make_reading("1", ann, 3),
        make_reading("1", ann, 3),
        make_reading("2", ann, 1),
        make_reading("3", None, 1),
    ]
    changes = [
        make_change_record(5, "later", ann),
        make_change_record(2, "first", ann),
        make_change_record(2, "first", ann),
    ]
    changes += [
        make_change_record(3, "warehouse only", bob),
        make_change_record(4, "absent", absent_subject),
        make_change_record(6, "", ann),
    ]
    snapshot = write_snapshot(
        tmp_path,
        curated_vitals=rows,
        patient_vitals=[*rows[:2], make_reading("4", bob, 2)],
        request_changes=changes,
    )

    audit_by_request = {
        row.request_id: row
        for row in erasure.audit_record_build(spark, snapshot).collect()
    }

    partition_paths = [
        "year={}/month={}/day={}".format(*partition(day)) for day in (1, 3)
    ]
    assert {
        request_id: (row.partitions, row.rows_deleted)
        for request_id, row in audit_by_request.items()
    } == {
        "first": (partition_paths, 2),
        "later": ([], 0),
        "warehouse only": ([], 1),
        "absent": ([], 0),
    }
    for row in audit_by_request.values():
        log = json.loads(row.audit_log)
        find_step, *rewrite_steps, delete_step = log["steps"]
        timestamps = [
            log["started_at"],
            *(step["completed_at"] for step in log["steps"]),
            log["completed_at"],
        ]
        assert row.step_names == [step["step"] for step in log["steps"]]
        assert [
            detail["partition"] for step in rewrite_steps for detail in step["details"]
        ] == row.partitions
        assert (find_step["partitions_found"], delete_step["rows_deleted"]) == (
            len(row.partitions),
            row.rows_deleted,
        )
        assert timestamps == sorted(timestamps)
        assert log["duration_seconds"] == round(log["duration_seconds"], 2)
        assert row.patient_id_hash not in row.audit_log
    rewrite_details = json.loads(audit_by_request["first"].audit_log)["steps"][1][
        "details"
    ]
    assert [
        (detail["original_files_deleted"], detail["new_files_created"])
        for detail in rewrite_details
    ] == [(1, 1), (1, 0)]
