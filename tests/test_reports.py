"""Test reports on edge cases and dirty data missing from the sample snapshots. All malformed documents are synthetic."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from tests.builders import (
    NOW,
    SALT,
    to_multiset,
    make_change_record,
    make_delivery,
    event,
    make_df,
    may_timestamp,
    make_reading,
    subject,
)
from wardlake import schemas
from wardlake.operators import (
    audit,
    forecasts,
    load_tests,
    metrics,
    objects,
    quality,
    requests,
)
from wardlake.plans.requests import (
    apply_changes,
    emit_outcome_metrics,
    restore,
    write_history,
)
from wardlake.sources import documents

DAY_ONE = "year=2025/month=05/day=01"
FIND_STEP = {"step": "find_partitions", "partitions_found": 1, "partitions": [{}]}
REWRITE_STEP = {
    "step": "rewrite_partitions",
    "details": [{"partition": DAY_ONE, "status": "success"}],
}
DELETE_STEP = {"step": "redshift_delete", "rows_deleted": 0}


def make_audit_log(*steps: object, **fields: object) -> str:
    return json.dumps({"steps": steps, "duration_seconds": 1} | fields)


def make_completed_request(
    request_id: str, audit_log: str | None = None, **fields: object
) -> dict:
    return {
        "request_id": request_id,
        "status": "COMPLETED",
        "audit_log": audit_log,
    } | fields


def test_check_audit_trails_detects_each_violation_type(spark):
    cases = {
        "ok": [
            make_audit_log(FIND_STEP, REWRITE_STEP, DELETE_STEP),
            make_audit_log(
                FIND_STEP,
                None,
                REWRITE_STEP,
                FIND_STEP | {"partitions_found": 9},
                DELETE_STEP,
            ),
        ],
        "missing_log": [None, ""],
        "unreadable_log": [
            " ",
            "[]",
            make_audit_log(FIND_STEP)[:-1],
            make_audit_log("find"),
            make_audit_log(FIND_STEP | {"partitions_found": 1.5}),
        ],
        "no_find_step": ["{}", make_audit_log(DELETE_STEP)],
        "count_mismatch": [make_audit_log(FIND_STEP | {"partitions": None})],
        "no_rewrite_step": [make_audit_log(FIND_STEP, DELETE_STEP)],
        "failed_partition": [
            make_audit_log(FIND_STEP, REWRITE_STEP | {"details": [{}]}, REWRITE_STEP)
        ],
        "no_delete_step": [make_audit_log(FIND_STEP, REWRITE_STEP)],
        "no_duration": [
            make_audit_log(FIND_STEP, REWRITE_STEP, DELETE_STEP, duration_seconds=None)
        ],
    }
    requests_df = make_df(
        spark,
        schemas.REQUEST_SCHEMA,
        [
            make_completed_request(name, log)
            for name, logs in cases.items()
            for log in logs
        ],
    )
    assert to_multiset(audit.check_audit_trails(requests_df)) == {
        (name, name): len(logs) for name, logs in cases.items()
    }


def test_exposed_versions_count_each_later_erasure_once(spark):
    listing = [
        (f"curated/{DAY_ONE}/file", str(day), False, 1, may_timestamp(day))
        for day in (1, 2, 3)
    ]
    listing += [
        (f"curated/{DAY_ONE}/file", "current", True, 1, may_timestamp(1)),
        (f"raw/{DAY_ONE}/f", "raw", False, 1, may_timestamp(1)),
    ]
    duplicate_partition_log = make_audit_log(
        REWRITE_STEP | {"details": REWRITE_STEP["details"] * 2}
    )
    request_rows = [
        make_completed_request(
            str(n), duplicate_partition_log, completed_at=f"2025-05-0{day}T00:00:00"
        )
        for n, day in enumerate((2, 3, 3))
    ]
    exposed_df = objects.find_exposed_versions(
        make_df(spark, schemas.STORED_OBJECT_SCHEMA, listing),
        make_df(spark, schemas.REQUEST_SCHEMA, request_rows),
    )
    exposed_df = exposed_df.select(
        "version_id", "n_requests", unix_seconds("first_erased_at").alias("at")
    )
    assert to_multiset(exposed_df) == Counter(
        [("1", 3, may_timestamp(2).timestamp()), ("2", 2, may_timestamp(3).timestamp())]
    )


def test_lifecycle_actions_apply_at_exactly_ninety_days(spark):
    cutoff = NOW - timedelta(days=90)
    timestamps_by_key = {
        "quarantine/old": cutoff,
        "Quarantine/old": cutoff,
        "quarantine/young": cutoff + timedelta(microseconds=1),
    }
    listing_df = make_df(
        spark,
        schemas.STORED_OBJECT_SCHEMA,
        [(key, "v", True, 0, ts) for key, ts in timestamps_by_key.items()],
    )
    actual = to_multiset(
        objects.lifecycle_actions(listing_df, NOW), "object_key", "action", "age_days"
    )
    assert actual == Counter(
        [("quarantine/old", "expire", 90), ("Quarantine/old", "transition", 90)]
    )


def test_alarm_threshold_is_inclusive_for_errors_and_exclusive_for_duration(spark):
    samples = [
        ("Errors", 0, 0.5),
        ("Errors", 4, 0.5),
        ("Errors", 5, 0.5),
        ("Errors", 10, float("nan")),
    ]
    samples += [("Duration", 0, 120_000), ("Duration", 5, 120_001)]
    points = [
        {"name": name, "ts": may_timestamp(1, 0, minute), "value": value}
        for name, minute, value in samples
    ]
    breaches_df = metrics.find_breaches(
        metrics.window_statistics(make_df(spark, schemas.METRIC_POINT_SCHEMA, points))
    )
    assert to_multiset(breaches_df, "alarm", "observed", "n_points") == Counter(
        [("errors", 1.0, 2), ("duration", 120_001.0, 1)]
    )


def test_value_with_multiple_leaked_ids_is_counted_once(spark):
    rows = [
        make_reading("ann:bob/ann", "h", 1),
        make_reading("ann:bob/ann", "h", 1),
        make_reading("Ann", "h", 1, source=":/ann "),
    ]
    known_ids_df = make_df(spark, "patient_id string", [("ann",), ("bob",), ("",)])
    leaks_df = quality.find_leaked_ids(
        {"lake": make_df(spark, schemas.LAKE_SCHEMA, rows)}, known_ids_df
    )
    assert to_multiset(leaks_df, "column_name", "leaking_rows", "n_ids") == {
        ("record_id", 2, 2): 1
    }


def test_runtime_model_fits_linear_data_and_requires_two_input_sizes(spark):
    def make_job_run(capacity: int | None, n_records: int, seconds: int) -> dict:
        row_counts = {"rows_before": 10**12, "rows_after": 10**12 + n_records}
        return {
            "job_run_state": "SUCCEEDED",
            "allocated_capacity": capacity,
            "execution_time": seconds,
        } | row_counts

    runs = [
        make_job_run(None, 1000, 121),
        make_job_run(10, 9000, 129),
        make_job_run(10, 0, 999),
        make_job_run(2, 7, 10),
        make_job_run(2, 7, 20),
    ]
    actual = {
        row[0]: row[1:]
        for row in forecasts.curation_runtime_model(
            make_df(spark, schemas.JOB_RUN_SCHEMA, runs)
        ).collect()
    }
    assert actual == {
        10: pytest.approx((2, 120, 0.001, 1000, 10_120)),
        2: (2, None, None, None, None),
    }


def test_apply_changes_and_emit_outcome_metrics_are_idempotent(stores):
    change_feed = [
        make_change_record(1, "gone", "s"),
        make_change_record(2, "gone", "s", kind="REMOVE"),
        make_change_record(3, "back", "s", kind="REMOVE"),
    ]
    change_feed += [
        make_change_record(4, "back", "s"),
        *[make_change_record(5, "back", "s", "FAILED", "MODIFY")] * 2,
        make_change_record(6, "x", "s", kind="?"),
    ]
    changes_df = make_df(
        stores.spark, schemas.REQUEST_CHANGE_SCHEMA, reversed(change_feed)
    )
    for _ in range(2):
        apply_changes(stores.requests, changes_df)
        emit_outcome_metrics(stores.metrics, changes_df, "test")
    assert to_multiset(stores.requests.read(), "request_id", "status") == {
        ("back", "FAILED"): 1
    }
    assert to_multiset(stores.metrics.read(), "sequence_number", "name") == {
        (5, "ErasureFailures"): 1
    }
    assert to_multiset(requests.status_transitions(changes_df)) == {
        (5, "back", None, "FAILED", False, 60.0): 1
    }


def test_history_numbers_versions_across_deletes_and_supports_point_in_time_restore(
    stores, tmp_path
):
    export_df = make_df(
        stores.spark,
        schemas.REQUEST_SCHEMA,
        [{"request_id": request_id, "status": "PENDING"} for request_id in "ab"],
    )
    change_feed = [
        make_change_record(1, "a", "s", kind="MODIFY"),
        make_change_record(2, "a", "s", kind="REMOVE"),
        make_change_record(3, "a", "s", kind="REMOVE"),
    ]
    changes_df = make_df(
        stores.spark,
        schemas.REQUEST_CHANGE_SCHEMA,
        [make_change_record(4, "a", "s", "FAILED"), *change_feed, *change_feed],
    )
    for _ in range(2):
        write_history(stores.request_history, export_df, may_timestamp(1), changes_df)

    expected = [
        ("a", 1, None, "MODIFY"),
        ("a", 2, 1, "REMOVE"),
        ("a", 3, 4, None),
        ("b", 1, None, None),
    ]
    history_df = stores.request_history.read()
    assert to_multiset(
        history_df, "request_id", "version_no", "sequence_number", "ended_by"
    ) == Counter(expected)
    for minute, statuses in {
        0: ["PENDING"],
        1: ["APPROVED"],
        2: [],
        4: ["FAILED"],
    }.items():
        assert to_multiset(
            requests.requests_as_of(history_df, may_timestamp(20, 0, minute)), "status"
        ) == Counter([*statuses, "PENDING"])
    restore(stores.request_history, may_timestamp(20, 0, 3), stores.requests)
    assert to_multiset(stores.requests.read(), "request_id") == {"b": 1}
    with pytest.raises(ValueError, match="in use"):
        restore(stores.request_history, may_timestamp(21), stores.requests)


def test_read_documents_supports_multiline_json_and_json_lines(spark, tmp_path, caplog):
    def make_document(*durations: float | None) -> str:
        results = [
            {"status": "COMPLETED", "total_duration_seconds": duration}
            for duration in durations
        ]
        return json.dumps(
            {
                "scenarios": [
                    {"scenario_id": "A", "results": [*results, {"status": "FAILED"}]}
                ]
            },
            indent=2,
        )

    (tmp_path / "whole.json").write_text(make_document(120, None))
    (tmp_path / "cut.json").write_text(make_document(999)[:-1])
    (tmp_path / "lines.json").write_text(
        "".join(make_document(1).replace("\n", "") + "\n" for _ in range(2))
    )
    bodies = [make_document(121), make_document(121), make_document(999) + "junk"]
    documents.write_texts(
        make_df(spark, "body string", [(body,) for body in bodies]).coalesce(1),
        "body",
        str(tmp_path),
    )

    summary_df = load_tests.sla_summary(
        documents.read_documents(spark, str(tmp_path), schemas.RESULT_DOCUMENT_SCHEMA)
    )

    assert to_multiset(summary_df) == {("A", 4, 11, 6, 4, 121.0, False): 1}
    assert (
        "Skipping 2 unreadable documents" in caplog.text and "cut.json" in caplog.text
    )
    assert load_tests.count_passing_scenarios(summary_df) == (0, 1)


@pytest.mark.parametrize(
    ("n_documents", "mounted"), [(0, True), (60, True), (60, False)]
)
def test_write_many_texts_writes_one_file_per_document_across_directories(
    spark, tmp_path, monkeypatch, n_documents, mounted
):
    monkeypatch.setattr(documents, "_FILES_PER_FOLDER", 5)
    if not mounted:
        monkeypatch.setattr("wardlake.sources.files.mounted_path", lambda *_: None)
    bodies = [
        json.dumps({"environment": str(i // 2)}, indent=2) for i in range(n_documents)
    ]
    bodies_df = make_df(spark, "body string", [(body,) for body in bodies]).coalesce(1)

    path_glob = documents.write_many_texts(bodies_df, "body", str(tmp_path / "results"))

    output_files = list(tmp_path.glob("results/*/part-*"))
    assert Counter(file.read_text() for file in output_files) == Counter(
        f"{body}\n" for body in bodies
    )
    assert all(
        n_files <= 5
        for n_files in Counter(file.parent for file in output_files).values()
    )
    documents_df = documents.read_documents(
        spark, path_glob, schemas.RESULT_DOCUMENT_SCHEMA
    )
    assert to_multiset(documents_df, "environment") == Counter(
        str(i // 2) for i in range(n_documents)
    )
    assert len(to_multiset(documents_df, "file_name")) == n_documents


def test_document_files_are_read_only_once(spark, tmp_path):
    (tmp_path / "run.json").write_text(json.dumps({"environment": "first"}, indent=2))
    documents_df = documents.read_documents(
        spark, str(tmp_path), schemas.RESULT_DOCUMENT_SCHEMA
    )
    (tmp_path / "run.json").write_text(json.dumps({"environment": "later"}, indent=2))
    assert to_multiset(documents_df, "environment") == {"first": 1}


def test_manifests_round_trip_as_separate_files(spark, tmp_path):
    event_specs = [
        ("A", "bob", 1),
        ("A", "ann", 1),
        ("A", "ann", 3),
        ("B", None, 2),
        ("", "eve", 1),
    ]
    rows = [
        make_delivery(
            0, day, event("r", patient_id, metadata={"scenario": scenario_id})
        )
        for scenario_id, patient_id, day in event_specs
    ]
    manifests_df = load_tests.observed_manifests(
        make_df(spark, schemas.DELIVERED_EVENT_SCHEMA, rows), SALT
    )

    documents.write_documents(manifests_df, str(tmp_path))

    written_manifests = {
        manifest["scenario_id"]: manifest
        for manifest in (
            json.loads(file.read_text()) for file in tmp_path.glob("*.json")
        )
    }
    assert written_manifests["B"] == {
        "scenario_id": "B",
        "total_records": 1,
        "total_partitions": 1,
        "patients": [],
    }
    assert written_manifests["A"]["patients"][0] == {
        "patient_id": "ann",
        "patient_id_hash": subject("ann"),
        "date_range": {"start": "2025-05-01", "end": "2025-05-03"},
        "partition_count": 2,
    }
    assert to_multiset(
        documents.read_documents(spark, str(tmp_path), schemas.MANIFEST_SCHEMA),
        "total_records",
    ) == Counter([3, 1])
