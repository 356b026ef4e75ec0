"""Streaming tests over multiple micro-batches, covering duplicates, late data, restarts and mid-batch failures."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    SALT,
    FileStreamSource,
    to_multiset,
    make_change_record,
    list_data_files,
    make_delivery,
    event,
    failing,
    append_rows,
    make_df,
    may_timestamp,
    make_reading,
    subject,
)
from wardlake import Store, schemas
from wardlake.plans import edits
from wardlake.streaming import curation, erasure, landing, views

OUTAGE = OSError("storage outage made up for the test")


@pytest.fixture
def events(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "events", schemas.DELIVERED_EVENT_SCHEMA)


@pytest.fixture
def changes(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "changes", schemas.REQUEST_CHANGE_SCHEMA)


@pytest.fixture
def points(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "points", schemas.METRIC_POINT_SCHEMA)


def make_metric_point(name: str, minute: int, value: float) -> dict:
    return {"ts": may_timestamp(1, 0, minute), "name": name, "value": value}


def add_corrupt_april_partition(view: views.MaterializedView) -> None:
    """Add a month that fails whoever reads it. Its file, which is no Parquet, is made up for the tests."""
    partition_dir = Path(view.store.path, "period=2025-04")
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-unreadable.parquet").write_text("garbage")


def test_landing_recovers_from_failure_between_raw_and_error_writes(
    spark, tmp_path, stores, checkpoint
):
    lines = FileStreamSource(spark, tmp_path / "lines", schemas.DELIVERED_LINE_SCHEMA)
    valid_line = json.dumps(event("r", "ann"))

    def run_stream() -> None:
        flush_bytes = 2 * len(valid_line + "\n")
        landing.start_landing(
            lines.stream(), stores, checkpoint, None, flush_bytes=flush_bytes
        ).awaitTermination()

    lines.deliver(
        make_delivery(1, 1, valid_line),
        make_delivery(1, 1, valid_line),
        make_delivery(2, 1, "plain text"),
        make_delivery(3, 1, " "),
    )
    with failing(Store, "_publish_append", OUTAGE, after_calls=1), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    lines.deliver(*[make_delivery(4, 2, valid_line)] * 5)
    run_stream()

    assert to_multiset(stores.raw.read(), "day", "line") == {
        ("01", valid_line): 2,
        ("02", valid_line): 5,
    }
    assert to_multiset(stores.errors.read(), "error_type", "day", "line") == {
        ("not_json_object", "01", "plain text"): 1
    }
    assert sorted(
        file.read_text().count("\n") for file in list_data_files(stores.raw, 2)
    ) == [1, 2, 2]


def test_curation_appends_exactly_once_to_both_stores(events, stores, checkpoint):
    def run_stream() -> None:
        curation.start_curation(
            events.stream(), stores, SALT, checkpoint, None
        ).awaitTermination()

    events.deliver(
        make_delivery(1, 1, event("a", "ann")),
        make_delivery(2, 1, event("b", "bob", float("nan"))),
    )
    with failing(Store, "_note", OUTAGE, after_calls=1), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    events.deliver(make_delivery(1, 1, event("a", "ann")))
    run_stream()

    assert to_multiset(stores.lake.read(), "record_id", "patient_id_hash") == {
        ("a", subject("ann")): 2
    }
    assert to_multiset(stores.quarantine.read(), "record_id", "quarantine_reason") == {
        ("b", "heart_rate_above_maximum"): 1
    }


def test_deduplication_keeps_earliest_delivery_when_it_arrives_late(
    stores, events, checkpoint
):
    table = stores.first_deliveries

    def run_stream(*deliveries: tuple[int, int, str | None]) -> None:
        events.deliver(
            *(
                make_delivery(delivery_id, day, event(record_id, "ann"))
                for delivery_id, day, record_id in deliveries
            )
        )
        curation.start_deduplication(
            events.stream(), stores, SALT, checkpoint, None
        ).awaitTermination()

    run_stream(
        (5, 5, "late"), (6, 9, "retried"), (7, 9, None), (7, 9, None), (8, 9, "")
    )
    files_before = list_data_files(table, 9)
    with failing(edits, "upsert", OUTAGE), pytest.raises(StreamingQueryException):
        run_stream((1, 1, "late"), (9, 9, "retried"), (7, 9, None), (10, 2, None))
    run_stream((5, 5, "late"), (1, 1, "late"))

    expected = [
        (1, "late", "01"),
        (6, "retried", "09"),
        (7, None, "09"),
        (8, "", "09"),
        (10, None, "02"),
    ]
    assert to_multiset(table.read(), "delivery_id", "record_id", "day") == Counter(
        expected
    )
    assert list_data_files(table, 9) == files_before


def test_erasure_records_each_request_once_across_restarts(changes, stores, checkpoint):
    for store in (stores.lake, stores.warehouse):
        append_rows(
            store,
            [
                make_reading("a", "ann", 1),
                make_reading("b", "bob", 1),
                make_reading("e", "eve", 2),
            ],
        )
    for batch in (
        [make_change_record(1, "ann", "ann")],
        [make_change_record(1, "ann", "ann"), make_change_record(2, "eve", "eve")],
    ):
        changes.deliver(*batch, make_change_record(3, "bob", "bob", kind="MODIFY"))
        erasure.start_erasure(
            changes.stream(), stores, checkpoint, None
        ).awaitTermination()

    assert (
        to_multiset(stores.lake.read(), "record_id")
        == to_multiset(stores.warehouse.read(), "record_id")
        == {"b": 1}
    )
    completed_df = stores.journal.read().filter("status = 'COMPLETED'")
    assert to_multiset(completed_df, "request_id", "lake_rows") == Counter(
        [("ann", 1), ("eve", 1)]
    )
    assert to_multiset(
        stores.requests.read(), "request_id", "audit_log"
    ) == to_multiset(completed_df, "request_id", "audit_log")


def test_erased_subjects_stay_out_of_lake_regardless_of_arrival_order(
    events, changes, stores, checkpoint
):
    for batch_index, patient_to_erase in enumerate(["before", "after"]):
        patient_ids = (
            ["after", "stays", None]
            if batch_index == 0
            else ["before", "after", "stays"]
        )
        events.deliver(
            *(
                make_delivery(batch_index, 1, event(str(patient_id), patient_id))
                for patient_id in patient_ids
            )
        )
        changes.deliver(
            make_change_record(batch_index, patient_to_erase, subject(patient_to_erase))
        )
        streams = events.stream(), changes.stream()
        erasure.start_curation_with_erasure(
            *streams, stores, SALT, checkpoint, None
        ).awaitTermination()
    assert to_multiset(stores.lake.read(), "record_id") == {"stays": 2, "None": 1}


def test_late_change_does_not_overwrite_newer_change(
    spark, tmp_path, changes, checkpoint
):
    view = views.open_request_view(spark, str(tmp_path / "view"))
    latest_change = make_change_record(9, "kept", "s", "COMPLETED", "MODIFY")
    removal = make_change_record(3, "gone", "s", kind="REMOVE")
    for batch in (
        [latest_change, make_change_record(2, "gone", "s")],
        [make_change_record(1, "kept", "s"), latest_change, removal],
    ):
        changes.deliver(*batch, make_change_record(4, "", "s"))
        views.start_request_view(
            changes.stream(), view, checkpoint, None
        ).awaitTermination()
    actual = to_multiset(
        view.read(),
        "request_id",
        "status",
        "removed",
        "last_sequence_number",
        "n_changes",
    )
    assert actual == Counter(
        [("kept", "COMPLETED", False, 9, 2), ("gone", None, True, 3, 2)]
    )


def test_request_moves_to_partition_of_first_change_without_scanning_earlier_months(
    spark, tmp_path, changes, checkpoint
):
    view = views.open_request_view(spark, str(tmp_path / "view"))

    def run_stream(*batch: dict) -> None:
        changes.deliver(*batch)
        views.start_request_view(
            changes.stream(), view, checkpoint, None
        ).awaitTermination()

    june = may_timestamp(1).replace(month=6)
    run_stream(
        make_change_record(8, "late", "s") | {"changed_at": june},
        make_change_record(9, "undated", "s") | {"changed_at": None},
    )
    add_corrupt_april_partition(view)
    run_stream(
        *(
            make_change_record(sequence_number, request_id, "s")
            | {"changed_at": may_timestamp(2)}
            for sequence_number, request_id in enumerate(["late", "undated"])
        )
    )

    actual_df = view.store.read_folders(
        view.store.folders([("2025-05",), ("2025-06",), (None,)])
    )
    expected = [("late", "2025-05", 2), ("undated", "2025-05", 2)]
    assert to_multiset(actual_df, "request_id", "period", "n_changes") == Counter(
        expected
    )


def test_late_points_are_counted_once_in_their_event_time_window(
    spark, tmp_path, points, checkpoint
):
    view = views.open_service_windows_view(spark, str(tmp_path / "view"))

    def run_stream() -> None:
        views.start_service_windows(
            points.stream(), view, checkpoint, None
        ).awaitTermination()

    points.deliver(
        make_metric_point("Invocations", 0, 1),
        make_metric_point("Duration", 4, 100),
        make_metric_point("Errors", 55, 1),
    )
    run_stream()
    points.deliver(
        make_metric_point("Invocations", 1, 2),
        make_metric_point("Duration", 2, 300),
        make_metric_point("Duration", 2, float("inf")),
    )
    with failing(Store, "_clear", OUTAGE), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()

    actual = to_multiset(
        view.read().withColumn("window_start", F.minute("window_start"))
    )
    assert actual == Counter(
        [(None, 0, 3.0, 0.0, 200.0, 300.0), (None, 55, 0.0, 1.0, 0.0, 0.0)]
    )


def test_materialized_view_update_skips_unchanged_partitions(spark, tmp_path):
    view = views.open_service_windows_view(spark, str(tmp_path))
    add_corrupt_april_partition(view)
    for errors in (1.0, 2.0):
        view.update(
            make_df(
                spark,
                views.SERVICE_WINDOW_SCHEMA,
                [{"window_start": may_timestamp(9), "errors": errors}],
            ),
            None,
        )
    assert to_multiset(view.store.read([("2025-05",)]), "errors") == {2.0: 1}


def test_late_points_merge_split_and_cancel_alarm_episodes(
    spark, tmp_path, points, checkpoint
):
    history = views.AlarmHistory(spark, str(tmp_path / "alarms"))
    add_corrupt_april_partition(history.windows)

    def run_and_get_episodes(*batch: dict) -> set[tuple]:
        points.deliver(*batch)
        history.start(points.stream(), checkpoint, None).awaitTermination()
        return set(
            history.read()
            .select("alarm", F.minute("fired_at"), F.minute("cleared_at"))
            .collect()
        )

    high_duration_points = [
        make_metric_point("Duration", minute, 200_000) for minute in (0, 5, 10)
    ]
    assert run_and_get_episodes(
        *high_duration_points,
        make_metric_point("Errors", 0, 1),
        make_metric_point("Errors", 10, 1),
    ) == {
        ("duration", 0, 15),
        ("errors", 0, 5),
        ("errors", 10, 15),
    }
    assert run_and_get_episodes(
        make_metric_point("Duration", 6, 10), make_metric_point("Errors", 9, 3)
    ) == {
        ("duration", 0, 5),
        ("duration", 10, 15),
        ("errors", 0, 15),
    }
    assert run_and_get_episodes(
        make_metric_point("Duration", 1, 10), make_metric_point("Duration", 11, 10)
    ) == {("errors", 0, 15)}
    assert run_and_get_episodes(make_metric_point("Errors", 15, 1)) == {
        ("errors", 0, 20)
    }
    assert run_and_get_episodes(make_metric_point("Errors", 25, 1)) == {
        ("errors", 0, 20),
        ("errors", 25, 30),
    }
