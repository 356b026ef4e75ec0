import json
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SALT,
    SimulatedCrash,
    to_multiset,
    make_change_record,
    list_data_files,
    event,
    failing,
    append_rows,
    make_df,
    make_landed_row,
    partition,
    make_reading,
    subject,
)
from wardlake import Store, Stores
from wardlake.functions.times import utc_now
from wardlake.operators import audit, metrics
from wardlake.plans import erasure, indexing, sweep
from wardlake.schemas import REQUEST_CHANGE_SCHEMA

ANN = subject("ann")
BOB = subject("bob")
EVE = subject("eve")
ROWS = [
    make_reading("a1", ANN, 1),
    make_reading("a1", ANN, 1),
    make_reading("a2", ANN, 2),
    make_reading("null", None, 2),
    make_reading("upper", ANN.upper(), 2),
    make_reading("b", BOB, 3),
    make_reading("e", EVE, 4),
]
OUTCOME_COLUMNS = (
    "request_id",
    "status",
    "partitions_affected",
    "lake_rows_deleted",
    "warehouse_rows_deleted",
)


@pytest.fixture
def filled(stores) -> Stores:
    append_rows(stores.lake, ROWS)
    append_rows(stores.warehouse, ROWS[1:])
    return stores


def erase(stores: Stores, *changes: dict, **options: object) -> Counter:
    return to_multiset(
        erasure.erase_from_feed(
            stores, make_df(stores.spark, REQUEST_CHANGE_SCHEMA, changes), **options
        ),
        *OUTCOME_COLUMNS
    )


def test_accepted_requests_are_processed_and_recorded_once(filled, caplog):
    # The hash containing quotes is a synthetic SQL injection payload.
    changes = [
        make_change_record(1, "ann", ANN),
        make_change_record(2, "ann again", ANN),
        make_change_record(3, "quotes", "x' OR '1'='1"),
    ]
    changes += [
        make_change_record(4, "pending", BOB, "PENDING"),
        make_change_record(5, "pending", BOB, kind="MODIFY"),
        make_change_record(6, "", EVE),
    ]
    unaffected_files = list_data_files(filled.lake, 3)
    expected = {
        ("ann", "COMPLETED", 2, 3, 2),
        ("ann again", "COMPLETED", 0, 0, 0),
        ("quotes", "COMPLETED", 0, 0, 0),
    }

    assert erase(filled, *changes) == erase(filled, *changes) == Counter(expected)

    for store in (filled.lake, filled.warehouse):
        assert to_multiset(store.read(), "record_id") == Counter(
            ["null", "upper", "b", "e"]
        )
        assert partition(1) not in store.partitions_of(store.read())
        assert set(Path(store.path).rglob("*.parquet")) == list_data_files(store)
    assert list_data_files(filled.lake, 3) == unaffected_files
    assert to_multiset(audit.check_audit_trails(filled.requests.read()), "finding") == {
        "ok": 3
    }
    assert to_multiset(filled.journal.read(), "status") == {
        "PROCESSING": 3,
        "COMPLETED": 3,
    }
    expected_metric_counts = {
        "ErasureRequestsProcessed": 3,
        "ErasureDuration": 3,
        "PartitionsRewritten": 1,
    }
    assert to_multiset(filled.metrics.read(), "name") == expected_metric_counts
    assert to_multiset(
        filled.rejected_requests.read(), "sequence_number", "masked_hash"
    ) == {(6, EVE[:16] + "..."): 1}
    assert "Skipping 1 approved" in caplog.text


def test_include_updates_accepts_modify_events_and_metrics_errors_are_non_fatal(
    filled, no_broadcast
):
    changes = [
        make_change_record(1, "bob", BOB, "PENDING"),
        make_change_record(2, "bob", BOB, kind="MODIFY"),
    ]
    with failing(metrics, "outcome_points", OSError("monitoring is down")):
        assert erase(filled, *changes, include_updates=True) == {
            ("bob", "COMPLETED", 1, 1, 1): 1
        }
    assert "b" not in to_multiset(filled.lake.read(), "record_id")


def test_rerun_after_crash_completes_erasure_and_reports_original_counts(filled):
    original_clear = Store._clear

    def crash_on_lake_clear(store: Store, partitions: list) -> None:
        if store.path == filled.lake.path:
            raise SimulatedCrash
        original_clear(store, partitions)

    with mock.patch.object(Store, "_clear", crash_on_lake_clear), pytest.raises(
        SimulatedCrash
    ):
        erase(filled, make_change_record(1, "ann", ANN))
    assert to_multiset(filled.requests.read(), "status") == {"PROCESSING": 1}

    assert erase(filled, make_change_record(1, "ann", ANN)) == {
        ("ann", "COMPLETED", 2, 3, 2): 1
    }
    assert to_multiset(filled.lake.read(), "record_id") == Counter(
        ["null", "upper", "b", "e"]
    )
    assert filled.lake.leftovers() == []


def test_unreadable_partition_fails_only_affected_requests_and_retry_succeeds_after_repair(
    filled,
):
    # Synthetic file with the wrong heart_rate type: it can be scanned for subjects but not rewritten.
    invalid_file = next(iter(list_data_files(filled.lake, 3))).with_name(
        "part-faulty.parquet"
    )
    pq.write_table(
        pa.table({"patient_id_hash": ["other"], "heart_rate": ["fast"]}), invalid_file
    )

    outcomes = erase(
        filled,
        make_change_record(1, "bob", BOB),
        make_change_record(2, "eve", EVE),
        make_change_record(3, "bob too", BOB),
    )

    expected_failures = [
        (request_id, "FAILED", None, None, None) for request_id in ("bob", "bob too")
    ]
    assert outcomes == Counter([*expected_failures, ("eve", "COMPLETED", 1, 1, 1)])
    failed_request = (
        filled.requests.read()
        .filter("request_id = 'bob' AND status = 'FAILED'")
        .first()
    )
    assert "day=03" in failed_request.error_message
    assert failed_request.completed_at is None
    assert (
        json.loads(failed_request.audit_log)["steps"][1]["details"][0]["status"]
        == "failed"
    )
    assert to_multiset(filled.metrics.read(), "name")["ErasureFailures"] == len(
        expected_failures
    )

    pq.write_table(
        pa.table({"patient_id_hash": ["other"], "heart_rate": [70.0]}), invalid_file
    )
    retry_outcomes = erasure.retry_unfinished(filled, utc_now())
    assert to_multiset(retry_outcomes, "previous_status", *OUTCOME_COLUMNS) == {
        ("FAILED", "bob", "COMPLETED", 1, 1, 1): 1,
        ("FAILED", "bob too", "COMPLETED", 0, 0, 0): 1,
    }
    assert to_multiset(filled.lake.read([partition(3)]), "patient_id_hash") == {
        "other": 1
    }
    assert erasure.retry_unfinished(filled, utc_now()).isEmpty()


def test_request_fails_when_a_store_cannot_be_scanned(filled):
    # Synthetic corrupt file: plain text with a .parquet extension.
    next(iter(list_data_files(filled.warehouse, 4))).with_name(
        "part-faulty.parquet"
    ).write_text("garbage")
    assert erase(filled, make_change_record(1, "bob", BOB)) == {
        ("bob", "FAILED", None, None, None): 1
    }


def test_index_prunes_partitions_without_missing_unindexed_rows(filled):
    subjects = make_df(filled.spark, "patient_id_hash string", [(BOB,)])
    assert indexing.partitions_to_search(filled, subjects) is None
    assert indexing.refresh(filled) == [partition(day) for day in (1, 2, 3, 4)]
    assert indexing.partitions_to_search(filled, subjects) == {partition(3)}

    append_rows(filled.lake, [make_reading("unindexed", BOB, 4)])
    assert erase(filled, make_change_record(1, "bob", BOB)) == {
        ("bob", "COMPLETED", 2, 2, 1): 1
    }

    assert indexing.refresh(filled) == [partition(3), partition(4)]
    assert indexing.partitions_to_search(filled, subjects) == set()


def test_sweep_erases_from_cold_stores_and_verify_reports_residual_data(stores):
    append_rows(stores.archive, [make_reading("a", ANN, 1), make_reading("b", BOB, 1)])
    append_rows(stores.rejects, [make_reading("a", ANN, 1)])
    raw_id_rows = [
        make_reading("id", None, 1, patient_id="ann"),
        make_reading("both", ANN, 2, patient_id="ann"),
    ]
    append_rows(
        stores.quarantine,
        [*raw_id_rows, make_reading("hash", ANN, 1), make_reading("neither", None, 1)],
    )
    # The truncated JSON line is synthetic.
    retained_lines = [
        '{"patient_id": "ann", "cut',
        '{ "patient_id":"bob" }\r',
        '{"note": "ann"}',
    ]
    append_rows(
        stores.raw,
        [
            make_landed_row(1, line)
            for line in [event("a", "ann"), r'{"patient_id": "ann"}', *retained_lines]
        ],
    )
    append_rows(
        stores.errors,
        [
            make_landed_row(1, event("a", "ann", heart_rate="72"))
            | {"error_type": "wrong_type"}
        ],
    )
    subjects = make_df(stores.spark, "patient_id_hash string", [(ANN,)])
    append_rows(stores.subject_slices, [make_reading("a", ANN, 1, slice="0")])
    append_rows(stores.first_deliveries, [make_reading("a", ANN, 1)])
    expected_counts = dict.fromkeys(sweep.COLD_STORES, 1) | {"quarantine": 3, "raw": 2}

    def get_residual_counts() -> dict[str, tuple[int, int]]:
        failed_checks = (
            sweep.verify(stores, subjects, SALT).filter("NOT clean").collect()
        )
        return {
            row.store: (row.residual_rows, row.unreadable_mentions)
            for row in failed_checks
        }

    assert get_residual_counts() == {
        name: (n_rows, int(name == "raw")) for name, n_rows in expected_counts.items()
    }
    assert (
        dict(
            sweep.sweep(stores, subjects, SALT)
            .select("store", "rows_deleted")
            .collect()
        )
        == expected_counts
    )
    assert get_residual_counts() == {"raw": (0, 1)}
    assert to_multiset(stores.raw.read(), "line") == Counter(retained_lines)
    assert to_multiset(stores.quarantine.read(), "record_id") == {"neither": 1}


def test_erasing_from_store_with_raw_ids_requires_salt(stores):
    with pytest.raises(ValueError, match="needs the salt"):
        sweep.erase_from(
            stores.quarantine, make_df(stores.spark, "patient_id_hash string", [(ANN,)])
        )
