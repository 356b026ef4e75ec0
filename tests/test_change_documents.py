"""Tests for reading the change feed from JSON documents. The malformed documents and records are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.builders import to_multiset, append_rows, make_reading, subject
from wardlake import cli
from wardlake.sources.change_feed import read_changes

ANN = subject("ann")
BOB = subject("bob")
EVE = subject("eve")


def record(
    sequence_number: int | None,
    request_id: str,
    subject_hash: str,
    name: str | None = "INSERT",
) -> dict:
    new_image = {
        "request_id": {"S": request_id},
        "patient_id_hash": {"S": subject_hash},
        "status": {"S": "APPROVED"},
    }
    stream_metadata = (
        {}
        if sequence_number is None
        else {
            "SequenceNumber": str(sequence_number),
            "ApproximateCreationDateTime": 1.7e9,
        }
    )
    return {
        "eventName": name,
        "dynamodb": {
            "NewImage": new_image | {"priority": {"N": "1"}},
            **stream_metadata,
        },
        "eventID": "x",
    }


@pytest.fixture
def feed(tmp_path, stores) -> Path:
    append_rows(
        stores.lake,
        [make_reading(name, subject(name), 1) for name in ("ann", "bob", "eve")],
    )
    first_batch = [
        record(1, "ann", ANN),
        record(2, "eve", EVE, "MODIFY"),
        record(3, "", EVE),
        record(4, "eve", EVE, None),
    ]
    second_batch = [
        record(1, "ann", ANN),
        record(5, "ann", ANN),
        record(None, "bob", BOB),
        {"dynamodb": 7},
    ]
    payloads = {
        "one line": json.dumps({"Records": first_batch}),
        "many lines": json.dumps({"Records": second_batch, "unknown": {}}, indent=2),
        "empty": '{"Records": []}',
        "cut": json.dumps({"Records": [record(6, "eve", EVE)]})[:-1],
    }
    (tmp_path / "feed").mkdir()
    for name, payload in payloads.items():
        (tmp_path / "feed" / f"{name}.json").write_text(payload)
    return tmp_path / "feed"


def test_reports_every_record_and_processes_valid_input_before_failing(
    spark, tmp_path, stores, feed, capsys
):
    args = [
        "--root",
        tmp_path / "stores",
        "--changes",
        feed,
        "--output",
        tmp_path / "result",
    ]
    assert cli.main(["erase-documents", *map(str, args)]) == 1

    actual = to_multiset(
        spark.read.parquet(str(tmp_path / "result")),
        "sequence_number",
        "outcome",
        "lake_rows_deleted",
    )
    processed = [
        (1, "COMPLETED", 1),
        (5, "COMPLETED", 0),
        (None, "COMPLETED", 1),
        (2, "SKIPPED", None),
    ]
    rejected = [
        (3, "REJECTED"),
        (4, "UNRECOGNISED"),
        (None, "UNRECOGNISED"),
        (None, "UNREADABLE"),
    ]
    assert actual == Counter(processed + [(*row, None) for row in rejected])
    assert to_multiset(stores.lake.read(), "record_id") == {"eve": 1}
    assert to_multiset(stores.requests.read(), "request_id", "status") == {
        ("ann", "COMPLETED"): 1,
        ("bob", "COMPLETED"): 1,
    }
    assert EVE not in capsys.readouterr().out


def test_streaming_erasure_matches_batch_erasure(tmp_path, stores, feed, checkpoint):
    args = [
        "--root",
        tmp_path / "stores",
        "--changes",
        feed,
        "--format",
        "json",
        "--checkpoint",
        checkpoint,
    ]
    assert cli.main(["erase-stream", "--once", *map(str, args)]) == 1
    assert to_multiset(stores.lake.read(), "record_id") == {"eve": 1}
    assert to_multiset(stores.feed_errors.read(), "verdict") == {
        "UNRECOGNISED": 2,
        "UNREADABLE": 1,
    }


def test_read_changes_parses_valid_documents_and_fails_on_missing_event_name(
    spark, tmp_path
):
    (tmp_path / "good.json").write_text(
        json.dumps({"Records": [record(1, "ann", ANN)]})
    )
    actual = to_multiset(
        read_changes(spark.read, str(tmp_path)),
        "eventname",
        "dynamodb.newimage.patient_id_hash.s",
    )
    assert actual == {("INSERT", ANN): 1}
    (tmp_path / "bad.json").write_text(
        json.dumps({"Records": [record(2, "bob", BOB, None)]})
    )
    with pytest.raises(
        PySparkException, match="unrecognised change record in .*bad.json"
    ):
        read_changes(spark.read, str(tmp_path)).collect()
