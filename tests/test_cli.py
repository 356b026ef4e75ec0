import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.builders import (
    SALT,
    FileStreamSource,
    SimulatedCrash,
    to_multiset,
    make_change_record,
    make_delivery,
    event,
    failing,
    append_rows,
    make_landed_row,
    make_reading,
    subject,
)
from wardlake import cli, schemas
from wardlake.plans import erasure


@pytest.fixture
def salt(tmp_path) -> tuple[str, str]:
    (tmp_path / "salt").write_text(SALT + "\n")
    return "--salt-file", str(tmp_path / "salt")


@pytest.fixture
def run(stores) -> Callable[..., int]:
    root = str(Path(stores.lake.path).parent)
    return lambda command, *args: cli.main([command, "--root", root, *map(str, args)])


def test_flow_resumes_after_crash_and_sweep_completes_erasure(
    spark, tmp_path, stores, checkpoint, run, salt
):
    line_source = FileStreamSource(
        spark, tmp_path / "lines", schemas.DELIVERED_LINE_SCHEMA
    )
    events = [event("a", "ann"), event("invalid", "ann", -1), event("b", "bob")]
    line_source.deliver(
        *(make_delivery(i, 1, json.dumps(payload)) for i, payload in enumerate(events))
    )
    change_source = FileStreamSource(
        spark, tmp_path / "changes", schemas.REQUEST_CHANGE_SCHEMA
    )
    change_source.deliver(make_change_record(1, "ann", subject("ann")))
    source_args = ("--lines", line_source.folder, "--changes", change_source.folder)
    flow_command = (
        "flow",
        *source_args,
        "--checkpoint",
        checkpoint,
        "--lake-table",
        "flow.lake",
        *salt,
    )

    with failing(erasure, "erase_from_feed", SimulatedCrash()), pytest.raises(
        SimulatedCrash
    ):
        run(*flow_command)
    assert run(*flow_command, "--output", tmp_path / "result") == 0

    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == {
        ("2025", "05", "01", 3, 1, 1, 1, 1, 0): 1
    }
    assert (
        to_multiset(spark.table("flow.lake"), "record_id")
        == to_multiset(stores.warehouse.read(), "record_id")
        == {"b": 1}
    )
    assert run("curate", "--date", "2025-05-01", *salt) == 0
    assert to_multiset(stores.lake.read(), "record_id") == {"b": 1}
    assert [run(command, *salt) for command in ("verify", "sweep", "verify")] == [
        1,
        0,
        0,
    ]


def test_checks_fail_on_missing_store_and_rule_violation(stores, run, capsys):
    append_rows(stores.lake, [make_reading("a", subject("ann"), 1)])
    assert run("check-columns") == 1
    assert [run(command) for command in ("reload", "check-columns", "check")] == [
        0,
        0,
        0,
    ]
    append_rows(stores.warehouse, [make_reading("b", "P-1", 1)])
    capsys.readouterr()
    assert run("check") == 1
    stdout = capsys.readouterr().out
    assert "raw_id_in_hash" in stdout
    assert "null_hash" not in stdout


def test_erase_verify_and_check_fail_when_lake_is_missing(tmp_path, stores, run, salt):
    assert [
        run("erase", "--changes", tmp_path),
        run("verify", *salt),
        run("check"),
    ] == [1, 1, 1]
    assert not stores.journal.exists()


def test_maintenance_commands_update_target_stores(spark, tmp_path, stores, run, salt):
    for _ in range(2):
        append_rows(stores.lake, [make_reading("r", subject("ann"), 20)])
    append_rows(stores.raw, [make_landed_row(20, event("r", "ann"))])
    (tmp_path / "new salt").write_text(SALT.upper())
    commands = [
        ("compact",),
        ("dedupe",),
        ("index",),
        (
            "rotate",
            *salt,
            "--new-salt-file",
            tmp_path / "new salt",
            "--into",
            tmp_path / "rotated",
        ),
        (
            "catalog",
            "--lake-table",
            "upkeep.lake",
            "--warehouse-table",
            "upkeep.vitals",
        ),
    ]

    assert [run(*command) for command in commands] == [0] * len(commands)

    assert to_multiset(spark.table("upkeep.lake"), "record_id") == {"r": 1}
    assert spark.table("upkeep.vitals").isEmpty()
    assert stores.index.read().count() == 1
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "rotated")), "patient_id_hash"
    ) == {subject("ann", SALT.upper()): 1}


@pytest.mark.parametrize(
    ("command", "name"),
    [("expire", "quarantine"), ("archive", "lake"), ("retain", "lake")],
)
def test_lists_expired_partitions_for_manual_deletion(
    spark, tmp_path, stores, run, command, name
):
    store = getattr(stores, name)
    append_rows(store, [make_reading("old", "s", 1), make_reading("new", "s", 20)])

    assert run(command, "--date", "2025-05-25") == 0
    assert (
        run(
            command,
            "--date",
            "2025-05-25",
            "--keep-days",
            10,
            "--output",
            tmp_path / "due",
        )
        == 1
    )

    assert to_multiset(spark.read.parquet(str(tmp_path / "due"))) == {
        (f"{store.path}/year=2025/month=05/day=01",): 1
    }
    assert to_multiset(store.read(), "record_id") == {"new": 1}
    assert store.with_retired().read().count() == 2
    assert to_multiset(stores.archive.read(), "record_id") == (
        {"old": 1} if name == "lake" else {}
    )


def test_upserts_json_events_into_custom_warehouse_path(spark, tmp_path, run, salt):
    deliveries = [
        make_delivery(1, 1, event("r", "ann", 70)),
        make_delivery(2, 2, event("r", "ann", 80.9)),
    ]
    (tmp_path / "events.json").write_text(
        "\n".join(json.dumps(delivery, default=str) for delivery in deliveries)
    )
    warehouse_path = tmp_path / "elsewhere"
    source_args = ("--events", tmp_path / "events.json", "--format", "json")
    for _ in range(2):
        assert (
            run("upsert", *source_args, "--store", f"warehouse={warehouse_path}", *salt)
            == 0
        )
    assert to_multiset(
        spark.read.parquet(str(warehouse_path)), "record_id", "heart_rate"
    ) == {("r", 80): 1}


def test_standard_load_tests_erase_all_generated_rows(spark, tmp_path, run, salt):
    assert (
        run("load-test", "--scenarios", "AB", "--output", tmp_path / "result", *salt)
        == 0
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert to_multiset(
        result, "scenario_id", "max_partitions", "lake_rows_deleted"
    ) == Counter([("A", 1, 100), ("B", 7, 1001)])
    for row in result.collect():
        assert row.records_per_second == pytest.approx(1101 / row.curation_seconds)
        assert row.erasure_seconds > 0 and row.meets_sla == (row.erasure_seconds <= 120)


def test_query_runs_by_name_and_masks_pseudonyms(spark, data_folder, salt, capsys):
    assert (
        cli.main(
            [
                "query",
                "pseudonymize_events",
                "--snapshot",
                str(data_folder / "sf0.001"),
                *salt,
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    cells = [
        line.split("|")[-2].strip()
        for line in stdout.splitlines()
        if line.startswith("|")
    ][1:]
    assert cells
    assert all(
        cell == "NULL" or len(cell) == len("0123456789abcdef...") for cell in cells
    )


def test_salted_query_does_not_default_to_example_salt(spark, data_folder):
    args = ["query", "pseudonymize_events", "--snapshot", str(data_folder / "sf0.001")]
    with pytest.raises(SystemExit, match="needs its salt"):
        cli.main(args)
    assert cli.main([*args, "--example-salt"]) == 0


def test_rejects_short_salt_before_running_command(tmp_path, capsys):
    (tmp_path / "salt").write_text("tiny")
    with pytest.raises(SystemExit):
        cli.main(
            ["curate", "--root", str(tmp_path), "--salt-file", str(tmp_path / "salt")]
        )
    message = capsys.readouterr().err
    assert "at least 32 characters" in message
    assert "tiny" not in message
