"""Test that erasure persists across reruns, concurrent jobs, retention, and all lake layouts."""

import json
import time
from collections import Counter
from datetime import date
from pathlib import Path
from threading import Event
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    SALT,
    FileStreamSource,
    SimulatedCrash,
    to_multiset,
    make_change_record,
    list_data_files,
    make_delivery,
    event,
    failing,
    append_rows,
    make_df,
    make_landed_row,
    partition,
    make_reading,
    subject,
)
from tests.test_erasure_job import erase
from wardlake import Store, Stores, cli, schemas
from wardlake.parallel import run_concurrently
from wardlake.plans import curation, edits, flows, maintenance, sweep
from wardlake.sources import buckets, catalog, leases, scratch

ANN = subject("ann")
BOB = subject("bob")
EVE = subject("eve")
MAY_FIRST = date(2025, 5, 1)


def reopen_stores(stores: Stores) -> Stores:
    return Stores.under(stores.spark, str(Path(stores.lake.path).parent))


def test_late_data_and_new_change_feed_do_not_restore_erased_subject(
    spark, tmp_path, stores, checkpoint
):
    source = FileStreamSource(spark, tmp_path / "lines", schemas.DELIVERED_LINE_SCHEMA)

    def run_pipeline(patient_ids: list[str], patient_to_erase: str) -> Counter:
        source.deliver(
            *(
                make_delivery(0, 1, json.dumps(event(patient_id, patient_id)))
                for patient_id in patient_ids
            )
        )
        changes_df = make_df(
            spark,
            schemas.REQUEST_CHANGE_SCHEMA,
            [make_change_record(1, patient_to_erase, subject(patient_to_erase))],
        )
        daily_counts_df = flows.land_curate_erase(
            stores, source.stream(), changes_df, SALT, checkpoint, "rerun.lake"
        )
        return to_multiset(
            daily_counts_df,
            "total_records",
            "erased_rows",
            "lake_rows",
            "warehouse_rows",
            "residual_rows",
        )

    assert run_pipeline(["ann", "bob", "eve"], patient_to_erase="ann") == {
        (3, 1, 2, 2, 0): 1
    }
    assert run_pipeline(["ann", "eve"], patient_to_erase="bob") == {(5, 3, 2, 2, 0): 1}
    assert (
        to_multiset(stores.lake.read(), "record_id")
        == to_multiset(stores.warehouse.read(), "record_id")
        == {"eve": 2}
    )

    # Out-of-band deletes and inserts must not be counted as erasures.
    stores.lake.overwrite(
        make_df(spark, schemas.LAKE_SCHEMA, [make_reading("planted", ANN, 1)])
    )
    daily_counts_df = flows.verify_days(
        stores, stores.lake.read(), make_df(spark, "patient_id_hash string", [(ANN,)])
    )
    assert to_multiset(
        daily_counts_df, "total_records", "erased_rows", "lake_rows", "residual_rows"
    ) == {(5, 3, 1, 1): 1}


def test_rerun_empties_partition_whose_only_subject_is_blocked(stores):
    append_rows(stores.raw, [make_landed_row(1, event("a", "ann"))])
    for store in (stores.lake, stores.warehouse):
        append_rows(store, [make_reading("a", ANN, 1)])
    curation.curate_day(
        stores,
        MAY_FIRST,
        SALT,
        blocked=make_df(stores.spark, "patient_id_hash string", [(ANN,)]),
    )
    assert stores.lake.read().isEmpty() and stores.warehouse.read().isEmpty()


def test_erasure_between_curation_read_and_write_is_not_undone(stores):
    append_rows(
        stores.raw, [make_landed_row(1, event(name, name)) for name in ("ann", "bob")]
    )
    parsing_done = Event()
    erasure_done = Event()
    original_writing = Stores.writing

    def write_after_erasure(self: Stores):
        if not parsing_done.is_set():
            parsing_done.set()
            erasure_done.wait(600)
        return original_writing(self)

    def erase_ann() -> None:
        parsing_done.wait(600)
        try:
            erase(stores, make_change_record(1, "ann", ANN))
        finally:
            erasure_done.set()

    with mock.patch.object(Stores, "writing", write_after_erasure):
        run_concurrently(
            stores.spark,
            lambda: curation.curate_day(stores, MAY_FIRST, SALT),
            erase_ann,
        )
    assert (
        to_multiset(stores.lake.read(), "record_id")
        == to_multiset(stores.warehouse.read(), "record_id")
        == {"bob": 1}
    )


def test_lease_serializes_jobs_and_waits_for_stale_lease_to_expire_without_deleting_it(
    spark, tmp_path
):
    session, lease_timestamps = spark.newSession(), []
    session.conf.set(leases.LEASE_SECONDS_KEY, "4")
    stale_heartbeat = tmp_path / f"{scratch.NAME_PREFIX}dead" / "alive"
    stale_heartbeat.parent.mkdir()
    stale_heartbeat.touch()

    def hold_lease(seconds: float) -> None:
        with leases.lease(session, str(tmp_path)), leases.lease(session, str(tmp_path)):
            started_at = time.time()
            time.sleep(seconds)
            lease_timestamps.extend([started_at, time.time()])

    run_concurrently(
        spark, lambda: hold_lease(5), lambda: hold_lease(0.2), lambda: hold_lease(0.2)
    )
    assert (
        lease_timestamps == sorted(lease_timestamps)
        and lease_timestamps[0] > stale_heartbeat.stat().st_mtime + 3.9
    )
    assert list(tmp_path.iterdir()) == [stale_heartbeat.parent]


def test_job_fails_when_lease_cannot_be_renewed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(leases.LEASE_SECONDS_KEY, "0.2")
    with failing(leases, "_renew", OSError("outage"), after_calls=1), pytest.raises(
        leases.LeaseLostError
    ):
        with leases.lease(session, str(tmp_path)):
            time.sleep(0.5)


def test_retention_applies_to_external_stores_and_erasure_covers_retired_partitions(
    stores,
):
    rows = [
        make_reading("a", ANN, 1),
        make_reading("b", BOB, 1),
        make_reading("hot", BOB, 20),
    ]
    for store in (stores.lake, stores.quarantine):
        append_rows(store, rows)
    append_rows(stores.subject_slices, [row | {"slice": "0"} for row in rows])
    append_rows(stores.first_deliveries, rows)
    catalog.register(stores.lake, "retained.lake")

    undeleted_paths = to_multiset(
        maintenance.run_retention(stores, date(2025, 5, 25), 10)
    )
    assert set(undeleted_paths) == {
        (f"{store.path}/year=2025/month=05/day=01",)
        for store in (stores.lake, stores.quarantine)
    }
    with failing(
        edits, "add_missing_rows", AssertionError("an archived day was copied again")
    ):
        assert (
            to_multiset(
                maintenance.run_retention(reopen_stores(stores), date(2025, 5, 26), 10)
            )
            == undeleted_paths
        )

    assert erase(stores, make_change_record(1, "ann", ANN)) == {
        ("ann", "COMPLETED", 1, 1, 0): 1
    }
    assert json.loads(stores.requests.read().first().audit_log)["pending_stores"] == [
        "quarantine"
    ]
    maintenance.run_retention(stores, date(2025, 5, 27), 10)
    catalog.register(stores.lake, "retained.lake")

    for visible_df in (
        reopen_stores(stores).lake.read(),
        stores.quarantine.read(),
        stores.spark.table("retained.lake"),
    ):
        assert to_multiset(visible_df, "record_id") == {"hot": 1}
    for erased_store in (
        stores.lake.with_retired(),
        stores.subject_slices,
        stores.first_deliveries,
    ):
        assert to_multiset(erased_store.read(), "record_id") == {"b": 1, "hot": 1}
    assert to_multiset(stores.archive.read(), "record_id") == {"b": 1}
    assert to_multiset(stores.retention_log.read(), "day", "as_of") == {
        ("01", "2025-05-25"): 2
    }
    assert (
        sweep.erase_from(
            stores.quarantine,
            make_df(stores.spark, "patient_id_hash string", [(ANN,)]),
            SALT,
        )
        == 1
    )


def test_request_is_not_completed_while_subject_remains_in_archive(stores):
    append_rows(stores.archive, [make_reading("a", ANN, 1)])
    # Synthetic file with the wrong type for heart_rate: it can be scanned for subjects but not rewritten.
    invalid_file = (
        list_data_files(stores.archive).pop().with_name("part-faulty.parquet")
    )
    pq.write_table(
        pa.table({"patient_id_hash": ["other"], "heart_rate": ["fast"]}), invalid_file
    )
    outcomes = erase(
        stores, make_change_record(1, "ann", ANN), make_change_record(2, "bob", BOB)
    )
    assert outcomes == Counter(
        [("ann", "FAILED", None, None, None), ("bob", "COMPLETED", 0, 0, 0)]
    )


def test_bucketed_lake_rewrites_only_subject_bucket_even_after_crash(stores):
    buckets.divide(stores.lake, 8)
    stores = reopen_stores(stores)
    rows = [
        make_reading(f"{name}/{day}", subject(name), day)
        for name in ["ann", *map(str, range(199))]
        for day in (1, 2)
    ]
    append_rows(stores.lake, rows[:1] + rows[2:])

    def get_file_row_counts() -> set[tuple[Path, int]]:
        files = Path(stores.lake.path).glob(
            "year=*/month=*/day=*/subject_bucket=*/part-*"
        )
        return {(file, pq.read_metadata(file).num_rows) for file in files}

    counts_before = get_file_row_counts()
    with failing(Store, "_clear", SimulatedCrash()), pytest.raises(SimulatedCrash):
        sweep.erase_from(
            stores.lake, make_df(stores.spark, "patient_id_hash string", [(ANN,)])
        )
    stores.lake.recover()
    [(_, n_replaced)], [(_, n_written)] = (
        counts_before - get_file_row_counts(),
        get_file_row_counts() - counts_before,
    )
    assert n_written == n_replaced - 1 < 50

    assert erase(stores, make_change_record(1, "zero", subject("0"))) == {
        ("zero", "COMPLETED", 2, 2, 0): 1
    }
    catalog.crawl(stores.spark, stores.lake.path, "divided.lake")
    assert to_multiset(stores.spark.table("divided.lake"), "record_id") == Counter(
        row["record_id"] for row in rows[4:]
    )
    stores.lake.replace_partitions(
        [partition(1), partition(2)],
        make_df(stores.spark, schemas.LAKE_SCHEMA, rows[:1]),
    )
    assert to_multiset(stores.lake.read()) == to_multiset(
        make_df(stores.spark, schemas.LAKE_SCHEMA, rows[:1])
    )
    with pytest.raises(ValueError, match="in use"):
        buckets.divide(stores.lake, 4)


def test_bucketed_copy_of_populated_stores_preserves_all_rows_and_columns(
    spark, tmp_path, stores
):
    rows = [
        make_reading(str(number), subject(str(number)), 1, ward="east")
        for number in range(40)
    ]
    append_rows(
        stores.lake.with_columns(ward=schemas.TEXT),
        [*rows, rows[1], make_reading("nobody's", None, 2)],
    )
    source_files = list_data_files(stores.lake)
    root = str(Path(stores.lake.path).parent)
    assert (
        cli.main(
            [
                "copy-divided",
                "--root",
                root,
                "--into",
                str(tmp_path / "new"),
                "--buckets",
                "4",
            ]
        )
        == 0
    )

    bucketed_lake = Stores.under(spark, str(tmp_path / "new")).lake
    columns = (*schemas.LAKE_SCHEMA.names, "ward")
    assert to_multiset(
        bucketed_lake.with_stored_columns().read(), *columns
    ) == to_multiset(stores.lake.with_stored_columns().read(), *columns)
    files_before = set(Path(bucketed_lake.path).rglob("part-*"))
    sweep.erase_from(
        bucketed_lake, make_df(spark, "patient_id_hash string", [(subject("0"),)])
    )
    assert (
        len(files_before),
        len(files_before - set(Path(bucketed_lake.path).rglob("part-*"))),
        bucketed_lake.read().count(),
    ) == (5, 1, 41)
    assert list_data_files(stores.lake) == source_files

    with pytest.raises(ValueError, match="in use"):
        maintenance.copy_divided(stores.lake, bucketed_lake.path, 4)
    stores.lake.drop([partition(2)])
    with pytest.raises(ValueError, match="retired"):
        maintenance.copy_divided(stores.lake, str(tmp_path / "other"), 4)


def test_erasure_by_catalog_table_name_covers_custom_partition_locations(
    spark, tmp_path, stores
):
    lake, legacy_store = (
        stores.lake.moved_to(str(tmp_path / name))
        for name in ("the table", "older layout")
    )
    append_rows(
        lake,
        [
            make_reading("a", ANN, 1),
            make_reading("b", BOB, 1),
            make_reading("alone", ANN, 2),
            make_reading("e", EVE, 3),
        ],
    )
    append_rows(
        legacy_store, [make_reading("a", ANN, 4), make_reading("null", None, 4)]
    )
    catalog.register(lake, "named.lake")
    catalog.add_partitions("named.lake", legacy_store)
    dtypes_before = spark.table("named.lake").dtypes
    unaffected_files = list_data_files(lake, 3)

    assert erase(
        stores, make_change_record(1, "ann", ANN), lake_table="named.typo"
    ) == {("ann", "FAILED", None, None, None): 1}
    assert erase(
        stores, make_change_record(1, "ann", ANN), lake_table="named.lake"
    ) == {("ann", "COMPLETED", 3, 3, 0): 1}

    assert to_multiset(spark.table("named.lake"), "record_id") == Counter(
        ["b", "e", "null"]
    )
    assert to_multiset(legacy_store.read(), "record_id") == {"null": 1}
    assert (
        spark.table("named.lake").dtypes,
        list_data_files(lake, 3),
        lake.leftovers(),
    ) == (dtypes_before, unaffected_files, [])
