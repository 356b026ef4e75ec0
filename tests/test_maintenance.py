from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    SALT,
    SimulatedCrash,
    to_multiset,
    list_data_files,
    make_delivery,
    event,
    failing,
    append_rows,
    make_df,
    may_timestamp,
    partition,
    make_reading,
    subject,
)
from wardlake import Store
from wardlake.plans import maintenance
from wardlake.schemas import DELIVERED_EVENT_SCHEMA, LAKE_SCHEMA, TEXT
from wardlake.sources import catalog


def test_expire_retains_cutoff_day_and_invalid_date_partitions(working_stores):
    stores = working_stores
    rows = [
        make_reading("april", "s", 1, month="04"),
        make_reading("old", "s", 1),
        make_reading("cutoff", "s", 2),
    ]
    append_rows(stores.quarantine, [*rows, make_reading("no date", "s", 1, month="2")])
    retained_files = list_data_files(stores.quarantine, 2)

    assert maintenance.expire(stores.quarantine, date(2025, 5, 12), 10) == [
        ("2025", "04", "01"),
        partition(1),
    ]
    assert maintenance.expire(stores.quarantine, date(2025, 5, 12), 10) == []
    assert to_multiset(stores.quarantine.read(), "record_id") == Counter(
        ["cutoff", "no date"]
    )
    assert list_data_files(stores.quarantine, 2) == retained_files
    with pytest.raises(ValueError, match="negative"):
        maintenance.expire(stores.quarantine, date(2025, 5, 12), -1)


def test_archive_retry_after_crash_does_not_lose_or_duplicate_rows(working_stores):
    stores = working_stores
    append_rows(stores.archive, [make_reading("archived before", "s", 1)])
    append_rows(
        stores.lake,
        [
            make_reading("old", "s", 1),
            make_reading("old", "s", 1),
            make_reading("hot", "s", 2),
        ],
    )
    with failing(Store, "drop", SimulatedCrash()), pytest.raises(SimulatedCrash):
        maintenance.move_to_archive(stores.lake, stores.archive, date(2025, 5, 12), 10)
    maintenance.move_to_archive(stores.lake, stores.archive, date(2025, 5, 12), 10)
    assert to_multiset(stores.archive.read(), "record_id") == Counter(
        ["archived before", "old", "old"]
    )
    assert to_multiset(stores.lake.read(), "record_id") == Counter(["hot"])


def test_deduplication_rewrites_only_partitions_with_duplicates(stores):
    duplicates = [
        make_reading(
            None,
            "s",
            1,
            oxygen_saturation=float("nan"),
            processed_at=may_timestamp(day),
        )
        for day in (1, 9, 5)
    ]
    append_rows(
        stores.lake,
        [
            *duplicates,
            make_reading("r", "s", 2),
            make_reading("r", "s", 2, heart_rate=71),
        ],
    )
    unchanged_files = list_data_files(stores.lake, 2)
    assert maintenance.deduplicate_lake(stores.lake) == [partition(1)]
    assert stores.lake.read([partition(1)]).toArrow()["processed_at"].to_pylist() == [
        may_timestamp(9)
    ]
    assert list_data_files(stores.lake, 2) == unchanged_files
    assert maintenance.deduplicate_lake(stores.lake) == []


def test_compaction_uses_target_file_size_and_is_idempotent(stores):
    for batch in range(6):
        large_partition_rows = [
            make_reading(subject(f"{batch}/{i}"), subject(f"{i}/{batch}"), 1)
            for i in range(400)
        ]
        append_rows(stores.lake, [*large_partition_rows, make_reading("small", "s", 2)])
    rows_before = to_multiset(stores.lake.read())
    target_bytes = stores.lake.file_stats()[partition(1)].n_bytes * 2 // 3

    report_df = maintenance.compact(stores.lake, target_bytes)

    assert to_multiset(report_df, "day", "files_before", "files_after") == Counter(
        [("01", 6, 2), ("02", 6, 1)]
    )
    assert to_multiset(stores.lake.read()) == rows_before
    compacted_files = list_data_files(stores.lake)
    maintenance.compact(stores.lake, target_bytes)
    assert list_data_files(stores.lake) == compacted_files


def test_compaction_terminates_when_limited_by_max_records_per_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    lake = Store(session, str(tmp_path), LAKE_SCHEMA)
    append_rows(lake, [make_reading("a", "s", 1), make_reading("b", "s", 1)])
    assert to_multiset(maintenance.compact(lake), "files_before", "files_after") == {
        (2, 2): 1
    }


def test_corrected_records_are_removed_from_quarantine(stores):
    append_rows(
        stores.quarantine,
        [
            make_reading(record_id, "s", 1)
            for record_id in ("fixed", "fixed", "bad", "open", "", None)
        ],
    )
    resent_events = [
        event("fixed", "p", 80),
        event("fixed", "p", -1),
        event("bad", "p", None),
    ]
    resent_events += [event("", "p"), event(None, "p")]
    events_df = make_df(
        stores.spark,
        DELIVERED_EVENT_SCHEMA,
        [make_delivery(i, 2, payload) for i, payload in enumerate(resent_events)],
    )

    states_df = maintenance.clear_corrected(stores.quarantine, events_df)

    unresolved = [
        ("bad", 1, "still_invalid", None, None),
        ("open", 1, "open", None, None),
    ]
    assert to_multiset(states_df) == Counter(
        [("fixed", 2, "corrected", 0, 80.0), *unresolved]
    )
    assert to_multiset(stores.quarantine.read(), "record_id") == Counter(
        ["bad", "open", "", None]
    )


def test_pseudonym_rotation_rekeys_known_subjects_and_requires_empty_target(
    stores, no_broadcast
):
    lake_df = make_df(
        stores.spark,
        LAKE_SCHEMA,
        [
            make_reading("r", id_hash, 1)
            for id_hash in (subject("ann"), subject(""), "lost", None)
        ],
    )
    known_ids_df = make_df(
        stores.spark, "patient_id string", [("ann",), ("",), ("unseen",)]
    )
    new_salt = SALT.upper()

    rotated_df = maintenance.rotate_pseudonyms(
        lake_df, stores.lake, known_ids_df, SALT, new_salt
    ).read()

    expected = [
        (subject("ann", new_salt), True),
        (subject("", new_salt), True),
        ("lost", False),
        (None, False),
    ]
    assert to_multiset(rotated_df, "patient_id_hash", "rotated") == Counter(expected)
    assert rotated_df.columns == [*LAKE_SCHEMA.names, "rotated"]
    with pytest.raises(ValueError, match="in use"):
        maintenance.rotate_pseudonyms(
            lake_df, stores.lake, known_ids_df, SALT, new_salt
        )


def test_recrawl_detects_new_columns_and_partitions_and_logs_missing_partitions(
    working_stores, caplog
):
    stores = working_stores
    spark = stores.spark
    lake = stores.lake
    table = "crawled.records"
    append_rows(lake, [make_reading("a", "s", 1), make_reading("b", "s", 2)])
    assert catalog.crawl(spark, lake.path, table).created
    assert catalog.crawl(spark, lake.path, table) == catalog.CatalogChanges(
        False, [], set(), set()
    )

    append_rows(lake.with_columns(ward=TEXT), [make_reading("c", "s", 3, ward="north")])
    lake.drop([partition(1)])
    changes = catalog.crawl(spark, lake.path, table)
    assert changes == catalog.CatalogChanges(
        False, ["ward"], {partition(3)}, {partition(1)}
    )
    assert to_multiset(spark.table(table), "record_id", "ward", "day") == Counter(
        [("b", None, "02"), ("c", "north", "03")]
    )
    assert "has no folder any more" in caplog.text
    with pytest.raises(ValueError, match="another location"):
        catalog.register(stores.archive, table)
