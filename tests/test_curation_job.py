import gzip
import json
import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.builders import (
    NOW,
    SALT,
    SimulatedCrash,
    to_multiset,
    list_data_files,
    event,
    failing,
    append_rows,
    make_df,
    make_landed_row,
    may_timestamp,
    make_reading,
    subject,
)
from wardlake import Store
from wardlake.operators import costs, load_tests
from wardlake.plans import curation, flows, run_log, warehouse
from wardlake.schemas import LAKE_SCHEMA, VITAL_COLUMNS, WAREHOUSE_SCHEMA

# One input line for each routing outcome of the job. The malformed lines are synthetic.
FIRST_DAY_EVENTS = [
    event("good", "ann"),
    event("good", "ann"),
    event("anonymous", None),
    event("fast", "bob", heart_rate=350),
    event("quoted", "bob", heart_rate="72"),
    '{"record_id": "cut',
    " ",
]


def test_curate_day_routes_records_to_each_store_and_is_idempotent(stores, caplog):
    caplog.set_level(logging.INFO, "wardlake")
    append_rows(
        stores.raw,
        [
            *(make_landed_row(1, line) for line in FIRST_DAY_EVENTS),
            make_landed_row(2, event("tomorrow", "ann")),
        ],
    )
    for _ in range(2):
        summary = curation.curate_day(stores, date(2025, 5, 1), SALT)

    assert to_multiset(summary) == Counter([("2025", "05", "01", 4, 2, 3, 1, 2, 75.0)])
    columns = ("record_id", "patient_id_hash", "day")
    ann_row = ("good", subject("ann"), "01")
    assert to_multiset(stores.lake.read(), *columns) == Counter(
        [ann_row, ann_row, ("anonymous", None, "01")]
    )
    assert to_multiset(stores.warehouse.read(), *columns) == Counter([ann_row, ann_row])
    assert to_multiset(stores.rejects.read(), "reject_reason") == Counter(
        ["missing_patient_id"]
    )
    assert to_multiset(stores.quarantine.read(), "patient_id", "quarantine_reason") == {
        ("bob", "heart_rate_above_maximum"): 1
    }
    assert to_multiset(stores.errors.read(), "error_type") == Counter(
        ["wrong_type", "not_json_object"]
    )
    assert (
        len(
            to_multiset(stores.lake.read(), "processed_at")
            | to_multiset(stores.warehouse.read(), "processed_at")
        )
        == 1
    )
    assert all(
        "patient_id" not in pq.read_schema(file).names
        for file in list_data_files(stores.lake)
    )
    assert "'validation_rate': 75.0" in caplog.text
    assert SALT not in caplog.text


@pytest.mark.parametrize("day", [1, 2], ids=["blank", "missing"])
def test_curate_day_writes_nothing_for_empty_input(stores, day):
    append_rows(stores.raw, [make_landed_row(1, " ")])
    assert curation.curate_day(stores, date(2025, 5, day), SALT).isEmpty()
    root = Path(stores.raw.path).parent
    assert {
        file.relative_to(root).parts[0] for file in root.rglob("*") if file.is_file()
    } == {"raw"}
    assert [name for name in stores.names() if getattr(stores, name).exists()] == [
        "raw"
    ]


def test_rejects_short_salt(stores):
    with pytest.raises(ValueError, match="salt"):
        curation.curate_day(stores, date(2025, 5, 1), "short")


def test_excludes_blocked_subjects_from_output_stores(stores):
    lines = [
        event("1", "ann"),
        event("2", "ann", heart_rate=None),
        event("3", "bob"),
        event("4", None),
    ]
    append_rows(stores.raw, [make_landed_row(1, line) for line in lines])
    blocked = make_df(stores.spark, "patient_id_hash string", [(subject("ann"),)])
    curation.curate_day(stores, date(2025, 5, 1), SALT, blocked=blocked)
    assert to_multiset(stores.lake.read(), "record_id") == Counter("34")
    assert stores.quarantine.read().isEmpty()


def test_backfill_reprocesses_only_unfinished_or_changed_days(stores):
    append_rows(
        stores.raw,
        [make_landed_row(day, event(str(day), "ann")) for day in (1, 2, 3, 9)],
    )
    append_rows(stores.archive, [make_reading("3", subject("ann"), 3)])

    def run_backfill():
        return curation.backfill(
            stores, date(2025, 5, 1), date(2025, 5, 3), SALT, bytes_per_run=1
        )

    with failing(
        warehouse, "load_days", SimulatedCrash(), after_calls=1
    ), pytest.raises(SimulatedCrash):
        run_backfill()
    completed_day_files = list_data_files(stores.lake, 1)
    assert to_multiset(
        run_backfill(), "day", "valid_records", "warehouse_rows"
    ) == Counter([("01", 1, 1), ("02", 1, 1)])

    append_rows(stores.raw, [make_landed_row(2, event("late", "bob"))])
    run_backfill()
    assert to_multiset(stores.warehouse.read(), "record_id") == Counter(
        ["1", "2", "late"]
    )
    assert list_data_files(stores.lake, 1) == completed_day_files


def test_curate_days_logs_every_run_for_cost_reports_and_continues_after_failure(
    stores,
):
    append_rows(stores.warehouse, [make_reading("old", "s", 2)] * 3)
    append_rows(stores.raw, [make_landed_row(2, event("new", "ann"))])
    # Synthetic corrupt file: plain text with a .gz extension.
    corrupt_file = Path(stores.raw.path, "year=2025/month=05/day=01/lines.gz")
    corrupt_file.parent.mkdir()
    corrupt_file.write_text("garbage in place of gzip")

    run_log.curate_days(stores, [date(2025, 5, 1), date(2025, 5, 2)], SALT, capacity=4)
    assert (
        run_log.curate_days(stores, [date(2025, 5, 2)], SALT, capacity=4).count() == 1
    )

    failed_run, successful_run, rerun = (
        costs.run_costs(stores.job_runs.read()).sort("started_on").collect()
    )
    assert (failed_run.job_run_state, failed_run.rows_after) == (
        "FAILED",
        None,
    ) and "lines.gz" in failed_run.error_message
    assert [
        (run.rows_before, run.rows_after, run.records_loaded)
        for run in (successful_run, rerun)
    ] == [(3, 1, -2), (1, 1, 0)]
    assert (
        0
        <= successful_run.execution_time
        - (successful_run.completed_on - successful_run.started_on).total_seconds()
        < 1
    )
    assert successful_run.total_cost == pytest.approx(
        successful_run.execution_time * 4 / 3600 * 0.44 - 2 / 1000 * 0.005
    )
    assert to_multiset(
        costs.monthly_projection(stores.job_runs.read()), "capacity", "n_runs"
    ) == {(4, 2): 1}


def test_warehouse_load_evaluates_input_once(stores):
    append_rows(stores.warehouse, [make_reading("old", "ann", 1)])
    append_rows(stores.rejects, [make_reading(None, "ann", 1)])
    n_evaluations = stores.spark.sparkContext.accumulator(0)

    @udf("string")
    def track_evaluation(day: str) -> str:
        n_evaluations.add(1)
        return day

    lake_df = make_df(
        stores.spark,
        LAKE_SCHEMA,
        [make_reading("a", "ann", 1), make_reading(None, "ann", 2)],
    )
    warehouse.load_days(stores, lake_df.withColumn("day", track_evaluation("day")), NOW)
    assert n_evaluations.value == 2


def test_backfill_compacts_small_files_into_one_file_per_day(stores):
    for i in range(3):
        append_rows(
            stores.raw,
            [make_landed_row(day, event(f"{day}/{i}", "ann")) for day in (1, 2)],
        )
    curation.backfill(stores, date.min, date.max, SALT)
    assert [
        len(list_data_files(store))
        for store in (stores.raw, stores.lake, stores.warehouse)
    ] == [6, 2, 2]


def test_line_counts_scan_only_date_range_and_tolerate_missing_or_corrupt_partitions(
    stores, caplog
):
    append_rows(
        stores.raw,
        [make_landed_row(1, "x"), make_landed_row(1, "\t"), make_landed_row(8, "x")],
    )
    # Synthetic gzip files, truncated to half their length.
    gzip_bytes = gzip.compress(
        "\n".join(subject(str(i)) for i in range(20_000)).encode()
    )
    for day in (3, 9):
        corrupt_file = Path(stores.raw.path, f"year=2025/month=05/day=0{day}/lines.gz")
        corrupt_file.parent.mkdir()
        corrupt_file.write_bytes(gzip_bytes[: len(gzip_bytes) // 2])

    counts = curation.count_landed_lines(stores.raw, date(2025, 5, 1), date(2025, 5, 3))

    assert to_multiset(counts) == Counter(
        [(date(2025, 5, 1), 1, 1), (date(2025, 5, 2), 0, 0), (date(2025, 5, 3), 0, 0)]
    )
    assert "No files landed on 2025-05-02" in caplog.text
    assert "The files of 2025-05-03 cannot be read" in caplog.text
    assert caplog.text.count("cannot be read") == 1


def test_generated_events_land_once_with_plausible_vitals_and_cover_every_hour(stores):
    for name in "AAB":
        scenario = load_tests.Scenario(name, patients=2, days=2, records_per_day=240)
        manifests = load_tests.build_manifests(
            stores.spark, [scenario], date(2025, 5, 2), SALT
        )
        flows.land_generated_events(stores.raw, manifests)

    landed_events = [
        json.loads(line)
        for file in list_data_files(stores.raw, 1)
        for line in file.read_text().splitlines()
    ]

    assert Counter(payload["metadata"]["scenario"] for payload in landed_events) == {
        "A": 480,
        "B": 480,
    }
    assert all(payload["metadata"]["is_test"] for payload in landed_events)
    assert {payload["timestamp"][:13] for payload in landed_events} == {
        f"2025-05-01T{hour:02d}" for hour in range(24)
    }
    values_per_vital = (
        [payload["data"][name] for payload in landed_events] for name in VITAL_COLUMNS
    )
    assert [(min(values), max(values)) for values in values_per_vital] == [
        (60, 119),
        (100, 139),
        (60, 89),
        (36.0, 37.9),
        (95, 99),
    ]


def test_warehouse_partition_is_cleared_when_all_rows_are_rejected(stores):
    append_rows(
        stores.warehouse,
        [make_reading("old", "ann", 1), make_reading("kept", "ann", 2)],
    )
    warehouse.load_days(
        stores, make_df(stores.spark, LAKE_SCHEMA, [make_reading(None, "ann", 1)]), NOW
    )
    assert to_multiset(stores.warehouse.read(), "record_id") == Counter(["kept"])
    assert to_multiset(stores.rejects.read(), "reject_reason") == Counter(
        ["missing_record_id"]
    )


def test_interrupted_reload_recovers_without_loading_days_again(stores):
    append_rows(stores.warehouse, [make_reading("loaded", "ann", 1)])
    lake_df = make_df(
        stores.spark,
        LAKE_SCHEMA,
        [
            make_reading("other", "ann", 1),
            make_reading("a", "ann", 2),
            make_reading("b", None, 2),
        ],
    )
    with failing(Store, "_publish_rewrite", SimulatedCrash()), pytest.raises(
        SimulatedCrash
    ):
        warehouse.reload_missing_days(stores, lake_df, NOW)
    assert warehouse.reload_missing_days(stores, lake_df, NOW) == set()
    assert to_multiset(stores.warehouse.read(), "record_id") == Counter(["loaded", "a"])
    assert to_multiset(stores.rejects.read(), "record_id") == Counter("b")


def test_subject_slices_are_sorted_by_timestamp(spark, stores):
    rows = [
        make_reading("r", f"s{n % 7}", 1, timestamp=may_timestamp(1, 0, n * 37 % 60))
        for n in range(200)
    ]
    warehouse.cluster_by_subject(
        make_df(spark, WAREHOUSE_SCHEMA, rows),
        stores.subject_slices,
        "sliced.vitals",
        slices=2,
    )
    for partition_dir in Path(stores.subject_slices.path).glob("slice=*"):
        stored_rows = [
            row
            for file in sorted(partition_dir.glob("part-*"))
            for row in pq.read_table(file).to_pylist()
        ]
        sort_keys = [(row["timestamp"], row["patient_id_hash"]) for row in stored_rows]
        assert sort_keys == sorted(sort_keys)
    assert to_multiset(
        spark.table("sliced.vitals"), *WAREHOUSE_SCHEMA.names
    ) == to_multiset(make_df(spark, WAREHOUSE_SCHEMA, rows))
    for n_slices in (2, 1):
        warehouse.cluster_by_subject(
            make_df(spark, WAREHOUSE_SCHEMA, rows),
            stores.subject_slices,
            "sliced.vitals",
            n_slices,
        )
        assert to_multiset(
            warehouse.subject_readings(spark, "sliced.vitals", "s6"), "patient_id_hash"
        ) == {"s6": 28}
        assert spark.table("sliced.vitals").count() == len(rows)
