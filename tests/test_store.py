from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    SimulatedCrash,
    to_multiset,
    list_data_files,
    failing,
    append_rows,
    make_df,
    make_landed_row,
    partition,
    make_reading,
)
from wardlake import Store, Stores
from wardlake.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from wardlake.plans import edits
from wardlake.schemas import LAKE_SCHEMA, TEXT
from wardlake.sources import files, scratch
from wardlake.sources.store import MicroBatch, FileSwap

ROWS = [
    make_reading("a", "ann", 1),
    make_reading("b", "bob", 1),
    make_reading("c", "ann", 2),
    make_reading("d", "bob", 3),
]
ANN_PARTITIONS = [partition(1), partition(2)]


@pytest.fixture
def lake(stores) -> Store:
    append_rows(stores.lake, ROWS)
    return stores.lake


def remove_ann(lake: Store) -> dict:
    return lake.rewrite(
        ANN_PARTITIONS,
        lake.read(ANN_PARTITIONS).filter("patient_id_hash != 'ann'"),
        count_files=True,
    )


def test_missing_store_reads_as_empty(stores):
    assert stores.lake.read().dtypes == make_df(stores.spark, LAKE_SCHEMA, []).dtypes
    assert (
        stores.lake.read().count(),
        stores.lake.partitions(),
        stores.lake.file_stats(),
    ) == (0, [], {})


def test_store_with_directories_but_no_files_reads_as_empty(stores):
    Path(stores.raw.path, "year=2025/month=05/day=01").mkdir(parents=True)
    assert (stores.raw.read().collect(), stores.raw.file_stats()) == ([], {})


def test_rows_round_trip_with_snappy_compression_and_zero_padded_partitions(lake):
    assert to_multiset(lake.read()) == to_multiset(
        make_df(lake.spark, LAKE_SCHEMA, ROWS)
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(lake)
    } == {"SNAPPY"}


def test_raw_lines_round_trip_byte_for_byte(stores):
    lines = ["", " \t", "a\rb\r", '{"name": "é\U0001f600"}', "twice", "twice"]
    append_rows(stores.raw, [make_landed_row(1, line) for line in lines])
    assert to_multiset(stores.raw.read(), "line") == Counter(lines)


def test_special_partition_values_are_treated_as_literals(stores):
    # The value containing quotes is synthetic test data.
    special_partitions = [
        ("2025", "05", value) for value in ("1", "01", "a/b", "*", "x' OR '1'='1", None)
    ]
    append_rows(
        stores.lake,
        [
            make_reading(str(day), "ann", 1) | {"day": day}
            for _, _, day in special_partitions
        ],
    )
    assert set(stores.lake.partitions()) == set(special_partitions)
    assert to_multiset(
        stores.lake.read(special_partitions[3:4]), "record_id"
    ) == Counter(["*"])
    stores.lake.clear(special_partitions[1:])
    assert to_multiset(stores.lake.read(), "day") == Counter(["1"])


def test_rewrite_leaves_empty_file_in_emptied_partition_of_external_store(lake):
    assert remove_ann(lake) == {
        partition(1): FileSwap(1, 1),
        partition(2): FileSwap(1, 1),
    }
    assert to_multiset(lake.read(), "record_id") == Counter("bd")
    assert [pq.read_metadata(file).num_rows for file in list_data_files(lake, 2)] == [0]


def test_drop_does_not_delete_directories_of_external_store(lake, caplog):
    files_before = list_data_files(lake)
    lake.drop(ANN_PARTITIONS)
    assert list_data_files(lake) == files_before
    assert all(
        f"{partition_dir} is due for removal" in caplog.text
        for partition_dir in lake.folders(ANN_PARTITIONS)
    )


def test_rewrite_drops_emptied_partitions_of_working_store_and_leaves_others_untouched(
    working_stores,
):
    lake = working_stores.lake
    append_rows(lake, ROWS)
    unaffected_files = list_data_files(lake, 3)
    assert remove_ann(lake) == {
        partition(1): FileSwap(1, 1),
        partition(2): FileSwap(1, 0),
    }
    assert to_multiset(lake.read(), "record_id") == Counter("bd")
    assert lake.partitions() == [partition(1), partition(3)]
    assert list_data_files(lake, 3) == unaffected_files
    assert set(Path(lake.path).rglob("*.parquet")) == list_data_files(lake)


def test_rewrite_runs_one_job_to_stage_and_one_to_publish(lake):
    sc = lake.spark.sparkContext
    retained_df = lake.read([partition(1)]).filter("patient_id_hash != 'ann'")
    sc.setLocalProperty("spark.jobGroup.id", "rewrite")
    try:
        lake.rewrite([partition(1)], retained_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert to_multiset(lake.read(), "record_id") == Counter("bcd")
    assert len(sc.statusTracker().getJobIdsForGroup("rewrite")) == 2


def test_rewrite_preserves_null_partition_and_allows_empty_result(lake):
    append_rows(lake, [make_reading("n", "eve", 1) | {"day": None}])
    lake.rewrite(lake.partitions(), lake.read().filter("patient_id_hash = 'eve'"))
    assert to_multiset(lake.read(), "record_id", "day") == {("n", None): 1}
    lake.rewrite(lake.partitions(), lake.clustered(lake.read([])))
    assert to_multiset(lake.read()) == {}


def test_rewrite_leaves_store_unchanged_when_staging_fails(lake):
    files_before = list_data_files(lake)
    with pytest.raises(ValueError, match="not being rewritten"):
        lake.rewrite([partition(1)], lake.read())
    assert (list_data_files(lake), lake.leftovers()) == (files_before, [])


def test_rewrite_does_not_clear_partitions_when_staged_files_are_missing(lake):
    files_before = list_data_files(lake)
    with mock.patch.object(Store, "_staged", return_value=lake.read([])), pytest.raises(
        OSError, match="missing"
    ):
        remove_ann(lake)
    assert list_data_files(lake) == files_before


@pytest.mark.parametrize(
    ("step", "expected"), [("_note", "abcd"), ("_overwrite", "bd"), ("_clear", "bd")]
)
def test_interrupted_rewrite_is_atomic_after_recovery(lake, step, expected):
    with failing(Store, step, SimulatedCrash()), pytest.raises(SimulatedCrash):
        remove_ann(lake)
    assert lake.recover()
    assert to_multiset(lake.read(), "record_id") == Counter(expected)
    assert (lake.leftovers(), lake.recover()) == ([], False)


def test_recovery_restores_partition_lost_during_swap(lake):
    def clear_partition_and_crash(store: Store, _df: object) -> None:
        store._clear([partition(1)])
        raise SimulatedCrash

    with mock.patch.object(
        Store, "_overwrite", clear_partition_and_crash
    ), pytest.raises(SimulatedCrash):
        remove_ann(lake)
    assert "b" not in to_multiset(lake.read(), "record_id")
    lake.recover()
    assert to_multiset(lake.read(), "record_id") == Counter("bd")


def test_data_staged_by_previous_process_is_published_once_and_reported_but_not_deleted(
    lake, caplog
):
    with mock.patch.dict(scratch._owned_scratch_dirs), failing(
        Store, "_overwrite", SimulatedCrash()
    ), pytest.raises(SimulatedCrash):
        remove_ann(lake)
    append_rows(lake, [make_reading("e", "eve", 1)])
    assert not lake.recover()
    assert to_multiset(lake.read(), "record_id") == Counter("bde")
    (orphaned_dir,) = lake.leftovers()
    assert orphaned_dir in caplog.text


def test_micro_batch_is_appended_exactly_once_after_partial_failure(stores):
    batch_df = make_df(stores.spark, LAKE_SCHEMA, ROWS)
    with failing(files, "move", SimulatedCrash(), after_calls=2), pytest.raises(
        SimulatedCrash
    ):
        stores.lake.append_once(batch_df, MicroBatch("one", 0))
    assert 0 < stores.lake.read().count() < len(ROWS)
    stores.lake.append_once(batch_df, MicroBatch("one", 0))
    assert to_multiset(stores.lake.read(), "record_id") == Counter("abcd")
    stores.lake.append_once(batch_df, MicroBatch("another", 0))
    assert to_multiset(stores.lake.read(), "record_id") == Counter("abcd" * 2)


def test_append_does_not_commit_orphaned_files_from_killed_job(lake):
    orphaned_dir = Path(
        lake.path, "_temporary/0/task_1_0001_m_000000/year=2025/month=05/day=03"
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-abandoned.parquet").write_bytes(
        list_data_files(lake, 3).pop().read_bytes()
    )
    append_rows(lake, [make_reading("e", "eve", 3)])
    assert to_multiset(lake.read(), "record_id") == Counter("abcde")
    assert lake.leftovers() == [f"{lake.path}/_temporary"]


def test_interrupted_rewrite_preserves_column_present_in_only_some_files(lake):
    append_rows(
        lake.with_columns(ward=TEXT), [make_reading("e", "eve", 1, ward="north")]
    )
    ann_lookup = Lookup(
        make_df(lake.spark, "patient_id_hash string", [("ann",)]), "patient_id_hash"
    )
    with failing(Store, "_overwrite", SimulatedCrash()), pytest.raises(SimulatedCrash):
        edits.delete_keys(lake, ann_lookup)
    edits.upsert(
        lake,
        make_df(lake.spark, LAKE_SCHEMA, [make_reading("b", "bob", 1)]),
        ["record_id"],
    )
    expected = Counter([("b", None), ("d", None), ("e", "north")])
    assert (
        to_multiset(lake.with_stored_columns().read(), "record_id", "ward") == expected
    )


@pytest.mark.parametrize(
    ("limit", "n_others", "shuffles"),
    [(1000, 60, False), (1000, 300, True), (100, 60, True)],
    ids=["the filter fits", "too many pass the filter", "no filter fits"],
)
def test_delete_keys_above_broadcast_limit_shuffles_only_as_fallback(
    spark, tmp_path, limit, n_others, shuffles
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(limit))
    lake = Stores.under(session, str(tmp_path)).lake
    # This many keys overload the Bloom filter, giving a false positive rate of about 25%.
    deleted_keys = [f"gone{n}" for n in range(480)]
    retained_keys = [None, "", *(f"kept{n}" for n in range(n_others))]
    append_rows(
        lake,
        [
            make_reading("r", key, day)
            for key in deleted_keys + retained_keys
            for day in (1, 1, 2)
        ],
    )
    lookup = Lookup(
        make_df(
            session, "patient_id_hash string", [(key,) for key in [None, *deleted_keys]]
        ),
        "patient_id_hash",
    )
    assert not lookup.is_broadcast
    assert to_multiset(lookup.count_matching(lake.read())) == Counter(
        (key, 3) for key in deleted_keys
    )

    with mock.patch.object(
        Store, "clustered", autospec=True, side_effect=Store.clustered
    ) as clustered_spy:
        edits.delete_keys(lake, lookup)

    assert to_multiset(lake.read(), "patient_id_hash") == Counter(3 * retained_keys)
    assert clustered_spy.called == shuffles


def test_cached_lookup_returns_same_rows_and_unpersists_on_exit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    df = session.range(300, numPartitions=2).selectExpr("string(id) AS key")
    with scratch.ScratchDir(session, str(tmp_path)) as scratch_dir:
        with Lookup(
            df.filter("int(key) < 200"), "key", scratch_dir
        ).for_many_joins() as lookup:
            assert lookup._table.is_cached
            assert to_multiset(lookup.count_matching(df), "key") == Counter(
                map(str, range(200))
            )
            assert to_multiset(
                lookup.others_in_place(df, "key", scratch_dir)
            ) == Counter((str(n),) for n in range(200, 300))
    assert not lookup._table.is_cached


@pytest.mark.parametrize(("n_rows", "n_files"), [(0, 0), (40, 1), (8000, 4)])
def test_append_shuffles_only_to_avoid_small_files(stores, n_rows, n_files):
    lines_df = stores.spark.range(n_rows, numPartitions=4).selectExpr(
        "string(id) AS line"
    )
    partition_columns = {
        name: lit(value)
        for name, value in zip(stores.raw.partition_by, partition(1), strict=True)
    }
    stores.raw.append(
        lines_df.withColumns(partition_columns), stores.raw.clustered_if_scattered
    )
    assert to_multiset(stores.raw.read(), "line") == Counter(map(str, range(n_rows)))
    assert len(list_data_files(stores.raw)) == n_files


def test_replace_partitions_empties_partitions_without_new_rows(lake):
    lake.replace_partitions(
        ANN_PARTITIONS, make_df(lake.spark, LAKE_SCHEMA, [make_reading("e", "eve", 1)])
    )
    assert to_multiset(lake.read(), "record_id") == Counter("de")


def test_upsert_inserts_deletes_and_moves_rows_between_partitions(lake, no_broadcast):
    changes_df = make_df(
        lake.spark,
        LAKE_SCHEMA,
        [
            make_reading("c", "new", 4),
            make_reading("e", "new", 1),
            make_reading("a", "gone", 9),
        ],
    )
    unaffected_files = list_data_files(lake, 3)
    edits.upsert(
        lake,
        changes_df.withColumn("gone", col("record_id") == "a"),
        ["record_id"],
        deleted="gone",
    )
    assert to_multiset(lake.read(), "record_id", "day") == Counter(
        [("b", "01"), ("e", "01"), ("d", "03"), ("c", "04")]
    )
    assert list_data_files(lake, 3) == unaffected_files


def test_insert_missing_skips_existing_keys(lake):
    edits.insert_missing(
        lake,
        make_df(lake.spark, LAKE_SCHEMA, [*ROWS, make_reading("e", "eve", 1)]),
        ["record_id"],
    )
    assert to_multiset(lake.read(), "record_id") == Counter("abcde")


def test_scratch_cleanup_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "neighbour").touch()
    with scratch.ScratchDir(spark, str(tmp_path)) as scratch_dir:
        assert scratch_dir.table(spark.range(3)).count() == 3
        for unowned_path in (
            tmp_path,
            f"{scratch_dir.path}/../neighbour",
            tmp_path / "neighbour" / scratch_dir.name,
        ):
            assert not scratch.remove_if_owned(spark, str(unowned_path))
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_scratch_root_requires_shared_directory_on_cluster():
    cluster_session = mock.Mock(
        conf={},
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        },
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_scratch_root(cluster_session)
    cluster_session.conf[scratch.CHECKPOINT_DIR_KEY] = "hdfs:///shared/"
    assert scratch.get_scratch_root(cluster_session) == "hdfs:///shared"


def test_store_paths_can_be_overridden_individually(spark):
    stores = Stores.under(spark, "/data/", lake="/elsewhere/curated")
    assert (stores.lake.path, stores.raw.path) == ("/elsewhere/curated", "/data/raw")
    with pytest.raises(ValueError, match="pond"):
        Stores.under(spark, "/data", pond="/elsewhere")
