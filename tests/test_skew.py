"""Test the skew-handling operators against brute-force results and check how they distribute work across tasks."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, permutations
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, spark_partition_id, when

from tests.builders import (
    to_multiset,
    make_df,
    may_timestamp,
    partition_values,
    make_reading,
    subject,
)
from wardlake import schemas
from wardlake.operators import forecasts, linkage, load_tests, objects, subject_index
from wardlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    broadcast_limit,
    join_groups,
    salted_join,
)
from wardlake.operators.running import with_running_totals

KEYS = ["hot"] * 300 + [None] * 20 + [str(number) for number in range(200)]
LOOKUP_KEYS = {"hot", "absent", *(str(number) for number in range(0, 200, 2))}


def check_lookup(spark, lookup_keys: set[str]) -> Lookup:
    df = make_df(spark, "key string", [(key,) for key in KEYS])
    lookup = Lookup(
        make_df(
            spark,
            "key string, label string",
            [(key, key.upper()) for key in lookup_keys],
        ),
        "key",
    )
    assert to_multiset(lookup.matching(df), "key") == Counter(
        key for key in KEYS if key in lookup_keys
    )
    assert to_multiset(lookup.others(df), "key") == Counter(
        key for key in KEYS if key not in lookup_keys
    )
    assert to_multiset(lookup.join(df, "left")) == Counter(
        (key, key.upper() if key in lookup_keys else None) for key in KEYS
    )
    return lookup


@pytest.mark.parametrize(
    "known", [LOOKUP_KEYS, {"hot", "7"}, set()], ids=["many", "few", "none"]
)
def test_small_lookup_is_broadcast(spark, known):
    assert check_lookup(spark, known).is_broadcast


def test_lookup_above_broadcast_limit_returns_same_rows(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    assert not check_lookup(session, LOOKUP_KEYS).is_broadcast


@pytest.mark.parametrize(
    ("master", "settings", "megabytes"),
    [
        ("local[8]", {}, 16),
        ("local[8]", {"spark.driver.memory": "32g"}, 128),
        ("yarn", {"spark.driver.memory": "32g"}, 16),
        ("yarn", {"spark.driver.memory": "32g", "spark.executor.memory": "4GB"}, 64),
        ("yarn", {"spark.driver.memory": "640", "spark.executor.memory": "1800m"}, 10),
        ("yarn", {BROADCAST_LIMIT_SETTING: str(500 << 20)}, 500),
    ],
)
def test_broadcast_limit_is_derived_from_smallest_heap_unless_configured(
    master, settings, megabytes
):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "10m"} | settings
    assert (
        broadcast_limit(mock.Mock(conf=conf, **{"sparkContext.master": master}))
        == megabytes << 20
    )


def test_join_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    skewed_df = session.range(1000, numPartitions=8).select(lit("hot").alias("key"))
    lookup_df = make_df(session, "key string", [("hot",), ("cold",)])
    for joined_df in (
        Lookup(lookup_df, "key").join(skewed_df, "inner"),
        salted_join(skewed_df, lookup_df, "key"),
    ):
        rows_per_task = to_multiset(
            joined_df.select(spark_partition_id().alias("task")), "task"
        )
        assert rows_per_task.total() == 1000
        assert max(rows_per_task.values()) < 400


def test_running_totals_carry_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", "a", None]),
            i,
            rng.choice([None, *range(900)]),
        )
        for i in range(400)
    ]

    expected = set()
    for group in ("hot", "a", None):
        group_rows = [row for row in rows if row[0] == group]
        prefixes = accumulate(
            ([] if value is None else [value] for _, _, value in group_rows)
        )
        expected |= {
            (*row, sum(values), min(values, default=None))
            for row, values in zip(group_rows, prefixes, strict=True)
        }

    input_df = make_df(session, "name string, at int, value int", rows)
    result_df = with_running_totals(
        input_df, ["name"], ["at"], sums={"total": "value"}, minimums={"least": "value"}
    )
    assert to_multiset(result_df) == Counter(expected)


def find_expected_groups(record_subject_pairs: list[tuple]) -> set[tuple]:
    subjects_by_record = defaultdict(set)
    neighbors = defaultdict(set)
    for record_id, subject_hash in record_subject_pairs:
        if record_id and subject_hash is not None:
            subjects_by_record[record_id].add(subject_hash)
    for linked_subjects in subjects_by_record.values():
        for subject_hash, neighbor in permutations(linked_subjects, 2):
            neighbors[subject_hash].add(neighbor)

    def find_component(node: str) -> set[str]:
        component = {node}
        while (
            expanded := component.union(*(neighbors[member] for member in component))
        ) != component:
            component = expanded
        return component

    return {
        (
            node,
            min(find_component(node)),
            len(find_component(node)),
            len(neighbors[node]),
        )
        for node in list(neighbors)
    }


def test_linked_groups_are_exact_for_long_chains_and_large_cliques(spark):
    rng = random.Random(4)
    chain = rng.sample([f"c{number:02d}" for number in range(24)], 24)
    pairs = [
        (f"link{i}", subject_hash)
        for i in range(23)
        for subject_hash in chain[i : i + 2]
    ]
    subject_pool = [f"s{number:02d}" for number in range(60)]
    for number, size in enumerate([30, 20, 12, 12, 3, 3, 2, 2, 2, 1]):
        pairs += [
            (f"shared{number}", subject_hash)
            for subject_hash in rng.sample(subject_pool, size)
        ]
    pairs += [
        *pairs[:9],
        ("", "x"),
        ("", "y"),
        (None, "x"),
        (None, "y"),
        ("solo", "x"),
        ("solo", None),
    ]

    result_df = linkage.find_linked_groups(
        make_df(spark, "record_id string, patient_id_hash string", pairs)
    )
    assert to_multiset(result_df) == Counter(find_expected_groups(pairs))


@pytest.mark.parametrize(
    "batches_per_chunk", [100, 2], ids=["by count", "by count and size"]
)
def test_curation_batches_are_independent_of_chunking(
    spark, monkeypatch, batches_per_chunk
):
    monkeypatch.setattr(objects, "_BATCHES_PER_CHUNK", batches_per_chunk)
    rng = random.Random(5)
    sizes_by_day = {
        1: [rng.choice([0, 1, 30, 60, 100, 250]) for _ in range(50)],
        2: [15] * 50,
        3: [1] * 30,
        4: [100, 0],
    }
    listing, expected = [], set()
    for day, file_sizes in sizes_by_day.items():
        partition_dir = "raw/year={year}/month={month}/day={day}".format(
            **partition_values(day)
        )
        listing += [
            (f"{partition_dir}/{i:02d}", "v", True, size, may_timestamp(day, 0, i // 2))
            for i, size in enumerate(file_sizes)
        ]
        listing += [(f"{partition_dir}/replaced", "v", False, 99, may_timestamp(day))]
        batches = [[]]
        for size in file_sizes:
            if sum(batches[-1]) >= 100:
                batches.append([])
            batches[-1].append(size)
        expected |= {
            (f"{day:02d}", batch_no, len(batch), sum(batch), sum(batch) >= 100)
            for batch_no, batch in enumerate(batches, start=1)
        }

    result_df = objects.curation_batches(
        make_df(spark, schemas.STORED_OBJECT_SCHEMA, listing),
        batch_bytes=100,
        chunk_files=8,
    )
    assert to_multiset(
        result_df, "day", "batch_no", "n_files", "n_bytes", "is_full"
    ) == Counter(expected)


def test_each_partition_has_one_bloom_filter_sized_by_distinct_subject_count(spark):
    rows = [make_reading("r", subject(str(number)), 1) for number in range(1500)]
    rows += [make_reading("r", subject("0"), 2)] * 1500 + [make_reading("r", None, 3)]
    index_df = subject_index.build_bloom_filters(
        make_df(spark, schemas.LAKE_SCHEMA, rows)
    )
    assert to_multiset(index_df, "day", "n_words") == Counter(
        [("01", 1024), ("02", 1), ("03", 1)]
    )

    subjects_df = make_df(
        spark,
        "patient_id_hash string",
        [(subject(str(number)),) for number in range(6500)],
    )
    candidate_pairs = set(
        to_multiset(
            subject_index.candidate_partitions(index_df, subjects_df),
            "patient_id_hash",
            "day",
        )
    )
    true_pairs = {(row["patient_id_hash"], row["day"]) for row in rows[:-1]}
    assert true_pairs <= candidate_pairs and len(candidate_pairs - true_pairs) <= 10


def test_scheduler_fills_slots_by_estimated_duration_and_flags_overflow(spark):
    days_by_subject = {
        "a": (1, 2),
        "b": (2, 3),
        "c": (1, 3),
        "quick": (9,),
        "d": (4, 5),
        "huge": (1, 2, 3, 4),
        "last": (6, 7),
    }
    lake_df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [
            make_reading("r", name, day)
            for name, days in days_by_subject.items()
            for day in days
        ],
    )
    request_rows = [
        (name, name, precedence) for precedence, name in enumerate(days_by_subject)
    ]
    requests_df = make_df(
        spark,
        "request_id string, patient_id_hash string, precedence long",
        request_rows,
    )
    speed = forecasts.RewriteSpeed(rows_per_second=1, seconds_per_partition=100)

    result_df = forecasts.schedule_background_batches(
        requests_df,
        lake_df,
        [may_timestamp(1), may_timestamp(2), may_timestamp(3)],
        speed,
        slot_seconds=309,
    )

    assert {
        row[0]: row[1:]
        for row in to_multiset(
            result_df, "request_id", "batch_no", "batch_seconds", "overflow"
        )
    } == {
        **dict.fromkeys("abc", (1, 309, False)),
        "d": (2, 203, False),
        "huge": (3, 411, True),
        "last": (None, None, True),
    }


def test_erasure_documents_keep_structure_and_full_totals_for_any_scenario_size(spark):
    rows = [("big", str(number)) for number in range(10_001)] + [
        ("big", "0"),
        ("small", None),
    ]
    report_df = make_df(spark, "scenario_id string, patient_id_hash string", rows[::-1])
    scenarios_df = load_tests.erasure_documents(
        report_df, may_timestamp(1), "test"
    ).select(inline("scenarios"))
    actual = scenarios_df.select(
        "scenario_id", "tested_patients", "total_results", F.size("results")
    ).collect()
    assert actual == [("big", 10_001, 10_002, 1)] * 10_002 + [("small", 0, 1, 1)]


def test_join_groups_distributes_each_group_in_proportion_to_its_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = session.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(-1)
    )
    joined_df = join_groups(
        skewed_df, skewed_df.groupBy("key").count(), "key", "count"
    ).withColumn("task", spark_partition_id())
    assert to_multiset(joined_df, "count") == {1: 20_000, 10_000: 10_000}
    assert max(to_multiset(joined_df, "task").values()) < 2 * 30_000 / 16
