"""Check physical plans for performance problems that small test inputs would not reveal."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.builders import append_rows, make_df, partition, make_reading
from wardlake.operators.joins import Lookup
from wardlake.operators.requests import accepted_subjects
from wardlake.queries import audit, curation, ingestion, monitoring, quality, warehouse
from wardlake.sources.snapshot import read_table


@pytest.fixture
def plan(capsys) -> Callable[[DataFrame], str]:
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, data_folder, plan) -> Callable[[Callable], str]:
    return lambda query: plan(query(spark, str(data_folder / "sf0.001")))


@pytest.mark.parametrize(
    "query", [ingestion.raw_flatten, audit.audit_steps, audit.erasure_cost]
)
def test_json_is_parsed_once_without_shuffle(plan_of, query):
    plan_text = plan_of(query)
    assert plan_text.count("from_json(") == 1
    assert "Exchange" not in plan_text


@pytest.mark.parametrize(
    "query",
    [
        quality.warehouse_quality_suite,
        warehouse.warehouse_sample,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, query):
    assert not re.search("Python|InPandas|CartesianProduct|NestedLoop", plan_of(query))


def test_scans_prune_unused_nested_fields(plan_of):
    assert "data:struct<heart_rate:double>,metadata:struct<source:string>" in plan_of(
        curation.validation_by_source
    )
    plan_text = plan_of(
        lambda spark, snapshot: accepted_subjects(
            read_table(spark, snapshot, "request_changes")
        )
    )
    assert "EqualTo(dynamodb.newimage.status.s,APPROVED)" in plan_text
    assert "audit_log" not in plan_text


def test_alarms_push_down_metric_name_filter(plan_of):
    assert "In(name, [Duration,ErasureFailures,Errors])" in plan_of(
        monitoring.metric_alarms
    )


def test_small_lookup_uses_predicate_pushdown_and_partition_pruning(stores, plan):
    append_rows(stores.lake, [make_reading("r", "ann", day) for day in (1, 2, 3)])
    subject_lookup = Lookup(
        make_df(stores.spark, "patient_id_hash string", [("ann",)]), "patient_id_hash"
    )
    plan_text = plan(
        subject_lookup.matching(stores.lake.read([partition(1), partition(2)]))
    )
    assert "EqualTo(patient_id_hash,ann)" in plan_text
    assert re.search(r"PartitionFilters: \[.*day#", plan_text)
