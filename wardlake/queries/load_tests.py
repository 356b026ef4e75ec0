"""Curation and erasure load tests, with the capacity and cost projections derived from them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import costs, forecasts, load_tests
from wardlake.plans import flows
from wardlake.plans.erasure import DEFAULT_ENVIRONMENT
from wardlake.queries.defaults import NOW, SALT
from wardlake.queries.rehearsal import Sandbox
from wardlake.schemas import EVENT_SCHEMA, RESULT_DOCUMENT_SCHEMA
from wardlake.sources import documents
from wardlake.sources.scratch import materialize
from wardlake.sources.snapshot import read_table

log = logging.getLogger(__name__)


def scenario_generate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Generate raw events from the manifests, then read them back and count them per scenario, patient and day."""
    raw_store = Sandbox(spark, snapshot).stores.raw
    flows.land_generated_events(
        raw_store, read_table(spark, snapshot, "scenario_manifests")
    )
    return load_tests.generated_summary(
        spark.read.json(raw_store.path, EVENT_SCHEMA, mode="FAILFAST")
    )


def load_test_run(spark: SparkSession, snapshot: str, *, salt: str = SALT) -> DataFrame:
    """Run every load test in the manifests end to end: generate, curate, erase each patient, and verify."""
    manifests = read_table(spark, snapshot, "scenario_manifests")
    return flows.run_load_test(Sandbox(spark, snapshot).stores, manifests, salt)


def scenario_manifest_build(
    spark: SparkSession, snapshot: str, *, salt: str = SALT
) -> DataFrame:
    """Write a manifest for each load test found in the events, and return the manifests."""
    manifests = materialize(
        load_tests.observed_manifests(read_table(spark, snapshot, "vital_events"), salt)
    )
    documents.write_documents(manifests, Sandbox(spark, snapshot).path("manifests"))
    return manifests


def etl_benchmark_report(
    spark: SparkSession,
    snapshot: str,
    *,
    now: datetime = NOW,
    environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Write and return the curation load-test report: expected, landed and loaded records, throughput and cost."""
    inputs = (
        read_table(spark, snapshot, name)
        for name in ("scenario_manifests", "raw_lines", "job_runs")
    )
    report = materialize(load_tests.curation_report(*inputs))
    results = load_tests.curation_documents(report, now, environment)
    documents.write_json_lines(results, Sandbox(spark, snapshot).path("results"))
    return report


def erasure_benchmark_report(
    spark: SparkSession,
    snapshot: str,
    *,
    now: datetime = NOW,
    environment: str = DEFAULT_ENVIRONMENT
) -> DataFrame:
    """Write and return the erasure load-test report: end-to-end latency, partition count and cost per patient."""
    inputs = (
        read_table(spark, snapshot, name)
        for name in ("scenario_manifests", "erasure_requests")
    )
    report = materialize(load_tests.erasure_report(*inputs))
    results = load_tests.erasure_documents(report, now, environment)
    documents.write_json_lines(results, Sandbox(spark, snapshot).path("results"))
    return report


def result_file_sla_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the result documents and report whether each scenario met the two-minute SLA."""
    results_dir = Sandbox(spark, snapshot).path("results")
    written = documents.write_many_texts(
        read_table(spark, snapshot, "result_files"), "body", results_dir
    )
    summary = materialize(
        load_tests.sla_summary(
            documents.read_documents(spark, written, RESULT_DOCUMENT_SCHEMA)
        )
    )
    log.info(
        "%d of %d scenarios met the time target",
        *load_tests.count_passing_scenarios(summary)
    )
    return summary


def monthly_cost_projection(spark: SparkSession, snapshot: str) -> DataFrame:
    """Project the monthly cost at ten million records per day from the measured cost of curation runs."""
    return costs.monthly_projection(read_table(spark, snapshot, "job_runs"))


def etl_runtime_model(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate curation startup time and steady-state throughput, and project the runtime for ten million records."""
    return forecasts.curation_runtime_model(read_table(spark, snapshot, "job_runs"))
