"""Queries over the audit logs of past erasures."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import audit, costs
from wardlake.sources.snapshot import read_table


def audit_steps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the audit logs into one row per step, with its partition or row count and its duration."""
    return audit.step_timings(read_table(spark, snapshot, "erasure_requests"))


def audit_partition_rewrites(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate the logged rewrites by partition to show erasure churn and failures."""
    return audit.partition_churn(read_table(spark, snapshot, "erasure_requests"))


def audit_consistency_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check that every completed request has a complete and consistent audit trail."""
    return audit.check_audit_trails(read_table(spark, snapshot, "erasure_requests"))


def erasure_cost(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the scan, compute, storage and request table write costs of each completed erasure."""
    return costs.erasure_costs(read_table(spark, snapshot, "erasure_requests"))


def erasure_sla_by_span(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure compliance with the two-minute erasure SLA, by month and by how many partitions the subject spanned."""
    return audit.sla_compliance(read_table(spark, snapshot, "erasure_requests"))
