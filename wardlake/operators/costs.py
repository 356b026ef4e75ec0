"""Cost estimates for curation and erasure, and monthly cost projections at production volume."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from wardlake.functions.basics import zero_if_null
from wardlake.functions.times import SECONDS_PER_HOUR, utc_month
from wardlake.operators import audit
from wardlake.operators.requests import completed

MILLION = 1_000_000
DAILY_RECORDS = 10 * MILLION
DAYS_PER_MONTH = 30
# Default number of data processing units (DPUs) for runs with no reported capacity.
DEFAULT_CAPACITY = 10
RUN_SUCCEEDED, RUN_FAILED = "SUCCEEDED", "FAILED"


@dataclass(frozen=True)
class CostModel:
    """List prices in dollars and sizing assumptions for erasure requests."""

    unit_hour: float = 0.44
    terabyte_scanned: float = 5.0
    gigabyte_second: float = 0.0000166667
    million_invocations: float = 0.20
    thousand_object_writes: float = 0.005
    million_table_writes: float = 1.25
    monthly_storage: float = 7.20
    monthly_warehouse: float = 2700.0

    gigabytes_per_partition: float = 0.01
    scans_per_partition: int = 2
    files_per_partition: int = 5
    worker_gigabytes: float = 0.5
    table_writes_per_request: int = 2

    def curation(self, dpu_seconds: Column, records: Column) -> Column:
        return (
            dpu_seconds / SECONDS_PER_HOUR * self.unit_hour
            + records / 1000 * self.thousand_object_writes
        )

    def erasure(
        self, partition_count: Column, duration_seconds: Column
    ) -> dict[str, Column]:
        terabytes = partition_count * self.gigabytes_per_partition / 1024
        cost_components = {
            "scan_cost": terabytes * self.terabyte_scanned * self.scans_per_partition,
            "compute_cost": self.worker_gigabytes
            * duration_seconds
            * self.gigabyte_second
            + self.million_invocations / MILLION,
            "storage_cost": partition_count
            * self.files_per_partition
            / 1000
            * self.thousand_object_writes,
            "table_cost": lit(
                self.table_writes_per_request / MILLION * self.million_table_writes
            ),
        }
        return cost_components | {"total_cost": sum(cost_components.values())}


LIST_PRICES = CostModel()


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def with_curation_cost(totals_df: DataFrame, cost_model: CostModel) -> DataFrame:
    """Add total_cost and cost_per_million columns, computed from dpu_seconds and records_loaded."""
    records = col("records_loaded")
    costs_df = totals_df.withColumn(
        "total_cost", cost_model.curation(col("dpu_seconds"), records)
    )
    return costs_df.withColumn(
        "cost_per_million", ratio_or_zero(col("total_cost"), records) * MILLION
    )


def successful_runs(job_runs_df: DataFrame) -> DataFrame:
    """Return successful curation runs with their capacity, net records added and DPU-seconds used."""
    capacity = coalesce("allocated_capacity", lit(DEFAULT_CAPACITY))
    return job_runs_df.filter(col("job_run_state") == RUN_SUCCEEDED).withColumns(
        {
            "capacity": capacity,
            "records": col("rows_after") - col("rows_before"),
            "dpu_seconds": col("execution_time").cast("long") * capacity,
        }
    )


def run_costs(job_runs_df: DataFrame, cost_model: CostModel = LIST_PRICES) -> DataFrame:
    """Return all curation runs with records loaded, throughput and cost, where available."""
    records = col("rows_after") - col("rows_before")
    seconds = col("execution_time").cast("long")
    cost = cost_model.curation(
        seconds * coalesce("allocated_capacity", lit(DEFAULT_CAPACITY)), records
    )
    return job_runs_df.withColumns(
        {
            "records_loaded": records,
            "throughput": ratio_or_zero(records, seconds),
            "total_cost": cost,
        }
    )


def audited_erasure_cost(cost_model: CostModel) -> dict[str, Column]:
    """Build erasure cost expressions from the parsed ``audit`` column."""
    return cost_model.erasure(
        audit.listed_partition_count(), zero_if_null("audit.duration_seconds")
    )


def erasure_costs(
    requests_df: DataFrame, cost_model: CostModel = LIST_PRICES
) -> DataFrame:
    """Estimate the cost of each completed erasure request from its audit log."""
    return audit.audited_requests(completed(requests_df)).select(
        "request_id",
        audit.listed_partition_count().alias("n_partitions"),
        *(cost.alias(name) for name, cost in audited_erasure_cost(cost_model).items()),
    )


def monthly_projection(
    job_runs_df: DataFrame,
    daily_records: int = DAILY_RECORDS,
    cost_model: CostModel = LIST_PRICES,
) -> DataFrame:
    """Project monthly cost at the given daily volume from successful runs, grouped by month and cluster size."""
    totals_df = (
        successful_runs(job_runs_df)
        .dropna(subset=["execution_time", "records"])
        .groupBy(utc_month("started_on").alias("run_month"), "capacity")
        .agg(
            count("*").alias("n_runs"),
            F.sum("records").alias("records_loaded"),
            F.sum("dpu_seconds").alias("dpu_seconds"),
        )
    )
    processing_cost = daily_records / MILLION * col("cost_per_million") * DAYS_PER_MONTH
    cost = processing_cost + cost_model.monthly_storage + cost_model.monthly_warehouse
    return (
        with_curation_cost(totals_df, cost_model)
        .drop("dpu_seconds")
        .withColumn("projected_monthly_cost", cost)
    )
