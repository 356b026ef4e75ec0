"""End-to-end job orchestration: the daily pipeline and its load test."""

import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    md5,
    xxhash64,
)

from wardlake.functions.privacy import pseudonym, require_strong_salt
from wardlake.functions.times import format_iso_timestamp, utc_now
from wardlake.operators import audit, costs, footprint, load_tests
from wardlake.operators.joins import Lookup, union_all
from wardlake.operators.quality import count_by
from wardlake.operators.requests import accepted_subjects
from wardlake.plans import curation, erasure
from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN
from wardlake.sources import catalog
from wardlake.sources.layout import Stores
from wardlake.sources.store import MicroBatch, Store, as_given
from wardlake.streaming.landing import start_landing


def land_curate_erase(
    stores: Stores,
    lines_df: DataFrame,
    changes_df: DataFrame,
    salt: str,
    checkpoint_path: str,
    lake_table: str,
) -> DataFrame:
    """Ingest a stream of raw lines, curate all days, catalog the lake, erase the requested subjects, and verify.

    Every stage is resumable, so the pipeline is safe to restart. Previously erased subjects are excluded from
    curation, and verification covers all erased subjects, not only those in this change feed.
    """
    require_strong_salt(salt)
    start_landing(
        lines_df, stores, checkpoint_path, interval_seconds=None
    ).awaitTermination()
    curation.backfill(stores, date.min, date.max, salt)
    catalog.crawl(stores.spark, stores.lake.path, lake_table)
    erasure.erase_from_feed(stores, changes_df)
    stores.spark.catalog.refreshTable(lake_table)
    subjects_df = (
        erasure.erased_subjects(stores).union(accepted_subjects(changes_df)).distinct()
    )
    return verify_days(stores, stores.spark.table(lake_table), subjects_df)


def verify_days(
    stores: Stores, lake_df: DataFrame, subjects_df: DataFrame
) -> DataFrame:
    """Reconcile record counts for each curated, unarchived day. ``residual_rows`` must be 0 for every day.

    ``erased_rows`` counts journaled deletions plus rows blocked during curation. It is not derived by subtraction,
    so any other data loss shows up as a mismatch in the day's counts.
    """
    warehouse_df = stores.warehouse.read()
    runs_df = (
        stores.curation_runs.read()
        .filter(~stores.lake.is_in(stores.archive.partitions()))
        .drop("warehouse_rows")
    )
    residual_df = Lookup(subjects_df, SUBJECT_COLUMN).matching(
        union_all(
            df.select(SUBJECT_COLUMN, *DAY_COLUMNS) for df in (lake_df, warehouse_df)
        )
    )
    counts_df = count_by(
        DAY_COLUMNS,
        lake_rows=lake_df,
        warehouse_rows=warehouse_df,
        residual_rows=residual_df,
    )
    return (
        runs_df.join(counts_df, list(DAY_COLUMNS), "left")
        .join(
            erasure.count_erased_since(stores.journal, runs_df, "written_at"),
            list(DAY_COLUMNS),
            "left",
        )
        .fillna(0)
        .select(
            *DAY_COLUMNS,
            expr("total_records + blocked_records").alias("total_records"),
            col("quarantined_records").alias("quarantined_rows"),
            expr("n_rows + blocked_records").alias("erased_rows"),
            "lake_rows",
            "warehouse_rows",
            "residual_rows",
        )
        .filter("total_records > 0")
    )


def land_generated_events(raw_store: Store, manifests_df: DataFrame) -> None:
    """Append events generated from load-test manifests to the landing zone. A no-op for the same set of manifests."""
    manifest_hash = xxhash64(
        "scenario_id", "total_records", "total_partitions", "patients"
    )
    (digest,) = manifests_df.agg(F.hex(bit_xor(manifest_hash))).first()
    raw_store.append_once(
        load_tests.generate_events(manifests_df),
        MicroBatch(f"load_test_{digest}", 0),
        arrange=as_given,
    )


def run_load_test(stores: Stores, manifests_df: DataFrame, salt: str) -> DataFrame:
    """Generate and curate the manifests' events, then submit and process an erasure request for every patient.

    Returns one row per scenario with deleted and residual row counts, and the erasure duration against the SLA.
    All scenarios are curated together, so every row reports the same curation time, throughput and cost.
    Run this only against dedicated test stores.
    """
    require_strong_salt(salt)
    land_generated_events(stores.raw, manifests_df)
    start_time = time.monotonic()
    runs_df = curation.backfill(stores, date.min, date.max, salt)
    curation_seconds = lit(time.monotonic() - start_time)
    n_curated = lit(runs_df.agg(F.sum("total_records")).first()[0] or 0)

    patients_df = manifests_df.select(
        "scenario_id", explode("patients.patient_id").alias("patient_id")
    ).dropna()
    subjects_df = patients_df.select(
        "scenario_id", pseudonym("patient_id", salt).alias(SUBJECT_COLUMN)
    ).distinct()
    requests_df = subjects_df.withColumns(
        {
            "request_id": md5(concat_ws("/", "scenario_id", SUBJECT_COLUMN)),
            "precedence": col("scenario_id"),
            "requested_at": lit(format_iso_timestamp(utc_now())),
            "requester": lit("load_test"),
        }
    )
    outcomes_df = erasure.erase(stores, requests_df, environment="load_test").join(
        requests_df, ["request_id", SUBJECT_COLUMN]
    )
    outcomes_df = (
        audit.with_audit(outcomes_df)
        .withColumn("seconds", col("audit.duration_seconds"))
        .drop("audit", "audit_log")
    )
    verification_df = footprint.with_rows_held(
        outcomes_df, in_lake=stores.lake.read(), in_warehouse=stores.warehouse.read()
    )
    return verification_df.groupBy("scenario_id").agg(
        count("*").alias("n_requests"),
        count("lake_rows_deleted").alias("n_completed"),
        F.max("partitions_affected").alias("max_partitions"),
        F.sum("lake_rows_deleted").alias("lake_rows_deleted"),
        F.sum("warehouse_rows_deleted").alias("warehouse_rows_deleted"),
        expr("sum(in_lake + in_warehouse)").alias("residual_rows"),
        curation_seconds.alias("curation_seconds"),
        (n_curated / curation_seconds).alias("records_per_second"),
        costs.LIST_PRICES.curation(
            curation_seconds * costs.DEFAULT_CAPACITY, n_curated
        ).alias("curation_cost"),
        F.max("seconds").alias("erasure_seconds"),
        (count_if(col("seconds") <= audit.TARGET_SECONDS) == count("*")).alias(
            "meets_sla"
        ),
    )
