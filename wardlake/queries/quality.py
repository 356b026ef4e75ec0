"""Store-wide data quality and privacy checks."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.operators import quality
from wardlake.operators.events import with_arrival_day
from wardlake.sources.snapshot import read_table, read_with_stored_schema


def _read_pseudonymised_stores(
    spark: SparkSession, snapshot: str
) -> dict[str, DataFrame]:
    return {
        "warehouse": read_table(spark, snapshot, "patient_vitals"),
        "lake": read_table(spark, snapshot, "curated_vitals"),
    }


def warehouse_quality_suite(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count violations of each data quality and privacy rule in the warehouse and lake."""
    return quality.rule_violations(_read_pseudonymised_stores(spark, snapshot))


def schema_contract_check(spark: SparkSession, snapshot: str) -> DataFrame:
    """Check that each store has the required columns, a string-typed pseudonym and no raw ID column."""
    tables = {
        "warehouse": "patient_vitals",
        "lake": "curated_vitals",
        "quarantine": "quarantined_vitals",
    }
    store_dfs = {
        store: read_with_stored_schema(spark, snapshot, table)
        for store, table in tables.items()
    }
    return quality.check_column_contract(spark, store_dfs)


def duplicate_record_ids(spark: SparkSession, snapshot: str) -> DataFrame:
    """List duplicate record IDs in the warehouse or lake to check that loads are idempotent."""
    return quality.duplicate_records(_read_pseudonymised_stores(spark, snapshot))


def load_reconcile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reconcile daily row counts from landing to warehouse to detect missing loads, data loss and duplicate loads."""
    return quality.reconcile_days(
        landed=with_arrival_day(read_table(spark, snapshot, "raw_lines")),
        quarantine=read_table(spark, snapshot, "quarantined_vitals"),
        **_read_pseudonymised_stores(spark, snapshot),
    )


def lake_warehouse_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find record mismatches between the lake and warehouse after failed loads, reruns or partial erasures."""
    return quality.store_differences(**_read_pseudonymised_stores(spark, snapshot))


def raw_id_leak_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report where raw patient IDs leaked into lake and warehouse string columns, without exposing the IDs."""
    raw_id_sources = (
        read_table(spark, snapshot, name)
        for name in ("vital_events", "quarantined_vitals")
    )
    return quality.find_leaked_ids(
        _read_pseudonymised_stores(spark, snapshot),
        quality.known_patient_ids(*raw_id_sources),
    )
