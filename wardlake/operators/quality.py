"""Data quality and privacy checks. They scan entire stores without sampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from wardlake.functions.basics import is_blank, is_non_empty
from wardlake.functions.vitals import MAX_HEART_RATE, MIN_HEART_RATE
from wardlake.operators.joins import Lookup, union_with_label, union_all
from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN, VITAL_COLUMNS
from wardlake.sources.scratch import materialize

REQUIRED_COLUMNS = (
    "record_id",
    SUBJECT_COLUMN,
    "timestamp",
    *VITAL_COLUMNS,
    *DAY_COLUMNS,
)
FORBIDDEN_COLUMNS = ("patient_id",)
# Common prefixes of raw patient IDs.
RAW_ID_PREFIXES = ("patient", "P-")
# String columns that are controlled by upstream producers and can therefore leak a raw ID.
LEAK_PRONE_COLUMNS = ("record_id", SUBJECT_COLUMN, "source")


def row_rules() -> dict[str, Column]:
    """Return the violation predicate for each row-level rule."""
    subject = col(SUBJECT_COLUMN)
    return {
        "heart_rate_out_of_range": ~col("heart_rate").between(
            MIN_HEART_RATE, MAX_HEART_RATE
        ),
        "null_hash": subject.isNull(),
        "null_partition": concat(*DAY_COLUMNS).isNull(),
        "malformed_hash": ~subject.rlike(r"\A[0-9a-fA-F]{64}\z"),
        "raw_id_in_hash": greatest(
            *(subject.startswith(prefix) for prefix in RAW_ID_PREFIXES)
        ),
    }


def _duplicate_record_ids(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(col("record_id").isNotNull())
        .groupBy("record_id")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def count_by(keys: tuple[str, ...], **sources: DataFrame) -> DataFrame:
    """Count rows for every key in any source, with one column per source. Uses a single shuffle and is null-safe."""
    counts = (count_if(col("store") == name).alias(name) for name in sources)
    return union_with_label("store", sources, *keys).groupBy(*keys).agg(*counts)


def rule_violations(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per store and rule."""

    def check_store(name: str, rows: DataFrame) -> DataFrame:
        rules = row_rules()
        counts = rows.agg(
            count("*").alias("rows_checked"),
            *(count_if(rules[rule]).alias(rule) for rule in rules),
        )
        counts = counts.withColumn(
            "duplicate_record_id", _duplicate_record_ids(rows).agg(count("*")).scalar()
        )
        by_rule = counts.unpivot("rows_checked", None, "rule", "violations")
        return by_rule.select(
            lit(name).alias("store"), "rule", "violations", "rows_checked"
        )

    return union_all(
        check_store(name, rows) for name, rows in stores.items()
    ).withColumn("passed", col("violations") == 0)


def check_column_contract(
    spark: SparkSession, stores: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Validate required and forbidden columns, one row per store and column. A missing store (None) fails every check."""

    def check_column(rows: DataFrame | None, name: str) -> Column:
        is_required = name in REQUIRED_COLUMNS
        is_present = rows is not None and name in rows.columns
        has_valid_type = (
            not is_present
            or name != SUBJECT_COLUMN
            or isinstance(rows.schema[name].dataType, StringType)
        )
        return struct(
            lit(name).alias("column_name"),
            lit("required" if is_required else "forbidden").alias("expectation"),
            lit(is_present).alias("present"),
            lit(rows.columns.index(name) + 1 if is_present else None)
            .cast("int")
            .alias("ordinal"),
            (
                count_if(col(name).isNull()) if is_present else lit(None).cast("long")
            ).alias("null_rows"),
            lit(
                rows is not None and is_present == is_required and has_valid_type
            ).alias("passed"),
        )

    def check_store(store: str, rows: DataFrame | None) -> DataFrame:
        findings = array(
            *(check_column(rows, name) for name in REQUIRED_COLUMNS + FORBIDDEN_COLUMNS)
        )
        results = (spark.range(0) if rows is None else rows).agg(
            findings.alias("findings")
        )
        return results.select(lit(store).alias("store"), inline("findings"))

    return union_all(check_store(store, rows) for store, rows in stores.items())


def duplicate_records(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate record IDs in each store, with the number of partitions, subjects and runs each one spans."""
    rows = union_with_label(
        "store", stores, "record_id", SUBJECT_COLUMN, "processed_at", *DAY_COLUMNS
    ).filter(col("record_id").isNotNull())
    # Nearly all IDs are unique. Prefilter on an 8-byte hash so that only candidate duplicates are shuffled in full.
    rows = rows.withColumn("hashed_id", xxhash64("store", "record_id"))
    duplicate_hashes = materialize(
        rows.groupBy("hashed_id").count().filter("count > 1").drop("count")
    )
    return (
        Lookup(duplicate_hashes, "hashed_id")
        .matching(rows)
        .groupBy("store", "record_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(struct(*DAY_COLUMNS)).alias("n_partitions"),
            count_distinct(SUBJECT_COLUMN).alias("n_subjects"),
            count_distinct("processed_at").alias("n_runs"),
        )
        .filter("n_rows > 1")
    )


def spot_check(warehouse: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first rows in key order with the table's row count. The result is independent of storage layout."""
    columns = ["record_id", SUBJECT_COLUMN, "timestamp", "heart_rate"]
    first_rows = warehouse.select(*columns).orderBy(*columns).limit(limit)
    return first_rows.withColumn("table_rows", warehouse.agg(count("*")).scalar())


def reconcile_days(
    landed: DataFrame, lake: DataFrame, quarantine: DataFrame, warehouse: DataFrame
) -> DataFrame:
    """Reconcile daily row counts across pipeline stages, reporting how many rows were lost or duplicated."""
    counts = count_by(
        DAY_COLUMNS,
        raw_rows=landed.filter(~is_blank("line")),
        lake_rows=lake,
        quarantine_rows=quarantine,
        warehouse_rows=warehouse,
    )
    return counts.withColumns(
        {
            "unaccounted": expr("nullif(raw_rows, 0) - lake_rows - quarantine_rows"),
            "not_loaded": expr("lake_rows - warehouse_rows"),
        }
    ).withColumn("balanced", expr("not_loaded = 0 AND coalesce(unaccounted, 0) = 0"))


def store_differences(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return records whose row counts differ between the lake and the warehouse."""
    counts = count_by(
        ("record_id", SUBJECT_COLUMN, *DAY_COLUMNS),
        lake_rows=lake,
        warehouse_rows=warehouse,
    )
    difference = when(col("warehouse_rows") == 0, "only_lake").when(
        col("lake_rows") == 0, "only_warehouse"
    )
    return counts.filter("lake_rows != warehouse_rows").withColumn(
        "difference", difference.otherwise("count_differs")
    )


def known_patient_ids(*sources: DataFrame) -> DataFrame:
    """Return the distinct raw patient IDs still present in the given tables."""
    return union_all(rows.select("patient_id") for rows in sources).dropna().distinct()


def find_leaked_ids(
    stores: Mapping[str, DataFrame], patient_ids: DataFrame
) -> DataFrame:
    """Locate raw IDs in pseudonymised stores, as whole values or tokens delimited by ':' or '/'. The output omits the IDs."""
    values = union_with_label(
        "store", stores, *DAY_COLUMNS, *LEAK_PRONE_COLUMNS
    ).unpivot(["store", *DAY_COLUMNS], None, "column_name", "value")
    tokens = values.withColumn(
        "patient_id", explode(array_distinct(split("value", "[:/]")))
    )
    matches = Lookup(patient_ids.filter(is_non_empty("patient_id")), "patient_id").join(
        tokens, "left_semi"
    )

    group_keys = ["store", "column_name", *DAY_COLUMNS]
    per_token = matches.groupBy(*group_keys, "value", "patient_id").count()
    # All tokens of a value come from the same rows, so any token's count is that value's row count.
    per_value = per_token.groupBy(*group_keys, "value").agg(
        F.max("count").alias("n_rows")
    )
    per_id = per_token.groupBy(*group_keys, "patient_id").agg(
        F.max("count").alias("n_hits")
    )
    return (
        union_all([per_value, per_id])
        .groupBy(*group_keys)
        .agg(F.sum("n_rows").alias("leaking_rows"), count("n_hits").alias("n_ids"))
    )


def partition_profile(
    rows: DataFrame, *extra_keys: str, **measures: Column
) -> DataFrame:
    """Compute the row count, distinct subject count and any additional measures per day partition."""
    return rows.groupBy(*DAY_COLUMNS, *extra_keys).agg(
        count("*").alias("n_rows"),
        count_distinct(SUBJECT_COLUMN).alias("n_subjects"),
        *(measure.alias(name) for name, measure in measures.items()),
    )


def column_coverage(rows: DataFrame, *columns: str) -> DataFrame:
    """Count non-null values in each column per day partition. Columns missing from the table count as zero."""
    non_null_counts = {
        f"n_with_{name}": count(name if name in rows.columns else lit(None))
        for name in columns
    }
    return partition_profile(rows, **non_null_counts).select(
        *DAY_COLUMNS, "n_rows", *non_null_counts, "n_subjects"
    )


def erasure_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each day partition as 'untouched', 'rewritten' or 'dropped' by an erasure."""
    counts = count_by(DAY_COLUMNS, rows_before=before, rows_after=after)
    rows_erased = col("rows_before") - col("rows_after")
    action = (
        when(rows_erased == 0, "untouched")
        .when(col("rows_after") == 0, "dropped")
        .otherwise("rewritten")
    )
    return counts.select(
        *DAY_COLUMNS,
        "rows_before",
        rows_erased.alias("rows_erased"),
        "rows_after",
        action.alias("action"),
    )
