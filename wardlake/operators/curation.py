"""Route readings to the lake, quarantine, warehouse and warehouse rejects, and report on the results."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnan,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from wardlake.functions import vitals
from wardlake.functions.basics import evaluate_once, is_non_empty
from wardlake.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    timestamp_literal,
    utc_date,
)
from wardlake.schemas import SUBJECT_COLUMN


def lake_rows(readings: DataFrame, processed_at: datetime) -> DataFrame:
    """Return valid readings with the raw patient id dropped and ``processed_at`` added."""
    return (
        readings.filter(vitals.is_valid_heart_rate())
        .drop("patient_id")
        .withColumn("processed_at", timestamp_literal(processed_at))
    )


def quarantine_rows(readings: DataFrame, quarantined_at: datetime) -> DataFrame:
    """Return invalid readings with a quarantine reason. The raw patient id is kept for follow-up with the source."""
    # Check for NaN explicitly: the min/max statistics that Spark uses to prune cached batches exclude it.
    return readings.filter(
        ~vitals.is_valid_heart_rate() | isnan("heart_rate")
    ).withColumns(
        {
            "quarantine_reason": vitals.quarantine_reason(),
            "quarantined_at": lit(format_iso_timestamp(quarantined_at)),
        }
    )


def _with_reject_reason(lake_df: DataFrame) -> DataFrame:
    # Filters on reject_reason would otherwise rehash the id and reparse the timestamp for every rule that uses them.
    for column in (SUBJECT_COLUMN, "timestamp"):
        lake_df = lake_df.withColumn(column, evaluate_once(column))
    return lake_df.withColumn("reject_reason", vitals.reject_reason())


def warehouse_rows(lake_df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return lake rows that pass warehouse validation, cast to the warehouse types."""
    valid_df = (
        _with_reject_reason(lake_df)
        .filter("reject_reason IS NULL")
        .drop("reject_reason")
    )
    return valid_df.withColumns(
        {
            **vitals.cast_vitals_for_warehouse(),
            "loaded_at": timestamp_literal(loaded_at),
        }
    )


def rejected_rows(lake_df: DataFrame) -> DataFrame:
    """Return lake rows that fail warehouse validation, with the reject reason and the delivery id if available."""
    if "delivery_id" not in lake_df.columns:
        lake_df = lake_df.withColumn("delivery_id", lit(None).cast("long"))
    return _with_reject_reason(lake_df).filter("reject_reason IS NOT NULL")


def validation_rate(valid_column: str, total_column: str) -> Column:
    """Return the percentage of valid readings, or null if there are no readings."""
    return try_divide(100 * col(valid_column), col(total_column))


def validation_by_source(events: DataFrame) -> DataFrame:
    """Summarize validation outcomes by arrival date and source."""
    outcomes = events.select(
        utc_date("arrived_at").alias("arrival_date"),
        "metadata.source",
        vitals.quarantine_reason("data.heart_rate").alias("reason"),
    )
    reason = col("reason")
    return (
        outcomes.groupBy("arrival_date", "source")
        .agg(
            count("*").alias("total"),
            count_if(reason.isNull()).alias("valid"),
            count_if(reason == vitals.MISSING).alias("missing"),
            count_if(reason == vitals.BELOW_MINIMUM).alias("below_minimum"),
            count_if(reason == vitals.ABOVE_MAXIMUM).alias("above_maximum"),
        )
        .withColumn("validation_rate", validation_rate("valid", "total"))
    )


def lateness_profile(events: DataFrame) -> DataFrame:
    """Count events and patients by arrival date and days late (arrival date minus event date)."""
    arrival_date = utc_date("arrived_at")
    days_late = datediff(arrival_date, utc_date(parse_iso_timestamp("timestamp")))
    return (
        events.groupBy(arrival_date.alias("arrival_date"), days_late.alias("days_late"))
        .agg(
            count("*").alias("n_events"),
            count_distinct("patient_id").alias("n_patients"),
        )
        .withColumn(
            "share",
            col("n_events")
            / F.sum("n_events").over(Window.partitionBy("arrival_date")),
        )
    )


def quarantine_outcomes(quarantine_df: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each quarantined record as 'corrected' by a valid event, 'still_invalid', or 'open' if never resent."""
    quarantine_counts = (
        quarantine_df.filter(is_non_empty("record_id"))
        .groupBy("record_id")
        .agg(count("*").alias("quarantined_rows"))
    )
    valid_delivery_id = when(
        vitals.is_valid_heart_rate("data.heart_rate"), col("delivery_id")
    )
    redeliveries = events.groupBy("record_id").agg(
        F.max(valid_delivery_id).alias("delivery_id"),
        max_by("data.heart_rate", valid_delivery_id).alias("heart_rate"),
        lit(True).alias("resent"),
    )
    state = when(col("delivery_id").isNotNull(), "corrected").when(
        col("resent"), "still_invalid"
    )
    return quarantine_counts.join(redeliveries, "record_id", "left").select(
        "record_id",
        "quarantined_rows",
        state.otherwise("open").alias("state"),
        "delivery_id",
        "heart_rate",
    )


def latest_deliveries(df: DataFrame) -> DataFrame:
    """Return the most recently delivered row for each non-empty record id."""
    latest = max_by(struct(*df.columns), "delivery_id").alias("latest")
    return (
        df.filter(is_non_empty("record_id"))
        .groupBy("record_id")
        .agg(latest)
        .select("latest.*")
    )


def deduplicate_readings(lake_df: DataFrame) -> DataFrame:
    """Deduplicate readings on all columns except ``processed_at``, keeping the latest processing time."""
    key_columns = [name for name in lake_df.columns if name != "processed_at"]
    return (
        lake_df.groupBy(*key_columns)
        .agg(F.max("processed_at").alias("processed_at"))
        .select(*lake_df.columns)
    )


def daily_vitals(warehouse_df: DataFrame) -> DataFrame:
    """Aggregate vitals by patient and reading date, excluding test traffic."""
    return (
        warehouse_df.filter(~col("is_test").eqNullSafe(True))
        .groupBy(SUBJECT_COLUMN, utc_date("timestamp").alias("reading_date"))
        .agg(
            count("*").alias("n_readings"),
            F.min("heart_rate").alias("min_heart_rate"),
            avg("heart_rate").alias("avg_heart_rate"),
            F.max("heart_rate").alias("max_heart_rate"),
            avg("blood_pressure_systolic").alias("avg_systolic"),
            avg("blood_pressure_diastolic").alias("avg_diastolic"),
            F.max("temperature_celsius").alias("max_temperature"),
            F.min("oxygen_saturation").alias("min_oxygen"),
        )
    )
