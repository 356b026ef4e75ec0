"""Validation rules that route a reading to the lake or quarantine, and to the warehouse or rejects."""

from pyspark.sql import Column
from pyspark.sql.functions import col, length

from wardlake.functions.basics import ColumnOrName, as_column, first_matching_label
from wardlake.schemas import SUBJECT_COLUMN, VITAL_COLUMNS, WAREHOUSE_SCHEMA

# Inclusive range of plausible sensor heart rates, in beats per minute.
MIN_HEART_RATE, MAX_HEART_RATE = 0, 300

# Quarantine reasons.
MISSING = "missing_heart_rate"
BELOW_MINIMUM = "heart_rate_below_minimum"
ABOVE_MAXIMUM = "heart_rate_above_maximum"

# Warehouse constraints: the reject reason for each NOT NULL column, and maximum text lengths in characters.
REQUIRED_FIELD_ERRORS = {
    "record_id": "missing_record_id",
    SUBJECT_COLUMN: "missing_patient_id",
    "timestamp": "missing_timestamp",
}
MAX_TEXT_LENGTHS = {
    "record_id": 64,
    SUBJECT_COLUMN: 64,
    "event_type": 50,
    "source": 100,
    "version": 20,
}


def is_valid_heart_rate(heart_rate: ColumnOrName = "heart_rate") -> Column:
    """Return whether the heart rate is in range. Never null; NaN sorts above every number, so it is out of range."""
    heart_rate = as_column(heart_rate)
    return heart_rate.isNotNull() & heart_rate.between(MIN_HEART_RATE, MAX_HEART_RATE)


def quarantine_reason(heart_rate: ColumnOrName = "heart_rate") -> Column:
    """Return the quarantine reason for a reading, or null if it is valid."""
    heart_rate = as_column(heart_rate)
    return first_matching_label(
        {
            MISSING: heart_rate.isNull(),
            BELOW_MINIMUM: heart_rate < MIN_HEART_RATE,
            ABOVE_MAXIMUM: heart_rate > MAX_HEART_RATE,
        }
    )


def reject_reason() -> Column:
    """Return the first warehouse constraint that a lake row violates, or null if it is valid."""
    null_checks = {
        reason: col(name).isNull() for name, reason in REQUIRED_FIELD_ERRORS.items()
    }
    length_checks = {
        f"{name}_too_long": length(name) > limit
        for name, limit in MAX_TEXT_LENGTHS.items()
    }
    return first_matching_label(null_checks | length_checks)


def cast_vitals_for_warehouse() -> dict[str, Column]:
    """Cast vitals to warehouse types. Integers truncate toward zero, decimals round half up, NaN or overflow gives null."""
    return {
        name: col(name).try_cast(WAREHOUSE_SCHEMA[name].dataType)
        for name in VITAL_COLUMNS
    }
