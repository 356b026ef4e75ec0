"""Transform raw JSON lines and decoded events into flat, pseudonymised readings."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    explode,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from wardlake.functions import strict_json
from wardlake.functions.basics import is_blank
from wardlake.functions.privacy import pseudonym
from wardlake.functions.times import (
    date_partition_columns,
    parse_iso_date,
    parse_iso_timestamp,
    utc_date,
)
from wardlake.operators.joins import union_with_label
from wardlake.schemas import (
    DAY_COLUMNS,
    EVENT_SCHEMA,
    SUBJECT_COLUMN,
    TEXT,
    VITAL_COLUMNS,
    record,
)

NOT_JSON_OBJECT, WRONG_TYPE = ERROR_TYPES = ("not_json_object", "wrong_type")

_NESTED = ("data", "metadata")
KNOWN_PATHS = [
    *EVENT_SCHEMA.names,
    *(
        f"{parent}.{name}"
        for parent in _NESTED
        for name in EVENT_SCHEMA[parent].dataType.names
    ),
]


def with_arrival_day(deliveries: DataFrame) -> DataFrame:
    """Add the date partition columns. Data is partitioned by arrival time, not event time."""
    return deliveries.withColumns(date_partition_columns(utc_date("arrived_at")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and parse the rest, setting ``event`` on success or ``error_type`` on failure."""
    parsed = strict_json.with_json_object(
        lines.filter(~is_blank("line")), "event", "line", EVENT_SCHEMA
    )
    # Only the few lines that failed are parsed a second time.
    error_type = when(strict_json.is_json_object("line"), WRONG_TYPE).otherwise(
        NOT_JSON_OBJECT
    )
    return parsed.withColumn("error_type", when(col("event").isNull(), error_type))


def readable_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("event").isNotNull()).drop("error_type")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("event").isNull()).drop("event")


def decoded_events(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed rows, replacing the raw line with the event's fields."""
    return (
        readable_lines(parsed)
        .select("*", *(f"event.{name}" for name in EVENT_SCHEMA.names))
        .drop("line", "event")
    )


def flatten(events: DataFrame) -> DataFrame:
    """Flatten the event fields into twelve typed columns, preserving columns outside the event schema."""
    return events.select(
        *(name for name in events.columns if name not in EVENT_SCHEMA.names),
        "record_id",
        "patient_id",
        parse_iso_timestamp("timestamp").alias("timestamp"),
        "event_type",
        *(f"data.{name}" for name in VITAL_COLUMNS),
        "metadata.source",
        "metadata.version",
        "metadata.is_test",
    )


def with_pseudonym(df: DataFrame, salt: str) -> DataFrame:
    return df.withColumn(SUBJECT_COLUMN, pseudonym("patient_id", salt))


def to_readings(events: DataFrame, salt: str) -> DataFrame:
    """Flatten events and add the pseudonym. The raw patient id is still present, but only the quarantine stores it."""
    return with_pseudonym(flatten(events), salt)


def delivered_readings(events: DataFrame, salt: str) -> DataFrame:
    """Convert events that arrive already decoded into readings with arrival date partition columns."""
    return to_readings(with_arrival_day(events), salt)


def line_patient_id(column: str = "line") -> Column:
    """Extract the top-level patient id from a JSON object line, regardless of its other fields."""
    return strict_json.json_object(column, record(patient_id=TEXT))["patient_id"]


def extract_ids_from_malformed_lines(lines: DataFrame) -> DataFrame:
    """Extract ``patient_id`` by regex from lines that are not JSON objects, one row per line and distinct id."""
    quoted_ids = regexp_extract_all(
        "line", lit(rf'"patient_id"\s*:\s*({strict_json.STRING_TOKEN})')
    )
    ids = from_json(
        concat(lit("["), array_join(quoted_ids, ","), lit("]")), "array<string>"
    )
    return lines.filter(~strict_json.is_json_object("line")).withColumn(
        "patient_id", explode(array_distinct(ids))
    )


def landed_volume(**zones: DataFrame) -> DataFrame:
    """Count lines and UTF-8 bytes (excluding line terminators) per landing zone and day."""
    by_day = union_with_label("zone", zones, *DAY_COLUMNS, "line").groupBy(
        "zone", *DAY_COLUMNS
    )
    return by_day.agg(
        count("*").alias("n_lines"), F.sum(octet_length("line")).alias("n_bytes")
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Count non-blank and blank lines per daily partition."""
    counts = lines.groupBy(*DAY_COLUMNS).agg(
        count("*").alias("n"), count_if(is_blank("line")).alias("n_blank")
    )
    return counts.select(*DAY_COLUMNS, expr("n - n_blank").alias("n_lines"), "n_blank")


def fill_missing_days(counts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Expand daily partition counts to one row per date in the inclusive range, filling missing days with zeros."""
    counts_by_date = counts.withColumn(
        "arrival_date", parse_iso_date(concat_ws("-", *DAY_COLUMNS))
    ).drop(*DAY_COLUMNS)
    offsets = counts.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("arrival_date")
    )
    return date_spine.join(counts_by_date, "arrival_date", "left").fillna(0)


def profile_fields(lines: DataFrame) -> DataFrame:
    """Profile incoming field paths and their JSON types, with line counts and first and last seen dates.

    Covers top-level keys and the direct children of data and metadata. Most lines differ only in their values,
    so lines are first grouped by structure with the values stripped, and each distinct structure is parsed once.
    """
    arrival_date = utc_date("arrived_at")
    shapes = lines.groupBy(strict_json.strip_plain_values("line").alias("shape")).agg(
        count("*").alias("n_lines"),
        F.min(arrival_date).alias("first_day"),
        F.max(arrival_date).alias("last_day"),
    )
    skeleton = when(strict_json.is_json_object("shape"), strict_json.skeleton("shape"))
    skeletons = shapes.withColumn("skeleton", skeleton)

    def describe_field(path: Column, value: Column) -> Column:
        return struct(
            path.alias("path"), strict_json.get_json_type(value).alias("json_type")
        )

    def expand_field(parent: Column) -> Column:
        parent_field = array(describe_field(parent.key, parent.value))
        child_fields = transform(
            strict_json.get_object_entries(parent.value),
            lambda child: describe_field(
                concat_ws(".", parent.key, child.key), child.value
            ),
        )
        has_children = parent.key.isin(*_NESTED) & parent.value.startswith("{")
        return when(has_children, concat(parent_field, child_fields)).otherwise(
            parent_field
        )

    fields = array_distinct(
        F.flatten(transform(strict_json.get_object_entries("skeleton"), expand_field))
    )
    return (
        skeletons.select("*", inline(fields))
        .groupBy("path", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .withColumn("known", col("path").isin(KNOWN_PATHS))
    )
