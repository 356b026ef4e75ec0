"""Load test manifests, synthetic event generation and result reporting."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    floor,
    format_string,
    get,
    inline,
    least,
    lit,
    make_dt_interval,
    md5,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from wardlake.functions.basics import is_blank, is_non_empty, zero_if_null
from wardlake.functions.times import (
    SECONDS_PER_DAY,
    date_partition_columns,
    parse_iso_date,
    format_iso_timestamp,
    parse_iso_timestamp,
    seconds_between,
    utc_date,
)
from wardlake.operators import audit, costs
from wardlake.operators.events import with_pseudonym
from wardlake.operators.joins import Lookup, salted_join, union_all
from wardlake.operators.requests import COMPLETED
from wardlake.schemas import (
    DAY_COLUMNS,
    EVENT_SCHEMA,
    INT,
    LONG,
    SUBJECT_COLUMN,
    TEXT,
    record,
)
from wardlake.sources.store import create_literal_df

_EVENTS_PER_BLOCK = 10_000

# Ranges for synthetic vitals, as (minimum value, number of distinct values, steps per unit).
_VITAL_RANGES = {
    "heart_rate": (60, 60, 1),
    "blood_pressure_systolic": (100, 40, 1),
    "blood_pressure_diastolic": (60, 30, 1),
    "temperature_celsius": (36, 20, 10),
    "oxygen_saturation": (95, 5, 1),
}


@dataclass(frozen=True)
class Scenario:
    """A load test in which every patient sends the same number of readings on each day."""

    scenario_id: str
    patients: int
    days: int
    records_per_day: int


# One subject over a day, a week, a month and a year, then several subjects at once.
STANDARD_SCENARIOS = (
    Scenario("A", patients=1, days=1, records_per_day=100),
    Scenario("B", patients=1, days=7, records_per_day=143),
    Scenario("C", patients=1, days=30, records_per_day=333),
    Scenario("D", patients=1, days=365, records_per_day=274),
    Scenario("E", patients=5, days=30, records_per_day=200),
)


def _patient_list(start_date: Column, end_date: Column, n_days: Column) -> Column:
    date_range = struct(
        start_date.cast("string").alias("start"), end_date.cast("string").alias("end")
    )
    entry = struct(
        "patient_id",
        SUBJECT_COLUMN,
        date_range.alias("date_range"),
        n_days.cast("int").alias("partition_count"),
    )
    return sort_array(collect_list(when(col("patient_id").isNotNull(), entry))).alias(
        "patients"
    )


def build_manifests(
    spark: SparkSession, scenarios: Sequence[Scenario], end_date: date, salt: str
) -> DataFrame:
    """Build a manifest for each scenario, with date ranges ending on ``end_date``."""
    schema = record(scenario_id=TEXT, patients=INT, days=INT, records_per_day=LONG)
    numbered = create_literal_df(spark, map(astuple, scenarios), schema).withColumn(
        "number", explode(sequence(lit(1), "patients"))
    )
    patients = numbered.withColumn(
        "patient_id", format_string("LT-%s-%03d", "scenario_id", "number")
    )
    return (
        with_pseudonym(patients, salt)
        .groupBy(
            "scenario_id",
            format_string("%d-day run, group of %d", "days", "patients").alias(
                "scenario_name"
            ),
            expr("records_per_day * patients * days").alias("total_records"),
            col("days").cast("long").alias("total_partitions"),
        )
        .agg(
            _patient_list(
                date_sub(lit(end_date), col("days") - 1), lit(end_date), col("days")
            )
        )
    )


def observed_manifests(events: DataFrame, salt: str) -> DataFrame:
    """Derive a manifest for each scenario from the ingested events tagged with its id."""
    daily_counts = (
        events.filter(is_non_empty("metadata.scenario"))
        .groupBy(
            col("metadata.scenario").alias("scenario_id"),
            "patient_id",
            utc_date("arrived_at").alias("day"),
        )
        .count()
    )
    totals = daily_counts.groupBy("scenario_id").agg(
        F.sum("count").alias("total_records"),
        count_distinct("day").alias("total_partitions"),
    )
    date_ranges = daily_counts.groupBy("scenario_id", "patient_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("n_days"),
    )
    patients = _patient_list(col("first_day"), col("last_day"), col("n_days"))
    return totals.join(
        with_pseudonym(date_ranges, salt).groupBy("scenario_id").agg(patients),
        "scenario_id",
    )


def generate_events(manifests: DataFrame) -> DataFrame:
    """Generate deterministic events from the manifests, as JSON lines with date partition columns."""
    n_patients = array_size("patients")
    valid_df = manifests.filter(
        (n_patients > 0) & (col("total_partitions") > 0) & (col("total_records") > 0)
    )
    records_per_day = expr(
        "total_records div nullif(array_size(patients), 0) div nullif(total_partitions, 0)"
    )
    entries = (
        valid_df.withColumn("per_day", records_per_day)
        .select(
            "scenario_id", "per_day", posexplode("patients").alias("entry", "patient")
        )
        .select(
            "scenario_id",
            "per_day",
            "entry",
            "patient.patient_id",
            parse_iso_date("patient.date_range.start").alias("first_day"),
            parse_iso_date("patient.date_range.end").alias("last_day"),
        )
        .filter("per_day > 0 AND patient_id IS NOT NULL AND first_day <= last_day")
    )
    # A small manifest can explode into any number of events, so split it into blocks and repartition first.
    n_tasks = manifests.sparkSession.sparkContext.defaultParallelism
    blocks = (
        entries.withColumn("event_date", explode(sequence("first_day", "last_day")))
        .withColumn(
            "block",
            explode(sequence(lit(0), col("per_day") - 1, lit(_EVENTS_PER_BLOCK))),
        )
        .repartitionByRange(
            n_tasks, "event_date", xxhash64("scenario_id", "entry", "block")
        )
    )
    block_end = least(col("block") + _EVENTS_PER_BLOCK, col("per_day")) - 1
    numbered = blocks.withColumn("number", explode(sequence("block", block_end)))

    def generate_vital(name: str) -> Column:
        min_value, n_values, steps_per_unit = _VITAL_RANGES[name]
        offset = pmod(xxhash64("record_id", lit(name)), lit(n_values))
        return ((min_value * steps_per_unit + offset) / steps_per_unit).alias(name)

    second_of_day = floor(col("number") * SECONDS_PER_DAY / col("per_day"))
    local_time = col("event_date").cast("timestamp_ntz") + make_dt_interval(
        secs=second_of_day
    )
    metadata = {"source": "load_test", "version": "1.0", "is_test": True}
    events = numbered.withColumn(
        "record_id", md5(concat_ws("/", "scenario_id", "entry", "event_date", "number"))
    ).withColumns(
        {
            "timestamp": concat(
                translate(local_time.cast("string"), " ", "T"), lit("Z")
            ),
            "event_type": lit("vitals_reading"),
            "data": struct(*map(generate_vital, _VITAL_RANGES)),
            "metadata": struct(
                *(lit(value).alias(name) for name, value in metadata.items()),
                col("scenario_id").alias("scenario"),
            ),
            **date_partition_columns("event_date"),
        }
    )
    return events.select(
        *DAY_COLUMNS, to_json(struct(*EVENT_SCHEMA.names)).alias("line")
    )


def generated_summary(events: DataFrame) -> DataFrame:
    """Summarize record counts and heart rate ranges per scenario, patient and day."""
    event_date = utc_date(parse_iso_timestamp("timestamp")).alias("event_date")
    return events.groupBy(
        col("metadata.scenario").alias("scenario_id"), "patient_id", event_date
    ).agg(
        count("*").alias("n_records"),
        count_distinct("record_id").alias("n_record_ids"),
        F.min("data.heart_rate").alias("min_heart_rate"),
        F.max("data.heart_rate").alias("max_heart_rate"),
    )


def curation_report(
    manifests: DataFrame,
    raw_lines: DataFrame,
    job_runs: DataFrame,
    prices: costs.CostModel = costs.LIST_PRICES,
) -> DataFrame:
    """Report expected, raw and loaded record counts, runtime, throughput and cost per scenario."""
    daily_counts = (
        raw_lines.filter(~is_blank("line"))
        .groupBy(utc_date("arrived_at").alias("day"))
        .count()
    )
    first_range = get("patients", 0)["date_range"]
    # Collect one array element per calendar day, so each manifest can sum its date range without a range join.
    with_ranges = manifests.withColumns(
        {
            "daily": daily_counts.agg(collect_list(struct("day", "count"))).scalar(),
            "first_day": parse_iso_date(first_range["start"]),
            "last_day": parse_iso_date(first_range["end"]),
        }
    )
    total_columns = ["n_runs", "records_loaded", "total_seconds", "dpu_seconds"]
    run_totals = (
        costs.successful_runs(job_runs)
        .groupBy("scenario_id")
        .agg(
            count("*"), F.sum("records"), F.sum("execution_time"), F.sum("dpu_seconds")
        )
        .toDF("scenario_id", *total_columns)
    )
    in_range = F.filter(
        "daily", lambda x: x["day"].between(col("first_day"), col("last_day"))
    )
    report = (
        with_ranges.join(run_totals, "scenario_id", "left")
        .fillna(0, total_columns)
        .select(
            "scenario_id",
            col("total_records").alias("expected_records"),
            aggregate(
                in_range, lit(0).cast("long"), lambda acc, x: acc + x["count"]
            ).alias("raw_record_count"),
            *total_columns,
            costs.ratio_or_zero(col("records_loaded"), col("total_seconds")).alias(
                "throughput"
            ),
        )
    )
    return costs.with_curation_cost(report, prices)


def erasure_report(
    manifests: DataFrame,
    requests: DataFrame,
    prices: costs.CostModel = costs.LIST_PRICES,
) -> DataFrame:
    """Report end-to-end duration, partition count and cost per load test patient and erasure request."""
    patients = manifests.select(
        "scenario_id", explode("patients").alias("patient")
    ).select(
        "scenario_id",
        f"patient.{SUBJECT_COLUMN}",
        col("patient.partition_count").alias("expected_partitions"),
    )
    is_completed = col("status") == COMPLETED
    is_audited = is_completed & col("audit").isNotNull()
    seconds = when(
        is_completed,
        seconds_between(
            parse_iso_timestamp("requested_at"), parse_iso_timestamp("completed_at")
        ),
    )
    outcomes = audit.with_audit(requests).select(
        SUBJECT_COLUMN,
        "request_id",
        "status",
        seconds.alias("total_seconds"),
        (seconds <= audit.TARGET_SECONDS).alias("meets_sla"),
        when(is_audited, audit.listed_partition_count()).alias("n_partitions"),
        when(is_audited, costs.audited_erasure_cost(prices)["total_cost"]).alias(
            "total_cost"
        ),
    )
    # Union an anti join and an inner join, since an outer join could not split a skewed subject's requests.
    unmatched = salted_join(
        patients,
        requests.select(SUBJECT_COLUMN).distinct(),
        SUBJECT_COLUMN,
        "left_anti",
    )
    return union_all(
        [
            unmatched.select(*patients.columns),
            salted_join(outcomes, patients, SUBJECT_COLUMN, "inner"),
        ]
    )


def _build_result_documents(
    scenarios: DataFrame, measured_at: datetime, environment: str
) -> DataFrame:
    return scenarios.select(
        lit(format_iso_timestamp(measured_at) + "Z").alias("benchmark_date"),
        lit(environment).alias("environment"),
        array(struct(*scenarios.columns)).alias("scenarios"),
    )


def curation_documents(
    report: DataFrame, measured_at: datetime, environment: str
) -> DataFrame:
    """Convert a curation report to result documents, one per scenario."""
    return _build_result_documents(report, measured_at, environment)


def erasure_documents(
    report: DataFrame, measured_at: datetime, environment: str
) -> DataFrame:
    """Convert an erasure report to one document per result, sorted by scenario and including scenario totals.

    The schema is the same for scenarios of any size, and no scenario has to fit in a single row.
    """
    results = report.withColumnsRenamed(
        {
            "expected_partitions": "partition_count",
            "total_seconds": "total_duration_seconds",
        }
    )
    result_struct = struct(*(name for name in results.columns if name != "scenario_id"))
    totals = report.groupBy("scenario_id").agg(
        count_distinct(SUBJECT_COLUMN).alias("tested_patients"),
        count("*").alias("total_results"),
    )
    nested_df = results.select("scenario_id", array(result_struct).alias("results"))
    scenarios = (
        Lookup(totals, "scenario_id")
        .join(nested_df, "left")
        .orderBy("scenario_id", xxhash64("results"))
    )
    return _build_result_documents(scenarios, measured_at, environment)


def sla_summary(
    documents: DataFrame, target_seconds: float = audit.TARGET_SECONDS
) -> DataFrame:
    """Summarize, per scenario, whether all completed erasures in the result documents met the SLA."""
    results = (
        documents.select("file_name", inline("scenarios"))
        .filter(col("scenario_id").isNotNull())
        .select("file_name", "scenario_id", explode("results").alias("result"))
    )
    seconds = when(
        col("result.status") == COMPLETED, zero_if_null("result.total_duration_seconds")
    )
    return results.groupBy("scenario_id").agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_results"),
        count(seconds).alias("n_completed"),
        count_if(seconds <= target_seconds).alias("n_passing"),
        F.max(seconds).alias("max_seconds"),
        (F.max(seconds) <= target_seconds).alias("meets_sla"),
    )


def count_passing_scenarios(summary: DataFrame) -> tuple[int, int]:
    """Return the number of scenarios that met the SLA and the number with at least one completed result."""
    return tuple(summary.agg(count_if("meets_sla"), count("meets_sla")).first())
