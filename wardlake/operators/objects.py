"""Read-only reports on a listing of the versioned object store. No objects are accessed or modified."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    asc_nulls_last,
    avg,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    unix_micros,
    when,
    zip_with,
)

from wardlake.functions.basics import zero_if_null
from wardlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    parse_iso_timestamp,
    partition_path,
    timestamp_literal,
)
from wardlake.operators import audit
from wardlake.operators.joins import union_all
from wardlake.operators.requests import completed
from wardlake.operators.running import with_running_totals
from wardlake.schemas import DAY_COLUMNS
from wardlake.sources.scratch import materialize

RETENTION_DAYS = 90
BATCH_BYTES = 128 * 1024 * 1024

_BATCHES_PER_CHUNK = 2_000
_DAY_FOLDER = r"year=(\d{4})/month=(\d\d)/day=(\d\d)/"
_STAGING_FOLDER = r"temp-erasure/temp_erasure_(\d{4})_(\d\d)_(\d\d)_\d+/"


def _filter_by_prefix(objects: DataFrame, prefix_pattern: str) -> DataFrame:
    """Filter objects by key prefix and extract year, month and day from the pattern's capture groups."""
    pattern = rf"\A{prefix_pattern}"
    day_columns = {
        name: regexp_extract("object_key", pattern, group)
        for group, name in enumerate(DAY_COLUMNS, start=1)
    }
    return objects.filter(col("object_key").rlike(pattern)).withColumns(day_columns)


def lifecycle_actions(
    objects: DataFrame, as_of: datetime, min_age_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return current objects due for a lifecycle action: expire if quarantined, else transition to cheaper storage."""
    age_micros = unix_micros(timestamp_literal(as_of)) - unix_micros("last_modified")
    action = when(col("object_key").startswith("quarantine/"), "expire").otherwise(
        "transition"
    )
    candidates = objects.filter("is_latest").select(
        "object_key",
        "version_id",
        action.alias("action"),
        floor(age_micros / (SECONDS_PER_DAY * MICROS_PER_SECOND)).alias("age_days"),
        "size_bytes",
    )
    return candidates.filter(col("age_days") >= min_age_days)


def find_interrupted_swaps(objects: DataFrame) -> DataFrame:
    """Find orphaned erasure staging folders and report whether each one's lake partition still has files."""
    current_objects = objects.filter("is_latest")
    staging_stats = (
        _filter_by_prefix(current_objects, _STAGING_FOLDER)
        .groupBy(split("object_key", "/")[1].alias("staging_folder"), *DAY_COLUMNS)
        .agg(
            count("*").alias("staged_files"), F.sum("size_bytes").alias("staged_bytes")
        )
    )
    live_counts = (
        _filter_by_prefix(
            current_objects.filter("size_bytes > 0"), f"curated/{_DAY_FOLDER}"
        )
        .groupBy(*DAY_COLUMNS)
        .count()
    )
    return staging_stats.join(live_counts, list(DAY_COLUMNS), "left").select(
        *staging_stats.columns,
        zero_if_null("count").alias("live_files"),
        when(col("count").isNull(), "partition_empty")
        .otherwise("leftover")
        .alias("state"),
    )


def find_exposed_versions(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Find noncurrent lake file versions that predate an erasure in their partition and may still contain its subject."""
    erasures = (
        audit.audited_requests(completed(requests))
        .withColumn("at", parse_iso_timestamp("completed_at"))
        .select(
            "at",
            explode(
                array_distinct(audit.step(audit.REWRITE_STEP)["details"]["partition"])
            ).alias("path"),
        )
        .dropna()
        .groupBy("path", "at")
        .agg(count("*").alias("erasures"), col("at").alias("erased_at"))
    )
    versions = _filter_by_prefix(
        objects.filter("NOT is_latest"), f"curated/{_DAY_FOLDER}"
    ).select(
        partition_path().alias("path"),
        col("last_modified").alias("at"),
        "object_key",
        "version_id",
        "size_bytes",
    )
    # In descending time order, the running total at each version counts only later erasures, which avoids a range join.
    timeline = with_running_totals(
        union_all([versions, erasures]),
        ["path"],
        [desc("at"), asc_nulls_last("object_key"), "version_id"],
        sums={"n_requests": "erasures"},
        minimums={"first_erased_at": "erased_at"},
    )
    exposed = timeline.filter("object_key IS NOT NULL AND n_requests > 0")
    return exposed.select(
        "object_key", "version_id", "size_bytes", "n_requests", "first_erased_at"
    )


def curation_batches(
    objects: DataFrame, batch_bytes: int = BATCH_BYTES, chunk_files: int = 100_000
) -> DataFrame:
    """Group each day's raw files, in arrival order, into batches that close on reaching ``batch_bytes``.

    Each batch boundary depends on the previous one. Each day is therefore split into chunks of at most ``chunk_files``
    files, which are batched in parallel once the bytes carried over from each preceding chunk are known.
    """
    raw_files = _filter_by_prefix(objects.filter("is_latest"), f"raw/{_DAY_FOLDER}")
    # Weight files by size so that the number of batches per chunk is also bounded.
    batch_fraction = greatest(lit(0), least(col("size_bytes") / batch_bytes, lit(1)))
    file_weight = 1 + floor(batch_fraction * (chunk_files // _BATCHES_PER_CHUNK))
    order_by = ["last_modified", "object_key", "version_id"]
    chunks = (
        with_running_totals(
            raw_files,
            DAY_COLUMNS,
            order_by,
            sums={"position": lit(1), "room": file_weight},
        )
        .groupBy(*DAY_COLUMNS, ceil(col("room") / chunk_files).alias("chunk"))
        .agg(
            sort_array(
                collect_list(struct("position", "size_bytes", "last_modified"))
            ).alias("files"),
            avg("size_bytes").alias("mean_bytes"),
        )
    )
    chunks = _with_open_bytes(materialize(chunks), batch_bytes).withColumn(
        "ends", _batch_ends(batch_bytes)
    )

    preceding_chunks = (
        Window.partitionBy(*DAY_COLUMNS)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_offsets = chunks.select(*DAY_COLUMNS, "chunk", F.size("ends").alias("closed"))
    batch_offsets = batch_offsets.withColumn(
        "closed", zero_if_null(F.sum("closed").over(preceding_chunks))
    )

    starts = array_prepend("ends", 0)
    ends = array_append("ends", F.size("files"))
    batch_slices = zip_with(
        starts, ends, lambda start, end: F.slice("files", start + 1, end - start)
    )
    return (
        chunks.join(batch_offsets, [*DAY_COLUMNS, "chunk"])
        .select(
            *DAY_COLUMNS, "closed", posexplode(batch_slices).alias("piece", "files")
        )
        .select(
            *DAY_COLUMNS,
            expr("int(closed + piece + 1)").alias("batch_no"),
            inline("files"),
        )
        .groupBy(*DAY_COLUMNS, "batch_no")
        .agg(
            count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.max("last_modified").alias("ready_at"),
        )
        .withColumn("is_full", col("n_bytes") >= batch_bytes)
    )


def _next_open_bytes(open_bytes: Column, size: Column, batch_bytes: int) -> Column:
    return when(open_bytes + size < batch_bytes, open_bytes + size).otherwise(0)


def _with_open_bytes(chunks: DataFrame, batch_bytes: int) -> DataFrame:
    """Add ``open_bytes``, the size of the batch that is still open at the start of each chunk.

    Uses fixed-point iteration: each chunk starts from an estimate and propagates its carry-over to the next. After n
    iterations the first n + 1 chunks of every day are correct. Convergence is often much faster: the estimate is exact
    for equal-sized files, and the more sizes vary, the sooner a wrong estimate reaches a correct batch boundary.
    """
    trailing_bytes = aggregate(
        "files.size_bytes",
        "open_bytes",
        lambda acc, size: _next_open_bytes(acc, size, batch_bytes),
    )
    mean_size = greatest(floor("mean_bytes"), lit(1))
    initial_estimate = (
        (col("files")[0]["position"] - 1) % ceil(batch_bytes / mean_size) * mean_size
    )
    result = chunks.withColumn("open_bytes", initial_estimate)
    carryover = None
    for _ in range(1, chunks.agg(F.max("chunk")).first()[0] or 0):
        previous_carryover = carryover
        carryover = materialize(
            result.select(
                *DAY_COLUMNS,
                expr("chunk + 1 AS chunk"),
                trailing_bytes.alias("open_bytes"),
            )
        )
        if (
            previous_carryover is not None
            and carryover.subtract(previous_carryover).isEmpty()
        ):
            break
        result = chunks.join(carryover, [*DAY_COLUMNS, "chunk"], "left").fillna(
            0, ["open_bytes"]
        )
    return result


def _batch_ends(batch_bytes: int) -> Column:
    """Return the exclusive end offset in ``files`` of each batch that closes within the chunk."""

    def add_file(state: Column, size: Column) -> Column:
        closes_batch = state.open_bytes + size >= batch_bytes
        return struct(
            _next_open_bytes(state.open_bytes, size, batch_bytes).alias("open_bytes"),
            (state.taken + 1).alias("taken"),
            when(closes_batch, array_append(state.ends, state.taken + 1))
            .otherwise(state.ends)
            .alias("ends"),
        )

    initial_state = struct(
        "open_bytes", lit(0).alias("taken"), array().cast("array<int>").alias("ends")
    )
    return aggregate(
        "files.size_bytes", initial_state, add_file, lambda state: state.ends
    )
