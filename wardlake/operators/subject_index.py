"""A compact index for finding the lake partitions that may contain a subject.

Each partition has one entry: a blocked Bloom filter sized by its distinct subject count. The filter has no false
negatives and stores no pseudonyms. All bits for a subject fall in one 64-bit word, so words can be built with partial
aggregation and probed with an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlake.schemas import DAY_COLUMNS, SUBJECT_COLUMN

# With at most two subjects per word on average, the false positive rate is about 1 in 3,000.
_SUBJECTS_PER_WORD = 2
_BITS_PER_SUBJECT = 8


def _bloom_index_and_mask() -> tuple[Column, Column]:
    """Return the subject's word index in a filter of ``n_words`` words, and its bit mask within that word."""
    bit_positions = (
        f"int(shiftright(xxhash64('bits', {SUBJECT_COLUMN}), {6 * n}) & 63)"
        for n in range(_BITS_PER_SUBJECT)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    word_index = when(
        col(SUBJECT_COLUMN).isNotNull(), pmod(xxhash64(SUBJECT_COLUMN), col("n_words"))
    )
    return word_index.alias("place"), bit_mask.alias("own_bits")


def build_bloom_filters(lake: DataFrame) -> DataFrame:
    """Build one Bloom filter per partition, stored as its word count (a power of two) and its non-zero words."""
    min_words = greatest(
        approx_count_distinct(SUBJECT_COLUMN) / _SUBJECTS_PER_WORD, lit(1)
    )
    keyed = lake.select(struct(*DAY_COLUMNS).alias("key"), SUBJECT_COLUMN)
    filter_sizes = keyed.groupBy("key").agg(
        F.pow(2, ceil(log2(min_words))).cast("long").alias("n_words")
    )
    # The filter sizes are small enough to broadcast: one row per calendar day.
    masks = keyed.join(broadcast(filter_sizes), "key").select(
        "key.*", "n_words", *_bloom_index_and_mask()
    )
    words = masks.groupBy(*DAY_COLUMNS, "n_words", "place").agg(
        bit_or("own_bits").alias("bits")
    )
    word = when(col("place").isNotNull(), struct("place", "bits"))
    return words.groupBy(*DAY_COLUMNS, "n_words").agg(
        sort_array(collect_list(word)).alias("words")
    )


def candidate_partitions(index: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return every partition containing one of the given distinct subjects, plus occasional false positives."""
    filter_sizes = index.agg(collect_set("n_words")).scalar()
    probes = subjects.withColumn("sizes", filter_sizes).select(
        SUBJECT_COLUMN, explode("sizes").alias("n_words")
    )
    filter_words = index.select(*DAY_COLUMNS, "n_words", inline("words"))
    matches = filter_words.join(
        probes.select("*", *_bloom_index_and_mask()), ["n_words", "place"]
    )
    return matches.filter("bits & own_bits = own_bits").select(
        SUBJECT_COLUMN, *DAY_COLUMNS
    )
