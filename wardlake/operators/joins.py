"""Many-to-one joins that handle skewed join keys."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from wardlake.functions.basics import (
    ColumnOrName,
    as_column,
    evaluate_once,
    zero_if_null,
)
from wardlake.schemas import TEXT
from wardlake.sources.scratch import ScratchDir, cached, is_local_mode

BROADCAST_LIMIT_SETTING = "spark.wardlake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# Building a broadcast table uses several times its measured size in memory, and a job may hold a few at once.
_HEAP_PER_BROADCAST_BYTE = 64
_SALT_BUCKETS = 8
_HOT_KEY_SHARE = 0.002
_HOT_KEY_SALT_BUCKETS = 512
_MAX_PUSHDOWN_KEYS = 32
_MAX_SPLIT_GROUPS = 10_000
_ROWS_PER_SALT = 256
# The Bloom filter's false positive rate is about 1 in 250 at 4 keys per 64-bit word, and 1 in 4 at 16 keys.
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_BITS_PER_KEY = 6
_BYTES_PER_WORD = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    label_column: str, dfs: Mapping[str, DataFrame], *columns: str
) -> DataFrame:
    """Union the given columns of several DataFrames, prepending ``label_column`` to identify each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), *columns) for name, df in dfs.items()
    )


def salted_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a skewed DataFrame to a table of comparable size, without triggering a Spark action.

    Salting spreads each key over a few tasks. It also forces a shuffle on both sides, which adaptive query execution
    needs to split a skewed partition further; it cannot do so when the table comes directly from an aggregation.
    The table is replicated for each salt bucket, so ``how`` must not preserve its unmatched rows.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    salted = df.withColumn("_salt", spark_partition_id() % _SALT_BUCKETS)
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, size_column: str
) -> DataFrame:
    """Inner-join ``df`` to a materialized table with one row per key and that key's row count in ``size_column``.

    The table is assumed to grow with ``df``, so it is always shuffled. The largest groups are salted in
    proportion to their size. Only this bounded top-N list is broadcast; no unsalted group exceeds a salted one.
    """
    largest = (
        groups.filter(col(size_column) > _ROWS_PER_SALT)
        .orderBy(desc(size_column), key)
        .limit(_MAX_SPLIT_GROUPS)
    )
    target_buckets = least(
        ceil(col(size_column) / _ROWS_PER_SALT), lit(_MAX_SPLIT_GROUPS)
    )
    salt_counts = broadcast(largest.select(key, target_buckets.alias("_salts")))
    n_salts = coalesce("_salts", lit(1)).cast("int")
    salted = df.join(salt_counts, key, "left").withColumn(
        "_salt", pmod(F.hash(*df.columns), n_salts)
    )
    replicated = groups.join(salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("shuffle_hash"), [key, "_salt"])
        .drop("_salt")
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes. Unless set in the session, it is capped based on the smallest heap."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    if configured_limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(configured_limit)
    roles = ["driver"] if is_local_mode(spark) else ["driver", "executor"]
    min_heap_bytes = min(
        _parse_heap_bytes(spark.conf.get(f"spark.{role}.memory", "1g"))
        for role in roles
    )
    return min(DEFAULT_BROADCAST_LIMIT, min_heap_bytes // _HEAP_PER_BROADCAST_BYTE)


def _parse_heap_bytes(setting: str) -> int:
    """Parse a memory size such as '750m' or '8GB' into bytes. The unit defaults to megabytes."""
    number, unit = re.match(r"\s*(\d+)([bkmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "m")


def _bloom_index_and_mask(key: str, n_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask in a blocked Bloom filter. Keys are hashed as strings."""
    positions = (
        f"int(shiftright(xxhash64('bits', string({key})), {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
    return expr(f"pmod(xxhash64(string({key})), {n_words})"), mask


class Lookup:
    """A lookup table with one row per key, for joining to DataFrames as large as an entire store.

    The table's size is measured once. Within the broadcast limit, the large side is not shuffled. Above it,
    a shuffle join is used and the large side's hot keys are salted. Detecting them takes an extra scan, which
    ``hot_keys=False`` skips when the join key is a unique row id. ``count_matching`` and ``others_in_place``
    first try a Bloom filter of the keys, which can be broadcast even when the table is far above the limit.

    With a ``scratch`` directory, the table is computed only once: it is materialized and measured during the write.
    With ``keys_only``, non-key columns remain in ``table`` but are neither measured nor joined.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        scratch: ScratchDir | None = None,
        hot_keys: bool = True,
        keys_only: bool = False,
    ):
        columns = [key] if keys_only else table.columns
        size_bytes = zero_if_null(F.sum(octet_length(to_json(struct(*columns)))))
        agg_exprs = count("*").alias("n_keys"), size_bytes.alias("n_bytes")
        if scratch:
            observation = Observation()
            table = scratch.table(table.observe(observation, *agg_exprs))
            stats = observation.get
        else:
            stats = table.agg(*agg_exprs).first()
        self.table = table
        self.key = key
        self.n_keys = stats["n_keys"]
        limit = broadcast_limit(table.sparkSession)
        self.is_broadcast = stats["n_bytes"] <= limit
        self._n_words = min(1 + self.n_keys // _KEYS_PER_WORD, limit // _BYTES_PER_WORD)
        self._has_filter = self.n_keys < self._n_words * _MAX_KEYS_PER_WORD
        self._table = table.select(*columns).withColumnRenamed(key, "_key")
        self._hot_keys = hot_keys

    @contextmanager
    def for_many_joins(self) -> Iterator[Self]:
        """Yield a reusable lookup. A non-broadcast table is repartitioned by key and cached to avoid reshuffling."""
        if self.is_broadcast:
            yield self
            return
        with cached(
            self._table.repartition(
                self.table.sparkSession.sparkContext.defaultParallelism, "_key"
            )
        ) as table:
            cached_lookup = copy(self)
            cached_lookup._table = table
            yield cached_lookup

    def join(
        self, df: DataFrame, how: str, on: ColumnOrName | None = None
    ) -> DataFrame:
        """Join on ``on``, which defaults to the lookup's key name. The table's key is not added to the result."""
        keyed = df.withColumn("_key", as_column(self.key if on is None else on))
        if self.is_broadcast:
            return keyed.join(broadcast(self._table), "_key", how).drop("_key")
        return (
            self._salted(keyed, how)
            if self._hot_keys
            else keyed.join(self._table, "_key", how)
        ).drop("_key")

    def matching(self, df: DataFrame, on: ColumnOrName | None = None) -> DataFrame:
        """Return rows whose key is in the table. Small sets of string keys use an IN filter for predicate pushdown."""
        if (
            self.is_broadcast
            and self.n_keys <= _MAX_PUSHDOWN_KEYS
            and self._table.schema["_key"].dataType == TEXT
        ):
            return df.filter(
                as_column(self.key if on is None else on).isin(self._few_keys)
            )
        return self.join(df, "left_semi", on)

    @cached_property
    def _few_keys(self) -> list[str]:
        return [key for (key,) in self._table.select("_key").collect()]

    def others(self, df: DataFrame, on: ColumnOrName | None = None) -> DataFrame:
        """Return rows whose key is null or not in the table (left anti join)."""
        return self.join(df, "left_anti", on) if self.n_keys else df

    def others_in_place(
        self, df: DataFrame, on: ColumnOrName, scratch: ScratchDir
    ) -> DataFrame | None:
        """Anti-join like ``others`` without shuffling ``df``. Return None if the broadcast would be too large.

        Only distinct keys that pass the Bloom filter are shuffled and checked against the table. The false positives
        are broadcast back, so the result is exact. ``df`` is read twice and must not change between reads.
        """
        if self.is_broadcast:
            return self.others(df, on)
        if not self._has_filter:
            return None
        probed = self._probed(df.withColumn("_key", evaluate_once(on)), "_key")
        false_positives = (
            probed.filter("_passes")
            .select("_key")
            .distinct()
            .join(self._table, "_key", "left_anti")
        )
        false_positive_lookup = Lookup(
            false_positives.withColumn("_spared", lit(True)), "_key", scratch
        )
        if not false_positive_lookup.is_broadcast:
            return None
        return (
            false_positive_lookup.join(probed, "left")
            .filter("_spared OR NOT _passes")
            .drop("_spared", "_passes")
        )

    def count_matching(self, df: DataFrame, *group_by: str) -> DataFrame:
        """Return the ``count`` of rows whose key is in the table, grouped by key and the ``group_by`` columns."""
        if self.is_broadcast:
            return self.matching(df).groupBy(self.key, *group_by).count()
        if self._has_filter:
            df = self._probed(df, self.key).filter("_passes")
        # Aggregate before joining so that hot keys do not skew the shuffle.
        return (
            df.groupBy(self.key, *group_by)
            .count()
            .join(self._table, col(self.key) == col("_key"), "left_semi")
        )

    def _probed(self, df: DataFrame, key: str) -> DataFrame:
        """Add the Bloom filter result as ``_passes``: true for all table keys, false for null and most other keys."""
        word_index, mask = _bloom_index_and_mask("_key", self._n_words)
        bloom_words = self._table.groupBy(word_index.alias("_place")).agg(
            bit_or(mask).alias("_word")
        )
        word_index, mask = _bloom_index_and_mask(key, self._n_words)
        might_contain = col(key).isNotNull() & (
            zero_if_null("_word").bitwiseAND(mask) == mask
        )
        with_word = df.join(broadcast(bloom_words), word_index == col("_place"), "left")
        return with_word.withColumn("_passes", might_contain).drop("_place", "_word")

    def _salted(self, keyed: DataFrame, how: str) -> DataFrame:
        # The frequent-items sketch has at most 1 / _HOT_KEY_SHARE entries and includes every key above that frequency.
        sketch = keyed.select(xxhash64("_key").alias("hashed")).stat.freqItems(
            ["hashed"], _HOT_KEY_SHARE
        )
        n_salts = when(
            xxhash64("_key").isin(sketch.first()[0]), _HOT_KEY_SALT_BUCKETS
        ).otherwise(1)
        salted = keyed.withColumn("_salt", spark_partition_id() % n_salts)
        replicated = self._table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated, ["_key", "_salt"], how).drop("_salt")
