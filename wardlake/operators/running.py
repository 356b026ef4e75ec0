"""Running totals and row numbers over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    spark_partition_id,
    struct,
)

from wardlake.functions.basics import ColumnOrName, zero_if_null
from wardlake.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    minimums: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Add running sums and minimums within each group, up to and including the current row.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, each partition is
    aggregated independently, and groups that span partitions are offset by the totals of the preceding partitions.
    Rows that tie on ``order_by`` share a partition, and their relative order is nondeterministic.
    """
    minimums = minimums or {}
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.min, value) for name, value in minimums.items()}

    # Range boundaries are sampled, so materialize the rows to give both reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct("_slice", *group_by)

    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", *group_by)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .select(
            join_key.alias("_piece"),
            count("*").over(preceding_window).alias("_earlier"),
            struct(
                *(
                    agg_fn(name).over(preceding_window).alias(name)
                    for name, (agg_fn, _) in aggregates.items()
                )
            ).alias("_carried"),
        )
        .filter("_earlier > 0")
    )

    running_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {
            name: agg_fn(value).over(running_window)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    # Only a partition's first group can continue from an earlier partition, so at most one row per partition is broadcast.
    joined = local_totals.join(broadcast(offsets), join_key == col("_piece"), "left")
    return joined.select(
        *df.columns,
        *(
            (zero_if_null(name) + zero_if_null(f"_carried.{name}")).alias(name)
            for name in sums
        ),
        *(least(name, f"_carried.{name}").alias(name) for name in minimums),
    )


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group."""
    return with_running_totals(df, group_by, order_by, sums={"position": lit(1)})
