"""Top-k, row numbers and running totals over groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnull,
    lit,
    spark_partition_id,
)

from trendlens.scratch import materialize
from trendlens.session import rows_per_task, shuffle_partition_count

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def ascending(*columns: str) -> list[Column]:
    """Return ascending sort keys, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def descending(*columns: str) -> list[Column]:
    """Return descending sort keys, nulls last."""
    return [desc_nulls_last(column) for column in columns]


def largest_first(measure_col: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys for ``measure_col`` descending, then ``tie_breakers`` ascending, nulls last."""
    return descending(measure_col) + ascending(*tie_breakers)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 in ``rank_col``.

    Each input partition emits at most ``k`` rows per group, so no task processes a whole group. Up to
    a threshold on ``k``, Spark applies this limit itself before the shuffle.
    """

    def limit_per_group(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        with_partition_id = df.withColumn("_origin", spark_partition_id())
        df = limit_per_group(with_partition_id, [*group_cols, "_origin"]).drop(
            "_origin", rank_col
        )
    return limit_per_group(df, group_cols).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``. See :func:`with_running_total`."""
    return with_running_total(df, group_cols, order_by, lit(1), output_col)


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``weight`` within each group, including the current row.

    Group sizes are checked first. If every group fits in a task, a plain window is used. Otherwise the
    rows are range-partitioned into slices, and each slice's running total is offset by the totals of the
    preceding slices. ``df`` is scanned more than once, so pass a materialized table.
    """
    spark = df.sparkSession

    def cumulative_window(
        partition_cols: Sequence[str], sort_keys: Sequence[Column]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    if (
        df.groupBy(*group_cols)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_task(spark))
        .isEmpty()
    ):
        return df.withColumn(
            output_col, F.sum(weight).over(cumulative_window(group_cols, order_by))
        )

    num_slices = max(
        shuffle_partition_count(spark), math.ceil(df.count() / rows_per_task(spark))
    )
    sliced = _assign_range_slices(df, [*group_cols, *order_by], num_slices)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that continues from the previous slice has an offset, so there is at most one per slice.
    offsets = (
        sliced.groupBy(*group_cols, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_slice",
            F.sum("_weight").over(preceding_window).alias("_offset")
        )
        .filter(col("_offset").isNotNull())
    )
    # Union each offset into its slice as a row that sorts first, to avoid a join or a broadcast.
    with_offsets = sliced.unionByName(
        offsets, allowMissingColumns=True
    ).repartitionById(num_slices, "_slice")
    running_total = F.sum(coalesce("_offset", weight)).over(
        cumulative_window(["_slice", *group_cols], [isnull("_offset"), *order_by])
    )
    return (
        with_offsets.withColumn(output_col, running_total)
        .filter(isnull("_offset"))
        .drop("_slice", "_offset")
    )


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int
) -> DataFrame:
    """Range-partition rows by ``order_by`` into roughly equal slices and add the partition id as ``_slice``.

    The input partition id is the last key, so duplicate rows are spread out too; unlike a random salt, it is
    stable across task retries. Range bounds are sampled, so the result is materialized to keep slices fixed.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_slices, *order_by, "_origin"
    )
    return materialize(
        partitioned.withColumn("_slice", spark_partition_id()).drop("_origin")
    )
