"""Select the top or bottom rows of each group without shuffling a skewed group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    rank,
    struct,
)

from trendlens.operators.joins import broadcast_if_small, join_on
from trendlens.operators.keys import window_by
from trendlens.operators.skew import find_hot_keys
from trendlens.scratch import materialize


def greatest_row(*columns: str) -> Column:
    """Aggregate to a struct of ``columns`` from the group's first row in descending order, nulls last."""
    return F.max(struct(*columns))


def least_row(*columns: str) -> Column:
    """Aggregate to a struct of ``columns`` from the group's first row in ascending order, nulls last."""
    sort_keys = [
        key
        for name in columns
        for key in (isnull(name).alias(f"_{name}_is_null"), col(name))
    ]
    return F.min(struct(*sort_keys)).dropFields(
        *(f"_{name}_is_null" for name in columns)
    )


def argmax_name(measure_col: str, name_col: str) -> Column:
    """Aggregate to the ``name_col`` with the highest non-null integer ``measure_col``; ties go to the lowest name."""
    return F.min(struct(bitwise_not(measure_col), name_col))[name_col]


def rows_at_max(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Keep all rows with their group's maximum non-null ``measure_col``, and add their count as ``ties``.

    Non-skewed groups are ranked in a window. For hot keys, the maximum is aggregated and joined back, so their
    rows are filtered in place. Without ``key_counts``, detecting hot keys takes an extra scan of ``group_cols``.
    """
    hot_keys = find_hot_keys(df, group_cols, key_counts)
    non_null_df = df.filter(isnotnull(measure_col))
    non_skewed_df = (
        non_null_df
        if hot_keys is None
        else join_on(non_null_df, hot_keys, group_cols, "left_anti")
    )
    rank_window = window_by(*group_cols).orderBy(desc(measure_col))
    top_rows = (
        non_skewed_df.withColumn("_rank", rank().over(rank_window))
        .filter(col("_rank") == 1)
        .select(*df.columns, count("*").over(rank_window).alias("ties"))
    )
    if hot_keys is None:
        return top_rows
    value_counts = (
        join_on(non_null_df, hot_keys, group_cols, "left_semi")
        .groupBy(*group_cols, measure_col)
        .agg(count("*").alias("ties"))
    )
    max_values = (
        value_counts.groupBy(*group_cols)
        .agg(greatest_row(measure_col, "ties").alias("peak"))
        .select(*group_cols, "peak.*")
    )
    return top_rows.unionByName(
        join_on(
            non_null_df,
            broadcast_if_small(materialize(max_values)),
            [*group_cols, measure_col],
        )
    )
