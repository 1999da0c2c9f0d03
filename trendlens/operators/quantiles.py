"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least, percentile_approx

from trendlens.operators.ranking import ascending, with_running_total
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

# The sketch's rank error is at most 0.05% of a group's rows, so these two quantiles always bracket the median.
_SKETCH_ACCURACY = 2_000
_MEDIAN_BAND = [0.495, 0.505]


def lower_medians(
    df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return each group's ``size`` and the exact lower median of ``value``, which must be non-null.

    A quantile sketch finds tight bounds on the median. Clamping values to those bounds preserves the median
    and reduces the group to a histogram about 1% of its size, whose cumulative counts locate the median.
    ``df`` is scanned twice, so pass a materialized table.
    """
    values = df.select(*group_cols, value.alias(output_col))
    approx_bounds = percentile_approx(output_col, _MEDIAN_BAND, _SKETCH_ACCURACY)
    group_bounds = materialize(
        values.groupBy(*group_cols).agg(
            approx_bounds.alias("band"), count("*").alias("size")
        )
    )
    clamped = greatest(col("band")[0], least(col("band")[1], col(output_col)))
    with_bounds = lookup_join(values, group_bounds, group_cols)
    histogram = materialize(
        with_bounds.groupBy(*group_cols, "size", clamped.alias(output_col)).count()
    )
    cumulative_counts = with_running_total(
        histogram, group_cols, ascending(output_col), col("count"), "up_to"
    )
    count_below = col("up_to") - col("count")
    is_median = (2 * count_below < col("size")) & (2 * col("up_to") >= col("size"))
    return cumulative_counts.filter(is_median).select(*group_cols, "size", output_col)
