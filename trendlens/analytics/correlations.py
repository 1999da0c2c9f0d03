"""Pearson and Spearman correlations between views, likes and dislikes."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from trendlens.operators.extremes import greatest_row
from trendlens.operators.keys import order_by_cardinality
from trendlens.operators.ranking import ascending, with_running_total
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import CATEGORY_KEYS, VIDEO_KEYS, filter_keyed_snapshots
from trendlens.scratch import materialize
from trendlens.sources.schema import COUNTER_COLUMNS

_ROUNDING_TOLERANCE = 1e-9


def compute_counter_correlations(snapshots: DataFrame) -> DataFrame:
    """Return the Pearson and Spearman correlations for each dataset, category and pair of counters.

    Each video is deduplicated to its latest row with all three counters non-null. Both correlations are null
    when either counter is constant.
    """
    latest_row = greatest_row("day", *COUNTER_COLUMNS, "category_id").alias("latest")
    valid_rows = filter_keyed_snapshots(snapshots).dropna(subset=COUNTER_COLUMNS)
    videos = materialize(
        valid_rows.groupBy(order_by_cardinality(*VIDEO_KEYS))
        .agg(latest_row)
        .select("dataset", "latest.*")
        .drop("day")
    )
    ranks = _compute_mean_ranks(videos)
    for name in COUNTER_COLUMNS:
        counter_ranks = (
            ranks.filter(col("counter") == name)
            .drop("counter")
            .toDF(*CATEGORY_KEYS, name, "ties", f"{name}_rank")
        )
        videos = lookup_join(
            videos, counter_ranks, [*CATEGORY_KEYS, name], size="ties"
        ).drop("ties")

    pairs = [
        struct(
            lit(col_a).alias("counter_a"),
            lit(col_b).alias("counter_b"),
            count("*").alias("videos"),
            _safe_corr(col_a, col_b).alias("pearson"),
            _safe_corr(f"{col_a}_rank", f"{col_b}_rank").alias("spearman"),
        )
        for col_a, col_b in combinations(COUNTER_COLUMNS, 2)
    ]
    return (
        videos.groupBy(*CATEGORY_KEYS)
        .agg(array(*pairs).alias("pairs"))
        .select(*CATEGORY_KEYS, inline("pairs"))
    )


def _compute_mean_ranks(videos: DataFrame) -> DataFrame:
    """Compute the mean rank of each distinct counter value, collapsing ties into one row to avoid skew."""
    group_keys = [*CATEGORY_KEYS, "counter"]
    grouped_values = videos.unpivot(
        CATEGORY_KEYS, COUNTER_COLUMNS, "counter", "value"
    ).groupBy(*group_keys, "value")
    value_counts = materialize(grouped_values.agg(count("*").alias("ties")))
    ranked = with_running_total(
        value_counts, group_keys, ascending("value"), col("ties"), "last"
    )
    return materialize(
        ranked.select(
            *value_counts.columns, (col("last") - (col("ties") - 1) / 2).alias("rank")
        )
    )


def _safe_corr(col_a: str, col_b: str) -> Column:
    """Aggregate like ``corr``, but return null instead of raising an error when a column is constant."""
    both_vary = (F.min(col_a) < F.max(col_a)) & (F.min(col_b) < F.max(col_b))
    correlation = try_divide(
        covar_pop(col_a, col_b), stddev_pop(col_a) * stddev_pop(col_b)
    )
    return when(
        both_vary,
        when(F.abs(correlation) <= _ROUNDING_TOLERANCE, 0.0).otherwise(correlation),
    )
