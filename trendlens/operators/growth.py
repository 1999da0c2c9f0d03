"""View growth within Monday-to-Sunday weeks.

For a video that trends on two or more days of a week, growth is summed over every pair of a first-day row
and a last-day row. The cross join is never computed: the pair count and total growth are derived from the
row counts and view sums of the two days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from trendlens.functions.counters import null_to_zero
from trendlens.functions.dates import week_start
from trendlens.operators.joins import join_on
from trendlens.operators.keys import window_by
from trendlens.operators.ranking import largest_first, top_k

WEEK_KEYS = ["dataset", "week_start"]
VIDEO_WEEK_KEYS = [*WEEK_KEYS, "video_id"]

# Additive measures per category: the pair count, the count of pairs with both views non-null, and their growth.
GROWTH_MEASURES = ["pairs", "measured_pairs", "growth"]


def aggregate_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots to one row per video, day and category, with ``rows``, ``measured`` and ``views``.

    ``measured`` counts the rows with non-null views and ``views`` sums them. Totals are additive across batches.
    """
    return (
        snapshots.dropna(subset=["video_id", "day"])
        .groupBy("dataset", "video_id", "day", "category_id")
        .agg(
            count("*").alias("rows"),
            count("views").alias("measured"),
            null_to_zero(F.sum("views")).alias("views"),
        )
        .withColumn("week_start", week_start("day"))
    )


def filter_week_endpoints(daily_totals: DataFrame) -> DataFrame:
    """Add each video's ``first_day`` and ``last_day`` per week, and keep only the totals for those days."""
    week_window = window_by(*VIDEO_WEEK_KEYS)
    with_bounds = daily_totals.withColumns(
        {
            "first_day": F.min("day").over(week_window),
            "last_day": F.max("day").over(week_window),
        }
    )
    return with_bounds.filter(col("day").isin(col("first_day"), col("last_day")))


def video_week_growth(daily_totals: DataFrame) -> DataFrame:
    """Return growth measures per video and week, attributed to the category of the last day's rows."""

    def sum_on_first_day(measure: str) -> Column:
        value = when(col("day") == col("first_day"), col(measure))
        return F.sum(value).over(window_by(*VIDEO_WEEK_KEYS))

    def multiply_as_decimal(left: str, right: str) -> Column:
        # For a heavily duplicated video, the product can overflow 64 bits even though the difference below fits.
        return col(left).cast("decimal(19,0)") * col(right).cast("decimal(18,0)")

    return (
        filter_week_endpoints(daily_totals)
        .withColumns(
            {
                f"first_{measure}": sum_on_first_day(measure)
                for measure in ("rows", "measured", "views")
            }
        )
        .filter(col("day") > col("first_day"))
        .select(
            *VIDEO_WEEK_KEYS,
            "category_id",
            (col("first_rows") * col("rows")).alias("pairs"),
            (col("first_measured") * col("measured")).alias("measured_pairs"),
            (
                multiply_as_decimal("views", "first_measured")
                - multiply_as_decimal("first_views", "measured")
            )
            .cast("long")
            .alias("growth"),
        )
    )


def category_growth(growth: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum growth measures by week and category. ``total_views`` is null if no pair has both view counts."""
    sums = [F.sum(measure).alias(measure) for measure in GROWTH_MEASURES]
    return (
        growth.groupBy(*WEEK_KEYS, "category_id")
        .agg(*sums, *extra_aggs)
        .filter(col("pairs") > 0)
        .withColumn("total_views", when(col("measured_pairs") > 0, col("growth")))
    )


def update_category_growth(
    category_totals: DataFrame, old_daily_totals: DataFrame, new_daily_totals: DataFrame
) -> DataFrame:
    """Incrementally update :func:`category_growth` totals from the old and new daily totals of changed videos."""
    columns = [*WEEK_KEYS, "category_id", *GROWTH_MEASURES]
    retractions = video_week_growth(old_daily_totals).withColumns(
        {name: -col(name) for name in GROWTH_MEASURES}
    )
    deltas = video_week_growth(new_daily_totals).unionByName(retractions)
    return category_growth(
        category_totals.select(columns).unionByName(deltas.select(columns))
    )


def merge_daily_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two :func:`aggregate_daily_totals` results by summing their measures."""
    sums = [F.sum(measure).alias(measure) for measure in ("rows", "measured", "views")]
    return (
        existing.unionByName(incoming)
        .groupBy(*VIDEO_WEEK_KEYS, "day", "category_id")
        .agg(*sums)
    )


def category_order() -> list[Column]:
    """Return the sort keys for a week's categories: growth descending, then id ascending."""
    return largest_first("total_views", "category_id")


def top_category_per_week(category_totals: DataFrame) -> DataFrame:
    """Return each week's top-ranked category from :func:`category_growth` totals."""
    top_categories = top_k(category_totals, WEEK_KEYS, category_order(), 1, "_rank")
    return top_categories.select(
        *WEEK_KEYS, "category_id", col("pairs").alias("number_of_videos"), "total_views"
    )


def with_top_category(weeks: DataFrame, category_totals: DataFrame) -> DataFrame:
    """Join each week to its top category. Weeks without pairs get a null category and zero totals."""
    has_pairs = col("number_of_videos").isNotNull()
    return join_on(
        weeks, top_category_per_week(category_totals), WEEK_KEYS, "left"
    ).withColumns(
        {
            "number_of_videos": null_to_zero("number_of_videos"),
            "total_views": when(has_pairs, col("total_views")).otherwise(0),
        }
    )
