"""Daily trending list analytics: turnover, cohort retention and video rank history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from trendlens.functions.counters import null_to_zero
from trendlens.functions.dates import week_start
from trendlens.operators.joins import join_on
from trendlens.operators.keys import order_by_cardinality
from trendlens.operators.ranking import largest_first, with_row_number
from trendlens.operators.videos import VIDEO_KEYS, video_days, video_timeline_window
from trendlens.scratch import materialize


def compute_daily_turnover(snapshots: DataFrame) -> DataFrame:
    """Count each day's new, returning, retained and dropped videos relative to the dataset's previous list.

    A video is retained if its last-seen date equals the previous list's date, so no set comparison is needed.
    """
    last_seen_counts = (
        video_days(snapshots)
        .withColumn("last_seen", lag("day").over(video_timeline_window()))
        .groupBy("dataset", "day", "last_seen")
        .count()
    )
    daily_stats = last_seen_counts.groupBy("dataset", "day").agg(
        F.sum("count").alias("videos"),
        F.sum(when(isnull("last_seen"), col("count")).otherwise(0)).alias("debuts"),
        F.max("last_seen").alias("most_recent"),
        max_by("count", "last_seen").alias("seen_then"),
    )
    dataset_window = Window.partitionBy("dataset").orderBy("day")
    retained_count = when(
        col("most_recent") == col("previous_day"), col("seen_then")
    ).otherwise(0)
    return daily_stats.withColumns(
        {
            "previous_day": lag("day").over(dataset_window),
            "previous_videos": lag("videos", 1, 0).over(dataset_window),
        }
    ).select(
        "dataset",
        "day",
        "previous_day",
        "videos",
        retained_count.alias("stayed"),
        "debuts",
        (col("videos") - retained_count - col("debuts")).alias("returned"),
        (col("previous_videos") - retained_count).alias("left_list"),
    )


def compute_cohort_retention(snapshots: DataFrame, max_age: int = 28) -> DataFrame:
    """Return retention by age in days for each cohort of videos that first trended in the same week.

    A video is ``at_risk`` at an age only if a list was collected that day, so data gaps do not count as churn.
    """
    trending_counts = materialize(
        video_days(snapshots)
        .withColumn("debut", F.min("day").over(video_timeline_window()))
        .groupBy("dataset", "debut", "day")
        .agg(count("*").alias("trending"))
    )
    cohort_spine = (
        trending_counts.filter(col("day") == col("debut"))
        .withColumnRenamed("trending", "at_risk")
        .withColumn("age", explode(sequence(lit(0), lit(max_age))))
        .withColumn("day", date_add("debut", "age"))
    )
    observed_spine = join_on(
        cohort_spine,
        trending_counts.select("dataset", "day"),
        ["dataset", "day"],
        "left_semi",
    )
    return (
        join_on(observed_spine, trending_counts, ["dataset", "debut", "day"], "left")
        .groupBy("dataset", week_start("debut").alias("cohort_week"), "age")
        .agg(
            F.sum("at_risk").alias("at_risk"),
            null_to_zero(F.sum("trending")).alias("trending"),
        )
        .withColumn("retention", col("trending") / col("at_risk"))
    )


def summarize_video_ranks(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Rank each day's list by views and return each video's first, best and last rank.

    ``best_day`` is the earliest day at the best rank, and ``days_on_top`` counts the days in the top ``k``.
    """
    daily_views = materialize(video_days(snapshots.dropna(subset="views")))
    return (
        with_row_number(
            daily_views, ["dataset", "day"], largest_first("views", "video_id"), "place"
        )
        .groupBy(order_by_cardinality(*VIDEO_KEYS))
        .agg(
            count("*").alias("days"),
            min_by("place", "day").alias("first_place"),
            F.min(
                struct(col("place").alias("best_place"), col("day").alias("best_day"))
            ).alias("best"),
            max_by("place", "day").alias("last_place"),
            count_if(col("place") <= k).alias("days_on_top"),
        )
        .select(
            *VIDEO_KEYS, "days", "first_place", "best.*", "last_place", "days_on_top"
        )
    )
