"""Video-level snapshot transformations shared by several jobs."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trendlens.functions.counters import POPULAR_MIN_VIEWS, like_ratio
from trendlens.operators.extremes import rows_at_max
from trendlens.operators.keys import window_by
from trendlens.operators.ranking import largest_first, top_k

VIDEO_KEYS = ["dataset", "video_id"]
VIDEO_DAY_KEYS = [*VIDEO_KEYS, "day"]
CHANNEL_KEYS = ["dataset", "channel_title"]
CATEGORY_KEYS = ["dataset", "category_id"]


def filter_keyed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null ``video_id`` and ``day``."""
    return snapshots.filter(col("video_id").isNotNull() & col("day").isNotNull())


def video_days(snapshots: DataFrame) -> DataFrame:
    """Return one row per dataset, video and day, with the day's highest ``views``."""
    return (
        filter_keyed_snapshots(snapshots)
        .groupBy(*VIDEO_DAY_KEYS)
        .agg(F.max("views").alias("views"))
    )


def video_timeline_window() -> WindowSpec:
    """Return a window partitioned by dataset and video, ordered by day.

    Use it on data with one row per video and day. Partition size is then bounded by the number of days,
    regardless of how many snapshots share an id.
    """
    return window_by(*VIDEO_KEYS).orderBy("day")


def latest_rows(
    snapshots: DataFrame, snapshot_counts: DataFrame | None = None
) -> DataFrame:
    """Keep all rows from each video's latest day in its dataset, including duplicates; ``ties`` counts them.

    Pass per-video ``snapshot_counts``, if available, to skip the scan that detects hot keys.
    """
    return rows_at_max(
        snapshots.filter(col("video_id").isNotNull()),
        VIDEO_KEYS,
        "day",
        snapshot_counts,
    )


def compute_like_ratios(
    snapshots: DataFrame, min_views: int = POPULAR_MIN_VIEWS
) -> DataFrame:
    """Add the like-to-dislike ``ratio``, keeping only video snapshots above ``min_views`` where it is defined."""
    return snapshots.filter(
        col("video_id").isNotNull()
        & (col("views") > min_views)
        & col("likes").isNotNull()
        & (col("dislikes") != 0)
    ).withColumn("ratio", like_ratio("likes", "dislikes"))


def peak_ratios(like_ratios: DataFrame) -> DataFrame:
    """Return each video's maximum ``ratio`` per dataset and category from :func:`compute_like_ratios` output."""
    return like_ratios.groupBy(*CATEGORY_KEYS, "video_id").agg(
        F.max("ratio").alias("ratio")
    )


def top_peak_ratios(like_ratios: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` :func:`peak_ratios` per category.

    Every video has at least one row at its peak ratio, so a category's top ``k`` peak rows come from these videos.
    """
    return top_k(
        peak_ratios(like_ratios),
        CATEGORY_KEYS,
        largest_first("ratio", "video_id"),
        k,
        "_rank",
    ).drop("_rank")
