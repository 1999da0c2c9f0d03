"""Reports that rank channels by views and by trending days. Null channel titles form their own group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trendlens.operators.joins import join_on
from trendlens.operators.ranking import largest_first, with_row_number, top_k
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import CHANNEL_KEYS, latest_rows
from trendlens.plans.overview import Overview
from trendlens.plans.report import Report, date_range_fields
from trendlens.scratch import materialize
from trendlens.sources.document_layout import Level

_RECORD_KEYS = ["dataset", "channel_rank"]


def viewed_channels_report(
    snapshots: DataFrame, k: int = 20, overview: Overview | None = None
) -> Report:
    """Build report 4: the top ``k`` channels per dataset by total views, using each video's latest snapshot.

    A video that changed channels is attributed to the latest one. A channel's date range covers all its snapshots.
    """
    latest = materialize(
        latest_rows(snapshots, overview and overview.videos).select(
            *CHANNEL_KEYS, "video_id", "views"
        )
    )
    totals = latest.groupBy(*CHANNEL_KEYS).agg(
        F.sum("views").alias("total_views"), count("*").alias("latest_rows")
    )
    date_ranges = (
        (overview or Overview.of(snapshots))
        .totals(*CHANNEL_KEYS)
        .drop("rows")
        .toDF(*CHANNEL_KEYS, "start_date", "end_date")
    )
    channels = materialize(
        join_on(date_ranges, _top_channels(totals, "total_views", k), CHANNEL_KEYS)
    )
    videos = materialize(
        lookup_join(latest, channels, CHANNEL_KEYS).withColumnRenamed(
            "channel_title", "channel_name"
        )
    )
    ranked_videos = with_row_number(
        videos, _RECORD_KEYS, largest_first("views", "video_id"), "position"
    )

    report_df = ranked_videos.select(
        *_RECORD_KEYS,
        "channel_name",
        "start_date",
        "end_date",
        "total_views",
        "position",
        "video_id",
        "views"
    )
    channel_fields = [
        ("channel_name", "channel_title"),
        *date_range_fields(),
        "total_views",
    ]
    levels = [
        Level(channels, ["channel_rank"], channel_fields, "videos_views"),
        Level(ranked_videos, ["channel_rank", "position"], ["video_id", "views"]),
    ]
    return Report(
        4, "channels", report_df, levels, channels.select("dataset", "latest_rows")
    )


def trending_channels_report(
    snapshots: DataFrame, k: int = 10, overview: Overview | None = None
) -> Report:
    """Build report 5: the top ``k`` channels per dataset by snapshot count, broken down by video and title.

    Two videos on the same date count as two trending days. A retitled video has one entry per title.
    """
    totals = (
        (overview or Overview.of(snapshots))
        .totals(*CHANNEL_KEYS)
        .withColumnRenamed("rows", "total_trending_days")
    )
    channels = materialize(_top_channels(totals, "total_trending_days", k))
    channel_name = col("channel_title").alias("channel_name")
    videos = materialize(
        lookup_join(snapshots, channels, CHANNEL_KEYS)
        .groupBy(
            *_RECORD_KEYS,
            channel_name,
            "total_trending_days",
            "video_id",
            col("title").alias("video_title")
        )
        .agg(count("*").alias("trending_days"))
    )
    ranked_videos = with_row_number(
        videos,
        _RECORD_KEYS,
        largest_first("trending_days", "video_id", "video_title"),
        "position",
    )

    video_fields = ["video_id", "video_title", "trending_days"]
    report_df = ranked_videos.select(
        *_RECORD_KEYS, "channel_name", "total_trending_days", "position", *video_fields
    )
    channel_fields = [
        ("channel_name", "channel_title"),
        ("total_trending_days", col("total_trending_days").cast("string")),
    ]
    levels = [
        Level(channels, ["channel_rank"], channel_fields, "videos_days"),
        Level(ranked_videos, ["channel_rank", "position"], video_fields),
    ]
    return Report(
        5,
        "channels",
        report_df,
        levels,
        channels.select("dataset", "total_trending_days"),
    )


def _top_channels(totals: DataFrame, metric_col: str, k: int) -> DataFrame:
    return top_k(
        totals,
        ["dataset"],
        largest_first(metric_col, "channel_title"),
        k,
        "channel_rank",
    )
