"""Channel analytics over time and across regions. Channels are identified by title only; null is a valid key."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from trendlens.functions.dates import month_start, period_starts, week_start
from trendlens.functions.names import extract_region
from trendlens.functions.tags import tag_tokens
from trendlens.operators.extremes import greatest_row, rows_at_max
from trendlens.operators.growth import WEEK_KEYS
from trendlens.operators.joins import broadcast_if_small, join_on
from trendlens.operators.keys import window_by
from trendlens.operators.ranking import (
    ascending,
    descending,
    largest_first,
    with_row_number,
    top_k,
)
from trendlens.operators.videos import (
    CHANNEL_KEYS,
    VIDEO_KEYS,
    latest_rows,
    filter_keyed_snapshots,
)
from trendlens.scratch import materialize

_ROLLING_DAYS = 7


def totals(snapshots: DataFrame) -> DataFrame:
    """Return each channel's trending days, video count, date range, latest views, and ranks by views and days."""
    entries = snapshots.groupBy(*CHANNEL_KEYS, "video_id", "title").agg(
        count("*").alias("days"),
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
    )
    activity = entries.groupBy(*CHANNEL_KEYS).agg(
        F.sum("days").alias("trending_days"),
        count_distinct("video_id").alias("videos"),
        count("*").alias("entries"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    )
    views = (
        latest_rows(snapshots)
        .groupBy(*CHANNEL_KEYS)
        .agg(F.sum("views").alias("total_views"))
    )
    channels = materialize(join_on(activity, views, CHANNEL_KEYS, "left"))
    ranked_by_views = with_row_number(
        channels,
        ["dataset"],
        largest_first("total_views", "channel_title"),
        "views_rank",
    )
    return with_row_number(
        ranked_by_views,
        ["dataset"],
        largest_first("trending_days", "channel_title"),
        "days_rank",
    )


def get_channel_snapshots(
    snapshots: DataFrame, channel: str, first_day: date, last_day: date
) -> DataFrame:
    """Return a channel's snapshots in an inclusive date range, numbered newest first within each dataset."""
    predicate = (col("channel_title") == channel) & col("day").between(
        first_day, last_day
    )
    output_columns = ["day", "video_id", "title", "views"]
    channel_snapshots = materialize(
        snapshots.filter(predicate).select("dataset", *output_columns, "tags")
    )
    newest_first = descending("day", "views") + ascending("video_id", "title", "tags")
    return with_row_number(
        channel_snapshots, ["dataset"], newest_first, "position"
    ).select(
        "dataset",
        "position",
        *output_columns,
        tag_tokens(col("tags")).alias("tag_list"),
    )


def compute_rolling_week_stats(snapshots: DataFrame) -> DataFrame:
    """Return the rolling seven-day row count, distinct video count and row share for each day a channel trends.

    The distinct count is a running sum of deltas, which avoids collecting sets. Each video-day emits +1 on
    that day and -1 seven days later or on the video's next trending day, whichever comes first.
    """
    daily_counts = materialize(
        snapshots.dropna(subset="day")
        .groupBy(*CHANNEL_KEYS, "video_id", "day")
        .agg(count("*").alias("snapshots"))
    )
    next_day = lead("day").over(window_by(*CHANNEL_KEYS, "video_id").orderBy("day"))
    has_video_id = isnotnull("video_id").cast("long")
    entry_event = struct("day", "snapshots", has_video_id.alias("change"))
    exit_event = struct(
        col("until").alias("day"),
        lit(0).alias("snapshots"),
        (-has_video_id).alias("change"),
    )

    def count_rolling_snapshots(*partition_keys: str) -> Column:
        rolling_window = (
            window_by(*partition_keys)
            .orderBy("day_no")
            .rangeBetween(1 - _ROLLING_DAYS, 0)
        )
        return F.sum("snapshots").over(rolling_window)

    channel_stats = (
        daily_counts.withColumn(
            "until", least(next_day, date_add("day", _ROLLING_DAYS))
        )
        .select(*CHANNEL_KEYS, inline(array(entry_event, exit_event)))
        .groupBy(*CHANNEL_KEYS, "day")
        .agg(F.sum("snapshots").alias("snapshots"), F.sum("change").alias("change"))
        .withColumn("day_no", unix_date("day"))
        .select(
            *CHANNEL_KEYS,
            "day",
            "snapshots",
            count_rolling_snapshots(*CHANNEL_KEYS).alias("snapshots_7d"),
            F.sum("change")
            .over(window_by(*CHANNEL_KEYS).orderBy("day_no"))
            .alias("videos_7d"),
        )
        .filter(col("snapshots") > 0)
    )
    dataset_totals = materialize(
        daily_counts.groupBy("dataset", "day")
        .agg(F.sum("snapshots").alias("snapshots"))
        .withColumn("day_no", unix_date("day"))
        .select("dataset", "day", count_rolling_snapshots("dataset").alias("all_rows"))
    )
    share = col("snapshots_7d") / col("all_rows")
    with_totals = join_on(
        channel_stats, broadcast_if_small(dataset_totals), ["dataset", "day"]
    )
    return with_totals.withColumn("share_7d", share).drop("all_rows")


def rank_channels_by_week(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` channels by row count, with the prior week's rank and weeks in the top ``k``."""
    weekly_counts = materialize(
        snapshots.dropna(subset="day")
        .groupBy("dataset", week_start("day").alias("week_start"), "channel_title")
        .agg(count("*").alias("trending_days"))
    )
    channel_window = window_by(*CHANNEL_KEYS).orderBy("week_start")
    trended_last_week = lag("week_start").over(channel_window) == date_sub(
        "week_start", 7
    )
    previous_rank = when(trended_last_week, lag("channel_rank").over(channel_window))
    is_top_k = col("channel_rank") <= k
    return (
        with_row_number(
            weekly_counts,
            WEEK_KEYS,
            largest_first("trending_days", "channel_title"),
            "channel_rank",
        )
        .select(
            *WEEK_KEYS,
            "channel_rank",
            "channel_title",
            "trending_days",
            previous_rank.alias("previous_rank"),
            (previous_rank - col("channel_rank")).alias("places_gained"),
            count_if(is_top_k).over(channel_window).alias("weeks_on_chart"),
        )
        .filter(is_top_k)
    )


def rank_channels_at_month_end(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """Return each dataset's top ``k`` channels by views as of each month end.

    A video's latest rows in a month are forward-filled until the next month it trends. Videos with the same
    validity interval are pre-aggregated, so the explode by month runs per channel rather than per video.
    """
    video_month_keys = [*VIDEO_KEYS, "month"]
    with_month = snapshots.dropna(subset="video_id").withColumn(
        "month", month_start("day")
    )
    latest_views = materialize(
        rows_at_max(with_month, video_month_keys, "day")
        .groupBy(*video_month_keys, "channel_title")
        .agg(F.sum("views").alias("views"))
    )
    next_month = lead("month").over(window_by(*VIDEO_KEYS).orderBy("month"))
    validity_intervals = (
        latest_views.select(video_month_keys)
        .distinct()
        .withColumn("until", add_months(next_month, -1))
    )
    final_months = materialize(
        latest_views.groupBy("dataset").agg(F.max("month").alias("final_month"))
    )
    interval_totals = (
        join_on(latest_views, validity_intervals, video_month_keys)
        .groupBy(*CHANNEL_KEYS, "month", "until")
        .agg(F.sum("views").alias("views"), count("*").alias("videos"))
    )
    month_end_totals = (
        join_on(interval_totals, broadcast_if_small(final_months), ["dataset"])
        .withColumn(
            "month",
            explode(period_starts("month", coalesce("until", "final_month"), "month")),
        )
        .groupBy(*CHANNEL_KEYS, F.last_day("month").alias("as_of"))
        .agg(F.sum("views").alias("total_views"), F.sum("videos").alias("videos"))
    )
    ranked = top_k(
        month_end_totals, ["dataset", "as_of"], _order_by_views(), k, "channel_rank"
    )
    return ranked.select(
        "dataset", "as_of", "channel_rank", "channel_title", "total_views", "videos"
    )


def rank_channels_globally(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` channels by views across all datasets, with their regions. Each video counts once."""
    videos = (
        filter_keyed_snapshots(snapshots.dropna(subset="views"))
        .groupBy("video_id")
        .agg(
            greatest_row("day", "views", "channel_title").alias("latest"),
            collect_set(extract_region("dataset")).alias("regions"),
        )
    )
    is_first_region = col("index") == 0
    channels = (
        videos.select("latest.*", posexplode("regions").alias("index", "region"))
        .groupBy("channel_title")
        .agg(
            F.sum(when(is_first_region, col("views"))).alias("total_views"),
            count_if(is_first_region).alias("videos"),
            sort_array(collect_set("region")).alias("regions"),
        )
    )
    return top_k(channels, [], _order_by_views(), k, "channel_rank").select(
        "channel_rank", *channels.columns
    )


def _order_by_views() -> list[Column]:
    return largest_first("total_views", "channel_title")
