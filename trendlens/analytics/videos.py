"""Per-video trending analytics: history, latest state, streaks, attribute versions and peak like ratio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lag,
    lead,
    min_by,
    sort_array,
    struct,
)

from trendlens.functions.counters import POPULAR_MIN_VIEWS
from trendlens.operators.expansion import run_length_decode
from trendlens.operators.extremes import greatest_row, rows_at_max
from trendlens.operators.joins import broadcast_if_small, join_on
from trendlens.operators.keys import order_by_cardinality, window_by
from trendlens.operators.ranking import (
    ascending,
    descending,
    with_row_number,
    with_running_total,
)
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import (
    CATEGORY_KEYS,
    VIDEO_KEYS,
    VIDEO_DAY_KEYS,
    latest_rows,
    compute_like_ratios,
    filter_keyed_snapshots,
    video_days,
    video_timeline_window,
)
from trendlens.scratch import materialize
from trendlens.sources.categories import with_category_name
from trendlens.sources.schema import COUNTER_COLUMNS


def build_histories(snapshots: DataFrame) -> DataFrame:
    """Return one row per dataset and video, with its latest attributes and its ``history``, newest first.

    The history is an array with one entry per snapshot. Use :func:`get_history_entries` to get it as rows.
    """
    entry_cols = ["day", *COUNTER_COLUMNS]
    entry_counts = sort_array(
        collect_list(struct(struct(*entry_cols).alias("entry"), "times")), asc=False
    )
    return (
        _count_history_entries(snapshots)
        .groupBy(order_by_cardinality(*VIDEO_KEYS))
        .agg(
            F.sum("times").alias("appearances"),
            F.min("day").alias("first_day"),
            greatest_row(*entry_cols, "title", "description").alias("latest"),
            run_length_decode(entry_counts, "entry", "times").alias("history"),
        )
        .select(
            *VIDEO_KEYS,
            "appearances",
            "first_day",
            col("latest.day").alias("last_day"),
            "latest.title",
            "latest.description",
            col("latest.views").alias("latest_views"),
            "history",
        )
    )


def _count_history_entries(snapshots: DataFrame) -> DataFrame:
    """Count identical history entries, so map-side aggregation collapses duplicates before the shuffle."""
    texts = greatest_row("title", "description").alias("texts")
    entries = snapshots.dropna(subset="video_id").groupBy(
        order_by_cardinality(*VIDEO_DAY_KEYS, *COUNTER_COLUMNS)
    )
    return entries.agg(count("*").alias("times"), texts).select("*", "texts.*")


def get_history_entries(snapshots: DataFrame) -> DataFrame:
    """Return the :func:`build_histories` entries as numbered rows, which supports histories of any length."""
    entry_cols = ["day", *COUNTER_COLUMNS]
    entries = materialize(
        snapshots.dropna(subset="video_id").select(*VIDEO_KEYS, *entry_cols)
    )
    return with_row_number(
        entries, VIDEO_KEYS, descending(*entry_cols), "position"
    ).select(*VIDEO_KEYS, "position", *entry_cols)


def get_latest_snapshots(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Return all rows on each video's latest day, with category names and the row count, ``rows_on_day``."""
    latest = latest_rows(snapshots).withColumnRenamed("ties", "rows_on_day")
    attributes = [
        "title",
        "channel_title",
        "category_id",
        "category_name",
        "views",
        "likes",
        "dislikes",
    ]
    return with_category_name(latest, categories).select(
        *VIDEO_DAY_KEYS, *attributes, "rows_on_day"
    )


def find_streaks(snapshots: DataFrame) -> DataFrame:
    """Group each video's consecutive days into streaks; ``days_away`` is the gap since the previous streak."""
    days_away = datediff("day", lag("day").over(video_timeline_window())) - 1
    starts_streak = isnull("days_away") | (col("days_away") > 0)
    return (
        video_days(snapshots)
        .withColumn("days_away", days_away.cast("long"))
        .withColumn("streak_no", count_if(starts_streak).over(video_timeline_window()))
        .groupBy(*VIDEO_KEYS, "streak_no")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("days"),
            min_by("days_away", "day").alias("days_away"),
            F.max("views").alias("peak_views"),
        )
    )


def build_attribute_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, channel and category.

    If a day has several rows, the one with the most views is used. ``valid_to`` is exclusive.
    """
    attributes = ["title", "channel_title", "category_id"]
    state = greatest_row("views", *attributes).dropFields("views").alias("state")
    is_new = ~col("state").eqNullSafe(lag("state").over(video_timeline_window()))
    next_start = lead("valid_from").over(window_by(*VIDEO_KEYS).orderBy("version"))
    return (
        filter_keyed_snapshots(snapshots)
        .groupBy(order_by_cardinality(*VIDEO_DAY_KEYS))
        .agg(state)
        .withColumn("is_new", is_new)
        .withColumn("version", count_if("is_new").over(video_timeline_window()))
        .groupBy(*VIDEO_KEYS, "version", "state")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
        .select(
            *VIDEO_KEYS,
            "version",
            "state.*",
            "valid_from",
            next_start.alias("valid_to"),
            "days_seen",
        )
    )


def find_peak_like_ratios(
    snapshots: DataFrame, min_views: int = POPULAR_MIN_VIEWS
) -> DataFrame:
    """Return the snapshots on which each popular video's like-to-dislike ratio peaked within a category.

    ``percentile`` is the fraction of the category's videos with an equal or lower peak.
    """
    video_keys = [*CATEGORY_KEYS, "video_id"]
    peak_rows = materialize(
        rows_at_max(
            compute_like_ratios(snapshots, min_views), video_keys, "ratio"
        ).select(*video_keys, "day", "title", "views", "ratio")
    )
    histogram = materialize(
        peak_rows.groupBy(*CATEGORY_KEYS, "ratio").agg(
            count_distinct("video_id").alias("count")
        )
    )
    category_sizes = materialize(
        histogram.groupBy(*CATEGORY_KEYS).agg(F.sum("count").alias("videos"))
    )
    cumulative_counts = with_running_total(
        histogram, CATEGORY_KEYS, ascending("ratio"), col("count"), "no_higher"
    )
    percentiles = join_on(
        cumulative_counts, broadcast_if_small(category_sizes), CATEGORY_KEYS
    ).select(
        *CATEGORY_KEYS, "ratio", (col("no_higher") / col("videos")).alias("percentile")
    )
    return lookup_join(peak_rows, materialize(percentiles), [*CATEGORY_KEYS, "ratio"])
