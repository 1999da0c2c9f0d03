"""Reports that rank videos by trending frequency and by like-to-dislike ratio."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trendlens.functions.counters import POPULAR_MIN_VIEWS, null_to_zero
from trendlens.functions.dates import format_day
from trendlens.operators.extremes import greatest_row
from trendlens.operators.joins import broadcast_if_small, join_on
from trendlens.operators.ranking import (
    ascending,
    descending,
    largest_first,
    with_row_number,
    top_k,
)
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import (
    CATEGORY_KEYS,
    VIDEO_KEYS,
    top_peak_ratios,
    compute_like_ratios,
)
from trendlens.plans.overview import Overview
from trendlens.plans.report import Report
from trendlens.scratch import materialize
from trendlens.sources.categories import with_category_name
from trendlens.sources.document_layout import Level
from trendlens.sources.schema import COUNTER_COLUMNS


def top_videos_report(
    snapshots: DataFrame, k: int = 10, overview: Overview | None = None
) -> Report:
    """Build report 1: the top ``k`` videos per dataset by snapshot count, with their latest metrics and history.

    Duplicates and rows with a null day are counted and included in the history, which is sorted newest first.
    """
    appearances = (overview or Overview.of(snapshots)).videos
    top_videos = materialize(
        top_k(
            appearances,
            ["dataset"],
            largest_first("appearances", "video_id"),
            k,
            "video_rank",
        )
    )
    value_cols = ["day", *COUNTER_COLUMNS, "title", "description"]
    top_snapshots = materialize(
        lookup_join(snapshots.select(*VIDEO_KEYS, *value_cols), top_videos, VIDEO_KEYS)
    )

    latest_cols = [
        "title",
        "description",
        *(f"latest_{name}" for name in COUNTER_COLUMNS),
    ]
    videos = materialize(
        top_snapshots.groupBy("dataset", "video_rank", "video_id", "appearances")
        .agg(greatest_row(*value_cols).alias("latest"))
        .select("*", "latest.*")
        .drop("latest", "day")
        .withColumnsRenamed({name: f"latest_{name}" for name in COUNTER_COLUMNS})
    )
    record_keys = ["dataset", "video_rank"]
    history_entries = top_snapshots.select(*record_keys, "day", *COUNTER_COLUMNS)
    history = with_row_number(
        history_entries, record_keys, descending("day", *COUNTER_COLUMNS), "position"
    )

    report_df = join_on(history, broadcast_if_small(videos), record_keys).select(
        *record_keys,
        "video_id",
        "appearances",
        *latest_cols,
        "position",
        "day",
        *COUNTER_COLUMNS,
    )
    levels = [
        Level(
            videos, ["video_rank"], [("id", "video_id"), *latest_cols], "trending_days"
        ),
        Level(
            history,
            ["video_rank", "position"],
            [("date", format_day("day")), *COUNTER_COLUMNS],
        ),
    ]
    return Report(
        1, "videos", report_df, levels, top_videos.select("dataset", "appearances")
    )


def best_rated_report(
    snapshots: DataFrame,
    categories: DataFrame,
    k: int = 10,
    min_views: int = POPULAR_MIN_VIEWS,
    overview: Overview | None = None,
) -> Report:
    """Build report 6: the ``k`` highest like-to-dislike ratios per category among snapshots above ``min_views``.

    All snapshots tied at a video's peak ratio are ranked, so a video can appear more than once. Categories
    with no qualifying snapshots are still included.
    """
    ratios = compute_like_ratios(snapshots, min_views)
    peak_rows = lookup_join(
        ratios,
        materialize(top_peak_ratios(ratios, k)),
        [*CATEGORY_KEYS, "video_id", "ratio"],
    )
    top_rated = top_k(
        peak_rows,
        CATEGORY_KEYS,
        largest_first("ratio", "video_id", "day", "views", "title"),
        k,
        "position",
    )
    observed_categories = with_category_name(
        (overview or Overview.of(snapshots)).groups.select(*CATEGORY_KEYS).distinct(),
        categories,
    )
    video_fields = ["video_id", "video_title", "ratio_likes_dislikes", "views"]
    report_df = materialize(
        join_on(observed_categories, top_rated, CATEGORY_KEYS, "left")
        .withColumnsRenamed({"title": "video_title", "ratio": "ratio_likes_dislikes"})
        .select(
            *CATEGORY_KEYS,
            "category_name",
            null_to_zero("position").alias("position"),
            *video_fields,
        )
    )

    category_rows = report_df.filter(col("position") <= 1).select(
        *CATEGORY_KEYS, "category_name"
    )
    numbered_categories = with_row_number(
        category_rows, ["dataset"], ascending("category_id"), "category_no"
    )
    videos = join_on(
        report_df.filter(col("position") > 0),
        numbered_categories.drop("category_name"),
        CATEGORY_KEYS,
    ).withColumn("ratio_likes_dislikes", col("ratio_likes_dislikes").cast("string"))
    levels = [
        Level(
            numbered_categories,
            ["category_no"],
            ["category_id", "category_name"],
            "videos",
        ),
        Level(videos, ["category_no", "position"], video_fields),
    ]
    return Report(
        6, "categories", report_df, levels, category_rows.select("dataset", lit(k))
    )
