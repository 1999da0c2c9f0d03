"""Per-tag analytics: inverted index, growth, view rankings, distinctive tags, spelling variants and change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    size,
    sort_array,
    when,
    xxhash64,
)

from trendlens.functions.dates import month_start
from trendlens.functions.tags import fold_tag, tag_set
from trendlens.operators.extremes import greatest_row, argmax_name
from trendlens.operators.joins import join_on
from trendlens.operators.keys import order_by_cardinality, window_by
from trendlens.operators.ranking import largest_first, top_k
from trendlens.operators.skew import lookup_join
from trendlens.operators.tag_index import (
    MONTH_KEYS,
    MONTH_TAG_KEYS,
    explode_tags,
    monthly_tag_texts,
    collect_sorted_ids,
    tag_postings,
)
from trendlens.operators.videos import (
    VIDEO_KEYS,
    VIDEO_DAY_KEYS,
    filter_keyed_snapshots,
    video_timeline_window,
)
from trendlens.scratch import materialize


def build_monthly_index(snapshots: DataFrame) -> DataFrame:
    """Build a monthly inverted index from each tag to an array of its video ids, with one entry per use.

    Each array is held in a single row. :func:`build_monthly_postings` returns the same index as separate rows.
    """
    aggregations = [
        F.sum("uses").alias("uses"),
        count("video_id").alias("videos"),
        collect_sorted_ids("uses").alias("video_ids"),
    ]
    return (
        build_monthly_postings(snapshots)
        .groupBy(order_by_cardinality(*MONTH_TAG_KEYS))
        .agg(*aggregations)
        .select(*MONTH_TAG_KEYS, "uses", "videos", "video_ids")
    )


def build_monthly_postings(snapshots: DataFrame) -> DataFrame:
    """Return one row per month, tag and video with its ``uses``, so that a tag can have any number of videos."""
    return (
        tag_postings(monthly_tag_texts(snapshots))
        .groupBy(*MONTH_TAG_KEYS, "video_id")
        .agg(count("*").alias("uses"))
    )


def find_rising_tags(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` tags by gain in video count, skipping months whose previous month has no data."""
    keyed_snapshots = filter_keyed_snapshots(snapshots)
    video_counts = (
        explode_tags(monthly_tag_texts(keyed_snapshots))
        .groupBy(*MONTH_TAG_KEYS)
        .agg(count_distinct("video_id").alias("videos"))
    )
    tag_window = window_by("dataset", "tag").orderBy("month")
    used_last_month = lag("month").over(tag_window) == add_months("month", -1)
    gains = (
        video_counts.withColumn(
            "previous_videos",
            when(used_last_month, lag("videos").over(tag_window)).otherwise(0),
        )
        .withColumn("gain", col("videos") - col("previous_videos"))
        .filter(col("gain") > 0)
    )
    months_with_baseline = keyed_snapshots.select(
        "dataset", add_months(month_start("day"), 1).alias("month")
    ).distinct()
    ranked = top_k(gains, MONTH_KEYS, largest_first("gain", "tag"), k, "tag_rank")
    return join_on(ranked, months_with_baseline, MONTH_KEYS).select(
        *MONTH_KEYS, "tag_rank", "tag", "videos", "previous_videos", "gain"
    )


def rank_tags_by_views(snapshots: DataFrame, k: int = 20) -> DataFrame:
    """Return each dataset's top ``k`` tags by total views, using the latest snapshot of each video."""
    latest_snapshots = (
        filter_keyed_snapshots(snapshots.dropna(subset="views"))
        .groupBy(order_by_cardinality(*VIDEO_KEYS))
        .agg(greatest_row("day", "views", "tags", "channel_title").alias("latest"))
        .select(
            *VIDEO_KEYS,
            "latest.views",
            "latest.channel_title",
            tag_set(col("latest.tags")).alias("tags")
        )
    )
    video_tags = materialize(latest_snapshots).withColumn("tag", explode("tags"))
    totals = video_tags.groupBy("dataset", "tag").agg(
        F.sum("views").alias("total_views"), count("*").alias("videos")
    )
    top_tags = materialize(
        top_k(totals, ["dataset"], largest_first("total_views", "tag"), k, "tag_rank")
    )
    return (
        lookup_join(video_tags, top_tags, ["dataset", "tag"])
        .groupBy("dataset", "tag_rank", "tag", "total_views", "videos")
        .agg(
            count_distinct("channel_title").alias("channels"),
            argmax_name("views", "video_id").alias("top_video_id"),
        )
    )


def find_distinctive_tags(
    snapshots: DataFrame, k: int = 10, min_videos: int = 2
) -> DataFrame:
    """Return each category's top ``k`` tags, scored by frequency and specificity to the category.

    ``score`` is the tag's video count in the category, multiplied by the category's share of all videos with that tag.
    """
    tag_strings = snapshots.dropna(subset=["video_id", "category_id"]).select(
        "category_id", "video_id", "tags"
    )
    video_counts = (
        explode_tags(tag_strings.distinct())
        .groupingSets([["tag", "category_id"], ["tag"]], "tag", "category_id")
        .agg(count_distinct("video_id").alias("videos"))
    )
    scored = (
        video_counts.withColumn("tag_videos", F.max("videos").over(window_by("tag")))
        .filter(isnotnull("category_id") & (col("videos") >= min_videos))
        .withColumn(
            "score", col("videos").cast("double") * col("videos") / col("tag_videos")
        )
    )
    ranked = top_k(
        scored, ["category_id"], largest_first("score", "tag"), k, "tag_rank"
    )
    return ranked.select(
        "category_id", "tag_rank", "tag", "videos", "tag_videos", "score"
    )


def find_spelling_variants(snapshots: DataFrame) -> DataFrame:
    """Group tags that differ only in case or spaces, which the monthly ranking counts separately."""
    tag_strings = (
        snapshots.dropna(subset="video_id").select("video_id", "tags").distinct()
    )
    video_counts = (
        explode_tags(tag_strings)
        .withColumn("folded", fold_tag(col("tag")))
        .groupingSets([["folded", "tag"], ["folded"]], "folded", "tag")
        .agg(count_distinct("video_id").alias("videos"))
        .withColumn(
            "spelling_videos", when(isnotnull("tag"), col("videos")).otherwise(0)
        )
    )
    return (
        video_counts.groupBy("folded")
        .agg(
            sort_array(collect_list("tag")).alias("spellings"),
            F.max("videos").alias("videos"),
            argmax_name("spelling_videos", "tag").alias("main_spelling"),
            F.max("spelling_videos").alias("main_videos"),
        )
        .filter((col("folded") != "") & (size("spellings") > 1))
    )


def detect_tag_changes(snapshots: DataFrame) -> DataFrame:
    """Return the days on which a video's tag set differs from that of its previous trending day.

    The tag string is unchanged on most days. A hash comparison filters those out, so only the rest are exploded.
    """
    tag_strings = (
        filter_keyed_snapshots(snapshots)
        .dropna(subset="tags")
        .select(*VIDEO_DAY_KEYS, "tags")
    )
    tags_hash = xxhash64("tags")
    unambiguous_hash = when(F.min(tags_hash) == F.max(tags_hash), F.min(tags_hash))
    is_unchanged = col("only_text") == lag("only_text").over(video_timeline_window())
    candidate_days = materialize(
        tag_strings.groupBy(*VIDEO_DAY_KEYS)
        .agg(unambiguous_hash.alias("only_text"))
        .withColumns(
            {
                "previous_day": lag("day").over(video_timeline_window()),
                "repeats": is_unchanged,
            }
        )
        .filter(isnotnull("previous_day") & ~col("repeats").eqNullSafe(True))
        .select(
            *VIDEO_DAY_KEYS,
            "previous_day",
            explode(array("day", "previous_day")).alias("seen")
        )
    )
    candidate_tag_strings = lookup_join(
        tag_strings.withColumnRenamed("day", "seen"),
        candidate_days,
        [*VIDEO_KEYS, "seen"],
    )
    is_current_day = col("seen") == col("day")
    tag_presence = (
        explode_tags(candidate_tag_strings)
        .groupBy(*VIDEO_DAY_KEYS, "previous_day", "tag")
        .agg(
            bool_or(is_current_day).alias("now"),
            bool_or(~is_current_day).alias("before"),
        )
    )

    def collect_tags_where(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("tag"))))

    return (
        tag_presence.groupBy(*VIDEO_DAY_KEYS, "previous_day")
        .agg(
            collect_tags_where(~col("before")).alias("added"),
            collect_tags_where(~col("now")).alias("removed"),
            count_if(col("now") & col("before")).alias("kept"),
        )
        .filter(size("added") + size("removed") > 0)
    )
