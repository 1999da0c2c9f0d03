"""Category analytics: weekly rankings, usage against the regional lookup, and channel concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    desc,
    first,
    isnull,
    row_number,
    struct,
    when,
)

from trendlens.functions.counters import null_to_zero
from trendlens.functions.names import extract_region
from trendlens.operators.growth import (
    VIDEO_WEEK_KEYS,
    WEEK_KEYS,
    category_growth,
    category_order,
    aggregate_daily_totals,
    merge_daily_totals,
    update_category_growth,
    video_week_growth,
    with_top_category,
)
from trendlens.operators.joins import broadcast_if_small, join_on
from trendlens.operators.periods import date_bounds, period_spine
from trendlens.operators.videos import CATEGORY_KEYS
from trendlens.scratch import materialize
from trendlens.sources.categories import with_category_name


def rank_categories_by_week(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank categories by view growth within each week, including each one's gap to the top category."""
    totals = category_growth(
        video_week_growth(aggregate_daily_totals(snapshots)), count("*").alias("videos")
    )
    rank_window = Window.partitionBy(*WEEK_KEYS).orderBy(*category_order())
    return with_category_name(totals, categories).select(
        *WEEK_KEYS,
        row_number().over(rank_window).cast("long").alias("category_rank"),
        "category_id",
        "category_name",
        "pairs",
        "videos",
        "total_views",
        (first("total_views").over(rank_window) - col("total_views")).alias(
            "behind_winner"
        ),
    )


def find_restated_weeks(snapshots: DataFrame, late_snapshots: DataFrame) -> DataFrame:
    """Return the published weeks whose top category or its metrics change after adding ``late_snapshots``.

    Only weeks with late-arriving rows are computed, and only the affected videos are recomputed.
    """
    late_daily = materialize(aggregate_daily_totals(late_snapshots))
    published_weeks = period_spine(date_bounds(snapshots), "week", "week_start").select(
        WEEK_KEYS
    )
    affected_weeks = materialize(
        join_on(
            published_weeks,
            late_daily.select(WEEK_KEYS).distinct(),
            WEEK_KEYS,
            "left_semi",
        )
    )
    existing_daily = materialize(
        join_on(
            aggregate_daily_totals(snapshots),
            broadcast_if_small(affected_weeks),
            WEEK_KEYS,
            "left_semi",
        )
    )

    old_totals = materialize(category_growth(video_week_growth(existing_daily)))
    affected_daily = join_on(
        existing_daily, late_daily.select(VIDEO_WEEK_KEYS), VIDEO_WEEK_KEYS, "left_semi"
    )
    new_totals = update_category_growth(
        old_totals, affected_daily, merge_daily_totals(affected_daily, late_daily)
    )

    def get_top_categories(totals: DataFrame, version: str) -> DataFrame:
        top_category = struct(
            "category_id", "total_views", col("number_of_videos").alias("videos")
        )
        return with_top_category(affected_weeks, totals).select(
            *WEEK_KEYS, top_category.alias(version)
        )

    fields = ["category_id", "total_views", "videos"]
    return (
        join_on(
            get_top_categories(old_totals, "old"),
            get_top_categories(new_totals, "new"),
            WEEK_KEYS,
        )
        .filter(col("old") != col("new"))
        .select(
            *WEEK_KEYS,
            *(
                col(version)[name].alias(f"{version}_{name}")
                for version in ("old", "new")
                for name in fields
            ),
            (~col("old.category_id").eqNullSafe(col("new.category_id"))).alias(
                "winner_changed"
            ),
        )
    )


def classify_category_usage(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Classify each dataset's categories against its regional lookup as ``matched``, ``unlisted`` or ``unused``."""
    join_keys = ["dataset", "category_key"]
    usage = materialize(
        snapshots.groupBy(*CATEGORY_KEYS)
        .agg(count("*").alias("snapshots"), count_distinct("video_id").alias("videos"))
        .withColumn("category_key", col("category_id").cast("string"))
    )
    lookup = (
        usage.select("dataset", extract_region("dataset").alias("region"))
        .distinct()
        .join(categories, "region")
    )
    status = (
        when(isnull("snapshots"), "unused")
        .when(isnull("region"), "unlisted")
        .otherwise("matched")
    )
    counts = [null_to_zero(name).alias(name) for name in ("snapshots", "videos")]
    return join_on(usage, lookup, join_keys, "full").select(
        *join_keys, "category_name", status.alias("status"), *counts
    )


def compute_channel_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute channel concentration per category: top share, HHI, channels covering half the rows, and Gini.

    Channels with the same number of trending days are grouped into a tier. A category with n rows has fewer
    than sqrt(2n) tiers, so its tiers can safely be sorted in a single task, unlike its channels.
    """
    tiers = (
        snapshots.dropna(subset="channel_title")
        .groupBy(*CATEGORY_KEYS, "channel_title")
        .agg(count("*").alias("days"))
        .groupBy(*CATEGORY_KEYS, "days")
        .agg(count("*").alias("size"), F.sum("days").alias("tier_days"))
    )
    running_window = Window.partitionBy(*CATEGORY_KEYS).orderBy(desc("days"))
    category_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tiers_with_totals = tiers.withColumns(
        {
            "channels": F.sum("size").over(category_window),
            "trending_days": F.sum("tier_days").over(category_window),
            "above": F.sum("size").over(running_window) - col("size"),
            "days_above": F.sum("tier_days").over(running_window) - col("tier_days"),
        }
    )
    share = col("days") / col("trending_days")
    channels_below = col("channels") - col("above") - col("size")
    channels_needed = ceil(
        (col("trending_days") - 2 * col("days_above")) / (2 * col("days"))
    )
    channels_for_half = when(
        channels_needed.between(1, col("size")), col("above") + channels_needed
    )
    gini_numerator = F.sum(
        col("tier_days").cast("decimal(18,0)") * (channels_below - col("above"))
    ).cast("double")
    return tiers_with_totals.groupBy(*CATEGORY_KEYS, "channels", "trending_days").agg(
        F.max(share).alias("top_share"),
        F.sum(col("size") * share * share).alias("hhi"),
        F.max(channels_for_half).alias("channels_for_half"),
        (gini_numerator / col("channels") / col("trending_days")).alias("gini"),
    )
