"""Query entry points that run each analysis with default parameters on the Parquet tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trendlens.analytics import (
    categories,
    channels,
    correlations,
    links,
    lists,
    networks,
    quality,
    regions,
    sketches,
    tag_sets,
    tags,
    videos,
    views,
)
from trendlens.scratch import scratch_path, write_table
from trendlens.sources.schema import to_snapshots
from trendlens.sources.tables import (
    read_categories,
    read_deliveries,
    read_records,
    read_snapshots,
)


def video_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's appearances, date range, latest attributes and ordered history."""
    return videos.build_histories(read_snapshots(spark, data_dir))


def video_history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's snapshots as numbered rows, newest first."""
    return videos.get_history_entries(read_snapshots(spark, data_dir))


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from each video's latest trending day, with category names."""
    return videos.get_latest_snapshots(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks of consecutive trending days and the gaps between them."""
    return videos.find_streaks(read_snapshots(spark, data_dir))


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each video's title, channel and category, with their effective dates."""
    return videos.build_attribute_versions(read_snapshots(spark, data_dir))


def peak_ratio_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots where popular videos reached their peak like ratio, compared within their category."""
    return videos.find_peak_like_ratios(read_snapshots(spark, data_dir))


def daily_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view gains between trending days, flagging counters that decreased."""
    return views.compute_daily_gains(read_snapshots(spark, data_dir))


def weekly_video_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's view growth from its first to its last trending day of each week."""
    return views.get_weekly_growth_pairs(read_snapshots(spark, data_dir))


def view_gain_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a video's view gain or loss is an outlier for its age."""
    return views.find_gain_outliers(read_snapshots(spark, data_dir))


def view_growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one power curve per category to view growth after a video first trends."""
    return views.fit_growth_curves(read_snapshots(spark, data_dir))


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations between views, likes and dislikes per dataset and category."""
    return correlations.compute_counter_correlations(read_snapshots(spark, data_dir))


def daily_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily turnover of each trending list: new, returning, retained and dropped videos."""
    return lists.compute_daily_turnover(read_snapshots(spark, data_dir))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention over 28 days for each weekly cohort of newly trending videos."""
    return lists.compute_cohort_retention(read_snapshots(spark, data_dir))


def video_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's first, best and last daily rank by views."""
    return lists.summarize_video_ranks(read_snapshots(spark, data_dir))


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's trending days, videos, dates and views, with its position in both rankings."""
    return channels.totals(read_snapshots(spark, data_dir))


def channel_date_range_lookup(
    spark: SparkSession,
    data_dir: str,
    channel: str = "Zorvelu Daily",
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Return one channel's snapshots within a date range, newest first, with tags as arrays."""
    return channels.get_channel_snapshots(
        read_snapshots(spark, data_dir), channel, first_day, last_day
    )


def channel_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's appearances and share of the trending list over a rolling seven-day window."""
    return channels.compute_rolling_week_stats(read_snapshots(spark, data_dir))


def weekly_channel_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten channels, with the previous week's rank and weeks on the chart."""
    return channels.rank_channels_by_week(read_snapshots(spark, data_dir))


def month_end_channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty channels by views as of each month end."""
    return channels.rank_channels_at_month_end(read_snapshots(spark, data_dir))


def global_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty channels by views across all regions, counting each video once."""
    return channels.rank_channels_globally(read_snapshots(spark, data_dir))


def weekly_category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by view growth for each week."""
    return categories.rank_categories_by_week(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )


def late_data_week_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top categories that change once late-arriving snapshots from the feed are included."""
    late_snapshots = to_snapshots(read_deliveries(spark, data_dir))
    return categories.find_restated_weeks(
        read_snapshots(spark, data_dir), late_snapshots
    )


def category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the categories used in each dataset with those listed for its region."""
    return categories.classify_category_usage(
        read_snapshots(spark, data_dir), read_categories(spark, data_dir)
    )


def category_channel_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's trending days are among its channels."""
    return categories.compute_channel_concentration(read_snapshots(spark, data_dir))


def monthly_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full monthly inverted index from tags to videos."""
    return tags.build_monthly_index(read_snapshots(spark, data_dir))


def monthly_tag_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly inverted index as postings, with one row per month, tag and video."""
    return tags.build_monthly_postings(read_snapshots(spark, data_dir))


def rising_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten tags by month-over-month gain in video count."""
    return tags.find_rising_tags(read_snapshots(spark, data_dir))


def most_viewed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's top twenty tags by total video views."""
    return tags.rank_tags_by_views(read_snapshots(spark, data_dir))


def category_signature_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten tags, scored by frequency and specificity to the category."""
    return tags.find_distinctive_tags(read_snapshots(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of tags that differ only in case or spaces."""
    return tags.find_spelling_variants(read_snapshots(spark, data_dir))


def tag_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags added to or removed from videos while they were trending."""
    return tags.detect_tag_changes(read_snapshots(spark, data_dir))


def tag_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their lift."""
    return tag_sets.compute_pair_lift(read_snapshots(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four tags."""
    return tag_sets.find_frequent_tag_sets(read_snapshots(spark, data_dir))


def approx_related_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video pairs whose tag sets have a Jaccard similarity of at least 0.7."""
    return tag_sets.find_related_videos(read_snapshots(spark, data_dir))


def description_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts linked from descriptions, with video and channel counts."""
    return links.count_linked_hosts(read_snapshots(spark, data_dir))


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared video count and Jaccard similarity of each pair of datasets."""
    return regions.compute_dataset_overlap(read_snapshots(spark, data_dir))


def cross_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions where videos trend first, the regions that follow, and the lag in days."""
    return regions.compute_regional_spread(read_snapshots(spark, data_dir))


def region_category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots, videos and channels by region, category and month, with all subtotals."""
    return regions.compute_dashboard_totals(read_snapshots(spark, data_dir))


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, invalid and distinct value counts per dataset and column."""
    return quality.profile_columns(read_records(spark, data_dir))


def repeated_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos listed more than once on a day, distinguishing exact duplicates from conflicting rows."""
    return quality.find_duplicate_snapshots(read_snapshots(spark, data_dir))


def frozen_counter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three or more trending days on which a video's view count was unchanged."""
    return quality.find_stale_counters(read_snapshots(spark, data_dir))


def damaged_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest replacements for null or invalid video ids where channel and title match exactly one valid id."""
    return quality.find_recoverable_ids(read_snapshots(spark, data_dir))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every week and month of each dataset, with the days that have no snapshots."""
    return quality.find_calendar_gaps(read_snapshots(spark, data_dir))


def approx_distinct_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct videos, channels and tags from monthly sketches, which are written to ``output_dir``."""
    monthly_sketches = sketches.build_reach_sketches(read_snapshots(spark, data_dir))
    return sketches.estimate_reach(
        write_table(monthly_sketches, output_dir or scratch_path(spark, "reach"))
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view percentiles per dataset and category."""
    return sketches.estimate_view_quantiles(read_snapshots(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's most frequent tags (heavy hitters), with estimated counts."""
    return sketches.find_heavy_hitter_tags(read_snapshots(spark, data_dir))


def channel_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel names that share videos, so that a renamed channel can be counted once."""
    return networks.find_channel_aliases(read_snapshots(spark, data_dir))


def renamed_channel_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's top ten channels by trending days, merging the aliases of renamed channels."""
    return networks.rank_merged_channels(read_snapshots(spark, data_dir))


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tags by PageRank on the tag co-occurrence graph."""
    return networks.compute_tag_pagerank(read_snapshots(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into communities by co-occurrence."""
    return networks.detect_tag_communities(read_snapshots(spark, data_dir))


def related_channels_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channels by personalised PageRank over shared tags, seeded at the channel that trends most."""
    return networks.score_related_channels(read_snapshots(spark, data_dir))
