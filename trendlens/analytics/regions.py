"""Cross-dataset and cross-region analytics: video overlap, regional spread and dashboard totals."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    first,
    grouping_id,
    isnotnull,
    lit,
    sort_array,
    stack,
    when,
)

from trendlens.functions.counters import POPULAR_MIN_VIEWS, null_to_zero
from trendlens.functions.dates import month_start
from trendlens.functions.names import extract_region
from trendlens.operators.expansion import explode_ordered_pairs, repeat_rows
from trendlens.operators.joins import broadcast_if_small, join_on
from trendlens.operators.ranking import ascending, with_row_number
from trendlens.operators.videos import VIDEO_KEYS, filter_keyed_snapshots
from trendlens.scratch import materialize


def compute_dataset_overlap(snapshots: DataFrame) -> DataFrame:
    """Return the shared video count and Jaccard similarity of each pair of datasets, including disjoint pairs.

    Videos are pre-aggregated by the combination of datasets in which they trend, so dataset pairs are
    generated once per combination rather than once per video.
    """
    combination_counts = materialize(
        snapshots.dropna(subset="video_id")
        .select(VIDEO_KEYS)
        .groupBy("video_id")
        .agg(sort_array(collect_set("dataset")).alias("datasets"))
        .groupBy("datasets")
        .agg(count("*").alias("videos"))
    )
    overlaps = (
        explode_ordered_pairs(combination_counts, "datasets", "dataset_a", "dataset_b")
        .groupBy("dataset_a", "dataset_b")
        .agg(F.sum("videos").alias("shared"))
    )
    dataset_sizes = (
        combination_counts.withColumn("dataset", explode("datasets"))
        .groupBy("dataset")
        .agg(F.sum("videos").alias("n"))
    )
    numbered_datasets = with_row_number(
        materialize(dataset_sizes), [], ascending("dataset"), "place"
    )
    datasets_b = numbered_datasets.toDF("dataset_b", "videos_b", "place").withColumn(
        "earlier", col("place") - 1
    )
    datasets_a = numbered_datasets.toDF("dataset_a", "videos_a", "place_a")
    pairs = join_on(
        repeat_rows(datasets_b, "earlier", "place_a"),
        broadcast_if_small(datasets_a),
        ["place_a"],
    )

    shared_count = null_to_zero("shared")
    jaccard = shared_count / (col("videos_a") + col("videos_b") - shared_count)
    # Force a sort-merge join: Spark estimates the size of the pairs from their small source table and would broadcast them.
    return join_on(
        pairs, overlaps.hint("merge"), ["dataset_a", "dataset_b"], "left"
    ).select(
        "dataset_a",
        "dataset_b",
        "videos_a",
        "videos_b",
        shared_count.alias("shared"),
        jaccard.alias("jaccard"),
    )


def compute_regional_spread(snapshots: DataFrame) -> DataFrame:
    """Return, for each region in which videos trend first, the regions that follow and their lag in days."""
    first_appearances = (
        filter_keyed_snapshots(snapshots)
        .groupBy("video_id", extract_region("dataset").alias("follower"))
        .agg(F.min("day").alias("arrival"))
    )
    video_window = Window.partitionBy("video_id").orderBy("arrival", "follower")
    lag_days = datediff("arrival", first("arrival").over(video_window)).cast("long")
    # The origin-to-origin row counts every video from that origin, so the partition maximum is the origin's total.
    share = col("videos") / F.max("videos").over(Window.partitionBy("origin"))
    return (
        first_appearances.select(
            first("follower").over(video_window).alias("origin"),
            "follower",
            lag_days.alias("lag"),
        )
        .groupBy("origin", "follower")
        .agg(
            count("*").alias("videos"),
            avg("lag").alias("mean_lag"),
            F.max("lag").alias("max_lag"),
        )
        .select(
            "origin", "follower", "videos", share.alias("share"), "mean_lag", "max_lag"
        )
        .filter(col("origin") != col("follower"))
    )


def compute_dashboard_totals(
    snapshots: DataFrame, min_views: int = POPULAR_MIN_VIEWS
) -> DataFrame:
    """Return exact snapshot, video and channel counts over the cube of region, category and month.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for region, 2 for category and 1 for month. Rows are
    pre-aggregated to one per video and one per channel at the finest grain before the eight grouping sets expand them.
    """
    dimensions = ["region", "category_id", "month"]
    entity_keys = ["is_video", "name"]
    base_counts = (
        snapshots.select(
            extract_region("dataset").alias("region"),
            "category_id",
            month_start("day").alias("month"),
            "views",
            stack(lit(2), lit(True), "video_id", lit(False), "channel_title").alias(
                *entity_keys
            ),
        )
        .groupBy(*dimensions, *entity_keys)
        .agg(
            count("*").alias("rows"),
            count_if(col("views") > min_views).alias("popular"),
        )
    )
    grouping_sets = [
        [*entity_keys, *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    entity_counts = base_counts.groupingSets(
        grouping_sets, *entity_keys, *dimensions
    ).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("rows").alias("rows"),
        F.sum("popular").alias("popular"),
    )
    is_video = col("is_video")
    has_name = isnotnull("name")
    return entity_counts.groupBy("level", *dimensions).agg(
        F.sum(when(is_video, col("rows"))).alias("snapshots"),
        F.sum(when(is_video, col("popular"))).alias("popular_snapshots"),
        count_if(is_video & has_name).alias("videos"),
        count_if(~is_video & has_name).alias("channels"),
    )
