"""Reports with one record per period: the top category per week and the top tags per month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count

from trendlens.functions.counters import null_to_zero
from trendlens.operators.expansion import split_into_runs
from trendlens.operators.growth import (
    WEEK_KEYS,
    category_growth,
    aggregate_daily_totals,
    video_week_growth,
    with_top_category,
)
from trendlens.operators.joins import join_on
from trendlens.operators.periods import period_spine
from trendlens.operators.ranking import (
    ascending,
    largest_first,
    with_running_total,
    top_k,
)
from trendlens.operators.skew import lookup_join
from trendlens.operators.tag_index import (
    MONTH_KEYS,
    MONTH_TAG_KEYS,
    monthly_tag_texts,
    collect_sorted_ids,
    tag_postings,
)
from trendlens.plans.overview import Overview
from trendlens.plans.report import Report, date_range_fields
from trendlens.scratch import materialize
from trendlens.session import shuffle_partition_count
from trendlens.sources.categories import with_category_name
from trendlens.sources.document_layout import Level


def weekly_category_report(
    snapshots: DataFrame, categories: DataFrame, overview: Overview | None = None
) -> Report:
    """Build report 2: the category with the highest view growth per dataset and week.

    See :mod:`trendlens.operators.growth` for the definition of growth. Weeks in which no video trended on
    two days are included without a category.
    """
    growth = materialize(video_week_growth(aggregate_daily_totals(snapshots)))
    spine = period_spine(
        (overview or Overview.of(snapshots)).date_bounds(), "week", "week_start"
    )
    weeks = materialize(
        with_category_name(
            with_top_category(spine, category_growth(growth)), categories
        )
    )

    record_keys = ["dataset", "period_no"]
    top_category_growth = lookup_join(growth, weeks, [*WEEK_KEYS, "category_id"])
    video_counts = materialize(
        top_category_growth.select(
            *record_keys, "video_id", col("pairs").alias("times")
        )
    )
    video_runs = _assign_run_positions(video_counts, record_keys)

    fields = ["category_id", "category_name", "number_of_videos", "total_views"]
    report_df = _with_id_lists(weeks, video_counts, record_keys).select(
        "dataset", "start_date", "end_date", *fields, "video_ids"
    )
    levels = [
        Level(weeks, ["period_no"], [*date_range_fields(), *fields], "video_ids"),
        Level(video_runs, ["period_no", "position"], "video_id", times="times"),
    ]
    return Report(
        2, "weeks", report_df, levels, weeks.select("dataset", "number_of_videos")
    )


def monthly_tags_report(
    snapshots: DataFrame, k: int = 10, overview: Overview | None = None
) -> Report:
    """Build report 3: the ``k`` most used tags per dataset and month, with their videos.

    A video is listed once per token in its tags string. Months with no tokens are included without tags.
    """
    postings = tag_postings(materialize(monthly_tag_texts(snapshots)))
    tag_counts = postings.groupBy(*MONTH_TAG_KEYS).agg(
        count("*").alias("number_of_videos")
    )
    top_tags = top_k(
        tag_counts, MONTH_KEYS, largest_first("number_of_videos", "tag"), k, "tag_rank"
    )
    spine = period_spine(
        (overview or Overview.of(snapshots)).date_bounds(), "month", "month"
    )
    months = materialize(
        join_on(spine, top_tags, MONTH_KEYS, "left").withColumns(
            {name: null_to_zero(name) for name in ("tag_rank", "number_of_videos")}
        )
    )
    tags = months.filter(col("tag_rank") > 0)

    path_cols = ["period_no", "tag_rank"]
    by_video = lookup_join(postings, tags, MONTH_TAG_KEYS).groupBy(
        "dataset", *path_cols, "video_id"
    )
    video_counts = materialize(by_video.agg(count("*").alias("times")))
    video_runs = _assign_run_positions(video_counts, ["dataset", *path_cols])

    report_df = _with_id_lists(months, video_counts, ["dataset", *path_cols]).select(
        "dataset",
        "start_date",
        "end_date",
        "tag_rank",
        "tag",
        "number_of_videos",
        "video_ids",
    )
    levels = [
        Level(
            months.filter(col("tag_rank") <= 1),
            ["period_no"],
            date_range_fields(),
            "tags",
        ),
        Level(tags, path_cols, ["tag", "number_of_videos"], "video_ids"),
        Level(video_runs, [*path_cols, "position"], "video_id", times="times"),
    ]
    return Report(
        3, "months", report_df, levels, tags.select("dataset", "number_of_videos")
    )


def _assign_run_positions(video_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add each video run's starting list ``position``. Repeats stay run-length encoded in ``times`` until written."""
    runs = split_into_runs(video_counts, "times")
    runs_with_end = with_running_total(
        runs, keys, ascending("video_id", "first_copy"), col("times"), "end"
    )
    return runs_with_end.withColumn("position", col("end") - col("times") + 1)


def _with_id_lists(
    report_df: DataFrame, video_counts: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the ``video_ids`` array to a report table. The JSON output lists the same IDs without building the array."""
    # The arrays can be far larger than the counts table, so prevent partition coalescing and broadcast joins.
    repartitioned = video_counts.repartition(
        shuffle_partition_count(video_counts.sparkSession), *keys
    )
    id_lists = (
        repartitioned.groupBy(*keys)
        .agg(collect_sorted_ids("times").alias("video_ids"))
        .hint("merge")
    )
    return join_on(report_df, id_lists, keys, "left").withColumn(
        "video_ids", coalesce("video_ids", array())
    )
