"""Publish reports as JSON documents, one per dataset and report."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trendlens.operators.skew import lookup_join
from trendlens.plans.calendar_reports import monthly_tags_report, weekly_category_report
from trendlens.plans.channel_reports import (
    trending_channels_report,
    viewed_channels_report,
)
from trendlens.plans.overview import Overview
from trendlens.plans.report import Report
from trendlens.plans.video_reports import best_rated_report, top_videos_report
from trendlens.scratch import materialize, scratch_scope
from trendlens.sources.documents import write_documents


def build_reports(
    snapshots: DataFrame, categories: DataFrame, overview: Overview | None = None
) -> list[Report]:
    """Build all six reports."""
    builders = [
        partial(top_videos_report, snapshots),
        partial(weekly_category_report, snapshots, categories),
        partial(monthly_tags_report, snapshots),
        partial(viewed_channels_report, snapshots),
        partial(trending_channels_report, snapshots),
        partial(best_rated_report, snapshots, categories),
    ]
    return _run_concurrently(
        snapshots.sparkSession,
        [partial(builder, overview=overview) for builder in builders],
    )


def publish(reports: Sequence[Report], datasets: DataFrame, output_dir: str) -> None:
    """Write ``reports`` for each distinct ``dataset`` in ``datasets``, overwriting existing documents."""
    datasets = datasets.select("dataset").distinct()
    fragments = reduce(
        DataFrame.unionByName, [report.pieces(datasets) for report in reports]
    )
    write_documents(
        fragments,
        reduce(DataFrame.unionByName, [report.lengths() for report in reports]),
        output_dir,
    )


def publish_all(snapshots: DataFrame, categories: DataFrame, output_dir: str) -> None:
    """Publish all six reports for every dataset in ``snapshots``, materializing shared inputs once."""
    spark = snapshots.sparkSession
    with scratch_scope(spark):
        materialize_steps = [
            partial(materialize, df)
            for df in (categories, *Overview.of(snapshots).condensed())
        ]
        categories, *overview_tables = _run_concurrently(spark, materialize_steps)
        overview = Overview(*overview_tables)
        publish(
            build_reports(snapshots, categories, overview), overview.groups, output_dir
        )


def refresh_changed(
    snapshots: DataFrame,
    new_snapshots: DataFrame,
    categories: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Republish the datasets that appear in ``new_snapshots`` and return those datasets.

    New snapshots are appended to the history without deduplication. Output for other datasets is left unchanged.
    """
    changed_datasets = materialize(new_snapshots.select("dataset").distinct())
    history = lookup_join(snapshots, changed_datasets, ["dataset"], "left_semi")
    publish_all(
        history.unionByName(new_snapshots.select(snapshots.columns)),
        categories,
        output_dir,
    )
    return changed_datasets


def _run_concurrently(spark: SparkSession, steps: Sequence[Callable]) -> list:
    """Run ``steps`` in a thread pool so that small Spark jobs do not leave the cluster idle."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inherit_session(copy_context().run), step) for step in steps
        ]
        return [future.result() for future in futures]
