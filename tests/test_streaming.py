"""Tests for streaming jobs using hand-built micro-batches, including recovery from a mid-batch crash."""

from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    PARSED_ROW,
    CSV_ROW,
    make_arrow_table,
    make_df,
    january,
    record,
    collect_sorted_tuples,
    write_files,
)
from tests.test_archive import MIXED_FOLDER
from trendlens.sources import stored_table
from trendlens.sources.archive import Archive
from trendlens.sources.schema import DELIVERY_SCHEMA
from trendlens.streaming.alerts import CrossRegionMatches, ViewMilestoneAlerts
from trendlens.streaming.deduplication import RecordDeduplicator
from trendlens.streaming.ingest import ArchiveIngest, LateRowRouter
from trendlens.streaming.job import AppendingJob, BatchSink, read_parquet_stream
from trendlens.streaming.rankings import BestRatedVideos, MonthlyTopTags, TopVideos
from trendlens.streaming.spells import ChannelSpells
from trendlens.streaming.totals import ChannelViews, WeeklyTopCategory

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def crash_after_each_commit(run_job) -> None:
    """Retry the job until it succeeds, injecting a failure after each commit to cover every partial state."""
    create_marker = stored_table.create_marker
    append = BatchSink.append
    appended_batches = set()

    def commit_and_crash(*args):
        create_marker(*args)
        raise InterruptedError("made-up crash")

    def append_and_crash_once(sink, rows, label):
        append(sink, rows, label)
        if (sink.path, label) not in appended_batches:
            appended_batches.add((sink.path, label))
            raise InterruptedError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored_table, "create_marker", commit_and_crash)
        patch.setattr(BatchSink, "append", append_and_crash_once)
        for num_crashes in range(5):
            try:
                run_job()
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
            else:
                assert num_crashes
                return
    raise AssertionError("The batch was never finished.")


def crash_before_checkpoint(run_job, job_dir, batch_id: int) -> None:
    """Simulate a crash between writing a batch and committing its checkpoint, then restart the job."""
    run_job()
    commit_files = list(job_dir.glob(f"checkpoints/*/commits/*{batch_id}*"))
    assert commit_files
    for file in commit_files:
        file.unlink()
    run_job()


@pytest.fixture
def results(spark, tmp_path):
    """Return a runner that collects a job's result after each batch, restarting per batch and crashing in the last."""

    def run_batches(job_factory, batches, *columns):
        input_dir = tmp_path / "feed"
        delivery_ids = count(1)
        outputs = []
        input_dir.mkdir()

        def run_job():
            job_factory(spark, str(tmp_path / "job")).catch_up(
                read_parquet_stream(spark, str(input_dir))
            )

        for batch_number, batch in enumerate(batches, 1):
            rows = [
                {"delivery_id": next(delivery_ids), "received_at": NOON} | row
                for row in batch
            ]
            pq.write_table(
                make_arrow_table(rows, DELIVERY_SCHEMA),
                input_dir / f"{batch_number}.parquet",
            )
            if batch_number < len(batches):
                run_job()
            elif isinstance(job_factory(spark, str(tmp_path / "job")), AppendingJob):
                crash_before_checkpoint(run_job, tmp_path / "job", batch_number - 1)
            else:
                crash_after_each_commit(run_job)
            outputs.append(
                collect_sorted_tuples(
                    job_factory(spark, str(tmp_path / "job")).result(), *columns
                )
            )
        return outputs

    return run_batches


@pytest.fixture
def categories(spark):
    return make_df(
        spark,
        [("US", "10", "Music")],
        "region string, category_key string, category_name string",
    )


def test_top_videos_counts_earlier_rows_of_newly_ranked_video(results):
    batches = [
        [
            record("a"),
            record("a"),
            record("b", january(9), title="newest"),
            record(None),
        ],
        [record("b", january(2)), record("b", None)],
    ]
    outputs = results(
        lambda *args: TopVideos(*args, k=1), batches, "video_id", "appearances", "title"
    )
    assert outputs == [[("a", 2, "T")], [("b", 3, "newest")]]


def test_monthly_top_tags_deduplicates_tag_strings_across_batches(results):
    batches = [
        [record("a", tags="x|x|y")],
        [
            record("a", january(2), tags="x|x|y"),
            record("a", tags="y"),
            record(None, tags="y"),
        ],
    ]
    outputs = results(
        lambda *args: MonthlyTopTags(*args, k=1), batches, "tag", "number_of_videos"
    )
    assert outputs == [[("x", 2)], [("y", 3)]]


def test_higher_ratio_replaces_rows_and_lets_another_video_reenter_ranking(
    results, categories
):
    batches = [
        [record("a", likes=5), record("a", likes=5), record("b", likes=3)],
        [record("a", likes=6)],
    ]
    columns = ("position", "delivery_id", "category_name")
    outputs = results(
        lambda *args: BestRatedVideos(*args, categories, k=2), batches, *columns
    )
    assert outputs == [
        [(1, 1, "Music"), (2, 2, "Music")],
        [(1, 4, "Music"), (2, 3, "Music")],
    ]


def test_late_rows_update_weekly_growth_and_top_category(results, categories):
    batches = [
        [
            record("a", january(2), views=10),
            record("a", january(3), views=30),
            record("b", january(4), views=1),
        ],
        [
            record("a", january(5), views=4, category_id=24),
            *[record("a", january(1), views=5)] * 2,
        ],
    ]
    columns = ("category_id", "category_name", "number_of_videos", "total_views")
    outputs = results(
        lambda *args: WeeklyTopCategory(*args, categories), batches, *columns
    )
    assert outputs == [[(10, "Music", 1, 20)], [(24, None, 2, -2)]]


def test_newer_snapshot_retracts_old_rows_and_removes_empty_channel(results):
    batches = [
        [
            record("a", january(2), views=10),
            record("b", january(2), views=7, channel_title="Y"),
        ],
        [
            record("a", january(3), views=None, channel_title=None),
            record("b", january(1), views=99),
            record("b", january(2), views=7, channel_title="Y"),
        ],
    ]
    outputs = results(
        ChannelViews, batches, "channel_title", "current_rows", "videos", "total_views"
    )
    assert outputs == [
        [("X", 1, 1, 10), ("Y", 1, 1, 7)],
        [("Y", 2, 1, 14), (None, 1, 1, None)],
    ]


def test_late_row_merges_two_channel_spells(results):
    batches = [
        [record(day=january(day)) for day in days] for days in [(1, 7, 11), (4, 1)]
    ]
    first_output, last_output = results(
        ChannelSpells, batches, "start_date", "end_date", "snapshots"
    )
    assert len(first_output) == 3
    assert last_output == [(january(1), january(7), 4), (january(11), january(11), 1)]


def test_milestone_alert_fires_once_on_first_delivery_above_threshold(results):
    earlier = NOON - timedelta(minutes=1)
    batches = [
        [
            record(views=100_000),
            record(views=150_000),
            record(views=120_000, received_at=earlier),
        ],
        [record(views=5), record(views=20_000_000, dataset="GBvideos")],
    ]
    outputs = results(ViewMilestoneAlerts, batches, "milestone", "delivery_id")
    assert outputs == [[(100_000, 3)], [(100_000, 3), (1_000_000, 5), (10_000_000, 5)]]


def test_cross_region_matches_span_batches_within_six_hours_inclusive(results):
    window_end = NOON + timedelta(hours=6)
    batches = [
        [record(views=1), record(dataset="USextra", views=None)],
        [
            record(dataset="GBvideos", views=4, received_at=window_end),
            record(
                dataset="FRvideos",
                views=9,
                received_at=window_end + timedelta(microseconds=1),
            ),
        ],
    ]
    outputs = results(
        CrossRegionMatches, batches, "delivery_a", "delivery_b", "views_gap"
    )
    assert outputs == [[], [(3, 1, -3), (3, 2, None), (4, 3, -5)]]


def test_deduplication_distinguishes_null_from_empty_string(results):
    batches = [
        [record(title=None)] * 2,
        [record(title=None), record(title=""), record(title="null")],
    ]
    assert results(RecordDeduplicator, batches, "title") == [
        [(None,)],
        [("",), ("null",), (None,)],
    ]


def test_each_delivery_is_assigned_exactly_one_route(results):
    days = ["2023-12-30", "2023-12-29", "2024-01-02", None]
    batches = [[record(None, None)], [record(day=day) for day in days]]
    assert results(
        LateRowRouter, batches, "delivery_id", "delay_days", "reason", "route"
    )[-1] == [
        (1, None, "no_video_id", "quarantine"),
        (2, 2, None, "current"),
        (3, 3, None, "late"),
        (4, -1, "future_date", "quarantine"),
        (5, None, "bad_date", "quarantine"),
    ]


def test_ingest_loads_files_once_and_rejects_files_with_missing_columns(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        {"AA.csv": f"{HEADER}\n{CSV_ROW}", "old/BB.csv": f"{HEADER}\n{CSV_ROW}"},
    )

    def run_job() -> ArchiveIngest:
        job = ArchiveIngest(spark, str(tmp_path / "job"), input_dir)
        job.catch_up(job.watch())
        return job

    run_job()
    write_files(
        tmp_path / "in",
        {"C C[1].csv": f"x,{HEADER}\n1,{CSV_ROW}", "DD.csv": "video_id\na"},
    )
    crash_after_each_commit(run_job)
    job = run_job()
    assert collect_sorted_tuples(job.snapshots.read()) == [
        ("AA", *PARSED_ROW),
        ("C C[1]", *PARSED_ROW),
    ]
    assert collect_sorted_tuples(job.rejected.read(), "file_name") == [("DD.csv",)]


def test_streaming_and_batch_ingest_accept_and_reject_same_files(spark, tmp_path):
    for new_files in (MIXED_FOLDER, {".y.csv": f"{HEADER}\n{CSV_ROW}", "E.csv": ""}):
        job = ArchiveIngest(
            spark, str(tmp_path / "job"), write_files(tmp_path / "in", new_files)
        )
        job.catch_up(job.watch())
    archive = Archive(spark, job.input_dir)
    assert collect_sorted_tuples(job.snapshots.read()) == collect_sorted_tuples(
        archive.snapshots()
    )
    assert collect_sorted_tuples(job.rejected.read()) == collect_sorted_tuples(
        archive.rejected()
    )
    assert {(".y",), ("_hidden",)} < set(
        collect_sorted_tuples(job.snapshots.read(), "dataset")
    )
