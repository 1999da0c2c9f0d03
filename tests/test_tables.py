"""Tests for mutable tables: commits, upserts, monthly partition overwrites and scratch storage."""

from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, isnull, lit, raise_error, when

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    make_df,
    read_json_documents,
    record,
    make_snapshots,
    collect_sorted_tuples,
)
from trendlens.definitions import load_definition
from trendlens.plans.publishing import publish_all
from trendlens.plans.snapshot_table import SnapshotTable
from trendlens.plans.takedown import take_down_channel
from trendlens.plans.video_summary import VideoSummary, summarise_videos
from trendlens.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_path,
    scratch_scope,
)
from trendlens.sources.csv_export import BACKSLASH_ESCAPE, read_csv, write_csv
from trendlens.sources.month_store import read_months, overwrite_months
from trendlens.sources.schema import DELIVERY_SCHEMA, to_snapshots
from trendlens.sources.stored_table import KEY_BUCKETS, StoredTable
from trendlens.sources.tables import (
    read_categories,
    read_deliveries,
    read_records,
    read_snapshots,
)

SCHEMA = "key string, value int"


def test_commits_are_idempotent_by_label_across_restarts(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "int"),
    ]
    for value, label in [(1, "day 1/2.a"), (2, "other"), (3, "day 1/2.a")]:
        StoredTable(spark, str(tmp_path), SCHEMA).append(
            make_df(spark, [("a", value)], SCHEMA), label
        )
    assert collect_sorted_tuples(StoredTable(spark, str(tmp_path), SCHEMA).read()) == [
        ("a", 1),
        ("a", 2),
    ]


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upsert_replaces_deletes_and_reinserts_keys(spark, tmp_path, compact_after):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after)
    table.replace(
        make_df(
            spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1), (None, 1)], SCHEMA
        ),
        "first",
    )
    for label, rows in enumerate(
        [[("a", 3), ("b", 0)], [(None, 0), ("d", 4)], [("b", 5), ("d", 6), ("d", None)]]
    ):
        table.upsert(
            make_df(spark, rows, SCHEMA), str(label), delete_where=col("value") == 0
        )
    assert collect_sorted_tuples(table.read()) == [
        ("a", 3),
        ("b", 5),
        ("c", 1),
        ("c", 1),
        ("d", 6),
        ("d", None),
    ]


def test_failed_upsert_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(make_df(spark, [("a", 1)], SCHEMA), "first")
    failing_df = spark.range(4).select(
        lit("a"), when(col("id") < 3, 2).otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df.toDF("key", "value"), "change")

    reopened = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert collect_sorted_tuples(reopened.read()) == [("a", 1)]
    reopened.upsert(make_df(spark, [("a", 2)], SCHEMA), "change")
    assert collect_sorted_tuples(reopened.read()) == [("a", 2)]


def test_writer_removes_only_its_own_stale_versions(spark, tmp_path):
    df = make_df(spark, [("a", 1)], SCHEMA)
    StoredTable(spark, str(tmp_path), SCHEMA).replace(df, "earlier run")
    previous_versions = set((tmp_path / "data").iterdir())
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for label in "abcd":
        table.replace(df, label)
    remaining_versions = set((tmp_path / "data").iterdir())
    assert previous_versions < remaining_versions and len(remaining_versions) == 3


def test_feed_merge_is_idempotent_and_independent_of_batching(
    spark, messy_dir, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    table.load(read_snapshots(spark, messy_dir))
    feed = read_deliveries(spark, messy_dir)
    for batch_id in range(3):
        table.merge(feed.filter(col("delivery_id") % 3 == batch_id))
    invalid_rows = to_snapshots(feed).filter("video_id IS NULL OR day IS NULL")
    expected = invalid_rows.select(
        "delivery_id", when(isnull("video_id"), "no_video_id").otherwise("bad_date")
    )
    assert collect_sorted_tuples(
        table.quarantine.read(), "delivery_id", "reason"
    ) == collect_sorted_tuples(expected)

    table.merge(feed)
    merged = (
        table.snapshots.read()
        .drop("received_at")
        .withColumnRenamed("day", "trending_date")
    )
    assert_matches_sql(merged, load_definition("snapshot_feed_upsert"), messy_dir)
    assert table.quarantine.read().count() == invalid_rows.count()


def test_single_day_merge_does_not_read_or_rewrite_other_month_partitions(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    table.load(
        make_snapshots(spark, [record("a", "2024-01-05"), record("a", "2024-02-05")])
    )
    [(uri,)] = (
        table.snapshots.read()
        .filter("day < '2024-02-01'")
        .select(input_file_name())
        .collect()
    )
    january_file = Path(urlparse(uri).path)
    original_content = january_file.read_bytes()
    january_file.write_bytes(b"made-up damage, which would fail any reader")

    delivery = record(
        "a",
        "2024-02-05",
        views=7,
        delivery_id=1,
        received_at=datetime(2024, 2, 6, tzinfo=UTC),
    )
    table.merge(make_df(spark, [delivery], DELIVERY_SCHEMA))
    january_file.write_bytes(original_content)
    assert collect_sorted_tuples(table.snapshots.read(), "views", "action") == [
        (7, "updated"),
        (200_000, "kept"),
    ]
    assert len(list(tmp_path.glob(f"snapshots/data/*/{january_file.parent.name}"))) == 1


def test_compacts_only_partitions_that_reach_threshold(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_after=2, partition_by=["key"]
    )
    table.replace(make_df(spark, [("busy", 0), ("calm", 0)], SCHEMA), "first")
    initial_files = set(table.read().inputFiles())
    for value in (1, 2):
        table.upsert(make_df(spark, [("busy", value)], SCHEMA), str(value))
    current_files = set(table.read().inputFiles())
    assert (len(current_files), len(current_files & initial_files)) == (2, 1)
    assert collect_sorted_tuples(table.read()) == [("busy", 2), ("calm", 0)]


def test_takedown_purges_only_target_channel_and_is_idempotent(
    spark, messy_dir, tmp_path
):
    rows = [
        record("linked-id-1", channel_title="Gone"),
        record("#ID?", "2024-02-01", channel_title="Gone"),
        record("#ID?", "2024-02-01"),
        record("other-id-22", "2024-03-01"),
        record("linked-id-1", None, dataset="GBvideos"),
        record("other-id-22", dataset="FRvideos"),
    ]
    table_dir = tmp_path / "table"
    documents_dir = tmp_path / "documents"
    categories = read_categories(spark, messy_dir)
    overwrite_months(make_snapshots(spark, rows), str(table_dir))
    publish_all(make_snapshots(spark, rows), categories, str(documents_dir))
    unaffected_mtimes = get_file_mtimes(
        table_dir / "dataset=USvideos/month=2024-03-01"
    ) | get_file_mtimes(documents_dir, "FRvideos-*")

    take_down_channel("Gone", str(table_dir), str(documents_dir), categories)
    stored_rows = spark.read.parquet(str(table_dir)).dropna(subset="video_id")
    assert collect_sorted_tuples(stored_rows, "video_id", "channel_title") == [
        ("#ID?", "X"),
        *[("other-id-22", "X")] * 2,
    ]
    assert read_months(spark, str(table_dir)).count() == 3
    published = read_json_documents(documents_dir)
    assert (
        "linked-id-1" not in str(published)
        and "Gone" not in str(published)
        and published["GBvideos", 1] is None
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert unaffected_mtimes.items() <= mtimes_after.items()

    take_down_channel("Gone", str(table_dir), str(documents_dir), categories)
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_incremental_summary_matches_full_recompute(spark, messy_dir, tmp_path):
    history = read_snapshots(spark, messy_dir)
    feed = to_snapshots(read_deliveries(spark, messy_dir))
    VideoSummary(spark, str(tmp_path)).load(history)
    for batch_id in (2, 0, 2, 1):
        VideoSummary(spark, str(tmp_path)).merge(
            feed.filter(col("delivery_id") % 3 == batch_id), f"part-{batch_id}"
        )
    merged = VideoSummary(spark, str(tmp_path)).table.read()
    assert collect_sorted_tuples(merged) == collect_sorted_tuples(
        summarise_videos(history.union(feed.select(history.columns))), *merged.columns
    )


def test_summary_merge_reads_only_affected_bucket(spark, tmp_path):
    summary = VideoSummary(spark, str(tmp_path))
    summary.load(make_snapshots(spark, [record(f"video-{n}") for n in range(40)]))
    uri_by_video = dict(
        summary.table.read().select("video_id", input_file_name()).collect()
    )
    other_bucket_files = {
        Path(urlparse(uri).path)
        for uri in uri_by_video.values()
        if uri != uri_by_video["video-0"]
    }
    original_contents = {file: file.read_bytes() for file in other_bucket_files}
    for file in other_bucket_files:
        file.write_bytes(b"made-up damage, which would fail any reader")

    summary.merge(make_snapshots(spark, [record("video-0")]), "one video")
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(other_bucket_files) == KEY_BUCKETS - 1
    assert collect_sorted_tuples(
        summary.table.read().groupBy("appearances").count()
    ) == [(1, 39), (2, 1)]


def test_late_row_is_counted_without_overwriting_latest_values(spark):
    rows = [
        record(day="2024-01-05", views=5, title="new"),
        record(day="2024-01-02", views=9),
        record(day=None, views=7),
    ]
    summary = summarise_videos(make_snapshots(spark, rows))
    columns = (
        "appearances",
        "first_day",
        "last_day",
        "peak_views",
        "latest_views",
        "title",
    )
    assert collect_sorted_tuples(summary, *columns) == [
        (3, date(2024, 1, 2), date(2024, 1, 5), 9, 5, "new")
    ]


def test_month_reload_overwrites_only_that_partition(spark, tmp_path):
    initial_rows = [
        record("a", "2024-01-31"),
        record("b", "2024-02-01"),
        record("c", None),
    ]
    overwrite_months(make_snapshots(spark, initial_rows), str(tmp_path))
    january_mtimes = get_file_mtimes(tmp_path / "dataset=USvideos/month=2024-01-01")
    overwrite_months(make_snapshots(spark, [record("d", "2024-02-09")]), str(tmp_path))
    stored_rows = read_months(spark, str(tmp_path))
    assert collect_sorted_tuples(stored_rows, "video_id", "month") == [
        ("a", date(2024, 1, 1)),
        ("c", None),
        ("d", date(2024, 2, 1)),
    ]
    assert (
        get_file_mtimes(tmp_path / "dataset=USvideos/month=2024-01-01")
        == january_mtimes
    )


def test_csv_round_trip_with_backslash_escapes(spark, messy_dir, tmp_path):
    write_csv(read_records(spark, messy_dir), str(tmp_path / "csv"), BACKSLASH_ESCAPE)
    records = read_csv(spark, str(tmp_path / "csv"), BACKSLASH_ESCAPE)
    assert_matches_sql(records, load_definition("snapshot_csv_round_trip"), messy_dir)


def test_scratch_tables_are_deleted_when_their_scope_exits(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
