"""Tests for writing, overwriting and reading JSON report documents."""

import json
import re

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_sql_rows,
    get_file_mtimes,
    read_json_documents,
    record,
    make_snapshots,
    collect_sorted_tuples,
)
from trendlens.plans.publishing import publish, publish_all, refresh_changed
from trendlens.plans.video_reports import top_videos_report
from trendlens.session import CSV_RANGE_BYTES_KEY, temporary_settings
from trendlens.sources.documents import (
    read_documents,
    summarise_documents,
    tombstone_documents,
)
from trendlens.sources.tables import read_categories, read_snapshots


@pytest.fixture(scope="module")
def published(spark, messy_dir, tmp_path_factory):
    """Publish the same documents with single-task and forced multipart writes; return both output directories."""
    single_task_dir = tmp_path_factory.mktemp("whole")
    multipart_dir = tmp_path_factory.mktemp("parts")
    snapshots = read_snapshots(spark, messy_dir)
    categories = read_categories(spark, messy_dir)
    publish_all(snapshots, categories, str(single_task_dir))
    with temporary_settings(spark, LARGE_DATA_CONF):
        publish_all(snapshots.repartition(5), categories, str(multipart_dir))
    return single_task_dir, multipart_dir


def test_every_document_is_one_indented_ascii_file(published):
    single_task_dir, _ = published
    assert (
        len(list(single_task_dir.iterdir()))
        == len(read_json_documents(single_task_dir))
        == 6 * 6
    )
    for file in single_task_dir.iterdir():
        text = re.sub(
            r"\\u[0-9A-F]{4}", lambda match: match[0].lower(), file.read_text("ascii")
        )
        assert text == json.dumps(json.loads(text), indent=4) + "\n"


def flatten_json(element, path=()):
    """Yield one row per leaf of nested JSON, prefixed with its ancestors' list positions and field values."""
    if isinstance(element, list):
        for position, child in enumerate(element, 1):
            yield from flatten_json(child, (*path, position))
    elif isinstance(element, dict):
        *values, last_value = element.values()
        yield from flatten_json(last_value, (*path, *values))
    else:
        yield (*path, element)


DATE_RANGE_SQL = "strftime(start_date, '%y.%d.%m'), strftime(end_date, '%y.%d.%m')"
PERIOD_SQL = (
    f"dense_rank() OVER (PARTITION BY dataset ORDER BY start_date), {DATE_RANGE_SQL}"
)
VIDEO_IDS_SQL = "generate_subscripts(video_ids, 1), unnest(video_ids)"
REPORT_COLUMNS_SQL = {
    1: """video_rank, video_id, title, description, latest_views, latest_likes, latest_dislikes, position,
          strftime(day, '%y.%d.%m'), views, likes, dislikes FROM $top_trending_videos""",
    2: f"{PERIOD_SQL}, category_id, category_name, number_of_videos, total_views, {VIDEO_IDS_SQL} FROM $weekly_top_category",
    3: f"{PERIOD_SQL}, tag_rank, tag, number_of_videos, {VIDEO_IDS_SQL} FROM $monthly_top_tags",
    4: f"channel_rank, channel_name, {DATE_RANGE_SQL}, total_views, position, video_id, views FROM $most_viewed_channels",
    5: """channel_rank, channel_name, total_trending_days::VARCHAR, position, video_id, video_title, trending_days
          FROM $most_trending_channels""",
    6: """dense_rank() OVER (PARTITION BY dataset ORDER BY category_id), category_id, category_name, position,
          video_id, video_title, ratio_likes_dislikes::VARCHAR, views
          FROM $best_rated_videos_by_category QUALIFY position > 0""",
}


@pytest.mark.parametrize("report", REPORT_COLUMNS_SQL)
def test_documents_contain_all_report_values_in_order(published, messy_dir, report):
    single_task_dir, _ = published
    written_rows = [
        row
        for (dataset, report_number), document in read_json_documents(
            single_task_dir
        ).items()
        if report_number == report
        for row in flatten_json(document, (dataset,))
    ]
    assert_same_rows(
        written_rows,
        get_sql_rows(f"SELECT dataset, {REPORT_COLUMNS_SQL[report]}", messy_dir),
    )


def test_multipart_output_matches_single_task_output(published):
    single_task_files, multipart_files = (
        {file.name: file.read_bytes() for file in output_dir.iterdir()}
        for output_dir in published
    )
    assert multipart_files == single_task_files


@pytest.mark.parametrize("block_bytes", ["100000000", "700"])
def test_line_based_reader_matches_json_parser(spark, published, block_bytes):
    _, multipart_dir = published
    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: block_bytes}):
        rows = read_documents(spark, str(multipart_dir)).collect()
    expected = {}
    for key, document in read_json_documents(multipart_dir).items():
        [(root_key, records)] = document.items()
        if not records:
            expected[*key, 0] = (root_key, None, 0, None)
        for position, fields in enumerate(records, 1):
            label, *_, children = fields.values()
            expected[*key, position] = (
                root_key,
                None if label is None else str(label),
                len(children),
                fields,
            )
    assert len(rows) == len(expected)
    for row in rows:
        parsed = row.record_json and json.loads(row.record_json)
        assert (row.root_key, row.label, row.children, parsed) == expected[
            row.dataset, row.report, row.position
        ]


def test_summary_counts_records_children_and_lines(spark, published):
    single_task_dir, _ = published
    expected = []
    for file in single_task_dir.iterdir():
        [(root_key, records)] = json.loads(file.read_bytes()).items()
        child_count = sum(len(list(fields.values())[-1]) for fields in records)
        expected.append(
            (
                file.name,
                root_key,
                len(records),
                child_count,
                len(file.read_bytes().splitlines()),
            )
        )
    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: "700"}):
        assert collect_sorted_tuples(
            summarise_documents(spark, str(single_task_dir)).drop("dataset", "report")
        ) == sorted(expected)


def test_tombstoned_documents_are_null_and_special_character_names_round_trip(
    spark, tmp_path
):
    dataset_names = ["_a:b", "a%2Fb", "a/b", "gone-1"]
    snapshots = make_snapshots(spark, [record(dataset=name) for name in dataset_names])
    publish([top_videos_report(snapshots)], snapshots, str(tmp_path))
    tombstone_documents(snapshots.filter("dataset = 'gone-1'"), str(tmp_path))
    assert collect_sorted_tuples(read_documents(spark, str(tmp_path)), "dataset") == [
        (name,) for name in dataset_names[:3]
    ]
    assert read_json_documents(tmp_path)["gone-1", 1] is None


def test_republishing_overwrites_document(spark, tmp_path):
    for video_id in ("old", "new"):
        snapshots = make_snapshots(spark, [record(video_id)])
        publish([top_videos_report(snapshots)], snapshots, str(tmp_path))
    assert [
        video["id"] for video in read_json_documents(tmp_path)["USvideos", 1]["videos"]
    ] == ["new"]


def test_refresh_rewrites_only_changed_datasets(spark, messy_dir, tmp_path):
    categories = read_categories(spark, messy_dir)
    snapshots = make_snapshots(
        spark, [record(dataset="USvideos"), record(dataset="GBvideos")]
    )
    publish_all(snapshots, categories, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path, "GBvideos-*")

    new_snapshots = make_snapshots(
        spark, [record(dataset="USvideos"), record(dataset="FRvideos")]
    )
    refresh_changed(snapshots, new_snapshots, categories, str(tmp_path))

    documents = read_json_documents(tmp_path)
    assert get_file_mtimes(tmp_path, "GBvideos-*") == mtimes_before
    assert documents["USvideos", 5]["channels"][0]["total_trending_days"] == "2"
    assert documents["FRvideos", 5]["channels"][0]["total_trending_days"] == "1"


def test_reading_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_documents(spark, str(tmp_path)).count() == 0
