"""Tests for the six reports, covering hand-computed expected documents and edge cases."""

from datetime import date

import pytest

from tests.support import (
    make_df,
    read_json_documents,
    record,
    make_snapshots,
    collect_sorted_tuples,
)
from trendlens.plans.archive_run import run_reports
from trendlens.plans.calendar_reports import monthly_tags_report, weekly_category_report
from trendlens.plans.channel_reports import (
    trending_channels_report,
    viewed_channels_report,
)
from trendlens.plans.video_reports import best_rated_report, top_videos_report

SAMPLE_CSV = """\
video_id,trending_date,title,channel_title,category_id,tags,views,likes,dislikes,description
a,18.30.01,A,X,10,"pop"|"live",100000,900,1,first
a,18.01.02,A,X,10,"pop"|"live",150000,300,10,first
a,18.05.02,A2,X,10,"pop"|"new",200000,400,20,second
a,18.07.02,A2,X,10,"pop"|"new",210000,600,20,second
b,18.31.01,B,Y,24,[none],300000,50,0,
b,18.05.02,B,Y,24,[none],400000,70,20,
b,18.06.02,B,Z,24,[none],406000,80,40,
b,18.06.02,B,Z,24,[none],406000,80,40,
c,18.04.02,C,X,99,Pop|pop|pop,500,5,1,solo
"""
CATEGORIES_JSON = """{"items": [
  {"id": "10", "snippet": {"title": "Music"}},
  {"id": "24", "snippet": {"title": "Entertainment"}}
]}"""


def rows_to_dicts(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def make_history(*rows: tuple) -> list[dict]:
    return rows_to_dicts("date views likes dislikes", *rows)


EXPECTED = {
    1: {
        "videos": rows_to_dicts(
            "id title description latest_views latest_likes latest_dislikes trending_days",
            (
                *("a", "A2", "second", 210000, 600, 20),
                make_history(
                    ("18.07.02", 210000, 600, 20),
                    ("18.05.02", 200000, 400, 20),
                    ("18.01.02", 150000, 300, 10),
                    ("18.30.01", 100000, 900, 1),
                ),
            ),
            (
                *("b", "B", None, 406000, 80, 40),
                make_history(
                    ("18.06.02", 406000, 80, 40),
                    ("18.06.02", 406000, 80, 40),
                    ("18.05.02", 400000, 70, 20),
                    ("18.31.01", 300000, 50, 0),
                ),
            ),
            ("c", "C", "solo", 500, 5, 1, make_history(("18.04.02", 500, 5, 1))),
        )
    },
    2: {
        "weeks": rows_to_dicts(
            "start_date end_date category_id category_name number_of_videos total_views video_ids",
            ("18.30.01", "18.04.02", 10, "Music", 1, 50000, ["a"]),
            ("18.05.02", "18.07.02", 24, "Entertainment", 2, 12000, ["b", "b"]),
        )
    },
    3: {
        "months": rows_to_dicts(
            "start_date end_date tags",
            (
                *("18.30.01", "18.31.01"),
                rows_to_dicts(
                    "tag number_of_videos video_ids",
                    ("live", 1, ["a"]),
                    ("pop", 1, ["a"]),
                ),
            ),
            (
                *("18.01.02", "18.07.02"),
                rows_to_dicts(
                    "tag number_of_videos video_ids",
                    ("pop", 4, ["a", "a", "c", "c"]),
                    ("Pop", 1, ["c"]),
                    ("live", 1, ["a"]),
                    ("new", 1, ["a"]),
                ),
            ),
        )
    },
    4: {
        "channels": rows_to_dicts(
            "channel_name start_date end_date total_views videos_views",
            (
                "Z",
                "18.06.02",
                "18.06.02",
                812000,
                rows_to_dicts("video_id views", ("b", 406000), ("b", 406000)),
            ),
            (
                "X",
                "18.30.01",
                "18.07.02",
                210500,
                rows_to_dicts("video_id views", ("a", 210000), ("c", 500)),
            ),
        )
    },
    5: {
        "channels": rows_to_dicts(
            "channel_name total_trending_days videos_days",
            *(
                (
                    name,
                    total,
                    rows_to_dicts("video_id video_title trending_days", *videos),
                )
                for name, total, videos in [
                    ("X", "5", [("a", "A", 2), ("a", "A2", 2), ("c", "C", 1)]),
                    ("Y", "2", [("b", "B", 2)]),
                    ("Z", "2", [("b", "B", 2)]),
                ]
            ),
        )
    },
    6: {
        "categories": rows_to_dicts(
            "category_id category_name videos",
            *(
                (
                    category,
                    name,
                    rows_to_dicts(
                        "video_id video_title ratio_likes_dislikes views", *videos
                    ),
                )
                for category, name, videos in [
                    (
                        10,
                        "Music",
                        [("a", "A", "30.0", 150000), ("a", "A2", "30.0", 210000)],
                    ),
                    (24, "Entertainment", [("b", "B", "3.5", 400000)]),
                    (99, None, []),
                ]
            ),
        )
    },
}


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("input")
    output_dir = tmp_path_factory.mktemp("output")
    (input_dir / "USvideos.csv").write_text(SAMPLE_CSV)
    (input_dir / "USextra.csv").write_text(
        "".join(SAMPLE_CSV.splitlines(keepends=True)[:3])
    )
    (input_dir / "US_category_id.json").write_text(CATEGORIES_JSON)
    run_reports(spark, str(input_dir), str(output_dir))
    return read_json_documents(output_dir)


@pytest.fixture
def no_categories(spark):
    return make_df(
        spark, [], "region string, category_key string, category_name string"
    )


@pytest.mark.parametrize("number", EXPECTED)
def test_documents_match_expected_values_and_field_order(documents, number):
    assert repr(documents["USvideos", number]) == repr(EXPECTED[number])


def test_datasets_in_same_region_are_reported_separately_and_share_categories(
    documents,
):
    assert [
        len(video["trending_days"]) for video in documents["USextra", 1]["videos"]
    ] == [2]
    assert documents["USextra", 2]["weeks"][0]["category_name"] == "Music"


def test_top_videos_breaks_ties_by_lowest_video_id(spark):
    snapshots = make_snapshots(
        spark, [record(video_id) for video_id in ["d", "b", None, None, "a", "C"]]
    )
    assert collect_sorted_tuples(
        top_videos_report(snapshots, k=2).rows, "video_rank", "video_id"
    ) == [(1, "C"), (2, "a")]


def test_weeks_without_growth_are_included_and_clipped_to_date_range(
    spark, no_categories
):
    snapshots = make_snapshots(
        spark, [record(day="2018-01-05"), record(day="2018-01-16")]
    )
    weeks_df = weekly_category_report(snapshots, no_categories).rows.drop("dataset")
    assert collect_sorted_tuples(weeks_df) == [
        (date(2018, 1, start_day), date(2018, 1, end_day), None, None, 0, 0, ())
        for start_day, end_day in [(5, 7), (8, 14), (15, 16)]
    ]


def test_weekly_growth_is_signed_pairs_all_duplicates_and_uses_latest_category(
    spark, no_categories
):
    rows = [
        *[record(day="2024-01-01", views=100)] * 2,
        record(day="2024-01-03", views=500),
        *[record(day="2024-01-07", views=80, category_id=24)] * 3,
    ]
    weeks_df = weekly_category_report(make_snapshots(spark, rows), no_categories).rows
    assert collect_sorted_tuples(
        weeks_df, "category_id", "total_views", "video_ids"
    ) == [(24, -120, ("a",) * 6)]


def test_monthly_report_handles_year_boundary_and_leap_day(spark):
    snapshots = make_snapshots(
        spark, [record(day="2019-10-31"), record(day="2020-02-29")]
    )
    month_ends = [
        date(2019, 10, 31),
        date(2019, 11, 30),
        date(2019, 12, 31),
        date(2020, 1, 31),
        date(2020, 2, 29),
    ]
    months_df = monthly_tags_report(snapshots).rows
    assert collect_sorted_tuples(months_df, "end_date", "tag_rank", "video_ids") == [
        (end, 0, ()) for end in month_ends
    ]


def test_tag_tokens_are_counted_without_normalization(spark):
    snapshots = make_snapshots(
        spark, [record("a", tags='x|| x|"[none]"|'), record(None, tags="x")]
    )
    assert collect_sorted_tuples(
        monthly_tags_report(snapshots).rows, "tag_rank", "tag", "video_ids"
    ) == [
        (1, "", ("a", "a")),
        (2, "x", ("a", None)),
        (3, " x", ("a",)),
        (4, "[none]", ("a",)),
    ]


def test_channel_reports_include_videos_with_null_channel(spark):
    snapshots = make_snapshots(
        spark, [record("a", channel_title=None), record("b", views=None)]
    )
    columns = ("channel_rank", "channel_name", "video_id")
    assert collect_sorted_tuples(viewed_channels_report(snapshots).rows, *columns) == [
        (1, None, "a"),
        (2, "X", "b"),
    ]
    assert collect_sorted_tuples(
        trending_channels_report(snapshots).rows, *columns
    ) == [(1, "X", "b"), (2, None, "a")]


def test_best_rated_requires_dislikes_and_views_above_threshold(spark, no_categories):
    rows = [
        record("a", dislikes=0),
        record("b", views=100_000),
        record("c", None, likes=1, dislikes=2_000),
    ]
    best_rated_df = best_rated_report(make_snapshots(spark, rows), no_categories).rows
    assert collect_sorted_tuples(best_rated_df, "video_id", "ratio_likes_dislikes") == [
        ("c", 0.0005)
    ]
