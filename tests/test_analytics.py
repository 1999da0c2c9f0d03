"""Tests for the analytics functions, using small inputs, hand-computed results and non-default parameters."""

import math
from datetime import date
from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    january,
    record,
    make_snapshots,
    collect_sorted_tuples,
)
from trendlens.analytics import (
    categories,
    channels,
    lists,
    networks,
    quality,
    regions,
    tag_sets,
    tags,
    videos,
    views,
)


@pytest.fixture
def snapshots(spark):
    return lambda *records: make_snapshots(spark, records)


def make_records_for_days(video_id: str | None, *days: int, **overrides) -> list[dict]:
    return [record(video_id, january(day), **overrides) for day in days]


def test_missing_day_ends_streak(snapshots):
    result = videos.find_streaks(snapshots(*make_records_for_days("a", 1, 2, 2, 6)))
    assert collect_sorted_tuples(result, "streak_no", "days", "days_away") == [
        (1, 2, None),
        (2, 1, 3),
    ]


def test_reverting_to_earlier_title_starts_new_version(snapshots):
    df = snapshots(
        *make_records_for_days("a", 1, 3, 9, title=None),
        *make_records_for_days("a", 5, title="new"),
    )
    assert collect_sorted_tuples(
        videos.build_attribute_versions(df), "version", "title", "valid_to", "days_seen"
    ) == [
        (1, None, january(5), 2),
        (2, "new", january(9), 1),
        (3, None, None, 1),
    ]


def test_view_spike_is_outlier_among_gains_at_same_age(snapshots):
    day_two_records = [
        record(str(view_count), january(2), views=view_count)
        for view_count in (110, 120, 130, 900)
    ]
    day_one_records = [
        record(row["video_id"], january(1), views=100) for row in day_two_records
    ]
    outliers = views.find_gain_outliers(
        snapshots(*day_one_records, *day_two_records), min_steps=4
    )
    assert_same_rows(
        collect_sorted_tuples(outliers, "video_id", "median_factor", "spread"),
        [("900", 1.2, 0.1)],
    )


def test_growth_curve_fits_exact_power_law_with_zero_error(snapshots):
    curve = views.fit_growth_curves(
        snapshots(*(record(day=january(day), views=7 * day**2) for day in (1, 2, 5)))
    )
    assert_same_rows(collect_sorted_tuples(curve), [(10, 2, 2.0, 0.0)])


def test_turnover_compares_with_previous_list_across_date_gaps(snapshots):
    df = snapshots(
        *make_records_for_days("stays", 1, 4, 5),
        *make_records_for_days("returns", 1, 5),
        *make_records_for_days("visits", 4),
    )
    assert collect_sorted_tuples(
        lists.compute_daily_turnover(df),
        "day",
        "stayed",
        "debuts",
        "returned",
        "left_list",
    ) == [
        (january(1), 0, 2, 0, 0),
        (january(4), 1, 1, 0, 1),
        (january(5), 1, 0, 1, 1),
    ]


def test_retention_does_not_count_uncollected_day_as_churn(snapshots):
    retention = lists.compute_cohort_retention(
        snapshots(*make_records_for_days("a", 1, 3, 4), *make_records_for_days("b", 1)),
        max_age=2,
    )
    assert collect_sorted_tuples(retention, "age", "at_risk", "retention") == [
        (0, 2, 1.0),
        (2, 2, 0.5),
    ]


def test_rolling_week_counts_distinct_videos_in_seven_day_window(snapshots):
    df = snapshots(
        *make_records_for_days("a", 1),
        *make_records_for_days("b", 7, 8, 8),
        *make_records_for_days(None, 8, channel_title="Y"),
    )
    result = channels.compute_rolling_week_stats(df).filter("channel_title = 'X'")
    assert collect_sorted_tuples(
        result, "day", "snapshots_7d", "videos_7d", "share_7d"
    ) == [
        (january(1), 1, 1, 1.0),
        (january(7), 2, 2, 1.0),
        (january(8), 3, 1, 0.75),
    ]


def test_video_is_attributed_to_channel_as_of_month_end_including_empty_months(
    snapshots,
):
    df = snapshots(
        record(day="2024-01-20", views=5),
        record(day="2024-03-02", views=8, channel_title="Y"),
    )
    assert collect_sorted_tuples(
        channels.rank_channels_at_month_end(df), "as_of", "channel_title", "total_views"
    ) == [
        (date(2024, 1, 31), "X", 5),
        (date(2024, 2, 29), "X", 5),
        (date(2024, 3, 31), "Y", 8),
    ]


@pytest.mark.parametrize(
    ("names", "measures"),
    [("abcd", (4, 4, 0.25, 0.25, 2, 0.0)), ("aaabc", (3, 5, 0.6, 0.44, 1, 8 / 30))],
)
def test_channel_concentration_metrics(snapshots, names, measures):
    result = categories.compute_channel_concentration(
        snapshots(*(record(channel_title=name) for name in names))
    )
    assert_same_rows(collect_sorted_tuples(result), [("USvideos", 10, *measures)])


def test_only_published_weeks_are_restated(snapshots):
    published_df = snapshots(record(day=january(2), views=1))
    late_df = snapshots(
        record(day=january(3), views=4), *make_records_for_days("b", 8, 9)
    )
    assert collect_sorted_tuples(
        categories.find_restated_weeks(published_df, late_df)
    ) == [("USvideos", january(1), None, 0, 0, 10, 3, 1, True)]


def test_tag_changes_ignore_order_quoting_and_duplicates(snapshots):
    tag_strings = ["a|b", '"b"|a|a|', "b|c", "[none]"]
    changes = tags.detect_tag_changes(
        snapshots(
            *(
                record(day=january(day), tags=text)
                for day, text in enumerate(tag_strings, 1)
            )
        )
    )
    assert collect_sorted_tuples(changes, "day", "added", "removed", "kept") == [
        (january(3), ("c",), ("a",), 1),
        (january(4), (), ("b", "c"), 0),
    ]


def test_frequent_tag_sets_respect_max_size_and_min_support(snapshots):
    df = snapshots(
        *(
            record(str(n), tags=text)
            for n, text in enumerate(["a|b|c", "c|b|a|d", "a", "e"])
        )
    )
    frequent_sets = tag_sets.find_frequent_tag_sets(
        df, max_size=2, min_baskets=1, min_support=Fraction(1, 2)
    )
    assert dict(collect_sorted_tuples(frequent_sets, "tag_set", "baskets")) == {
        "a": 3,
        "b": 2,
        "c": 2,
        "a|b": 2,
        "a|c": 2,
        "b|c": 2,
    }


def test_regional_spread_uses_earliest_region_as_origin(snapshots):
    df = snapshots(
        *make_records_for_days("a", 1),
        *make_records_for_days("a", 4, 5, dataset="GBvideos"),
        *make_records_for_days("stays at home", 2),
    )
    assert collect_sorted_tuples(regions.compute_regional_spread(df)) == [
        ("US", "GB", 1, 0.5, 3.0, 3)
    ]


def test_channel_aliases_are_transitive_and_ignore_malformed_ids(snapshots):
    video_channel_pairs = [
        ("video000001", "A"),
        ("video000001", "B"),
        ("video000002", "B"),
        ("video000002", "C"),
    ]
    df = snapshots(
        *(
            record(video_id, channel_title=name)
            for video_id, name in [*video_channel_pairs, ("#ID?", "C"), ("#ID?", "D")]
        )
    )
    canonical_names = dict(
        collect_sorted_tuples(
            networks.find_channel_aliases(df), "channel_title", "main_name"
        )
    )
    assert canonical_names == {"A": "B", "B": "B", "C": "B", "D": "D"}


def test_single_pagerank_iteration_on_star_graph(snapshots):
    df = snapshots(
        *(record(str(n), tags=text) for n, text in enumerate(["hub|a", "hub|b"] * 3))
    )
    scores = dict(
        collect_sorted_tuples(
            networks.compute_tag_pagerank(df, iterations=1), "tag", "score"
        )
    )
    assert scores["hub"] == pytest.approx(0.05 + 0.85 * 2 / 3)
    assert math.fsum(scores.values()) == pytest.approx(1)


def test_id_recovery_requires_exactly_one_candidate(snapshots):
    valid_records = [
        record(f"video00000{n}", title=title)
        for n, title in enumerate(["clear", "vague", "vague"])
    ]
    invalid_records = [
        record("#ID?", title="clear"),
        record(None, title="vague"),
        record("#ID?", title="unknown"),
    ]
    assert collect_sorted_tuples(
        quality.find_recoverable_ids(snapshots(*valid_records, *invalid_records)),
        "candidates",
        "recovered_video_id",
    ) == [
        (0, None),
        (1, "video000000"),
        (2, None),
    ]
