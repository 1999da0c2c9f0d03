"""Tests comparing approximate query results with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from tests.support import (
    get_sql_rows,
    record,
    sample_dir,
    make_snapshots,
    collect_sorted_tuples,
)
from trendlens.analytics import queries
from trendlens.analytics.networks import detect_tag_communities
from trendlens.analytics.sketches import find_heavy_hitter_tags
from trendlens.analytics.tag_sets import find_related_videos


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.01")


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT dataset, date_trunc('month', day)::DATE AS month, count(*), count(DISTINCT video_id),
               count(DISTINCT channel_title), len(list_distinct(flatten(list(tag_set))))
        FROM snapshots WHERE day IS NOT NULL GROUP BY ROLLUP (dataset, month)
    """
    expected = {row[:2]: row[2:] for row in get_sql_rows(sql, data_dir)}
    estimates = collect_sorted_tuples(queries.approx_distinct_reach(spark, data_dir))
    assert len(estimates) == len(expected)
    for dataset, month, snapshot_count, *approx_counts in estimates:
        expected_snapshot_count, *exact_counts = expected[dataset, month]
        assert snapshot_count == expected_snapshot_count
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    sql = "SELECT dataset, category_id, list(views ORDER BY views) FROM snapshots WHERE views IS NOT NULL"
    groups = {row[:2]: row[2] for row in get_sql_rows(f"{sql} GROUP BY ALL", data_dir)}
    estimates = collect_sorted_tuples(queries.approx_view_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(groups)
    for dataset, category, percentile, group_size, views in estimates:
        values = groups[dataset, category]
        assert group_size == len(values) and views in values
        assert bisect_left(values, views) <= (percentile / 100 + 0.005) * group_size + 1
        assert (
            bisect_right(values, views) >= (percentile / 100 - 0.005) * group_size - 1
        )


def test_finds_heavy_hitters_when_tag_cardinality_exceeds_sketch_size(spark):
    tag_lists = [
        [f"rare {n}-{i}" for i in range(30)]
        + [f"tag {i}" for i in range(1, 40) if n % i == 0]
        for n in range(4000)
    ]
    tag_counts = Counter(tag for tags in tag_lists for tag in tags)
    records = [record(tags="|".join(tags)) for tags in tag_lists] + [
        record(dataset="GBvideos", tags="|")
    ]
    actual = collect_sorted_tuples(
        find_heavy_hitter_tags(make_snapshots(spark, records).coalesce(2)),
        "tag",
        "tokens",
        "estimate",
    )

    tolerance = tag_counts.total() / 1000
    assert (
        {tag for tag, _, _ in actual}
        >= {tag for tag, count in tag_counts.items() if count >= 2 * tolerance}
        != set()
    )
    for tag, tokens, estimate in actual:
        assert (
            tokens == tag_counts.total()
            and tag_counts[tag] >= tolerance
            and abs(estimate - tag_counts[tag]) <= tolerance
        )


def test_related_videos_match_exact_results(spark, data_dir):
    expected = set(get_sql_rows("SELECT * FROM $all_related_videos", data_dir))
    actual = collect_sorted_tuples(queries.approx_related_videos(spark, data_dir))
    assert actual == sorted(expected) != []


@pytest.mark.usefixtures("as_if_large")
def test_all_videos_with_near_identical_tags_are_related(spark):
    tags = {f"{n:02d}": "a|b|c|d|e" + "|special" * (n < 4) for n in range(14)}
    related_df = find_related_videos(
        make_snapshots(
            spark, [record(video_id, tags=text) for video_id, text in tags.items()]
        )
    )
    assert collect_sorted_tuples(related_df, "video_a", "video_b") == list(
        combinations(tags, 2)
    )


@pytest.mark.parametrize("crowd", [90, 101])
def test_finds_all_related_pairs_when_many_unrelated_videos_share_their_tags(
    spark, crowd
):
    shared_tags = [f"s2-{n}" for n in range(7)]
    tag_lists = [shared_tags] * 30 + [[*shared_tags, "x2-0", "x2-1", "x2-2"]] * 30
    tag_lists += [
        [*shared_tags, *(f"own-{video}-{n}" for n in range(20))]
        for video in range(crowd)
    ]
    snapshots = make_snapshots(
        spark, [record(str(n), tags="|".join(tags)) for n, tags in enumerate(tag_lists)]
    )
    assert find_related_videos(snapshots).count() == 1770


def test_tag_communities_linked_by_one_edge_are_not_merged(spark):
    tag_strings = (
        ["a|b|c|d"] * 9
        + ["w|x|y|z"] * 9
        + ["d|w"] * 3
        + ["lonely|pair", None, "[none]"]
    )
    communities_df = detect_tag_communities(
        make_snapshots(
            spark, [record(str(n), tags=text) for n, text in enumerate(tag_strings)]
        )
    )
    assert collect_sorted_tuples(communities_df, "tag", "community") == list(
        zip("abcdwxyz", "aaaawwww")
    )
