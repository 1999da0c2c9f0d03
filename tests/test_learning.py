"""Model tests: holdout accuracy, recovery of known structure in synthetic data, and no leakage of future data."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    get_sql_rows,
    record,
    sample_dir,
    make_snapshots,
    collect_sorted_tuples,
)
from trendlens.learning import queries
from trendlens.learning.categories import predict_categories
from trendlens.learning.engagement import cluster_by_engagement
from trendlens.learning.forecast import daily_features, forecast_next_day
from trendlens.learning.long_runs import debuts, predict_long_runs
from trendlens.learning.suggestions import suggest_tags
from trendlens.learning.topics import assign_topics, compute_monthly_shares
from trendlens.sources.tables import read_snapshots

MESSY_CUTOFF = date(2023, 11, 2)


@pytest.fixture
def sample():
    return sample_dir("sf0.01")


def test_category_prediction_beats_majority_class_baseline(spark, sample, tmp_path):
    videos = get_sql_rows(
        """SELECT DISTINCT ON (video_id) video_id, day, category_id FROM snapshots
           WHERE video_id IS NOT NULL AND day IS NOT NULL ORDER BY day, dataset, category_id""",
        sample,
    )
    train_labels = [
        category
        for _, day, category in videos
        if day < queries.DEFAULT_CUTOFF and category is not None
    ]
    rows = collect_sorted_tuples(
        queries.category_prediction(spark, sample, model_dir=str(tmp_path / "model"))
    )

    assert_same_rows(
        [row[:3] for row in rows],
        [row for row in videos if row[1] >= queries.DEFAULT_CUTOFF],
    )
    actual, predicted = np.array([row[2:] for row in rows if row[2] is not None]).T
    assert (
        np.mean(predicted == actual)
        >= np.mean(actual == max(set(train_labels), key=train_labels.count)) + 0.4
    )
    assert (tmp_path / "model/metadata").exists()


def test_predicts_known_category_for_new_videos_with_missing_fields(spark, tmp_path):
    null_text_fields = {"title": None, "tags": None}
    rows = [
        record("a", title="guitar"),
        record("b", **null_text_fields),
        record("c", title="Goal", category_id=-17),
        record("new", "2024-02-01", title="what a goal!", category_id=None),
        record("blank", "2024-02-01", category_id=99, **null_text_fields),
    ]
    predictions_df = predict_categories(
        make_snapshots(spark, rows), date(2024, 2, 1), str(tmp_path / "model")
    )
    assert collect_sorted_tuples(
        predictions_df, "video_id", "predicted_category_id"
    ) == [("blank", 10), ("new", -17)]


def test_forecast_error_is_less_than_half_of_naive_baseline(spark, sample):
    rows = collect_sorted_tuples(queries.next_day_views_forecast(spark, sample))
    examples_sql = """
        WITH days AS (SELECT * FROM $video_days WHERE views > 0 AND day >= DATE '2024-04-01')
        SELECT d.*, n.views FROM days d JOIN days n USING (dataset, video_id) WHERE n.day = d.day + 1
    """
    assert_same_rows([row[:5] for row in rows], get_sql_rows(examples_sql, sample))
    baseline, actual, predicted = np.log([row[3:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.4 * np.abs(baseline - actual).mean()


def test_long_runs_are_ranked_above_short_runs(spark, sample):
    rows = collect_sorted_tuples(queries.long_run_prediction(spark, sample))
    examples_sql = """
        SELECT dataset, video_id, debut, count(*) FILTER (day <= debut + 13) >= 7
        FROM (SELECT *, min(day) OVER (PARTITION BY dataset, video_id) AS debut FROM $video_days)
        WHERE debut BETWEEN DATE '2024-03-15' AND DATE '2024-05-01' GROUP BY dataset, video_id, debut
    """
    assert_same_rows([row[:4] for row in rows], get_sql_rows(examples_sql, sample))
    long_scores, short_scores = (
        np.array([row[4] for row in rows if row[3] is label]) for label in (True, False)
    )
    assert np.mean(long_scores[:, None] > short_scores) >= 0.7


@pytest.mark.parametrize(
    ("features", "day", "outcome"),
    [(daily_features, "day", "next_views"), (debuts, "debut", "long_run")],
)
def test_features_do_not_leak_future_data(spark, messy_dir, features, day, outcome):
    snapshots = read_snapshots(spark, messy_dir)
    full_history_df = features(snapshots).where(col(day) <= MESSY_CUTOFF)
    point_in_time_df = features(snapshots.where(col("day") <= MESSY_CUTOFF))
    assert (
        collect_sorted_tuples(full_history_df.drop(outcome))
        == collect_sorted_tuples(point_in_time_df.drop(outcome))
        != []
    )


def test_predictions_stay_in_valid_range_on_messy_data(spark, messy_dir, tmp_path):
    snapshots = read_snapshots(spark, messy_dir)
    views = np.array(
        collect_sorted_tuples(
            forecast_next_day(snapshots, MESSY_CUTOFF, str(tmp_path / "a")),
            "predicted_views",
        )
    )
    assert 0 < views.min() <= views.max() < np.inf
    predictions_df = predict_long_runs(
        snapshots,
        MESSY_CUTOFF,
        date(2023, 12, 1),
        date(2024, 12, 1),
        str(tmp_path / "b"),
    )
    probabilities = np.array(collect_sorted_tuples(predictions_df, "probability"))
    assert 0 <= probabilities.min() < probabilities.max() <= 1


def test_clusters_are_compact_ordered_and_independent_of_partitioning(spark, sample):
    clusters_df = queries.engagement_clusters(spark, sample)
    points = clusters_df.toPandas().set_index(["video_id", "cluster"])
    within_cluster_sse = (
        ((points - points.groupby("cluster").transform("mean")) ** 2).to_numpy().sum()
    )
    assert within_cluster_sse <= 0.2 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert list(points.groupby("cluster").log_like_rate.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]
    assert collect_sorted_tuples(
        cluster_by_engagement(read_snapshots(spark, sample).repartition(7))
    ) == collect_sorted_tuples(clusters_df)


def test_identical_points_form_a_single_cluster(spark):
    rows = [
        record("a"),
        record("b"),
        record("c", dislikes=0),
        record("d", likes=None),
        record(None),
    ]
    assert collect_sorted_tuples(
        cluster_by_engagement(make_snapshots(spark, rows)), "video_id", "cluster"
    ) == [("a", 1), ("b", 1)]


def test_suggests_ten_new_tags_per_channel_and_beats_random_baseline(spark, sample):
    sql = """SELECT DISTINCT channel_title, unnest(tag_set), day < DATE '2024-04-01' FROM snapshots
                   WHERE channel_title IS NOT NULL AND day IS NOT NULL"""
    tag_usage = get_sql_rows(sql, sample)
    train_pairs, holdout_pairs = (
        {row[:2] for row in tag_usage if row[2] is is_train}
        for is_train in (True, False)
    )
    tags, channels_per_tag = np.unique(
        [tag for _, tag in train_pairs], return_counts=True
    )
    candidates = set(tags[channels_per_tag >= 5])
    channels = {channel for channel, tag in train_pairs if tag in candidates}
    eligible_pairs = {
        channel: {(channel, tag) for tag in candidates} - train_pairs
        for channel in channels
    }

    rows = collect_sorted_tuples(queries.channel_tag_suggestions(spark, sample))
    assert [row[:2] for row in rows] == [
        (channel, n) for channel in sorted(channels) for n in range(1, 11)
    ]
    assert len({(channel, tag) for channel, _, tag, _ in rows}) == len(rows)
    for channel, _, tag, used in rows:
        assert (channel, tag) in eligible_pairs[channel] and used == (
            (channel, tag) in holdout_pairs
        )
    expected_random_hits = sum(
        10 * len(pairs & holdout_pairs) / len(pairs)
        for pairs in eligible_pairs.values()
    )
    assert sum(row[3] for row in rows) >= 4 * expected_random_hits


def test_tags_from_similar_channels_rank_above_more_popular_tags(spark):
    tag_strings = ["rock|guitar|drums"] * 5 + ["news|weather"] * 9 + ["rare", None]
    rows = [
        record(channel_title=str(n), tags=text) for n, text in enumerate(tag_strings)
    ]
    suggestions_df = suggest_tags(
        make_snapshots(spark, [*rows, record(channel_title="band", tags="rock|guitar")])
    )
    band_df = suggestions_df.where("channel_title = 'band'")
    assert collect_sorted_tuples(band_df, "position", "tag") == [
        (1, "drums"),
        (2, "news"),
        (3, "weather"),
    ]


def test_recovers_synthetic_topics_including_for_untagged_videos(spark):
    rng = random.Random(4)
    terms_by_day = {
        "2024-01-10": ["bake", "oven", "flour", "yeast"],
        "2024-02-10": ["goal", "ball", "team", "cup"],
    }
    rows = [
        record(
            f"{day} {n}",
            day,
            title=" ".join(rng.sample(terms, 2)),
            tags="|".join(rng.sample(terms, n % 5)),
        )
        for day, terms in terms_by_day.items()
        for n in range(30)
    ]
    snapshots = make_snapshots(
        spark, [*rows, rows[0], record(None), record("undated", None)]
    )
    shares = collect_sorted_tuples(
        compute_monthly_shares(snapshots, assign_topics(snapshots))
    )
    assert [row[2:5] for row in shares] == [(30, 31, 1.0), (30, 30, 1.0)]
    assert [set(row[5]) for row in shares] == [
        set(terms) for terms in terms_by_day.values()
    ]


def test_recovers_thirty_tagged_topics_and_one_untagged_topic(spark):
    rng = random.Random(6)
    topic_terms = [
        [f"{word}{topic}" for word in ("a", "b", "c", "d")] for topic in range(31)
    ]
    rows = [
        record(
            f"{topic} {n}",
            title=" ".join(["the", *rng.sample(terms, 3)]),
            tags="|".join(terms) if topic else None,
        )
        for topic, terms in enumerate(topic_terms)
        for n in range(16)
    ]
    assignments = collect_sorted_tuples(
        assign_topics(make_snapshots(spark, rows)), "video_id", "topic"
    )
    pairs = {(video_id.split()[0], topic) for video_id, topic in assignments}
    assert sorted(topic for _, topic in pairs) == list(range(1, 32))
