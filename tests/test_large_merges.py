"""Tests for merges with too many keys to broadcast."""

from datetime import UTC, datetime

import pytest

from tests.shuffle_files import shuffle_meter
from tests.support import make_df, record, collect_sorted_tuples
from tests.wide_snapshots import DESCRIPTION_BYTES, NUM_VIDEOS, make_wide_snapshots
from trendlens.operators import key_filter
from trendlens.plans.snapshot_table import SnapshotTable
from trendlens.scratch import materialize
from trendlens.sources.schema import DELIVERY_SCHEMA


def test_load_merge_and_read_do_not_shuffle_stored_rows(spark, as_if_large, tmp_path):
    snapshots = make_wide_snapshots(spark)
    table = SnapshotTable(spark, str(tmp_path))
    overrides = {"views": 7, "received_at": datetime(2024, 2, 6, tzinfo=UTC)}
    deliveries = [
        record(video, "2024-01-05", delivery_id=n, **overrides)
        for n, video in enumerate(["video-00003", "new"])
    ]
    get_shuffle_bytes = shuffle_meter(spark)
    max_shuffle_bytes = NUM_VIDEOS * DESCRIPTION_BYTES / 10

    table.load(snapshots)
    assert get_shuffle_bytes() < max_shuffle_bytes
    table.merge(make_df(spark, deliveries, DELIVERY_SCHEMA))
    merged_df = table.snapshots.read()
    assert sorted(row.action for row in merged_df.collect()) == [
        "inserted",
        *["kept"] * (NUM_VIDEOS - 1),
        "updated",
    ]
    assert get_shuffle_bytes() < max_shuffle_bytes


@pytest.mark.parametrize("words", [1, 1000])
def test_key_filter_is_exact_despite_hash_collisions(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "_MAX_WORDS", words)
    keys = [(None, 1), ("a", None), (None, None), *(("a", n) for n in range(0, 60, 2))]
    rows = [(text, n) for text in ("a", "b", None) for n in (None, *range(60))] + [
        ("a", 2),
        ("a", 3),
    ] * 30
    df = make_df(spark, rows, "text string, n int")
    keys_df = materialize(make_df(spark, keys, "text string, n long"))
    for how, keep_matches in [("left_semi", True), ("left_anti", False)]:
        expected = [row for row in rows if (row in keys) == keep_matches]
        assert sorted(
            collect_sorted_tuples(key_filter.filter_by_keys(df, keys_df, how)), key=str
        ) == sorted(expected, key=str)
