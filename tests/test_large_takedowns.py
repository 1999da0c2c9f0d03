"""Tests for takedowns with too many videos to broadcast."""

from tests.shuffle_files import shuffle_meter
from tests.support import collect_sorted_tuples
from tests.wide_snapshots import DESCRIPTION_BYTES, NUM_VIDEOS, make_wide_snapshots
from trendlens.plans.takedown import take_down_channel
from trendlens.session import BROADCAST_BYTES_KEY, temporary_settings
from trendlens.sources.month_store import read_months, overwrite_months
from trendlens.sources.tables import read_categories


def test_write_and_takedown_do_not_shuffle_stored_rows(spark, messy_dir, tmp_path):
    snapshots = make_wide_snapshots(spark)
    table_dir = str(tmp_path / "table")
    documents_dir = str(tmp_path / "documents")
    get_shuffle_bytes = shuffle_meter(spark)
    max_shuffle_bytes = NUM_VIDEOS * DESCRIPTION_BYTES / 4

    overwrite_months(snapshots, table_dir)
    assert get_shuffle_bytes() < max_shuffle_bytes
    with temporary_settings(
        spark,
        {BROADCAST_BYTES_KEY: "6000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        removed_df = take_down_channel(
            "Odd", table_dir, documents_dir, read_categories(spark, messy_dir)
        )
    assert get_shuffle_bytes() < max_shuffle_bytes
    assert collect_sorted_tuples(removed_df, "removed") == [(NUM_VIDEOS // 2,)]
    assert collect_sorted_tuples(
        read_months(spark, table_dir).groupBy("channel_title").count()
    ) == [("Even", NUM_VIDEOS // 2)]
