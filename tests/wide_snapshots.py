"""Test snapshots with large descriptions, which make full-row shuffles easy to detect."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import record, make_snapshots
from trendlens.scratch import materialize

NUM_VIDEOS = 4_000
DESCRIPTION_BYTES = 2_000


def make_wide_snapshots(spark: SparkSession) -> DataFrame:
    """Return one row per video with a random description, alternating between the channels Even and Odd."""
    rng = random.Random(1)
    rows = [
        record(
            f"video-{n:05d}",
            "2024-01-05",
            channel_title="Odd" if n % 2 else "Even",
            description=rng.randbytes(DESCRIPTION_BYTES // 2).hex(),
        )
        for n in range(NUM_VIDEOS)
    ]
    return materialize(make_snapshots(spark, rows))
