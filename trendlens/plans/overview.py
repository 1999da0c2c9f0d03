"""Snapshot aggregates shared by multiple reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from trendlens.operators.videos import CHANNEL_KEYS, VIDEO_KEYS


class Overview(NamedTuple):
    """Row counts and date ranges by dataset, channel and category (``groups``), and row counts by video (``videos``).

    When reports are built together, both tables are materialized once to avoid a snapshot scan per report.
    """

    groups: DataFrame
    videos: DataFrame

    @staticmethod
    def of(snapshots: DataFrame) -> "Overview":
        """Build a lazy overview with one group per snapshot, so a standalone report aggregates only once."""
        initial_stats = {
            "rows": lit(1),
            "first_day": col("day"),
            "last_day": col("day"),
        }
        return Overview(
            snapshots.withColumns(initial_stats),
            snapshots.dropna(subset="video_id")
            .groupBy(*VIDEO_KEYS)
            .agg(count("*").alias("appearances")),
        )

    def condensed(self) -> "Overview":
        """Return a copy with ``groups`` pre-aggregated by dataset, channel and category, ready to materialize."""
        return self._replace(groups=self.totals(*CHANNEL_KEYS, "category_id"))

    def totals(self, *keys: str) -> DataFrame:
        """Aggregate ``rows``, ``first_day`` and ``last_day`` by ``keys``."""
        return self.groups.groupBy(*keys).agg(
            F.sum("rows").alias("rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )

    def date_bounds(self) -> DataFrame:
        """Return the ``first_day`` and ``last_day`` of each dataset with at least one non-null date."""
        return self.totals("dataset").drop("rows").filter(isnotnull("first_day"))
