"""Streaming jobs that detect events in incoming deliveries and append them to a table exactly once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    unix_micros,
)

from trendlens.functions.dates import month_start
from trendlens.functions.names import extract_region
from trendlens.operators.expansion import many_to_many_join
from trendlens.operators.skew import lookup_join
from trendlens.operators.videos import filter_keyed_snapshots
from trendlens.scratch import materialize
from trendlens.sources.schema import to_snapshots
from trendlens.streaming.job import UpdatingJob

MILESTONES = (100_000, 1_000_000, 10_000_000)


class ViewMilestoneAlerts(UpdatingJob):
    """Emit one alert per video and view milestone, for the first delivery in any dataset that exceeds it.

    Alerts are never retracted, so batches should arrive in ``received_at`` order. Spark's state store
    tracks the batch that first exceeded each milestone, and only that batch emits the alert.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, milestones: Sequence[int] = MILESTONES
    ):
        super().__init__(spark, folder)
        self.milestones = list(milestones)
        self.alerts = self.sink(
            "alerts",
            "video_id string, milestone bigint, delivery_id bigint, received_at timestamp, dataset string, "
            "views bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        milestone = explode(lit(self.milestones).cast("array<bigint>")).alias(
            "milestone"
        )
        earliest = F.min(
            struct("batch_time", "received_at", "delivery_id", "dataset", "views")
        ).alias("earliest")
        return (
            stream.dropna(subset="video_id")
            .select("*", milestone, current_timestamp().alias("batch_time"))
            .filter(col("views") > col("milestone"))
            .groupBy("video_id", "milestone")
            .agg(earliest, F.max("batch_time").alias("this_batch"))
            .filter(col("earliest.batch_time") == col("this_batch"))
            .select("video_id", "milestone", "earliest.*")
        )

    def update(self, batch: DataFrame, label: str) -> None:
        self.alerts.append(batch, label)

    def result(self) -> DataFrame:
        return self.alerts.read()


class CrossRegionMatches(UpdatingJob):
    """Append every cross-region pair of deliveries for the same video and day, received within ``max_delay``.

    Deliveries are bucketed by region and time slot and counted, and only buckets that can match are
    joined. Spark's stream-stream join would compare all deliveries of a hot video key in a single task.
    """

    _CELL = ("video_id", "day", "slot", "region", "is_new")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=6),
    ):
        super().__init__(spark, folder)
        self.max_micros = max_delay // timedelta(microseconds=1)
        self.seen = self.table(
            "seen",
            "video_id string, day date, region string, delivery bigint, received bigint, views bigint",
            partition_by=[month_start("day")],
        )
        self.matches = self.sink(
            "matches",
            "delivery_a bigint, delivery_b bigint, video_id string, day date, region_a string, "
            "region_b string, views_gap bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_snapshots(to_snapshots(stream)).select(
            "video_id",
            "day",
            extract_region("dataset").alias("region"),
            col("delivery_id").alias("delivery"),
            unix_micros("received_at").alias("received"),
            "views",
        )

    def update(self, batch: DataFrame, label: str) -> None:
        min_received, max_received = batch.agg(
            F.min("received"), F.max("received")
        ).first()
        if min_received is None or self.seen.has(label):
            return
        in_window = col("received").between(
            min_received - self.max_micros, max_received + self.max_micros
        )
        video_days = batch.select("video_id", "day").distinct()
        stored = (
            self.seen.matching(video_days, video_days.columns)
            .filter(in_window)
            .withColumn("is_new", lit(False))
        )
        deliveries = materialize(
            stored.unionByName(batch.withColumn("is_new", lit(True))).withColumn(
                "slot", floor(col("received") / self.max_micros)
            )
        )
        self.matches.append(self._new_matches(deliveries), label)
        self.seen.append(deliveries.filter("is_new"), label)

    def result(self) -> DataFrame:
        return self.matches.read()

    def _new_matches(self, deliveries: DataFrame) -> DataFrame:
        bucket_counts = deliveries.groupBy(*self._CELL).count()
        candidate_slots = explode(sequence(col("slot_a") - 1, col("slot_a") + 1))
        bucket_pairs = materialize(
            _alias_join_side(bucket_counts, "a")
            .withColumn("slot_b", candidate_slots)
            .join(_alias_join_side(bucket_counts, "b"), ["video_id", "day", "slot_b"])
            .filter(
                (col("region_a") < col("region_b"))
                & (col("is_new_a") | col("is_new_b"))
            )
            .withColumn("cell_pair", monotonically_increasing_id())
        )

        def build_side(side: str) -> DataFrame:
            aliased = _alias_join_side(deliveries, side)
            join_keys = _alias_join_side(deliveries.select(*self._CELL), side).columns
            return lookup_join(aliased, bucket_pairs, join_keys).select(
                "cell_pair", "count_a", "count_b", *aliased.columns
            )

        return (
            many_to_many_join(
                build_side("a"),
                build_side("b"),
                ["cell_pair", "video_id", "day"],
                "count_a",
                "count_b",
            )
            .filter(F.abs(col("received_a") - col("received_b")) <= self.max_micros)
            .withColumn("views_gap", col("views_b") - col("views_a"))
        )


def _alias_join_side(df: DataFrame, side: str) -> DataFrame:
    """Suffix every column except the join keys ``video_id`` and ``day`` with ``side``."""
    return df.toDF(
        *(
            name if name in ("video_id", "day") else f"{name}_{side}"
            for name in df.columns
        )
    )
