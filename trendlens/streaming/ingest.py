"""Exactly-once ingestion of incoming files and deliveries into tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    when,
)

from trendlens.files import FileInfo
from trendlens.functions.dates import parse_day, utc_date
from trendlens.sources.archive import Archive, list_dataset_files
from trendlens.sources.csv_export import BACKSLASH_ESCAPE
from trendlens.sources.schema import (
    DELIVERY_SCHEMA,
    SNAPSHOT_SCHEMA,
    missing_key_reason,
)
from trendlens.sources.text_files import file_listing_to_df
from trendlens.streaming.job import AppendingJob, UpdatingJob

ROUTES = ("current", "late", "quarantine")


class ArchiveIngest(UpdatingJob):
    """Append the snapshots of each CSV file that arrives in ``input_dir`` to a table.

    Spark's file source skips empty and hidden files, so each trigger instead compares the batch reader's file
    listing with the ``claimed`` table. New files are recorded there before loading, so a replayed batch
    loads the same files. Files with missing columns are listed in the ``rejected`` table. A file must be
    fully written before it is given a ``.csv`` extension.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_dir: str,
        escape: str = BACKSLASH_ESCAPE,
    ):
        super().__init__(spark, folder)
        self.input_dir, self.escape = input_dir, escape
        self.claimed = self.table(
            "claimed", "file_name string, size bigint, modified bigint, batch string"
        )
        self.snapshots = self.sink("snapshots", SNAPSHOT_SCHEMA)
        self.rejected = self.sink("rejected", "file_name string, missing array<string>")

    def watch(self) -> DataFrame:
        """Return the rate stream that drives this job. It emits one row per trigger, so set a trigger interval."""
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def update(self, batch: DataFrame, label: str) -> None:
        listing = file_listing_to_df(
            self.spark, list_dataset_files(self.spark, self.input_dir)
        )
        new_files = listing.join(self.claimed.read(), "file_name", "left_anti")
        if not new_files.isEmpty():
            self.claimed.append(new_files.withColumn("batch", lit(label)), label)
        if self.claimed.has(label):
            batch_files = (
                self.claimed.read().filter(col("batch") == label).drop("batch")
            )
            archive = Archive(
                self.spark,
                self.input_dir,
                self.escape,
                [FileInfo(*row) for row in batch_files.collect()],
            )
            self.rejected.append(archive.rejected(), label)
            self.snapshots.append(archive.snapshots(), label)

    def result(self) -> DataFrame:
        """Return control totals for the snapshots table, by dataset and date."""
        return (
            self.snapshots.read()
            .groupBy("dataset", col("day").alias("trending_date"))
            .agg(
                count("*").alias("snapshots"),
                count_distinct("video_id").alias("videos"),
                F.sum("views").alias("views_sum"),
            )
        )


class LateRowRouter(AppendingJob):
    """Route each delivery, with all its columns, to the ``current``, ``late`` or ``quarantine`` table.

    A delivery is late if it was received more than ``max_delay_days`` after its trending date, in UTC. It is
    quarantined with a ``reason`` if it has no video id, no parseable date or a date in the future.
    """

    schema = f"{DELIVERY_SCHEMA}, day date, delay_days bigint, reason string"

    def __init__(self, spark: SparkSession, folder: str, max_delay_days: int = 2):
        super().__init__(spark, folder)
        self.max_delay_days = max_delay_days

    def outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        delay = col("delay_days")
        route = when(isnotnull("reason"), "quarantine").when(
            delay > self.max_delay_days, "late"
        )
        routed = (
            stream.withColumn("day", parse_day("trending_date"))
            .withColumn("delay_days", datediff(utc_date("received_at"), "day"))
            .withColumn("reason", missing_key_reason().when(delay < 0, "future_date"))
            .withColumn("route", route.otherwise("current"))
        )
        return {name: routed.filter(col("route") == name) for name in ROUTES}

    def result(self) -> DataFrame:
        """Return each delivery's route, along with its delay and quarantine reason."""
        output_columns = [
            "delivery_id",
            "dataset",
            "video_id",
            "day",
            "delay_days",
            "reason",
        ]
        route_dfs = [
            self.read(route).select(*output_columns, lit(route).alias("route"))
            for route in ROUTES
        ]
        return reduce(DataFrame.unionByName, route_dfs)
