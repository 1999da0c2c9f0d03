"""Parquet storage for typed snapshots, partitioned by dataset and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, lit

from trendlens.files import escape_glob
from trendlens.functions.dates import month_start
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.sources.schema import SNAPSHOT_SCHEMA

PARTITION_COLUMNS = ["dataset", "month"]


def overwrite_months(
    snapshots: DataFrame, path: str, partitions_to_clear: DataFrame | None = None
) -> None:
    """Write snapshots idempotently, overwriting only the month partitions they cover.

    Rows with a null day go to their dataset's null month partition. There is no shuffle: each task writes one
    file per month it holds, sorted by video so that repeated text compresses well. Dynamic partition overwrite
    only replaces partitions that receive rows, so each dataset and month in ``partitions_to_clear`` gets a
    placeholder row flagged ``vacant``, which readers filter out.
    """
    df = snapshots.withColumns({"month": month_start("day"), "vacant": lit(False)})
    if partitions_to_clear is not None:
        df = df.unionByName(
            partitions_to_clear.select(*PARTITION_COLUMNS, lit(True).alias("vacant")),
            allowMissingColumns=True,
        )
    (
        df.sortWithinPartitions(*PARTITION_COLUMNS, "video_id", "day")
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", compression="zstd")
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Read the table. Filters on ``dataset`` or ``month`` use partition pruning."""
    df = spark.read.schema(f"{SNAPSHOT_SCHEMA}, vacant boolean, month date").parquet(
        escape_glob(path)
    )
    return (
        df.filter(~col("vacant").eqNullSafe(True))
        .drop("vacant")
        .fillna({"dataset": ""})
    )


def latest_month_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows in each dataset's latest month, which is still receiving updates."""
    latest_months = (
        snapshots.dropna(subset="day")
        .groupBy("dataset")
        .agg(month_start(F.max("day")).alias("month"))
    )
    with_month = snapshots.withColumn("month", month_start("day"))
    return lookup_join(
        with_month, materialize(latest_months), PARTITION_COLUMNS, "left_semi"
    ).drop("month")


def summarise_months(snapshots: DataFrame) -> DataFrame:
    """Return control totals for each partition of the table."""
    return snapshots.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("snapshots"),
        count_distinct("video_id").alias("videos"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("views").alias("views_sum"),
        F.sum(length("description")).alias("description_chars"),
    )
