"""Snapshot schemas. A snapshot is one video on one trending list on one date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, when

from trendlens.functions.dates import parse_day

# Required columns of a snapshot file and their types. All are nullable.
SNAPSHOT_TYPES = {
    "video_id": "string",
    "trending_date": "string",
    "title": "string",
    "channel_title": "string",
    "category_id": "int",
    "tags": "string",
    "views": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "description": "string",
}
SNAPSHOT_COLUMNS = list(SNAPSHOT_TYPES)
NUMERIC_COLUMNS = [name for name, dtype in SNAPSHOT_TYPES.items() if dtype != "string"]
COUNTER_COLUMNS = ["views", "likes", "dislikes"]

RECORD_SCHEMA = "dataset string, " + ", ".join(
    f"{name} {dtype}" for name, dtype in SNAPSHOT_TYPES.items()
)
SNAPSHOT_SCHEMA = RECORD_SCHEMA.replace("trending_date string", "day date")
DELIVERY_SCHEMA = f"delivery_id bigint, received_at timestamp, {RECORD_SCHEMA}"
FILE_SCHEMA = "file_name string, content string"


def to_snapshots(records: DataFrame) -> DataFrame:
    """Replace the ``trending_date`` string with the parsed date column ``day``, as all jobs expect."""
    parsed = records.withColumn("trending_date", parse_day("trending_date"))
    return parsed.withColumnRenamed("trending_date", "day")


def missing_key_reason() -> Column:
    """Return why a record's (video, day) key is invalid: ``no_video_id``, ``bad_date``, or null if it is valid."""
    return when(isnull("video_id"), "no_video_id").when(
        parse_day("trending_date").isNull(), "bad_date"
    )
