"""Analytics for links in video descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, count_distinct, explode

from trendlens.functions.text import host_name, extract_link_authorities


def count_linked_hosts(snapshots: DataFrame) -> DataFrame:
    """Count the distinct videos and channels that link to each host. Descriptions are dropped before any shuffle."""
    authorities = explode(array_distinct(extract_link_authorities("description")))
    return (
        snapshots.dropna(subset=["video_id", "description"])
        .select("dataset", "video_id", "channel_title", authorities.alias("authority"))
        .distinct()
        .groupBy("dataset", host_name("authority").alias("host"))
        .agg(
            count_distinct("video_id").alias("videos"),
            count_distinct("channel_title").alias("channels"),
        )
        .filter(col("host") != "")
    )
