"""Streaming record deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, struct, to_json

from trendlens.functions.text import digest
from trendlens.sources.schema import RECORD_SCHEMA, SNAPSHOT_COLUMNS
from trendlens.streaming.job import AppendingJob

_NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, keeping the first, regardless of how far apart they arrive.

    The state stores a digest per row. Streaming deduplication has no map-side combine before its shuffle,
    so a salted first pass prevents a heavily duplicated row from overloading a single task.
    """
    row_json = to_json(struct(*stream.columns), {"ignoreNullFields": "false"})
    keys = {
        "_digest": digest(row_json),
        "_salt": spark_partition_id() % _NUM_SALT_BUCKETS,
    }
    return (
        stream.withColumns(keys)
        .dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .drop(*keys)
    )


class RecordDeduplicator(AppendingJob):
    """Append each distinct snapshot record to a table in the batch where it first appears.

    Deliveries are duplicates if their dataset and all ten snapshot columns are equal, so a
    correction with different counters is a new record.
    """

    schema = RECORD_SCHEMA

    def outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {
            "records": deduplicate_stream(stream.select("dataset", *SNAPSHOT_COLUMNS))
        }

    def result(self) -> DataFrame:
        return self.read("records")
