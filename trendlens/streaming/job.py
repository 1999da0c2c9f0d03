"""Base classes for streaming jobs: checkpoint and table storage, and exactly-once batch processing.

No job sets a watermark, because late-arriving snapshots must never be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trendlens.files import create_folder, escape_glob
from trendlens.scratch import scratch_scope
from trendlens.session import temporary_settings
from trendlens.sources.schema import DELIVERY_SCHEMA
from trendlens.sources.stored_table import StoredTable, conform_to_schema

# State is never evicted, so store it on disk with RocksDB instead of on the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, the file source ignores files last modified more than a week before the newest one.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str = DELIVERY_SCHEMA
) -> DataFrame:
    """Read the Parquet files that arrive in a folder or its subfolders as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS
    )
    return reader.parquet(escape_glob(folder))


class StreamJob(ABC):
    """A job that stores its checkpoints and tables in ``folder``. Reusing the folder resumes the job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its last batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job on a stream; ``trigger`` is passed to Spark's ``DataStreamWriter.trigger``."""
        session = stream.sparkSession
        state_store_conf = {
            name: session.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        }
        with temporary_settings(session, state_store_conf):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        for query in self.start(stream, availableNow=True):
            query.awaitTermination()


class AppendingJob(StreamJob):
    """An append-only job whose tables share one ``schema``. Spark's file sink provides exactly-once writes."""

    schema: str

    @abstractmethod
    def outputs(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Return the stream of new rows for each table, keyed by table name."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            name: conform_to_schema(df, self.schema)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/{name}")
            for name, df in self.outputs(stream).items()
        }

    def read(self, name: str) -> DataFrame:
        """Return the committed rows of one table."""
        return self.spark.read.schema(self.schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )


class BatchSink:
    """An idempotent Parquet sink partitioned by batch, so a replayed batch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self.path = path
        self._schema = schema
        create_folder(spark, path)

    def append(self, df: DataFrame, label: str) -> None:
        """Write one batch to the partition for ``label``."""
        writer = (
            conform_to_schema(df, self._schema)
            .withColumn("batch", lit(label))
            .write.partitionBy("batch")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return (
            self._spark.read.schema(f"{self._schema}, batch string")
            .parquet(escape_glob(self.path))
            .drop("batch")
        )


class UpdatingJob(StreamJob):
    """A job that updates its tables in every micro-batch.

    After a failure, Spark replays the last batch. Table commits are idempotent, so :meth:`update` only
    has to commit each table before the tables whose previous contents it was derived from.
    """

    output_mode = "append"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to :meth:`update`."""

    @abstractmethod
    def update(self, batch: DataFrame, label: str) -> None:
        """Commit one batch to the job's tables under ``label``.

        If :meth:`transform` is stateful, read the batch exactly once, even on replay, because reading
        it commits the state.
        """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "updates": self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        }

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[Column | str] = (),
    ) -> StoredTable:
        """Open a table that the job reads back in later batches."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, key, partition_by=partition_by
        )

    def sink(self, name: str, schema: str) -> BatchSink:
        """Open an append-only output table."""
        return BatchSink(self.spark, f"{self.folder}/{name}", schema)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.update(batch, f"batch-{batch_id}")
