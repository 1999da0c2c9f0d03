"""The snapshot table, updated incrementally from a feed of new, late-arriving and corrected records."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from trendlens.functions.dates import month_start
from trendlens.operators.extremes import greatest_row
from trendlens.operators.joins import join_on
from trendlens.operators.keys import order_by_cardinality
from trendlens.operators.videos import VIDEO_DAY_KEYS, filter_keyed_snapshots
from trendlens.scratch import materialize, scratch_scope
from trendlens.sources.schema import (
    DELIVERY_SCHEMA,
    SNAPSHOT_SCHEMA,
    missing_key_reason,
    to_snapshots,
)
from trendlens.sources.stored_table import StoredTable

_ARRIVAL_ORDER_COLUMNS = ["received_at", "delivery_id"]


class SnapshotTable:
    """Stores snapshots in ``<base_dir>/snapshots`` and rejected deliveries in ``<base_dir>/quarantine``.

    The ``action`` column records each row's origin: ``kept`` (from the initial load), ``updated`` (a delivery
    replaced rows from the initial load) or ``inserted`` (a delivery whose key was not in the initial load).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"{SNAPSHOT_SCHEMA}, delivery_id bigint, received_at timestamp, action string"
        partition_by = ["dataset", month_start("day")]
        self.snapshots = StoredTable(
            spark,
            f"{base_dir}/snapshots",
            schema,
            key=VIDEO_DAY_KEYS,
            partition_by=partition_by,
            hot_keys=True,
        )
        quarantine_schema = f"{DELIVERY_SCHEMA}, reason string"
        self.quarantine = StoredTable(
            spark, f"{base_dir}/quarantine", quarantine_schema, key=["delivery_id"]
        )

    def load(self, snapshots: DataFrame) -> None:
        """Run the initial load without a shuffle. No-op if the table is already loaded."""
        audit_cols = {
            "delivery_id": lit(None),
            "received_at": lit(None),
            "action": lit("kept"),
        }
        self.snapshots.replace(
            snapshots.withColumns(audit_cols), "first-load", gather=False
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the latest delivery per dataset, video and day, replacing all existing rows with that key.

        A stored delivery is replaced only by a newer one, so batches can be replayed or arrive out of order.
        Reads only the key columns of the affected month partitions and writes only the changed rows.
        """
        commit_label = f"merge-{uuid.uuid4().hex}"
        rejected = deliveries.withColumn("reason", missing_key_reason()).dropna(
            subset="reason"
        )
        self.quarantine.upsert(rejected, commit_label)
        valid = filter_keyed_snapshots(to_snapshots(deliveries))
        value_cols = [
            name
            for name in valid.columns
            if name not in VIDEO_DAY_KEYS + _ARRIVAL_ORDER_COLUMNS
        ]
        latest = valid.groupBy(order_by_cardinality(*VIDEO_DAY_KEYS)).agg(
            greatest_row(*_ARRIVAL_ORDER_COLUMNS, *value_cols).alias("row")
        )
        with scratch_scope(deliveries.sparkSession):
            latest_deliveries = materialize(latest.select(*VIDEO_DAY_KEYS, "row.*"))
            self.snapshots.upsert(self._changes(latest_deliveries), commit_label)

    def _changes(self, latest_deliveries: DataFrame) -> DataFrame:
        stored = (
            self.snapshots.matching(latest_deliveries, VIDEO_DAY_KEYS)
            .groupBy(*VIDEO_DAY_KEYS)
            .agg(
                bool_or(col("action") != "inserted").alias("was_loaded"),
                *(
                    F.max(name).alias(f"stored_{name}")
                    for name in _ARRIVAL_ORDER_COLUMNS
                ),
            )
        )
        stored_version = struct(
            *(col(f"stored_{name}").alias(name) for name in _ARRIVAL_ORDER_COLUMNS)
        )
        return (
            join_on(latest_deliveries, stored, VIDEO_DAY_KEYS, "left")
            .filter(
                isnull("stored_delivery_id")
                | (struct(*_ARRIVAL_ORDER_COLUMNS) > stored_version)
            )
            .withColumn(
                "action", when(col("was_loaded"), "updated").otherwise("inserted")
            )
        )
