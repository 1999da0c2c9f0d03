"""Partitioned Parquet tables with atomic, labelled commits.

Plain Parquet cannot be updated in place, and an overwrite loses the table if the job fails midway. Each
change is therefore written to a new folder and committed by a marker file that lists the current folders
of every partition::

    <path>/data/<rows or changes>-<token>/_partition=<hash>/
    <path>/_commits/<version>.<label>

Writes with an already committed label are skipped, which makes batch retries idempotent. Concurrent
writers are not supported.
"""

import json
from collections.abc import Collection, Sequence
from itertools import chain
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from trendlens.files import (
    OwnedFolder,
    create_marker,
    exists,
    list_files,
    escape_glob,
    read_marker,
)
from trendlens.operators.joins import join_on
from trendlens.operators.key_filter import filter_by_keys
from trendlens.operators.keys import order_by_cardinality, window_by
from trendlens.scratch import materialize

KEY_BUCKETS = 8

_ROWS, _CHANGES = "rows", "changes"
_CHANGE_COLUMNS = "_version int, _deleted boolean"
_PARTITION_COLUMN = "_partition"


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the DDL string ``schema``."""
    return rows.select(
        *(col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema))
    )


def key_bucket(column: str, num_buckets: int) -> Column:
    """Return a hash bucket for partitioning keys with no time component. A table's ``num_buckets`` must not change."""
    return pmod(xxhash64(column), num_buckets)


class StoredTable:
    """A table stored at ``path`` and defined by the DDL string ``schema``.

    A table with a ``key`` supports merge-on-read upserts, which write only the changed keys.
    ``partition_by`` must be derived from the key. A batch reads and writes only the affected partitions,
    and each partition is compacted after it accumulates ``compact_after`` changes. Set ``hot_keys``
    if the number of rows per key is unbounded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        compact_after: int = 32,
        partition_by: Sequence[Column | str] = (),
        hot_keys: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = list(key)
        self._compact_after = compact_after
        self._hot_keys = hot_keys
        self._partition = xxhash64(*partition_by) if partition_by else lit(0)
        self._own_folders: dict[str, OwnedFolder] = {}
        log_dir = f"{path}/_commits"
        markers = (
            [file.name for file in list_files(spark, log_dir) if file.name[0].isdigit()]
            if exists(spark, log_dir)
            else []
        )
        self._labels = {unquote(marker.partition(".")[2]) for marker in markers}
        self._folders: dict[str, list[str]] = (
            json.loads(read_marker(spark, f"{log_dir}/{markers[-1]}"))
            if markers
            else {}
        )

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label in self._labels

    def read(self) -> DataFrame:
        """Read the table as of the latest commit known to this instance."""
        return self._read(self._folders)

    def matching(self, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Semi-join the table with ``batch`` on ``columns``, which must determine the partition."""
        partitions = {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in batch.select(self._partition).distinct().collect()
        }
        return self._filtered(
            self._read(partitions & self._folders.keys()),
            batch.select(*columns),
            "left_semi",
        )

    def replace(self, rows: DataFrame, label: str, gather: bool = True) -> None:
        """Overwrite the entire table with ``rows``.

        ``gather`` rebalances each partition into few files, with a full shuffle. Otherwise tasks write their own rows.
        """
        self._commit(
            _ROWS,
            conform_to_schema(rows, self._schema),
            label,
            replaced=self._folders,
            gather=gather,
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` to a table that has no key."""
        if self._key:
            raise ValueError("A table with a key takes upserts, not appends.")
        self._commit(_ROWS, conform_to_schema(rows, self._schema), label)

    def upsert(
        self, rows: DataFrame, label: str, delete_where: Column | None = None
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys. Rows matching ``delete_where`` are deletes."""
        if not self._key:
            raise ValueError("A table without a key cannot take upserts.")
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes = rows.withColumns(
            {"_version": lit(len(self._labels)), "_deleted": is_deleted}
        )
        self._commit(
            _CHANGES,
            conform_to_schema(changes, f"{self._schema}, {_CHANGE_COLUMNS}"),
            label,
        )

    def _read(self, partitions: Collection[str]) -> DataFrame:
        def get_paths(kind: str) -> list[str]:
            subpaths = [
                f"{folder}/{partition}"
                for partition in partitions
                for folder in self._folders[partition]
            ]
            return [
                escape_glob(f"{self._path}/data/{subpath}")
                for subpath in subpaths
                if subpath.startswith(kind)
            ]

        if get_paths(_ROWS):
            base = self._spark.read.schema(self._schema).parquet(*get_paths(_ROWS))
        else:
            base = self._spark.createDataFrame([], self._schema).limit(0)
        if not get_paths(_CHANGES):
            return base
        changes = self._spark.read.schema(f"{self._schema}, {_CHANGE_COLUMNS}").parquet(
            *get_paths(_CHANGES)
        )
        version_rank = rank().over(window_by(*self._key).orderBy(desc("_version")))
        latest = changes.withColumn("_age", version_rank).filter(
            (col("_age") == 1) & ~col("_deleted")
        )
        return self._filtered(base, changes.select(self._key), "left_anti").unionByName(
            latest.select(base.columns)
        )

    def _filtered(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self._hot_keys:
            return filter_by_keys(rows, materialize(keys.distinct()), how)
        return join_on(rows, keys, keys.columns, how)

    def _commit(
        self,
        kind: str,
        rows: DataFrame,
        label: str,
        replaced: Collection[str] = (),
        gather: bool = True,
    ) -> None:
        if self.has(label):
            return
        folder = OwnedFolder(self._spark, f"{self._path}/data", kind)
        self._own_folders[folder.name] = folder
        with_partition = rows.withColumn(_PARTITION_COLUMN, self._partition)
        if gather:
            with_partition = with_partition.hint("rebalance", _PARTITION_COLUMN)
        # Rows with similar keys tend to have similar values, so sorting improves compression of files and spills.
        sorted_rows = with_partition.sortWithinPartitions(
            _PARTITION_COLUMN, *order_by_cardinality(*self._key)
        )
        sorted_rows.write.parquet(
            folder.path, mode="append", partitionBy=_PARTITION_COLUMN
        )

        old_manifest = self._folders
        new_manifest = {
            partition: folders
            for partition, folders in old_manifest.items()
            if partition not in replaced
        }
        file_names = [
            file.name for file in list_files(self._spark, folder.path, recursive=True)
        ]
        for partition in {
            name.partition("/")[0]
            for name in file_names
            if name.startswith(_PARTITION_COLUMN)
        }:
            new_manifest[partition] = [*new_manifest.get(partition, []), folder.name]
        marker_path = (
            f"{self._path}/_commits/{len(self._labels):010d}.{quote(label, safe='')}"
        )
        create_marker(self._spark, marker_path, json.dumps(new_manifest))
        self._folders = new_manifest
        self._labels.add(label)

        if replaced:
            # Retain the previous version, since readers may still be using it.
            for name in self._own_folders.keys() - set(
                chain(*old_manifest.values(), *new_manifest.values())
            ):
                self._own_folders.pop(name).remove()
        if to_compact := [
            partition
            for partition, folders in new_manifest.items()
            if len(folders) > self._compact_after
        ]:
            self._commit(
                _ROWS,
                self._read(to_compact),
                f"compaction-{len(self._labels)}",
                to_compact,
            )
