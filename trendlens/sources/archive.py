"""Reader for an input folder of snapshot CSV files, one per dataset, whose headers may differ.

Headers are read first. Records from all accepted files are then parsed together, and the ten snapshot columns
are selected by their positions in each file's header.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    transform,
    zip_with,
)

from trendlens.files import FileInfo, list_files
from trendlens.functions.counters import parse_integer
from trendlens.functions.dates import parse_day
from trendlens.functions.names import DATASET_SUFFIX, extract_dataset, extract_region
from trendlens.scratch import materialize
from trendlens.sources.csv_export import BACKSLASH_ESCAPE
from trendlens.sources.csv_records import Dialect, record_ranges, strip_carriage_return
from trendlens.sources.schema import NUMERIC_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_TYPES
from trendlens.sources.text_files import TextFiles

_log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 100


def list_dataset_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List the dataset (``.csv``) files in a folder, non-recursively.

    Batch runs, audits and streams all use this for file discovery.
    """
    return [
        file for file in list_files(spark, folder) if file.name.endswith(DATASET_SUFFIX)
    ]


def cast_raw_column(name: str) -> Column:
    """Cast a raw snapshot column to its target type. Unparseable values become null."""
    if name == "trending_date":
        return parse_day(name)
    return (
        parse_integer(col(name), SNAPSHOT_TYPES[name])
        if name in NUMERIC_COLUMNS
        else col(name)
    )


def parse_snapshots(raw_records: DataFrame) -> DataFrame:
    """Parse the output of :meth:`Archive.raw_records` into typed snapshots."""
    typed_columns = [cast_raw_column(name).alias(name) for name in SNAPSHOT_COLUMNS]
    return raw_records.select("dataset", *typed_columns).withColumnRenamed(
        "trending_date", "day"
    )


class Archive:
    """Reader for the dataset files in ``folder``, optionally limited to ``files``. Validates headers on creation.

    ``escape`` is the character that escapes a quote inside a quoted field.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        escape: str = BACKSLASH_ESCAPE,
        files: Sequence[FileInfo] | None = None,
    ):
        self._dialect = Dialect(escape)
        self._files = TextFiles(
            spark, folder, list_dataset_files(spark, folder) if files is None else files
        )
        self._ranges = record_ranges(self._files, self._dialect)
        self._headers = materialize(self._read_headers())
        for file_name, missing_columns in (
            self.rejected().orderBy("file_name").take(_MAX_LOGGED_REJECTIONS)
        ):
            _log.warning(
                "Skipping %s, which lacks the columns %s",
                file_name,
                ", ".join(missing_columns),
            )

    def headers(self) -> DataFrame:
        """Return each ``file_name`` with its ``missing`` and ``extra`` columns relative to the snapshot schema."""
        return self._headers.select("file_name", "missing", "extra")

    def rejected(self) -> DataFrame:
        """Return the rejected files and their missing columns."""
        return self._headers.filter(size("missing") > 0).select("file_name", "missing")

    def raw_records(self) -> DataFrame:
        """Return every record as ``file_name``, ``dataset`` and the ten snapshot columns, all as strings."""
        column_positions = self._headers.filter(size("missing") == 0).select(
            "file_name", "positions"
        )
        exploded = posexplode(
            self._dialect.records(col("content").cast("string"))
        ).alias("index", "record")
        quoted, unquoted = self._dialect.fields(col("record"))
        records = (
            self._files.read(self._ranges.join(column_positions, "file_name"))
            .select("file_name", "positions", "has_header", exploded)
            .withColumn("record", strip_carriage_return(col("record")))
            .filter(isnotnull("record") & ~(col("has_header") & (col("index") == 0)))
            .select(
                "file_name", "positions", quoted.alias("quoted"), unquoted.alias("rest")
            )
        )

        def get_field(position: Column) -> Column:
            return nullif(
                self._dialect.value(get("quoted", position), get("rest", position)),
                lit(""),
            )

        raw_columns = [
            get_field(col("positions")[i]).alias(name)
            for i, name in enumerate(SNAPSHOT_COLUMNS)
        ]
        return records.select(
            "file_name", extract_dataset("file_name").alias("dataset"), *raw_columns
        )

    def snapshots(self) -> DataFrame:
        """Return every record as a typed snapshot."""
        return parse_snapshots(self.raw_records())

    def _read_headers(self) -> DataFrame:
        header = self._dialect.first_record(col("content").cast("string")).alias(
            "header"
        )
        header_lines = self._files.read(self._ranges.filter("has_header")).select(
            "file_name", header
        )
        column_names = zip_with(
            *self._dialect.fields(col("header")), self._dialect.value
        )
        required = lit(SNAPSHOT_COLUMNS)
        return (
            self._files.listing.join(header_lines, "file_name", "left")
            .withColumn("names", coalesce(column_names, array()))
            .select(
                "file_name",
                transform(
                    required, lambda name: array_position("names", name).cast("int") - 1
                ).alias("positions"),
                sort_array(array_except(required, "names")).alias("missing"),
                sort_array(array_except("names", required)).alias("extra"),
            )
        )


def load_archive(
    spark: SparkSession, folder: str, escape: str = BACKSLASH_ESCAPE
) -> DataFrame:
    """Load a folder as typed rows with ``dataset`` and ``region``, keeping the source column names."""
    snapshots = (
        Archive(spark, folder, escape)
        .snapshots()
        .withColumnRenamed("day", "trending_date")
    )
    return snapshots.select(
        "dataset", extract_region("dataset").alias("region"), *SNAPSHOT_COLUMNS
    )
