"""Parallel reader for text files of any name and size, using line-aligned byte ranges.

Spark's readers skip file names that begin with ``_`` or ``.`` and fail on those with a colon, but these files are
valid datasets. Tasks therefore read the bytes through Arrow, one range at a time, and Spark does all parsing.
"""

import io
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    startswith,
    substr,
    when,
)

from trendlens.files import FileInfo, escape_glob, qualify_path
from trendlens.functions.names import is_direct_child_of, source_file_name
from trendlens.session import csv_range_bytes
from trendlens.sources import arrow_files
from trendlens.sources.arrow_files import open_folder, register_module_by_value

register_module_by_value(__name__)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_RANGES_PER_TASK, _FILES_PER_TASK = 4, 200
_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)


def file_listing_to_df(spark: SparkSession, files: Sequence[FileInfo]) -> DataFrame:
    """Convert a file listing to a DataFrame with ``file_name``, ``size`` and ``modified`` columns."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*files))) or [[], [], []], _LISTING_SCHEMA)
    )


class TextFiles:
    """Reader for the given ``files``, located directly under ``folder``.

    If only Hadoop can open the folder, each file is a single range, and files that Spark skips are not read.
    """

    def __init__(self, spark: SparkSession, folder: str, files: Sequence[FileInfo]):
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._can_seek = arrow_files.can_open(self._folder)
        self._range_bytes = csv_range_bytes(spark) if self._can_seek else 1 << 62
        self.listing = file_listing_to_df(spark, files)
        self.has_several_ranges = any(file.size > self._range_bytes for file in files)
        self._tasks = max(
            min(len(files) or 1, spark.sparkContext.defaultParallelism),
            math.ceil(len(files) / _FILES_PER_TASK),
            math.ceil(
                sum(file.size for file in files) / self._range_bytes / _RANGES_PER_TASK
            ),
        )

    def whole(self) -> DataFrame:
        """Return one byte range per file: ``file_name``, ``size``, ``start`` and ``end``."""
        return self.listing.drop("modified").withColumns(
            {"start": lit(0).cast("long"), "end": col("size")}
        )

    def ranges(self) -> DataFrame:
        """Split each file into byte ranges of bounded size, with the same columns as :meth:`whole`."""
        starts = sequence(
            "start",
            greatest(col("size") - 1, "start"),
            lit(self._range_bytes).cast("long"),
        )
        splits = self.whole().withColumn("start", explode(starts))
        return splits.withColumn("end", least(col("start") + self._range_bytes, "size"))

    def read(self, ranges: DataFrame) -> DataFrame:
        """Add ``content``, the bytes of the lines that begin in each range, and align ``start`` to the first line."""
        if not self._can_seek:
            files = self._spark.read.load(
                escape_glob(self._folder), "binaryFile", recursiveFileLookup=True
            )
            bom_length = when(
                startswith("content", lit(_BYTE_ORDER_MARK)), len(_BYTE_ORDER_MARK)
            ).otherwise(0)
            content = substr("content", bom_length + 1)
            contents = files.filter(is_direct_child_of(self._folder)).select(
                source_file_name(), content
            )
            return contents.toDF("file_name", "content").join(ranges, "file_name")
        folder = self._folder

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = open_folder(folder)
            for batch in batches:
                schema = batch.schema.append(pa.field("content", pa.binary()))
                for row in batch.to_pylist():
                    with io.BufferedReader(
                        filesystem.open_input_file(f"{base_path}/{row['file_name']}")
                    ) as file:
                        row["start"], row["content"] = _read_line_range(
                            file, row["start"], row["end"]
                        )
                    yield pa.RecordBatch.from_pylist([row], schema)

        repartitioned = ranges.repartition(self._tasks, "file_name", "start")
        return repartitioned.mapInArrow(
            read_ranges, f"{ranges.schema.toDDL()}, content binary"
        )


def _read_line_range(
    file: io.BufferedReader, start: int, end: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the lines that begin in a range, skipping a leading byte order mark."""
    if (
        start > len(_BYTE_ORDER_MARK)
        or file.read(len(_BYTE_ORDER_MARK)) != _BYTE_ORDER_MARK
    ):
        file.seek(max(start - 1, 0))
        if start:
            file.readline()
    offset = file.tell()
    return offset, (
        file.read(end - offset - 1) + file.readline() if offset < end else b""
    )
