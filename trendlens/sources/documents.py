"""Read and write report documents, each stored as a single ``<dataset>-<report>.json`` file regardless of size.

Tasks stream a document's fragments to a hidden temporary file, which is renamed once complete. Very large
documents are written as part files in parallel and then concatenated by a single task. The folder must be
accessible to Arrow.
"""

import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    format_string,
    from_json,
    lit,
    map_values,
    min_by,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from trendlens.files import FileInfo, create_folder, list_files, qualify_path
from trendlens.operators.ranking import ascending, with_running_total
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize, scratch_path
from trendlens.session import rows_per_task, shuffle_partition_count
from trendlens.sources.arrow_files import open_folder, register_module_by_value
from trendlens.sources.document_layout import INDENT
from trendlens.sources.text_files import TextFiles, file_listing_to_df

register_module_by_value(__name__)

DOCUMENT_KEYS = ["dataset", "report"]
TOMBSTONE = "null\n"

_FILE_NAME_PATTERN = r"(?s)\A(.*)-([0-9])\.json\Z"
# Fragments are cheap to write, so a single task handles documents up to this multiple of the rows per task.
_SINGLE_TASK_FACTOR = 10


def write_documents(fragments: DataFrame, lengths: DataFrame, folder: str) -> None:
    """Write documents from their fragments, overwriting existing versions and leaving other documents unchanged.

    ``lengths`` has rows of dataset, report and ``length`` that sum to each document's approximate fragment count.
    """
    spark = fragments.sparkSession
    fragments = fragments.filter(col("times") > 0)
    folder = _prepare_folder(spark, folder)
    max_length = _SINGLE_TASK_FACTOR * rows_per_task(spark)
    num_partitions = shuffle_partition_count(spark)
    oversized = (
        lengths.groupBy(*DOCUMENT_KEYS)
        .agg(F.sum("length").alias("length"))
        .filter(col("length") > max_length)
    )
    if oversized.isEmpty():
        _write_files(
            _sort_fragments(
                fragments.repartition(num_partitions, *DOCUMENT_KEYS).withColumn(
                    "part", lit(0)
                )
            ),
            folder,
        ).collect()
        return

    section_keys = [*DOCUMENT_KEYS, "section"]
    oversized_doc_fragments = lookup_join(
        fragments, materialize(oversized), DOCUMENT_KEYS, "left_semi"
    )
    section_lengths = materialize(
        oversized_doc_fragments.groupBy(*section_keys).agg(
            F.sum("times").alias("length")
        )
    )
    offsets = with_running_total(
        section_lengths, [], ascending(*section_keys), col("length"), "end"
    )
    parts = materialize(
        offsets.select(
            *section_keys,
            (num_partitions + col("end") / max_length).cast("int").alias("part"),
        )
    )
    partition_id = coalesce("part", pmod(F.hash(*DOCUMENT_KEYS), lit(num_partitions)))
    num_tasks = parts.agg(F.max("part")).first()[0] + 1
    repartitioned = (
        lookup_join(fragments, parts, section_keys, "left")
        .repartitionById(num_tasks, partition_id)
        .fillna({"part": 0})
    )
    parts_folder = _prepare_folder(spark, scratch_path(spark, "parts"))
    _concatenate_parts(
        materialize(_write_files(_sort_fragments(repartitioned), folder, parts_folder)),
        parts_folder,
        folder,
    )


def tombstone_documents(datasets: DataFrame, folder: str) -> None:
    """Overwrite these datasets' existing documents with a JSON ``null`` tombstone, which marks them as deleted."""
    folder = _prepare_folder(datasets.sparkSession, folder)
    to_delete = list_documents(datasets.sparkSession, folder).join(
        datasets, "dataset", "left_semi"
    )
    if not to_delete.isEmpty():
        _write_files(
            to_delete.select("file_name", lit(0), lit(TOMBSTONE)), folder
        ).collect()


def list_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name``, ``dataset`` and ``report`` of every document in a folder."""
    return file_listing_to_df(spark, _list_document_files(spark, folder)).select(
        "file_name", *_parse_file_name("file_name")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of documents into one row per dataset, report and top-level record.

    ``position`` is the record's 1-based index in its document, ``label`` is its first field as a string and
    ``children`` is the length of its nested array. ``record_json`` is the full record and is only computed
    when selected. A document with no records produces one row, at position 0.
    """
    file_window = Window.partitionBy("file_name")
    is_record = col("position") > 0
    first_field = from_json(format_string("{%s}", "first_field"), "map<string, string>")
    return (
        _read_segments(spark, folder)
        .withColumn(
            "position", count_if("opens_record").over(file_window.orderBy("place"))
        )
        .groupBy("file_name", "position")
        .agg(
            F.max("root_key").alias("root_key"),
            min_by("first_field", when(col("first_field") != "", col("place"))).alias(
                "first_field"
            ),
            F.sum("children").alias("children"),
            array_join(
                sort_array(collect_list(struct("place", "compact")))["compact"], ""
            ).alias("text"),
        )
        .select(
            *_parse_file_name("file_name"),
            F.max("root_key").over(file_window).alias("root_key"),
            "position",
            when(is_record, map_values(first_field)[0]).alias("label"),
            "children",
            when(is_record, rtrim("text", lit(","))).alias("record_json"),
            F.max("position").over(file_window).alias("_records"),
        )
        .filter(is_record | (col("_records") == 0))
        .drop("_records")
    )


def summarise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``root_key`` and its counts of ``records``, ``children`` and ``lines``."""
    totals = [
        count_if("opens_record").alias("records"),
        *(F.sum(name).alias(name) for name in ("children", "lines")),
    ]
    by_file = _read_segments(spark, folder).groupBy(
        "file_name", *_parse_file_name("file_name")
    )
    return by_file.agg(F.max("root_key").alias("root_key"), *totals)


def _list_document_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    files = list_files(spark, folder)
    return [
        file
        for file in files
        if file.size > len(TOMBSTONE) and re.match(_FILE_NAME_PATTERN, file.name)
    ]


def _file_name() -> Column:
    """Build a valid file name by encoding slashes as ``%2F`` and escaping text that already looks like that code."""
    dataset = replace(
        regexp_replace("dataset", "%((?:25)*2F)", "%25$1"), lit("/"), lit("%2F")
    )
    return concat(dataset, lit("-"), col("report").cast("string"), lit(".json"))


def _parse_file_name(file_name: str) -> list[Column]:
    with_slashes = replace(
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1), lit("%2F"), lit("/")
    )
    return [
        regexp_replace(with_slashes, "%25((?:25)*2F)", "%$1").alias("dataset"),
        regexp_extract(file_name, _FILE_NAME_PATTERN, 2).cast("int").alias("report"),
    ]


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each document's byte ranges at record boundaries and infer each segment's structure from indentation."""
    key_re, record_re, field_re, child_re = (
        f"(?m)^ {{{INDENT * depth}}}" for depth in range(1, 5)
    )
    files = TextFiles(spark, folder, _list_document_files(spark, folder))
    segments = posexplode(
        split(col("content").cast("string"), rf"\n(?= {{{2 * INDENT}}}\{{)")
    )
    text = col("text")
    return (
        files.read(files.ranges())
        .select("file_name", "start", segments.alias("index", "text"))
        .select(
            "file_name",
            struct("start", "index").alias("place"),
            text.startswith(" " * 2 * INDENT + "{").alias("opens_record"),
            regexp_extract(text, rf'{key_re}"(\w+)"', 1).alias("root_key"),
            rtrim(regexp_extract(text, rf'{field_re}(".*)', 1), lit(",")).alias(
                "first_field"
            ),
            regexp_count(text, lit(rf"{child_re}[^ }}]")).alias("children"),
            regexp_count(text, lit("(?m)^.")).alias("lines"),
            array_join(
                regexp_extract_all(text, lit(f"{record_re} *+(.*)"), 1), ""
            ).alias("compact"),
        )
    )


def _prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified path for use in tasks."""
    create_folder(spark, folder)
    return qualify_path(spark, folder)


def _sort_fragments(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(*DOCUMENT_KEYS, "place").select(
        _file_name(), "part", repeat("text", "times")
    )


def _write_files(
    df: DataFrame, folder: str, parts_folder: str | None = None
) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes (file name, part number, text) rows in input order.

    Part 0 is a complete file. Other parts are written to ``parts_folder``, and only those produce a result row.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (name, part), chunks in groupby(
            _iter_file_chunks(batches), itemgetter(0, 1)
        ):
            part_name = uuid.uuid4().hex
            with (
                _open_atomic(parts_folder, part_name)
                if part
                else _open_atomic(folder, name)
            ) as file:
                for *_, text in chunks:
                    file.write(text)
            if part:
                yield pa.record_batch(
                    {"file_name": [name], "part": [part], "part_name": [part_name]}
                )

    return df.toDF("file_name", "part", "text").mapInArrow(
        write_partition, "file_name string, part long, part_name string"
    )


def _concatenate_parts(parts: DataFrame, parts_folder: str, folder: str) -> None:
    def merge_part_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, parts_path = open_folder(parts_folder)
        for batch in batches:
            for document in batch.to_pylist():
                with _open_atomic(folder, document["file_name"]) as file:
                    for part_name in document["parts"]:
                        with fs.open_input_stream(
                            f"{parts_path}/{part_name}"
                        ) as part_file:
                            shutil.copyfileobj(part_file, file)
            yield batch

    sorted_parts = sort_array(collect_list(struct("part", "part_name")))[
        "part_name"
    ].alias("parts")
    documents = (
        parts.repartition(shuffle_partition_count(parts.sparkSession), "file_name")
        .groupBy("file_name")
        .agg(sorted_parts)
    )
    documents.mapInArrow(merge_part_files, documents.schema).count()


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Buffer]]:
    """Yield (file name, part number, concatenated text) for each run of consecutive rows with the same file name."""
    for batch in batches:
        name_runs = pc.run_end_encode(batch["file_name"])
        offsets = [0, *name_runs.run_ends.to_pylist()]
        chunks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), "")
        for name, start, chunk in zip(name_runs.values.to_pylist(), offsets, chunks):
            yield name, batch["part"][start].as_py(), chunk.as_buffer()


@contextmanager
def _open_atomic(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success, replacing any existing file."""
    fs, folder_path = open_folder(folder)
    temp_path = f"{folder_path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{folder_path}/{name}")
