"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to its bundle,
its frame and its offset within that frame. Every task attempt writes uniquely named bundles, and Spark commits
the index, so orphaned files from failed attempts are never indexed or read.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    when,
)

from trendlens.files import create_folder, escape_glob, qualify_path
from trendlens.llm.rows import text_or_empty
from trendlens.llm.seekable_zstd import FrameReader, FrameWriter
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize
from trendlens.session import shuffle_partition_count
from trendlens.sources.arrow_files import open_folder

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100

_INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
_PARTS_SCHEMA = "header string, payload binary"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` into a new folder that Arrow can open.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response``
    and the others are ``revisit`` records without a payload. Frames roll over at ``frame_bytes`` uncompressed and
    bundles at ``bundle_bytes`` on disk; oversized records are never split. ``captured_at`` defaults to now.

    Null html is an empty payload, and a null url is ``about:blank``. Spaces and control characters in a url become
    ``%20``. Duplicate rows produce duplicate records with the same record id. Pages with a null id are never
    deduplicated. Other columns are ignored, and empty input produces an empty index.
    """
    spark = pages.sparkSession
    bundles_uri = qualify_path(spark, f"{folder}/bundles")
    create_folder(spark, bundles_uri)

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_folder(bundles_uri)
        frames = _group_into_frames(_iter_rows(batches), frame_bytes)
        for first_frame in frames:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(
                f"{path}/{name}", compression=None
            ) as stream:
                entries = _write_bundle(
                    stream, name, chain([first_frame], frames), bundle_bytes
                )
            yield pa.RecordBatch.from_pylist(entries)

    records = _build_records(
        _with_original_ids(pages, min_revisit_bytes), captured_at or datetime.now(UTC)
    )
    records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``record_id`` with its ``bundle``, ``frame``, and ``offset`` and ``length`` within the frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(f"{folder}/index"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, using each bundle's seek table to locate its frames.

    The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``refers_to_record`` and ``payload``, which
    is empty for a revisit.
    """
    bundles_uri = qualify_path(spark, f"{folder}/bundles")

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_folder(bundles_uri)
        for (name,) in _iter_rows(batches):
            with filesystem.open_input_file(f"{path}/{name}") as file:
                reader = FrameReader(file)
                yield from (
                    _split_records(reader.read(frame)) for frame in range(reader.frames)
                )

    bundle_names = (
        read_index(spark, folder)
        .select("bundle")
        .distinct()
        .repartition(shuffle_partition_count(spark))
    )
    return _parse_records(bundle_names.mapInArrow(read_bundles, _PARTS_SCHEMA))


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_archive` for the ``record_id`` values in ``record_ids``, reading only the required frames."""
    spark = record_ids.sparkSession
    bundles_uri = qualify_path(spark, f"{folder}/bundles")

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_folder(bundles_uri)
        for name, bundle_entries in groupby(_iter_rows(batches), itemgetter(0)):
            with filesystem.open_input_file(f"{path}/{name}") as file:
                reader = FrameReader(file)
                for frame, frame_entries in groupby(bundle_entries, itemgetter(1)):
                    content = reader.read(frame)
                    yield _split_records(
                        b"".join(
                            content[start : start + size]
                            for *_, start, size in frame_entries
                        )
                    )

    entries = (
        read_index(spark, folder)
        .join(record_ids.select("record_id").distinct(), "record_id")
        .drop("record_id")
    )
    ordered = entries.repartition(
        shuffle_partition_count(spark), "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    return _parse_records(ordered.mapInArrow(read_frames, _PARTS_SCHEMA))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Compute each record's payload size and digest, resolving revisits to their original response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-256), ``record_type`` and, for a
    revisit, the original page's id in ``refers_to``.
    """
    stat_cols = [
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    ]
    payload_stats = materialize(
        records.select(
            "page_id", *stat_cols, "record_type", "record_id", "refers_to_record"
        )
    )
    responses = payload_stats.filter(col("record_type") == "response").drop(
        "refers_to_record"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = payload_stats.filter(col("record_type") == "revisit").select(
        "page_id", "record_type", col("refers_to_record").alias("record_id")
    )
    resolved_revisits = lookup_join(
        revisits, materialize(originals), ["record_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "record_id"
    )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original_id``, the page that each row duplicates, or null. Groups by digest, never by full payload."""
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicate_digests = materialize(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    joined = lookup_join(payloads, duplicate_digests, ["digest"], "left", size="pages")
    return joined.withColumn("original_id", nullif("original_id", "page_id"))


def _record_id(page_id_col: str) -> Column:
    """Return a name-based UUID, so that a revisit can reference its response without a lookup."""
    name_hash = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Return a header including its terminating blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = col("original_id").isNotNull()
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload"),
    }
    block = concat(
        _format_header("HTTP/1.1 200 OK", http_fields),
        when(is_revisit, lit(b"")).otherwise(col("payload")),
    )
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": coalesce(
            regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit("about:blank")
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original_id")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block"),
    }
    record = concat(
        _format_header("WARC/1.1", warc_fields), "block", lit(_BLANK_LINE)
    ).alias("record")
    return pages.withColumns(
        {"record_id": _record_id("page_id"), "block": block}
    ).select("record_id", record)


def _parse_records(raw_records: DataFrame) -> DataFrame:
    def extract_field(name: str) -> Column:
        return get(regexp_extract_all("header", lit(rf"\n{name}: ([^\r]*)")), 0)

    return raw_records.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Refers-To").alias("refers_to_record"),
        "payload",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _group_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    frame, size = [], 0
    for record_id, record in records:
        frame.append((record_id, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    stream: pa.NativeFile, name: str, frames: Iterator[list], bundle_bytes: int
) -> list[dict]:
    """Write frames until the bundle is full, and return the index entries of their records."""
    writer, entries = FrameWriter(stream), []
    for records in frames:
        frame = writer.write(b"".join(record for _, record in records))
        offset = 0
        for record_id, record in records:
            entries.append(
                dict(
                    record_id=record_id,
                    bundle=name,
                    frame=frame,
                    offset=offset,
                    length=len(record),
                )
            )
            offset += len(record)
        if stream.tell() >= bundle_bytes:
            break
    writer.finish()
    return entries


def _split_records(content: bytes) -> pa.RecordBatch:
    """Split concatenated records by their ``Content-Length``, so that payloads may contain arbitrary bytes."""
    headers, payloads, start = [], [], 0
    while start < len(content):
        block_start = content.index(_BLANK_LINE, start) + len(_BLANK_LINE)
        header = content[start:block_start].decode()
        block_end = block_start + int(
            header.partition("\nContent-Length: ")[2].partition(_LINE_END)[0]
        )
        headers.append(header)
        payloads.append(
            content[
                content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
            ]
        )
        start = block_end + len(_BLANK_LINE)
    return pa.record_batch({"header": headers, "payload": payloads})
