"""Round-trip tests for seekable WARC bundles. The pages and the file corruption are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import generate_text
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
)
from trendlens.llm.seekable_zstd import FrameReader
from trendlens.llm.warc import (
    describe_payloads,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from trendlens.session import temporary_settings

SCHEMA = "page_id long, url string, html string, payload string"
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 4
HTML = [
    None,
    "",
    "é" * 50,
    "é" * 50,
    "x" * 99,
    "x" * 99,
    FAKE_WARC_HEADERS,
    FAKE_WARC_HEADERS,
    FAKE_WARC_HEADERS,
    "😀\x00" * 200_000,
]
HTML += [generate_text(random.Random(n), 200) for n in range(30)]
PAGES = [(n, f"http://example.com/{n}", html, "extra") for n, html in enumerate(HTML)]
PAGES += [
    PAGES[2],
    PAGES[3],
    (None, None, FAKE_WARC_HEADERS, None),
    (-1, "a b\r\nWARC-Type: revisit", "p", None),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    with temporary_settings(spark, LARGE_DATA_CONF):
        write_archive(
            make_df(spark, PAGES, SCHEMA).coalesce(2),
            str(archive_dir),
            frame_bytes=4000,
            bundle_bytes=5000,
        )
    return archive_dir


@pytest.mark.usefixtures("as_if_large")
def test_every_page_round_trips_as_response_or_revisit_record(spark, archive):
    expected = []
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        original_page_id = {3: 2, 7: 6, 8: 6, None: 6}.get(page_id)
        record_type = "revisit" if original_page_id else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_page_id,
            )
        )
    assert_same_rows(
        collect_sorted_tuples(describe_payloads(read_archive(spark, str(archive)))),
        expected,
    )


def test_bundles_are_standard_zstd_and_index_locates_records_in_frames(spark, archive):
    index = collect_sorted_tuples(read_index(spark, str(archive)))
    assert len({row[1] for row in index}) > 2 and max(
        row[2] for row in index
    ) > 0 < max(row[3] for row in index)
    for record_id, bundle, frame_number, offset, length in index:
        content = (archive / "bundles" / bundle).read_bytes()
        record = FrameReader(pa.BufferReader(content)).read(frame_number)[
            offset : offset + length
        ]
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: {record_id}\r\n".encode() in record
        )
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )


def test_records_are_fetched_by_id(spark, archive):
    requested_df = read_archive(spark, str(archive)).filter("page_id IN (-1, 6, 7, 25)")
    assert collect_sorted_tuples(
        fetch_records(requested_df, str(archive))
    ) == collect_sorted_tuples(requested_df)
    assert collect_sorted_tuples(requested_df.filter("page_id = -1"), "url") == [
        ("a%20b%20%20WARC-Type:%20revisit",)
    ]


def test_truncated_bundle_is_rejected(archive):
    content = next(archive.glob("bundles/*.zst")).read_bytes()
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(content[:-3]))


def test_orphaned_bundle_in_empty_archive_is_ignored(spark, tmp_path):
    write_archive(make_df(spark, [], SCHEMA), str(tmp_path))
    (tmp_path / "bundles/lost.warc.zst").write_bytes(b"half")
    assert read_archive(spark, str(tmp_path)).count() == 0
