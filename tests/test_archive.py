"""Tests for CSV archive reading, validation and resumable runs. All malformed files are synthetic."""

import random
import re
from datetime import date

import pytest

from tests.messy_tables import CATEGORY_FILES
from tests.support import (
    HEADER,
    PARSED_ROW,
    CSV_ROW,
    assert_same_rows,
    get_file_mtimes,
    read_json_documents,
    collect_sorted_tuples,
    write_files,
)
from trendlens.plans import archive_run
from trendlens.plans.archive_checks import audit_folder, load_with_quarantine
from trendlens.plans.archive_run import ResumableRun
from trendlens.plans.publishing import publish, publish_all
from trendlens.plans.video_reports import top_videos_report
from trendlens.session import CSV_RANGE_BYTES_KEY, temporary_settings
from trendlens.sources import arrow_files
from trendlens.sources.archive import Archive, list_dataset_files, load_archive
from trendlens.sources.categories import read_category_folder
from trendlens.sources.csv_export import BACKSLASH_ESCAPE, DOUBLED_QUOTES
from trendlens.sources.schema import SNAPSHOT_COLUMNS

MIXED_FOLDER = {
    "USplain.csv": f"{HEADER}\n{CSV_ROW}\n",
    "USreversed.v2.csv": "\r\n".join(
        ",".join(["x", *line.split(",")[::-1]]) for line in (HEADER, CSV_ROW)
    ),
    "GB a+b%20[1].csv": "\ufeff"
    + HEADER.replace("title,", '"title",', 1)
    + f',"x,y"\n\n{CSV_ROW}\n\n',
    "_hidden.csv": f"\n{HEADER}\n{CSV_ROW}",
    "USlacking.csv": f"{HEADER.replace('views', 'Views')}\n{CSV_ROW}\n",
    "USheader.csv": f"{HEADER}\n",
    "USempty.csv": "",
    "USupper.CSV": f"{HEADER}\n{CSV_ROW}\n",
    "old/USplain.csv": f"{HEADER}\n{CSV_ROW}\n",
    "year=2023/USplain.csv": f"{HEADER}\n{CSV_ROW}\n",
    "US_category_id.json": "{}",
}


@pytest.mark.parametrize("range_bytes", [10**6, 30])
def test_columns_are_resolved_from_each_file_header(spark, tmp_path, range_bytes):
    input_dir = write_files(tmp_path / "in [put]", MIXED_FOLDER)
    datasets = ["GB a+b%20[1]", "USplain", "USreversed.v2", "_hidden"]
    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: str(range_bytes)}):
        assert collect_sorted_tuples(load_archive(spark, input_dir)) == [
            (name, name[:2], *PARSED_ROW) for name in datasets
        ]


def test_reads_headers_on_filesystem_unsupported_by_arrow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(arrow_files, "can_open", lambda folder: False)
    archive = Archive(spark, write_files(tmp_path, MIXED_FOLDER))
    assert collect_sorted_tuples(archive.snapshots()) == [
        (name, *PARSED_ROW) for name in ["GB a+b%20[1]", "USplain", "USreversed.v2"]
    ]
    assert collect_sorted_tuples(archive.rejected(), "file_name") == [
        ("USempty.csv",),
        ("USlacking.csv",),
        ("_hidden.csv",),
    ]


def test_unparseable_file_is_rejected_before_its_rows_are_read(spark, tmp_path):
    archive = Archive(
        spark,
        write_files(
            tmp_path, {"US.csv": f"{HEADER}\n{CSV_ROW}", "GB.csv": "a\n" + "," * 30_000}
        ),
    )
    assert collect_sorted_tuples(archive.snapshots()) == [("US", *PARSED_ROW)]


def test_reads_file_with_colon_in_name_with_or_without_file_list(spark, tmp_path):
    input_dir = write_files(tmp_path, {"US 10:30.csv": f"{HEADER}\n{CSV_ROW}"})
    for files in (None, list_dataset_files(spark, input_dir)):
        assert collect_sorted_tuples(
            Archive(spark, input_dir, files=files).snapshots()
        ) == [("US 10:30", *PARSED_ROW)]


def test_audit_reports_status_of_every_file(spark, tmp_path):
    ignored = ("ignored", None, None, None, None)
    assert collect_sorted_tuples(
        audit_folder(spark, write_files(tmp_path, MIXED_FOLDER))
    ) == [
        ("GB a+b%20[1].csv", "ok", (), ("x,y",), 1, False),
        ("US_category_id.json", *ignored),
        (
            "USempty.csv",
            "missing_columns",
            tuple(sorted(SNAPSHOT_COLUMNS)),
            (),
            None,
            True,
        ),
        ("USheader.csv", "empty", (), (), 0, True),
        ("USlacking.csv", "missing_columns", ("views",), ("Views",), None, True),
        ("USplain.csv", "ok", (), (), 1, True),
        ("USreversed.v2.csv", "ok", (), ("x",), 1, True),
        ("USupper.CSV", *ignored),
        ("_hidden.csv", "ok", (), (), 1, False),
        ("old/USplain.csv", *ignored),
        ("year=2023/USplain.csv", *ignored),
    ]


@pytest.mark.parametrize("range_bytes", [10**6, 16])
def test_malformed_records_parse_identically_across_split_sizes(
    spark, tmp_path, range_bytes
):
    lines = [
        HEADER + "\n",
        '#1,24.31.02, T ,"",n/a,"a"|"b","12,400", 4,99999999999999999999,"x, \\"y\\"\n\nz"\n',
        '2,24.1.2,5" disk\r\n',
        "\r\n",
        '3,24.29.02,T,X,2147483648,""|"b",-7,007,3.0,D,surplus',
    ]
    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: str(range_bytes)}):
        snapshots = Archive(
            spark, write_files(tmp_path, {"US.csv": "".join(lines)})
        ).snapshots()
    assert collect_sorted_tuples(snapshots.drop("dataset")) == [
        ("#1", None, " T ", None, None, '"a"|"b"', None, None, None, 'x, "y"\n\nz'),
        ("2", None, '5" disk', *[None] * 7),
        ("3", date(2024, 2, 29), "T", "X", None, '""|"b"', -7, 7, None, "D"),
    ]


@pytest.mark.parametrize("range_bytes", [10**6, 37])
def test_line_endings_quotes_and_extra_fields_parse_identically_across_split_sizes(
    spark, tmp_path, range_bytes
):
    cases = [
        ("D\n", "D"),
        ("D\r\n", "D"),
        ('"l1\r\nl2"\r\n', "l1\r\nl2"),
        ('"l1\r"\n', "l1\r"),
        ('"l1\r"\r\n', "l1\r"),
        ('"a" \t\r\n', "a"),
        ('"a" b\n', '"a" b'),
        ('"a\\"x"|"b\\"y"\n', '"a"x"|"b\\"y"'),
        ('"a\\\\"\n', "a\\"),
        ('"\n\n' + "\n" * 90 + '"\n', "\n" * 92),
        ("D" + "," * 30_000 + "\n", "D"),
        ('"end"', "end"),
    ]
    records = [
        f"{n:02d},24.05.02,T,X,10,t,5,4,3,{raw_text}"
        for n, (raw_text, _) in enumerate(cases)
    ]
    input_dir = write_files(
        tmp_path, {"US.csv": "".join(["\ufeff", "\r\n" * 40, HEADER, "\r\n", *records])}
    )
    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: str(range_bytes)}):
        rows = collect_sorted_tuples(
            Archive(spark, input_dir).snapshots(), "video_id", "description"
        )
    assert [description for _, description in rows] == [
        expected for _, expected in cases
    ]


@pytest.mark.parametrize("escape", [BACKSLASH_ESCAPE, DOUBLED_QUOTES])
def test_large_file_is_read_in_parallel_without_missing_or_spurious_records(
    spark, tmp_path, escape
):
    rng = random.Random(5)
    fragments = ['"', "\n", ",", "é😀", f"\n{CSV_ROW}\n", '",\n"', "x" * 150]
    descriptions = [
        "." + "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(60)
    ]
    escaped_descriptions = [text.replace('"', escape + '"') for text in descriptions]
    lines = [
        f'{n},24.05.02,T,X,10,"a"|"b",5,4,3,"{text}"'
        for n, text in enumerate(escaped_descriptions)
    ]
    input_dir = write_files(tmp_path, {"US.csv": "\n".join([HEADER, *lines])})

    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: "199"}):
        snapshots = Archive(spark, input_dir, escape).snapshots()
    assert collect_sorted_tuples(snapshots, "video_id", "description") == sorted(
        (str(n), text) for n, text in enumerate(descriptions)
    )
    assert snapshots.selectExpr("spark_partition_id()").distinct().count() > 10


def test_invalid_records_are_quarantined_with_raw_values(spark, tmp_path):
    files = {"US.csv": f"{HEADER}\n{CSV_ROW}\n{CSV_ROW}\na,junk,T,X,10,t,5,,3,D\n"}
    counts = load_with_quarantine(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    expected_errors = "trending_date:unreadable,likes:missing"
    assert collect_sorted_tuples(counts) == [
        ("US", "", "clean", 2),
        ("US", expected_errors, "quarantine", 1),
    ]
    assert (
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "out/clean")))
        == [("US", *PARSED_ROW)] * 2
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert collect_sorted_tuples(
        quarantine_df, "file_name", "trending_date", "faults"
    ) == [("US.csv", "junk", expected_errors)]


def test_categories_are_deduplicated_to_first_entry_and_malformed_files_are_skipped(
    spark, tmp_path
):
    files = CATEGORY_FILES | {
        "old/US_category_id.json": CATEGORY_FILES["US_category_id.json"]
    }
    files["_h_category_id.json"] = '{"items": [{"id": "1"}]}'
    files["FR_category_id.json"] = '{"items": [{"id": "1"}]} and more'
    files["DE_category_id.json"] = (
        '{"items": [{"id": "1", "snippet": "flat"}, {"id": 2, "snippet": {"title": "B"}}]}'
    )
    assert collect_sorted_tuples(
        read_category_folder(spark, write_files(tmp_path, files))
    ) == [
        ("DE", "1", None, 1, 1),
        ("DE", "2", "B", 2, 1),
        ("US", "024", "Padded", 3, 1),
        ("US", "10", "Music", 1, 1),
        ("US", "2", None, 4, 2),
        ("US", "77", "Unused", 6, 1),
        ("_h", "1", None, 1, 1),
        ("é😀", "24", " Fun ", 4, 1),
    ]


def test_crashed_run_resumes_without_reprocessing_finished_datasets(
    spark, tmp_path, monkeypatch
):
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}.csv": f"{HEADER}\n{CSV_ROW}\n" for name in ("AA", "BB", "CC")},
    )
    output_path = tmp_path / "out"

    def crash_while_publishing_bb(snapshots, categories, output_dir):
        if snapshots.first().dataset != "BB":
            return publish_all(snapshots, categories, output_dir)
        publish([top_videos_report(snapshots)], snapshots, output_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive_run, "publish_all", crash_while_publishing_bb)
        ResumableRun(spark, input_dir, str(output_path)).run(files_per_wave=1)
    finished_mtimes = get_file_mtimes(output_path, "AA-*")

    resumed_run = ResumableRun(spark, input_dir, str(output_path))
    resumed_run.run()
    documents = read_json_documents(output_path)
    assert collect_sorted_tuples(resumed_run.finished()) == [
        ("AA", 1),
        ("BB", 2),
        ("CC", 2),
    ]
    assert get_file_mtimes(output_path, "AA-*") == finished_mtimes
    assert all(
        documents[name, n] == documents["AA", n]
        for name in ("BB", "CC")
        for n in range(1, 7)
    )

    all_mtimes = get_file_mtimes(output_path)
    ResumableRun(spark, input_dir, str(output_path)).run()
    assert get_file_mtimes(output_path) == all_mtimes

    write_files(tmp_path / "in", {"CC.csv": f"{HEADER}\n{CSV_ROW}\n{CSV_ROW}\n"})
    assert [
        file.name for file in ResumableRun(spark, input_dir, str(output_path)).pending()
    ] == ["CC.csv"]


def test_rerun_refreshes_or_tombstones_stale_documents(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {f"{name}.csv": f"{HEADER}\n{CSV_ROW}\n" for name in ("AA", "BB", "US")},
    )
    output_path = tmp_path / "out"
    ResumableRun(spark, input_dir, str(output_path)).run()

    changed_files = {
        "AA.csv": HEADER,
        "BB.csv": "video_id\na",
        "US_category_id.json": CATEGORY_FILES["US_category_id.json"],
    }
    rerun = ResumableRun(
        spark, write_files(tmp_path / "in", changed_files), str(output_path)
    )
    rerun.run()
    documents = read_json_documents(output_path)
    assert (
        collect_sorted_tuples(rerun.finished()) == [("US", 2)] and not rerun.pending()
    )
    assert {dataset for (dataset, _), document in documents.items() if document} == {
        "US"
    }
    assert documents["US", 6]["categories"][0]["category_name"] == "Music"


def reference_parse_csv(text: str) -> list[list[str]]:
    records, fields, pos = [], [], 0
    while pos < len(text) or fields:
        quoted = None
        if text.startswith('"', pos):
            quoted, pos = "", pos + 1
            while text[pos] != '"':
                pos += text[pos : pos + 2] in ('\\"', "\\\\")
                quoted, pos = quoted + text[pos], pos + 1
            pos += 1
        unquoted = re.match("[^,\n]*", text[pos:])[0]
        pos += len(unquoted) + 1
        is_last_field = text[pos - 1 : pos] != ","
        unquoted = unquoted.removesuffix("\r") if is_last_field else unquoted
        if quoted is not None or unquoted or fields or not is_last_field:
            fields.append(
                unquoted
                if quoted is None
                else f'"{quoted}"{unquoted}' if unquoted.strip(" \t") else quoted
            )
        if is_last_field and fields:
            records, fields = [*records, fields], []
    return records


@pytest.mark.parametrize("range_bytes", [10**6, 61])
def test_random_records_match_reference_parser(spark, tmp_path, range_bytes):
    rng = random.Random(7)

    def generate_field() -> str:
        content = "".join(
            rng.choices(
                ['\\"', "\\\\", "\\n", "\n", "\r\n", ",", "é", "x" * 20],
                k=rng.randrange(7),
            )
        )
        return rng.choice(["", f'"{content}"']) + rng.choice(
            ["", "", " ", "\r", 'a"b', '|"c"', "😀\\"]
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.choice([0, 1, 3, 12])))
        for _ in range(120)
    ]
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    with temporary_settings(spark, {CSV_RANGE_BYTES_KEY: str(range_bytes)}):
        records = Archive(
            spark, write_files(tmp_path, {"US.csv": f"{HEADER}\n{text}"})
        ).raw_records()
    expected = [
        [value or None for value in [*row, *[""] * 10][:10]]
        for row in reference_parse_csv(text)
    ]
    assert_same_rows(collect_sorted_tuples(records, *SNAPSHOT_COLUMNS), expected)
