"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    CSV_ROW,
    make_arrow_table,
    read_json_documents,
    record,
    collect_sorted_tuples,
    write_files,
)
from trendlens.catalog import QUERIES
from trendlens.cli import main
from trendlens.sources.schema import DELIVERY_SCHEMA

pytestmark = pytest.mark.usefixtures("spark")


def test_reports_command_supports_doubled_quote_escaping(tmp_path):
    row = CSV_ROW.replace("T", '"a ""b"", c"')
    input_dir = write_files(tmp_path / "in", {"US.csv": f"{HEADER}\n{row}"})
    main(["reports", input_dir, str(tmp_path / "out"), "--escape", '"'])
    assert (
        read_json_documents(tmp_path / "out")["US", 1]["videos"][0]["title"]
        == 'a "b", c'
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [("audit", " ok|"), ("load", " clean|"), ("ingest", "2024-02-05")],
)
def test_directory_commands_print_results(tmp_path, capsys, command, shown):
    input_dir = write_files(tmp_path / "in", {"US.csv": f"{HEADER}\n{CSV_ROW}"})
    main(
        [command, input_dir]
        if command == "audit"
        else [command, input_dir, str(tmp_path / "out")]
    )
    assert shown in capsys.readouterr().out


def test_query_command_accepts_options_and_saves_result(spark, messy_dir, tmp_path):
    date_range_args = ["--set", "first_day=2023-11-01", "--set", "last_day=2023-11-01"]
    main(
        [
            "query",
            "channel_date_range_lookup",
            messy_dir,
            *date_range_args,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert {str(day) for (day,) in collect_sorted_tuples(saved_df, "day")} == {
        "2023-11-01"
    }


def test_stream_command_processes_available_data_and_stops(tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    delivery = record(
        channel_title="Solo",
        delivery_id=1,
        received_at=datetime(2024, 1, 1, tzinfo=UTC),
    )
    pq.write_table(
        make_arrow_table([delivery], DELIVERY_SCHEMA), tmp_path / "feed/1.parquet"
    )
    main(["stream", "channel-spells", str(tmp_path / "feed"), str(tmp_path / "job")])
    assert "Solo" in capsys.readouterr().out


def test_invalid_arguments_exit_with_error_message():
    with pytest.raises(SystemExit, match="has no option colour"):
        main(["query", "rising_tags", "data", "--set", "colour=red"])
    with pytest.raises(SystemExit, match="needs --categories"):
        main(["stream", "best-rated-videos", "feed", "job"])


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(QUERIES)
