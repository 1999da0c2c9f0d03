"""Helpers for building small inputs and comparing results."""

import json
import math
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlens.definitions import build_standalone_sql
from trendlens.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from trendlens.sources.schema import RECORD_SCHEMA, SNAPSHOT_COLUMNS, to_snapshots

TABLES = ("trending_snapshots", "snapshot_feed", "archive_files", "category_files")

# A CSV header, a matching data row, and that row's parsed values.
HEADER = ",".join(SNAPSHOT_COLUMNS)
CSV_ROW = "a,24.05.02,T,X,10,t,5,4,3,D"
PARSED_ROW = ("a", date(2024, 2, 5), "T", "X", 10, "t", 5, 4, 3, "D")

# Force the large-data code paths: a key with a few dozen rows counts as hot, and broadcast joins are disabled.
LARGE_DATA_CONF = {
    ROWS_PER_TASK_KEY: "9",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the samples")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def january(day: int) -> date:
    return date(2024, 1, day)


def record(
    video_id: str | None = "a", day: date | str | None = "2024-01-01", **overrides
) -> dict:
    """Return a snapshot record; ``day`` is an ISO date, and ``overrides`` replace the default column values."""
    trending_date = day and date.fromisoformat(str(day)).strftime("%y.%d.%m")
    defaults = {
        "dataset": "USvideos",
        "title": "T",
        "channel_title": "X",
        "category_id": 10,
        "tags": "[none]",
    }
    counters = {"views": 200_000, "likes": 10, "dislikes": 1}
    return (
        defaults
        | counters
        | {"video_id": video_id, "trending_date": trending_date, "description": None}
        | overrides
    )


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_snapshots(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return to_snapshots(make_df(spark, records, RECORD_SCHEMA))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of plain tuples."""
    return _sort_rows(df.select(*columns or "*").toArrow().to_pylist())


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"\n got      {actual_row}\n expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in ``data_dir``; return its schema as Spark ``dtypes`` and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.sql(statement)
        return (
            list(zip(result.columns, map(_to_spark_type, result.types))),
            result.fetchall(),
        )


def get_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement that may reference the library's SQL definitions and return its rows."""
    return run_sql(build_standalone_sql(statement), data_dir)[1]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that a DataFrame's schema and rows match a DuckDB statement's result, and return the row count."""
    expected_dtypes, expected_rows = run_sql(statement, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.toArrow().to_pylist(), expected_rows)
    return len(expected_rows)


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def get_file_mtimes(directory: Path, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of every matching file under a directory, recursively."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in directory.rglob(pattern)
        if path.is_file()
    }
    assert mtimes
    return mtimes


def read_json_documents(output_dir: Path) -> dict[tuple[str, int], dict]:
    """Parse the JSON documents in an output directory without Spark, keyed by dataset and report number."""
    documents = {}
    for file in output_dir.glob("*.json"):
        dataset, _, report = file.stem.rpartition("-")
        documents[unquote(dataset), int(report)] = json.loads(file.read_bytes())
    return documents


def _to_spark_type(duckdb_type) -> str:
    name = str(duckdb_type).lower().replace('"', "")
    if name.endswith("[]"):
        return f"array<{_to_spark_type(name[:-2])}>"
    if name.startswith("struct("):
        return f"struct<{name[7:-1].replace(', ', ',').replace(' ', ':')}>"
    return {
        "varchar": "string",
        "integer": "int",
        "timestamp with time zone": "timestamp",
    }.get(name, name)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, tuple):
            return False, tuple(map(sort_key, value))
        return value is None, (
            float(f"{value:.7g}") if isinstance(value, float) else value
        )

    return sorted(map(_normalize_value, rows), key=sort_key)


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
