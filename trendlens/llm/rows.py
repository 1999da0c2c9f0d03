"""Helpers for preserving arbitrary document columns across joins and for deterministic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Composite key that distinguishes documents even when IDs are null or duplicated.
IDENTITY_COLUMNS = ["doc_id", "text_hash"]

_SAMPLE_MARGIN = 100


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col_name, lit(""))


def identity_columns() -> list[Column]:
    """Return the column expressions for :data:`IDENTITY_COLUMNS`."""
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def pack_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(rows: DataFrame, **new_cols: Column) -> DataFrame:
    """Undo :func:`pack_rows`. Each of ``new_cols`` replaces the column with the same name or is appended."""
    row = col("row")
    for name, value in new_cols.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``keys``, independently of partitioning.

    Rows are prefiltered because a limit alone would send ``limit`` rows from every partition to a single task.
    """
    sample_key = deterministic_uniform(lit("sample"), *keys)
    return (
        rows.filter(sample_key * rows.count() < 2 * limit + _SAMPLE_MARGIN)
        .orderBy(sample_key)
        .limit(limit)
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)
