"""Helper for measuring shuffle write size in a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def shuffle_meter(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the total bytes of the new shuffle files it has observed since this call."""
    local_dirs = list(
        spark._jsc.env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    baseline_files = list_shuffle_files()
    file_sizes = {}

    def get_shuffle_bytes() -> int:
        for file in list_shuffle_files() - baseline_files:
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return sum(file_sizes.values())

    return get_shuffle_bytes
