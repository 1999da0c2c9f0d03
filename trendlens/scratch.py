"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table has three benefits. It truncates lineage and survives executor loss, it lets multiple
plans reuse one computation, and it gives Spark's planner accurate size statistics, so a result is
broadcast only if it is actually small.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trendlens.files import OwnedFolder, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Duplicate rows compress extremely well; without this limit they could all end up in one file, read by one task.
ROWS_PER_FILE = 5_000_000

_run_folders: dict[tuple[str, str], OwnedFolder] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to the temp directory only in single-machine local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        root = _get_checkpoint_root(spark)
        run_key = (spark.sparkContext.applicationId, root)
        if run_key not in _run_folders:
            _run_folders[run_key] = OwnedFolder(spark, root, "trendlens")
            _run_folders[run_key].remove_at_exit()
        return _run_folders[run_key].path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory.

    Its contents are deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    return (
        f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a :func:`scratch_path` and return the resulting table."""
    return write_table(rows, scratch_path(rows.sparkSession, "table"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block on exit."""
    folder = OwnedFolder(spark, _get_run_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()
