"""PyArrow access to shared storage from Python tasks, where the Hadoop FileSystem API is unavailable."""

import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified folder to its Arrow file system and its path within that file system."""
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def can_open(folder: str) -> bool:
    """Return whether Arrow can open a fully qualified folder."""
    try:
        fs, path = open_folder(folder)
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


register_module_by_value(__name__)
