"""File metadata operations on Spark-supported file systems."""

import re
import uuid
from typing import NamedTuple

from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession

from trendlens.sources import arrow_files


class FileInfo(NamedTuple):
    """File metadata: path relative to the listed folder, size in bytes and modification time in epoch ms."""

    name: str
    size: int
    modified: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its file system's scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_files(
    spark: SparkSession, folder: str, recursive: bool = False
) -> list[FileInfo]:
    """List a folder's files sorted by name, including the empty and hidden ones that Spark's readers skip."""
    folder = qualify_path(spark, folder)
    if not arrow_files.can_open(folder):
        return _list_files_via_hadoop(spark, folder, recursive)
    fs, base_path = arrow_files.open_folder(folder)
    entries = fs.get_file_info(FileSelector(base_path, recursive=recursive))
    return sorted(
        FileInfo(
            info.path.removeprefix(f"{base_path}/"), info.size, info.mtime_ns // 10**6
        )
        for info in entries
        if info.is_file
    )


def _list_files_via_hadoop(
    spark: SparkSession, folder: str, recursive: bool
) -> list[FileInfo]:
    """List a folder that only Hadoop can open. This requires several JVM calls per file."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile():
            files.append(FileInfo(name, status.getLen(), status.getModificationTime()))
        elif recursive:
            nested_files = _list_files_via_hadoop(spark, f"{folder}/{name}", recursive)
            files.extend(
                file._replace(name=f"{name}/{file.name}") for file in nested_files
            )
    return sorted(files)


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically via a temporary file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    stream.write(text.encode())
    stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a small marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class OwnedFolder:
    """A uniquely named folder created by this process, which may only delete folders it created."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Remove the folder and its contents now."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Remove the folder and its contents when the application ends."""
        self._system.deleteOnExit(self._location)
