"""File utilities built on the Hadoop FileSystem that Spark uses for a given path."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Some file systems overwrite on rename, so serialize check-and-rename within this process.
_RENAME_LOCK = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically in every process."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file with the same guarantees as ``create_bytes``."""
    create_bytes(spark, path, text.encode())


def create_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Never overwrites an existing file."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    with _RENAME_LOCK:
        if file_system.exists(target_path) or not file_system.rename(
            source_path, target_path
        ):
            raise FileExistsError(target)


class TempFolder:
    """A uniquely named temporary folder under ``parent``. Cleanup deletes only this folder."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/temporary-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder path under ``parent``. Only that folder is deleted on exit."""
    folder = TempFolder(spark, parent)
    try:
        yield folder.path
    finally:
        folder.remove()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
