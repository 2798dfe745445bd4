"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starsift.session import is_local_mode
from starsift.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to shared storage and read it back.

    This truncates the lineage, freezes non-deterministic values, and gives the planner
    accurate size statistics. The result survives executor loss.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark, "rows"))


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but the copy is read through ``spark`` and deleted on exit."""
    with files.temporary_folder(spark, _get_scratch_root(spark)) as folder:
        yield _write_and_read(spark, rows, folder)


class IterationCheckpoint:
    """A checkpoint of a loop's latest iteration. Storing a new result deletes the previous one."""

    def __init__(self) -> None:
        self._folder: files.TempFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but invalidates the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        folder = files.TempFolder(spark, _get_scratch_root(spark))
        checkpointed = _write_and_read(spark, rows, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return checkpointed


def _write_and_read(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/starsift"
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_process_temp_folder()


@functools.cache
def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="starsift-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"
