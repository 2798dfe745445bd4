"""Helpers for running this package's NumPy code in Spark tasks and materializing the results."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.session import apply_defaults, set_if_unset
from starsift.sources import files
from starsift.sources.scratch import materialize, materialized, new_scratch_path

Columns = Mapping[str, object]
Store = Callable[[DataFrame], DataFrame]

# A task's arrays use roughly 30 times as much memory as the texts in its batch.
_BATCH_SIZE = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HAVE_THE_PACKAGE = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute this library to the executors."""
    apply_defaults(spark)
    set_if_unset(spark, *_BATCH_SIZE)
    if spark.sparkContext not in _HAVE_THE_PACKAGE:
        path = f"{new_scratch_path(spark, 'code')}.zip"
        files.create_bytes(spark, path, _library_as_zip())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _HAVE_THE_PACKAGE.add(spark.sparkContext)


def batch_udf(
    spark: SparkSession, function: Callable, returns: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an array of the same length."""
    prepare_session(spark)

    def apply(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    # Mark as nondeterministic, or the optimiser may copy the call into a filter and run it twice.
    return arrow_udf(apply, returns).asNondeterministic()


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays."""
    to_table = table_maker(rows.sparkSession, schema)

    def apply(batches):
        for columns in function(batch for batch in batches if batch.num_rows):
            yield from to_table(columns).to_batches()

    return rows.mapInArrow(apply, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Run ``map_partitions`` with a function that processes one batch at a time."""
    return map_partitions(rows, lambda batches: map(function, batches), schema)


def map_groups(
    rows: DataFrame,
    key: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to named columns with ``applyInArrow``. The caller must limit group size."""
    to_table = table_maker(rows.sparkSession, schema)
    return rows.groupBy(*key).applyInArrow(
        lambda group: to_table(function(group)), schema
    )


def table_maker(spark: SparkSession, schema: str) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks use to build an Arrow table matching a Spark schema."""
    prepare_session(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        lambda columns: pa.table(columns).select(arrow_schema.names).cast(arrow_schema)
    )


def keep(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the resulting shuffle files."""
    with _shuffle_file_cleanup(rows.sparkSession):
        return materialize(rows)


@contextmanager
def workspace() -> Iterator[Store]:
    """Yield a function like ``keep`` whose materialized tables are deleted on context exit."""
    with ExitStack() as stack:

        def store(rows: DataFrame) -> DataFrame:
            with _shuffle_file_cleanup(rows.sparkSession):
                return stack.enter_context(materialized(rows.sparkSession, rows))

        yield store


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files eagerly instead of waiting for the JVM to garbage-collect the plan."""
    apply_defaults(spark)
    previous_value = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, previous_value)


def _library_as_zip() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        folders = [("starsift", resources.files("starsift"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
