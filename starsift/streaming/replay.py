"""Utilities for streaming a Parquet folder and replaying a static table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.scratch import new_scratch_path
from starsift.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a folder, at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


class Replay:
    """A table split into similarly sized batches, ordered by a numeric or timestamp column."""

    def __init__(self, rows: DataFrame, order_by: Column, deliveries: int = 3):
        self.deliveries = deliveries
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = new_scratch_path(self._spark, "replay")

        sort_key = order_by.cast("long")
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        bounds = rows.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
        batch_index = sum(
            ((sort_key > bound).cast("int") for bound in bounds[:-1]), lit(0)
        )
        staging_path = f"{self._folder}/waiting"
        rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging_path
        )
        files.create_text(self._spark, f"{self._folder}/arrived/_open", "")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the batches delivered so far and any later ones."""
        return read_parquet_stream(self._spark, f"{self._folder}/arrived", self._schema)

    def deliver(self, batch_index: int) -> None:
        """Move the batch at this zero-based index into the stream's source folder."""
        staging_path = f"{self._folder}/waiting/delivery={batch_index}"
        if files.exists(self._spark, staging_path):
            files.rename(
                self._spark, staging_path, f"{self._folder}/arrived/{batch_index}"
            )


def catch_up(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter], warehouse: Warehouse, *sources: Replay
) -> None:
    """Replay all batches through a job, restarting it for each one to simulate scheduled runs.

    ``job`` takes one stream per source. Use this to backfill a streaming job's tables.
    """
    writer = job(*[source.stream() for source in sources], warehouse=warehouse)
    for batch_index in range(max(source.deliveries for source in sources)):
        for source in sources:
            source.deliver(batch_index)
        catch_up(writer)
