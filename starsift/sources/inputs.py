"""Input readers for Parquet tables with declared schemas and for uploaded text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, substring_index, xxhash64

from starsift.schemas import INPUT_TABLES
from starsift.session import apply_defaults


def input_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    apply_defaults(spark)
    schema = INPUT_TABLES[name]
    return (
        spark.read.schema(schema)
        .parquet(input_path(data_dir, name))
        .select(schema.names)
    )


def read_lead_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 CSV files as one ``lead_files`` row each. ``file_id`` is a hash of the path."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            xxhash64("path").alias("file_id"),
            substring_index("path", "/", -1).alias("file_name"),
            col("modificationTime").alias("uploaded_at"),
            make_valid_utf8(col("content").cast("string")).alias("csv_text"),
        )
    )
