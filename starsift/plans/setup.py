"""Table creation, schema evolution and compaction for the lead and review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from starsift.schemas import LABELS, LEADS, REVIEWS
from starsift.sources import files
from starsift.sources.inputs import input_path, read_input
from starsift.sources.layout import DEFAULT_GRAIN, PARTITION, by_publication_date
from starsift.sources.table import Table
from starsift.sources.warehouse import Warehouse


def set_up(
    warehouse: Warehouse,
    data_dir: str,
    grain: str = DEFAULT_GRAIN,
    review_schema: StructType = REVIEWS,
) -> None:
    """Create both tables if they don't exist and run a one-time load of any data in ``data_dir``."""
    _load_if_new(warehouse.leads().create(LEADS), data_dir, "leads")
    set_up_reviews(warehouse, data_dir, grain, review_schema)


def set_up_reviews(
    warehouse: Warehouse,
    data_dir: str,
    grain: str = DEFAULT_GRAIN,
    schema: StructType = REVIEWS,
) -> None:
    """Create and load only the review table. See ``set_up``."""
    _load_if_new(create_reviews(warehouse, grain, schema), data_dir, "reviews")


def create_reviews(
    warehouse: Warehouse, grain: str = DEFAULT_GRAIN, schema: StructType = REVIEWS
) -> Table:
    """Create an empty review table if it doesn't exist."""
    return warehouse.reviews().create(schema, by_publication_date(grain))


def adopt_leads(warehouse: Warehouse, data_dir: str) -> None:
    """Register the input files as the lead table without copying or modifying them."""
    warehouse.leads().create(LEADS, adopt=input_path(data_dir, "leads"))


def adopt_reviews(
    warehouse: Warehouse, data_dir: str, grain: str = DEFAULT_GRAIN
) -> None:
    """Register the input files as the review table without copying or modifying them.

    New rows are partitioned by date. An input file's rows are repartitioned the same way once a
    merge updates any of them.
    """
    layout = by_publication_date(grain)
    warehouse.reviews().create(REVIEWS, layout, adopt=input_path(data_dir, "reviews"))


def add_label_columns(warehouse: Warehouse) -> None:
    """Add the four label columns to the review schema if missing, without rewriting any data."""
    warehouse.reviews().add_columns(LABELS.fields)


def compact_reviews(warehouse: Warehouse, grain: str | None = None) -> None:
    """Rewrite the review table to compact small files from appends or change its partition grain."""
    table = warehouse.reviews()
    table.overwrite(table.read(), by_publication_date(grain) if grain else table.layout)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """Count rows and distinct domains in the lead table and in each review table partition."""
    counts = [count("*").alias("row_count"), count_distinct("domain").alias("domains")]
    by_partition = (
        warehouse.reviews()
        .read_with_partition()
        .groupBy(
            lit("reviews").alias("table_name"),
            col(PARTITION).try_cast("date").alias("day"),
        )
    )
    lead_counts = (
        warehouse.leads().read().agg(lit("leads").alias("table_name"), *counts)
    )
    return by_partition.agg(*counts).unionByName(lead_counts, allowMissingColumns=True)


def _load_if_new(table: Table, data_dir: str, input_name: str) -> None:
    if table.is_new and files.exists(table.spark, input_path(data_dir, input_name)):
        table.replace(
            read_input(table.spark, data_dir, input_name).select(table.schema.names)
        )
