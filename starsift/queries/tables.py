"""Queries that create warehouse tables and merge rows into them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.ranking import first_per_key
from starsift.plans import merging, reporting, setup
from starsift.plans.weekly import make_run_id
from starsift.queries.common import AS_OF, create_warehouse_from_inputs
from starsift.schemas import REVIEW_KEY, UNLABELLED_REVIEWS
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the lead and day-partitioned review tables; return row and domain counts."""
    warehouse = Warehouse.scratch(spark)
    setup.set_up(warehouse, data_dir, grain="day", review_schema=UNLABELLED_REVIEWS)
    return setup.build_inventory(warehouse)


def partitioned_table_write(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Write reviews partitioned by publication date; read them back with the partition column."""
    warehouse = Warehouse.scratch(spark)
    setup.set_up_reviews(warehouse, data_dir, grain)
    return warehouse.reviews().read_with_partition()


def staged_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON lines into the staging table, rejecting an entire load if any line is invalid."""
    lines = read_input(spark, data_dir, "staging_lines")
    return merging.load_staging(Warehouse.scratch(spark), lines).read()


def staged_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid loads of JSON lines, insert their new reviews, and return the table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    merging.load_staging(warehouse, read_input(spark, data_dir, "staging_lines"))
    merging.merge_staging(warehouse)
    return warehouse.reviews().read()


def merge_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged reviews that aren't already in the review table, and return the table."""
    table = create_warehouse_from_inputs(spark, data_dir, "reviews").reviews()
    merging.insert_new_reviews(
        table, read_input(spark, data_dir, "staged_reviews"), ["stage_id"]
    )
    return table.read()


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged labels by review key, keeping the first to arrive."""
    return first_per_key(
        read_input(spark, data_dir, "staged_labels"), REVIEW_KEY, ["label_id"]
    )


def merge_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged labels into reviews without a sentiment, and return the table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    merging.merge_staged_labels(warehouse, read_input(spark, data_dir, "staged_labels"))
    return warehouse.reviews().read()


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert re-scraped reviews to capture edits and late replies."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    return merging.upsert_reviews(
        warehouse, read_input(spark, data_dir, "staged_reviews")
    )


def reviews_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, including those with a null reviewer name, and return the table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    merging.remove_duplicate_reviews(warehouse)
    return warehouse.reviews().read()


def monthly_trend_incremental(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the monthly report, merge the staged reviews, and update the report incrementally."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    reporting.publish_monthly_totals(warehouse, as_of)
    staged = read_input(spark, data_dir, "staged_reviews")
    return reporting.merge_and_update_trend(
        warehouse, staged, as_of, make_run_id(as_of)
    )
