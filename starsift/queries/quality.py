"""Queries that audit, repair and validate the review table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import quality, validation
from starsift.plans.repair import audit_and_repair
from starsift.plans.weekly import make_run_id
from starsift.queries.common import AS_OF, create_warehouse_from_inputs
from starsift.sources.inputs import read_input


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the review table's data quality issues by type."""
    return quality.audit(read_input(spark, data_dir, "reviews"), as_of)


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate review keys with their row and distinct version counts."""
    return quality.duplicate_candidates(read_input(spark, data_dir, "reviews"))


def repair_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the four repairs would affect, per merchant."""
    return quality.preview_repairs(read_input(spark, data_dir, "reviews"))


def clamp_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with ratings clamped to the range 1 to 5."""
    return quality.clamp_ratings(read_input(spark, data_dir, "reviews"))


def null_implausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with publication dates before 2010 set to null."""
    return quality.null_implausible_dates(read_input(spark, data_dir, "reviews"))


def reconcile_has_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with ``has_text`` recomputed from their text."""
    return quality.reconcile_has_text(read_input(spark, data_dir, "reviews"))


def delete_empty_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that have a domain, date, rating, text or title."""
    return quality.delete_empty_reviews(read_input(spark, data_dir, "reviews"))


def post_repair_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the data quality issues that would remain after the four repairs."""
    repaired = quality.repair(read_input(spark, data_dir, "reviews"))
    return quality.count_remaining_problems(repaired, as_of)


def quality_audit_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit and repair the review table, publish the reports, and return the table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    audit_and_repair(warehouse, as_of, make_run_id(as_of))
    return warehouse.reviews().read()


def domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review, rating, text and reply metrics per merchant."""
    return validation.domain_summary(read_input(spark, data_dir, "reviews"))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the star rating distribution per merchant."""
    return validation.rating_distribution(read_input(spark, data_dir, "reviews"))


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the language distribution of reviews with text."""
    return validation.language_distribution(read_input(spark, data_dir, "reviews"))


def monthly_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute review volume and average rating per merchant and month."""
    return validation.monthly_trend(read_input(spark, data_dir, "reviews"), as_of)
