"""Queries on fetched pages, from individual parsing steps to end-to-end ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions import text
from starsift.functions.dates import parse_iso_8601
from starsift.learning.labellers import tag_and_evaluate
from starsift.operators import crawls, merges, pages
from starsift.plans.ingest import ingest_reviews
from starsift.plans.reporting import quarantine_rejected_records
from starsift.plans.weekly import make_run_id
from starsift.queries.common import AS_OF, HOLDOUT_FROM, create_warehouse_from_inputs
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse


def page_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded JSON payload from each fetched page, or report the failure reason."""
    payloads = pages.extract_payloads(_read_raw_pages(spark, data_dir), count_only=True)
    return payloads.drop("fetched_at", "listed")


def page_sequence_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's contiguous page sequence, starting at page 1."""
    return crawls.page_sequences(_read_raw_pages(spark, data_dir))


def reviews_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode fetched pages into one row per record, before validation."""
    return pages.raw_records(_read_raw_pages(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's title, text and reviewer name, cleaned for storage."""
    return reviews_explode(spark, data_dir).select(
        "fetch_id",
        "position",
        text.clean_text("title").alias("title"),
        text.clean_text("text").alias("text"),
        text.clean_text("display_name").alias("reviewer_name"),
    )


def parse_published_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and parsed publication date; invalid dates parse to null."""
    date_published = parse_iso_8601(col("published")).alias("date_published")
    return reviews_explode(spark, data_dir).select(
        "fetch_id", "position", "published", date_published
    )


def review_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the valid records from all fetched pages into reviews."""
    return pages.extract_valid_reviews(
        pages.parse_pages(_read_raw_pages(spark, data_dir))
    ).drop("page")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail validation, with the rejection reason."""
    return quarantine_rejected_records(
        Warehouse.scratch(spark), _read_raw_pages(spark, data_dir)
    )


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages used, valid records and rejected records in each merchant's crawl."""
    return crawls.crawl_statistics(_read_raw_pages(spark, data_dir))


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incomplete crawls with the page to refetch and page and record counts after the gap."""
    return crawls.crawl_gaps(_read_raw_pages(spark, data_dir))


def delisted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored reviews that are missing from a complete crawl of their merchant."""
    reviews = read_input(spark, data_dir, "reviews")
    return crawls.delisted_reviews(_read_raw_pages(spark, data_dir), reviews)


def ingest_language_tagging(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train a language classifier on stored reviews and use it to tag the crawled records."""
    records = review_normalize(spark, data_dir).select(
        "fetch_id", "position", "domain", "text"
    )
    reviews = read_input(spark, data_dir, "reviews")
    return tag_and_evaluate(Warehouse.scratch(spark), records, reviews, holdout_from)


def review_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge new reviews for merchants due for a refresh and return the review table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "leads", "reviews")
    ingest_reviews(
        warehouse, _read_raw_pages(spark, data_dir), as_of, make_run_id(as_of)
    )
    return warehouse.reviews().read()


def review_ingest_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stop ingestion after one commit, resume it, and count the inserted rows per domain."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "leads", "reviews")
    reviews_before = warehouse.reviews().read()
    raw_pages = _read_raw_pages(spark, data_dir)
    run_id = make_run_id(as_of)
    ingest_reviews(warehouse, raw_pages, as_of, run_id, portions=2, max_commits=1)
    ingest_reviews(warehouse, raw_pages, as_of, run_id, portions=2)
    return merges.count_inserts_by_domain(reviews_before, warehouse.reviews().read())


def _read_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_pages")
