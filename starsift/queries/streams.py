"""Queries that replay an input table through a streaming job and return its output table.

The input is replayed in several batches, and the job is stopped and resumed between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.queries.common import create_warehouse_from_inputs
from starsift.schemas import UNLABELLED_REVIEWS
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse
from starsift.streaming import intake, monitors
from starsift.streaming.replay import Replay, replay

# The column that defines each table's arrival order.
_ARRIVAL = {
    "lead_files": "file_id",
    "raw_pages": "fetch_id",
    "reviews": "scraped_at",
    "staged_labels": "label_id",
    "staged_reviews": "stage_id",
}
_TEXTS = ("title", "text")


def stream_leads_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lead files as they are uploaded, loading each exactly once."""
    warehouse = Warehouse.scratch(spark)
    replay(
        intake.take_in_leads, warehouse, _prepare_replay(spark, data_dir, "lead_files")
    )
    return warehouse.table(intake.LEAD_RECORDS).read()


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse crawled pages into normalized, deduplicated reviews as they arrive."""
    warehouse = Warehouse.scratch(spark)
    replay(
        intake.ingest_pages, warehouse, _prepare_replay(spark, data_dir, "raw_pages")
    )
    return warehouse.table(intake.CRAWLED_REVIEWS).read()


def stream_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged reviews into the review table as they arrive, and return the inserted rows."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    replay(
        intake.merge_reviews,
        warehouse,
        _prepare_replay(spark, data_dir, "staged_reviews"),
    )
    inserted = warehouse.reviews().read().filter(col("stage_id").isNotNull())
    return inserted.select("stage_id", *UNLABELLED_REVIEWS.names)


def stream_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge labels into the review table as they arrive, and return the table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    replay(
        intake.merge_arriving_labels,
        warehouse,
        _prepare_replay(spark, data_dir, "staged_labels"),
    )
    return warehouse.reviews().read()


def stream_merchant_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the merchant overview as reviews arrive."""
    warehouse = Warehouse.scratch(spark)
    job = partial(monitors.keep_overview, leads=read_input(spark, data_dir, "leads"))
    replay(job, warehouse, _prepare_replay(spark, data_dir, "reviews", *_TEXTS))
    return warehouse.report(monitors.LIVE_OVERVIEW).read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per scrape date as reviews arrive."""
    warehouse = Warehouse.scratch(spark)
    replay(
        monitors.monitor_quality,
        warehouse,
        _prepare_replay(spark, data_dir, "reviews", "title"),
    )
    return warehouse.report(monitors.DAILY_AUDIT).read()


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a merchant's negative reviews reach the threshold in a sliding 7-day window."""
    warehouse = Warehouse.scratch(spark)
    reviews = _prepare_replay(spark, data_dir, "reviews", *_TEXTS)
    replay(monitors.alert_on_negative_weeks, warehouse, reviews)
    return warehouse.report(monitors.NEGATIVE_ALERTS).read()


def stream_recent_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each merchant's ten latest pain points as reviews arrive out of order."""
    warehouse = Warehouse.scratch(spark)
    replay(
        monitors.keep_pain_points,
        warehouse,
        _prepare_replay(spark, data_dir, "reviews", *_TEXTS),
    )
    return warehouse.report(monitors.LIVE_PAIN_POINTS).read()


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize crawl requests per merchant and count the failures in each session."""
    warehouse = Warehouse.scratch(spark)
    replay(
        monitors.follow_crawl,
        warehouse,
        _prepare_replay(spark, data_dir, "raw_pages", "html"),
    )
    return warehouse.report(monitors.CRAWL_SESSIONS).read()


def stream_label_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the review and label streams to measure latency for reviews labelled within a day."""
    warehouse = Warehouse.scratch(spark)
    reviews = _prepare_replay(spark, data_dir, "reviews", *_TEXTS)
    labels = _prepare_replay(spark, data_dir, "staged_labels")
    replay(monitors.measure_label_latency, warehouse, reviews, labels)
    return warehouse.report(monitors.LABEL_LATENCY).read()


def _prepare_replay(
    spark: SparkSession, data_dir: str, table: str, *unread: str
) -> Replay:
    """Prepare an input table for replay, dropping the wide columns that the job doesn't read."""
    return Replay(
        read_input(spark, data_dir, table).drop(*unread), col(_ARRIVAL[table])
    )
