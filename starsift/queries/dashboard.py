"""Queries for the sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import dashboard
from starsift.operators.dashboard import ReviewFilter
from starsift.plans.reporting import publish_dashboard, serve_call_sheet
from starsift.queries.common import read_leads_and_reviews, create_warehouse_from_inputs
from starsift.sources.inputs import read_input

# Negative or neutral reviews with a merchant reply, excluding one-star ratings.
ANSWERED_DOUBTS = ReviewFilter(
    sentiments=("negative", "neutral"), min_rating=2, replied_only=True
)


def merchant_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review volume, rating, sentiment, replies and rating band per merchant."""
    leads, reviews = read_leads_and_reviews(spark, data_dir)
    return dashboard.merchant_overview(reviews, leads)


def rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each merchant's average rating as high, medium or low."""
    return dashboard.merchant_bands(read_input(spark, data_dir, "reviews"))


def sentiment_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each merchant's three sentiment percentages to long format for charting."""
    totals = dashboard.merchant_totals(read_input(spark, data_dir, "reviews"))
    return dashboard.sentiment_shares(totals)


def category_breakdown(
    spark: SparkSession, data_dir: str, domain: str | None = None
) -> DataFrame:
    """Return each merchant's review count and percentage by category."""
    return dashboard.category_breakdown(read_input(spark, data_dir, "reviews"), domain)


def recent_pain_points(
    spark: SparkSession, data_dir: str, domain: str | None = None
) -> DataFrame:
    """Return each merchant's ten most recent pain points with their insights."""
    return dashboard.recent_pain_points(read_input(spark, data_dir, "reviews"), domain)


def review_drilldown(
    spark: SparkSession,
    data_dir: str,
    domain: str | None = None,
    chosen: ReviewFilter = ReviewFilter(),
) -> DataFrame:
    """Return each merchant's filtered reviews with matching and total review counts."""
    return dashboard.review_drilldown(
        read_input(spark, data_dir, "reviews"), chosen, domain
    )


def merchant_review_lookup(
    spark: SparkSession,
    data_dir: str,
    domain: str | None = None,
    chosen: ReviewFilter = ANSWERED_DOUBTS,
) -> DataFrame:
    """Return one merchant's filtered reviews, defaulting to the most-reviewed merchant."""
    reviews = read_input(spark, data_dir, "reviews")
    target_domain = (
        dashboard.most_reviewed_domain(reviews) if domain is None else domain
    )
    return dashboard.merchant_reviews(reviews, target_domain, chosen)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard tables and return summary metrics per merchant."""
    return publish_dashboard(
        create_warehouse_from_inputs(spark, data_dir, "leads", "reviews")
    )


def merchant_call_sheet(
    spark: SparkSession,
    data_dir: str,
    domain: str | None = None,
    chosen: ReviewFilter = ANSWERED_DOUBTS,
) -> DataFrame:
    """Publish the dashboard and return a merchant's call sheet (default: the most reviewed)."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "leads", "reviews")
    publish_dashboard(warehouse)
    target_domain = (
        dashboard.most_reviewed_domain(warehouse.reviews().read())
        if domain is None
        else domain
    )
    return serve_call_sheet(warehouse, target_domain, chosen)
