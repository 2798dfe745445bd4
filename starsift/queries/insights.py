"""Insight queries for prioritizing leads and preparing sales calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import (
    complaints,
    fair_ratings,
    lookalikes,
    sales,
    sketches,
    themes,
    trends,
)
from starsift.plans.reporting import publish_reviewer_reach
from starsift.queries.common import AS_OF, read_leads_and_reviews
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse


def top_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ten most frequent pain points."""
    return complaints.top_pain_points(read_input(spark, data_dir, "reviews"))


def rising_complaints(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find complaint categories that make up a growing share of each merchant's reviews."""
    return complaints.rising_complaints(read_input(spark, data_dir, "reviews"), as_of)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most distinctive terms in each merchant's low-rated reviews by TF-IDF."""
    return complaints.complaint_terms(read_input(spark, data_dir, "reviews"))


def pain_point_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each merchant's similar pain points into themes."""
    return themes.cluster_pain_points(read_input(spark, data_dir, "reviews"))


def support_lead_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank leads by their recent unanswered complaints about customer support."""
    return sales.rank_support_leads(*read_leads_and_reviews(spark, data_dir), as_of)


def industry_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each merchant's rating and reply rate against its industry."""
    return sales.compute_industry_benchmark(*read_leads_and_reviews(spark, data_dir))


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merchant and review metrics by industry and country, with all subtotals."""
    return sales.compute_segment_rollup(*read_leads_and_reviews(spark, data_dir))


def trailing_rating(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each merchant's trailing 90-day average rating with the prior 90 days."""
    return trends.compute_trailing_rating(read_input(spark, data_dir, "reviews"), as_of)


def review_bursts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Detect spikes in review volume, which may indicate an outage or a campaign."""
    return trends.review_bursts(read_input(spark, data_dir, "reviews"), as_of)


def reviewer_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant ratings adjusted for reviewer bias and small sample sizes."""
    return fair_ratings.adjusted_ratings(read_input(spark, data_dir, "reviews"))


def lookalike_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each merchant's five nearest neighbours by complaint similarity."""
    return lookalikes.find_lookalike_merchants(read_input(spark, data_dir, "reviews"))


def approx_reviewer_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each merchant's distinct reviewer count over a rolling year."""
    reviews = read_input(spark, data_dir, "reviews")
    return publish_reviewer_reach(Warehouse.scratch(spark), reviews, as_of)


def approx_scrape_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between review publication and scraping."""
    return sketches.estimate_scrape_lag(read_input(spark, data_dir, "reviews"))


def approx_frequent_pain_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent pain points across all merchants."""
    return sketches.find_frequent_pain_points(read_input(spark, data_dir, "reviews"))
