"""Queries that train a model on the reviews and apply it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starsift.learning import drafting, labellers, segments, topics
from starsift.queries.common import HOLDOUT_FROM
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse


def language_detect(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Detect each review's language with a model trained on the existing language values."""
    reviews = _read_reviews(spark, data_dir)
    return labellers.detect_languages(Warehouse.scratch(spark), reviews, holdout_from)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train on existing labels and predict the sentiment of every review with text."""
    reviews = _read_reviews(spark, data_dir)
    return labellers.predict_sentiments(Warehouse.scratch(spark), reviews, holdout_from)


def category_classifier(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train on existing labels and predict the category of every review with text."""
    reviews = _read_reviews(spark, data_dir)
    return labellers.predict_categories(Warehouse.scratch(spark), reviews, holdout_from)


def rating_imputation(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Impute missing or out-of-range star ratings from the review text."""
    reviews = _read_reviews(spark, data_dir)
    return labellers.estimate_ratings(Warehouse.scratch(spark), reviews, holdout_from)


def pain_point_drafting(
    spark: SparkSession, data_dir: str, holdout_from: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Draft a pain point and an insight for unlabelled reviews, without the hosted model."""
    reviews = _read_reviews(spark, data_dir)
    return drafting.draft_pain_points(Warehouse.scratch(spark), reviews, holdout_from)


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants by the content of their reviews."""
    reviews = read_input(spark, data_dir, "reviews")
    return segments.segment_merchants(Warehouse.scratch(spark), reviews)


def topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring topics not covered by the ten fixed categories."""
    return topics.discover_topics(_read_reviews(spark, data_dir))


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "reviews")
