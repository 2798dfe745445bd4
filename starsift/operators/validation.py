"""The four validation reports that analysts use to sanity-check the review table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, lit, when

from starsift.functions.dates import month_label, period_start, utc_day, utc_midnight
from starsift.functions.numbers import exact_sum, percentage, rounded_quotient
from starsift.functions.reviews import has_domain, has_valid_rating, in_trend_period

RATING_TOTAL_COLUMNS = ("total_reviews", "reviews_with_rating", "rating_sum")


def build_rating_aggregates() -> list[Column]:
    """Return the aggregates needed for an average rating. Unlike the average, they are additive."""
    aggregates = [count("*"), count("star_rating"), exact_sum(col("star_rating"))]
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, RATING_TOTAL_COLUMNS)
    ]


def average_rating() -> Column:
    """Return the mean rating from ``build_rating_aggregates`` to two decimals, or null if unrated."""
    mean = rounded_quotient(col("rating_sum"), col("reviews_with_rating"), 2)
    return mean.alias("avg_rating")


def domain_summary(reviews: DataFrame) -> DataFrame:
    """Return counts, average rating, text coverage and replies per rated merchant, largest first."""
    return _build_domain_summary(_to_unit_counts(reviews))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Return the distribution of valid star ratings for each merchant."""
    return _build_rating_distribution(reviews.withColumn("reviews", lit(1)))


def language_distribution(reviews: DataFrame) -> DataFrame:
    """Return each language's share of the reviews with text, in descending order."""
    return _build_language_distribution(_to_unit_counts(reviews))


def text_language() -> Column:
    """Return the language a review is reported under. Null only if the review has no text."""
    return when(_has_text_and_flag(), coalesce("language", lit("unknown"))).alias(
        "text_language"
    )


def aggregate_review_counts(reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the ``reviews``, ``with_text`` and ``replies`` counts by merchant, rating and month."""
    month = when(in_trend_period(as_of), period_start("date_published", "month"))
    grouped = _to_unit_counts(reviews).groupBy(
        "domain", "star_rating", month.alias("month_start")
    )
    return grouped.agg(
        *[F.sum(name).alias(name) for name in ("reviews", "with_text", "replies")]
    )


def build_validation_reports(
    counts: DataFrame, language_counts: DataFrame
) -> dict[str, DataFrame]:
    """Build all four reports, keyed by name, from pre-aggregated counts.

    ``counts`` comes from ``aggregate_review_counts``, and ``language_counts`` holds ``reviews``
    per ``text_language``. If both are materialized, no report scans the review table.
    """
    by_month = counts.filter(isnotnull("month_start")).groupBy("domain", "month_start")
    totals = by_month.agg(*_build_weighted_rating_aggregates()).withColumn(
        "month_start", utc_midnight("month_start")
    )
    return {
        "domain_summary": _build_domain_summary(counts),
        "rating_distribution": _build_rating_distribution(counts),
        "language_distribution": _build_language_distribution(language_counts),
        "monthly_trend": _build_sorted_trend_report(totals),
    }


def monthly_totals(reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate ratings by merchant and month. ``month_start`` is midnight UTC on the first day."""
    month = period_start("date_published", "month").alias("month_start")
    totals = (
        reviews.filter(in_trend_period(as_of))
        .groupBy("domain", month)
        .agg(*build_rating_aggregates())
    )
    return totals.withColumn("month_start", utc_midnight("month_start"))


def add_monthly_totals(existing_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Sum two sets of ``monthly_totals``, reporting the new review count as ``added_reviews``."""
    combined = existing_totals.withColumn("added_reviews", lit(0)).unionByName(
        new_totals.withColumn("added_reviews", col("total_reviews"))
    )
    sums = [
        F.sum(name).cast(existing_totals.schema[name].dataType).alias(name)
        for name in RATING_TOTAL_COLUMNS
    ]
    added_reviews = F.sum("added_reviews").alias("added_reviews")
    return combined.groupBy("domain", "month_start").agg(*sums, added_reviews)


def build_trend_report(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the monthly report from ``monthly_totals``, passing ``extra_columns`` through at the end."""
    return totals.select(
        "domain",
        month_label(utc_day("month_start")).alias("month"),
        "total_reviews",
        "reviews_with_rating",
        average_rating(),
        _count_missing_ratings(),
        *extra_columns,
    )


def monthly_trend(reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Return review volume and average rating per merchant and month, latest month first."""
    return _build_sorted_trend_report(monthly_totals(reviews, as_of))


def _build_sorted_trend_report(totals: DataFrame) -> DataFrame:
    return build_trend_report(totals.orderBy("domain", desc("month_start")))


def _has_text_and_flag() -> Column:
    return col("has_text") & col("text").isNotNull()


def _to_unit_counts(reviews: DataFrame) -> DataFrame:
    """Add ``text_language`` and 0/1 count columns so raw reviews can be used as aggregated counts."""
    return reviews.withColumns(
        {
            "text_language": text_language(),
            "reviews": lit(1),
            "with_text": when(_has_text_and_flag(), 1).otherwise(0),
            "replies": when(col("company_replied"), 1).otherwise(0),
        }
    )


def _sum_reviews_if(condition: Column) -> Column:
    return F.sum(when(condition, col("reviews")).otherwise(0))


def _build_weighted_rating_aggregates() -> list[Column]:
    """Return the equivalent of ``build_rating_aggregates`` for pre-aggregated review counts."""
    rating_sum = F.sum(col("star_rating").cast("decimal(20,0)") * col("reviews"))
    aggregates = [
        F.sum("reviews"),
        _sum_reviews_if(isnotnull("star_rating")),
        rating_sum,
    ]
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, RATING_TOTAL_COLUMNS)
    ]


def _build_domain_summary(counts: DataFrame) -> DataFrame:
    totals = (
        counts.filter(has_domain())
        .groupBy("domain")
        .agg(
            *_build_weighted_rating_aggregates(),
            F.sum("with_text").alias("reviews_with_text"),
            F.sum("replies").alias("company_replies"),
        )
    )
    summary = totals.filter(col("reviews_with_rating") > 0).select(
        "domain",
        "total_reviews",
        "reviews_with_rating",
        _count_missing_ratings(),
        average_rating(),
        "reviews_with_text",
        (col("total_reviews") - col("reviews_with_text")).alias("reviews_without_text"),
        "company_replies",
    )
    return summary.orderBy(desc("total_reviews"), "domain")


def _build_rating_distribution(counts: DataFrame) -> DataFrame:
    by_rating = counts.filter(has_domain() & has_valid_rating()).groupBy(
        "domain", "star_rating"
    )
    share = percentage(col("count"), F.sum("count").over(Window.partitionBy("domain")))
    distribution = by_rating.agg(F.sum("reviews").alias("count")).withColumn(
        "percentage_per_domain", share
    )
    return distribution.orderBy("domain", desc("star_rating"))


def _build_language_distribution(counts: DataFrame) -> DataFrame:
    language = col("text_language")
    by_language = counts.filter(language.isNotNull()).groupBy(
        language.alias("language")
    )
    totals = by_language.agg(F.sum("reviews").alias("count"))
    share = percentage(col("count"), totals.agg(F.sum("count")).scalar())
    return totals.withColumn("percentage_of_total", share).orderBy(
        desc("count"), "language"
    )


def _count_missing_ratings() -> Column:
    return (col("total_reviews") - col("reviews_with_rating")).alias("missing_ratings")
