"""Data quality audits and repairs for the reviews table."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    zeroifnull,
)

from starsift.functions.dates import utc_day
from starsift.functions.reviews import (
    EARLIEST_PLAUSIBLE_DATE,
    MAX_RATING,
    MIN_RATING,
    has_valid_rating,
    has_publication_date,
)
from starsift.functions.text import has_content
from starsift.operators.joins import salted_lookup
from starsift.schemas import REVIEW_KEY

# Metrics from ``count_remaining_problems`` that must be zero after the repairs.
REPAIRED_MEASURES = ("out_of_range", "past_dates", "mismatch")

# A row is empty if these columns and its publication date are all null.
_CONTENT = ("domain", "star_rating", "text", "title")
# Aggregate functions for the audit metrics that aren't counts.
_EXTREMES = {
    "min_rating": F.min,
    "max_rating": F.max,
    "min_date": F.min,
    "max_date": F.max,
}


def clamp_ratings(reviews: DataFrame) -> DataFrame:
    """Clamp ratings to the valid range. Null ratings stay null."""
    rating = col("star_rating")
    clamped = (
        when(_is_rating_too_low(), MIN_RATING)
        .when(_is_rating_too_high(), MAX_RATING)
        .otherwise(rating)
    )
    return reviews.withColumn("star_rating", clamped)


def null_implausible_dates(reviews: DataFrame) -> DataFrame:
    """Set implausibly old publication dates to null. Future dates are left unchanged."""
    return reviews.withColumn(
        "date_published", when(~_is_date_too_old(), col("date_published"))
    )


def reconcile_has_text(reviews: DataFrame) -> DataFrame:
    """Correct ``has_text`` to reflect whether the text contains non-whitespace characters."""
    corrected = when(_has_text_flag_mismatch(), ~col("has_text")).otherwise(
        col("has_text")
    )
    return reviews.withColumn("has_text", corrected)


def delete_empty_reviews(reviews: DataFrame) -> DataFrame:
    """Drop rows whose domain, publication date, rating, text and title are all null."""
    return reviews.filter(has_publication_date() | ~_has_no_content())


def repair(reviews: DataFrame) -> DataFrame:
    """Apply all four repairs in one scan. Order matters: nulling a date can leave a row empty."""
    return delete_empty_reviews(
        reconcile_has_text(null_implausible_dates(clamp_ratings(reviews)))
    )


def needs_repair() -> Column:
    """Return whether ``repair`` would change or delete the row."""
    return _any(_build_repair_conditions().values())


def preview_repairs(reviews: DataFrame) -> DataFrame:
    """Count the rows each repair would affect per domain, including the null domain."""
    conditions = {**_build_repair_conditions(), "rows_affected": needs_repair()}
    return reviews.groupBy("domain").agg(
        count("*").alias("total_rows"), *_build_conditional_counts(conditions)
    )


def compute_audit_totals(
    reviews: DataFrame, as_of: datetime, *group_cols: Column | str
) -> DataFrame:
    """Compute ``needs_repair`` and the ``audit`` metrics per group, except the duplicate count."""
    metrics = {**_build_audit_metrics(as_of), "needs_repair": bool_or(needs_repair())}
    return reviews.groupBy(*group_cols).agg(*_alias_metrics(metrics))


def audit(
    reviews: DataFrame, as_of: datetime, group_totals: DataFrame | None = None
) -> DataFrame:
    """Return a single row of metrics covering every type of data quality problem.

    If ``group_totals`` from ``compute_audit_totals`` is given, only the key columns of
    ``reviews`` are read.
    """
    metrics = _build_audit_metrics(as_of)
    totals = (
        reviews.agg(*_alias_metrics(metrics))
        if group_totals is None
        else _aggregate_group_totals(group_totals, metrics)
    )
    return _with_duplicate_candidate_count(totals, reviews)


def compute_problem_totals(
    reviews: DataFrame, as_of: datetime, *group_cols: Column | str
) -> DataFrame:
    """Compute the ``count_remaining_problems`` metrics per group, except the duplicate count."""
    return reviews.groupBy(*group_cols).agg(
        count("*").alias("total_rows"),
        *_build_conditional_counts(_build_problem_conditions(as_of)),
    )


def count_remaining_problems(
    reviews: DataFrame, as_of: datetime, group_totals: DataFrame | None = None
) -> DataFrame:
    """Run a shorter audit on a repaired table. Here ``mismatch`` treats blank text as missing.

    If ``group_totals`` from ``compute_problem_totals`` is given, only the key columns of
    ``reviews`` are read.
    """
    metric_names = ["total_rows", *_build_problem_conditions(as_of)]
    totals = (
        compute_problem_totals(reviews, as_of)
        if group_totals is None
        else _aggregate_group_totals(group_totals, metric_names)
    )
    return _with_duplicate_candidate_count(totals, reviews)


def daily_audit(reviews: DataFrame) -> DataFrame:
    """Count data quality problems per UTC scrape date. Also supports streaming DataFrames."""
    problem_conditions = {
        "null_domains": col("domain").isNull(),
        "null_ratings": col("star_rating").isNull(),
        "null_dates": ~has_publication_date(),
        "out_of_range": ~has_valid_rating(),
        "future_dates": col("date_published") > col("scraped_at"),
        "past_dates": _is_date_too_old(),
        "mismatch": _has_text_flag_mismatch(),
    }
    conditions = {
        **problem_conditions,
        "faulty_rows": _any(problem_conditions.values()),
    }
    by_day = reviews.groupBy(utc_day("scraped_at").alias("day"))
    return by_day.agg(
        count("*").alias("total_rows"), *_build_conditional_counts(conditions)
    )


def duplicate_candidates(reviews: DataFrame) -> DataFrame:
    """Return the duplicate keys counted by the audit, with their row and distinct version counts.

    Keys are counted first, so content is compared only for duplicate keys.
    """
    keyed_reviews = _with_audit_key(reviews)
    duplicate_keys = keyed_reviews.groupBy(*REVIEW_KEY).count().filter(col("count") > 1)
    content = struct("title", "text", "star_rating", "company_replied")
    return (
        salted_lookup(keyed_reviews, duplicate_keys, REVIEW_KEY, "left_semi")
        .groupBy(*REVIEW_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct(content).alias("versions"),
            F.min("scraped_at").alias("first_scraped"),
            F.max("scraped_at").alias("last_scraped"),
        )
    )


def _build_audit_metrics(as_of: datetime) -> dict[str, Column]:
    rating = col("star_rating")
    date = col("date_published")
    text = col("text")
    return {
        "total_rows": count("*"),
        "null_domains": count_if(col("domain").isNull()),
        "null_ratings": count_if(rating.isNull()),
        "out_of_range": count_if(~has_valid_rating()),
        "rating_b1": count_if(_is_rating_too_low()),
        "rating_a5": count_if(_is_rating_too_high()),
        "min_rating": F.min(rating),
        "max_rating": F.max(rating),
        "null_dates": count_if(date.isNull()),
        "future_dates": count_if(date > as_of),
        "past_dates": count_if(_is_date_too_old()),
        "min_date": F.min(date),
        "max_date": F.max(date),
        "empty_rev": count_if(text.isNull() & col("title").isNull()),
        "mismatch": count_if(col("has_text") & text.isNull()),
        "inv_mismatch": count_if(~col("has_text") & text.isNotNull()),
    }


def _build_problem_conditions(as_of: datetime) -> dict[str, Column]:
    return {
        "null_ratings": col("star_rating").isNull(),
        "out_of_range": ~has_valid_rating(),
        "null_dates": ~has_publication_date(),
        "future_dates": col("date_published") > as_of,
        "past_dates": _is_date_too_old(),
        "mismatch": _has_text_flag_mismatch(),
    }


def _aggregate_group_totals(
    group_totals: DataFrame, metric_names: Iterable[str]
) -> DataFrame:
    def aggregate_metric(name: str) -> Column:
        return _EXTREMES[name](name) if name in _EXTREMES else zeroifnull(F.sum(name))

    return group_totals.agg(
        *[aggregate_metric(name).alias(name) for name in metric_names]
    )


def _with_audit_key(reviews: DataFrame) -> DataFrame:
    """Keep dated rows and fill null domains and reviewer names with the empty string."""
    return reviews.filter(has_publication_date()).fillna(
        "", ["domain", "reviewer_name"]
    )


def _with_duplicate_candidate_count(totals: DataFrame, reviews: DataFrame) -> DataFrame:
    # Use a subquery to shuffle only the keys. In a single aggregation, each key would be
    # shuffled with every counter.
    distinct_key_count = (
        _with_audit_key(reviews).select(*REVIEW_KEY).distinct().agg(count("*"))
    )
    return totals.withColumn(
        "double_candidates", col("total_rows") - distinct_key_count.scalar()
    )


def _build_repair_conditions() -> dict[str, Column]:
    return {
        "ratings_raised": _is_rating_too_low(),
        "ratings_lowered": _is_rating_too_high(),
        "dates_nulled": _is_date_too_old(),
        "flags_fixed": _has_text_flag_mismatch(),
        "rows_deleted": _has_no_content()
        & (~has_publication_date() | _is_date_too_old()),
    }


def _is_rating_too_low() -> Column:
    return col("star_rating") < MIN_RATING


def _is_rating_too_high() -> Column:
    return col("star_rating") > MAX_RATING


def _is_date_too_old() -> Column:
    return col("date_published") < EARLIEST_PLAUSIBLE_DATE


def _has_text_flag_mismatch() -> Column:
    return col("has_text") != has_content("text")


def _has_no_content() -> Column:
    return ~_any(col(name).isNotNull() for name in _CONTENT)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _build_conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def _alias_metrics(metrics: Mapping[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]
