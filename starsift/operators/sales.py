"""Sales reports for ranking leads and benchmarking merchants.

Leads and reviews are each aggregated to one row per domain before they are joined, so neither
duplicate leads nor very large merchants skew the join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from starsift.functions.reviews import has_valid_rating, is_negative
from starsift.functions.text import empty_to_null
from starsift.operators.joins import lookup
from starsift.operators.ranking import add_row_index, rank_distinct_values
from starsift.sources.scratch import materialize

_BUCKETS_PER_UNIT = 1024


def rank_support_leads(
    leads: DataFrame,
    reviews: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=365),
) -> DataFrame:
    """Rank leads with recent customer support complaints by unanswered, then total complaints."""
    date = col("date_published")
    is_complaint = is_negative() & (col("category") == "customer_support")
    review_counts = (
        reviews.filter((date >= as_of - lookback) & (date < as_of))
        .groupBy("domain")
        .agg(
            count("*").alias("recent_reviews"),
            count_if(is_complaint).alias("complaints"),
            count_if(is_complaint & ~col("company_replied")).alias("unanswered"),
        )
    )
    company_names = leads.groupBy("domain").agg(
        F.min("company_name").alias("company_name")
    )
    prospects = company_names.join(
        review_counts.filter(col("complaints") > 0), "domain"
    )

    rank_cols = ["unanswered", "complaints"]
    indexed = add_row_index(prospects, [desc(name) for name in rank_cols], "ahead")
    priorities = indexed.groupBy(rank_cols).agg((F.min("ahead") + 1).alias("priority"))
    return lookup(indexed.drop("ahead"), priorities, rank_cols)


def compute_industry_benchmark(leads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each merchant's rating, reply rate and industry rank, with exact industry medians."""
    leads_by_domain = leads.filter(col("industry") != "").groupBy("domain")
    review_metrics = (
        reviews.filter(has_valid_rating())
        .groupBy("domain")
        .agg(
            count("*").alias("reviews"),
            (F.sum("star_rating") / count("*")).alias("avg_rating"),
            (count_if("company_replied") / count("*")).alias("reply_rate"),
        )
    )
    merchants = materialize(
        leads_by_domain.agg(F.min("industry").alias("industry")).join(
            review_metrics, "domain"
        )
    )

    metric_values = merchants.unpivot(
        "industry", ["avg_rating", "reply_rate"], "measure", "value"
    )
    bucket = floor(col("value") * _BUCKETS_PER_UNIT)
    ranked_values = rank_distinct_values(
        metric_values, ["industry", "measure"], "value", bucket
    )

    # The median is the mean of the one or two distinct values whose ranks cover the midpoint.
    rows_ahead = col("ahead")
    group_size = col("group_size")
    middle_values = ranked_values.filter(
        (2 * rows_ahead <= group_size) & (2 * (rows_ahead + col("tied")) >= group_size)
    )
    is_rating = col("measure") == "avg_rating"
    medians = middle_values.groupBy("industry").agg(
        F.max(group_size).alias("peers"),
        avg(when(is_rating, col("value"))).alias("industry_rating"),
        avg(when(~is_rating, col("value"))).alias("industry_reply_rate"),
    )
    ranks = ranked_values.filter(is_rating).select(
        "industry",
        col("value").alias("avg_rating"),
        (rows_ahead + 1).alias("rating_rank"),
    )
    return lookup(
        lookup(merchants, medians, ["industry"]), ranks, ["industry", "avg_rating"]
    )


def compute_segment_rollup(leads: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate merchant and review metrics by industry and country, with all subtotals.

    A null industry or country marks a subtotal row; missing values are grouped as ``unknown``.
    """
    segments = leads.groupBy("domain").agg(
        *[
            coalesce(F.min(empty_to_null(name)), lit("unknown")).alias(name)
            for name in ("industry", "country")
        ]
    )
    review_counts = reviews.groupBy("domain").agg(
        count("*").alias("reviews"),
        count_if(is_negative()).alias("negative_reviews"),
        count_if("company_replied").alias("replies"),
        count_if(has_valid_rating()).alias("rated"),
        F.sum(when(has_valid_rating(), col("star_rating"))).alias("stars"),
    )
    merchants = segments.join(review_counts, "domain", "left").withColumns(
        {
            "merchants": lit(1),
            "reviewed_merchants": col("reviews").isNotNull().cast("int"),
        }
    )
    output_cols = [
        "merchants",
        "reviewed_merchants",
        "reviews",
        "negative_reviews",
        "replies",
    ]
    sums = [
        zeroifnull(F.sum(name)).alias(name) for name in (*output_cols, "rated", "stars")
    ]
    segment_totals = merchants.groupBy("industry", "country").agg(*sums)
    subtotals = segment_totals.groupingSets(
        [["industry"], ["country"]], "industry", "country"
    ).agg(*sums)
    # Unlike a cube, a global aggregation returns a grand total even when there are no leads.
    all_totals = segment_totals.union(subtotals).unionByName(
        segment_totals.agg(*sums), allowMissingColumns=True
    )
    avg_rating = try_divide("stars", "rated").alias("avg_rating")
    return all_totals.select("industry", "country", *output_cols, avg_rating)
