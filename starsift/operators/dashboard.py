"""Build the sales dashboard tables.

Per-merchant views accept an optional domain and cover all merchants when it is omitted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from starsift.functions.numbers import percentage
from starsift.functions.reviews import (
    MIN_RATING,
    has_domain,
    has_publication_date,
    has_pain_point,
)
from starsift.operators.joins import salted_lookup
from starsift.operators.ranking import first_per_key, sort_with_salt, top_n_per_key
from starsift.operators.validation import average_rating, build_rating_aggregates
from starsift.schemas import SENTIMENTS

PAIN_POINTS_SHOWN = 10
# Minimum average ratings for the high and medium bands.
HIGH_RATING, MEDIUM_RATING = 4, 3

_TILES = ("total_reviews", "avg_rating", "reply_ratio", "negative_ratio")
_PAIN_POINT_COLUMNS = (
    "pain_point",
    "insight",
    "star_rating",
    "date_published",
    "reviewer_name",
)
_LIST_COLUMNS = (
    "domain",
    "reviewer_name",
    "star_rating",
    "date_published",
    "title",
    "text",
    "sentiment",
    "category",
    "pain_point",
    "insight",
    "company_replied",
    "language",
)


@dataclass(frozen=True)
class ReviewFilter:
    """Filter options for the review list. Unlabelled and unrated reviews never match."""

    sentiments: Sequence[str] = SENTIMENTS
    min_rating: int = MIN_RATING
    replied_only: bool = False

    def condition(self) -> Column:
        """Return the filter predicate."""
        has_sentiment = col("sentiment").isin(list(self.sentiments))
        predicate = has_sentiment & (col("star_rating") >= self.min_rating)
        return predicate & col("company_replied") if self.replied_only else predicate


def merchant_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate the overview counts per merchant. Also supports streaming DataFrames."""
    return (
        reviews.filter(has_domain())
        .groupBy("domain")
        .agg(
            *build_rating_aggregates(),
            *[count_if(col("sentiment") == name).alias(name) for name in SENTIMENTS],
            count_if("company_replied").alias("total_replies"),
        )
    )


def build_overview(totals: DataFrame, leads: DataFrame) -> DataFrame:
    """Convert ``merchant_totals`` to ratios, with one row per merchant and distinct company name.

    Reviews are aggregated before the join, so duplicate leads don't inflate the counts.
    """
    company_names = leads.select("domain", "company_name").distinct()
    return totals.join(company_names, "domain", "left").select(
        "domain",
        "company_name",
        "total_reviews",
        average_rating(),
        _share("positive").alias("positive_ratio"),
        _share("negative").alias("negative_ratio"),
        _share("neutral").alias("neutral_ratio"),
        "total_replies",
        _share("total_replies").alias("reply_ratio"),
    )


def rating_band(avg_rating: Column) -> Column:
    """Map an average rating to a ``high``, ``medium`` or ``low`` colour band. Null is ``low``."""
    return (
        when(avg_rating >= HIGH_RATING, "high")
        .when(avg_rating >= MEDIUM_RATING, "medium")
        .otherwise("low")
    )


def merchant_overview(reviews: DataFrame, leads: DataFrame) -> DataFrame:
    """Summarise volume, rating, sentiment, replies and band per merchant, most reviewed first."""
    return ranked_overview(merchant_totals(reviews), leads)


def ranked_overview(totals: DataFrame, leads: DataFrame) -> DataFrame:
    """Build ``merchant_overview`` from precomputed ``merchant_totals``."""
    overview = build_overview(totals, leads)
    banded = overview.withColumn("rating_band", rating_band(col("avg_rating")))
    return banded.orderBy(desc("total_reviews"), "domain", "company_name")


def merchant_bands(reviews: DataFrame) -> DataFrame:
    """Return each merchant's average rating and rating band."""
    averages = merchant_totals(reviews).select("domain", average_rating())
    return averages.withColumn("rating_band", rating_band(col("avg_rating")))


def sentiment_shares(totals: DataFrame) -> DataFrame:
    """Unpivot ``merchant_totals`` into each sentiment's share of the merchant's total reviews."""
    shares = totals.select(
        "domain", *[_share(name).alias(name.title()) for name in SENTIMENTS]
    )
    return shares.unpivot("domain", None, "sentiment", "percentage")


def category_breakdown(reviews: DataFrame, domain: str | None = None) -> DataFrame:
    """Return each category's count and share of a merchant's categorised reviews, largest first."""
    categorised = reviews.filter(_merchant_filter(domain) & col("category").isNotNull())
    ratio = percentage(col("count"), F.sum("count").over(Window.partitionBy("domain")))
    counts = categorised.groupBy("domain", "category").count()
    return counts.withColumn("ratio", ratio).orderBy(
        "domain", desc("count"), "category"
    )


def pain_points(reviews: DataFrame, domain: str | None = None) -> DataFrame:
    """Select the dashboard columns for negative reviews that have a pain point."""
    complaints = reviews.filter(_merchant_filter(domain) & has_pain_point())
    return complaints.select("domain", *_PAIN_POINT_COLUMNS)


def newest(complaints: DataFrame, limit: int = PAIN_POINTS_SHOWN) -> DataFrame:
    """Return each merchant's latest ``pain_points`` with their ``position``, null dates last."""
    tie_breakers = ["reviewer_name", "pain_point", "insight", "star_rating"]
    top = top_n_per_key(
        complaints,
        ["domain"],
        [desc_nulls_last("date_published"), *tie_breakers],
        limit,
    )
    return top.select("domain", "position", *_PAIN_POINT_COLUMNS)


def recent_pain_points(reviews: DataFrame, domain: str | None = None) -> DataFrame:
    """Return a merchant's ten most recent complaints and their insights."""
    return newest(pain_points(reviews, domain))


def review_list(reviews: DataFrame, domain: str | None = None) -> DataFrame:
    """Return a merchant's reviews that have a publication date, before any ``ReviewFilter``."""
    return reviews.filter(_merchant_filter(domain) & has_publication_date()).select(
        *_LIST_COLUMNS
    )


def review_counts(
    listed_reviews: DataFrame, review_filter: ReviewFilter = ReviewFilter()
) -> DataFrame:
    """Count each merchant's listed reviews: those matching the filter (``shown``) and ``total``."""
    return listed_reviews.groupBy("domain").agg(
        count_if(review_filter.condition()).alias("shown"), count("*").alias("total")
    )


def review_drilldown(
    reviews: DataFrame,
    review_filter: ReviewFilter = ReviewFilter(),
    domain: str | None = None,
) -> DataFrame:
    """Return listed reviews matching the filter, newest first, with their merchant's counts."""
    listed_reviews = review_list(reviews, domain)
    filtered = listed_reviews.filter(review_filter.condition())
    with_counts = salted_lookup(
        filtered, review_counts(listed_reviews, review_filter), ["domain"]
    )
    return sort_with_salt(with_counts, ["domain", desc("date_published")])


def merchant_reviews(
    reviews: DataFrame, domain: str, review_filter: ReviewFilter
) -> DataFrame:
    """Return one merchant's listed reviews matching the filter, newest first."""
    filtered = review_list(reviews, domain).filter(review_filter.condition())
    return sort_with_salt(filtered, [desc("date_published")])


def most_reviewed_domain(reviews: DataFrame) -> str | None:
    """Return the domain with the most reviews, which is the dashboard's default merchant."""
    counts = reviews.filter(has_domain()).groupBy("domain").count()
    top_row = counts.orderBy(desc("count"), "domain").first()
    return top_row.domain if top_row else None


def headline_metrics(
    overview: DataFrame,
    categories: DataFrame,
    recent_complaints: DataFrame,
    listed_reviews: DataFrame,
) -> DataFrame:
    """Return one row per merchant with the key metrics from each dashboard table."""
    tile_cols = ["company_name", *_TILES]
    merchants = first_per_key(overview, ["domain"], ["company_name"]).select(
        "domain", *tile_cols
    )
    top_categories = first_per_key(categories, ["domain"], [desc("count"), "category"])
    pain_point_counts = recent_complaints.groupBy("domain").agg(
        count("*").alias("pain_points_shown")
    )
    counts = review_counts(listed_reviews).select(
        "domain",
        col("total").alias("reviews_listed"),
        col("shown").alias("reviews_shown"),
    )
    return (
        merchants.join(
            top_categories.selectExpr("domain", "category AS top_category"),
            "domain",
            "left",
        )
        .join(pain_point_counts, "domain", "left")
        .join(counts, "domain", "left")
        .fillna(0, ["pain_points_shown", "reviews_listed", "reviews_shown"])
    )


def call_sheet(
    tables: Mapping[str, DataFrame], domain: str, review_filter: ReviewFilter
) -> DataFrame:
    """Union one merchant's rows from the five dashboard tables, tagged by ``section``.

    ``tile``, ``sentiment``, ``category`` and ``count`` rows hold a ``label`` and a ``value``.
    ``pain_point`` and ``review`` rows populate the review columns, and a pain point's ``value`` is
    its position. The filter applies only to the ``review`` rows and the ``shown`` count.
    """
    merchant_tables = {
        name: df.filter(col("domain") == domain) for name, df in tables.items()
    }
    tiles = merchant_tables["merchant_overview"].select("domain", *_TILES).distinct()
    counts = review_counts(merchant_tables["review_list"], review_filter)
    counts = tiles.select("domain").join(counts, "domain", "left").fillna(0)
    metrics = {
        "tile": tiles.unpivot("domain", None, "label", "value"),
        "sentiment": merchant_tables["sentiment_shares"],
        "category": merchant_tables["category_breakdown"].drop("ratio"),
        "count": counts.unpivot("domain", None, "label", "value"),
    }
    sections = {
        name: df.toDF("domain", "label", "value") for name, df in metrics.items()
    }
    sections["pain_point"] = merchant_tables["recent_pain_points"].withColumnRenamed(
        "position", "value"
    )
    sections["review"] = merchant_tables["review_list"].filter(
        review_filter.condition()
    )

    sheet = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (df.withColumn("section", lit(name)) for name, df in sections.items()),
    )
    section_order = array_position(lit(list(sections)), col("section"))
    position = when(col("section") == "pain_point", col("value"))
    ordered = sort_with_salt(
        sheet, [section_order, position, desc("date_published"), desc("value")]
    )
    return ordered.select("domain", "section", "label", "value", *_LIST_COLUMNS[1:])


def _merchant_filter(domain: str | None) -> Column:
    return has_domain() if domain is None else col("domain") == domain


def _share(count_col: str) -> Column:
    return percentage(col(count_col), col("total_reviews"))
