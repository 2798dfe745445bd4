"""What each merchant's customers complain about."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    ln,
    try_divide,
)

from starsift.functions.evaluation import with_column_once
from starsift.functions.reviews import has_domain, is_negative, has_pain_point
from starsift.functions.text import distinct_words, fold_sentence
from starsift.operators.joins import lookup
from starsift.operators.ranking import top_n_per_key

_MIN_TERM_LENGTH = 3


def normalise_pain_points(reviews: DataFrame) -> DataFrame:
    """The negative reviews, with case, spacing and closing full stops of pain points evened out."""
    complaints = reviews.filter(has_pain_point())
    folded = with_column_once(complaints, "pain_point", fold_sentence("pain_point"))
    return folded.filter(col("pain_point").isNotNull())


def top_pain_points(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Each merchant's most frequent pain points."""
    mentions = (
        normalise_pain_points(reviews.filter(has_domain()))
        .groupBy("domain", "pain_point")
        .agg(
            count("*").alias("mentions"),
            F.max("date_published").alias("last_mentioned"),
        )
    )
    top = top_n_per_key(mentions, ["domain"], [desc("mentions"), "pain_point"], limit)
    return top.select("domain", "position", "pain_point", "mentions", "last_mentioned")


def rising_complaints(
    reviews: DataFrame, as_of: datetime, period: timedelta = timedelta(days=90)
) -> DataFrame:
    """The categories whose complaints take a larger share of a merchant's reviews than before."""
    date = col("date_published")
    is_recent = date >= as_of - period
    in_either_period = (date >= as_of - 2 * period) & (date < as_of)
    labelled = reviews.filter(
        has_domain() & col("sentiment").isNotNull() & in_either_period
    )

    merchant = Window.partitionBy("domain")
    counts = labelled.groupBy("domain", "category").agg(
        count_if(is_recent & is_negative()).alias("recent_complaints"),
        count_if(~is_recent & is_negative()).alias("prior_complaints"),
        F.sum(count_if(is_recent)).over(merchant).alias("recent_reviews"),
        F.sum(count_if(~is_recent)).over(merchant).alias("prior_reviews"),
    )
    # The shares are compared as exact fractions. A period without reviews makes both sides zero.
    recent_side = col("recent_complaints").cast("decimal(19,0)") * col("prior_reviews")
    prior_side = col("prior_complaints").cast("decimal(19,0)") * col("recent_reviews")
    recent_share = try_divide("recent_complaints", "recent_reviews")
    prior_share = try_divide("prior_complaints", "prior_reviews")
    rising = counts.filter(col("category").isNotNull() & (recent_side > prior_side))
    return rising.withColumn("share_change", recent_share - prior_share)


def complaint_terms(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """The words that set each merchant's one- and two-star reviews apart, by TF-IDF.

    A merchant is the document: a word scores high if many of its bad reviews use it and few
    other merchants' do.
    """
    bad = reviews.filter(
        has_domain() & col("text").isNotNull() & col("star_rating").isin(1, 2)
    )
    usage = (
        bad.select(
            "domain", explode(distinct_words("text", _MIN_TERM_LENGTH)).alias("term")
        )
        .groupBy("domain", "term")
        .agg(count("*").alias("reviews"))
    )
    # Counting through ``reviews`` keeps both uses of ``usage`` alike, so they share one shuffle
    # and the texts are split only once.
    spread = usage.groupBy("term").agg(count_if(col("reviews") > 0).alias("merchants"))
    all_merchants = bad.agg(count_distinct("domain")).scalar()
    score = F.round(col("reviews") * ln(all_merchants / col("merchants")), 6)
    scored = lookup(usage, spread, ["term"]).withColumn("score", score)
    top = top_n_per_key(scored, ["domain"], [desc("score"), "term"], limit)
    return top.select("domain", "position", "term", "reviews", "merchants", "score")
