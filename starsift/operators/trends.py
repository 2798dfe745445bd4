"""How a merchant's reviews develop from day to day.

Reviews are reduced to daily totals first. A window therefore holds at most one row per calendar
day, however large the merchant.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starsift.functions.dates import day_number, utc_midnight
from starsift.functions.reviews import (
    has_domain,
    has_valid_rating,
    in_trend_period,
    has_publication_date,
    is_negative,
)
from starsift.operators.joins import salted_lookup

_TRAILING_DAYS = 90
_DAYS_PER_WEEK = 7


def compute_trailing_rating(reviews: DataFrame, as_of: datetime) -> DataFrame:
    """On each day with reviews, a merchant's rating over 90 days and over the 90 before those."""
    daily = (
        reviews.filter(in_trend_period(as_of) & has_valid_rating())
        .groupBy("domain", day_number("date_published").alias("day_number"))
        .agg(F.count("*").alias("reviews"), F.sum("star_rating").alias("stars"))
    )
    by_day = Window.partitionBy("domain").orderBy("day_number")
    current = by_day.rangeBetween(1 - _TRAILING_DAYS, 0)
    prior = by_day.rangeBetween(1 - 2 * _TRAILING_DAYS, -_TRAILING_DAYS)
    return daily.select(
        "domain",
        date_from_unix_date("day_number").alias("day"),
        F.sum("reviews").over(current).alias("reviews_90d"),
        (F.sum("stars").over(current) / F.sum("reviews").over(current)).alias(
            "rating_90d"
        ),
        zeroifnull(F.sum("reviews").over(prior)).alias("reviews_prior"),
        (F.sum("stars").over(prior) / F.sum("reviews").over(prior)).alias(
            "rating_prior"
        ),
    )


def aggregate_rolling_weeks(reviews: DataFrame) -> DataFrame:
    """A merchant's reviews in each span of seven UTC days that has any. Works on streams too.

    A sliding window would keep seven groups for every review. Here a group holds the counters
    of all seven spans that start in one calendar week, so a review touches at most two.
    """
    conditions = {
        "reviews": lit(True),
        "negative_reviews": is_negative(),
        "unanswered": is_negative() & ~col("company_replied"),
    }
    day, week = col("day"), col("week")
    weeks = sequence(
        floor((day - _DAYS_PER_WEEK + 1) / _DAYS_PER_WEEK), floor(day / _DAYS_PER_WEEK)
    )
    counters, spans = [], []
    for offset in range(_DAYS_PER_WEEK):
        first_day = (week * _DAYS_PER_WEEK + offset).cast("int")
        in_span = day.between(first_day, first_day + _DAYS_PER_WEEK - 1)
        counters += [
            count_if(in_span & c).alias(f"{n}_{offset}") for n, c in conditions.items()
        ]
        counts = [col(f"{name}_{offset}").alias(name) for name in conditions]
        spans.append(struct(date_from_unix_date(first_day).alias("first_day"), *counts))

    return (
        reviews.filter(has_domain() & has_publication_date())
        .withColumn("day", day_number("date_published"))
        .withColumn("week", explode(weeks))
        .groupBy("domain", "week")
        .agg(*counters)
        .select("domain", inline(array(*spans)))
        .filter(col("reviews") > 0)
        .select(
            "domain",
            utc_midnight("first_day").alias("window_start"),
            utc_midnight(date_add("first_day", _DAYS_PER_WEEK)).alias("window_end"),
            *conditions,
        )
    )


def review_bursts(
    reviews: DataFrame,
    as_of: datetime,
    min_reviews: int = 5,
    factor: int = 5,
    baseline_days: int = 28,
) -> DataFrame:
    """Runs of consecutive days on which a merchant got unusually many reviews.

    A day is unusual with at least ``min_reviews`` reviews and at least ``factor`` times the
    merchant's daily mean over the ``baseline_days`` before it.
    """
    dated = reviews.filter(in_trend_period(as_of)).withColumn(
        "day", day_number("date_published")
    )
    daily = dated.groupBy("domain", "day").count()

    by_day = Window.partitionBy("domain").orderBy("day")
    count = col("count")
    baseline = zeroifnull(F.sum(count).over(by_day.rangeBetween(-baseline_days, -1)))
    is_unusual = (count >= min_reviews) & (count * baseline_days >= factor * baseline)
    unusual = daily.withColumn("is_unusual", is_unusual).filter("is_unusual")
    # Along consecutive days, the day and its row number rise together.
    run = (col("day") - row_number().over(by_day)).alias("run")
    runs = unusual.select("domain", "day", run)

    run_categories = (
        salted_lookup(dated, runs, ["domain", "day"])
        .groupBy("domain", "run", "category")
        .agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.count("*").alias("reviews"),
            count_if(is_negative()).alias("negative"),
        )
    )
    standing = when(col("category").isNotNull(), struct(-col("reviews"), "category"))
    bursts = run_categories.groupBy("domain", "run").agg(
        date_from_unix_date(F.min("first")).alias("first_day"),
        date_from_unix_date(F.max("last")).alias("last_day"),
        F.sum("reviews").alias("reviews"),
        F.sum("negative").alias("negative_reviews"),
        F.min(standing).category.alias("top_category"),
    )
    return bursts.drop("run")
