"""Adjust merchant ratings for reviewer bias and small sample sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from starsift.functions.reviews import has_domain, has_valid_rating
from starsift.functions.text import empty_to_null
from starsift.operators.joins import lookup
from starsift.sources.scratch import IterationCheckpoint, materialize


def adjusted_ratings(
    reviews: DataFrame, iterations: int = 10, shrinkage: int = 5
) -> DataFrame:
    """Fit ``rating = global mean + merchant offset + reviewer offset`` by alternating updates.

    Each offset is regularised towards zero as if it had ``shrinkage`` more reviews at the mean.
    Anonymous reviews have no reviewer offset. The input is scanned once and aggregated by merchant
    and reviewer name, and the iterations run on those totals.
    """
    totals = materialize(
        reviews.filter(has_domain() & has_valid_rating())
        .groupBy("domain", empty_to_null("reviewer_name").alias("name"))
        .agg(count("*").alias("reviews"), F.sum("star_rating").alias("stars"))
    )
    global_mean = totals.agg(F.sum("stars") / F.sum("reviews")).first()[0] or 0.0

    def fit_offset(other_offset: Column) -> Column:
        residual = col("stars") - col("reviews") * (global_mean + other_offset)
        return (F.sum(residual) / (F.sum("reviews") + shrinkage)).alias("offset")

    named_totals = totals.filter(col("name").isNotNull())
    checkpoint = IterationCheckpoint()
    merchant_offsets = checkpoint.store(
        totals.groupBy("domain").agg(fit_offset(lit(0.0)))
    )
    for _ in range(iterations - 1):
        reviewer_offsets = (
            lookup(named_totals, merchant_offsets, ["domain"])
            .groupBy("name")
            .agg(fit_offset(col("offset")))
        )
        with_offsets = lookup(totals, reviewer_offsets, ["name"], "left")
        merchant_offsets = checkpoint.store(
            with_offsets.groupBy("domain").agg(fit_offset(zeroifnull("offset")))
        )

    raw_ratings = totals.groupBy("domain").agg(
        F.sum("reviews").alias("reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("raw_rating"),
    )
    adjusted_rating = (global_mean + col("offset")).alias("adjusted_rating")
    return raw_ratings.join(merchant_offsets, "domain").select(
        *raw_ratings.columns, adjusted_rating
    )
