"""Approximations of expensive aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    year,
    zeroifnull,
)

from starsift.functions.dates import month_label, period_start, whole_seconds_between
from starsift.functions.reviews import (
    EARLIEST_PLAUSIBLE_DATE,
    has_domain,
    in_trend_period,
)
from starsift.operators.complaints import normalise_pain_points

# 2**14 HyperLogLog buckets give a standard error of 0.8% in at most 16 KiB (less for small sets).
_HLL_LOG_BUCKETS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 250
_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
# With this many counters, the frequent-items sketch's error is below 0.05% of the row count.
_MAX_TRACKED_ITEMS = 6000
# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 512


def build_monthly_reviewer_sketches(reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Count named reviews and build an HLL sketch of reviewer names per merchant and month."""
    return (
        reviews.filter(in_trend_period(as_of) & (col("reviewer_name") != ""))
        .groupBy("domain", period_start("date_published", "month").alias("month_start"))
        .agg(
            count("*").alias("reviews"),
            hll_sketch_agg("reviewer_name", _HLL_LOG_BUCKETS).alias("names"),
        )
    )


def estimate_reviewer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewer names per merchant, monthly and over a rolling 12-month window."""
    month_number = year("month_start") * 12 + month("month_start")
    rolling_year = (
        Window.partitionBy("domain").orderBy(month_number).rangeBetween(-11, 0)
    )
    return sketches.select(
        "domain",
        month_label("month_start").alias("month"),
        "reviews",
        hll_sketch_estimate("names").alias("reviewers_month"),
        hll_sketch_estimate(hll_union_agg("names").over(rolling_year)).alias(
            "reviewers_12m"
        ),
    )


def estimate_scrape_lag(reviews: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag, in seconds, between publication and scraping.

    Returns one row per merchant, plus an overall row with a null domain.
    """
    is_plausible = col("date_published").between(
        EARLIEST_PLAUSIBLE_DATE, col("scraped_at")
    )
    lags = reviews.filter(has_domain() & is_plausible).select(
        "domain", whole_seconds_between("date_published", "scraped_at").alias("lag")
    )

    def aggregate_lags(group_col: Column, probabilities: list[float]) -> DataFrame:
        return lags.groupBy(group_col).agg(
            count("*").alias("reviews"),
            F.max("lag").alias("max_lag"),
            percentile_approx("lag", probabilities, _QUANTILE_ACCURACY).alias("at"),
        )

    per_merchant = aggregate_lags(col("domain"), list(_QUANTILES.values()))
    per_merchant = per_merchant.withColumns(
        {name: col("at")[i] for i, name in enumerate(_QUANTILES)}
    )

    # For the overall row, approximate each merge group by evenly spaced quantiles weighted by its
    # row count. This bounds the window size regardless of the number of tasks.
    probability_grid = [
        (step + 0.5) / _QUANTILE_ACCURACY for step in range(_QUANTILE_ACCURACY)
    ]
    group_summaries = aggregate_lags(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"), probability_grid
    )
    quantile_points = group_summaries.select(
        "reviews", "max_lag", posexplode("at").alias("step", "lag")
    )
    cumulative_window = Window.orderBy("lag")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("reviews").over(cumulative_window) / F.sum("reviews").over(
        full_window
    )
    overall = quantile_points.withColumn("reached", cumulative_share).agg(
        zeroifnull(F.sum(when(col("step") == 0, col("reviews")))).alias("reviews"),
        F.max("max_lag").alias("max_lag"),
        *[
            F.min(when(col("reached") >= probability, col("lag"))).alias(name)
            for name, probability in _QUANTILES.items()
        ],
    )
    return per_merchant.drop("at").unionByName(overall, allowMissingColumns=True)


def find_frequent_pain_points(
    reviews: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find pain points that account for at least ``min_share`` of all mentions, in one scan.

    Only sketches are shuffled, not the long tail of rare values. To avoid false negatives, pain
    points within the sketch's error bound of ``min_share`` are also returned.
    """
    threshold = min_share - 3 / _MAX_TRACKED_ITEMS
    if threshold * _MAX_TRACKED_ITEMS <= 1:
        raise ValueError(
            f"A share of {min_share} is too small for the sketch to resolve"
        )
    partial_sketches = (
        normalise_pain_points(reviews)
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            _call_approx_top_k(
                "accumulate", col("pain_point"), _MAX_TRACKED_ITEMS
            ).alias("sketch"),
            count("*").alias("mentions"),
        )
    )
    # Group by a dummy key so that empty input yields no rows; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(col("mentions") > 0).agg(
        _call_approx_top_k("combine", col("sketch"), _MAX_TRACKED_ITEMS).alias(
            "sketch"
        ),
        F.sum("mentions").alias("total_mentions"),
    )
    most_frequent = _call_approx_top_k(
        "estimate", col("sketch"), math.ceil(1 / threshold)
    )
    estimates = merged_sketch.select(
        inline(most_frequent).alias("pain_point", "mentions"), "total_mentions"
    )
    return estimates.filter(col("mentions") >= threshold * col("total_mentions"))


def _call_approx_top_k(operation: str, column: Column, size: int) -> Column:
    return call_function(f"approx_top_k_{operation}", column, lit(size))
