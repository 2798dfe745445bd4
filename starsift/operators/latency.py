"""Incremental matching of review scrapes to subsequent labels, to measure labelling latency."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from starsift.functions.dates import whole_seconds_between
from starsift.functions.reviews import has_complete_key
from starsift.operators.joins import lookup
from starsift.schemas import REVIEW_KEY

_DAY = timedelta(days=1)


def label_events(reviews: DataFrame, staged_labels: DataFrame) -> DataFrame:
    """Union scrapes and labels into events with a review key and time. Only labels have an ID."""
    scrapes = reviews.select(*REVIEW_KEY, col("scraped_at").alias("at"))
    labels = staged_labels.select(
        *REVIEW_KEY, col("staged_at").alias("at"), "label_id", "sentiment"
    )
    return scrapes.unionByName(labels, allowMissingColumns=True).filter(
        has_complete_key()
    )


def get_candidate_match_times(events: DataFrame, max_latency: timedelta) -> DataFrame:
    """Return a timestamp for each day that could contain a match for these events."""
    days = math.ceil(max_latency / _DAY)
    direction = when(col("label_id").isNull(), 1).otherwise(-1)
    offsets = [direction * int((day * _DAY).total_seconds()) for day in range(days + 1)]
    timestamps = [timestamp_seconds(unix_seconds("at") + offset) for offset in offsets]
    return events.select(explode(array(*timestamps)).alias("at"))


def find_new_matches(
    existing: DataFrame, incoming: DataFrame, max_latency: timedelta
) -> DataFrame:
    """Return the matches added by the incoming events. Duplicate scrapes count once."""
    events = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    # A label can only match scrapes in its own time bucket or the previous one. Joining on the
    # bucket avoids pairing every label of a hot key with that key's entire scrape history.
    bucket = floor(unix_seconds("at") / math.ceil(max_latency.total_seconds()))
    is_label = col("label_id").isNotNull()
    join_key = [*REVIEW_KEY, "slot"]
    labels = events.filter(is_label).withColumn(
        "slot", explode(array(bucket, bucket - 1))
    )
    scrapes = (
        events.filter(~is_label)
        .groupBy(*REVIEW_KEY, bucket.alias("slot"), col("at").alias("scraped_at"))
        .agg(bool_and("is_new").alias("is_new_scrape"))
    )
    latency_micros = unix_micros("at") - unix_micros("scraped_at")
    is_within_limit = latency_micros.between(
        0, max_latency // timedelta(microseconds=1)
    )
    return (
        lookup(labels, scrapes, join_key)
        .filter(is_within_limit & (col("is_new") | col("is_new_scrape")))
        .select(
            "label_id",
            "scraped_at",
            *REVIEW_KEY,
            "sentiment",
            whole_seconds_between("scraped_at", "at").alias("latency_seconds"),
        )
    )
