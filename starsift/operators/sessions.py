"""Sessionization of crawl activity per merchant."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, floor, lit, unix_millis, when

from starsift.operators.pages import NOT_FOUND

_HTTP_OK = 200


def fetches_to_sessions(raw_pages: DataFrame) -> DataFrame:
    """Convert each fetch to a single-fetch session. A fetch with no response counts as failed."""
    status = col("status")
    return raw_pages.select(
        "domain",
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
        lit(1).cast("long").alias("fetches"),
        col("page").alias("highest_page"),
        when(status.isin(_HTTP_OK, NOT_FOUND), 0)
        .otherwise(1)
        .cast("long")
        .alias("failed_fetches"),
        status.eqNullSafe(NOT_FOUND).alias("reached_end"),
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each merchant's sessions that overlap or are at most ``max_gap`` apart.

    Sessions that start in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated. The window then holds one row per bucket, regardless of the number of fetches.
    """
    time_bucket = floor(
        unix_millis("started_at") / (max_gap / timedelta(milliseconds=1))
    )
    pre_aggregated = sessions.groupBy("domain", time_bucket).agg(
        *_build_session_aggregates()
    )

    domain_window = Window.partitionBy("domain").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        domain_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = pre_aggregated.withColumn(
        "after_gap", col("started_at") > max_previous_end + lit(max_gap)
    )
    with_session_id = with_gap_flag.withColumn(
        "session", count_if("after_gap").over(domain_window)
    )
    return (
        with_session_id.groupBy("domain", "session")
        .agg(*_build_session_aggregates())
        .drop("session")
    )


def _build_session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("fetches").alias("fetches"),
        F.max("highest_page").alias("highest_page"),
        F.sum("failed_fetches").alias("failed_fetches"),
        bool_or("reached_end").alias("reached_end"),
    ]
