"""Streaming queries that update reports incrementally. The constants are the report names."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators import dashboard, latency, quality, sessions, trends
from starsift.operators.joins import lookup
from starsift.session import configure_rocksdb_state_store
from starsift.sources.layout import DEFAULT_BUCKETS, DEFAULT_GRAIN, Layout, by_merchant
from starsift.sources.table import TransactionId
from starsift.sources.warehouse import Warehouse
from starsift.streaming.sinks import combine, for_each_batch

LIVE_OVERVIEW = "live_overview"
DAILY_AUDIT = "daily_audit"
NEGATIVE_ALERTS = "negative_alerts"
LIVE_PAIN_POINTS = "live_pain_points"
CRAWL_SESSIONS = "crawl_sessions"
LABEL_LATENCY = "label_latency"


def keep_overview(
    reviews: DataFrame,
    leads: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain the merchant overview. The state store holds a few counters per merchant."""
    configure_rocksdb_state_store(warehouse.spark)
    totals_df = dashboard.merchant_totals(reviews)
    table = warehouse.report(LIVE_OVERVIEW)
    table.create(
        dashboard.build_overview(totals_df, leads).schema, by_merchant(buckets)
    )

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        matched_leads_df = lookup(
            leads, batch_df.select("domain"), ["domain"], "left_semi"
        )
        table.append(dashboard.build_overview(batch_df, matched_leads_df), txn_id)

    return for_each_batch(
        totals_df, warehouse, LIVE_OVERVIEW, [table], write_batch, "update"
    )


def monitor_quality(reviews: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count data quality issues by collection day. The state store holds a few counters per day."""
    audit_df = quality.daily_audit(reviews)
    table = warehouse.report(DAILY_AUDIT).create(audit_df.schema, Layout(key=("day",)))
    return for_each_batch(
        audit_df, warehouse, DAILY_AUDIT, [table], table.append, "update"
    )


def alert_on_negative_weeks(
    reviews: DataFrame,
    warehouse: Warehouse,
    min_negative: int = 5,
    grain: str = DEFAULT_GRAIN,
) -> DataStreamWriter:
    """Upsert an alert per merchant and 7-day window with ``min_negative`` or more negative reviews.

    Sliding windows start at every UTC midnight and never expire, since reviews can arrive
    arbitrarily late. Counts only increase, so an alert is updated but never retracted.
    """
    configure_rocksdb_state_store(warehouse.spark)
    alerts_df = trends.aggregate_rolling_weeks(reviews).filter(
        col("negative_reviews") >= min_negative
    )
    layout = Layout(
        "window_start", grain, cluster=("domain",), key=("domain", "window_start")
    )
    table = warehouse.report(NEGATIVE_ALERTS).create(alerts_df.schema, layout)
    return for_each_batch(
        alerts_df, warehouse, NEGATIVE_ALERTS, [table], table.append, "update"
    )


def keep_pain_points(
    reviews: DataFrame, warehouse: Warehouse, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Maintain the ten latest complaints per merchant. The report table is the only state."""
    complaints_df = dashboard.pain_points(reviews)
    table = warehouse.report(LIVE_PAIN_POINTS)
    table.create(
        dashboard.newest(complaints_df).schema, by_merchant(buckets, "position")
    )

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        combine(table, batch_df, dashboard.newest, txn_id)

    return for_each_batch(
        complaints_df, warehouse, LIVE_PAIN_POINTS, [table], write_batch
    )


def follow_crawl(
    raw_pages: DataFrame,
    warehouse: Warehouse,
    max_gap: timedelta = timedelta(minutes=5),
    buckets: int = DEFAULT_BUCKETS,
) -> DataStreamWriter:
    """Maintain each merchant's crawl sessions, including sessions that are still open.

    The built-in session window emits a session only after a watermark closes it. Merging each
    batch into the stored sessions exposes them immediately and lets a late fetch bridge two.
    """
    fetches_df = sessions.fetches_to_sessions(raw_pages)
    table = warehouse.report(CRAWL_SESSIONS)
    table.create(fetches_df.schema, by_merchant(buckets, "started_at"))

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        combine(
            table, batch_df, lambda df: sessions.merge_sessions(df, max_gap), txn_id
        )

    return for_each_batch(fetches_df, warehouse, CRAWL_SESSIONS, [table], write_batch)


def measure_label_latency(
    reviews: DataFrame,
    staged_labels: DataFrame,
    warehouse: Warehouse,
    within: timedelta = timedelta(hours=24),
    grain: str = "day",
) -> DataStreamWriter:
    """Record each label staged within the ``within`` interval of its review being scraped.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its
    state. Events are stored in a time-partitioned table instead, and each batch reads only
    the partitions that could contain a match.
    """
    events_df = latency.label_events(reviews, staged_labels)
    history = warehouse.table("label_events").create(
        events_df.schema, Layout("at", grain=grain)
    )
    table = warehouse.report(LABEL_LATENCY)
    table.create(latency.find_new_matches(events_df, events_df, within).schema)

    def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        history_df = history.read(
            history.scope_of(latency.get_candidate_match_times(batch_df, within))
        )
        matches_df = latency.find_new_matches(history_df, batch_df, within)
        # Commit matches first so that none are lost if the job fails between the two commits.
        table.append(matches_df, txn_id)
        history.append(batch_df, txn_id)

    return for_each_batch(
        events_df, warehouse, LABEL_LATENCY, [table, history], write_batch
    )
