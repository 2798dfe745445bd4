"""Publish the dashboard tables and incrementally maintained reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField

from starsift.operators import dashboard, pages, sketches, validation
from starsift.operators.merges import find_new_reviews
from starsift.schemas import LONG, UNLABELLED_REVIEWS
from starsift.sources.layout import DEFAULT_BUCKETS, Layout, by_merchant
from starsift.sources.scratch import materialized
from starsift.sources.table import TransactionId, Table
from starsift.sources.warehouse import Warehouse

_MERCHANT_MONTH = ["domain", "month_start"]


def publish_dashboard(
    warehouse: Warehouse, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write the five dashboard tables and return each merchant's headline metrics from them.

    Each input is read from a single snapshot, so the tables are consistent despite concurrent writes.
    """
    reviews = warehouse.reviews().read()
    leads = warehouse.leads().read()
    with materialized(warehouse.spark, dashboard.merchant_totals(reviews)) as totals:
        tables = warehouse.publish(
            {
                "merchant_overview": dashboard.ranked_overview(totals, leads),
                "sentiment_shares": dashboard.sentiment_shares(totals),
                "category_breakdown": dashboard.category_breakdown(reviews),
                "recent_pain_points": dashboard.recent_pain_points(reviews),
                "review_list": dashboard.review_list(reviews),
            },
            layouts={"review_list": by_merchant(num_buckets, "date_published")},
        )
    warehouse.release("dashboard", tables)
    return dashboard.headline_metrics(
        tables["merchant_overview"].read(),
        tables["category_breakdown"].read(),
        tables["recent_pain_points"].read(),
        tables["review_list"].read(),
    )


def look_up_reviews(
    warehouse: Warehouse,
    domain: str,
    chosen: dashboard.ReviewFilter = dashboard.ReviewFilter(),
) -> DataFrame:
    """Return a merchant's reviews from the published list, reading only that merchant's bucket."""
    bucket_reviews = _read_domain_bucket(
        warehouse.edition("dashboard")["review_list"], domain
    )
    return dashboard.merchant_reviews(bucket_reviews, domain, chosen)


def serve_call_sheet(
    warehouse: Warehouse,
    domain: str,
    chosen: dashboard.ReviewFilter = dashboard.ReviewFilter(),
) -> DataFrame:
    """Return a merchant's full call sheet, with every section from the last completed refresh."""
    tables = {
        name: _read_domain_bucket(table, domain)
        for name, table in warehouse.edition("dashboard").items()
    }
    return dashboard.call_sheet(tables, domain, chosen)


def publish_monthly_totals(warehouse: Warehouse, as_of: datetime) -> None:
    """Write the monthly report as additive totals that can be updated incrementally."""
    totals = validation.monthly_totals(warehouse.reviews().read(), as_of)
    layout = Layout(
        "month_start", grain="month", cluster=("domain",), key=_MERCHANT_MONTH
    )
    warehouse.report("monthly_totals").overwrite(totals, layout)


def merge_and_update_trend(
    warehouse: Warehouse, staged: DataFrame, as_of: datetime, update_id: str
) -> DataFrame:
    """Insert new staged reviews and add them to the monthly totals. Idempotent per ``update_id``.

    Existing reviews aren't re-aggregated, and only merchant-months with new reviews are written.
    Returns the monthly report with ``added_reviews`` from its latest update.
    """
    run = warehouse.run("trend_update", update_id)
    txn_id = TransactionId(run.name)
    reviews = warehouse.reviews()
    report = warehouse.report("monthly_totals")
    if not report.has_applied(txn_id):
        # Checkpoint the new rows first: once inserted, they are indistinguishable from existing rows.
        new_reviews = run.keep(
            "new_reviews",
            lambda: find_new_reviews(
                reviews.read(reviews.scope_of(staged)), staged, ["stage_id"]
            ),
        )
        reviews.append(new_reviews.select(UNLABELLED_REVIEWS.names), txn_id)
        new_totals = validation.monthly_totals(new_reviews, as_of)
        report.merge_small_writes()
        affected_totals = report.read(report.scope_of(new_totals)).join(
            new_totals, _MERCHANT_MONTH, "left_semi"
        )
        report.append(
            validation.add_monthly_totals(affected_totals, new_totals), txn_id
        )
    totals = report.read_with_note(StructField("added_reviews", LONG), 0)
    return validation.build_trend_report(totals, "added_reviews")


def publish_reviewer_reach(
    warehouse: Warehouse, reviews: DataFrame, as_of: datetime
) -> DataFrame:
    """Write reviewer name sketches per merchant and month, and estimate reach from them alone."""
    monthly_sketches = sketches.build_monthly_reviewer_sketches(reviews, as_of)
    return sketches.estimate_reviewer_reach(
        warehouse.report("name_sketches").overwrite(monthly_sketches).read()
    )


def quarantine_rejected_records(
    warehouse: Warehouse, raw_pages: DataFrame
) -> DataFrame:
    """Quarantine records that fail validation, to help detect upstream changes at the review site."""
    rejected = pages.rejected_records(pages.parse_pages(raw_pages))
    return warehouse.report("rejected_records").overwrite(rejected).read()


def _read_domain_bucket(table: Table, domain: str) -> DataFrame:
    return table.read(
        table.scope_of(table.spark.range(1).select(lit(domain).alias("domain")))
    )
