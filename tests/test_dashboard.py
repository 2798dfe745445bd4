"""Test what the SQL comparison does not cover: sort order, parameters and published tables."""

import pytest

from starsift.operators.dashboard import ReviewFilter
from starsift.plans.reporting import (
    look_up_reviews,
    publish_dashboard,
    serve_call_sheet,
)
from starsift.queries import dashboard, labels, leads, quality
from starsift.queries.common import create_warehouse_from_inputs
from tests.support import assert_same_rows, collect_rows

DOMAIN_WITH_QUOTE = "o'neil.example"


def newest_first(row: dict) -> float:
    return -row["date_published"].timestamp()


@pytest.mark.parametrize(
    "query, order",
    [
        (dashboard.merchant_overview, lambda row: -row["total_reviews"]),
        (dashboard.category_breakdown, lambda row: (row["domain"], -row["count"])),
        (dashboard.review_drilldown, lambda row: (row["domain"], newest_first(row))),
        (dashboard.merchant_review_lookup, newest_first),
        (labels.pending_enrichment, newest_first),
        (leads.stale_domains, lambda row: row["domain"]),
        (quality.domain_summary, lambda row: -row["total_reviews"]),
        (quality.rating_distribution, lambda row: (row["domain"], -row["star_rating"])),
        (quality.language_distribution, lambda row: -row["count"]),
        (
            quality.monthly_trend,
            lambda row: (row["domain"], -int(row["month"].replace("-", ""))),
        ),
    ],
)
def test_report_rows_are_sorted(spark, awkward_dir, query, order):
    sort_keys = [order(row) for row in collect_rows(query(spark, awkward_dir))]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.category_breakdown,
        dashboard.recent_pain_points,
        dashboard.review_drilldown,
    ],
)
@pytest.mark.parametrize("domain", [DOMAIN_WITH_QUOTE, ""])
def test_single_merchant_query_matches_filtered_full_result(
    spark, awkward_dir, query, domain
):
    expected = [
        row
        for row in collect_rows(query(spark, awkward_dir))
        if row["domain"] == domain
    ]
    assert expected
    assert_same_rows(query(spark, awkward_dir, domain), expected)


def test_lookup_reads_one_bucket_of_published_reviews(spark, awkward_dir):
    warehouse = create_warehouse_from_inputs(spark, awkward_dir, "leads", "reviews")
    publish_dashboard(warehouse)
    review_filter = ReviewFilter(sentiments=["negative"], min_rating=2)
    reviews_df = look_up_reviews(warehouse, DOMAIN_WITH_QUOTE, review_filter)
    assert_same_rows(
        reviews_df,
        dashboard.merchant_review_lookup(
            spark, awkward_dir, DOMAIN_WITH_QUOTE, review_filter
        ),
    )
    assert reviews_df.count() > 0 and len(reviews_df.inputFiles()) == 1
    assert (
        look_up_reviews(
            warehouse, DOMAIN_WITH_QUOTE, ReviewFilter(sentiments=[])
        ).count()
        == 0
    )


def test_call_sheet_reads_last_completed_refresh(spark, awkward_dir):
    warehouse = create_warehouse_from_inputs(spark, awkward_dir, "leads", "reviews")
    publish_dashboard(warehouse)
    call_sheet = collect_rows(serve_call_sheet(warehouse, DOMAIN_WITH_QUOTE))
    sections = list(dict.fromkeys(row["section"] for row in call_sheet))
    assert sections == [
        "tile",
        "sentiment",
        "category",
        "count",
        "pain_point",
        "review",
    ]
    assert serve_call_sheet(warehouse, "nobody' OR '1'='1").isEmpty()

    # Simulate a later refresh that is interrupted after writing its first table.
    category_table = warehouse.report("category_breakdown")
    category_table.replace(category_table.read().limit(0))
    assert_same_rows(serve_call_sheet(warehouse, DOMAIN_WITH_QUOTE), call_sheet)
