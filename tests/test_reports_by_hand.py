"""Boundary tests for reports, using small inputs and hand-computed expected results."""

import json
import math
from datetime import timedelta

from pytest import approx

from starsift.operators import accounts, complaints, crawls, sales, trends
from starsift.operators.fair_ratings import adjusted_ratings
from starsift.queries.common import AS_OF
from starsift.schemas import LEADS, RAW_PAGES, REVIEWS
from tests.support import make_df, review, values

COMPLAINT = {"sentiment": "negative", "category": "customer_support"}


def make_review_days_ago(days: int, microseconds: int = 0, **overrides) -> dict:
    return review(
        date_published=AS_OF - timedelta(days, microseconds=microseconds), **overrides
    )


def day(days_ago: int):
    return (AS_OF - timedelta(days_ago)).date()


def leads(spark, *rows):
    records = (
        dict(zip(("domain", "industry", "country"), row), company_name="Firm")
        for row in rows
    )
    return make_df(spark, LEADS, records)


def make_raw_pages_df(spark, *fetches):
    """Build raw pages from (domain, page number, HTTP status or reviewer names) tuples."""

    def make_page(fetch_id: int, domain: str, page_number: int, content) -> dict:
        names = [] if isinstance(content, int) else content
        dates = {"publishedDate": "2023-07-01T00:00:00Z"}
        reviews = [
            {"rating": 3, "dates": dates, "consumer": {"displayName": n}} for n in names
        ]
        payload = json.dumps({"props": {"pageProps": {"reviews": reviews}}})
        html = f'<script id="__NEXT_DATA__">{payload}</script>' if names else "Sorry"
        status = 200 if names else content
        return dict(
            zip(RAW_PAGES.names, (fetch_id, domain, page_number, AS_OF, status, html))
        )

    return make_df(
        spark, RAW_PAGES, [make_page(i, *fetch) for i, fetch in enumerate(fetches)]
    )


def test_rising_complaints_period_boundaries_have_microsecond_precision(spark):
    rows = [
        make_review_days_ago(0, **COMPLAINT),
        make_review_days_ago(90, **COMPLAINT),
        make_review_days_ago(180, 1, **COMPLAINT),
        make_review_days_ago(5),
    ]
    rows += [
        make_review_days_ago(90, 1, **COMPLAINT),
        make_review_days_ago(180, sentiment="neutral"),
    ]
    # Billing's share of labelled reviews does not increase between periods, so it is excluded.
    rows += [
        make_review_days_ago(days, sentiment="negative", category="billing")
        for days in (1, 100, 101)
    ]
    rising_df = complaints.rising_complaints(make_df(spark, REVIEWS, rows), AS_OF)
    columns = ("category", "recent_reviews", "prior_reviews", "share_change")
    assert values(rising_df, *columns) == [("customer_support", 2, 4, 1 / 2 - 1 / 4)]


def test_complaint_terms_are_counted_once_per_low_rated_review(spark):
    samples = [
        ("a", 1, "Late, LATE box"),
        ("a", 2, "so late"),
        ("a", 3, "late"),
        ("b", 1, "box"),
    ]
    rows = [
        review(domain=domain, star_rating=stars, text=text)
        for domain, stars, text in samples
    ]
    terms_df = complaints.complaint_terms(make_df(spark, REVIEWS, rows))
    assert sorted(values(terms_df, "domain", "position", "term", "score")) == [
        ("a", 1, "late", round(2 * math.log(2), 6)),
        ("a", 2, "box", 0),
        ("b", 1, "box", 0),
    ]


def test_leads_rank_by_unanswered_complaints_and_ties_share_priority(spark):
    rows = [
        make_review_days_ago(365, domain=domain, **COMPLAINT)
        for domain in ("a", "b", "no lead")
    ]
    rows += [make_review_days_ago(1, domain="c", company_replied=True, **COMPLAINT)] * 3
    rows += [
        make_review_days_ago(365, 1, domain="d", **COMPLAINT),
        make_review_days_ago(0, domain="d", **COMPLAINT),
    ]
    ranked_df = sales.rank_support_leads(
        leads(spark, *"aabcd"), make_df(spark, REVIEWS, rows), AS_OF
    )
    actual = sorted(values(ranked_df, "domain", "complaints", "unanswered", "priority"))
    assert actual == [("a", 1, 1, 1), ("b", 1, 1, 1), ("c", 3, 0, 3)]


def test_industry_median_averages_middle_ratings_for_even_merchant_count(spark):
    ratings = [("a", 5), ("b", 5), ("c", 1), ("c", 3), ("d", 1), ("d", 9), ("e", 4)]
    reviews_df = make_df(
        spark, REVIEWS, [review(domain=d, star_rating=r) for d, r in ratings]
    )
    leads_df = leads(spark, *[(domain, "Toys") for domain in "abcd"], ("e", ""))
    benchmark_df = sales.compute_industry_benchmark(leads_df, reviews_df)
    actual = values(benchmark_df, "domain", "industry_rating", "rating_rank")
    assert sorted(actual) == [
        ("a", 3.5, 1),
        ("b", 3.5, 1),
        ("c", 3.5, 3),
        ("d", 3.5, 4),
    ]


def test_rollup_weights_by_review_count_and_separates_unknown_from_subtotals(spark):
    leads_df = leads(
        spark, *[("a", "Toys", "FR")] * 2, ("b", "", "FR"), ("c", None, "FR")
    )
    ratings = [("a", 5), ("b", 1), ("b", 3), ("b", 0)]
    reviews_df = make_df(
        spark, REVIEWS, [review(domain=d, star_rating=r) for d, r in ratings]
    )
    columns = ("industry", "country", "merchants", "reviews", "avg_rating")
    assert set(
        values(sales.compute_segment_rollup(leads_df, reviews_df), *columns)
    ) == {
        (industry, country, *metrics)
        for industry, *metrics in [
            ("Toys", 1, 1, 5),
            ("unknown", 2, 3, 2),
            (None, 3, 4, 3),
        ]
        for country in ("FR", None)
    }


def test_trailing_rating_uses_current_and_prior_90_day_windows(spark):
    ratings = {0: 5, 89: 4, 90: 3, 179: 1, 180: 5}
    reviews_df = make_df(
        spark,
        REVIEWS,
        [make_review_days_ago(days, star_rating=r) for days, r in ratings.items()],
    )
    actual = values(
        trends.compute_trailing_rating(reviews_df, AS_OF),
        "day",
        "rating_90d",
        "rating_prior",
    )
    assert (max(actual), min(actual)) == ((day(0), 4.5, 2), (day(180), 5, None))


def test_burst_requires_five_reviews_and_five_times_baseline(spark):
    # With a baseline of 28 reviews in 28 days, five reviews meet the threshold; with 29 they don't.
    counts = [
        ("a", 38, 28),
        ("a", 10, 5),
        ("a", 9, 5),
        ("a", 8, 4),
        ("b", 38, 29),
        ("b", 10, 5),
    ]
    rows = [
        make_review_days_ago(days, domain=domain)
        for domain, days, count in counts
        for _ in range(count)
    ]
    bursts_df = trends.review_bursts(make_df(spark, REVIEWS, rows), AS_OF)
    assert sorted(values(bursts_df, "domain", "first_day", "last_day", "reviews")) == [
        ("a", day(38), day(38), 28),
        ("a", day(10), day(9), 10),
        ("b", day(38), day(38), 29),
    ]


def test_adjusted_ratings_correct_for_reviewer_bias(spark):
    rows = [
        review(domain="a", star_rating=5),
        review(domain="b", star_rating=1, reviewer_name=""),
    ]
    adjusted_df = adjusted_ratings(
        make_df(spark, REVIEWS, rows), iterations=2, shrinkage=1
    )
    # The global mean is 3. Bias updates: a = 2 / 2, reviewer = (2 - 1) / 2, then a = (2 - 0.5) / 2.
    assert dict(values(adjusted_df, "domain", "adjusted_rating")) == approx(
        {"a": 3.75, "b": 2}
    )


def test_delisted_reviews_require_complete_crawl(spark):
    pages_df = make_raw_pages_df(
        spark, ("a", 1, ["Ann"]), ("a", 2, 404), ("b", 1, ["Ann"]), ("b", 2, 403)
    )
    rows = [
        review(domain=d, reviewer_name=n)
        for d in "ab"
        for n in ("Ann", "Bo", "Bo", None)
    ]
    delisted_df = crawls.delisted_reviews(pages_df, make_df(spark, REVIEWS, rows))
    actual = values(delisted_df, "domain", "reviewer_name", "copies")
    assert set(actual) == {("a", "Bo", 2), ("a", None, 1)}


def test_crawl_gaps_report_page_to_fetch_and_blocked_counts(spark):
    blocked = [("a", 1, ["Ann"]), ("a", 2, 403), ("a", 3, ["Bo", "Cy"]), ("a", 4, 404)]
    pages_df = make_raw_pages_df(
        spark, *blocked, ("b", 2, ["Ann"]), ("c", 1, ["Ann"]), ("c", 2, 404)
    )
    assert sorted(crawls.crawl_gaps(pages_df).collect()) == [
        ("a", 2, "no_script", 1, 2),
        ("b", 1, "missing", 1, 1),
    ]


def test_orphan_domain_matches_lead_by_normalized_host(spark):
    domains = [
        "a.example",
        "HTTPS://www.a.example/",
        "new.example",
        "new.example",
        "",
        None,
    ]
    reviews_df = make_df(spark, REVIEWS, [review(domain=domain) for domain in domains])
    orphans_df = accounts.find_orphan_domains(
        leads(spark, ["a.example"], ["/"]), reviews_df
    )
    assert set(values(orphans_df, "domain", "reviews", "lead_domain")) == {
        ("HTTPS://www.a.example/", 1, "a.example"),
        ("new.example", 2, None),
        ("", 1, None),
    }
