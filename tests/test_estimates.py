"""Check sketches, sampling and nearest-neighbour search against exact results and error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starsift.operators import sketches
from starsift.operators.label_checks import draw_stratified_sample
from starsift.operators.lookalikes import find_lookalike_merchants
from starsift.queries import insights, labels
from starsift.queries.common import AS_OF
from starsift.queries.insights_sql import NORMALIZED_PAIN_POINTS
from starsift.schemas import CATEGORIES, REVIEWS
from starsift.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    read_rows,
    review,
    collect_rows,
    run_sql,
    values,
)


def generate_reviews(spark, count: int, **expressions: str):
    """Generate reviews, overriding default columns with SQL expressions over a sequential ``id``."""
    defaults = {f.name: lit(review()[f.name]).cast(f.dataType) for f in REVIEWS}
    overrides = {name: F.expr(expr) for name, expr in expressions.items()}
    return (
        spark.range(count, numPartitions=7).withColumns(defaults | overrides).drop("id")
    )


def test_reviewer_reach(spark, data_dir):
    reviewers = defaultdict(list)
    for row in read_rows(data_dir, "reviews"):
        date = row["date_published"]
        if row["domain"] is not None and row["reviewer_name"] and date:
            if at("2015-01-01") <= date <= AS_OF:
                reviewers[row["domain"], date.year * 12 + date.month].append(
                    row["reviewer_name"]
                )

    actual = collect_rows(insights.approx_reviewer_reach(spark, data_dir))
    assert len(actual) == len(reviewers)
    for row in actual:
        month = int(row["month"][:4]) * 12 + int(row["month"][5:])
        assert row["reviews"] == len(reviewers[row["domain"], month])
        for column, months in ("reviewers_month", 1), ("reviewers_12m", 12):
            expected = {
                name
                for lag in range(months)
                for name in reviewers[row["domain"], month - lag]
            }
            assert row[column] == pytest.approx(len(expected), rel=0.05, abs=1)


def test_reviewer_sketch_size_is_bounded_for_large_merchant(spark):
    reviews = generate_reviews(spark, 200_000, reviewer_name="string(id % 150000)")
    sketches_df = sketches.build_monthly_reviewer_sketches(reviews, AS_OF)
    assert len(values(sketches_df, "names")[0]) < 17_000
    reach = values(sketches.estimate_reviewer_reach(sketches_df), "reviewers_12m")
    assert reach == [pytest.approx(150_000, rel=0.03)]


def assert_quantiles(actual: list[dict], reviews: list[dict]) -> None:
    lags = defaultdict(list)
    for row in reviews:
        published = row["date_published"]
        scraped = row["scraped_at"]
        if (
            row["domain"] is not None
            and published
            and at("2010-01-01") <= published <= scraped
        ):
            for group in row["domain"], None:
                lags[group].append((scraped - published) // timedelta(seconds=1))

    assert len(actual) == len(lags)
    for row in actual:
        group = np.sort(lags[row["domain"]])
        assert (row["reviews"], row["max_lag"]) == (len(group), group[-1])
        assert row["p50_lag"] <= row["p90_lag"] <= row["p99_lag"]
        for percentile in 50, 90, 99:
            ranks = np.flatnonzero(group == row[f"p{percentile}_lag"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * len(group)).min()
                <= 0.01 * len(group) + 1
            )


def test_scrape_lag(spark, data_dir):
    actual = collect_rows(insights.approx_scrape_lag(spark, data_dir))
    assert_quantiles(actual, read_rows(data_dir, "reviews"))


def test_scrape_lag_merges_sketches_across_partitions(spark):
    published_expr = "timestamp_seconds(1600000000 + pmod(hash(id), 9000000))"
    reviews = generate_reviews(
        spark, 30_000, date_published=published_expr
    ).repartition(40)
    reviews = reviews.select("domain", "date_published", "scraped_at")
    assert_quantiles(
        collect_rows(sketches.estimate_scrape_lag(reviews)), collect_rows(reviews)
    )


def assert_frequent_items(actual: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    heavy_hitters = {
        text for text, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row["pain_point"] for row in actual}
    for row in actual:
        assert row["total_mentions"] == total
        assert exact_counts[row["pain_point"]] >= 0.004 * total
        assert abs(row["mentions"] - exact_counts[row["pain_point"]]) <= 0.001 * total


def test_frequent_pain_points(spark, data_dir):
    exact_counts = Counter(
        run_sql(data_dir, NORMALIZED_PAIN_POINTS)["pain_point"].to_pylist()
    )
    assert_frequent_items(
        collect_rows(insights.approx_frequent_pain_points(spark, data_dir)),
        exact_counts,
    )


def test_frequent_pain_points_with_long_tail_distribution(spark):
    expr = "CASE WHEN id % 200 = 0 THEN 'just' WHEN id % 260 = 1 THEN 'not' ELSE string(id) END"
    reviews = generate_reviews(spark, 200_000, sentiment="'negative'", pain_point=expr)
    exact_counts = Counter(values(reviews, "pain_point"))
    assert_frequent_items(
        collect_rows(sketches.find_frequent_pain_points(reviews)), exact_counts
    )


def test_audit_sample_is_balanced_and_deterministic(spark, data_dir):
    sample = labels.label_audit_sample(spark, data_dir)
    reviews = read_input(spark, data_dir, "reviews")
    eligible = reviews.dropna(subset=["sentiment", "category", "text"])
    candidates = set(values(eligible, *sample.columns))
    sampled = values(sample, *sample.columns)

    assert len(set(sampled)) == len(sampled) and set(sampled) <= candidates
    stratum_sizes = Counter(row[:2] for row in candidates)
    assert Counter(row[:2] for row in sampled) == {
        key: min(20, n) for key, n in stratum_sizes.items()
    }
    assert_same_rows(
        draw_stratified_sample(reviews.union(reviews).repartition(5), 20, 42), sample
    )
    assert set(values(draw_stratified_sample(reviews, 20, 43), *sample.columns)) != set(
        sampled
    )


def test_duplicates_do_not_bias_sampling(spark):
    text_expr = "CASE WHEN id % 10 = 0 THEN 'rare' ELSE 'copied' END"
    strata = {"sentiment": "'neutral'", "category": "string(id div 10)"}
    reviews = generate_reviews(spark, 10_000, text=text_expr, **strata)
    sample_counts = Counter(
        values(draw_stratified_sample(reviews, per_stratum=1, seed=1), "text")
    )
    assert sample_counts["rare"] == pytest.approx(500, abs=60)


def compute_similarity_gaps(actual: list[dict], complaints: list[dict]) -> np.ndarray:
    """Validate neighbours and return their cosine similarity gap to the exact result at each rank."""
    counts = defaultdict(lambda: np.zeros(len(CATEGORIES)))
    for row in complaints:
        if row["domain"] is not None and row["sentiment"] == "negative":
            counts[row["domain"]] += [row["category"] == name for name in CATEGORIES]
    vectors = {d: c / np.linalg.norm(c) for d, c in counts.items() if c.sum() >= 5}
    matrix = np.array(list(vectors.values()))
    top_scores = {
        domain: np.sort(matrix @ vector)[::-1][:6] for domain, vector in vectors.items()
    }

    assert (
        len({(row["domain"], row["neighbour"]) for row in actual})
        == len(actual)
        == 5 * len(vectors)
    )
    for row in actual:
        assert row["domain"] != row["neighbour"]
        assert (
            abs(row["similarity"] - vectors[row["domain"]] @ vectors[row["neighbour"]])
            < 1e-12
        )
    return np.array(
        [
            top_scores[row["domain"]][row["position"]] - row["similarity"]
            for row in actual
        ]
    )


def test_lookalikes_are_exact_for_small_input(spark, data_dir):
    actual = collect_rows(insights.lookalike_merchants(spark, data_dir))
    assert (
        np.abs(compute_similarity_gaps(actual, read_rows(data_dir, "reviews"))).max()
        < 1e-12
    )


def test_lookalikes_are_within_tolerance_for_large_input(spark):
    rng = np.random.default_rng(3)
    complaints = []
    for merchant_id in range(6000):
        weights = rng.dirichlet(np.full(len(CATEGORIES), 0.7))
        # A third of the merchants have identical category vectors.
        categories = (
            rng.choice(CATEGORIES, 12, p=weights)
            if merchant_id % 3
            else ["billing"] * 5
        )
        complaints += [
            {
                "domain": f"{merchant_id}.example",
                "sentiment": "negative",
                "category": str(category),
            }
            for category in categories
        ]
    actual = collect_rows(
        find_lookalike_merchants(make_df(spark, REVIEWS, complaints), stretch_size=256)
    )
    assert (compute_similarity_gaps(actual, complaints) <= 0.02).mean() >= 0.95
