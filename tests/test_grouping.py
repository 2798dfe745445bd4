"""Stress-test account resolution and theme clustering with long chains, hubs and large blocks."""

from random import Random

from starsift.operators import themes as theme_search
from starsift.operators.accounts import resolve_accounts
from starsift.operators.themes import cluster_pain_points
from starsift.queries.insights_sql import PAIN_POINT_THEMES
from starsift.schemas import LEADS, REVIEWS
from starsift.sources.inputs import read_input
from tests.support import assert_matches_sql, make_df, review, values, write_inputs


def test_account_resolution_handles_long_chains_and_large_hubs(spark):
    domain_ids = Random(1).sample(range(100), 100)
    chain = [
        {"domain": f"chain{domain_id:03}", "company_name": f"Link {position + offset}"}
        for position, domain_id in enumerate(domain_ids)
        for offset in (0, 1)
    ]
    hub = [
        {"domain": f"hub{domain_id:04}", "company_name": " The  HUB"}
        for domain_id in range(2000)
    ]
    unnamed = [
        {"domain": domain, "company_name": " "}
        for domain in ("a", "b", "https://WWW.b/")
    ]
    reviews = make_df(
        spark, REVIEWS, [review(domain="chain050"), review(domain="chain099")]
    )

    accounts = resolve_accounts(make_df(spark, LEADS, chain + hub + unnamed), reviews)
    assert set(values(accounts, "account", "account_domains", "account_reviews")) == {
        ("chain000", 100, 2),
        ("hub0000", 2000, 0),
        ("a", 1, 0),
        ("b", 2, 0),
    }


def test_themes_match_all_pairs_comparison(spark, tmp_path):
    rng = Random(2)
    letters = "abcdefghijklmnopqrstuvwxyz"
    weights = [1 / rank**0.7 for rank in range(1, len(letters) + 1)]
    complaints = [
        review(
            domain=rng.choice(["one", "one", "two"]),
            sentiment="negative",
            pain_point=" ".join(rng.choices(letters, weights, k=rng.randint(1, 11))),
        )
        for _ in range(600)
    ]
    data_dir = write_inputs(tmp_path, reviews=complaints)
    themes = cluster_pain_points(
        read_input(spark, data_dir, "reviews"), tails_per_task=7
    )
    assert_matches_sql(themes, data_dir, PAIN_POINT_THEMES)
    assert 50 < len(set(values(themes, "domain", "theme"))) < 400


def test_skewed_merchant_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = Random(3)
    original_spanning_forest = theme_search._spanning_forest
    comparison_counts = []

    def count_comparisons(tiles, threshold):
        comparison_counts.append(tiles.count() * 500)
        return original_spanning_forest(tiles, threshold)

    monkeypatch.setattr(theme_search, "_spanning_forest", count_comparisons)
    token_sets = {
        tuple(sorted(rng.sample("abcdefghijklmnopqrstuvwx", 8))) for _ in range(16_000)
    }
    rows = [
        review(sentiment="negative", pain_point=" ".join(tokens))
        for tokens in token_sets
    ]
    actual = cluster_pain_points(make_df(spark, REVIEWS, rows), tails_per_task=500)
    assert len(set(values(actual, "theme"))) == 1
    # Each token set has four suffixes, each compared with few candidates outside its own chunk.
    assert sum(comparison_counts) < 1.5 * len(token_sets) * 4 * 500
