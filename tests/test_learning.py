"""Tests for the ML models: holdout performance, label leakage, and edge-case inputs."""

from collections import Counter, defaultdict
from itertools import product
from random import Random
from statistics import mode

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starsift.functions.text import WHITE_SPACE
from starsift.learning import labellers
from starsift.learning.classifier import MAX_LABELS
from starsift.learning.drafting import draft_pain_points
from starsift.learning.segments import segment_merchants
from starsift.learning.topics import discover_topics
from starsift.queries import learning as queries
from starsift.queries.common import HOLDOUT_FROM
from starsift.queries.ingest import ingest_language_tagging, review_normalize
from starsift.schemas import CATEGORIES, REVIEWS, SENTIMENTS
from starsift.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    make_df,
    read_rows,
    review,
    collect_rows,
    values,
)


@pytest.fixture
def reviews(spark, sample_dir):
    return read_input(spark, sample_dir, "reviews")


def with_text(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_rows(data_dir, "reviews")
        if (row["text"] or "").strip(WHITE_SPACE)
    ]


@pytest.mark.parametrize(
    "job, name, vocabulary, least_accuracy",
    [
        (labellers.predict_sentiments, "sentiment", SENTIMENTS, 0.85),
        (labellers.predict_categories, "category", CATEGORIES, 0.5),
    ],
)
def test_label_accuracy(warehouse, reviews, job, name, vocabulary, least_accuracy):
    rows = collect_rows(job(warehouse, reviews, HOLDOUT_FROM))
    holdout = [row for row in rows if row["held_out"] and row[name] in vocabulary]
    accuracy = np.mean([row[f"predicted_{name}"] == row[name] for row in holdout])
    assert accuracy >= least_accuracy
    overall_df = warehouse.report(f"{name}_quality").read().filter("label IS NULL")
    assert values(overall_df, "held_out_rows", "accuracy") == [
        (len(holdout), pytest.approx(accuracy))
    ]


def test_language_accuracy(warehouse, reviews):
    rows = collect_rows(labellers.detect_languages(warehouse, reviews, HOLDOUT_FROM))
    holdout = [
        r for r in rows if r["held_out"] and r["language"] and r["detected_language"]
    ]
    assert (
        np.mean([row["language"] == row["detected_language"] for row in holdout])
        >= 0.95
    )


def test_rating_mean_absolute_error(warehouse, reviews):
    rows = collect_rows(labellers.estimate_ratings(warehouse, reviews, HOLDOUT_FROM))
    rated = [row for row in rows if not row["needs_rating"]]
    train_median = np.median(
        [row["star_rating"] for row in rated if not row["held_out"]]
    )
    actual, predicted = np.array(
        [
            (row["star_rating"], row["estimated_rating"])
            for row in rated
            if row["held_out"]
        ]
    ).T
    mae = np.abs(actual - predicted).mean()
    assert mae <= 0.5 * np.abs(actual - train_median).mean()
    reported_mae = values(
        warehouse.report("rating_quality").read(), "mean_absolute_error"
    )
    assert reported_mae == [pytest.approx(mae)]


def test_holdout_labels_do_not_leak_into_training(spark, warehouse, awkward_dir):
    is_holdout = col("scraped_at") >= HOLDOUT_FROM
    relabelled_df = read_input(spark, awkward_dir, "reviews").withColumn(
        "category", when(is_holdout, "pricing").otherwise(col("category"))
    )
    expected_df = queries.category_classifier(spark, awkward_dir)
    actual_df = labellers.predict_categories(
        warehouse, relabelled_df.repartition(3), HOLDOUT_FROM
    )
    assert_same_rows(actual_df.drop("category"), expected_df.drop("category"))


def test_sentiment_classifier_handles_edge_cases(spark, awkward_dir):
    rows = collect_rows(queries.sentiment_classifier(spark, awkward_dir))
    assert len(rows) == len(with_text(awkward_dir))
    assert all(
        r["predicted_sentiment"] in SENTIMENTS and 0 <= r["confidence"] <= 1
        for r in rows
    )


def test_rating_imputation_handles_edge_cases(spark, awkward_dir):
    rows = collect_rows(queries.rating_imputation(spark, awkward_dir))
    assert len(rows) == len(with_text(awkward_dir))
    assert all(1 <= row["estimated_rating"] <= 5 for row in rows)
    assert all(
        row["needs_rating"] == (row["star_rating"] not in range(1, 6)) for row in rows
    )


def test_language_detection_requires_min_length_and_letters(spark, awkward_dir):
    predictions = values(
        queries.language_detect(spark, awkward_dir), "text", "detected_language"
    )
    assert len(predictions) == len(read_rows(awkward_dir, "reviews"))
    assert len(set(predictions)) == len(dict(predictions))
    for text, language in set(predictions):
        assert bool(language) == (len(text or "") > 20 and any(map(str.isalpha, text)))


def test_ingest_prefers_saved_language_model(spark, warehouse):
    finnish_df = make_df(
        spark, REVIEWS, [review(text="Toimitus oli erittäin nopea", language="fi")]
    )
    assert values(labellers.with_language(warehouse, finnish_df), "language") == ["und"]
    labellers.detect_languages(warehouse, finnish_df, HOLDOUT_FROM)
    assert values(labellers.with_language(warehouse, finnish_df), "language") == ["fi"]


def test_language_prediction_is_overridden_for_unseen_script(spark, warehouse):
    english_review = review(text="The delivery was very fast", language="en")
    warehouse.reviews().create(REVIEWS).append(
        make_df(spark, REVIEWS, [english_review])
    )
    labellers.ensure_language_model(warehouse)
    texts = ["Fantastic service overall", "Отличная IT компания, всем советую"]
    tagged_df = labellers.with_language(
        warehouse, make_df(spark, REVIEWS, [{"text": t} for t in texts])
    )
    assert values(tagged_df, "language") == ["en", "ru"]


def test_ingest_language_tags_match_holdout_labels(spark, sample_dir):
    tagged = values(
        ingest_language_tagging(spark, sample_dir), "held_out_language", "language"
    )
    assert len(tagged) == review_normalize(spark, sample_dir).count()
    assert (
        np.mean([expected == detected for expected, detected in tagged if expected])
        >= 0.95
    )


def test_too_many_language_labels_raises_error(spark, warehouse):
    rows = [review(text="x" * 21, language=str(i)) for i in range(MAX_LABELS + 1)]
    with pytest.raises(ValueError, match="labels"):
        labellers.detect_languages(
            warehouse, make_df(spark, REVIEWS, rows), HOLDOUT_FROM
        )


def test_predictions_fall_back_to_defaults_without_training_data(spark, warehouse):
    unlabelled_df = make_df(spark, REVIEWS, [review(star_rating=None)])
    categories_df = labellers.predict_categories(warehouse, unlabelled_df, HOLDOUT_FROM)
    assert values(categories_df, "predicted_category", "confidence") == [("other", 0.0)]
    ratings_df = labellers.estimate_ratings(warehouse, unlabelled_df, HOLDOUT_FROM)
    assert values(ratings_df, "estimated_rating") == [3.0]


def test_segments_are_compact_and_centroids_are_reported(
    warehouse, reviews, sample_dir
):
    counts = defaultdict(lambda: np.zeros(len(CATEGORIES)))
    for row in read_rows(sample_dir, "reviews"):
        counts[row["domain"]] += [
            row["category"] == category for category in CATEGORIES
        ]
    counts = {d: c for d, c in counts.items() if d is not None and c.sum() >= 10}

    rows = collect_rows(segment_merchants(warehouse, reviews))
    review_counts = {
        domain: by_category.sum() for domain, by_category in counts.items()
    }
    assert {row["domain"]: row["reviews"] for row in rows} == review_counts
    profiles = np.array([counts[row["domain"]] / row["reviews"] for row in rows])
    segment_ids, assignments = np.unique(
        [row["segment"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [profiles[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]

    assert list(segment_ids) == [1, 2, 3, 4, 5, 6]
    assert [row["distance"] for row in rows] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    report_df = warehouse.report("segment_profiles").read().orderBy("segment")
    assert np.array(values(report_df, *CATEGORIES)) == pytest.approx(centroids)
    assert values(report_df, "merchants") == list(np.bincount(assignments))


def test_single_merchant_forms_one_segment(spark, warehouse):
    segments_df = segment_merchants(
        warehouse, make_df(spark, REVIEWS, [review(category="billing")] * 10)
    )
    assert values(segments_df, "segment", "distance") == [(1, 0.0)]


def test_discovers_synthetic_topics(spark):
    rng = Random(4)
    subjects = {
        "other": ["gift card", "courier"],
        "Billing": ["invoice"],
        "pricing": ["discount"],
    }
    rows = [
        review(
            domain=f"{i}.example",
            language="en",
            category=category,
            text=f"The {rng.choice(subjects[category])} was {rng.choice(['good', 'bad'])}",
        )
        for category in subjects
        for i in range(200)
    ]
    topics_df = discover_topics(make_df(spark, REVIEWS, rows))
    assert sorted(values(topics_df, "terms")) == ["card, gift", "courier"]
    assert sum(values(topics_df, "reviews")) == 200


def test_topic_discovery_groups_rare_nonadjacent_terms_and_ignores_duplicates(spark):
    def make_reviews(
        text: str, num_merchants: int, category="other", language="en"
    ) -> list[dict]:
        overrides = {"text": text, "category": category, "language": language}
        return [
            review(domain=f"{category}{i}", **overrides) for i in range(num_merchants)
        ]

    rows = make_reviews("It was not good", 15_000) + make_reviews(
        "It was not good", 15_000, "billing"
    )
    rows += make_reviews("Customs was not good, it was tariff, not border", 30)
    rows += make_reviews("Zeppelin", 3) * 30
    # English texts mislabelled as French make English stop words look distinctive in French.
    rows += make_reviews("Très bien", 500, "pricing", "fr") + make_reviews(
        "Not so", 30, "misc", "fr"
    )
    topics_df = discover_topics(make_df(spark, REVIEWS, rows))
    assert values(topics_df, "terms", "reviews") == [("border, customs, tariff", 30)]


def test_drafting_can_select_rarest_of_many_sentences(spark, warehouse):
    terms = ["".join(letters) for letters in product("abcdefg", repeat=3)]
    insights = {term: f"Repair the {term} soon." for term in terms} | {
        "配送": "配送を早くしてください。"
    }
    rows = [
        review(
            domain=f"{i}", text=f"About {term}", sentiment="neutral", insight=insight
        )
        for term, insight in insights.items()
        for i in range(2 if term in ("ggg", "配送") else 3)
    ]
    rows += [review(text=term) for term in ("ggg", "配送")]
    drafts_df = draft_pain_points(
        warehouse, make_df(spark, REVIEWS, rows), HOLDOUT_FROM
    )
    assert dict(values(drafts_df, "text", "insight")) == {
        t: insights[t] for t in ("ggg", "配送")
    }


def test_drafts_come_from_similar_reviews_across_multiple_merchants(spark, warehouse):
    # Synthetic labels. The last pain point names one merchant's product and must not be reused.
    late = ("negative", "The parcel came late.", "Ship orders much sooner.")
    charge = ("negative", "The card was charged twice.", "Check for double charges.")
    praise = ("positive", None, "Keep up the quality.")
    merchant_specific = ("negative", "The Zorp kettle came late.", None)
    examples = {
        "my parcel was late": late,
        "charged me twice": charge,
        "lovely goods": praise,
    }
    label_columns = ("sentiment", "pain_point", "insight")
    rows = [review(text=f"Well, {text}!") for text in examples]
    rows += [
        review(text="my parcel was late", **dict(zip(label_columns, merchant_specific)))
    ] * 20
    rows += [
        review(domain=f"{i}.example", text=text, **dict(zip(label_columns, labels)))
        for text, labels in examples.items()
        for i in range(5)
    ]
    drafts_df = draft_pain_points(
        warehouse, make_df(spark, REVIEWS, rows), HOLDOUT_FROM
    )
    expected = {(f"Well, {text}!", *labels) for text, labels in examples.items()}
    assert set(values(drafts_df, "text", *label_columns)) == expected


def test_drafts_beat_most_frequent_sentence_baseline_on_holdout(warehouse, reviews):
    draft_pain_points(warehouse, reviews, HOLDOUT_FROM)
    metrics = collect_rows(warehouse.report("drafting_quality").read())[0]

    insights = values(reviews.filter("insight IS NOT NULL"), "insight", "scraped_at")
    most_frequent = mode(
        text for text, scraped_at in insights if scraped_at < HOLDOUT_FROM
    )
    holdout = [
        text.lower() for text, scraped_at in insights if scraped_at >= HOLDOUT_FROM
    ]
    baseline = np.mean([most_frequent.lower().rstrip(".") in text for text in holdout])
    assert metrics["insight"] > 1.5 * baseline and metrics["sentiment"] >= 0.85


def test_drafting_handles_edge_cases(spark, awkward_dir):
    drafts = collect_rows(queries.pain_point_drafting(spark, awkward_dir))
    assert len(drafts) == sum(
        row["sentiment"] is None for row in with_text(awkward_dir)
    )
    for draft in drafts:
        assert draft["sentiment"] in SENTIMENTS and draft["insight"]
        assert bool(draft["pain_point"]) == (draft["sentiment"] == "negative")


def test_random_categories_yield_no_topics(spark, awkward_dir):
    assert queries.topic_discovery(spark, awkward_dir).isEmpty()


def test_merchant_segmentation_handles_edge_cases(spark, awkward_dir):
    rows = read_rows(awkward_dir, "reviews")
    review_counts = Counter(
        row["domain"] for row in rows if row["category"] in CATEGORIES
    )
    expected = {
        domain: n
        for domain, n in review_counts.items()
        if domain is not None and n >= 10
    }
    segments_df = queries.merchant_segments(spark, awkward_dir).filter(
        "segment BETWEEN 1 AND 6"
    )
    assert dict(values(segments_df, "domain", "reviews")) == expected
