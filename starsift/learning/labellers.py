"""Train language, sentiment, category and star rating models on the stored reviews.

Each job trains on the reviews scraped before ``holdout_from``, saves the model, scores with the
saved copy, and publishes metrics for the held-out reviews as the ``<model>_quality`` report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    length,
    lit,
    sha2,
    when,
    zeroifnull,
)

from starsift.functions.language import (
    SHORT_TEXT_LENGTH,
    is_language_detectable,
    guess_language,
)
from starsift.functions.reviews import MAX_RATING, MIN_RATING, has_valid_rating
from starsift.functions.text import empty_to_null, has_content
from starsift.learning.classifier import TextClassifier, distinct_labels
from starsift.learning.features import (
    content_tokens,
    language_tokens,
    rated_content_tokens,
)
from starsift.operators.joins import salted_lookup
from starsift.schemas import CATEGORIES, REVIEW_KEY, SENTIMENTS
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse


def detect_languages(
    warehouse: Warehouse, reviews: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Return every review with its ``detected_language``, null if the text is too short."""
    df = _with_held_out(reviews, holdout_from)
    label = _stored_language()
    classifier = _train_and_reload(warehouse, "language", df, language_tokens(), label)
    detected = _with_detected_language(classifier, df, "detected_language")
    _publish_accuracy(warehouse, "language", detected, label, col("detected_language"))
    return detected.select(
        *REVIEW_KEY, "text", "language", "held_out", "detected_language"
    )


def train_language_model(warehouse: Warehouse, reviews: DataFrame) -> None:
    """Train on all given reviews that have a language label, and save the model for ingest runs."""
    _train(reviews, language_tokens(), _stored_language()).save(warehouse, "language")


def ensure_language_model(warehouse: Warehouse) -> None:
    """Train the language model on the stored reviews, unless a trained model already exists."""
    saved = TextClassifier.load(warehouse, "language")
    if not (saved and saved.model):
        train_language_model(warehouse, warehouse.reviews().read())


def with_language(warehouse: Warehouse, reviews: DataFrame) -> DataFrame:
    """Set ``language`` using the warehouse's saved model, or a heuristic if there is none."""
    classifier = TextClassifier.load(warehouse, "language") or TextClassifier((), None)
    detected = _with_detected_language(classifier, reviews, "language")
    return detected.withColumn("language", guess_language(col("text"), col("language")))


def tag_and_evaluate(
    warehouse: Warehouse, records: DataFrame, reviews: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Train on pre-holdout reviews, and tag crawled records with the saved model as ingest does.

    ``held_out_language`` is the alphabetically first language among held-out reviews with the same
    text. The ``tagging_quality`` report compares it with the tag, counting each text once.
    """
    df = _with_held_out(reviews, holdout_from)
    train_language_model(warehouse, df.filter("NOT held_out"))
    held_out_labels = (
        df.filter(col("held_out") & _stored_language().isNotNull())
        .groupBy(sha2("text", 256).alias("digest"))
        .agg(F.min("language").alias("held_out_language"))
    )
    tagged = with_language(warehouse, records).withColumn("digest", sha2("text", 256))
    joined = salted_lookup(materialize(tagged), held_out_labels, ["digest"], "left")
    language_cols = col("held_out_language"), col("language")
    texts = (
        joined.select("digest", *language_cols)
        .distinct()
        .withColumn("held_out", lit(True))
    )
    _publish_accuracy(warehouse, "tagging", texts, *language_cols)
    return joined.select(*records.columns, *language_cols)


def predict_sentiments(
    warehouse: Warehouse, reviews: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Return a ``predicted_sentiment`` for each review with text, from its content and rating."""
    df = _with_held_out(reviews.filter(has_content("text")), holdout_from)
    return _predict(
        warehouse, df, "sentiment", SENTIMENTS, rated_content_tokens(), "neutral"
    )


def predict_categories(
    warehouse: Warehouse, reviews: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Return a ``predicted_category`` for each review with text, from its content."""
    df = _with_held_out(reviews.filter(has_content("text")), holdout_from)
    return _predict(warehouse, df, "category", CATEGORIES, content_tokens(), "other")


def estimate_ratings(
    warehouse: Warehouse, reviews: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Estimate the expected star rating of each review with text, from its content.

    ``needs_rating`` flags reviews whose stored rating is missing or out of range.
    """
    df = _with_held_out(reviews.filter(has_content("text")), holdout_from)
    label = when(has_valid_rating(), col("star_rating").cast("string"))
    classifier = _train_and_reload(warehouse, "rating", df, content_tokens(), label)

    midpoint = (MIN_RATING + MAX_RATING) / 2
    offsets = (
        col("chances")[i] * (int(s) - midpoint) for i, s in enumerate(classifier.labels)
    )
    expected = least(
        greatest(sum(offsets, lit(midpoint)), lit(MIN_RATING)), lit(MAX_RATING)
    )
    estimated = classifier.score(df, content_tokens()).select(
        *REVIEW_KEY,
        "star_rating",
        (~has_valid_rating().eqNullSafe(True)).alias("needs_rating"),
        "held_out",
        expected.alias("estimated_rating"),
    )
    quality = estimated.filter(col("held_out") & has_valid_rating()).agg(
        count("*").alias("held_out_rows"),
        avg(F.abs(col("estimated_rating") - col("star_rating"))).alias(
            "mean_absolute_error"
        ),
    )
    warehouse.report("rating_quality").overwrite(quality)
    return estimated


def _predict(
    warehouse: Warehouse,
    df: DataFrame,
    name: str,
    valid_labels: Sequence[str],
    tokens: Column,
    default_label: str,
) -> DataFrame:
    label = when(col(name).isin(*valid_labels), col(name))
    classifier = _train_and_reload(warehouse, name, df, tokens, label)
    prediction = coalesce(classifier.likeliest(col("chances")), lit(default_label))
    scored = classifier.score(df, tokens).select(
        *REVIEW_KEY,
        name,
        "held_out",
        prediction.alias(f"predicted_{name}"),
        zeroifnull(array_max("chances")).alias("confidence"),
    )
    _publish_accuracy(warehouse, name, scored, label, col(f"predicted_{name}"))
    return scored


def _stored_language() -> Column:
    return when(length("text") > SHORT_TEXT_LENGTH, empty_to_null("language"))


def _with_held_out(reviews: DataFrame, holdout_from: datetime) -> DataFrame:
    return reviews.withColumn("held_out", col("scraped_at") >= holdout_from)


def _train(df: DataFrame, tokens: Column, label: Column) -> TextClassifier:
    return TextClassifier.train(df, tokens, label, distinct_labels(df, label))


def _train_and_reload(
    warehouse: Warehouse, name: str, df: DataFrame, tokens: Column, label: Column
) -> TextClassifier:
    _train(df.filter(~col("held_out")), tokens, label).save(warehouse, name)
    return TextClassifier.load(warehouse, name)


def _with_detected_language(
    classifier: TextClassifier, df: DataFrame, output_col: str
) -> DataFrame:
    language = when(
        is_language_detectable(col("text")), classifier.likeliest(col("chances"))
    )
    return (
        classifier.score(df, language_tokens())
        .withColumn(output_col, language)
        .drop("chances")
    )


def _publish_accuracy(
    warehouse: Warehouse,
    name: str,
    scored: DataFrame,
    label: Column,
    prediction: Column,
) -> None:
    """Publish held-out accuracy per label, with overall accuracy under a null label."""
    results = scored.filter(col("held_out") & label.isNotNull()).select(
        label.alias("label"), label.eqNullSafe(prediction).alias("is_right")
    )
    quality = results.rollup("label").agg(
        count("*").alias("held_out_rows"),
        (count_if("is_right") / count("*")).alias("accuracy"),
    )
    warehouse.report(f"{name}_quality").overwrite(quality)
