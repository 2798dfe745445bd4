"""Labelling progress metrics and label quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    translate,
    when,
    xxhash64,
)

from starsift.functions.reviews import (
    needs_labels,
    has_valid_rating,
    has_complete_key,
    is_negative,
)
from starsift.functions.text import empty_to_null, fold, has_content, or_default
from starsift.operators.joins import lookup, salted_lookup
from starsift.operators.ranking import top_n_per_key
from starsift.schemas import CATEGORIES, LABELS, REVIEW_KEY, SENTIMENTS

_STRATIFY_COLUMNS = ("sentiment", "category")
_SAMPLE_COLUMNS = (*_STRATIFY_COLUMNS, *REVIEW_KEY, "text", "pain_point")


def summarize_labelling_backlog(reviews: DataFrame) -> DataFrame:
    """Summarize labelled, pending and ineligible reviews per domain, including the null domain.

    Reviews with no reviewer name are sent to the model, but their labels can never be merged back.
    """
    pending = col("is_pending")
    is_labelled = col("sentiment").isNotNull()
    return (
        reviews.withColumn("is_pending", needs_labels())
        .groupBy("domain")
        .agg(
            count_if(is_labelled).alias("labelled"),
            count_if(pending).alias("pending"),
            count_if(~is_labelled & ~pending).alias("ineligible"),
            count_if(pending & (col("language") == "en")).alias("pending_english"),
            count_if(pending & empty_to_null("reviewer_name").isNull()).alias(
                "pending_nameless"
            ),
            F.sum(when(pending, length("text")).otherwise(0)).alias(
                "pending_characters"
            ),
            F.min(when(pending, col("scraped_at"))).alias("oldest_pending"),
        )
    )


def count_label_rule_violations(reviews: DataFrame) -> DataFrame:
    """Count the reviews and merchants whose labels violate each rule in the model's prompt."""
    sentiment = col("sentiment")
    category = col("category")
    has_other_label = coalesce(category, "pain_point", "insight").isNotNull()
    is_non_negative = sentiment.isin("positive", "neutral")
    rules = [
        ("unknown_sentiment", ~sentiment.isin(*SENTIMENTS), sentiment),
        ("unknown_category", ~category.isin(*CATEGORIES), category),
        ("missing_category", sentiment.isNotNull() & category.isNull(), sentiment),
        ("missing_sentiment", sentiment.isNull() & has_other_label, sentiment),
        ("missing_pain_point", is_negative() & ~has_content("pain_point"), sentiment),
        (
            "unexpected_pain_point",
            is_non_negative & col("pain_point").isNotNull(),
            sentiment,
        ),
    ]
    violations = [
        when(is_violated, struct(lit(rule).alias("rule"), value.alias("value")))
        for rule, is_violated, value in rules
    ]
    return (
        reviews.select("domain", inline(array(*violations)))
        .filter(col("rule").isNotNull())
        .groupBy("rule", "value")
        .agg(count("*").alias("reviews"), count_distinct("domain").alias("domains"))
    )


def mend_labels(reviews: DataFrame) -> DataFrame:
    """Normalize the labels of reviews that have a sentiment, recording the outcome in ``action``.

    A row is ``mended`` if case or whitespace was normalized, or blank or inapplicable text was
    removed. If its labels still violate a rule, they are all ``cleared`` so that the review is
    relabelled. All other rows are ``kept``.
    """
    sentiment, category = (
        translate(fold(name), " ", "_") for name in _STRATIFY_COLUMNS
    )
    pain_point = when(
        has_content("pain_point") & (sentiment == "negative"), col("pain_point")
    )
    values = (
        sentiment,
        category,
        pain_point,
        when(has_content("insight"), col("insight")),
    )
    cleaned_struct = struct(
        *[value.alias(name) for name, value in zip(LABELS.names, values)]
    )

    cleaned, action = col("_tidy"), col("action")
    is_valid = (
        cleaned.sentiment.isin(*SENTIMENTS)
        & cleaned.category.isin(*CATEGORIES)
        & ((cleaned.sentiment != "negative") | cleaned.pain_point.isNotNull())
    )
    action_expr = (
        when(
            col("sentiment").isNull() | (is_valid & (cleaned == struct(*LABELS.names))),
            "kept",
        )
        .when(is_valid, "mended")
        .otherwise("cleared")
    )
    labels = {
        name: when(action == "kept", col(name)).when(action == "mended", cleaned[name])
        for name in LABELS.names
    }
    validated = reviews.withColumn("_tidy", cleaned_struct).withColumn(
        "action", action_expr
    )
    return validated.withColumns(labels).drop("_tidy")


def compute_label_consistency(
    reviews: DataFrame, staged_labels: DataFrame
) -> DataFrame:
    """Compare stored labels with labels staged for the same reviews by another model call.

    Pairs are counted by multiplying the row counts on each side, avoiding a row-level join.
    """
    staged = staged_labels.filter(has_complete_key())
    labelled = reviews.filter(col("sentiment").isNotNull())

    def count_label_values(df: DataFrame, side: str) -> DataFrame:
        values = df.unpivot(
            list(REVIEW_KEY), list(_STRATIFY_COLUMNS), "field", f"{side}_value"
        )
        return values.groupBy(values.columns).agg(count("*").alias(side))

    staged_keys = staged.select(*REVIEW_KEY).distinct()
    pairs = (
        lookup(
            count_label_values(labelled, "stored"), staged_keys, REVIEW_KEY, "left_semi"
        )
        .join(count_label_values(staged, "staged"), [*REVIEW_KEY, "field"])
        .groupBy("field", "stored_value", "staged_value")
        .agg(F.sum(col("stored") * col("staged")).alias("pairs"))
    )
    stored_value_total = F.sum("pairs").over(
        Window.partitionBy("field", "stored_value")
    )
    return pairs.withColumn("share", col("pairs") / stored_value_total)


def rating_to_sentiment(rating: Column) -> Column:
    """Map a rating from 1 to 5 to its implied sentiment."""
    return (
        when(rating >= 4, "positive").when(rating <= 2, "negative").otherwise("neutral")
    )


def compute_sentiment_rating_agreement(reviews: DataFrame) -> DataFrame:
    """Count sentiments per language and rating, with the share that agrees with the rating."""
    sentiment = col("sentiment")
    matches_rating = sentiment == rating_to_sentiment(col("star_rating"))
    return (
        reviews.filter(has_valid_rating() & sentiment.isin(*SENTIMENTS))
        .groupBy(or_default("language", "unknown").alias("language"), "star_rating")
        .agg(
            *[count_if(sentiment == name).alias(name) for name in SENTIMENTS],
            (count_if(matches_rating) / count("*")).alias("agreement"),
        )
    )


def draw_stratified_sample(
    reviews: DataFrame, per_stratum: int, seed: int
) -> DataFrame:
    """Sample up to ``per_stratum`` distinct labelled reviews per sentiment and category.

    Reviews are ranked by a seeded hash of their values, so the sample is uniform, deterministic and
    unaffected by duplicates. Hashes are sampled first, so only the selected texts are shuffled.
    """
    candidates = reviews.dropna(subset=[*_STRATIFY_COLUMNS, "text"]).select(
        *_SAMPLE_COLUMNS
    )
    # xxhash64 skips nulls, so include a null flag for each column.
    null_flags = [isnull(name) for name in _SAMPLE_COLUMNS]
    hashed = candidates.withColumn(
        "lot", xxhash64(lit(seed), *_SAMPLE_COLUMNS, *null_flags)
    )

    join_key = [*_STRATIFY_COLUMNS, "lot"]
    top_keys = top_n_per_key(
        hashed.select(join_key).distinct(), _STRATIFY_COLUMNS, ["lot"], per_stratum
    )
    selected = salted_lookup(
        hashed, top_keys.select(join_key), join_key, "left_semi"
    ).distinct()
    # Hashes can collide, so apply the per-stratum limit again.
    sample = top_n_per_key(
        selected, _STRATIFY_COLUMNS, ["lot", *_SAMPLE_COLUMNS], per_stratum
    )
    return sample.select(*_SAMPLE_COLUMNS)
