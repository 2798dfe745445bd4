"""Merging reviews and labels into stored reviews, and deduplicating them.

The incoming side is always deduplicated by key first, so merges never multiply rows.

As in SQL, a null reviewer name matches nothing, so such reviews are always inserted and never get
labels. With ``nulls_match``, they count as one review if their merchant and publication time match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from starsift.functions.reviews import (
    has_domain,
    has_complete_key,
    has_publication_date,
)
from starsift.operators.joins import fits_broadcast, join_on, salted_lookup
from starsift.operators.ranking import Order, first_per_key
from starsift.schemas import LABELS, REVIEW_KEY, REVIEWS, UNLABELLED_REVIEWS

# Labels are derived from these columns, so changing any of them invalidates the labels.
_LABEL_INPUT_COLUMNS = ("title", "text", "star_rating")


def find_new_reviews(
    stored: DataFrame, staged: DataFrame, order: Order, nulls_match: bool = False
) -> DataFrame:
    """Return the rows an insert-only merge would add: the first staged row per unmatched key."""
    has_key = _has_merge_key(nulls_match)
    candidates = staged.filter(has_key)
    # If the staged keys can be broadcast, Spark pushes the semi join below the distinct, so the
    # full stored table isn't shuffled. Otherwise the semi join would not save a shuffle, so the
    # deduplicated stored keys go directly to the anti join.
    stored_keys = stored.select(*REVIEW_KEY).distinct()
    staged_keys = candidates.select(*REVIEW_KEY).distinct()
    if fits_broadcast(staged_keys):
        stored_keys = join_on(
            stored_keys, staged_keys, REVIEW_KEY, "left_semi", nulls_match
        )
    deduplicated = first_per_key(candidates, REVIEW_KEY, order)
    new_reviews = join_on(
        deduplicated, stored_keys, REVIEW_KEY, "left_anti", nulls_match
    )
    return new_reviews.unionByName(staged.filter(~has_key))


def deduplicate_labels(
    labels: DataFrame, order: Order, nulls_match: bool = False
) -> DataFrame:
    """Return the first label row in the given order for each valid merge key."""
    deduplicated = first_per_key(
        labels.filter(_has_merge_key(nulls_match)), REVIEW_KEY, order
    )
    return deduplicated.select(*REVIEW_KEY, *LABELS.names)


def can_receive_labels(nulls_match: bool = False) -> Column:
    """Return whether a stored review has a valid merge key and no sentiment yet."""
    return col("sentiment").isNull() & _has_merge_key(nulls_match)


def apply_labels(
    stored: DataFrame, labels: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Return the stored rows, setting all four labels on matched rows that have no sentiment yet.

    ``labels`` must have one row per key. Null labels also overwrite existing values.
    """
    updates = labels.select(*REVIEW_KEY, struct(*LABELS.names).alias("new"))
    joined = salted_lookup(stored, updates, REVIEW_KEY, "left", nulls_match)
    is_matched = col("sentiment").isNull() & col("new").isNotNull()
    return joined.withColumns(
        _build_conditional_updates(LABELS.names, is_matched)
    ).drop("new")


def get_latest_reviews(staged: DataFrame) -> DataFrame:
    """Return the most recently scraped staged row per key, treating null names as equal."""
    latest = first_per_key(staged, REVIEW_KEY, [desc("scraped_at"), desc("stage_id")])
    return latest.select(UNLABELLED_REVIEWS.names)


def apply_rescrape(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert one staged row per key into the stored reviews, recording each row's ``action``.

    A row is ``updated`` if a later scrape has different content or reply status. A content change
    clears its labels so that it is relabelled; a reply change alone does not. New keys are
    ``inserted``, and all other rows are ``kept``.
    """

    def has_changed(*names: str) -> Column:
        return struct(*names) != struct(
            *[col("new")[name].alias(name) for name in names]
        )

    is_newer = (col("new.scraped_at") > col("scraped_at")).eqNullSafe(True)
    is_edited = is_newer & has_changed(*_LABEL_INPUT_COLUMNS)
    is_updated = is_newer & has_changed(*_LABEL_INPUT_COLUMNS, "company_replied")

    updates = latest.select(*REVIEW_KEY, struct(*UNLABELLED_REVIEWS.names).alias("new"))
    merged = salted_lookup(
        stored, updates, REVIEW_KEY, "left", nulls_match=True
    ).withColumns(
        {
            **_build_conditional_updates(UNLABELLED_REVIEWS.names, is_updated),
            **{name: when(~is_edited, col(name)) for name in LABELS.names},
            "action": when(is_updated, "updated").otherwise("kept"),
        }
    )
    inserted = find_new_reviews(stored, latest, ["scraped_at"], nulls_match=True)
    return merged.drop("new").unionByName(
        inserted.withColumn("action", lit("inserted")), allowMissingColumns=True
    )


def find_duplicate_keys(reviews: DataFrame) -> DataFrame:
    """Return the review keys that occur more than once, treating null names as equal.

    Rows without a domain or date can't be identified, so they never count as duplicates.
    """
    counts = (
        reviews.filter(has_domain() & has_publication_date())
        .groupBy(*REVIEW_KEY)
        .count()
    )
    return counts.filter(col("count") > 1).drop("count")


def deduplicate(reviews: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Keep one complete row per key from ``find_duplicate_keys``. Other rows pass through unranked.

    Labelled rows take priority, with ties broken by the earliest scrape.
    """
    duplicate_rows, unique_rows = (
        salted_lookup(reviews, duplicate_keys, REVIEW_KEY, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )
    tiebreakers = [
        name for name in REVIEWS.names if name not in (*REVIEW_KEY, "scraped_at")
    ]
    order = [col("sentiment").isNull(), "scraped_at", *tiebreakers]
    return first_per_key(duplicate_rows, REVIEW_KEY, order).unionByName(unique_rows)


def count_inserts_by_domain(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows inserted per domain between two table versions, including the null domain."""
    combined = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1)), allowMissingColumns=True
    )
    sign = col("sign")
    return combined.groupBy("domain").agg(
        count_if(sign < 0).alias("rows_before"),
        F.sum(sign).alias("rows_added"),
        F.sum(when(col("reviewer_name").isNull(), sign).otherwise(0)).alias(
            "nameless_added"
        ),
        F.max("scraped_at").alias("last_scraped"),
    )


def _has_merge_key(nulls_match: bool) -> Column:
    return has_domain() & has_publication_date() if nulls_match else has_complete_key()


def _build_conditional_updates(
    names: list[str], condition: Column
) -> dict[str, Column]:
    return {
        name: when(condition, col("new")[name]).otherwise(col(name)) for name in names
    }
