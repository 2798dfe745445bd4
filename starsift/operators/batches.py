"""Split reviews that need labels into batches and build a prompt for each batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from starsift.functions.numbers import integer_divide
from starsift.functions.reviews import needs_labels
from starsift.functions.text import empty_to_null, or_default
from starsift.operators.joins import salted_lookup
from starsift.operators.ranking import add_row_index_to_sorted
from starsift.schemas import REVIEW_KEY
from starsift.session import get_shuffle_partitions
from starsift.sources.scratch import materialized

BATCH_SIZE = 20

_REQUEST_COLUMNS = (*REVIEW_KEY, "title", "text", "star_rating", "language")
_OPTIONAL_TEXTS = ("reviewer_name", "title", "language")
# Number of leading title and text characters included in the range partitioning key.
_SORT_PREFIX_LENGTH = 32
# Skew threshold: up to this many reviews with the same key and prefix are sorted by one task.
_TIES_PER_TASK = 10_000
# Without ties, a hash bucket only reaches that threshold at ten million reviews per partition.
_TIE_BUCKETS_PER_PARTITION = 1_000

# Prompt templates: a heading followed by one block per review, separated by blank lines.
_PROMPT_HEADING = "Analyze these %s reviews:"
_PROMPT_BLOCK = (
    "Review %s:\nDomain: %s\nStar rating: %s/5\nLanguage: %s\nTitle: %s\nText: %s"
)


def filter_by_language(
    reviews: DataFrame, languages: Sequence[str] | None
) -> DataFrame:
    """Filter reviews to the given languages, or return all if ``languages`` is None."""
    return (
        reviews
        if languages is None
        else reviews.filter(col("language").isin(*languages))
    )


def pending_reviews(reviews: DataFrame) -> DataFrame:
    """Return the reviews that need labels, newest first, prepared as model input."""
    return _nullify_empty_strings(_sort_newest_first(_select_pending(reviews)))


def assign_batches(reviews: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Assign each pending review a ``batch`` and a ``position`` within it, both 1-based."""
    # Materialize so that the sort's tie counting and range sampling don't scan labelled reviews.
    with materialized(reviews.sparkSession, _select_pending(reviews)) as pending:
        indexed = add_row_index_to_sorted(_sort_newest_first(pending), "number")
    return _nullify_empty_strings(indexed).select(
        (integer_divide(col("number"), batch_size) + 1).alias("batch"),
        (col("number") % batch_size + 1).cast("int").alias("position"),
        *_REQUEST_COLUMNS,
    )


def pack_batches(batched: DataFrame) -> DataFrame:
    """Collect each batch into one row with an ordered ``reviews`` array, bounded by batch size."""
    reviews = sort_array(collect_list(struct("position", *_REQUEST_COLUMNS)))
    return batched.groupBy("batch").agg(reviews.alias("reviews"))


def build_prompt(reviews: Column) -> Column:
    """Build the model prompt for an array of reviews, without escaping or truncation."""

    def format_review(review: Column, index: Column) -> Column:
        return format_string(
            _PROMPT_BLOCK,
            index + 1,
            review.domain,
            coalesce(review.star_rating.cast("string"), lit("unknown")),
            or_default(review.language, "unknown"),
            or_default(review.title, "(no title)"),
            review.text,
        )

    heading = format_string(_PROMPT_HEADING, F.size(reviews))
    return concat_ws("\n\n", heading, transform(reviews, format_review))


def batch_prompts(reviews: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Build one prompt per batch of pending reviews."""
    batch_reviews = col("reviews")
    return pack_batches(assign_batches(reviews, batch_size)).select(
        "batch",
        F.size(batch_reviews).alias("review_count"),
        build_prompt(batch_reviews).alias("prompt"),
    )


def bisect_batches(batches: DataFrame) -> DataFrame:
    """Split each batch's ``reviews`` into two rows, larger half first; drop one-review batches."""
    size = F.size("reviews")
    midpoint = ceil(size / 2).cast("int")
    halves = array(
        F.slice("reviews", 1, midpoint), F.slice("reviews", midpoint + 1, size)
    )
    return batches.filter(size > 1).withColumn("reviews", explode(halves))


def _select_pending(reviews: DataFrame) -> DataFrame:
    return reviews.filter(needs_labels()).select(*_REQUEST_COLUMNS)


def _sort_newest_first(pending: DataFrame) -> DataFrame:
    """Sort by all request columns so that batches are deterministic regardless of storage order.

    Spark collects a sample of the range partitioning keys, so these include only a prefix of the
    title and text. The full values are compared within each partition.
    """
    title_fits_prefix = coalesce(length("title") < _SORT_PREFIX_LENGTH, lit(True))
    sort_prefix = struct(
        substring("title", 1, _SORT_PREFIX_LENGTH),
        when(title_fits_prefix, substring("text", 1, _SORT_PREFIX_LENGTH)),
    )
    keyed = _with_tie_breakers(
        pending.withColumn("_opening", sort_prefix), [*REVIEW_KEY, "_opening"]
    )
    sort_keys = [desc("date_published"), "domain", "reviewer_name"]
    partitioned = keyed.repartitionByRange(*sort_keys, "_opening", "_variant", "_from")
    return partitioned.sortWithinPartitions(
        *sort_keys, *_REQUEST_COLUMNS[len(sort_keys) :]
    ).select(*_REQUEST_COLUMNS)


def _with_tie_breakers(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """For each skewed key, number the distinct rows and add each row's source partition ID."""
    skewed_keys = df.groupBy(key_cols).count().filter(col("count") > _TIES_PER_TASK)
    if not _may_have_large_ties(df, key_cols) or skewed_keys.isEmpty():
        numbered = df.withColumn("_variant", lit(None).cast("int"))
    else:
        distinct_rows = salted_lookup(
            df, skewed_keys, key_cols, "left_semi", nulls_match=True
        ).distinct()
        variant_id = row_number().over(
            Window.partitionBy(key_cols).orderBy(*_REQUEST_COLUMNS)
        )
        variants = distinct_rows.withColumn("_variant", variant_id)
        numbered = salted_lookup(df, variants, df.columns, "left", nulls_match=True)
    return numbered.withColumn(
        "_from", when(isnotnull("_variant"), spark_partition_id())
    )


def _may_have_large_ties(df: DataFrame, key_cols: list[str]) -> bool:
    """Check for possible skew by counting rows per hash bucket, without aggregating by full key.

    Equal keys share a bucket, so no key can exceed the threshold unless its bucket does.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession) * _TIE_BUCKETS_PER_PARTITION
    bucket_counts = df.groupBy(pmod(xxhash64(*key_cols), lit(num_buckets))).count()
    return not bucket_counts.filter(col("count") > _TIES_PER_TASK).isEmpty()


def _nullify_empty_strings(pending: DataFrame) -> DataFrame:
    return pending.withColumns({name: empty_to_null(name) for name in _OPTIONAL_TEXTS})
