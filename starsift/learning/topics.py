"""Discover recurring topics that the fixed categories miss.

A review is *uncovered* if its category is ``other`` or not in ``CATEGORIES``. A *key term* is a
word that is far more frequent in uncovered reviews, across several merchants, than in covered
reviews of the same language. This comparison removes function words and praise without a stop word
list. Scores are pooled across languages, so the few texts tagged with the wrong language don't form
spurious topics. Key terms that mostly co-occur form one topic, however rare it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    mode,
    regexp_extract_all,
    sha1,
    sort_array,
    sqrt,
    struct,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from starsift.functions.language import UNDETERMINED, guess_language
from starsift.functions.reviews import is_negative
from starsift.functions.text import empty_to_null, fold, has_content
from starsift.operators.components import with_component
from starsift.operators.joins import lookup
from starsift.schemas import CATEGORIES
from starsift.sources.scratch import materialize

# A content word: three or more letters of a space-delimited script, or a run of Han or Katakana.
_TERM = r"[\x{0}-\x{2E7F}&&\p{L}]{3,}|[\x{4E00}-\x{9FFF}]{2,}|[\x{30A1}-\x{30FC}]{2,}"


def discover_topics(
    reviews: DataFrame,
    min_lift: float = 2.5,
    min_z_score: float = 4.5,
    min_reviews: int = 5,
    min_merchants: int = 3,
    min_overlap: float = 0.5,
) -> DataFrame:
    """Return one row per topic, ordered by descending review count.

    ``topic`` is the most frequent term and ``terms`` lists them all. ``reviews`` and ``merchants``
    are counted over the uncovered reviews that mention the topic. ``language`` is their most common
    language and ``example`` is their shortest text. ``lift`` is the highest lift of any of its terms
    in uncovered versus covered reviews. Reviews are deduplicated by merchant and text.
    """
    documents = materialize(_prepare_documents(reviews))
    terms = array_distinct(regexp_extract_all(lower("text"), lit(_TERM), 0))
    mentions = documents.withColumn("term", explode(terms)).drop("text")
    key_terms = materialize(
        _score_terms(documents, mentions).filter(
            (col("lift") >= min_lift)
            & (col("z_score") >= min_z_score)
            & (col("uses") >= min_reviews)
            & (col("merchants") >= min_merchants)
        )
    ).select("term", "uses", "lift")

    key_mentions = materialize(
        lookup(mentions.filter("is_uncovered"), key_terms, ["term"])
    )
    edges = _cooccurrence_edges(key_mentions, min_overlap)
    components = materialize(with_component(key_terms, "term", edges, "root"))

    terms_by_frequency = sort_array(collect_list(struct(-col("uses"), "term"))).term
    topic_names = components.groupBy("root").agg(
        terms_by_frequency[0].alias("topic"),
        array_join(terms_by_frequency, ", ").alias("terms"),
        F.max("lift").alias("lift"),
    )
    topic_stats = (
        lookup(key_mentions, components.select("term", "root"), ["term"])
        .drop("term", "uses", "lift")
        .distinct()
        .groupBy("root")
        .agg(
            mode("language", deterministic=True).alias("language"),
            count("*").alias("reviews"),
            count_distinct("domain").alias("merchants"),
            (count_if("is_negative") / count("*")).alias("negative_share"),
            F.min(struct("length", "review")).review.alias("review"),
        )
    )
    examples = documents.filter("is_uncovered").select(
        "review", col("text").alias("example")
    )
    topics = (
        topic_names.join(topic_stats, "root")
        .join(examples, "review")
        .drop("root", "review")
    )
    return topics.orderBy(desc("reviews"), "topic")


def _prepare_documents(reviews: DataFrame) -> DataFrame:
    """Deduplicate categorised reviews with text. "Billing" and "billing, other" are covered."""
    first_category = translate(fold(substring_index("category", ",", 1)), " ", "_")
    covered_categories = [name for name in CATEGORIES if name != "other"]
    language = coalesce("language", guess_language(col("text")), lit(UNDETERMINED))
    review_hash = unhex(sha1(to_json(struct("domain", "text"))))
    return (
        reviews.filter(col("category").isNotNull() & has_content("text"))
        .groupBy("domain", "text")
        .agg(
            F.min(empty_to_null("language")).alias("language"),
            bool_or(is_negative()).alias("is_negative"),
            bool_and(~first_category.isin(covered_categories)).alias("is_uncovered"),
        )
        .withColumns(
            {"language": language, "review": review_hash, "length": length("text")}
        )
    )


def _score_terms(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute each term's lift and z-score, using Mantel-Haenszel pooling across languages."""
    is_uncovered = col("is_uncovered")
    language_stats = documents.groupBy("language").agg(
        count("*").alias("size"), avg(is_uncovered.cast("int")).alias("inside")
    )
    term_counts = mentions.groupBy("language", "term").agg(
        count_if(is_uncovered).alias("uses"),
        count("*").alias("all_uses"),
        count_distinct(when(is_uncovered, col("domain"))).alias("merchants"),
    )
    uses = col("uses")
    all_uses = col("all_uses")
    p_uncovered = col("inside")
    variance = all_uses * (1 - all_uses / col("size")) * p_uncovered * (1 - p_uncovered)
    # The smoothing constants keep low-count terms, such as typos, from looking significant.
    lift = F.sum(uses * (1 - p_uncovered)) / (
        F.sum((all_uses - uses) * p_uncovered) + 0.5
    )
    z_score = F.sum(uses - all_uses * p_uncovered) / sqrt(F.sum(variance) + 2)
    by_term = lookup(term_counts, language_stats, ["language"]).groupBy("term")
    return by_term.agg(
        F.sum(uses).alias("uses"),
        F.max("merchants").alias("merchants"),
        lift.alias("lift"),
        z_score.alias("z_score"),
    )


def _cooccurrence_edges(key_mentions: DataFrame, min_overlap: float) -> DataFrame:
    """Return pairs of key terms that co-occur in at least ``min_overlap`` of each one's reviews."""
    other_mentions = key_mentions.selectExpr(
        "review", "term AS other", "uses AS other_uses"
    )
    max_uses = greatest("uses", "other_uses")
    min_uses = least("uses", "other_uses")
    is_candidate = (col("term") < col("other")) & (min_uses >= min_overlap * max_uses)
    pairs = key_mentions.join(other_mentions, "review").filter(is_candidate)
    pair_counts = pairs.groupBy("term", "other", max_uses.alias("most")).count()
    return pair_counts.filter(col("count") >= min_overlap * col("most")).select(
        "term", "other"
    )
