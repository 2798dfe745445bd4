"""Draft pain points and insights for unlabelled reviews without calling the hosted model.

The hosted model's output is highly repetitive, so drafts are retrieved rather than generated: each
review gets the stock sentence whose training reviews are most similar to it. A stock sentence must
have been written for several merchants, so one merchant's products or figures never leak into
another's draft. A longer label that contains a stock sentence counts as a training example for it.

The number of stock sentences is unbounded, so the model is a table that maps each unigram or bigram
to weighted votes for sentences. Reviews are scored by joining to it on their tokens.

Spark estimates a table's size from its compressed files, even after an explode, and would broadcast
gigabytes on that estimate. Joins between tables that grow with the reviews therefore use a
sort-merge hint, and exploded rows carry the ID of a label or sentence instead of its text.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_prepend,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    inline_outer,
    isnull,
    lit,
    log,
    mode,
    monotonically_increasing_id,
    regexp_extract_all,
    sha1,
    size,
    struct,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from starsift.functions.reviews import is_negative
from starsift.functions.text import fold_sentence, has_content, strip
from starsift.learning.classifier import TextClassifier, distinct_labels
from starsift.learning.features import rated_content_tokens, words, unigrams_and_bigrams
from starsift.operators.joins import lookup, salted_lookup
from starsift.operators.ranking import add_row_index
from starsift.schemas import REVIEW_KEY, SENTIMENTS
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize
from starsift.sources.warehouse import Warehouse

_MIN_WORDS = 3
# Length of the character shingles used to match labels. Every stock sentence is at least this long.
_PIECE_LENGTH = 6
# A token votes for a sentence if P(sentence | token) is at least this and exceeds the prior.
_TELLING_SHARE = 0.05
# Pseudo-count that smooths each token's sentence distribution towards the prior.
_PRIOR_USES = 20
# A token is common if it accounts for at least 1/N of all occurrences, so at most N are common.
_COMMON_TOKENS = 50_000


def draft_pain_points(
    warehouse: Warehouse,
    reviews: DataFrame,
    holdout_from: datetime,
    min_merchants: int = 2,
) -> DataFrame:
    """Draft a sentiment, pain point and insight, each with a confidence, for unlabelled reviews.

    Only reviews predicted to be negative get a pain point. A review with no token votes falls back
    to the most frequent sentence, with confidence 0. The ``drafting_quality`` report records how
    often the drafts for held-out reviews are contained in the hosted model's labels.
    """
    rows = reviews.filter(has_content("text")).withColumn("digest", _digest("text"))
    labels = {
        "sentiment": when(col("sentiment").isin(*SENTIMENTS), col("sentiment")),
        "pain_point": when(is_negative(), col("pain_point")),
        "insight": col("insight"),
    }
    is_held_out = col("scraped_at") >= holdout_from
    is_test = is_held_out & labels["sentiment"].isNotNull()
    is_unlabelled = isnull("sentiment")
    training = rows.filter(~is_held_out)
    to_score = rows.filter(is_test | is_unlabelled)

    texts = to_score.select("digest", "text").distinct()
    texts = materialize(texts.select("digest", _tokens().alias("tokens")))
    sentence_cols = ("pain_point", "insight")
    classifier, *selections = run_concurrently(
        warehouse.spark,
        partial(_train_sentiment, training, labels["sentiment"]),
        *[
            partial(_select_sentences, training, labels[name], texts, min_merchants)
            for name in sentence_cols
        ],
    )
    drafted = classifier.score(to_score, rated_content_tokens()).withColumns(
        {
            "draft_sentiment": classifier.likeliest(col("chances")),
            "sentiment_confidence": array_max("chances"),
        }
    )
    pain_points, insights = (
        selected.toDF("digest", f"draft_{name}", f"{name}_confidence")
        for name, selected in zip(sentence_cols, selections)
    )
    drafts = pain_points.join(insights.hint("merge"), "digest")
    drafted = lookup(drafted, drafts.hint("merge"), ["digest"], "left")
    is_negative_draft = col("draft_sentiment") == "negative"
    drafted = drafted.withColumns(
        {
            c: when(is_negative_draft, col(c))
            for c in ("draft_pain_point", "pain_point_confidence")
        }
    )

    def agreement_rate(name: str) -> Column:
        is_match = contains(fold_sentence(labels[name]), fold_sentence(f"draft_{name}"))
        return try_divide(count_if(is_match), count(labels[name])).alias(name)

    test_rows = drafted.filter(is_test)
    quality = test_rows.agg(
        count("*").alias("held_out_rows"), *map(agreement_rate, labels)
    )
    warehouse.report("drafting_quality").overwrite(quality)

    return drafted.filter(is_unlabelled).select(
        *REVIEW_KEY,
        "text",
        *[col(f"draft_{name}").alias(name) for name in labels],
        *[f"{name}_confidence" for name in labels],
    )


def _train_sentiment(rows: DataFrame, sentiment: Column) -> TextClassifier:
    labels = distinct_labels(rows, sentiment)
    return TextClassifier.train(rows, rated_content_tokens(), sentiment, labels)


def _select_sentences(
    training: DataFrame, written: Column, texts: DataFrame, min_merchants: int
) -> DataFrame:
    """Return the top-voted sentence for each text ``digest``, with its vote share as confidence."""
    labelled = training.filter(has_content(written)).select(
        "domain",
        "text",
        strip(written).alias("wording"),
        fold_sentence(written).alias("core"),
    )
    matches = materialize(_match_stock_sentences(labelled, min_merchants))
    # IDs follow the sort order of the sentences, which is used to break ties.
    sentences = add_row_index(
        matches.select("sentence").distinct(), ["sentence"], "choice"
    )
    # Digests don't compress, so this table's file size is a reliable basis for auto-broadcast.
    choices = materialize(
        lookup(matches, sentences, ["sentence"], "left").select("digest", "choice")
    )
    examples = salted_lookup(
        labelled.withColumn("digest", _digest("core")), choices, ["digest"]
    )
    examples = materialize(examples.select("choice", _tokens().alias("tokens")))
    sentence_counts = materialize(
        examples.groupBy("choice").agg(count("*").alias("uses"))
    )
    most_frequent = sentence_counts.agg(
        F.min(struct(-col("uses"), "choice")).choice
    ).scalar()

    vote_totals = (
        _join_token_votes(
            texts, materialize(_compute_token_votes(examples, sentence_counts))
        )
        .groupBy("digest", "choice")
        .agg(F.sum("vote").alias("votes"))
    )
    selected = vote_totals.groupBy("digest").agg(
        F.max(struct("votes", "choice")).choice.alias("choice"),
        zeroifnull(try_divide(F.max("votes"), F.sum("votes"))).alias("confidence"),
    )
    selected = selected.withColumn("choice", coalesce("choice", most_frequent))
    with_sentences = lookup(selected, sentences, ["choice"], "left")
    return materialize(with_sentences.select("digest", "sentence", "confidence"))


def _compute_token_votes(examples: DataFrame, sentence_counts: DataFrame) -> DataFrame:
    """Compute each token's ``is_common`` flag and ``votes``, a list of per-sentence weights.

    ``_TELLING_SHARE`` bounds the list length. Weights are integers, so sums are order-independent.
    """
    example_count, token_count = examples.agg(count("*"), F.sum(size("tokens"))).first()
    cooccurrences = examples.select("choice", explode("tokens").alias("token"))
    cooccurrences = cooccurrences.groupBy("token", "choice").count()
    counts = cooccurrences.withColumn(
        "seen", F.sum("count").over(Window.partitionBy("token"))
    )
    has_min_share = col("count") >= _TELLING_SHARE * col("seen")
    is_common = col("seen") >= (token_count or 0) / _COMMON_TOKENS

    prior = col("uses") / max(1, example_count)
    posterior = (col("count") + _PRIOR_USES * prior) / (col("seen") + _PRIOR_USES)
    vote = ceil((posterior - prior) * log(posterior / prior) * 1e9).alias("vote")
    votes = collect_list(
        when(has_min_share & (posterior > prior), struct("choice", vote))
    )
    candidates = lookup(
        counts.filter(has_min_share | is_common), sentence_counts, ["choice"], "left"
    )
    return candidates.groupBy("token", is_common.alias("is_common")).agg(
        votes.alias("votes")
    )


def _join_token_votes(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Join each text to its tokens' votes. A text with no votes is kept, with null values.

    A few common tokens make up most of every text, so their votes are broadcast. Only the remaining
    tokens go through a shuffle join, and their votes are joined back as one array per text.
    """
    common_votes = broadcast(votes.filter("is_common").select("token", "votes"))
    tokens = texts.select("digest", explode("tokens").alias("token"))
    rare_votes = (
        lookup(
            tokens.join(common_votes, "token", "left_anti"),
            votes.hint("merge"),
            ["token"],
        )
        .groupBy("digest")
        .agg(flatten(collect_list("votes")).alias("fetched"))
    )
    # Pair the rare-token votes with a prepended null token so they are counted exactly once.
    zipped = arrays_zip(
        array_prepend("tokens", lit(None).cast("int")).alias("token"),
        array("fetched").alias("fetched"),
    )
    return (
        texts.join(rare_votes.hint("merge"), "digest", "left")
        .select("digest", inline(zipped))
        .join(common_votes, "token", "left")
        .select("digest", inline_outer(coalesce("fetched", "votes")))
    )


def _match_stock_sentences(labelled: DataFrame, min_merchants: int) -> DataFrame:
    """Map each normalised label's ``digest`` to the most widely used stock ``sentence`` in it.

    Labels with no match are dropped, and no stock sentence contains another. Each sentence's rarest
    shingle is its blocking key: only labels with that shingle are checked for containment.
    """
    labels = labelled.groupBy("core").agg(
        count_distinct("domain").alias("merchants"),
        mode("wording", deterministic=True).alias("sentence"),
    )
    labels = materialize(labels.withColumn("id", monotonically_increasing_id()))
    is_shared = (col("merchants") >= min_merchants) & (
        size(words("core")) >= _MIN_WORDS
    )
    shared = labels.filter(is_shared)
    shingles = _explode_shingles(labels)
    candidates = (
        lookup(
            _explode_shingles(shared),
            shingles.groupBy("piece").count().hint("merge"),
            ["piece"],
        )
        .groupBy("id")
        .agg(F.min(struct("count", "piece")).piece.alias("piece"))
        .join(shared.hint("merge"), "id")
        .select("piece", col("core").alias("part"), "sentence", "merchants")
    )
    pairs = shingles.join(candidates.hint("merge"), "piece")
    pairs = pairs.join(labels.select("id", "core").hint("merge"), "id").drop(
        "id", "piece"
    )
    matches = materialize(pairs.filter(contains("core", "part")))

    superstrings = matches.filter(col("core") != col("part")).select(
        col("core").alias("part")
    )
    stock_matches = lookup(
        matches, superstrings.distinct().hint("merge"), ["part"], "left_anti"
    )
    top_sentence = F.min(struct(-col("merchants"), "sentence")).sentence
    return stock_matches.groupBy(_digest("core").alias("digest")).agg(
        top_sentence.alias("sentence")
    )


def _explode_shingles(labels: DataFrame) -> DataFrame:
    shingles = regexp_extract_all("core", lit(f"(?s)(?=(.{{{_PIECE_LENGTH}}}))"))
    return labels.select("id", explode(array_distinct(shingles)).alias("piece"))


def _digest(column: str) -> Column:
    return unhex(sha1(column))


def _tokens() -> Column:
    return array_distinct(unigrams_and_bigrams("text"))
