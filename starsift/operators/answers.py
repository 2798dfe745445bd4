"""Parse and validate the raw model responses in a call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    isnull,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from starsift.functions.dates import utc_day
from starsift.functions.evaluation import with_column_once
from starsift.functions.json_values import json_scalar, parse_json
from starsift.functions.text import clean_text
from starsift.schemas import LABELS, STRING

# Models wrap JSON in Markdown code fences even when instructed not to.
_CODE_FENCES = "```json|```"
_RESPONSE_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: variant' for name in LABELS.names)}>>"
)


def classify_calls(calls: DataFrame, sent: str = "sent_reviews") -> DataFrame:
    """Add each call's ``outcome`` and, for ``ok`` calls, its ``labels`` in request order.

    The outcome is the first match among ``no_response``, ``bad_json``, ``not_array``,
    ``too_short``, ``bad_element`` and ``ok``. Answers are matched to reviews by position only, so
    a missing answer invalidates the whole call, while extra trailing answers are ignored.
    """
    body = col("_body")
    parsed = col("_value")
    answers = col("_answers")
    classified = with_column_once(
        calls, "_body", clean_text(regexp_replace("response_text", _CODE_FENCES, ""))
    )
    classified = with_column_once(classified, "_value", parse_json(body))
    classified = with_column_once(
        classified,
        "_answers",
        F.slice(parsed.try_cast(_RESPONSE_SCHEMA), 1, size(sent)),
    )
    outcome = (
        when(body.isNull(), "no_response")
        .when(parsed.isNull(), "bad_json")
        .when(answers.isNull(), "not_array")
        .when(size(answers) < size(sent), "too_short")
        .when(exists(answers, isnull), "bad_element")
        .otherwise("ok")
    )
    labels = transform(
        answers,
        lambda answer: struct(
            *[json_scalar(answer[c], STRING).alias(c) for c in LABELS.names]
        ),
    )
    return classified.withColumn("outcome", outcome).select(
        *calls.columns, "outcome", when(col("outcome") == "ok", labels).alias("labels")
    )


def classify_log(model_calls: DataFrame) -> DataFrame:
    """Apply ``classify_calls`` and deduplicate on ``call_id``, as a call may be logged twice."""
    return classify_calls(model_calls).dropDuplicates(["call_id"])


def review_results(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode calls into one row per review sent, with the call outcome and any matching labels."""
    call_cols = ["call_id", "called_at", *extra_cols]
    pairs = zip_with(
        "sent_reviews",
        coalesce("labels", array()),
        lambda key, labels: struct(key.alias("key"), labels.alias("labels")),
    )
    return classified.select(*call_cols, "outcome", posexplode(pairs)).select(
        *call_cols,
        (col("pos") + 1).alias("position"),
        "col.key.*",
        "col.labels.*",
        "outcome",
    )


def successful_review_results(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``review_results`` for successful calls only."""
    return review_results(classified.filter(col("outcome") == "ok"), *extra_cols).drop(
        "outcome"
    )


def failed_calls(classified: DataFrame, *extra_cols: str) -> DataFrame:
    """Return failed calls with the failure reason and the number of reviews affected."""
    return classified.filter(col("outcome") != "ok").select(
        "call_id",
        "called_at",
        "outcome",
        size("sent_reviews").alias("reviews_sent"),
        *extra_cols,
    )


def daily_outcomes(model_calls: DataFrame) -> DataFrame:
    """Count calls and reviews sent per UTC day and outcome."""
    calls = classify_calls(model_calls).select(
        "call_id",
        utc_day("called_at").alias("day"),
        "outcome",
        size("sent_reviews").alias("sent"),
    )
    return (
        calls.distinct()
        .groupBy("day", "outcome")
        .agg(count("*").alias("calls"), F.sum("sent").alias("reviews_sent"))
    )
