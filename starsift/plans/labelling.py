"""Label stored reviews with a language model.

Model calls cost money and are non-deterministic, and Spark may evaluate a plan many times.
Batches are therefore persisted before any is sent, responses are persisted before any is read,
and all downstream steps read from storage.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
)

from starsift.operators import answers, batches
from starsift.operators.inference import (
    Model,
    RateLimit,
    call_model,
    supports_response_cache,
)
from starsift.operators.merges import deduplicate_labels
from starsift.plans.merging import merge_labels
from starsift.schemas import REVIEW_KEY
from starsift.session import run_concurrently
from starsift.sources.scratch import materialized
from starsift.sources.table import TransactionId, Table
from starsift.sources.warehouse import Run, Warehouse

_CALLS = "calls"


@dataclass(frozen=True)
class ModelConfig:
    """A model and its rate limit, caching, commit and retry settings.

    With ``keep_receipts``, tasks cache each response as it arrives, so a call isn't paid for twice
    even if a task or job is killed. This requires a warehouse that Arrow can access from the
    executors. Without the cache, an interruption loses the responses since the last commit: at
    most ``calls_per_commit``. A call that raises is retried after each delay in ``back_off``,
    in seconds.
    """

    model: Model
    limit: RateLimit | None = None
    keep_receipts: bool = True
    calls_per_commit: int = 1_000_000
    back_off: Sequence[float] = (2, 10, 60)

    def send(self, run: Run, packed_batches: DataFrame) -> DataFrame:
        """Return the batches with the model's responses. The caller must persist the result."""
        cache_dir = run.path("receipts") if self.keep_receipts else None
        if cache_dir and not supports_response_cache(cache_dir):
            warnings.warn(
                f"Can't keep receipts in {cache_dir}; a stop may lose uncommitted answers"
            )
            cache_dir = None
        return call_model(
            packed_batches, self.model, self.limit, cache_dir, self.back_off
        )


def plan_labelling(warehouse: Warehouse, run_id: str) -> int:
    """Checkpoint the batches ``label_reviews`` will send for this run and return their review count."""
    planned_batches = _plan_batches(
        warehouse.run("labelling", run_id), warehouse.reviews().read()
    )
    return planned_batches.agg(F.sum(size("reviews.position"))).first()[0] or 0


def label_reviews(
    warehouse: Warehouse,
    model_config: ModelConfig,
    run_id: str,
    max_calls: int | None = None,
    languages: Sequence[str] | None = None,
) -> bool:
    """Label pending reviews, optionally filtered by language.

    Returns False if ``max_calls`` stopped the run early. A restart with the same run ID reuses
    its batches and sends only the outstanding ones. Failed batches are written to
    ``failed_batches``; their reviews stay pending until the next run.
    """
    run = warehouse.run("labelling", run_id)
    reviews = batches.filter_by_language(warehouse.reviews().read(), languages)
    calls = run_batch_inference(run, reviews, model_config, max_calls)
    if calls is None:
        return False

    parsed_calls = answers.classify_calls(calls).drop("response_text")
    with materialized(warehouse.spark, parsed_calls) as classified:
        staged_labels = deduplicate_labels(
            answers.successful_review_results(classified), ["call_id", "position"]
        )
        failed_calls = answers.failed_calls(classified, "error")
        labels, _ = run_concurrently(
            warehouse.spark,
            lambda: run.keep("labels", lambda: staged_labels),
            lambda: warehouse.report("failed_batches").overwrite(failed_calls),
        )
    # The calls may have taken hours, so reopen the table to get its latest version.
    merge_labels(warehouse.reviews(), labels, TransactionId(run.name))
    return True


def run_batch_inference(
    run: Run,
    reviews: DataFrame,
    model_config: ModelConfig,
    max_calls: int | None = None,
) -> DataFrame | None:
    """Send each batch and return the run's call log, or None if ``max_calls`` left batches unsent.

    The log has one row per batch, with the ``model_calls`` columns plus ``error``. The call ID
    is the batch number.
    """
    planned_batches = _plan_batches(run, reviews)
    call_log = run.table("log")
    total_batches = planned_batches.agg(F.max("batch")).first()[0] or 0
    last_committed = call_log.last_step(_CALLS) or 0
    target_batch = (
        total_batches
        if max_calls is None
        else min(total_batches, last_committed + max_calls)
    )

    while last_committed < target_batch or not call_log.exists:
        chunk_end = min(target_batch, last_committed + model_config.calls_per_commit)
        chunk = planned_batches.filter(
            col("batch").between(last_committed + 1, chunk_end)
        )
        _record(call_log, _to_call_log(model_config.send(run, chunk)), chunk_end)
        last_committed = chunk_end
    return call_log.read() if last_committed == total_batches else None


def label_with_retries(
    warehouse: Warehouse, reviews: DataFrame, model_config: ModelConfig, run_id: str
) -> DataFrame:
    """Send all pending reviews, bisecting and retrying batches that get an invalid response.

    Returns one row per call. Labels from successful calls are published as ``retry_labels``,
    ready for ``merge_labels``. Reviews that still fail in a batch of one are published as
    ``unlabellable_reviews``. A missing response doesn't imply a problem with the reviews, so they
    stay pending and the call is reported in ``unanswered_calls``.
    """
    run = warehouse.run("retries", run_id)
    call_log = run.table("log")
    pending_batches = _plan_batches(run, reviews)
    succeeded = col("outcome") == "ok"
    has_response = col("response_text").isNotNull()
    for attempt in count(1):
        if not call_log.has_applied(TransactionId(_CALLS, attempt)):
            classified = answers.classify_calls(
                model_config.send(run, pending_batches), sent="reviews"
            )
            _record(call_log, classified.withColumn("round", lit(attempt)), attempt)
        failed_calls = call_log.read().filter(
            (col("round") == attempt) & has_response & ~succeeded
        )
        pending_batches = batches.bisect_batches(
            failed_calls.select("batch", "reviews")
        )
        if pending_batches.isEmpty():
            break

    calls = call_log.read()
    log_entries = _to_call_log(calls, "outcome", "labels", _first_position())
    order_by = ["call_id", "first_position", "position"]
    permanent_failures = calls.filter(
        has_response & ~succeeded & (size("reviews") == 1)
    )
    warehouse.publish(
        {
            "retry_labels": deduplicate_labels(
                answers.successful_review_results(log_entries, "first_position"),
                order_by,
            ),
            "unlabellable_reviews": permanent_failures.select(
                "batch", inline("reviews"), "outcome"
            ),
            "unanswered_calls": answers.failed_calls(
                log_entries.filter(~has_response), "error"
            ),
        }
    )
    return calls.select(
        "batch",
        "round",
        _first_position(),
        array_max("reviews.position").alias("last_position"),
        succeeded.alias("succeeded"),
    )


def replay_model_responses(warehouse: Warehouse, model_calls: DataFrame) -> None:
    """Merge labels from an existing call log without calling the model.

    The earliest result for each review is used. Calls with no usable result are written to
    ``unusable_calls``.
    """
    classified = answers.classify_log(model_calls).drop("response_text")
    with materialized(warehouse.spark, classified) as calls:
        warehouse.report("unusable_calls").overwrite(answers.failed_calls(calls))
        order_by = ["called_at", "call_id", "position"]
        merge_labels(
            warehouse.reviews(),
            deduplicate_labels(answers.successful_review_results(calls), order_by),
        )


def _plan_batches(run: Run, reviews: DataFrame) -> DataFrame:
    def build_batches() -> DataFrame:
        return batches.pack_batches(
            batches.assign_batches(reviews)
        ).sortWithinPartitions("batch")

    return run.keep("batches", build_batches)


def _record(call_log: Table, calls: DataFrame, txn_number: int) -> None:
    call_log.create(calls.schema).append(calls, TransactionId(_CALLS, txn_number))


def _to_call_log(calls: DataFrame, *extra_columns: Column | str) -> DataFrame:
    review_keys = transform(
        "reviews", lambda review: struct(*[review[c].alias(c) for c in REVIEW_KEY])
    )
    return calls.select(
        col("batch").alias("call_id"),
        "called_at",
        review_keys.alias("sent_reviews"),
        "response_text",
        "error",
        *extra_columns,
    )


def _first_position() -> Column:
    return array_min("reviews.position").alias("first_position")
