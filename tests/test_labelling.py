"""Test inference batching, rate limiting, failure handling and idempotency with fake models."""

import gc
import json
import math
import os
import uuid
from collections import Counter
from pathlib import Path

import pytest

from starsift.operators import answers, batches
from starsift.operators.inference import RateLimit, call_model, supports_response_cache
from starsift.operators.offline_models import StarRatingModel
from starsift.plans import labelling
from starsift.plans.labelling import (
    ModelConfig,
    label_reviews,
    label_with_retries,
    replay_model_responses,
)
from starsift.plans.setup import adopt_reviews
from starsift.queries import labels, labels_sql
from starsift.queries.common import OFFLINE_MODEL
from starsift.schemas import CATEGORIES, LABELS, REVIEWS
from starsift.sources.inputs import read_input
from tests.support import (
    assert_matches_sql,
    make_df,
    review,
    measure_rows_read,
    values,
    write_inputs,
)


def make_recording_model(calls_dir: Path):
    """Wrap the offline model to record each call's prompt in a separate file."""
    calls_dir.mkdir()
    model = StarRatingModel()

    def record_and_respond(request) -> str:
        assert all(name in request.instructions for name in CATEGORIES)
        (calls_dir / uuid.uuid4().hex).write_text(request.prompt, "utf-8")
        return model(request)

    return record_and_respond


def calls_per_prompt(calls_dir: Path) -> list[int]:
    return list(
        Counter(path.read_text("utf-8") for path in calls_dir.iterdir()).values()
    )


def pending(spark, count: int, **overrides):
    rows = [review(reviewer_name=f"{n:03}", title=f"Order {n}") for n in range(count)]
    return make_df(spark, REVIEWS, [row | overrides for row in rows])


def test_only_last_batch_is_partial(spark):
    prompts = batches.batch_prompts(pending(spark, 41)).orderBy("batch")
    assert values(prompts, "batch", "review_count") == [(1, 20), (2, 20), (3, 1)]


def test_batching_scans_labelled_reviews_once(spark, tmp_path):
    labelled = [review(reviewer_name=str(n), sentiment="neutral") for n in range(1000)]
    eligible = [review(reviewer_name=None), review(), review()]
    ineligible = [
        review(text=None),
        review(text=" "),
        review(domain=None),
        review(date_published=None),
    ]
    reviews = read_input(
        spark,
        write_inputs(tmp_path, reviews=labelled + eligible + ineligible),
        "reviews",
    )

    def check_batch_assignment() -> None:
        actual = values(
            batches.assign_batches(reviews), "batch", "position", "reviewer_name"
        )
        assert sorted(actual) == [(1, 1, None), (1, 2, "Ann"), (1, 3, "Ann")]

    assert 1000 < measure_rows_read(spark, check_batch_assignment) < 1100


def test_prompt_layout(spark):
    prompts = batches.batch_prompts(
        pending(spark, 1, star_rating=None, title="", text=" 5%s \n")
    )
    assert values(prompts, "prompt") == [
        "Analyze these 1 reviews:\n\nReview 1:\nDomain: shop.example\nStar rating: unknown/5\n"
        "Language: unknown\nTitle: (no title)\nText:  5%s \n"
    ]


def test_interrupted_run_sends_each_batch_once(warehouse, awkward_dir, tmp_path):
    adopt_reviews(warehouse, awkward_dir)
    calls_dir = tmp_path / "bills"
    config = ModelConfig(
        make_recording_model(calls_dir), keep_receipts=False, calls_per_commit=3
    )

    assert not label_reviews(warehouse, config, "run", max_calls=2)
    assert calls_per_prompt(calls_dir) == [1, 1]
    assert_matches_sql(warehouse.reviews().read(), awkward_dir, "FROM reviews")

    for _ in range(2):
        assert label_reviews(warehouse, config, "run")
    assert set(calls_per_prompt(calls_dir)) == {1}
    assert_matches_sql(
        warehouse.reviews().read(), awkward_dir, labels_sql.REVIEW_ENRICHMENT
    )
    failed_batches = (
        warehouse.report("failed_batches").read().selectExpr("call_id AS batch")
    )
    assert_matches_sql(failed_batches, awkward_dir, labels_sql.FAILED_BATCHES)


def test_restart_without_pending_reviews_is_noop(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, reviews=[review(sentiment="neutral"), review(text=None)]
    )
    assert_matches_sql(
        labels.review_enrichment_restart(spark, data_dir), data_dir, "FROM reviews"
    )


def test_planned_run_starts_without_scanning_reviews(spark, warehouse, tmp_path):
    eligible = [review(), review(reviewer_name=None)] * 21
    ineligible = [review(sentiment="neutral"), review(text=None)] * 500
    adopt_reviews(
        warehouse, write_inputs(tmp_path / "input", reviews=eligible + ineligible)
    )

    assert labelling.plan_labelling(warehouse, "run") == len(eligible)
    assert (
        measure_rows_read(
            spark, lambda: label_reviews(warehouse, OFFLINE_MODEL, "run", 1)
        )
        < 100
    )


def test_uncommitted_responses_are_reused_from_cache(
    warehouse, awkward_dir, tmp_path, monkeypatch
):
    adopt_reviews(warehouse, awkward_dir)
    config = ModelConfig(make_recording_model(tmp_path / "bills"))

    def crash_before_commit(log, calls, progress):
        calls.collect()
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(labelling, "_record", crash_before_commit)
        label_reviews(warehouse, config, "run")
    assert label_reviews(warehouse, config, "run")
    assert set(calls_per_prompt(tmp_path / "bills")) == {1}
    assert_matches_sql(
        warehouse.reviews().read(), awkward_dir, labels_sql.REVIEW_ENRICHMENT
    )


def test_task_retry_does_not_duplicate_model_calls(spark, warehouse, tmp_path):
    if "," not in spark.sparkContext.master:
        pytest.skip("This session doesn't run failed tasks again")
    calls_dir = tmp_path / "bills"
    crash_marker = tmp_path / "has_died"
    recording_model = make_recording_model(calls_dir)

    def crash_once(request) -> str:
        if len(list(calls_dir.iterdir())) == 3 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return recording_model(request)

    warehouse.reviews().create(REVIEWS).append(pending(spark, 100))
    label_reviews(warehouse, ModelConfig(crash_once, RateLimit(60_000, lanes=1)), "run")
    assert crash_marker.exists() and calls_per_prompt(calls_dir) == [1] * 5
    assert values(warehouse.reviews().read(), "sentiment") == ["neutral"] * 100


def test_response_cache_requires_arrow_supported_filesystem(tmp_path):
    assert supports_response_cache(f"file:{tmp_path}/with space")
    assert not supports_response_cache("unknown://somewhere/receipts")


def test_labelling_can_be_filtered_by_language(spark, awkward_dir):
    german_df = labels.pending_enrichment(spark, awkward_dir, languages=["de"])
    expected = f"FROM ({labels_sql.PENDING_ENRICHMENT}) WHERE language = 'de'"
    assert_matches_sql(german_df, awkward_dir, expected)


def test_model_error_fails_only_its_batch(spark, warehouse):
    def fail_partial_batches(request) -> str:
        if len(request.reviews) < 20:
            raise TimeoutError("no answer")
        return StarRatingModel()(request)

    warehouse.reviews().create(REVIEWS).append(pending(spark, 25))
    label_reviews(warehouse, ModelConfig(fail_partial_batches, back_off=()), "run")
    assert Counter(values(warehouse.reviews().read(), "sentiment")) == {
        "neutral": 20,
        None: 5,
    }
    failures = values(
        warehouse.report("failed_batches").read(), "outcome", "reviews_sent", "error"
    )
    assert failures == [("no_response", 5, "TimeoutError('no answer')")]

    log = warehouse.run("labelling", "run").table("log").read()
    assert sum(values(answers.daily_outcomes(log), "reviews_sent")) == 25


def test_non_string_response_fails_only_its_batch_and_is_not_cached(spark, tmp_path):
    def parse_partial_batches(request):
        response = StarRatingModel()(request)
        return json.loads(response) if len(request.reviews) < 20 else response

    batches_df = batches.pack_batches(batches.assign_batches(pending(spark, 25)))
    for model, error in (
        (parse_partial_batches, "The model returned list, not text"),
        (StarRatingModel(), None),
    ):
        calls = call_model(batches_df, model, receipts=f"file:{tmp_path}")
        assert dict(values(calls, "batch", "error")) == {1: None, 2: error}


@pytest.mark.parametrize("failures, succeeds", [(2, True), (3, False)])
def test_outage_retries_with_backoff_without_quarantining_reviews(
    spark, warehouse, tmp_path, failures, succeeds
):
    calls_dir = tmp_path / "bills"
    recording_model = make_recording_model(calls_dir)

    def fail_initial_calls(request) -> str:
        response = recording_model(request)
        if len(list(calls_dir.iterdir())) <= failures:
            raise TimeoutError
        return response

    config = ModelConfig(fail_initial_calls, keep_receipts=False, back_off=(0.01, 0.02))
    calls = label_with_retries(warehouse, pending(spark, 20), config, "run")
    assert values(calls, "succeeded") == [succeeds] and calls_per_prompt(calls_dir) == [
        3
    ]
    assert warehouse.report("unlabellable_reviews").read().isEmpty()
    assert warehouse.report("unanswered_calls").read().isEmpty() == succeeds


def test_all_four_labels_are_assigned_to_correct_review(spark, tmp_path):
    cases = {
        "Hello. The invoice was wrong! Bye.": (
            1,
            "negative",
            "billing",
            "The invoice was wrong!",
        ),
        "Der Support war schnell.": (5, "positive", "customer_support", None),
        "It is blue.": (None, "neutral", "other", None),
    }
    rows = [
        review(reviewer_name=f"{i} {text}", text=text, star_rating=cases[text][0])
        for i in range(15)
        for text in cases
    ]
    labelled = labels.batch_inference(spark, write_inputs(tmp_path, reviews=rows))
    actual = values(labelled, "reviewer_name", *LABELS.names)
    assert len(actual) == len(rows) and len({row[-1] for row in actual} - {None}) == 3
    assert all(row[1:4] == cases[row[0].partition(" ")[2]][1:] for row in actual)


def test_every_pending_review_is_sent_once(spark, data_dir):
    config = ModelConfig(StarRatingModel(max_characters=math.inf), keep_receipts=False)
    labelled = labels.batch_inference(spark, data_dir, config)
    assert_matches_sql(labelled, data_dir, labels_sql.OFFLINE_MODEL_RESPONSES)


def test_task_limits_requests_materialized_as_python_objects(spark):
    def count_requests_in_memory(request) -> str:
        first_items = [obj[0] for obj in gc.get_objects() if type(obj) is list and obj]
        request_count = sum(
            type(item) is dict and item.get("text") == "Held" for item in first_items
        )
        return json.dumps([request_count, request.reviews[0]["title"], request.prompt])

    reviews = pending(spark, 500, text="Held")
    batches_df = batches.pack_batches(
        batches.assign_batches(reviews, batch_size=2)
    ).coalesce(1)
    calls = values(
        call_model(batches_df, count_requests_in_memory),
        "batch",
        "reviews",
        "response_text",
    )
    assert sorted(call[:2] for call in calls) == sorted(
        values(batches_df, "batch", "reviews")
    )
    for _, sent_reviews, response in calls:
        requests_in_memory, title, prompt = json.loads(response)
        assert 1 <= requests_in_memory <= 50
        assert title == sent_reviews[0]["title"] and f"Title: {title}\n" in prompt


def test_calls_are_rate_limited_across_partitions(spark):
    batches_df = batches.pack_batches(
        batches.assign_batches(pending(spark, 8), batch_size=1)
    )
    limit = RateLimit(calls_per_minute=600, lanes=2)
    call_times = sorted(
        values(call_model(batches_df, StarRatingModel(), limit), "called_at")
    )
    # With two partitions, at least two of any three calls share a partition.
    gaps = [
        (third - first).total_seconds()
        for first, third in zip(call_times, call_times[2:])
    ]
    assert len(call_times) == 8 and min(gaps) >= 0.199


def test_rate_limit_must_be_positive():
    with pytest.raises(ValueError):
        RateLimit(0, lanes=1)


def test_batch_bisection_isolates_failing_review(spark, warehouse, tmp_path):
    oversized_df = make_df(
        spark, REVIEWS, [review(reviewer_name="Long", text="x" * 3501)]
    )
    reviews = pending(spark, 4).union(oversized_df)
    calls_dir = tmp_path / "bills"
    config = ModelConfig(make_recording_model(calls_dir), keep_receipts=False)
    for _ in range(2):
        calls = label_with_retries(warehouse, reviews, config, "run")

    assert sorted(
        values(calls, "round", "first_position", "last_position", "succeeded")
    ) == [
        (1, 1, 5, False),
        (2, 1, 3, True),
        (2, 4, 5, False),
        (3, 4, 4, True),
        (3, 5, 5, False),
    ]
    assert calls_per_prompt(calls_dir) == [1] * 5
    assert warehouse.report("retry_labels").read().count() == 4
    assert values(warehouse.report("unlabellable_reviews").read(), "reviewer_name") == [
        "Long"
    ]


def test_log_replay_is_idempotent(spark, warehouse, awkward_dir):
    adopt_reviews(warehouse, awkward_dir, "year")
    for _ in range(2):
        replay_model_responses(warehouse, read_input(spark, awkward_dir, "model_calls"))
        assert_matches_sql(
            warehouse.reviews().read(), awkward_dir, labels_sql.ENRICHMENT_REPLAY
        )

    failed_df = labels.model_call_outcomes(spark, awkward_dir).filter("outcome <> 'ok'")
    assert len(set(values(failed_df, "outcome"))) == 5
    assert warehouse.report("unusable_calls").read().count() == sum(
        values(failed_df, "calls")
    )


def test_offline_model_preserves_code_fences_in_review_text(spark, warehouse):
    text = "Broken ```json``` export"
    warehouse.reviews().create(REVIEWS).append(
        pending(spark, 1, text=text, star_rating=1)
    )
    label_reviews(warehouse, OFFLINE_MODEL, "run")
    assert values(warehouse.reviews().read(), "pain_point") == [text]
