"""Queries for labelling reviews with a language model and validating the labels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import answers, batches, label_checks
from starsift.operators.inference import RateLimit
from starsift.operators.offline_models import keyword_model
from starsift.plans import labelling
from starsift.plans.labelling import ModelConfig
from starsift.plans.repair import repair_labels
from starsift.queries.common import OFFLINE_MODEL, create_warehouse_from_inputs
from starsift.sources.inputs import read_input
from starsift.sources.warehouse import Warehouse


def pending_enrichment(
    spark: SparkSession, data_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Return the reviews pending labelling, newest first."""
    reviews = batches.filter_by_language(
        read_input(spark, data_dir, "reviews"), languages
    )
    return batches.pending_reviews(reviews)


def enrichment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign pending reviews to numbered batches of 20."""
    return batches.assign_batches(read_input(spark, data_dir, "reviews"))


def batch_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each batch of pending reviews."""
    return batches.batch_prompts(read_input(spark, data_dir, "reviews"))


def batch_inference(
    spark: SparkSession, data_dir: str, access: ModelConfig | None = None
) -> DataFrame:
    """Call the model once per batch and return each pending review's labels and call outcome.

    If ``access`` is None, use the offline keyword model, limited to 1,000 calls/second per core.
    """
    if access is None:
        parallelism = spark.sparkContext.defaultParallelism
        rate_limit = RateLimit(calls_per_minute=60_000 * parallelism, lanes=parallelism)
        access = ModelConfig(keyword_model, rate_limit, keep_receipts=False)
    run = Warehouse.scratch(spark).run("labelling", "only")
    call_log = labelling.run_batch_inference(
        run, read_input(spark, data_dir, "reviews"), access
    )
    results = answers.review_results(answers.classify_calls(call_log))
    return results.drop("called_at").withColumnRenamed("call_id", "batch")


def response_parse_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged model responses and match each element to its review by position."""
    classified_calls = answers.classify_log(read_input(spark, data_dir, "model_calls"))
    return answers.successful_review_results(classified_calls).drop("called_at")


def model_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model calls and reviews sent, by day and outcome."""
    return answers.daily_outcomes(read_input(spark, data_dir, "model_calls"))


def review_enrichment(
    spark: SparkSession, data_dir: str, access: ModelConfig = OFFLINE_MODEL
) -> DataFrame:
    """Label pending reviews with the model and return the review table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    labelling.label_reviews(warehouse, access, "first")
    return warehouse.reviews().read()


def review_enrichment_restart(
    spark: SparkSession, data_dir: str, access: ModelConfig = OFFLINE_MODEL
) -> DataFrame:
    """Stop a labelling run halfway, resume it, then retry the remaining reviews in a second run."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    access = replace(access, keep_receipts=True)
    pending_count = labelling.plan_labelling(warehouse, "first")
    call_limit = max(1, pending_count // batches.BATCH_SIZE // 2)
    labelling.label_reviews(warehouse, access, "first", max_calls=call_limit)
    labelling.label_reviews(warehouse, access, "first")
    labelling.label_reviews(warehouse, access, "second")
    return warehouse.reviews().read()


def enrichment_split_retry(
    spark: SparkSession, data_dir: str, access: ModelConfig = OFFLINE_MODEL
) -> DataFrame:
    """Bisect and retry failed batches until only single reviews fail, and return every call."""
    reviews = read_input(spark, data_dir, "reviews")
    return labelling.label_with_retries(
        Warehouse.scratch(spark), reviews, access, "only"
    )


def enrichment_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover labels by replaying logged model responses and return the review table."""
    warehouse = create_warehouse_from_inputs(spark, data_dir, "reviews")
    labelling.replay_model_responses(
        warehouse, read_input(spark, data_dir, "model_calls")
    )
    return warehouse.reviews().read()


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize labelled and pending reviews per merchant."""
    return label_checks.summarize_labelling_backlog(
        read_input(spark, data_dir, "reviews")
    )


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored labels that violate the rules in the model's instructions."""
    return label_checks.count_label_rule_violations(
        read_input(spark, data_dir, "reviews")
    )


def label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored labels that violate a rule, and clear those that cannot be repaired."""
    return repair_labels(create_warehouse_from_inputs(spark, data_dir, "reviews"))


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the model's labels change when a review is relabelled."""
    staged_labels = read_input(spark, data_dir, "staged_labels")
    return label_checks.compute_label_consistency(
        read_input(spark, data_dir, "reviews"), staged_labels
    )


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between predicted sentiment and star rating, per language."""
    return label_checks.compute_sentiment_rating_agreement(
        read_input(spark, data_dir, "reviews")
    )


def label_audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a reproducible stratified sample of labelled reviews for manual audit."""
    return label_checks.draw_stratified_sample(
        read_input(spark, data_dir, "reviews"), per_stratum, seed
    )
