"""URL filtering with explicit allow and block rules, falling back to a trained model.

The model is logistic regression on hashed character n-grams of the host and path. Executors run
only built-in Spark expressions, and classification takes a single pass with no join or shuffle.
"""

import json
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    from_json,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
)

from starsift.session import apply_defaults
from starsift.sources import files
from starsift.sources.scratch import materialized, new_scratch_path

ALLOW, BLOCK = "allow", "block"

_GRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LBFGS_HISTORY_SIZE = 10


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        # The optimiser constant-folds this into a single array literal.
        weights = from_json(lit(json.dumps(self.weights.tolist())), "array<double>")
        return _logistic(_margin(_features(host, path, len(self.weights) - 1), weights))


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _url_part(url, 2)


def train(
    labelled_urls: DataFrame,
    buckets: int = 2**15,
    l2_penalty: float = 1e-4,
    max_passes: int = 25,
) -> UrlModel:
    """Fit the model on a DataFrame with ``url`` and boolean ``blocked`` columns.

    Each pass sums the loss and its gradient in Spark and collects at most one row per bucket.
    Unlabelled rows are ignored, and duplicate rows are all counted. With no labelled rows, the
    model allows every URL.
    """
    spark = labelled_urls.sparkSession
    url = col("url")
    apply_defaults(spark)
    examples = labelled_urls.filter(isnotnull("blocked")).select(
        _features(extract_host(url), extract_path(url), buckets).alias("features"),
        col("blocked").cast("double").alias("label"),
    )
    with materialized(spark, examples) as training_data:
        num_examples = training_data.count()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss = l2_penalty / 2 * weights @ weights
            gradient = l2_penalty * weights
            for bucket, gradient_sum, loss_sum in _loss_sums(training_data, weights):
                gradient[bucket] += gradient_sum / num_examples
                # Every row has the intercept exactly once, so its bucket holds the total loss.
                loss += loss_sum / num_examples if bucket == buckets else 0
            return loss, gradient

        return UrlModel(_minimise(objective, np.zeros(buckets + 1), max_passes))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` of each ``url``.

    The longest matching rule sets the verdict, with block rules taking precedence in a tie, and
    ``rule`` holds its host and path. If no rule matches, ``rule`` is null and the model blocks URLs
    scoring above ``threshold``. A null URL is classified with an empty host and path. All rows are
    preserved; existing columns with these names are replaced.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )

    def get_first_match(get_value: Callable[[Rule], str]) -> Column:
        dotted_host = concat(lit("."), host)
        cases = (
            when(
                dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
                get_value(rule),
            )
            for rule in sorted_rules
        )
        return coalesce(*cases, lit(None).cast("string"))

    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn("rule", get_first_match(lambda rule: rule.host + rule.path))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn(
            "verdict",
            coalesce(get_first_match(lambda rule: rule.verdict), model_verdict),
        )
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _features(host: Column, path: Column, buckets: int) -> Column:
    """Build sparse ``(bucket, value)`` features for each n-gram and the intercept.

    The host and path features are each scaled to approximately unit L2 norm.
    """

    def extract_features(name: str, part: Column) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        ngram_arrays = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
            for n in _GRAM_LENGTHS
        )

        def hash_ngrams(ngrams: Column) -> Column:
            value = 1 / sqrt(size(ngrams))
            return transform(
                ngrams,
                lambda ngram: make_feature(
                    pmod(F.hash(lit(name), ngram), lit(buckets)), value
                ),
            )

        # Pass the n-grams as a lambda argument so they are extracted once, not once per element.
        return flatten(transform(array(concat(*ngram_arrays)), hash_ngrams))

    def make_feature(bucket: Column, value: Column) -> Column:
        return struct(bucket.alias("bucket"), value.alias("value"))

    intercept = array(make_feature(lit(buckets), lit(1.0)))
    return concat(
        extract_features("host", host), extract_features("path", path), intercept
    )


def _margin(features: Column, weights: Column) -> Column:
    return aggregate(
        features,
        lit(0.0),
        lambda acc, feature: acc + weights[feature["bucket"]] * feature["value"],
    )


def _logistic(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _loss_sums(examples: DataFrame, weights: np.ndarray) -> list[Row]:
    """Return each bucket's summed log-loss gradient and the summed loss of rows containing it."""
    spark = examples.sparkSession
    margin = col("margin")
    label = col("label")
    loss = greatest(margin, lit(0.0)) - margin * label + log1p(exp(-F.abs(margin)))
    # Spark retains the text of every executed plan, so read the weights from a file, not a literal.
    with files.temporary_folder(spark, new_scratch_path(spark, "weights")) as folder:
        files.create_text(
            spark, f"{folder}/pass.json", json.dumps({"weights": weights.tolist()})
        )
        weights_subquery = (
            spark.read.schema("weights array<double>").json(folder).scalar()
        )
        feature_rows = (
            examples.withColumn("weights", weights_subquery)
            .withColumn("margin", _margin(col("features"), col("weights")))
            .withColumns({"error": _logistic(margin) - label, "loss": loss})
            .select("error", "loss", inline("features"))
        )
        gradient_sum = F.sum(col("error") * col("value"))
        return feature_rows.groupBy("bucket").agg(gradient_sum, F.sum("loss")).collect()


def _minimise(objective: Callable, weights: np.ndarray, max_passes: int) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, halving the step until the loss decreases enough."""
    loss, gradient = objective(weights)
    history, step_size = [], 1.0
    for _ in range(max_passes - 1):
        if np.linalg.norm(gradient) < 5e-4:
            break
        step = -step_size * _apply_inverse_hessian(
            gradient, history[-_LBFGS_HISTORY_SIZE:]
        )
        new_loss, new_gradient = objective(weights + step)
        if new_loss > loss + 1e-4 * gradient @ step:
            step_size /= 2
            continue
        history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: list) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
