"""Test that training on per-label counts gives the same model as training on raw examples."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql.functions import col

from starsift.learning.classifier import TextClassifier
from tests.support import make_df


def train(examples, *labels: str) -> TextClassifier:
    label_col = col("label").cast("string")
    return TextClassifier.train(
        examples, col("tokens"), label_col, labels, dimensions=32
    )


@pytest.fixture
def examples(spark):
    rng = random.Random(0)
    rows = [
        {
            "label": label,
            "tokens": rng.choices(range(10 * label, 40), k=rng.randrange(9)),
        }
        for label in rng.choices(range(3), [6, 3, 1], k=200)
    ]
    return make_df(spark, "label int, tokens array<int>", rows)


def test_model_matches_naive_bayes_fitted_on_raw_examples(examples):
    actual = train(examples, "0", "1", "2").model
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=32, binary=True
    )
    expected = NaiveBayes(smoothing=actual.getSmoothing()).fit(
        hashing_tf.transform(examples)
    )
    np.testing.assert_allclose(actual.pi.toArray(), expected.pi.toArray())
    np.testing.assert_allclose(actual.theta.toArray(), expected.theta.toArray())


def test_rejects_label_without_examples(examples):
    with pytest.raises(ValueError, match="at least one example"):
        train(examples, "0", "unseen", "1")
