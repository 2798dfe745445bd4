"""A naive Bayes classifier over hashed tokens.

Naive Bayes trains in a single pass, and feature hashing gives the model a fixed size. On very
large tables, both matter more than marginal gains in accuracy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    col,
    desc,
    explode,
    get,
    lit,
    unwrap_udt,
)

from starsift.sources import files
from starsift.sources.warehouse import Warehouse

DEFAULT_DIMENSIONS = 2**16
# Limits model size, since the model stores one dense vector per label.
MAX_LABELS = 256
# Most hash buckets are empty, so add-one smoothing would dominate the counts of rare labels.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model and its class ``labels``. ``model`` is None if there was no training data."""

    labels: Sequence[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(
        cls,
        rows: DataFrame,
        tokens: Column,
        label: Column,
        labels: Sequence[str],
        dimensions: int = DEFAULT_DIMENSIONS,
    ) -> TextClassifier:
        """Train on rows whose ``label`` is in ``labels``. Each label needs at least one example."""
        if not labels:
            return cls((), None)
        label_index = array_position(lit(list(labels)), label) - 1
        training_df = rows.filter(label.isin(*labels)).select(
            label_index.cast("int").alias("label"), tokens.alias("_tokens")
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            weightCol="_examples",
            probabilityCol="_probability",
            rawPredictionCol="",
            predictionCol="",
            smoothing=_SMOOTHING,
        )
        return cls(
            labels,
            estimator.fit(
                _mean_features_by_label(training_df, len(labels), dimensions)
            ),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> TextClassifier | None:
        """Load the latest version of the named classifier, or return None if none exists."""
        model_dir = warehouse.path(f"models/{name}")
        versions = files.list_names(warehouse.spark, f"{model_dir}/versions")
        if not versions:
            return None
        metadata = json.loads(
            files.read_text(warehouse.spark, f"{model_dir}/versions/{versions[-1]}")
        )
        model = (
            NaiveBayesModel.load(f"{model_dir}/{metadata['weights']}")
            if metadata["labels"]
            else None
        )
        return cls(metadata["labels"], model)

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the classifier as a new version under ``name``. Earlier versions remain readable."""
        model_dir = warehouse.path(f"models/{name}")
        weights_path = f"weights/{uuid.uuid4().hex}"
        if self.model:
            self.model.save(f"{model_dir}/{weights_path}")
        version = len(files.list_names(warehouse.spark, f"{model_dir}/versions")) + 1
        metadata_json = json.dumps(
            {"labels": list(self.labels), "weights": weights_path}
        )
        files.create_text(
            warehouse.spark, f"{model_dir}/versions/{version:010d}.json", metadata_json
        )

    def score(self, rows: DataFrame, tokens: Column) -> DataFrame:
        """Add a ``chances`` array column containing the probability of each label."""
        if not self.model:
            return rows.withColumn("chances", array().cast("array<double>"))
        features_df = _hash_features(
            rows.withColumn("_tokens", tokens), self.model.numFeatures
        )
        probabilities = vector_to_array(col("_probability")).alias("chances")
        return self.model.transform(features_df).select(*rows.columns, probabilities)

    def likeliest(self, probabilities: Column) -> Column:
        """Return the most probable label, or null if there is no model."""
        best_index = (
            array_position(probabilities, array_max(probabilities)).cast("int") - 1
        )
        return get(lit(list(self.labels)).cast("array<string>"), best_index)


def distinct_labels(rows: DataFrame, label: Column) -> list[str]:
    """Return distinct non-null labels, most frequent first. Raise ``ValueError`` if too many."""
    counts_df = (
        rows.groupBy(label.alias("label")).count().filter(col("label").isNotNull())
    )
    labels = [
        row.label
        for row in counts_df.orderBy(desc("count"), "label").take(MAX_LABELS + 1)
    ]
    if len(labels) > MAX_LABELS:
        raise ValueError(
            f"These rows have more than the {MAX_LABELS} labels of a classifier"
        )
    return labels


def _mean_features_by_label(
    training_df: DataFrame, label_count: int, dimensions: int
) -> DataFrame:
    """Compute naive Bayes sufficient statistics: mean features and example count per label.

    Fitting on raw examples would make every task send one dense vector per label to a single final
    merge. Instead, counts are aggregated across the cluster, and the number collected to the
    driver is bounded by the model's parameter count.
    """
    # Append a sentinel feature index to every example to count examples in the same pass.
    active_indices = array_append(unwrap_udt("_features")["indices"], dimensions)
    exploded_df = _hash_features(training_df, dimensions).select(
        "label", explode(active_indices).alias("feature")
    )
    label, feature, count = (
        exploded_df.groupBy("label", "feature").count().toArrow().columns
    )
    counts = np.zeros((label_count, dimensions + 1))
    counts[label.to_numpy(), feature.to_numpy()] = count.to_numpy()
    if not counts[:, -1].all():
        raise ValueError("Every label needs at least one example")
    label_stats = {
        "label": np.arange(label_count, dtype=float),
        "_features": list(counts[:, :-1] / counts[:, -1:]),
        "_examples": counts[:, -1],
    }
    stats_df = training_df.sparkSession.createDataFrame(pa.table(label_stats)).coalesce(
        1
    )
    return stats_df.withColumn("_features", array_to_vector(col("_features")))


def _hash_features(rows: DataFrame, dimensions: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="_features", numFeatures=dimensions, binary=True
    )
    return hashing_tf.transform(rows)
